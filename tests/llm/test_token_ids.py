"""Token ids of the packing job against the tokenizer's own library."""

from __future__ import annotations

import json
import os

from tokenizers import Tokenizer

from replenish.llm import packing

TEXTS = [
    "", " ", "don't I'LL we've 's", "<|endoftext|> is text here", "a  b\n\n  c\t\r\n ", "12³½ ١٢ 漢字 \U0001f600\x00\x1c\x85 　x",
    "é́ü combining", "x" * 30_000, " " * 3_000 + "end", "ab" * 100_000, "  indented\n    code = {1: [2]}  ",
]


def test_ids_equal_the_tokenizers_own():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        written = f.read()
    tokenizer = Tokenizer.from_str(written)
    tokenizer.encode_special_tokens = True
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in TEXTS]
    assert packing._ranks(json.loads(written)) is not None
    assert packing.encoder(written)(TEXTS) == expected


def test_other_tokenizers_use_their_own_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        written = f.read()
    assert packing._ranks(json.loads(written)) is None
    tokenizer = Tokenizer.from_str(written)
    assert packing.encoder(written)(["Some words"]) == [tokenizer.encode("Some words", add_special_tokens=False).ids]

"""Byte-level BPE encoding and decoding with DuckDB queries inside each task.

Texts are split by the tokenizer's pattern and the distinct parts of a slice are
encoded together: each is a set of (position, token) rows that a recursive query
joins with the table of merges, contracting the leftmost pair of least rank of every
part until none is left. Decoding joins ids with the vocabulary and aggregates the
bytes in order. Both give what the tokenizer's own library gives.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.tables import read_table
from replenish.llm.word_hashes import text_slices

#: How texts are split before merging, as published with the rank files.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Encodings that a Python worker remembers; when full, it starts anew.
REMEMBERED = 900_000

#: One query contracts so many pairs of a part at most; longer parts take several.
STEPS = 64

#: part_tokens has a row for each token: place is the part's number << 32 plus its
#: position. A merge is scored by its rank << 32 plus its position.
ENCODE_SQL = f"""
WITH state AS MATERIALIZED (
    WITH RECURSIVE tokens AS (
        SELECT place, token, 0 AS step FROM part_tokens
        UNION ALL
        (
            WITH pairs AS (
                SELECT place, token, step,
                       lead(token) OVER w AS next_token, lead(place) OVER w AS next_place
                FROM tokens WHERE step < {STEPS}
                WINDOW w AS (ORDER BY place)
            ), least AS (
                SELECT place >> 32 AS part, arg_min(next_place, score) AS gone, min(score) AS score
                FROM (
                    SELECT place, next_place,
                           (merged::BIGINT << 32) + (place & 4294967295) AS score
                    FROM pairs JOIN merges ON pair = token * 4294967296 + next_token
                    WHERE place >> 32 = next_place >> 32
                )
                GROUP BY ALL
            )
            SELECT place,
                   CASE WHEN place & 4294967295 = score & 4294967295 THEN score >> 32 ELSE token END,
                   step + 1
            FROM pairs JOIN least ON place >> 32 = part
            WHERE place != gone
        )
    )
    SELECT * FROM tokens
)
SELECT place, token, last = {STEPS} AS unfinished
FROM state
JOIN (SELECT place >> 32 AS part, max(step) AS last FROM state GROUP BY ALL)
  ON place >> 32 = part AND step = last
ORDER BY place
"""

DECODE_SQL = """
SELECT string_agg(characters, '' ORDER BY position) AS text
FROM ids JOIN vocabulary USING (token)
GROUP BY row ORDER BY row
"""


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    ranks = {}
    with open(path, "rb") as f:
        for line in f:
            token, rank = line.split()
            ranks[int(rank)] = base64.b64decode(token)
    return [ranks[i] for i in range(len(ranks))]


class Codec:
    """Encodes and decodes in an in-memory DuckDB database of one thread."""

    def __init__(self, tokens: list[bytes]):
        import duckdb
        import regex

        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        merges = [
            (self.ranks[token[:i]], self.ranks[token[i:]], rank)
            for rank, token in enumerate(tokens)
            for i in range(1, len(token))
            if token[:i] in self.ranks and token[i:] in self.ranks
        ]
        first, second, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._table("merges", {"pair": (first << 32) + second, "merged": merged})
        # one character for each byte, so that DuckDB can join them as text
        characters = [token.decode("latin-1") for token in tokens]
        numbers = np.arange(len(tokens), dtype=np.int32)
        self._table("vocabulary", {"token": numbers, "characters": characters})
        self.parts = regex.compile(SPLIT_PATTERN)
        # white space with what follows it: the pattern never matches across its start
        self.chunks = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
        self.of_byte = np.array([self.ranks.get(bytes([i]), -1) for i in range(256)])
        self.of_chunk: dict[str, bytes] = {}
        self.of_part: dict[str, bytes] = {}

    def _table(self, name: str, columns: dict) -> None:
        self.database.register("given", pa.table(columns))
        self.database.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.database.unregister("given")

    def _merge(self, parts: list[str]) -> None:
        """Encode parts that are not remembered."""
        raw = [part.encode() for part in parts]
        whole = {part: self.ranks[r] for part, r in zip(parts, raw, strict=True) if r in self.ranks}
        for part, rank in whole.items():
            self.of_part[part] = rank.to_bytes(4, "little")
        left = [(part, r) for part, r in zip(parts, raw, strict=True) if part not in whole]
        sizes = np.array([len(r) for _, r in left], np.int64)
        place = np.repeat(np.arange(len(left)) << 32, sizes)
        place += np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        token = self.of_byte[np.frombuffer(b"".join(r for _, r in left), np.uint8)]
        while len(place):
            self.database.register("part_tokens", pa.table({"place": place, "token": token}))
            found = self.database.sql(ENCODE_SQL).to_arrow_table()
            place, token, again = (found[i].to_numpy() for i in range(3))
            ids, of = token[~again].astype("<u4"), place[~again] >> 32
            edges = np.flatnonzero(np.diff(of, prepend=-1, append=-1))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                self.of_part[left[of[a]][0]] = ids[a:b].tobytes()
            place, token = place[again], token[again]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.chunks.findall(text) for text in texts]
        if len(self.of_chunk) > REMEMBERED or len(self.of_part) > REMEMBERED:
            self.of_chunk.clear()
            self.of_part.clear()
        new = {c: None for chunks in split for c in chunks if c not in self.of_chunk}
        parts = {chunk: self.parts.findall(chunk) for chunk in new}
        missing = {p: None for found in parts.values() for p in found if p not in self.of_part}
        self._merge(list(missing))
        for chunk, found in parts.items():
            self.of_chunk[chunk] = b"".join([self.of_part[p] for p in found])
        known = self.of_chunk.__getitem__
        return [np.frombuffer(b"".join(map(known, chunks)), "<u4") for chunks in split]

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The bytes of consecutive rows of ids."""
        row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        given = {"row": row, "position": np.arange(len(ids), dtype=np.int32), "token": ids}
        self.database.register("ids", pa.table(given))
        found = iter(self.database.sql(DECODE_SQL).to_arrow_table()["text"].to_pylist())
        return [next(found).encode("latin-1") if size else b"" for size in sizes]


@lru_cache(maxsize=1)
def _codec(tokens: tuple[bytes, ...]) -> Codec:
    return Codec(list(tokens))


def encode(docs: DataFrame, ranks_file: str, *, round_trip: bool = False) -> DataFrame:
    """(doc_id, ids) of every row of ``docs`` (doc_id, text), without special tokens.

    With ``round_trip`` the ids are decoded again at once, into a column ``decoded``.

    A null or empty text has no ids. Repeated rows and null doc_ids are kept, other
    columns are ignored, and an empty table gives an empty result. The time for a run
    of characters without any split grows with the square of its length.
    """
    tokens = tuple(read_ranks(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokens)
        for batch in batches:
            for first, end in text_slices(batch["text"], 2 << 20):
                part = batch.slice(first, end - first)
                ids = codec.encode([t or "" for t in part["text"].to_pylist()])
                bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = np.concatenate(ids).astype(np.int32)
                columns = {"doc_id": part["doc_id"], "ids": pa.ListArray.from_arrays(bounds, values)}
                if round_trip:
                    decoded = codec.decode(values, np.diff(bounds))
                    columns["decoded"] = pa.array(decoded, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    added = ", decoded binary" if round_trip else ""
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, ids array<int>{added}")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Add ``decoded``, the bytes of ``ids``, to (doc_id, ids); null ids give no bytes.

    Decoding is exact on bytes, so ids that end inside a character are no error.
    """
    tokens = tuple(read_ranks(ranks_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokens)
        for batch in batches:
            sizes = np.asarray(batch["ids"].value_lengths().fill_null(0), np.int64)
            held = np.cumsum(sizes) // 300_000
            edges = np.flatnonzero(np.diff(held, prepend=-1, append=-1))
            for first, end in zip(edges[:-1], edges[1:], strict=True):
                part = batch.slice(first, end - first)
                ids = part["ids"].flatten().to_numpy(zero_copy_only=False)
                decoded = codec.decode(ids, sizes[first:end])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["ids"], pa.array(decoded, pa.binary())],
                    names=["doc_id", "ids", "decoded"],
                )

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {id_type}, ids array<int>, decoded binary"
    )


def encoded_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token counts of all documents, with checksums of the ids and of the decoded
    bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents")
    return encode(docs, ranks, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Finding and masking personal data in texts.

Strict patterns give the base spans: e-mail and IP addresses, payment cards and phone
numbers in their usual form. Wide patterns propose more, overlapping candidates in
other forms. Boosted trees judge these by their format and by the words around them.
Their examples are base spans rewritten into the wider forms, in the texts that hold
them. Counterexamples are candidates that can't be what they look like, such as card
numbers with a wrong check digit. The threshold is set where few of these pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from replenish.llm.boosting import BoostedTrees, fit_trees
from replenish.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Numbers in a description end here, so that few different ones describe any corpus.
_MOST = 40
#: Share of the counterexamples that may pass.
PASSING = 0.002

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: E-mail and IP addresses with the signs spelled out or spaced, and groups of digits.
_WIDE_EMAIL = re.compile(
    r"(?<![\w.+-])[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[\w-]{1,63}){1,8}",
    re.IGNORECASE,
)
_WIDE_IP = re.compile(
    r"(?<![\w.])[0-9]{1,3}(?: ?(?:\.|\(\.\)|\[\.\]|\(dot\)|\[dot\]) ?[0-9]{1,3}){3}(?![\w]|\.[0-9])", re.IGNORECASE
)
_SPELLED = re.compile(r"[(\[](?:at|dot)[)\]]", re.IGNORECASE)
#: Dates, book numbers, and amounts in thousands.
_NO_PHONE = re.compile(
    r"(?:19|20)[0-9]{2}[ ./-]|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)|97[89][ -]?[0-9]|[0-9]{1,3}(?:[.][0-9]{3})+\Z"
)
_WIDE_DIGITS = re.compile(r"(?<![\w.])[+(]{0,2}[0-9](?:[ ()./-]{0,3}[0-9]){7,18}(?!\w)")
_CONTEXT = tuple(
    re.compile(words, re.IGNORECASE)
    for words in (
        r"mail|kontakt|contact|correo",
        r"\bip\b|server|host|address",
        r"card|karte|carte|tarjeta|visa|credit",
        r"phone|\btel|call|mobil|fax|ruf|appel",
    )
)
_AROUND = 24
#: Wider forms of base spans by kind: pairs of a pattern and what replaces it.
_REWRITTEN = (
    (
        ((r"@", " (at) "), (r"\.(?=[^@]*\Z)", " (dot) ")),
        ((r"@", "(at)"), (r"\.(?=[^@]*\Z)", "(dot)")),
        ((r"@", " [at] "), (r"\.(?=[^@]*\Z)", " [dot] ")),
        ((r"@", " (at) "),),
        ((r"@", "[at]"),),
    ),
    (((r"\.", " . "),), ((r"\.", ". "),), ((r"\.", "[.]"),), ((r"\.", " (dot) "),)),
    (((r"[ -]", ""), (r"(?<=[0-9])(?=(?:[0-9]{4})+\Z)", ".")), ((r"[ -]", ""), (r"(?<=[0-9])(?=(?:[0-9]{4})+\Z)", " - "))),
    (((r"\+", ""),), ((r"\+", "00"),), ((r"\+[0-9]{1,3}[ .-]+", ""),), ((r"\+[0-9]{1,3}[ .-]+", "0"),)),
)
#: Made-up sentences, so that texts without personal data also have examples.
_SENTENCES = (
    "Write to ann.lee@example.com today.",
    "ben@mail.example.org has the list.",
    "Contact: office-7@example.net",
    "The server 192.0.2.17 is down.",
    "Log in at 198.51.100.4 first.",
    "IP 10.0.0.1",
    "My card is 4111 1111 1111 1111.",
    "Paid with 5500-0000-0000-0004 today.",
    "Call +1 (212) 555-0199 now.",
    "Phone: +49 30 5550 1234",
    "You reach me at +44 (20) 7946-0958.",
    "Tel. +33 1 99 00 12 34",
    "See 4111 1111 1111 1112 and 4111.1111.1111.1113.",
    "Look @ this. And that. It is @ home. We left.",
    "Points 1. 2. 3. 4 and 300 . 1 . 2 . 999 and 2 . 0 . 1 . 3",
    "From 2024-01-05 12:30 to 05.01.2024 10, item 123456789012, book 978-3-16-148410-0, sum 1.234.567.890",
)


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the strict patterns, in order of start and kind."""
    found = []
    until = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > until and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, 0, match.end()))
            until = match.end()
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-4:]) < 256 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def plausible(text: str, start: int, kind: int, end: int) -> bool:
    """Whether a candidate can be of its kind, by its signs, digits and context."""
    own, before = text[start:end], text[max(0, start - _AROUND) : start]
    digits = _digits(own)
    if kind == 0:
        return bool(_SPELLED.search(own))
    if kind == 1:
        return len(digits) > 4 and all(int(part) < 256 for part in re.findall(r"[0-9]+", own))
    if kind == 2:
        return 14 <= len(digits) <= 19 and _luhn(digits)
    if not 8 <= len(digits) <= 15 or _NO_PHONE.match(own):
        return False
    return bool(_CONTEXT[3].search(before)) or ("(" in own and len(digits) > 8)


def candidates(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the wide patterns; they may overlap."""
    found = []
    if "@" in text or "at)" in text.lower() or "at]" in text.lower():
        found += [(m.start(), 0, m.end()) for m in _WIDE_EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in _WIDE_IP.finditer(text)]
    for match in _WIDE_DIGITS.finditer(text):
        found += [(match.start(), kind, match.end()) for kind in (2, 3)]
    return found


def describe(text: str, start: int, kind: int, end: int) -> list[int]:
    """Format and context of a candidate."""
    own, before = text[start:end], text[max(0, start - _AROUND) : start]
    groups = re.findall(r"[0-9]+", own)
    found = (
        kind,
        sum(map(len, groups)),
        len(groups),
        max(map(len, groups), default=0),
        own.startswith("+"),
        own.count("(") + own.count("["),
        own.count("."),
        own.count("/"),
        own.count(" "),
        "@" in own,
        len(own),
        *(bool(words.search(before)) for words in _CONTEXT),
        bool(re.search(r"[=#$\"]\s*$", before)),
        plausible(text, start, kind, end),
    )
    return [min(int(x), _MOST) for x in found]


def examples(text: str) -> Iterator[tuple[list[int], bool]]:
    """Descriptions of the text's base spans in wider forms, and of its candidates that
    can't be what they look like."""
    base = base_spans(text)
    for start, kind, end in base:
        # what the description and the patterns can see
        before, after = text[max(0, start - 2 * _AROUND) : start], text[end : end + _AROUND]
        for changes in _REWRITTEN[kind]:
            own = text[start:end]
            for pattern, sign in changes:
                own = re.sub(pattern, sign, own)
            wide, until = before + own + after, len(before) + len(own)
            for s, k, e in candidates(wide):
                if k == kind and s < until and len(before) < e and plausible(wide, s, k, e):
                    yield describe(wide, s, k, e), True
    for start, kind, end in candidates(text):
        if not plausible(text, start, kind, end) and not any(s < end and start < e for s, _, e in base):
            yield describe(text, start, kind, end), False


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = zip(batch["text_hash"].to_pylist(), batch["text"].to_pylist(), strict=True)
        found = [(text_hash, *example) for text_hash, text in texts for example in examples(text)]
        types = (pa.int64(), pa.list_(pa.int32()), pa.bool_())
        columns = [pa.array([x[i] for x in found], kind) for i, kind in enumerate(types)]
        yield pa.RecordBatch.from_arrays(columns, names=["text_hash", "row", "label"])


def learn_candidates(docs: DataFrame) -> tuple[BoostedTrees, float]:
    """The trees and their threshold, from all texts; equal texts count once."""
    given = docs.select("text", F.xxhash64("text").alias("text_hash")).filter(F.col("text").isNotNull())
    described = given.mapInArrow(_examples, "text_hash long, row array<int>, label boolean").distinct()
    # the numbers in a description are small, so there are few different ones
    found = described.groupBy("row", "label").count().orderBy("row", "label").collect()
    known = [example for text in _SENTENCES for example in examples(text)]
    rows = np.array([r["row"] for r in found] + [row for row, _ in known], np.int64)
    labels = np.array([r["label"] for r in found] + [label for _, label in known], float)
    weights = np.array([r["count"] for r in found] + [1] * len(known), float)
    # both kinds of examples weigh the same, however rare one is in the texts
    for kind in (0, 1):
        weights[labels == kind] *= len(labels) / weights[labels == kind].sum()
    trees = fit_trees(rows, labels, weights)
    wrong = labels == 0
    chance, weights = trees.chance(rows[wrong]), weights[wrong]
    order = np.argsort(-chance)
    passing = np.cumsum(weights[order]) > PASSING * weights.sum()
    return trees, max(0.5, float(chance[order][passing.argmax()]))


def all_spans(text: str, trees: BoostedTrees, threshold: float) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, base): the base spans and the accepted candidates that don't
    overlap them or a better candidate."""
    base = base_spans(text)
    kept = [(*span, True) for span in base]
    wide = [c for c in candidates(text) if not any(s < c[2] and c[0] < e for s, _, e in base)]
    if wide:
        chance = trees.chance(np.array([describe(text, *c) for c in wide]))
        for i in np.argsort(-chance, kind="stable"):
            start, kind, end = wide[i]
            if chance[i] > threshold and not any(s < end and start < e for s, _, e, _ in kept):
                kept.append((start, kind, end, False))
    return sorted(kept)


_SPAN_TYPE = ArrayType(
    StructType()
    .add("kind", StringType())
    .add("start", LongType())
    .add("end", LongType())
    .add("base", BooleanType())
)
_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` and ``masked_text`` to ``docs`` (text); columns of these names are
    replaced and all others kept.

    Spans are (kind, start, end, base) in characters, by start and then kind; base
    marks those of the strict patterns. In the masked text each span, or run of
    overlapping ones, is replaced by the first one's kind in brackets. A null text has
    no spans and stays null. Repeated rows are kept, equal texts get equal spans, and
    an empty table gives an empty result.
    """
    trees, threshold = learn_candidates(docs)
    columns = [c for c in docs.columns if c not in ("spans", "masked_text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, masked = [], []
            for value in batch["text"]:
                text = value.as_py()
                found = all_spans(text, trees, threshold) if text else []
                spans.append(
                    [{"kind": KINDS[k], "start": s, "end": e, "base": b} for s, k, e, b in found]
                )
                masked.append(_masked(text, found) if found else text)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(spans, _SPANS), pa.array(masked, pa.string())],
                names=[*columns, "spans", "masked_text"],
            )

    given = docs.select(*columns)
    schema = StructType(
        [*given.schema, StructField("spans", _SPAN_TYPE), StructField("masked_text", StringType())]
    )
    return given.mapInArrow(run, schema)


def _masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    parts, at = [], 0
    for start, kind, end, _ in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts and checksum of the base spans, and all
    spans as kind:start:end."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs)
    base = F.filter("spans", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )

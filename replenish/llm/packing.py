"""Packing tokenized documents into sequences of a fixed length.

The plan of all sequences follows from how many pieces there are of each length,
a table of at most ``capacity`` rows whatever the size of the corpus. Martello and
Toth's dominance rules first fix sequences that no better packing can do without;
what is left is packed by best fit, longest pieces first. Pieces of equal length are
interchangeable, so each piece finds its place by its number among those of its
length.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from replenish.llm.byte_bpe import SPLIT_PATTERN
from replenish.llm.tables import read_table, stored
from replenish.llm.word_hashes import text_slices

PIECE_COLUMNS = "piece int, start long, length long, ids binary"


def _ranks(tokenizer: dict) -> dict[bytes, int] | None:
    """The tokens' bytes and ids of a plain byte-level BPE whose ids follow its merges; None
    for any other tokenizer."""
    model, splitter = tokenizer["model"], tokenizer.get("pre_tokenizer") or {}
    plain = (
        model.get("type") == "BPE"
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not tokenizer.get("normalizer")
        and not model.get("ignore_merges")
    )
    if not plain:
        return None
    joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    merged = [model["vocab"][token] for token in joined]
    # printable characters stand for their own byte, those from 256 on for the others
    own = {c for first, last in ((33, 126), (161, 172), (174, 255)) for c in range(first, last + 1)}
    others = [b for b in range(256) if b not in own]
    of_character = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in tokenizer.get("added_tokens", [])}
    ranks = {
        bytes(of_character[c] for c in token): number
        for token, number in model["vocab"].items()
        if token not in special
    }
    return ranks if merged == sorted(merged) and len(ranks) == len(merged) + 256 else None


def encoder(tokenizer_json: str) -> Callable[[list[str]], list[list[int]]]:
    """Texts to token ids by a tokenizer file's content, special tokens read as text.

    Plain byte-level BPE runs in tiktoken, which gives the same ids in a fifth of the time.
    """
    ranks = _ranks(json.loads(tokenizer_json))
    if ranks is not None:
        encoding = tiktoken.Encoding(
            "packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda texts: [encoding.encode_ordinary(text) for text in texts]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _cutter(tokenizer_json: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json)
        for batch in batches:
            for first, end in text_slices(batch["text"]):
                part = batch.slice(first, end - first)
                texts = [t or "" for t in part["text"].to_pylist()]
                rows, pieces, starts, lengths, ids = [], [], [], [], []
                for row, one in enumerate(encode(texts)):
                    tokens = np.array([*one, end_id], "<u4")
                    start, piece = 0, 0
                    stop = len(tokens) % capacity or capacity
                    while start < len(tokens):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        lengths.append(stop - start)
                        ids.append(tokens[start:stop].tobytes())
                        start, stop, piece = stop, stop + capacity, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return cut


def token_pieces(
    docs: DataFrame, tokenizer_file: str, *, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """The token ids of ``docs`` (doc_id, text) in pieces of at most ``capacity``:
    doc_id, piece (from 0), start, length, ids (little-endian unsigned 32-bit).

    Every document ends with ``end_id``. Only documents of more than ``capacity``
    tokens are cut; their first piece takes the remainder and may be shorter. A null
    or empty text is the end id alone. Each repeated row gives its own pieces, a null
    doc_id is kept, other columns are ignored, and an empty table gives no pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        cut = _cutter(f.read(), capacity, end_id)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, {PIECE_COLUMNS}")


class _Lengths:
    """A multiset of lengths, in order."""

    def __init__(self, counts: dict[int, int]):
        self.counts = Counter({k: n for k, n in counts.items() if n > 0})
        self.order = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            self.order.remove(length)

    def largest(self, most: int) -> int:
        """The largest length up to ``most``; 0 if there is none."""
        at = bisect_right(self.order, most)
        return self.order[at - 1] if at else 0

    def best_pair(self, most: int) -> int:
        """The largest sum of two pieces up to ``most``; 0 if no two fit."""
        low, high, best = 0, bisect_right(self.order, most) - 1, 0
        while low <= high:
            a, b = self.order[low], self.order[high]
            if a + b > most or (low == high and self.counts[a] < 2):
                high -= 1
            else:
                best = max(best, a + b)
                low += 1
        return best


def _fix_dominant(left: _Lengths, capacity: int) -> list[tuple[Counter, int]]:
    """Take out sequences that dominate every other one with the same longest piece.

    A piece that nothing fits beside stands alone. A piece and the largest partner
    that fits dominate if they fill the sequence, or if no two other pieces that fit
    together are longer than that partner. As many such sequences as there are
    pieces are fixed at once.
    """
    fixed = []
    for length in reversed(left.order.copy()):
        while left.counts[length]:
            room = capacity - length
            left.take(length, 1)
            partner, pair = left.largest(room), left.best_pair(room)
            three = partner and pair and left.order[0] * 3 <= room
            left.counts[length] += 1
            if left.counts[length] == 1:
                insort(left.order, length)
            if not partner:
                n = left.counts[length]
                fixed.append((Counter({length: 1}), n))
                left.take(length, n)
            elif partner == room or (partner >= pair and not three):
                if partner == length:
                    n = left.counts[length] // 2
                    left.take(length, 2 * n)
                else:
                    n = min(left.counts[length], left.counts[partner])
                    left.take(length, n)
                    left.take(partner, n)
                fixed.append((Counter([length, partner]), n))
            else:
                break
    return fixed


def _best_fit(left: _Lengths, capacity: int) -> list[tuple[Counter, int]]:
    """Best fit, longest first, for all pieces of a length at once."""
    rooms: dict[int, list[tuple[Counter, int]]] = {}
    order: list[int] = []

    def add(room: int, held: Counter, n: int) -> None:
        if room not in rooms:
            rooms[room] = []
            insort(order, room)
        rooms[room].append((held, n))

    for length in reversed(left.order):
        count = left.counts[length]
        while count:
            at = bisect_left(order, length)
            if at == len(order):
                room, held, n = capacity, Counter(), count
            else:
                room = order[at]
                held, n = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room]
                    order.pop(at)
            each = min(room // length, count)
            used = min(n, count // each)
            add(room - each * length, held + Counter({length: each}), used)
            if used < n and at < len(order) + 1 and held:
                add(room, held, n - used)
            count -= each * used
    return [x for found in rooms.values() for x in found]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """(pieces of each length in a sequence, number of such sequences)."""
    left = _Lengths(counts)
    fixed = _fix_dominant(left, capacity)
    return fixed + _best_fit(left, capacity)


def _places(plan: list[tuple[Counter, int]]) -> list[tuple[int, ...]]:
    """(length, first number, end number, first sequence, pieces in each, offset) of
    every run of equal pieces."""
    out, numbered, sequence = [], Counter(), 0
    for held, n in plan:
        offset = 0
        for length, each in held.items():
            begin = numbered[length]
            numbered[length] += each * n
            out.append((length, begin, begin + each * n, sequence, each, offset))
            offset += each * length
        sequence += n
    return out


def pack(pieces: DataFrame, *, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, rows with a ``length`` of 1 to
    ``capacity``; other columns are kept, but for the names sequence_id and offset,
    which are replaced.

    The pieces of a sequence lie one after another from 0 and never exceed
    ``capacity``. Every row gets a place, repeated ones too; which of several pieces
    of equal length gets which place is arbitrary but fixed once computed. An empty
    table gives an empty result.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(
        pieces.select(*columns, F.monotonically_increasing_id().alias("_row")), "pieces"
    )
    partial = rows.filter(F.col("length") < capacity)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partial = partial.withColumn("_part", F.pmod(F.xxhash64("_row"), F.lit(parts)))
    sizes = partial.groupBy("length", "_part").agg(F.count("*").alias("_size"))
    totals = sizes.groupBy("length").agg(F.sum("_size").alias("n")).collect()
    plan = plan_sequences({r["length"]: r["n"] for r in totals}, capacity)
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "length", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("length", "_part").orderBy("_row")
    numbered = (
        partial.withColumn("_number", F.row_number().over(within))
        .join(sizes, ["length", "_part"])
        .withColumn("_number", F.col("_number") + F.col("_before") - 1)
    )
    places = spark.createDataFrame(
        _places(plan),
        "length long, _begin long, _end long, _first long, _each long, _offset long",
    )
    since = F.col("_number") - F.col("_begin")
    placed = (
        # at most a few runs for each of the lengths below the capacity
        numbered.join(F.broadcast(places), "length")
        .filter((F.col("_number") >= F.col("_begin")) & (F.col("_number") < F.col("_end")))
        .select(
            *columns,
            (F.col("_first") + F.floor(since / F.col("_each"))).cast("long").alias("sequence_id"),
            (F.col("_offset") + since % F.col("_each") * F.col("length")).alias("offset"),
        )
    )
    sequences = sum(n for _, n in plan)
    full = rows.filter(F.col("length") == capacity).select(
        *columns,
        (F.col("_row") + sequences).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    return placed.unionByName(full)


def packed_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with a checksum of the ids
    of each piece in place of the ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    pieces = token_pieces(docs, os.path.join(folder, "byte_bpe_50k.json"))
    pieces = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(pieces)

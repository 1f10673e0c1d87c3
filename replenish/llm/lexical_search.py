"""Ranked search over words, term at a time with a limited number of accumulators.

An index has one row for each slice of the documents: which of them hold each term, and
how often. A query takes its terms from the rarest to the most frequent. Each document
that a term leads to gets an accumulator for its score, until the terms still to come
could not lift a new one to the k-th best score known so far. From then on only the
accumulators there are get updated, so the best documents keep their exact scores.

Scores are whole numbers: for each term of the query, repeats included, its weight times
its share of the document, which grows ever more slowly with the term's count and is
smaller in long documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replenish.llm.tables import read_table, stored
from replenish.llm.word_hashes import text_bytes, text_slices, word_hashes

#: Terms of the queries that one block holds, and up to how many are sent to every task.
BLOCK_TERMS = 100_000
BROADCAST_TERMS = 1_000_000
_NO_ID = np.iinfo(np.int64).max
#: ASCII letters and digits and all other characters are kept; the rest part the terms.
_KEPT = np.full(256, 32, np.uint8)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _KEPT[_first : _last + 1] = np.arange(_first, _last + 1)


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of each term of ``texts`` in reading order."""
    raw, offsets = text_bytes(texts)
    buffers = [None, pa.py_buffer(np.ascontiguousarray(offsets)), pa.py_buffer(_KEPT[raw])]
    rows, terms = word_hashes(pa.LargeStringArray.from_buffers(len(texts), *buffers[1:]))
    return rows, terms.view(np.int64)


def _counted(rows: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (term, row) in order, and how often each occurs."""
    order = np.lexsort((rows, terms))
    rows, terms = rows[order], terms[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])
    at = np.flatnonzero(new)
    return terms[at], rows[at], np.diff(np.append(at, len(rows)))


def _index_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end in text_slices(batch["text"]):
            part = batch.slice(first, end - first)
            rows, hashes = term_hashes(part["text"])
            lengths = np.bincount(rows, minlength=len(part)).astype(np.int64)
            terms, docs, counts = _counted(rows, hashes)
            names, starts = np.unique(terms, return_index=True)
            holding = np.diff(np.append(starts, len(terms)))
            ids = pc.fill_null(part["doc_id"], _NO_ID).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([np.count_nonzero(lengths)], pa.int64()),
                    pa.array([lengths.sum()], pa.int64()),
                    pa.array([names], pa.list_(pa.int64())),
                    pa.array([holding], pa.list_(pa.int64())),
                    *[
                        pa.array([np.asarray(x, kind).tobytes()], pa.binary())
                        for x, kind in ((ids, "i8"), (lengths, "i8"), (docs, "i4"), (counts, "i4"))
                    ],
                ],
                names=["n_docs", "n_terms", "terms", "holding", "ids", "lengths", "docs", "counts"],
            )


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs`` (doc_id, a whole number, and text).

    Every row is indexed, repeated ones too. Null or empty texts have no terms and are
    never found; a null doc_id is kept. Other columns are ignored.
    """
    indexed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _index_slices,
        "n_docs long, n_terms long, terms array<long>, holding array<long>,"
        " ids binary, lengths binary, docs binary, counts binary",
    )
    return stored(indexed, "lexical-index", large_rows=True)


class _Slice:
    """One row of the index, with the share of each document that its terms have."""

    def __init__(self, row: dict, total_docs: int, total_terms: int):
        self.terms = np.asarray(row["terms"], np.int64)
        self.ends = np.cumsum(np.asarray(row["holding"], np.int64))
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.docs = np.frombuffer(row["docs"], np.int32)
        self.counts = np.frombuffer(row["counts"], np.int32)
        lengths = np.frombuffer(row["lengths"], np.int64)
        self.damping = 75 + 25 * lengths * total_docs // max(total_terms, 1)
        self.known: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}

    def shares(self, at: int) -> tuple[np.ndarray, np.ndarray, int]:
        """(documents, their shares, the largest share) of the term at ``at``."""
        if at not in self.known:
            end = self.ends[at]
            start = self.ends[at - 1] if at else 0
            docs, count = self.docs[start:end], self.counts[start:end].astype(np.int64)
            share = 1_000_000_000 * count // (1000 * count + 12 * self.damping[docs])
            self.known[at] = docs, share, int(share.max())
        return self.known[at]

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, kth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of all documents that may be among the k best with a score
        above 0, given that k others score ``kth``; ``terms`` are the rarest first."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        held = self.terms[at] == terms if len(self.terms) else np.zeros(len(at), bool)
        lists = [(*self.shares(i), int(w)) for i, w in zip(at[held], weights[held], strict=True)]
        to_come = sum(most * weight for _, _, most, weight in lists)
        scores = np.zeros(len(self.ids), np.int64)
        has_one = np.zeros(len(self.ids), bool)
        adding = True
        for docs, share, most, weight in lists:
            if adding:
                partial = scores[has_one]
                if len(partial) >= k:
                    kth = max(kth, int(np.partition(partial, -k)[-k]))
                adding = to_come >= kth
            if adding:
                has_one[docs] = True
            else:
                own = has_one[docs]
                docs, share = docs[own], share[own]
            scores[docs] += weight * share
            to_come -= most * weight
        found = np.flatnonzero(has_one & (scores > 0) & (scores >= kth))
        return self.ids[found], scores[found]


def _searcher(k: int, total_docs: int, total_terms: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)

        def results() -> pa.RecordBatch:
            sizes = [len(ids) for ids, _ in best.values()]
            columns = [
                np.repeat(np.array(list(best), np.int64), sizes),
                *[np.concatenate([nothing[0], *x]) for x in zip(*best.values(), strict=True)],
            ]
            return pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

        queries: dict[int, list] = {}
        for batch in batches:
            for i in range(len(batch)):
                block = batch["block"][i].as_py()
                if block not in queries:
                    queries = {block: [
                        (q["query"], np.array(q["terms"], np.int64), np.array(q["weights"], np.int64))
                        for q in batch["queries"][i].as_py()
                    ]}
                row = {name: batch[name][i].as_py() for name in ("ids", "lengths", "docs", "counts")}
                row |= {name: batch[name][i].values.to_numpy() for name in ("terms", "holding")}
                part = _Slice(row, total_docs, total_terms)
                for query, terms, weights in queries[block]:
                    ids, scores = best.get(query, nothing)
                    kth = int(scores[-1]) if len(scores) == k else 0
                    more = part.search(terms, weights, k, kth)
                    ids, scores = np.append(ids, more[0]), np.append(scores, more[1])
                    first = np.lexsort((ids, -scores))[:k]
                    if len(first):
                        best[query] = ids[first], scores[first]
                if len(best) > BLOCK_TERMS:
                    yield results()
                    best = {}
        if best:
            yield results()

    return search


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, rows, times = _counted(*term_hashes(batch["text"]))
        yield pa.RecordBatch.from_arrays(
            [batch["query"].take(pa.array(rows)), pa.array(terms), pa.array(times)],
            names=["query", "term", "times"],
        )


def search(index: DataFrame, items: DataFrame, *, k: int = 20) -> DataFrame:
    """The ``k`` best documents of ``index`` for each row of ``items`` (item_id, text):
    item_id, rank (from 1), doc_id, score.

    Only scores above 0 count; equal ones are ordered by doc_id, a null one last. An item
    whose text is null, empty or unknown to the index has no result, and repeated items
    count once. A document indexed twice is found twice. Other columns are ignored, and
    empty tables give an empty result. Very long texts only make longer lists.
    """
    spark = index.sparkSession
    items = stored(
        items.select("item_id", "text").distinct()
        .withColumn("query", F.monotonically_increasing_id()),
        "search-items",
    )
    size = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = int(size[0] or 0), int(size[1] or 0)
    asked = stored(
        items.select("query", "text").mapInArrow(_query_terms, "query long, term long, times long"),
        "search-terms",
    )
    lists = index.select(F.explode(F.arrays_zip("terms", "holding")).alias("x"))
    held = lists.select(F.col("x.terms").alias("term"), F.col("x.holding").alias("df"))
    held = held.join(asked.select("term").distinct(), "term", "left_semi")
    held = held.groupBy("term").agg(F.sum("df").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    total = asked.count()
    blocks = -(-total // BLOCK_TERMS)
    ordered = F.array_sort(F.collect_list(F.struct("df", "term", (weight * F.col("times")).alias("weight"))))
    packed = (
        asked.join(held, "term")
        .groupBy("query")
        .agg(ordered.alias("terms"))
        .select(
            F.pmod(F.xxhash64("query"), F.lit(max(blocks, 1))).alias("block"),
            F.struct("query", F.col("terms.term").alias("terms"), F.col("terms.weight").alias("weights")).alias("own"),
        )
        .groupBy("block")
        .agg(F.collect_list("own").alias("queries"))
    )
    # queries of a known size go to every task; else each part of the index meets them all,
    # and no slice moves more than once
    few = total <= BROADCAST_TERMS
    parts = 1 if few else int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = packed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = index.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    packed = F.broadcast(packed) if few else packed
    found = dealt.join(packed, "part").drop("part", "n_docs", "n_terms")
    found = found.mapInArrow(_searcher(k, n_docs, n_terms), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .join(items.select("query", "item_id"), "query")
        .select("item_id", "rank", F.expr(f"nullif(doc_id, {_NO_ID})").alias("doc_id"), "score")
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that each benchmark item matches best."""
    docs = read_table(spark, tables_dir, "documents")
    return search(build_index(docs), read_table(spark, tables_dir, "benchmark"))

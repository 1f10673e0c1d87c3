"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Candidates are dealt in blocks. A block keeps a sorted list of its rows for each
dimension. A query walks all lists from its best end: every row met is scored in
full, and the values at the current depth bound the score of all rows not yet met.
The walk stops when that bound can't beat the k-th result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replenish.llm.tables import read_table, stored

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
#: Sums of products stay exact in float64 up to here.
_EXACT = 2.0**53
_LARGEST = 2**63 - 1


def _blocks(size: int):
    """Pack (vec_id, vector) rows into blocks of ``size`` rows at most."""

    def pack(ids: list, vectors: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [
                pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                pa.array([np.array(vectors, np.float64).tobytes()], pa.binary()),
            ],
            names=["ids", "vectors"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            for vec_id, vector in zip(batch["vec_id"].to_pylist(), batch["vector"], strict=True):
                values = vector.values.to_numpy(zero_copy_only=False)
                ids, vectors = held.setdefault(len(values), ([], []))
                ids.append(vec_id)
                vectors.append(values)
                if len(ids) == size:
                    yield pack(*held.pop(len(values)))
        for ids, vectors in held.values():
            yield pack(ids, vectors)

    return run


def _whole(values: np.ndarray) -> np.ndarray:
    """The same numbers as Python's, whose products and sums are exact at any size."""
    return np.array([int(x) for x in values.ravel()], object).reshape(values.shape)


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products; those of Python's numbers within the range of 64 bits."""
    found = vectors @ query
    if vectors.dtype != object:
        return found
    return np.array([max(-_LARGEST, min(_LARGEST, x)) for x in np.atleast_1d(found)], np.int64)


class Lists:
    """A block of vectors with its sorted lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, large: bool = False):
        self.ids, self.vectors = ids, _whole(vectors) if large else vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable")
        self.dimensions = np.arange(vectors.shape[1])

    def top(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best rows but those of ``own_id``; ties go to
        smaller ids."""
        n = len(self.ids)
        met = self.ids == own_id
        found, scores = np.zeros(0, np.int64), _products(self.vectors[:0], query)
        depth, until = 0, 2 * k
        while depth < n:
            until = min(until, n)
            # from the high end for positive weights, else from the low end
            places = np.arange(depth, until)[:, None]
            places = np.where(query >= 0, n - 1 - places, places)
            rows = self.rising[places, self.dimensions]
            new = np.zeros(n, bool)
            new[rows] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            found = np.r_[found, new]
            scores = np.r_[scores, _products(self.vectors[new], query)]
            best = np.lexsort((self.ids[found], -scores))[:k]
            found, scores = found[best], scores[best]
            bound = _products(self.vectors[rows[-1], self.dimensions], query)
            if len(found) == k and scores[-1] > bound:
                break
            depth, until = until, until * 4
        return self.ids[found], scores


def _searcher(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["query_vectors"]).reshape(len(query_ids), -1)
                if vectors.shape[1] != queries.shape[1]:
                    continue
                most = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0)
                large = most * vectors.shape[1] >= _EXACT
                lists = Lists(ids, vectors, large)
                queries = _whole(queries) if large else queries
                found = [lists.top(i, q, k) for i, q in zip(query_ids, queries, strict=True)]
                sizes = [len(own) for own, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        np.repeat(row["query_block"], sum(sizes)),
                        np.repeat(np.arange(len(found)), sizes),
                        np.repeat(query_ids, sizes),
                        np.concatenate([own for own, _ in found]),
                        np.concatenate([score for _, score in found]).astype(np.int64),
                    ],
                    names=["query_block", "query_row", "query_id", "vec_id", "score"],
                )

    return search


def top_matches(vectors: DataFrame, queries: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``, both (vec_id,
    vector of whole numbers): query_id, rank (from 1), vec_id, score.

    Rows with the query's own vec_id aren't its candidates; ties go to smaller ids and
    a query with fewer candidates gets them all. Repeated candidates each count;
    repeated queries count once. Rows without a vec_id take no part, nor do pairs of
    vectors of different length. An empty table gives an empty result. Scores are exact
    for components of any size; one beyond 64 bits counts as the largest such number.
    Each candidate moves once, to one of as many parts as there are shuffle partitions,
    and every part gets all queries.
    """
    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = queries.filter(F.col("vec_id").isNotNull()).distinct()
    packed = "ids binary, vectors binary"
    asked = stored(
        asked.select("vec_id", "vector")
        .mapInArrow(_blocks(QUERY_ROWS), packed)
        .select(
            F.monotonically_increasing_id().alias("query_block"),
            F.col("ids").alias("query_ids"),
            F.col("vectors").alias("query_vectors"),
        ),
        "query-blocks",
        large_rows=True,
    )
    blocks = vectors.filter(F.col("vec_id").isNotNull()).select("vec_id", "vector")
    blocks = blocks.mapInArrow(_blocks(BLOCK_ROWS), packed)
    blocks = blocks.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    # a broadcast would take the queries through the driver, once for every part
    met = blocks.join(asked.hint("merge"), "part").mapInArrow(
        _searcher(k), "query_block long, query_row long, query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_block", "query_row").orderBy(F.desc("score"), "vec_id")
    return (
        met.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _scaled(x: Column) -> Column:
    """x in whole steps of 1/1024; doubles from 2**52 on are whole numbers already."""
    return F.when(F.abs(x) < 2.0**42, F.floor(x * 1024).cast("double")).otherwise(x * 1024)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    table = read_table(spark, tables_dir, "embeddings")
    wide = F.col("embedding").cast("array<double>")
    finite = F.forall(wide, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = table.filter(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(wide, _scaled).alias("vector")
    )
    return top_matches(whole, whole.filter(F.col("vec_id") % 100 == 0))

"""Quality scores of documents from random Fourier features of text statistics.

Cosines of random projections of the standardized statistics approximate a Gaussian
kernel, so a ridge regression on them finds curved boundaries from one pass of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm.scoring import Scorer, fit_scorer, held_out, score_rows, with_folds
from replenish.llm.tables import read_table, stored
from replenish.llm.word_hashes import mix, text_bytes, text_slices, word_hashes

FEATURES = 160
#: Documents with a lower score are rejected.
THRESHOLD = 0.3

_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,", "!?", "|", "#$%&*=<>{}[]~^\\_+@", "\n", " \t"]


def _class_of_byte() -> np.ndarray:
    found = np.zeros(256, np.int64)
    for number, characters in enumerate(_CLASSES, 1):
        found[list(characters.encode())] = number
    found[128:] = len(_CLASSES) + 1
    return found


_CLASS_OF_BYTE = _class_of_byte()


def _distinct(rows: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct values, count of the most frequent value) of each row."""
    if not len(rows):
        return np.zeros(n), np.zeros(n)
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])])
    most = np.zeros(n, np.int64)
    np.maximum.at(most, rows[first], np.diff(first, append=len(rows)))
    return np.bincount(rows[first], minlength=n), most


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of statistics for each text; all are finite, also for empty texts."""
    n = len(texts)
    raw, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    width = len(_CLASSES) + 2
    cell = np.repeat(np.arange(n) * width, sizes) + _CLASS_OF_BYTE[raw]
    shares = np.bincount(cell, minlength=n * width).reshape(n, width) / np.maximum(sizes, 1)[:, None]
    rows, words = word_hashes(texts)
    counts = np.bincount(rows, minlength=n)
    distinct, most = _distinct(rows, words, n)
    near = np.flatnonzero(rows[2:] == rows[:-2])
    triples = mix(words[near] ^ mix(words[near + 1] ^ mix(words[near + 2])))
    kinds, _ = _distinct(rows[near], triples, n)
    some = np.maximum(counts, 1)
    return np.column_stack(
        [
            np.log1p(sizes),
            sizes / some,
            distinct / some,
            np.log1p(distinct),
            most / some,
            kinds / np.maximum(counts - 2, 1),
            np.sqrt(shares),
        ]
    )


def _expand(mean: np.ndarray, spread: np.ndarray):
    random = np.random.default_rng(7)
    n = len(mean)
    directions = random.normal(size=(n, FEATURES)) / np.sqrt(n)
    phases = random.uniform(0, 2 * np.pi, FEATURES)

    def expand(inputs: np.ndarray) -> np.ndarray:
        standard = np.clip((inputs - mean) / spread, -5, 5)
        waves = np.cos(standard @ directions + phases) * np.sqrt(2 / FEATURES)
        return np.column_stack([np.ones(len(inputs)), standard / 10, waves])

    return expand


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, inputs) of every row of ``docs``, stored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in text_slices(batch["text"]):
                part = batch.slice(first, end - first)
                values = text_statistics(part["text"])
                bounds = np.arange(len(part) + 1, dtype=np.int32) * values.shape[1]
                inputs = pa.ListArray.from_arrays(bounds, values.ravel())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["text_hash"], inputs],
                    names=["doc_id", "text_hash", "inputs"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    statistics = texts.mapInArrow(run, f"doc_id {id_type}, text_hash long, inputs array<double>")
    return stored(statistics, "text-statistics")


def fit_quality(statistics: DataFrame, labels: DataFrame) -> Scorer:
    """Learn from the labelled rows of ``statistics`` that are not held out."""
    rows = statistics.join(with_folds(labels, "quality"), "doc_id")
    numbers = range(len(text_statistics(pa.array([""]))[0]))
    moments = rows.agg(
        *(F.avg(F.col("inputs")[i]).alias(f"mean{i}") for i in numbers),
        *(F.stddev_pop(F.col("inputs")[i]).alias(f"spread{i}") for i in numbers),
    ).first()
    mean = np.array([moments[f"mean{i}"] or 0.0 for i in numbers])
    spread = np.array([moments[f"spread{i}"] or 1.0 for i in numbers])
    return fit_scorer(rows, _expand(mean, spread), ridge=0.1)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text_hash, score) of every row of ``docs`` (doc_id, text).

    The score is the chance that ``labels`` (doc_id, quality) would mark the text 1.
    Null and empty texts get the score of an empty text, equal texts equal scores.
    Repeated rows and null ids are kept; other columns are ignored. An empty table
    gives an empty result, and without usable labels every score is 0.5.
    """
    statistics = document_statistics(docs)
    scorer = fit_quality(statistics, labels)
    return score_rows(statistics, scorer, ["doc_id", "text_hash"])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    scores = score_quality(docs, read_table(spark, tables_dir, "labels"))
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )

"""Fitting scores to labelled rows: ridge regression and isotonic calibration.

Both need only sums over the rows. Each partition adds up its own, so the data that
leaves the executors depends on the number of inputs of a score and not on the
number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Width of the score classes in which calibration counts labels.
GRID = 500

Expand = Callable[[np.ndarray], np.ndarray]


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def with_folds(labels: DataFrame, column: str) -> DataFrame:
    """(doc_id, label, half) of the labelled rows that may be learned from.

    Documents whose crc32(doc_id as text) is divisible by 5 are held out. Repeated
    labels of a document count once, as their mean; null ids and labels are left out.
    """
    key = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
        .filter(key % 5 != 0)
        .groupBy("doc_id")
        .agg(F.avg(column).alias("label"))
        .withColumn("half", (F.floor(key / 5) % 2).cast("int"))
    )


def held_out():
    """Whether the row's doc_id is held out of learning; a null id is."""
    key = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(key % 5 == 0, F.lit(True))


@dataclass
class Scorer:
    """Scores rows of inputs: expanded inputs times weights, calibrated."""

    expand: Expand
    weights: np.ndarray
    at: np.ndarray
    chance: np.ndarray

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        if not len(self.weights):
            return np.full(len(inputs), self.chance[0])
        return np.interp(self.expand(inputs) @ self.weights, self.at, self.chance)


def _sums(rows: DataFrame, expand: Expand) -> dict[int, np.ndarray]:
    """Normal equations of each half: [inputs, label]' [inputs, label]."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            halves = batch["half"].to_numpy(zero_copy_only=False)
            label = batch["label"].to_numpy(zero_copy_only=False)
            wide = np.column_stack([expand(matrix(batch["inputs"])), label]) if len(batch) else None
            for half in np.unique(halves):
                own = wide[halves == half]
                total[half] = total.get(half, 0) + own.T @ own
        for half, values in total.items():
            upper = np.triu_indices(len(values))
            cell = upper[0] * len(values) + upper[1]
            yield pa.RecordBatch.from_arrays(
                [np.full(len(cell), half, np.int32), cell, values[upper]],
                names=["half", "cell", "value"],
            )

    cells = rows.select("inputs", "label", "half").mapInArrow(
        add, "half int, cell long, value double"
    )
    found = cells.groupBy("half", "cell").agg(F.sum("value").alias("value")).toPandas()
    out = {}
    for half, own in found.groupby("half"):
        size = round(float(own["cell"].max() + 1) ** 0.5)
        upper = np.zeros(size * size)
        upper[own["cell"]] = own["value"]
        upper = upper.reshape(size, size)
        out[half] = upper + np.triu(upper, 1).T
    return out


def _solve(sums: np.ndarray, ridge: float) -> np.ndarray:
    inputs = sums[:-1, :-1]
    return np.linalg.solve(inputs + ridge * np.eye(len(inputs)), sums[:-1, -1])


def _isotonic(ones: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ones / rows, by pooling neighbours."""
    blocks: list[list[float]] = []
    for one, n in zip(ones, rows, strict=True):
        blocks.append([one, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            one_, n_, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + one_, blocks[-1][1] + n_, blocks[-1][2] + width]
    return np.concatenate([np.full(int(w), one / n) for one, n, w in blocks])


def fit_scorer(rows: DataFrame, expand: Expand, *, ridge: float) -> Scorer:
    """Fit to ``rows`` (inputs array<double>, label 0 to 1, half 0 or 1).

    Calibration uses scores that each half gets from the other half's weights, so it
    sees the scores that new rows get. Without any row every score is 0.5, and with
    rows of one label only it is that label.
    """
    sums = _sums(rows, expand)
    if not sums:
        return Scorer(expand, np.zeros(0), np.zeros(1), np.full(1, 0.5))
    whole = sum(sums.values())
    weights = _solve(whole, ridge)
    other = {half: _solve(whole - own, ridge) if len(sums) > 1 else weights for half, own in sums.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = batch["half"].to_numpy(zero_copy_only=False)
            wide = expand(matrix(batch["inputs"])) if len(batch) else np.zeros((0, len(weights)))
            score = np.zeros(len(batch))
            for half, own in other.items():
                score[halves == half] = wide[halves == half] @ own
            grid = np.clip(np.round(score * GRID), -GRID, 2 * GRID).astype(np.int64)
            yield pa.RecordBatch.from_arrays([grid, batch["label"]], names=["grid", "label"])

    counted = (
        rows.select("inputs", "label", "half")
        .mapInArrow(count, "grid long, label double")
        .groupBy("grid")
        .agg(F.sum("label").alias("ones"), F.count("*").alias("rows"))
        .toPandas()
        .sort_values("grid")
    )
    chance = _isotonic(counted["ones"].to_numpy(), counted["rows"].to_numpy())
    return Scorer(expand, weights, counted["grid"].to_numpy() / GRID, chance)


def score_rows(rows: DataFrame, scorer: Scorer, keys: list[str]) -> DataFrame:
    """``keys`` of ``rows`` and their score, from the column ``inputs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = scorer(matrix(batch["inputs"])) if len(batch) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in keys), score], names=[*keys, "score"]
            )

    types = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys)
    return rows.select(*keys, "inputs").mapInArrow(run, f"{types}, score double")

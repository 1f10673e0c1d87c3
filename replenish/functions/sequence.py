"""Running sums and sequence numbers that do not put a whole group in one task.

A window ``partitionBy(g).orderBy(o)`` sends every row of a group to a single
task. When one supplier, SKU or the whole table is the group, that task holds
all of it. These helpers compute the same result in three balanced steps:

1. Range-partition the rows by ``(g, o)``, so each task holds one contiguous
   slice of the global order and a hot group is spread over many tasks. The
   slices are written once, so every later step sees the same split, also
   after an executor is lost. The input is written before the range bounds
   are sampled, so it is computed once.
2. Inside each slice, a window over ``(g, slice)`` gives the local running sum.
3. The per ``(g, slice)`` totals (at most one row per group and slice) give
   each slice the sum of the slices before it; a join adds that offset back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.runtime import stored

_VALUE = "__seq_value"
_SLICE = "__seq_slice"
_LOCAL = "__seq_local"
_TOTAL = "__seq_total"
_OFFSET = "__seq_offset"


def running_sum(
    df: DataFrame,
    value: Column,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    out: str,
    *,
    exclusive: bool = False,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out`` = running sum of ``value`` within each ``partition_by``
    group, in ``order_by`` order (inclusive of the row unless ``exclusive``).

    ``order_by`` must be a total order within a group for the result to be
    deterministic; ties receive an arbitrary but consistent order.
    """
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(partition_by)
    range_keys = [F.col(c).asc_nulls_first() for c in group] + list(order_by)
    source = stored(df.withColumn(_VALUE, value), "sequence-input")
    sliced = stored(
        source.repartitionByRange(n, *range_keys).withColumn(_SLICE, F.spark_partition_id()),
        "sequence-slices",
    )
    local_w = (
        Window.partitionBy(*group, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = sliced.withColumn(_LOCAL, F.sum(_VALUE).over(local_w))
    totals = sliced.groupBy(*group, _SLICE).agg(F.sum(_VALUE).alias(_TOTAL))
    before_w = (
        Window.partitionBy(*group)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *group,
        _SLICE,
        F.coalesce(F.sum(_TOTAL).over(before_w), F.lit(0)).alias(_OFFSET),
    )
    cond = [local[c].eqNullSafe(offsets[c]) for c in group] + [
        local[_SLICE] == offsets[_SLICE]
    ]
    joined = local.join(offsets, cond, "inner").select(
        *[local[c] for c in local.columns], offsets[_OFFSET]
    )
    total = F.col(_OFFSET) + F.col(_LOCAL)
    if exclusive:
        total = total - F.col(_VALUE)
    return joined.withColumn(out, total).drop(_VALUE, _SLICE, _LOCAL, _OFFSET)


def sequence_number(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    out: str,
    *,
    slices: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... within each group in ``order_by`` order:
    ``row_number()`` without the single-task window."""
    numbered = running_sum(
        df, F.lit(1).cast("bigint"), partition_by, order_by, out, slices=slices
    )
    return numbered

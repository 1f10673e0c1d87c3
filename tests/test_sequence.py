"""Skew-safe running sums and sequence numbers equal the single-task window
they replace, including a group that holds most rows and null group keys."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from replenish.functions import running_sum, sequence_number


def _brute(df, group, order, value):
    w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("expected", F.sum(value).over(w))


def test_hot_group_sequence(spark):
    rows = [("hot" if i % 10 else f"g{i % 7}", i, float(i % 13)) for i in range(3000)]
    rows += [(None, 5000 + i, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, k int, v double")
    order = [F.col("v").desc(), F.col("k").asc()]
    got = sequence_number(df, ["g"], order, "n", slices=7)
    exp = _brute(df, ["g"], order, F.lit(1))
    joined = got.join(exp, ["g", "k"]).filter(F.col("n") != F.col("expected"))
    assert got.count() == 3005
    assert joined.count() == 0


def test_global_position(spark):
    df = spark.range(1000).withColumn("v", (F.col("id") * 7919) % 1000)
    got = sequence_number(df, [], [F.col("v").asc(), F.col("id").asc()], "pos", slices=5)
    assert sorted(r["pos"] for r in got.collect()) == list(range(1, 1001))
    first = got.filter(F.col("pos") == 1).collect()[0]
    assert first["v"] == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 20), st.integers(-5, 5)), min_size=1, max_size=60))
def test_running_sum_matches_window(spark, rows):
    data = [(g, i, k, float(v)) for i, (g, k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, id int, k int, v double")
    order = [F.col("k").asc(), F.col("id").asc()]
    got = running_sum(df, F.col("v"), ["g"], order, "s", slices=3)
    exp = _brute(df, ["g"], order, F.col("v"))
    mismatched = got.join(exp, ["id"]).filter(F.abs(F.col("s") - F.col("expected")) > 1e-9)
    assert mismatched.count() == 0
    exclusive = running_sum(df, F.col("v"), ["g"], order, "s", exclusive=True, slices=3)
    bad = exclusive.join(exp, ["id"]).filter(F.abs(F.col("s") + exclusive["v"] - F.col("expected")) > 1e-9)
    assert bad.count() == 0

"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.llm.tables import stored


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); the component is the
    smallest node reachable.

    Each round points all neighbours of a node at the smallest of them, first the
    larger neighbours and then the smaller ones, until nothing changes. The number
    of rounds grows with the logarithm of the longest chain, links never multiply,
    and a node with very many links only meets them in partial minima and in a
    join whose skewed side Spark splits. An empty table gives an empty result.
    """
    links = stored(_ordered(links.select("a", "b")), job)
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        lowest = lowest.select("a", F.least("a", "low").alias("low"))
        larger = both.filter("b > a").join(lowest, "a").select("b", "low")
        links = _ordered(larger.toDF("a", "b"))
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(lowest, "a")
        links = _ordered(
            smaller.select("b", "low").union(lowest.select("a", "low")).toDF("a", "b")
        )
        links = stored(links, job)
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.toDF("node", "component").union(roots.distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end to its smaller one."""
    return (
        links.filter("a != b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )

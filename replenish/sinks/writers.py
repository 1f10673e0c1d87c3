"""Writers: idempotent appends, dated snapshots, published marts, JSON export
and versioned order state.

No writer overwrites a folder that the plan being written reads: facts are
appended, snapshots replace only their own date partition, and mutable state
(orders, lines, ledger) is always written as a new version in a new folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from replenish.operators.cleaning import new_documents
from replenish.sources.tables import SCHEMAS

STATE_MARKER = "_state_complete"


def read_if_exists(spark: SparkSession, path: str, name: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there (no folder,
    or a folder that holds only the marker of a write without rows)."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def append_facts(batch: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> int:
    """Append the rows of ``batch`` whose ``keys`` are not stored at ``path``
    (the stored side is probed by key, never shuffled whole).

    Rerunning a batch, or a batch overlapping an earlier one, adds nothing
    twice. An empty batch writes nothing (no empty files, no new folder).
    Returns the number of rows appended.
    """
    spark = batch.sparkSession
    stored = read_if_exists(spark, path)
    fresh = batch
    if stored is not None:
        fresh = new_documents(batch, stored, keys)
    fresh = fresh.persist()
    try:
        n = fresh.count()
        if n:
            writer = fresh.write.mode("append")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
        return n
    finally:
        fresh.unpersist()


def write_stock_snapshot(snapshot: DataFrame, path: str) -> int:
    """Publish a stock snapshot as the ``snapshot_date`` partition(s) of the
    stock table at ``path``; earlier days stay, a rerun of a day replaces
    only that day, and an empty download writes nothing."""
    snap = snapshot.persist()
    try:
        n = snap.count()
        if n:
            (
                snap.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("snapshot_date")
                .parquet(path)
            )
        return n
    finally:
        snap.unpersist()


def publish_mart(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Rebuild a mart in full at ``path`` and return the published table
    (also exposed as a temporary view when ``name`` is given)."""
    df.write.mode("overwrite").parquet(path)
    published = df.sparkSession.read.parquet(path)
    if name:
        published.createOrReplaceTempView(name)
    return published


def export_json(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, nulls kept. The file committer makes
    the output appear whole or not at all."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def write_state(tables: dict[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """Write several tables as one new state under ``run_dir`` and return
    them read back. A marker written last tells readers the state is whole.

    ``run_dir`` must be a new folder: the tables being written may be
    computed from the previous state, which is never overwritten.
    """
    spark = next(iter(tables.values())).sparkSession
    out = {}

    def write(item):
        name, df = item
        df.write.mode("errorifexists").parquet(f"{run_dir}/{name}")

    # The tables are independent jobs; submitting them together lets the
    # scheduler run them side by side. Any failure surfaces here, before the
    # marker is written.
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(write, tables.items()))
    spark.createDataFrame([(len(tables),)], "tables int").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{run_dir}/{STATE_MARKER}")
    for name in tables:
        out[name] = spark.read.parquet(f"{run_dir}/{name}")
    return out

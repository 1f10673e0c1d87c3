"""Shared pieces of the streaming loaders.

Every loader reads landed Parquet files as a file stream and handles each
micro-batch in ``foreachBatch``. A batch writes only into folders tagged with
its batch id (``epoch=<id>``), replacing them if the batch is re-run after a
restart, and reads earlier state only from smaller ids. Together with the
stream's checkpoint this makes a stop at any point and a restart give the
same final tables as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.sinks import read_if_exists
from replenish.sources.tables import SCHEMAS

EPOCH = "epoch"


def file_stream(spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of table ``name`` at ``path``.

    ``path`` may be a folder of files or a single ``.parquet`` file; a single
    file is matched through a one-character glob, because a file stream
    needs a folder to watch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Write ``df`` as the ``epoch`` partition of ``path``, replacing only
    that partition (a re-run batch overwrites its own earlier attempt)."""
    (
        df.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def read_before(spark: SparkSession, path: str, epoch: int) -> DataFrame | None:
    """Rows written by batches before ``epoch`` (None when there are none)."""
    df = read_if_exists(spark, path)
    if df is None:
        return None
    return df.filter(F.col(EPOCH) < F.lit(epoch))


def latest_epoch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The largest batch id written under ``path`` (below ``before``)."""
    df = read_if_exists(spark, path)
    if df is None:
        return None
    if before is not None:
        df = df.filter(F.col(EPOCH) < F.lit(before))
    row = df.agg(F.max(EPOCH).alias("e")).first()
    return row["e"] if row else None


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replenish.runtime import new_run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str, *, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint directory and
    read it back: later steps see the same rows, and a lost executor costs only
    the tasks it ran.

    Writers and readers hold up to a whole row group in memory. With ``large_rows``, for
    rows of a megabyte or so, a group ends after a few of them instead of a hundred or more.
    """
    path = new_run_dir(df.sparkSession, job)
    writer = df.write.option("compression", "zstd")
    if large_rows:
        writer = writer.option("parquet.block.size", 8 << 20).option("parquet.page.size.row.check.min", 1)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

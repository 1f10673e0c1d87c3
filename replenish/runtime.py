"""Where jobs keep intermediate and published data.

Jobs write only under the session's checkpoint directory
(``spark.checkpoint.dir``), which on a cluster names a folder every executor
can reach. On a local master a fresh temporary folder is created when the
setting is missing, since one machine is the whole cluster there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised on a cluster session without ``spark.checkpoint.dir``."""


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating one in local mode."""
    found = _configured_dir(spark)
    if found:
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder shared by all executors"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="replenish-ckpt-"))
    return spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for the tables a job writes (the checkpoint directory)."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    return f"{work_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder and read it back.

    Later steps see the same rows however often they come back to them, a lost
    executor costs only its own tasks, and the next call computes anew, unlike
    with a cached plan, which Spark would go on using after the tables changed.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

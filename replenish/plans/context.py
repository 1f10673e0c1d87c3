"""What every job needs: the tables folder and the business day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.sources.tables import Tables


def business_day(stock_levels: DataFrame) -> dt.date:
    """The business day of the stored data: the newest stock snapshot date.

    The plan is built for the day whose stock was last published, so a past
    day is replayed by passing ``as_of`` explicitly instead of reading the
    clock. One aggregated value comes back to the driver.
    """
    day = stock_levels.agg(F.max("snapshot_date").alias("d")).first()["d"]
    if day is None:
        raise ValueError("no stock snapshot stored: pass as_of explicitly")
    return day


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


class Context:
    """Tables of one folder plus the business day of the run."""

    def __init__(self, spark: SparkSession, tables_dir: str, as_of=None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self._as_of = as_date(as_of) if as_of is not None else None

    def replaced(self, as_of=None, **tables: DataFrame) -> "Context":
        """The same run with some tables replaced by newer versions."""
        ctx = Context.__new__(Context)
        ctx.spark = self.spark
        ctx.tables = self.tables.replaced(**tables)
        ctx._as_of = as_date(as_of) if as_of is not None else self._as_of
        return ctx

    @property
    def as_of(self) -> dt.date:
        if self._as_of is None:
            self._as_of = business_day(self.tables.stock_levels)
        return self._as_of

    @property
    def yesterday(self) -> dt.date:
        return self.as_of - dt.timedelta(days=1)

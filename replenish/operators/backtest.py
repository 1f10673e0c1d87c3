"""Testing the purchase plan's demand projection on past months.

Units between two days are the difference of two running totals. The days differ from row
to row, so each row asks for its totals by adding marks to its SKU's days: one pass over
the SKU-days answers all of them, and no part of the history is copied per month or product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import DEMAND_WINDOW_DAYS, HISTORY_MONTHS
from replenish.functions import key

#: Running totals of fractions differ in their last digits only.
_DIGITS = 6


def totals_up_to(daily: DataFrame, marks: DataFrame) -> DataFrame:
    """``marks`` (sku, date, other columns) with the units and selling days of their SKU up
    to their date, that day included, and its last sale by then.

    A SKU's window holds one row for each day with sales and its marks, however many sales
    there were.
    """
    sold = daily.select("sku", "date", F.col("units").alias("_units"), F.lit(0).alias("_mark"))
    asked = marks.withColumn("_mark", F.lit(1))
    order = Window.partitionBy("sku").orderBy("date", "_mark")
    order = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = F.when(F.col("_mark") == 0, F.col("date"))
    running = asked.unionByName(sold, allowMissingColumns=True).select(
        *marks.columns,
        "_mark",
        F.coalesce(F.sum("_units").over(order), F.lit(0.0)).alias("total"),
        F.count(day).over(order).alias("days"),
        F.max(day).over(order).alias("last_sale"),
    )
    return running.filter("_mark = 1").drop("_mark")


def demand_windows(daily: DataFrame, skus: DataFrame, days: list[dt.date]) -> DataFrame:
    """as_of, sku, units and last_sale of the demand window of each day, for the ``skus``
    that sold in it."""
    starts = F.explode(F.array(*[F.lit(d).cast("date") for d in days]))
    asked = skus.select("sku", starts.alias("as_of")).withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1))))
    before = F.date_sub("as_of", DEMAND_WINDOW_DAYS + 1)
    asked = asked.withColumn("date", F.when(F.col("sign") == 1, F.col("as_of")).otherwise(before))
    found = totals_up_to(daily, asked).groupBy("as_of", "sku")
    found = found.agg(
        F.round(F.sum(F.col("sign") * F.col("total")), _DIGITS).alias("units"),
        F.sum(F.col("sign") * F.col("days")).alias("days"),
        F.max("last_sale").alias("last_sale"),
    )
    return found.filter("days > 0").drop("days")


def monthly_at_month_starts(daily: DataFrame, days: list[dt.date]) -> DataFrame:
    """as_of, sku, year, month and units of the history that counts on each day, all of
    them first days of a month.

    Only such a day itself belongs to an unfinished month, so all windows are made of the
    same monthly totals and of the sales of first days.
    """
    if any(d.day != 1 for d in days):
        raise ValueError("the days must be the first of a month")
    month = F.trunc("date", "month")
    totals = daily.filter(F.col("sku").isNotNull() & F.col("date").isNotNull())
    # dealt by SKU, so that later sums per SKU need no shuffle of the copies for each day
    totals = totals.repartition("sku").groupBy("sku", month.alias("start")).agg(
        F.sum("units").alias("units"),
        F.sum(F.when(F.col("date") == month, F.col("units"))).alias("first_day"),
    )
    starts = F.array(*[F.lit(d).cast("date") for d in days])
    counts = F.filter(
        starts,
        lambda d: (F.col("start") >= F.add_months(d, -HISTORY_MONTHS)) & (F.col("start") <= d),
    )
    rows = totals.select("*", F.explode(counts).alias("as_of"))
    own = F.when(F.col("start") == F.col("as_of"), F.col("first_day")).otherwise(F.col("units"))
    rows = rows.select(
        "as_of", "sku", F.year("start").alias("year"), F.month("start").alias("month"), own.alias("units")
    )
    return rows.filter(F.col("units").isNotNull())


def projection_errors(
    projected: DataFrame, daily: DataFrame, bundle_parts: DataFrame, last_day: dt.date
) -> DataFrame:
    """as_of, supplier, sku, horizon_days, projected_units, actual_units and error of the
    ``projected`` rows whose whole horizon lies within the sales up to ``last_day``.

    Actual units are direct sales and those inside bundles, also of parts that never sell
    alone.
    """
    horizon = F.col("lead_time_days") + F.col("safety_days")
    rows = projected.select(
        "as_of",
        "supplier",
        "sku",
        horizon.alias("horizon_days"),
        (F.col("projected_rate") * horizon).alias("projected_units"),
        F.date_add("as_of", horizon.cast("int")).alias("until"),
    ).filter((F.col("horizon_days") > 0) & (F.col("until") <= F.lit(last_day).cast("date")))
    parts = bundle_parts.select(
        key("component_sku").alias("sku"),
        key("bundle_sku").alias("sold_as"),
        F.coalesce("units", F.lit(0.0)).alias("each"),
    )
    bundled = rows.select("as_of", "sku", "until").join(parts, "sku")
    direct = rows.select("as_of", "sku", "until", F.col("sku").alias("sold_as"), F.lit(1.0).alias("each"))
    ends = F.explode(
        F.array(
            F.struct(F.col("until").alias("date"), F.lit(1).alias("sign")),
            F.struct(F.col("as_of").alias("date"), F.lit(-1).alias("sign")),
        )
    )
    asked = direct.unionByName(bundled).select("as_of", F.col("sku").alias("part"), "sold_as", "each", ends.alias("end"))
    asked = asked.select("as_of", "part", F.col("sold_as").alias("sku"), "each", "end.*")
    actual = totals_up_to(daily, asked).groupBy("as_of", F.col("part").alias("sku"))
    units = F.sum(F.col("each") * F.col("sign") * F.col("total"))
    actual = actual.agg(F.round(units, _DIGITS).alias("actual_units"))
    return rows.drop("until").join(actual, ["as_of", "sku"]).select(
        "as_of",
        "supplier",
        "sku",
        "horizon_days",
        "projected_units",
        "actual_units",
        (F.col("projected_units") - F.col("actual_units")).alias("error"),
    )

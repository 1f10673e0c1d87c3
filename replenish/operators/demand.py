"""Demand estimation: velocity, trailing and bundle demand, seasonality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import DEMAND_WINDOW_DAYS, HISTORY_MONTHS, HORIZON_MONTHS
from replenish.functions import key, round_half_away


def _date(d) -> F.Column:
    return F.lit(d).cast("date")


def daily_sales(sales: DataFrame) -> DataFrame:
    """Per SKU key and day: all units sold (any type and sign) and the units
    and line count of staged non-quote lines (date, SKU, positive quantity).

    Every demand measure is a sum or a count over days, so the sales are read
    and reduced once to SKU-days. The aggregation is partial on the map side,
    so a best-selling SKU leaves each task as one row per day.
    """
    staged = (
        F.col("date").isNotNull()
        & F.col("sku").isNotNull()
        & (F.col("quantity") > 0)
        & ~F.coalesce(F.col("is_quote"), F.lit(False))
    )
    return sales.groupBy(key("sku").alias("sku"), F.col("date")).agg(
        F.sum("quantity").alias("units"),
        F.sum(F.when(staged, F.col("quantity"))).alias("staged_units"),
        F.count_if(staged).alias("staged_lines"),
    )


SALES_DAY_SUMS = ("lines", "units", "sold_lines", "sold_units")


def sales_days(sales: DataFrame) -> DataFrame:
    """Per date and SKU key: all lines and their units, and those that were really sold (no
    quotes, positive quantities). Lines without a date or SKU are left out.

    All figures are sums, so those of two batches add up to those of both together.
    """
    sold = ~F.coalesce(F.col("is_quote"), F.lit(False)) & (F.col("quantity") > 0)
    dated = sales.filter(F.col("date").isNotNull() & F.col("sku").isNotNull())
    return dated.groupBy("date", key("sku").alias("sku")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.count_if(sold).alias("sold_lines"),
        F.coalesce(F.sum(F.when(sold, F.col("quantity"))), F.lit(0.0)).alias("sold_units"),
    )


def daily_from_sales_days(days: DataFrame) -> DataFrame:
    """``sales_days`` in the form that the demand measures read."""
    return days.select(
        "sku",
        "date",
        "units",
        F.when(F.col("sold_lines") > 0, F.col("sold_units")).alias("staged_units"),
        F.col("sold_lines").alias("staged_lines"),
    )


def velocity_from_daily(daily: DataFrame) -> DataFrame:
    """All-time velocity per SKU from the daily totals (staged, non-quote)."""
    rows = daily.filter(F.col("staged_lines") > 0)
    out = rows.groupBy("sku").agg(
        F.count(F.lit(1)).alias("selling_days"),
        F.sum("staged_units").alias("total_units"),
        F.min("date").alias("first_sale"),
        F.max("date").alias("last_sale"),
    )
    span = F.datediff("last_sale", "first_sale") + 1
    return out.withColumn(
        "daily_demand", round_half_away(F.col("total_units") / span, 2)
    )


def velocity_by_day(daily: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of ``marks`` (keyed by ``as_of`` and ``sku``, other columns kept)
    with the velocity over the staged non-quote sales dated up to ``as_of``.

    Each mark is placed among its SKU's selling days, after the sales of its
    own date, and takes the running totals at that point. Every SKU-day is
    read once however many days are asked for, the marks keep their own
    columns so nothing is joined back, and a SKU's window holds at most one
    row per calendar day plus its marks, whatever the sales volume of that
    SKU. A mark with no sale by then has no first or last sale, no units and
    no daily demand.
    """
    sold = daily.filter(F.col("staged_lines") > 0).select(
        "sku",
        "date",
        F.col("staged_units").alias("units"),
        F.lit(0).alias("mark"),
    )
    asked = marks.select(
        "*",
        F.col("as_of").alias("date"),
        F.lit(None).cast("double").alias("units"),
        F.lit(1).alias("mark"),
    )
    w = (
        Window.partitionBy("sku")
        .orderBy("date", "mark")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sale_date = F.when(F.col("mark") == 0, F.col("date"))
    running = asked.unionByName(sold, allowMissingColumns=True).select(
        *marks.columns,
        "mark",
        F.count(sale_date).over(w).alias("selling_days"),
        F.sum("units").over(w).alias("total_units"),
        F.min(sale_date).over(w).alias("first_sale"),
        F.max(sale_date).over(w).alias("last_sale"),
    )
    span = F.datediff("last_sale", "first_sale") + 1
    return (
        running.filter(F.col("mark") == 1)
        .drop("mark")
        .withColumn("daily_demand", round_half_away(F.col("total_units") / span, 2))
    )


def sales_velocity(staged_sales: DataFrame) -> DataFrame:
    """All-time velocity per SKU, quotes left out: selling days, units, first
    and last sale and the daily average over the span from the first to the
    last sale (so a single sale of 90 units gives 90 a day)."""
    return velocity_from_daily(daily_sales(staged_sales))


def window_sales(sales: DataFrame, as_of, days: int = DEMAND_WINDOW_DAYS) -> DataFrame:
    """Sales dated from ``as_of - days`` to ``as_of`` inclusive, any type and
    sign; later dates are ignored so past days replay."""
    return sales.filter(
        (F.col("date") >= F.date_sub(_date(as_of), days)) & (F.col("date") <= _date(as_of))
    )


def planning_sales(sales: DataFrame, as_of) -> DataFrame:
    """Sales in any window that the purchase plan of the business days looks at: recent
    demand, the monthly history and the previous calendar year."""
    ds = business_days(as_of)
    starts = (
        F.date_sub(_date(ds[0]), DEMAND_WINDOW_DAYS),
        F.add_months(_date(ds[0]), -HISTORY_MONTHS),
        _date(dt.date(ds[0].year - 1, 1, 1)),
    )
    return sales.filter((F.col("date") >= F.least(*starts)) & (F.col("date") <= _date(ds[-1])))


def business_days(as_of) -> list[dt.date]:
    """One business day or several, as a sorted list of dates."""
    if isinstance(as_of, (list, tuple, set)):
        return sorted({_as_date(d) for d in as_of})
    return [_as_date(as_of)]


def _tag_days(df: DataFrame, days, touches) -> DataFrame:
    """Give each row one copy per business day it counts for, in ``as_of``.

    ``touches(date, day)`` says whether a row dated ``date`` counts for
    ``day``. The days are a short literal list (the business days asked
    for), so this is an ``explode`` of an expression, not a join; with one
    day it is a plain filter. The rows are dealt by SKU before they are copied, so
    that sums per SKU need no shuffle of the copies.
    """
    if len(days) == 1:
        day = _date(days[0])
        return df.filter(touches(F.col("date"), day)).withColumn("as_of", day)
    arr = F.array(*[_date(d) for d in days])
    hits = F.filter(arr, lambda day: touches(F.col("date"), day))
    return df.repartition("sku").select("*", F.explode(hits).alias("as_of"))


def window_totals(sales: DataFrame, as_of, days: int = DEMAND_WINDOW_DAYS) -> DataFrame:
    """Per SKU key: units and last sale date in the demand window."""
    return window_totals_from_daily(daily_sales(sales), business_days(as_of), days)


def window_totals_from_daily(daily: DataFrame, as_of, days: int = DEMAND_WINDOW_DAYS) -> DataFrame:
    """Per business day and SKU: units and last sale in the window. Bundles
    and direct demand both start from this one row per day and SKU.

    The outer bounds of all windows are written as literals first, so they
    reach the Parquet scan below the daily aggregation.
    """
    ds = business_days(as_of)
    rows = daily.filter(
        (F.col("date") >= F.date_sub(_date(ds[0]), days)) & (F.col("date") <= _date(ds[-1]))
    )
    tagged = _tag_days(rows, ds, lambda date, d: (date >= F.date_sub(d, days)) & (date <= d))
    return tagged.groupBy("as_of", "sku").agg(
        F.sum("units").alias("units"), F.max("date").alias("last_sale")
    )


def bundle_demand(totals: DataFrame, bundle_parts: DataFrame) -> DataFrame:
    """Component units implied by the window's bundle sales, one level deep.

    Every bundle row counts (repeats twice, inactive bundles too); a component
    that is itself a bundle is not expanded. Because each bundle's sales are
    summed first, sum(quantity x units) becomes units x (summed quantity).
    """
    parts = bundle_parts.select(
        key("bundle_sku").alias("sku"),
        key("component_sku").alias("component_sku"),
        F.col("units"),
    )
    sold = totals.select("as_of", "sku", F.col("units").alias("sold"))
    return (
        sold.join(parts, "sku", "inner")
        .groupBy("as_of", "component_sku")
        .agg(F.sum(F.col("units") * F.col("sold")).alias("bundle_units"))
    )


def trailing_demand(
    totals: DataFrame, bundles: DataFrame, days: int = DEMAND_WINDOW_DAYS
) -> DataFrame:
    """Per SKU sold in the window: direct, bundle-derived and total units,
    daily rate and last sale. A SKU sold only inside bundles gets no row."""
    b = bundles.select("as_of", F.col("component_sku").alias("sku"), "bundle_units")
    out = totals.join(b, ["as_of", "sku"], "left").select(
        "as_of",
        "sku",
        F.col("units").alias("direct_units_90d"),
        F.coalesce(F.col("bundle_units"), F.lit(0.0)).alias("bundle_units_90d"),
        "last_sale",
    )
    units = F.col("direct_units_90d") + F.col("bundle_units_90d")
    return out.select(
        "as_of",
        "sku",
        "direct_units_90d",
        "bundle_units_90d",
        units.alias("units_90d"),
        (units / F.lit(float(days))).alias("daily_rate"),
        "last_sale",
    )


def monthly_sales(sales: DataFrame, as_of, months: int = HISTORY_MONTHS) -> DataFrame:
    """Units per SKU, year and month from ``as_of - months`` to ``as_of``;
    direct sales only (bundles are not expanded), every type counts."""
    return monthly_from_daily(daily_sales(sales), business_days(as_of), months)


def monthly_from_daily(daily: DataFrame, as_of, months: int = HISTORY_MONTHS) -> DataFrame:
    ds = business_days(as_of)
    rows = daily.filter(
        F.col("sku").isNotNull()
        & (F.col("date") >= F.add_months(_date(ds[0]), -months))
        & (F.col("date") <= _date(ds[-1]))
    )
    tagged = _tag_days(
        rows, ds, lambda date, d: (date >= F.add_months(d, -months)) & (date <= d)
    )
    return tagged.groupBy(
        "as_of", "sku", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(F.sum("units").alias("units"))


def monthly_baseline(monthly: DataFrame) -> DataFrame:
    """Mean monthly units since 1 January of the year before the business
    day, over months that had sales; only positive means are kept."""
    return (
        monthly.filter(F.col("year") >= F.year("as_of") - 1)
        .groupBy("as_of", "sku")
        .agg(F.avg("units").alias("baseline"))
        .filter(F.col("baseline") > 0)
    )


def seasonal_index(monthly: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per SKU and calendar month: the latest year's units in that month over
    the SKU's baseline (the unfinished current month counts as it is)."""
    latest = monthly.groupBy("as_of", "sku", "month").agg(
        F.max_by("units", "year").alias("units")
    )
    return latest.join(baseline, ["as_of", "sku"], "inner").select(
        "as_of", "sku", "month", F.try_divide(F.col("units"), F.col("baseline")).alias("index")
    )


def horizon_factor(base: DataFrame, index: DataFrame) -> DataFrame:
    """Mean seasonal index over the calendar months that the replenishment
    horizon (lead time plus safety days from the business day) touches, at
    most 12; a month without an index counts as 1."""
    horizon_end = F.date_add(
        F.col("as_of"), (F.col("lead_time_days") + F.col("safety_days")).cast("int")
    )
    later = 12 * (F.year(horizon_end) - F.year("as_of")) + F.month(horizon_end) - F.month("as_of")
    terms = ["as_of", "sku", "lead_time_days", "safety_days"]
    rows = (
        base.select(*terms, F.least(later + 1, F.lit(HORIZON_MONTHS)).alias("months"))
        .filter(F.col("lead_time_days").isNotNull() & F.col("safety_days").isNotNull() & (F.col("months") > 0))
        .repartition("as_of", "sku")
        .distinct()
    )
    touched = (F.col("month") - F.month("as_of") + 12) % 12 < F.col("months")
    touched = F.when(touched, F.col("index"))
    # each month has one index at most; adding them in calendar order gives the same last
    # digit in every run
    by_month = [F.max(F.when(F.col("month") == m, touched)) for m in range(1, 13)]
    total = sum((F.coalesce(index_of, F.lit(0.0)) for index_of in by_month), F.lit(0.0))
    # months without an index add 1 each, so only those with one are joined
    total = total + F.col("months") - F.count(touched)
    joined = rows.join(index, ["as_of", "sku"], "left")
    return (
        joined.groupBy(*terms, "months")
        .agg((total / F.col("months")).alias("seasonal_factor"))
        .drop("months")
    )


def prior_year_peak(sales: DataFrame, as_of) -> DataFrame:
    """Each SKU's best month of the previous calendar year (ties to the
    earlier month)."""
    return peak_from_daily(daily_sales(sales), business_days(as_of))


def peak_from_daily(daily: DataFrame, as_of) -> DataFrame:
    """The years are written as a date range so the filter reaches the scan."""
    ds = business_days(as_of)
    first, last = ds[0].year - 1, ds[-1].year - 1
    rows = daily.filter(
        F.col("sku").isNotNull()
        & (F.col("date") >= _date(dt.date(first, 1, 1)))
        & (F.col("date") <= _date(dt.date(last, 12, 31)))
    )
    tagged = _tag_days(rows, ds, lambda date, d: F.year(date) == F.year(d) - 1)
    per_month = tagged.groupBy("as_of", "sku", F.month("date").alias("month")).agg(
        F.sum("units").alias("units")
    )
    return _best_month(per_month)


def peak_from_monthly(monthly: DataFrame) -> DataFrame:
    """The same from the monthly history, which reaches back past the start of last year."""
    return _best_month(monthly.filter(F.col("year") == F.year("as_of") - 1))


def _best_month(per_month: DataFrame) -> DataFrame:
    best = per_month.groupBy("as_of", "sku").agg(
        F.max(F.struct(F.col("units"), (-F.col("month")).alias("neg_month"))).alias("b")
    )
    return best.select(
        "as_of",
        "sku",
        (-F.col("b.neg_month")).cast("int").alias("peak_month"),
        F.col("b.units").alias("peak_units"),
    )


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))

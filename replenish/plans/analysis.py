"""Analysis jobs over the stored tables."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from replenish.functions import key
from replenish.operators import analysis, backtest
from replenish.plans.context import Context
from replenish.plans.planning import PlanChain
from replenish.runtime import stored


def overstock_report(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Products stocked beyond their demand and the money tied up in them."""
    return analysis.overstock_report(PlanChain(Context(spark, tables_dir, as_of)).classified)


def stockout_forecast(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The day each selling product runs out, open orders included."""
    ctx = Context(spark, tables_dir, as_of)
    t = ctx.tables
    arrivals = analysis.expected_arrivals(t.purchase_orders, t.order_lines, ctx.as_of)
    return analysis.stockout_forecast(PlanChain(ctx).projected, arrivals, ctx.as_of)


def supplier_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real days from order to invoice beside each supplier's planned lead time."""
    t = Context(spark, tables_dir).tables
    return analysis.supplier_lead_times(t.invoice_ledger, t.supplier_terms)


def stock_movement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock changes between snapshots, explained by sales and returns."""
    t = Context(spark, tables_dir).tables
    return analysis.stock_movement_reconciliation(t.stock_levels, t.raw_sales, t.returns)


class MonthStartChain(PlanChain):
    """The plan's steps for many first days of a month at once, from running and monthly
    totals instead of one copy of the sales for each day."""

    @cached_property
    def window_totals(self) -> DataFrame:
        bundles = self.t.bundle_parts.select(key("bundle_sku").alias("sku"))
        asked = self.t.products.select(key("sku").alias("sku")).union(bundles).distinct()
        return backtest.demand_windows(self.daily, asked, self.days)

    @cached_property
    def monthly(self) -> DataFrame:
        return backtest.monthly_at_month_starts(self.daily, self.days)


def month_starts(last_day: dt.date, months: int = 12) -> list[dt.date]:
    """The first days of the ``months`` months before the one of ``last_day``."""
    at = last_day.year * 12 + last_day.month - 1
    return [dt.date((at - i) // 12, (at - i) % 12 + 1, 1) for i in range(months, 0, -1)]


def demand_forecast_backtest(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The projected units of each month's start in the past year against the units sold
    over the same horizon, per product."""
    ctx = Context(spark, tables_dir, as_of)
    daily = stored(PlanChain(ctx).daily.select("sku", "date", "units"), "sales-days")
    chain = MonthStartChain(ctx, days=month_starts(ctx.as_of), daily=daily)
    return backtest.projection_errors(chain.projected, daily, ctx.tables.bundle_parts, ctx.as_of)

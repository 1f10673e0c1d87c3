"""Planning jobs: staging, demand, the purchase plan, the traffic light and
the reports built on the plan.

``PlanChain`` wires the operators once; each job function of
``(spark, tables_dir)`` returns one of its DataFrames. Intermediate steps
share the chain, so Catalyst sees one plan per output and reuses identical
exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish import config as C
from replenish.operators import cleaning, demand, master_data, planning, reports, stock
from replenish.plans.context import Context
from replenish.plans.landing import LandingChain
from replenish.runtime import new_run_dir, stored
from replenish.sinks import publish_mart


class PlanChain:
    """Every step from the stored tables to the two marts.

    The steps are keyed by the business day ``as_of``. By default there is
    one day (``ctx.as_of``); ``days`` asks for several at once, each with the
    stock of its own snapshot and every window moved to it, in one plan.
    ``daily`` lets several chains share one cached SKU-day table.
    """

    def __init__(self, ctx: Context, days=None, daily: DataFrame | None = None):
        self.ctx = ctx
        self.t = ctx.tables
        self._days = days
        self._daily = daily

    @property
    def as_of(self):
        return self.ctx.as_of

    @cached_property
    def days(self) -> list:
        return demand.business_days(self._days if self._days is not None else self.as_of)

    @cached_property
    def sales(self) -> DataFrame:
        """Stored sales; every window cuts them at its business day itself."""
        return self.t.raw_sales

    @cached_property
    def stock_days(self) -> DataFrame:
        """Stock rows of the business days' snapshots."""
        return self.t.stock_levels.filter(
            F.col("snapshot_date").isin(*[F.lit(d).cast("date") for d in self.days])
        )

    @cached_property
    def today(self) -> DataFrame:
        return cleaning.stock_on(self.t.stock_levels, self.as_of)

    # staging -------------------------------------------------------------
    @cached_property
    def staged_sales(self) -> DataFrame:
        return cleaning.clean_sales(self.sales)

    @cached_property
    def staged_stock(self) -> DataFrame:
        return self.today.filter(F.col("sku").isNotNull() & (F.col("available") > 0))

    # stock roll-ups ------------------------------------------------------
    @cached_property
    def breakdown(self) -> DataFrame:
        return stock.stock_breakdown_by_day(self.stock_days)

    @cached_property
    def consolidated(self) -> DataFrame:
        return stock.stock_consolidated(self.today)

    @cached_property
    def positive_totals(self) -> DataFrame:
        return stock.stock_positive_totals(self.staged_stock)

    # demand --------------------------------------------------------------
    @cached_property
    def daily(self) -> DataFrame:
        """Sales reduced once to SKU-days; every demand measure reads this."""
        if self._daily is not None:
            return self._daily
        return demand.daily_sales(self.sales)

    @cached_property
    def window_totals(self) -> DataFrame:
        return demand.window_totals_from_daily(self.daily, self.days)

    @cached_property
    def bundle_demand(self) -> DataFrame:
        return demand.bundle_demand(self.window_totals, self.t.bundle_parts)

    @cached_property
    def trailing_demand(self) -> DataFrame:
        return demand.trailing_demand(self.window_totals, self.bundle_demand)

    @cached_property
    def velocity(self) -> DataFrame:
        return demand.velocity_from_daily(self.daily)

    @cached_property
    def monthly(self) -> DataFrame:
        return demand.monthly_from_daily(self.daily, self.days)

    @cached_property
    def baseline(self) -> DataFrame:
        return demand.monthly_baseline(self.monthly)

    @cached_property
    def seasonal_index(self) -> DataFrame:
        return demand.seasonal_index(self.monthly, self.baseline)

    @cached_property
    def peak(self) -> DataFrame:
        return demand.peak_from_daily(self.daily, self.days)

    def store_months(self) -> None:
        """Store the monthly history, so that the seasonal index and last year's peak both
        start from it. A SKU's months lie in one file, which keeps later sums per SKU small."""
        by_sku = self.daily.repartition("sku")
        self.monthly = stored(demand.monthly_from_daily(by_sku, self.days), "sku-months")
        self.peak = demand.peak_from_monthly(self.monthly)

    # planning ------------------------------------------------------------
    @cached_property
    def base(self) -> DataFrame:
        return planning.planning_base(
            self.t.products,
            self.trailing_demand,
            self.t.product_sources,
            self.t.supplier_terms,
            self.breakdown,
            self.days,
        )

    @cached_property
    def factor(self) -> DataFrame:
        terms = planning.planned_terms(
            self.t.products, self.t.product_sources, self.t.supplier_terms, self.days
        )
        return demand.horizon_factor(terms, self.seasonal_index)

    @cached_property
    def projected(self) -> DataFrame:
        return planning.project_replenishment(self.base, self.factor)

    @cached_property
    def classified(self) -> DataFrame:
        return planning.classify_stock_status(self.projected)

    @cached_property
    def proposals(self) -> DataFrame:
        """What to buy, without the rank and last year's peak that only the plan shows."""
        return self.classified.withColumn("net_cost", planning.net_cost())

    @cached_property
    def ranked(self) -> DataFrame:
        return planning.supplier_sales_rank(self.classified)

    @cached_property
    def dated_plan(self) -> DataFrame:
        """The plan of every business day, with ``as_of``."""
        return planning.purchase_plan(self.ranked, self.peak)

    @cached_property
    def plan(self) -> DataFrame:
        return self.dated_plan.drop("as_of")

    @cached_property
    def traffic_light(self) -> DataFrame:
        return planning.stock_traffic_light(
            self.positive_totals, self.velocity, self.t.product_sources, self.t.supplier_terms
        )


def _chain(spark: SparkSession, tables_dir: str, as_of=None) -> PlanChain:
    return PlanChain(Context(spark, tables_dir, as_of))


def _plan_chain(ctx: Context, days=None) -> PlanChain:
    """The steps up to the purchase plan, which read the sales once: all demand measures
    start from stored SKU-days."""
    asked = demand.business_days(days if days is not None else ctx.as_of)
    daily = demand.daily_sales(demand.planning_sales(ctx.tables.raw_sales, asked))
    return PlanChain(ctx, days=asked, daily=stored(daily, "sku-days"))


# staging ---------------------------------------------------------------------


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored sales with a date, a SKU and a positive quantity."""
    return _chain(spark, tables_dir).staged_sales


def clean_stock(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The business day's stock rows with a SKU and positive available units."""
    return _chain(spark, tables_dir, as_of).staged_stock


def quality_checks(ctx: Context, returns: DataFrame | None = None) -> DataFrame:
    """The seven not-null checks over staged sales, stock and returns."""
    chain = PlanChain(ctx)
    if returns is None:
        returns = LandingChain(ctx).return_lines
    return cleaning.not_null_report(
        {
            "stg_sales": chain.staged_sales,
            "stg_stock": chain.staged_stock,
            "stg_returns": cleaning.clean_returns(returns),
        }
    )


def quality_gate_checks(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One row per not-null check with its failing rows and verdict."""
    return quality_checks(Context(spark, tables_dir, as_of))


# stock -----------------------------------------------------------------------


def stock_consolidated(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The day's stock per SKU across accounts and warehouses."""
    return _chain(spark, tables_dir, as_of).consolidated


def stock_breakdown(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The day's available stock per SKU with its warehouse list."""
    return _chain(spark, tables_dir, as_of).breakdown.drop("snapshot_date")


def stock_positive_totals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The day's positive stock per SKU, for the traffic light."""
    return _chain(spark, tables_dir, as_of).positive_totals


# demand ----------------------------------------------------------------------


def sales_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time velocity per SKU, quotes left out."""
    return demand.sales_velocity(cleaning.clean_sales(Context(spark, tables_dir).tables.raw_sales))


def bundle_demand(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Component units from the last 90 days of bundle sales."""
    return _chain(spark, tables_dir, as_of).bundle_demand.drop("as_of")


def trailing_demand(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per SKU sold in the last 90 days: direct, bundle and total units."""
    return _chain(spark, tables_dir, as_of).trailing_demand.drop("as_of")


def monthly_sales(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Units per SKU and calendar month over the last 24 months."""
    return _chain(spark, tables_dir, as_of).monthly.drop("as_of")


def monthly_baseline(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Mean monthly units since 1 January of last year."""
    return _chain(spark, tables_dir, as_of).baseline.drop("as_of")


def seasonal_index(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Seasonal index per SKU and calendar month."""
    return _chain(spark, tables_dir, as_of).seasonal_index.drop("as_of")


def horizon_factor(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Mean seasonal index over each product's replenishment horizon."""
    return _chain(spark, tables_dir, as_of).factor.drop("as_of")


def prior_year_peak(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each SKU's best month of the previous calendar year."""
    return _chain(spark, tables_dir, as_of).peak.drop("as_of")


# planning --------------------------------------------------------------------


def planning_base(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One row per active product with supplier, stock, demand and terms."""
    return _chain(spark, tables_dir, as_of).base.drop("as_of")


def project_replenishment(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Projected demand, units to order and days of stock per product."""
    return _chain(spark, tables_dir, as_of).projected.select(
        "sku", "seasonal_factor", "projected_rate", "units_to_order", "days_of_stock"
    )


def classify_stock_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Status and purchase priority per product."""
    return _chain(spark, tables_dir, as_of).classified.select("sku", "status", "priority")


def supplier_sales_rank(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Rank of each product within its supplier by 90-day units."""
    return _chain(spark, tables_dir, as_of).ranked.select("sku", "supplier", "sales_rank")


def purchase_plan(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The purchase plan, computed but not published."""
    return _plan_chain(Context(spark, tables_dir, as_of)).plan


def _proposals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return _plan_chain(Context(spark, tables_dir, as_of)).proposals


def build_purchase_plan(
    spark: SparkSession, tables_dir: str, as_of=None, publish_to: str | None = None
) -> DataFrame:
    """Build and publish the purchase plan once the quality checks pass and the
    master data has no duplicate keys.

    The plan replaces the published table whole (by default a new folder
    under the session's checkpoint directory) and the published rows are
    returned.
    """
    ctx = Context(spark, tables_dir, as_of)
    master_data.require_unique_keys(ctx.tables)
    cleaning.require_passed(quality_checks(ctx))
    plan = _plan_chain(ctx).plan
    path = publish_to or f"{new_run_dir(spark, 'purchase_plan')}/purchase_plan"
    return publish_mart(plan, path, "purchase_plan")


def build_stock_traffic_light(
    spark: SparkSession, tables_dir: str, as_of=None, publish_to: str | None = None
) -> DataFrame:
    """Build and publish the stock traffic light; the published rows are
    returned."""
    chain = _chain(spark, tables_dir, as_of)
    master_data.require_unique_keys(chain.t)
    light = chain.traffic_light
    path = publish_to or f"{new_run_dir(spark, 'stock_traffic_light')}/stock_traffic_light"
    return publish_mart(light, path, "stock_traffic_light")


def master_data_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate keys, which stop the planning tables, and broken references."""
    return master_data.audit(Context(spark, tables_dir).tables)


# reports on the plan -----------------------------------------------------------


def critical_shortages(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Products that run out before a new order could arrive."""
    return reports.critical_shortages(_proposals(spark, tables_dir, as_of))


def supplier_order_proposals(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per supplier, the order the plan proposes."""
    return reports.supplier_order_proposals(_proposals(spark, tables_dir, as_of))


def supplier_sku_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Plan rows per supplier."""
    chain = _chain(spark, tables_dir, as_of)
    return reports.supplier_sku_counts(
        planning.planned_terms(chain.t.products, chain.t.product_sources, chain.t.supplier_terms, chain.days)
    )


def purchase_catalog(
    spark: SparkSession, tables_dir: str, supplier: str = C.NO_SUPPLIER, as_of=None
) -> DataFrame:
    """One supplier's plan rows in buying order."""
    return reports.purchase_catalog(_proposals(spark, tables_dir, as_of), supplier)


def purchase_catalog_export(
    spark: SparkSession, tables_dir: str, supplier: str = C.ALL_SUPPLIERS, as_of=None
) -> DataFrame:
    """The order-generation payload: ordered JSON objects of plan rows."""
    chain = _plan_chain(Context(spark, tables_dir, as_of))
    # ranks are counted within a supplier, so the others' rows go first
    ranked = planning.supplier_sales_rank(reports.for_supplier(chain.classified, supplier))
    return reports.purchase_catalog_json(planning.purchase_plan(ranked, chain.peak), supplier)


def supplier_terms_audit(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Suppliers whose missing or implausible terms hold back planning."""
    chain = _chain(spark, tables_dir, as_of)
    return reports.supplier_terms_audit(chain.base, chain.t.product_sources, chain.t.supplier_terms)


def catalog_with_on_order(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Plan rows with the units already on order beside the suggestion."""
    ctx = Context(spark, tables_dir, as_of)
    on_order = reports.on_order_units(ctx.tables.purchase_orders, ctx.tables.order_lines)
    return reports.catalog_with_on_order(_plan_chain(ctx).proposals, on_order)


def purchase_plan_week_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The purchase plan of every stored stock day, as it was on that day.

    Each day's plan uses that snapshot as its stock and moves every window to
    that day; sales after it are ignored. All days are one plan: each sales
    day is counted for the business days whose windows it falls in, and
    ranks are numbered per day and supplier. The days are the distinct
    snapshot dates (one value per stored day comes back to the driver).
    """
    ctx = Context(spark, tables_dir)
    days = [
        r["snapshot_date"]
        for r in ctx.tables.stock_levels.select("snapshot_date").distinct().collect()
    ]
    plan = _plan_chain(ctx, days).dated_plan
    return plan.select(
        "as_of", "sku", "stock", "projected_rate", "units_to_order", "status", "priority"
    )


def stock_traffic_light_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock traffic light of every stored stock day, as it was on that
    day: that day's positive stock, and velocity over the sales dated up to
    it (later sales are ignored), with ``as_of`` leading each row.

    Positive totals are one aggregation keyed by day and SKU; they are
    placed among the SKU-day sales totals and take velocity from a running
    window per SKU, so nothing is joined back and the cost grows with the
    stored days and SKUs, not with a copy of the sales per day.
    """
    return traffic_light_history(Context(spark, tables_dir))


def traffic_light_history(ctx: Context) -> DataFrame:
    """``stock_traffic_light_history`` over the tables of a run."""
    t = ctx.tables
    totals = stock.positive_totals_by_day(t.stock_levels)
    # only staged lines count for velocity, so the rest is dropped at the scan
    daily = demand.daily_sales(cleaning.clean_sales(t.raw_sales))
    with_velocity = demand.velocity_by_day(daily, totals)
    return planning.stock_traffic_light(
        with_velocity, None, t.product_sources, t.supplier_terms, by=("as_of",)
    )

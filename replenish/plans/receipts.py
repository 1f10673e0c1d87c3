"""Receipt detection jobs: from stock rises and new purchase invoices to
updated orders, lines and invoice ledger, written together as a new state."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.operators import receipts as R
from replenish.operators import stock
from replenish.plans.context import Context
from replenish.plans.landing import LandingChain
from replenish.runtime import new_run_dir
from replenish.sinks import write_state
from replenish.sources import landed

#: How a SKU's delivered units are credited to its open lines: the whole to each of them, or
#: shared among them, oldest order first.
EACH, FIFO = "each", "fifo"
STATE_TABLES = ("purchase_orders", "order_lines", "invoice_ledger")


class ReceiptChain:
    """Every step of one detection run for ``ctx.as_of``.

    The order state (orders, lines, ledger) and the purchase exports default
    to the stored tables; a replay passes the state a previous day left.

    The run decides between branches on global facts (any rise, any new
    invoice, any changed line) and then writes three tables, so the small
    intermediate results it keeps coming back to (rises, new invoices, open
    lines and their updates, at most one row per open line or rising SKU)
    are cached while ``caching`` is on, which only a run that writes its
    results and then calls ``release`` switches on.
    """

    def __init__(
        self,
        ctx: Context,
        purchase_orders: DataFrame | None = None,
        order_lines: DataFrame | None = None,
        invoice_ledger: DataFrame | None = None,
        purchase_exports: DataFrame | None = None,
        returns: DataFrame | None = None,
        policy: str = EACH,
    ):
        if policy not in (EACH, FIFO):
            raise ValueError(f"unknown policy {policy!r}; known are {EACH!r} and {FIFO!r}")
        self.policy = policy
        t = ctx.tables
        self.ctx = ctx
        self.orders = purchase_orders if purchase_orders is not None else t.purchase_orders
        self.lines = order_lines if order_lines is not None else t.order_lines
        self.ledger = invoice_ledger if invoice_ledger is not None else t.invoice_ledger
        self.exports = purchase_exports if purchase_exports is not None else t.purchase_exports
        self._returns = returns
        self.caching = False
        self._cached: list[DataFrame] = []

    def _kept(self, df: DataFrame) -> DataFrame:
        if self.caching:
            self._cached.append(df.persist())
        return df

    @property
    def as_of(self) -> dt.date:
        return self.ctx.as_of

    @cached_property
    def previous_day(self):
        return stock.previous_snapshot_day(self.ctx.tables.stock_levels, self.as_of)

    @cached_property
    def delta(self) -> DataFrame:
        return stock.stock_delta(self.ctx.tables.stock_levels, self.as_of, self.previous_day)

    @cached_property
    def returns(self) -> DataFrame:
        if self._returns is not None:
            return self._returns
        return LandingChain(self.ctx).return_lines

    @cached_property
    def rises(self) -> DataFrame:
        return self._kept(
            R.net_stock_rises(self.delta, self.returns, self.as_of - dt.timedelta(days=1))
        )

    @cached_property
    def latest_export(self) -> DataFrame:
        return landed.latest_purchase_export(self.exports)

    @cached_property
    def file_id(self) -> str | None:
        row = self.latest_export.select("file_id").first()
        return row["file_id"] if row else None

    @cached_property
    def invoices(self) -> DataFrame:
        return R.filter_purchase_invoices(self.latest_export)

    @cached_property
    def new_invoices(self) -> DataFrame:
        return self._kept(R.unprocessed_invoices(self.invoices, self.ledger))

    @cached_property
    def open_lines(self) -> DataFrame:
        return self._kept(R.open_order_lines(self.orders, self.lines))

    @cached_property
    def delivering_lines(self) -> DataFrame:
        return R.delivering_supplier_lines(self.open_lines, self.new_invoices)

    @cached_property
    def any_invoice(self) -> bool:
        return not self.new_invoices.isEmpty()

    @cached_property
    def any_rise(self) -> bool:
        return not self.rises.isEmpty()

    @cached_property
    def matches(self) -> DataFrame:
        return R.match_receipts(
            self.open_lines,
            self.new_invoices,
            self.rises,
            any_invoice=self.any_invoice,
            any_rise=self.any_rise,
        )

    @cached_property
    def applied(self) -> DataFrame:
        if self.policy == FIFO:
            return self._kept(self.applied_fifo)
        return self._kept(R.apply_receipts_each(self.matches))

    @cached_property
    def applied_fifo(self) -> DataFrame:
        return R.apply_receipts_fifo(self.matches)

    @cached_property
    def settled(self) -> DataFrame:
        return self._kept(R.settle_orders(self.lines, self.applied, shared=self.policy == FIFO))

    @cached_property
    def any_changed(self) -> bool:
        return not self.applied.filter(F.col("changed")).isEmpty()

    @cached_property
    def ledger_rows(self) -> DataFrame:
        touched = self.orders.join(R.touched_orders(self.applied), "order_id", "left_semi")
        return R.record_invoices(
            self.new_invoices,
            touched,
            file_id=self.file_id,
            processed_on=self.as_of,
            any_changed=self.any_changed,
        )

    def release(self) -> None:
        """Drop the cached intermediate results."""
        while self._cached:
            self._cached.pop().unpersist()

    def new_state(self) -> dict[str, DataFrame]:
        orders, lines = R.apply_settlement(self.orders, self.lines, self.settled)
        ledger = self.ledger.select(*self.ledger_rows.columns).unionByName(self.ledger_rows)
        return {"purchase_orders": orders, "order_lines": lines, "invoice_ledger": ledger}


def lines_with_state(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line with its order's state (one row per header of its id, null
    when the order is missing)."""
    return lines.join(orders.select("order_id", "state"), "order_id", "left").select(
        "order_id", "sku", "ordered", "received", "state"
    )


def _receipts(spark: SparkSession, tables_dir: str, as_of=None) -> ReceiptChain:
    return ReceiptChain(Context(spark, tables_dir, as_of))


def stock_delta(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per SKU, today's available stock minus the previous snapshot's; rises."""
    return _receipts(spark, tables_dir, as_of).delta


def net_stock_rises(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Stock rises net of yesterday's customer returns."""
    return _receipts(spark, tables_dir, as_of).rises.select(
        "sku", "stock_today", "stock_yesterday", "gross_rise", "returned", "net_rise"
    )


def filter_purchase_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spare-part invoices of allowed warehouses in the newest export."""
    return _receipts(spark, tables_dir).invoices


def unprocessed_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices of the newest export not yet in the ledger."""
    return _receipts(spark, tables_dir).new_invoices


def open_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of open purchase orders."""
    return _receipts(spark, tables_dir).open_lines


def delivering_supplier_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open lines whose supplier sent a new invoice."""
    return _receipts(spark, tables_dir).delivering_lines


def match_receipts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Units offered to each candidate open line."""
    return _receipts(spark, tables_dir, as_of).matches


def apply_receipts_each(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every matched line credited with its SKU's whole offer."""
    return _receipts(spark, tables_dir, as_of).applied.select(
        "order_id", "sku", "ordered", "received", "new_received", "changed"
    )


def apply_receipts_fifo(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Each SKU's offer shared among its lines, oldest order first."""
    return _receipts(spark, tables_dir, as_of).applied_fifo.select(
        "order_id", "sku", "ordered", "received", "new_received"
    )


def settle_orders(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Lines of touched orders with their new received counts and state."""
    return _receipts(spark, tables_dir, as_of).settled.select(
        "order_id", "sku", "ordered", "received", "state"
    )


def record_invoices(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Ledger rows of the invoices processed in this run."""
    return _receipts(spark, tables_dir, as_of).ledger_rows


def run_detection(chain: ReceiptChain, run_dir: str) -> dict[str, DataFrame]:
    """Write the new orders, lines and ledger together under ``run_dir``.

    The three global facts the run branches on (any rise, any new invoice,
    the newest export's file id) are independent one-row jobs, so they are
    submitted together first.
    """
    facts = (lambda: chain.any_rise, lambda: chain.any_invoice, lambda: chain.file_id)
    chain.caching = True
    try:
        with ThreadPoolExecutor(max_workers=len(facts)) as pool:
            list(pool.map(lambda fact: fact(), facts))
        return write_state(chain.new_state(), run_dir)
    finally:
        chain.release()


def detect_receipts(
    spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None, policy: str = EACH
) -> DataFrame:
    """Infer deliveries, update open orders, record processed invoices and
    return every line after the run with its order's state.

    No rise and no invoice changes nothing. The new state is written as a
    new version (by default under the session's checkpoint directory), so a
    rerun from the same prior state gives the same new state. With the policy
    ``"fifo"`` no more units are credited than arrived.
    """
    chain = ReceiptChain(Context(spark, tables_dir, as_of), policy=policy)
    state = run_detection(chain, out_dir or new_run_dir(spark, "detect_receipts"))
    return lines_with_state(state["purchase_orders"], state["order_lines"])


def stock_rise_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day stock rises for every pair of consecutive snapshots."""
    return stock.stock_rise_history(Context(spark, tables_dir).tables.stock_levels)


def approx_warehouse_sku_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct SKUs per warehouse and snapshot day."""
    return stock.approx_warehouse_sku_counts(Context(spark, tables_dir).tables.stock_levels)


def receipt_replay_week(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay detection for every stored snapshot day after the first, each
    day starting from the orders, lines and ledger the previous day left.

    Each day sees only the purchase exports created by the end of that day.
    Every day's state is written before the next day starts, which cuts the
    lineage: day ``n`` reads day ``n - 1`` from storage, not from its plan.
    Returns every line after each day, tagged with the day.
    """
    base = Context(spark, tables_dir)
    root = out_dir or new_run_dir(spark, "receipt_replay")
    days = [
        r["snapshot_date"]
        for r in base.tables.stock_levels.select("snapshot_date").distinct().orderBy("snapshot_date").collect()
    ]
    returns = LandingChain(base).return_lines
    state = {name: getattr(base.tables, name) for name in STATE_TABLES}
    out = None
    for day in days[1:]:
        exports = base.tables.purchase_exports.filter(
            F.col("file_created") < F.lit(day + dt.timedelta(days=1)).cast("timestamp")
        )
        chain = ReceiptChain(
            Context(spark, tables_dir, day),
            purchase_orders=state["purchase_orders"],
            order_lines=state["order_lines"],
            invoice_ledger=state["invoice_ledger"],
            purchase_exports=exports,
            returns=returns,
        )
        state = run_detection(chain, f"{root}/{day.isoformat()}")
        rows = lines_with_state(state["purchase_orders"], state["order_lines"]).select(
            F.lit(day).cast("date").alias("as_of"), "*"
        )
        out = rows if out is None else out.unionByName(rows)
    if out is None:  # a single stored day has no day before it
        out = lines_with_state(base.tables.purchase_orders, base.tables.order_lines).select(
            F.lit(None).cast("date").alias("as_of"), "*"
        ).limit(0)
    return out

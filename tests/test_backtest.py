"""The demand backtest against the purchase plan of each day, and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from replenish.operators import backtest, demand
from replenish.plans import analysis
from replenish.plans.context import Context
from replenish.plans.planning import PlanChain
from tests.builders import d, table


def test_projection_equals_the_plan_of_that_day(spark, tables_root):
    path = f"{tables_root}/sf0.001"
    rows = analysis.demand_forecast_backtest(spark, path).collect()
    sales = Context(spark, path).tables
    daily = {}
    for r in demand.daily_sales(sales.raw_sales).collect():
        daily.setdefault(r["sku"], []).append((r["date"], r["units"]))
    parts = {}
    for r in sales.bundle_parts.collect():
        parts.setdefault(r["component_sku"].strip().upper(), []).append((r["bundle_sku"].strip().upper(), r["units"] or 0))

    def units(sku, start, days):
        end = start + dt.timedelta(days)
        return sum(u for day, u in daily.get(sku, []) if day and start < day <= end)

    for day in (d("2025-10-01"), d("2026-06-01")):
        plan = PlanChain(Context(spark, path, day)).plan.filter("lead_time_days + safety_days > 0").collect()
        expected = {}
        for r in plan:
            horizon = r["lead_time_days"] + r["safety_days"]
            if day + dt.timedelta(horizon) <= d("2026-10-16"):
                actual = units(r["sku"], day, horizon)
                actual += sum(n * units(b, day, horizon) for b, n in parts.get(r["sku"], []))
                expected[r["sku"]] = (r["supplier"], horizon, r["projected_rate"] * horizon, actual)
        found = {r["sku"]: r for r in rows if r["as_of"] == day}
        assert found.keys() == expected.keys() and len(found) > 20
        for sku, (supplier, horizon, projected, actual) in expected.items():
            row = found[sku]
            assert (row["supplier"], row["horizon_days"]) == (supplier, horizon)
            assert row["projected_units"] == pytest.approx(projected, abs=1e-6)
            assert row["actual_units"] == pytest.approx(actual, abs=1e-6)
            assert row["error"] == pytest.approx(projected - actual, abs=1e-5)


def test_units_between_two_days(spark):
    """10 projected for 10 days; 3 sold directly and 2 bundles of 4, the first day left out."""
    days = [("A", d("2026-05-01"), 50.0), ("A", d("2026-05-02"), 1.0), ("A", d("2026-05-11"), 2.0), ("A", d("2026-05-12"), 9.0), ("BOX", d("2026-05-05"), 2.0)]
    daily = spark.createDataFrame(days, "sku string, date date, units double")
    rows = [(d("2026-05-01"), "S", sku, 7, 3, rate) for sku, rate in (("A", 1.0), ("C", 0.0))]
    projected = spark.createDataFrame(rows, "as_of date, supplier string, sku string, lead_time_days long, safety_days long, projected_rate double")
    parts = table(spark, "bundle_parts", [{"bundle_sku": "box ", "component_sku": "a", "units": 4.0}, {"bundle_sku": "BOX", "component_sku": "C"}])
    found = backtest.projection_errors(projected, daily, parts, d("2026-05-11")).collect()
    assert sorted(tuple(r)[2:] for r in found) == [("A", 10, 10.0, 11.0, -1.0), ("C", 10, 0.0, 0.0, 0.0)]
    assert backtest.projection_errors(projected, daily, parts, d("2026-05-10")).count() == 0


def test_month_starts():
    assert analysis.month_starts(d("2026-10-16"))[0] == d("2025-10-01")
    assert analysis.month_starts(d("2026-10-16"))[-1] == d("2026-09-01")

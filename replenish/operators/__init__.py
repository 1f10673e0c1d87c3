"""DataFrame-to-DataFrame steps of the replenishment pipeline.

- ``cleaning``: document classification, line building, deduplication,
  staging filters and the not-null checks.
- ``stock``: stock roll-ups and day-over-day rises.
- ``demand``: velocity, trailing and bundle demand, seasonality.
- ``planning``: the purchase plan and the stock traffic light.
- ``reports``: catalog, order summaries and on-order units.
- ``receipts``: delivery detection and order settlement.
- ``orders``: order creation, state changes, deletions and counted receipts.
- ``history``: repairs and audits over the stored sales history.
"""

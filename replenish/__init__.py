"""Inventory replenishment analytics on Spark.

The package turns a distributor's sales, returns, stock snapshots, product
master, supplier terms and purchase orders into the two planning tables a
buyer works from (the purchase plan and the stock traffic light), keeps
purchase orders current from stock rises and supplier invoices, and loads the
raw ERP landings that feed all of it.

Layout:

- ``functions``: column expressions shared by every job (join keys, rounding,
  lenient parsing) and skew-safe sequence numbering.
- ``sources``: typed readers for the stored tables and the landed ERP, stock
  and purchase-export files.
- ``operators``: DataFrame-to-DataFrame steps, one per piece of business logic.
- ``sinks``: idempotent appends, dated snapshot partitions, mart publishing,
  JSON export and versioned order state.
- ``plans``: the jobs a scheduler runs, each a function of
  ``(spark, tables_dir)`` that composes sources, operators and sinks.
- ``streaming``: Structured Streaming variants of the loaders.
"""

__version__ = "0.1.0"

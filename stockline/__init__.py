"""stockline: inventory and supply-chain analytics on Spark DataFrames.

The package computes, for every SKU at once, the figures an inventory team
reads: stock status and reorder queues, economic order quantities, ABC
classes, turnover, dashboard and report panels, a daily star schema, a stock
ledger that rejects overselling, data-quality splits, demand forecasts and
anomaly flags.  Everything is expressed with the DataFrame API so Catalyst
plans the joins, aggregations and scans; Python workers run only the ordered
ledger fold and the per-product model fits.

Layout:
    sources    explicit-schema readers for the operational tables and extract
    functions  Column -> Column building blocks (EOQ, status, labels, ...)
    operators  reusable relational pieces (dedupe, top-k, calendar spine,
               distributed running sums, ordered ledger fold, model kernels)
    plans      the analytic jobs, one function per result table
    streaming  Structured Streaming forms of the ledger, KPIs and star facts
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

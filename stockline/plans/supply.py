"""Supply planning: what to order by when, what the stock on hand has cost,
how much safety stock a product needs, and how punctual suppliers are.

Orders and movements are summed per product (and week or day) before they
meet the catalogue; the weekly plan is folded inside each product's row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions import core as fn
from stockline.operators.relational import once, sum_before
from stockline.sources.tables import Tables


def _lead_days(suppliers: DataFrame) -> DataFrame:
    """(supplier_id, lead_days), never negative."""
    return suppliers.select(F.col("id").alias("supplier_id"), F.greatest(F.coalesce("lead_days", F.lit(0)), F.lit(0)).alias("lead_days"))


def requirements_plan(products: DataFrame, suppliers: DataFrame, purchase_orders: DataFrame, as_of: dt.date = dt.date(2025, 12, 31),
                      weeks: int = 13) -> DataFrame:
    """Demand, deliveries, projected stock and new orders of every product, week by week after ``as_of``.

    A week that would end at or below the reorder point gets a planned order
    of the economic quantity, or of what is missing if that is more, so the
    closing stock never lies below the reorder point.  Deliveries due before
    the first week count in it; a null stock, reorder point or demand is 0.
    """
    first = as_of + dt.timedelta(days=1)
    due = purchase_orders.where(F.col("status").isin("approved", "in_transit") & (F.col("eta_date") < F.lit(first + dt.timedelta(days=7 * weeks))))
    week = F.greatest(F.lit(0), F.floor(F.datediff("eta_date", F.lit(first)) / 7)).cast("int")
    receipts = (due.groupBy("product_id", week.alias("week")).agg(fn.sum_long("quantity").alias("units"))
                .groupBy(F.col("product_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("receipts")))

    whole = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    cents = F.greatest(F.coalesce(F.col("demand_rate") * 100, F.lit(0)), F.lit(0)).cast("long")
    p = products.join(receipts, "id", "left").join(_lead_days(suppliers), "supplier_id", "left").select(
        "id", "receipts", F.coalesce("lead_days", F.lit(0)).alias("lead_days"), whole("current_stock").alias("stock"),
        whole("reorder_point").alias("least"), F.ceil(cents * 7 / F.lit(36500).cast("decimal(10,0)")).cast("long").alias("demand"),
        F.bround(fn.eoq("demand_rate", "ordering_cost", "holding_cost"), 0).cast("long").alias("eoq"))

    def next_week(state, k):
        received = F.coalesce(F.try_element_at("receipts", k), F.lit(0)).cast("long")
        available = state["closing"] + received - F.col("demand")
        missing = F.greatest(F.col("least") - available, F.lit(1))
        planned = F.when(available <= F.col("least"), F.greatest(F.coalesce("eoq", missing), missing)).otherwise(F.lit(0)).cast("long")
        row = F.struct(received.alias("receipts"), available.alias("available"), planned.alias("planned"))
        return F.struct((available + planned).alias("closing"), F.array_append(state["weeks"], row).alias("weeks"))

    start = F.struct(F.col("stock").alias("closing"),
                     F.array().cast("array<struct<receipts: bigint, available: bigint, planned: bigint>>").alias("weeks"))
    plan = F.aggregate(F.sequence(F.lit(0), F.lit(weeks - 1)), start, next_week)["weeks"]
    rows = p.select("id", "demand", "lead_days", F.posexplode(plan).alias("k", "w"))
    start_day = F.date_add(F.lit(first), F.col("k") * 7)
    return rows.select(
        F.col("id").alias("product_id"), start_day.alias("week_start"), "demand", "w.receipts", "w.available", "w.planned",
        (F.col("w.available") + F.col("w.planned")).alias("closing"),
        F.when(F.col("w.planned") > 0, F.date_sub(start_day, F.col("lead_days"))).alias("order_by"),
    )


def stock_at_cost(products: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Stock on hand at purchase cost, taken to come from the latest receipts.

    Receipts are the received orders with a quantity and a unit cost, newest
    first; each gives at most its quantity until the stock is covered.  Units
    that no receipt covers have no cost.
    """
    receipts = purchase_orders.where((F.col("status") == "received") & (F.col("quantity") > 0) & F.col("unit_cost").isNotNull()
                                     & F.col("product_id").isNotNull())
    receipts = receipts.select("id", "product_id", F.col("quantity").cast("long").alias("quantity"), "unit_cost", "updated_at")
    layers = sum_before(receipts, "quantity", "product_id", [F.desc("updated_at"), F.desc("id")], fn.utc_date("updated_at"))
    on_hand = products.select(F.col("id").alias("product_id"), F.greatest(F.coalesce("current_stock", F.lit(0)), F.lit(0)).cast("long").alias("on_hand"),
                              "unit_price")
    taken = F.least(F.col("quantity"), F.col("on_hand") - F.col("before"))
    used = layers.join(on_hand.drop("unit_price"), "product_id").withColumn("taken", taken).where("taken > 0")
    per = used.groupBy("product_id").agg(F.sum("taken").alias("covered"), F.count("*").alias("used"),
                                         F.sum(F.col("taken").cast("decimal(20,0)") * F.col("unit_cost")).alias("cost"))
    covered = F.coalesce("covered", F.lit(0))
    return on_hand.join(per, "product_id", "left").select(
        F.col("product_id").alias("id"), covered.alias("covered_units"), F.coalesce("used", F.lit(0)).alias("receipts_used"),
        fn.money(F.coalesce("cost", F.lit(0))).alias("cost_value"), (F.col("on_hand") - covered).alias("uncovered_units"),
        fn.money(F.coalesce(F.col("on_hand").cast("decimal(20,0)") * F.col("unit_price"), F.lit(0))).alias("list_value"),
    )


def safety_stock_levels(products: DataFrame, suppliers: DataFrame, movements: DataFrame, as_of: dt.date = dt.date(2025, 12, 31),
                        days: int = 365, service_factor: float = 1.645) -> DataFrame:
    """Safety stock and reorder point for a service level, from each product's daily demand and lead time.

    Days without sales count as zero.  They need no rows: mean and deviation
    come from the exact sums of the daily demand and of its squares, so equal
    demand on every day gives a deviation of exactly 0.
    """
    m = movements.where(fn.day_range("created_at", as_of - dt.timedelta(days=days - 1), as_of) & (F.col("type") == "OUT") & (F.col("quantity") > 0))
    m = once(m.select("id", "product_id", "quantity", "created_at"))
    daily = m.groupBy("product_id", fn.utc_date("created_at").alias("day")).agg(F.sum("quantity").alias("units"))
    units = F.col("units").cast("decimal(18,0)")
    demand = daily.groupBy(F.col("product_id").alias("id")).agg(F.sum(units).alias("units"), F.sum(units * units).alias("squares"))
    p = products.select("id", "supplier_id", "reorder_point").join(demand, "id", "left").join(_lead_days(suppliers), "supplier_id", "left")
    total, squares = (F.coalesce(F.col(c), F.lit(0)).cast("decimal(38,0)") for c in ("units", "squares"))
    spread = (squares * F.lit(days) - total * total).cast("double")
    lead = F.coalesce("lead_days", F.lit(0))
    p = p.select("id", (total.cast("double") / days).alias("mean_daily"), (F.sqrt(spread) / days).alias("sd_daily"), lead.alias("lead_days"), "reorder_point")
    p = p.withColumn("safety_stock", F.lit(service_factor) * F.col("sd_daily") * F.sqrt("lead_days"))
    return p.select("id", "mean_daily", "sd_daily", "lead_days", "safety_stock",
                    (F.col("mean_daily") * F.col("lead_days") + F.col("safety_stock")).alias("needed_reorder_point"), "reorder_point")


def supplier_delivery_record(suppliers: DataFrame, purchase_orders: DataFrame, po_status_updates: DataFrame) -> DataFrame:
    """Measured lead time and punctuality of every supplier, beside the stated figures.

    An order is received at its first update to ``received`` that is not
    before its creation; the stored status and later updates do not matter.
    """
    updates = po_status_updates.where(F.col("status") == "received").select(F.col("po_id").alias("id"), "changed_at")
    received = (purchase_orders.select("id", "supplier_id", "eta_date", "created_at").join(updates, "id").where("changed_at >= created_at")
                .groupBy("id", "supplier_id", "eta_date", "created_at").agg(fn.utc_date(F.min("changed_at")).alias("day")))
    per = received.groupBy("supplier_id").agg(
        F.count("*").alias("received"), F.sum(F.datediff("day", fn.utc_date("created_at"))).alias("days"), F.count("eta_date").alias("due"),
        F.count(F.when(F.col("day") <= F.col("eta_date"), 1)).alias("on_time"))
    s = suppliers.select(F.col("id"), F.col("lead_days").alias("stated_lead_days"), F.col("reliability").alias("stated_reliability"))
    counted = {c: F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("received", "due", "on_time")}
    return s.join(per, s["id"] == per["supplier_id"], "left").select(
        "id", counted["received"], F.try_divide("days", "received").cast("double").alias("lead_days"), counted["due"], counted["on_time"],
        F.try_divide(F.col("on_time") * F.lit(100.0), F.col("due")).alias("reliability"), "stated_lead_days", "stated_reliability")


# ------------------------------------------------------------------- jobs

def requirements_plan_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return requirements_plan(t.products, t.suppliers, t.purchase_orders)


def stock_at_cost_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return stock_at_cost(t.products, t.purchase_orders)


def safety_stock_levels_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return safety_stock_levels(t.products, t.suppliers, t.movements)


def supplier_delivery_record_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return supplier_delivery_record(t.suppliers, t.purchase_orders, t.po_status_updates)


# ------------------------------------------------------- results stated in DuckDB SQL

REQUIREMENTS_PLAN_SQL = """
WITH RECURSIVE
r AS (SELECT product_id, greatest(0, CAST(floor((eta_date - DATE '2026-01-01') / 7) AS INTEGER)) AS k, sum(quantity) AS q
      FROM purchase_orders WHERE status IN ('approved', 'in_transit') AND eta_date < DATE '2026-01-01' + 91 GROUP BY ALL),
p AS (SELECT p.id, coalesce(current_stock, 0) AS stock, coalesce(reorder_point, 0) AS rop,
             CAST(ceil(greatest(coalesce(demand_rate, 0), 0) * 7 * 100 / 36500.0 - 1e-9) AS BIGINT) AS demand,
             greatest(coalesce(s.lead_days, 0), 0) AS lead,
             CASE WHEN demand_rate > 0 AND ordering_cost > 0 AND holding_cost > 0 THEN CAST(round_even(sqrt(
               2.0 * CAST(demand_rate AS DOUBLE) * CAST(ordering_cost AS DOUBLE) / CAST(holding_cost AS DOUBLE)), 0) AS BIGINT) END AS eoq
      FROM products p LEFT JOIN suppliers s ON s.id = p.supplier_id),
w AS (SELECT id, -1 AS k, CAST(0 AS HUGEINT) AS receipts, CAST(0 AS HUGEINT) AS available, CAST(0 AS HUGEINT) AS planned,
             CAST(stock AS HUGEINT) AS closing FROM p
      UNION ALL
      SELECT id, k, receipts, available, planned, available + planned FROM (
        SELECT *, CASE WHEN available <= rop THEN greatest(coalesce(eoq, 0), rop - available, 1) ELSE 0 END AS planned FROM (
          SELECT p.id, w.k + 1 AS k, coalesce(r.q, 0) AS receipts, w.closing + coalesce(r.q, 0) - p.demand AS available, p.rop, p.eoq
          FROM w JOIN p ON p.id = w.id LEFT JOIN r ON r.product_id = p.id AND r.k = w.k + 1 WHERE w.k < 12)))
SELECT p.id AS product_id, CAST(DATE '2026-01-01' + 7 * k AS DATE) AS week_start, demand, receipts, available, planned, closing,
       CASE WHEN planned > 0 THEN CAST(DATE '2026-01-01' + 7 * k - lead AS DATE) END AS order_by
FROM w JOIN p ON p.id = w.id WHERE k >= 0
"""

STOCK_AT_COST_SQL = """
WITH r AS (SELECT product_id, quantity, unit_cost, coalesce(sum(quantity) OVER (
             PARTITION BY product_id ORDER BY updated_at DESC, id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
           FROM purchase_orders WHERE status = 'received' AND quantity > 0 AND unit_cost IS NOT NULL),
p AS (SELECT id, greatest(coalesce(current_stock, 0), 0) AS on_hand, unit_price FROM products),
u AS (SELECT p.id, least(quantity, on_hand - before) AS taken, unit_cost FROM r JOIN p ON p.id = r.product_id WHERE on_hand > before),
a AS (SELECT id, sum(taken) AS covered, count(*) AS used, sum(taken * unit_cost) AS cost FROM u GROUP BY id)
SELECT p.id, CAST(coalesce(covered, 0) AS BIGINT) AS covered_units, coalesce(used, 0) AS receipts_used,
       CAST(coalesce(cost, 0) AS DECIMAL(18,2)) AS cost_value, CAST(on_hand - coalesce(covered, 0) AS BIGINT) AS uncovered_units,
       CAST(coalesce(on_hand * unit_price, 0) AS DECIMAL(18,2)) AS list_value
FROM p LEFT JOIN a ON a.id = p.id
"""

SAFETY_STOCK_LEVELS_SQL = """
WITH m AS (SELECT DISTINCT id, product_id, quantity, CAST(timezone('UTC', created_at) AS DATE) AS day FROM movements
           WHERE type = 'OUT' AND quantity > 0),
d AS (SELECT product_id, day, sum(quantity) AS y FROM m WHERE day BETWEEN DATE '2025-12-31' - 364 AND DATE '2025-12-31' GROUP BY ALL),
a AS (SELECT p.id, coalesce(sum(y), 0) AS s, coalesce(sum(y * y), 0) AS ss FROM products p LEFT JOIN d ON d.product_id = p.id GROUP BY p.id),
b AS (SELECT p.id, CAST(s AS DOUBLE) / 365 AS mean_daily, sqrt(CAST(365 * ss - s * s AS DOUBLE)) / 365 AS sd_daily,
             greatest(coalesce(v.lead_days, 0), 0) AS lead_days, reorder_point
      FROM a JOIN products p ON p.id = a.id LEFT JOIN suppliers v ON v.id = p.supplier_id)
SELECT id, mean_daily, sd_daily, lead_days, 1.645 * sd_daily * sqrt(lead_days) AS safety_stock,
       mean_daily * lead_days + 1.645 * sd_daily * sqrt(lead_days) AS needed_reorder_point, reorder_point
FROM b
"""

SUPPLIER_DELIVERY_RECORD_SQL = """
WITH o AS (SELECT o.id, any_value(o.supplier_id) AS supplier_id, any_value(eta_date) AS eta,
                  CAST(timezone('UTC', any_value(created_at)) AS DATE) AS made, CAST(timezone('UTC', min(changed_at)) AS DATE) AS got
           FROM purchase_orders o JOIN po_status_updates u ON u.po_id = o.id AND u.status = 'received' AND u.changed_at >= o.created_at
           GROUP BY o.id)
SELECT s.id, count(o.id) AS received, avg(got - made) AS lead_days, count(eta) AS due, count(*) FILTER (WHERE got <= eta) AS on_time,
       100.0 * count(*) FILTER (WHERE got <= eta) / nullif(count(eta), 0) AS reliability,
       any_value(s.lead_days) AS stated_lead_days, any_value(s.reliability) AS stated_reliability
FROM suppliers s LEFT JOIN o ON o.supplier_id = s.id GROUP BY s.id
"""

"""Dashboard figures: headline row, live figures, charts, queues and leaders.

Each function takes DataFrames and explicit parameters and returns a lazy
DataFrame; the ``*_job(spark, path)`` functions read the tables of a folder
and use the default parameters (``as_of`` = UTC day of the newest movement).
Money is summed as exact decimals and returned as decimal(18,2).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.functions import core as fn
from stockline.operators.relational import attach_row, day_spine, once_with, ranked_running_sum, top_k
from stockline.plans.sqlparts import AS_OF, MOVES
from stockline.sources.tables import Tables

# ----------------------------------------------------------------- headline


def _product_totals(products: DataFrame, critical_pct: float) -> DataFrame:
    s = F.col("current_stock").cast("long")
    r = F.col("reorder_point").cast("long")
    queued = (s <= r) & (F.col("on_order") <= 0)
    critical = (s * 100 <= r * F.lit(float(critical_pct))) | (s <= 0)
    return products.agg(
        F.count(F.lit(1)).alias("total_skus"),
        fn.sum_money(fn.line_value("current_stock", "unit_price")).alias("inventory_value"),
        F.count(F.when(queued, 1)).alias("reorder_count"),
        F.count(F.when(queued & critical, 1)).alias("queue_critical"),
        F.count(F.when(critical, 1)).alias("all_critical"),
        F.count(F.when(~critical & (s <= r) & (F.col("on_order") <= 0), 1)).alias("all_warning"),
    )


def _units_on(movements: DataFrame, day: dt.date) -> DataFrame:
    m = once_with(movements.filter(fn.day_range("created_at", day, day)), "quantity")
    return m.agg(fn.sum_long("quantity").alias("units_today"))


def _health(total, queued):
    return F.least(
        F.lit(100),
        F.bround(F.greatest(total - queued, F.lit(0)) * 100.0 / F.greatest(total, F.lit(1)), 0).cast("int"),
    )


def dashboard_kpis(products: DataFrame, movements: DataFrame, as_of: dt.date, critical_pct: float = 10) -> DataFrame:
    """Headline row: SKUs, stock value, reorder queue with its critical and
    warning split, units moved on ``as_of`` and stock health."""
    p = _product_totals(products, critical_pct)
    return attach_row(p, _units_on(movements, as_of)).select(
        "total_skus",
        "inventory_value",
        "reorder_count",
        F.col("queue_critical").alias("critical"),
        (F.col("reorder_count") - F.col("queue_critical")).alias("warning"),
        "units_today",
        _health(F.col("total_skus"), F.col("reorder_count")).alias("health_pct"),
    )


def live_dashboard(products: DataFrame, movements: DataFrame, as_of: dt.date, critical_pct: float = 10) -> DataFrame:
    """Figures the dashboard polls: risk counted over all products."""
    p = _product_totals(products, critical_pct)
    return attach_row(p, _units_on(movements, as_of)).select(
        F.bround(F.col("inventory_value"), 0).cast("long").alias("inventory_value"),
        "reorder_count",
        F.col("all_critical").alias("critical"),
        F.col("all_warning").alias("warning"),
        "units_today",
        _health(F.col("total_skus"), F.col("reorder_count")).alias("health_pct"),
    )


def daily_totals(spark: SparkSession, movements: DataFrame, as_of: dt.date, days: int = 14) -> DataFrame:
    """Units moved per UTC day over the trailing ``days`` (clamped 1..365), zero-filled."""
    days = max(1, min(365, int(days)))
    start = as_of - dt.timedelta(days=days - 1)
    m = once_with(movements.filter(fn.day_range("created_at", start, as_of)), "created_at", "quantity")
    per_day = m.groupBy(fn.utc_date("created_at").alias("day")).agg(fn.sum_long("quantity").alias("total"))
    return (
        day_spine(spark, start, as_of)
        .join(F.broadcast(per_day), "day", "left")
        .select("day", F.coalesce("total", F.lit(0)).cast("long").alias("total"))
    )


def category_mix(products: DataFrame) -> DataFrame:
    """SKUs per stored category and their whole-number share of all SKUs."""
    total = products.agg(F.count(F.lit(1)).alias("_total"))
    per = products.filter(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("count"))
    return attach_row(per, total).select(
        "category",
        "count",
        F.bround(F.col("count") * 100.0 / F.greatest(F.col("_total"), F.lit(1)), 0).cast("int").alias("pct"),
    )


def reorder_queue(products: DataFrame, low_pct: float = 20, critical_pct: float = 10) -> DataFrame:
    """Products at or under their reorder point with nothing on order, by shortfall."""
    q = products.filter((F.col("current_stock") <= F.col("reorder_point")) & (F.col("on_order") <= 0)).withColumn(
        "deficit", F.col("reorder_point").cast("long") - F.col("current_stock").cast("long")
    )
    ranked = ranked_running_sum(q, "deficit", "sku", "rank", "_run")
    return ranked.select(
        "sku",
        "rank",
        "deficit",
        fn.stock_status("current_stock", "reorder_point", low_pct, critical_pct)["status"].alias("status"),
        F.bround(fn.eoq("demand_rate", "ordering_cost", "holding_cost"), 0).cast("long").alias("eoq"),
    )


def most_moved(products: DataFrame, movements: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """The product with the most units moved since ``as_of - days`` (ties by id)."""
    since = as_of - dt.timedelta(days=days)
    m = once_with(movements.filter(F.col("created_at") >= F.lit(fn.utc_midnight(since))), "product_id", "quantity")
    per = m.groupBy(F.col("product_id").alias("id")).agg(fn.sum_long("quantity").alias("units"))
    joined = products.select("id", "sku", "name").join(per, "id", "left").select(
        "id", "sku", "name", F.coalesce("units", F.lit(0)).cast("long").alias("units")
    )
    return top_k(joined, 1, [F.col("units").desc(), F.col("id").asc()])


def slow_movers(products: DataFrame, movements: DataFrame, as_of: dt.date, k: int = 6) -> DataFrame:
    """Products idle longest since their last outbound movement."""
    outs = movements.filter(F.col("type") == "OUT").select("product_id", "created_at")
    last = outs.groupBy(F.col("product_id").alias("id")).agg(F.max("created_at").alias("_last"))
    p = products.select("id", "sku", "created_at").join(last, "id", "left")
    last_out = fn.utc_date(F.coalesce(F.col("_last"), F.col("created_at")))
    out = p.select(
        "id", "sku", last_out.alias("last_out"),
        F.greatest(F.datediff(F.lit(as_of), last_out), F.lit(0)).cast("int").alias("days_idle"),
    )
    return top_k(out, k, [F.col("last_out").asc(), F.col("id").asc()])


def _outbound_leaders(products: DataFrame, movements: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    since = as_of - dt.timedelta(days=days)
    m = once_with(movements.filter(F.col("created_at") >= F.lit(fn.utc_midnight(since))), "product_id", "type", "quantity")
    is_out = F.col("type") == "OUT"
    per = m.groupBy("product_id").agg(
        fn.sum_long(F.when(is_out, F.col("quantity"))).alias("units"),
    )
    # value needs the price: join the per-product sums (one row per product) to products
    return (
        per.join(products.select(F.col("id").alias("product_id"), "sku", "name", "category", "unit_price"), "product_id")
        .select(
            "sku", "name", "category", "units",
            fn.money(F.coalesce(F.col("units").cast("decimal(20,0)") * F.col("unit_price"), F.lit(0))).alias("value"),
        )
    )


def top_demand(products: DataFrame, movements: DataFrame, as_of: dt.date, days: int = 90, k: int = 10) -> DataFrame:
    """Products with the most outbound units in the trailing window."""
    return top_k(_outbound_leaders(products, movements, as_of, days), k, [F.col("units").desc(), F.col("sku").asc()])


def top_sales(products: DataFrame, movements: DataFrame, as_of: dt.date, days: int = 90, k: int = 10) -> DataFrame:
    """Products with the highest outbound value in the trailing window."""
    return top_k(_outbound_leaders(products, movements, as_of, days), k, [F.col("value").desc(), F.col("sku").asc()])


def top_suppliers_ytd(suppliers: DataFrame, products: DataFrame, movements: DataFrame, as_of: dt.date, k: int = 5) -> DataFrame:
    """Suppliers by inbound spend since 1 January of ``as_of``'s year."""
    jan1 = dt.date(as_of.year, 1, 1)
    m = once_with(movements.filter((F.col("created_at") >= F.lit(fn.utc_midnight(jan1))) & (F.col("type") == "IN")),
                  "product_id", "quantity")
    per_product = m.groupBy(F.col("product_id").alias("id")).agg(fn.sum_long("quantity").alias("_units"))
    p = products.filter(F.col("supplier_id").isNotNull()).select("id", "supplier_id", "unit_price").join(per_product, "id", "left")
    per_supplier = p.groupBy(F.col("supplier_id").alias("id")).agg(
        F.count(F.lit(1)).alias("skus"),
        fn.sum_long("_units").alias("units_in"),
        fn.sum_money(F.col("_units").cast("decimal(20,0)") * F.col("unit_price")).alias("spend"),
    )
    out = suppliers.select("id", "name", "location").join(per_supplier, "id").select(
        "id", "name", "location", "units_in", "spend", "skus"
    )
    return top_k(out, k, [F.col("spend").desc(), F.col("units_in").desc(), F.col("id").asc()])


def warehouse_profile(products: DataFrame) -> DataFrame:
    """Per stored warehouse value: SKUs, units, mean known price and stock value."""
    return (
        products.filter(F.col("warehouse").isNotNull())
        .groupBy("warehouse")
        .agg(
            F.count(F.lit(1)).alias("sku_count"),
            fn.sum_long("current_stock").alias("total_units"),
            F.coalesce(F.avg(F.col("unit_price").cast("double")), F.lit(0.0)).alias("avg_price"),
            fn.sum_money(fn.line_value("current_stock", "unit_price")).alias("total_value"),
        )
    )


def turnover_by_category(products: DataFrame, movements: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Outbound cost of goods over the average inventory value per category.

    Each product counts once per outbound movement in the window (once when it
    has none), as the report's join does.  The movements are pre-aggregated
    per product (count and units) before meeting the products, so the join
    never fans out however many movements a product has.
    """
    since = as_of - dt.timedelta(days=days)
    m = once_with(movements.filter((F.col("created_at") >= F.lit(fn.utc_midnight(since))) & (F.col("type") == "OUT")),
                  "product_id", "quantity")
    per = m.groupBy(F.col("product_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("quantity").cast("long")).alias("_qty")
    )
    p = (
        products.filter(F.col("category").isNotNull() & F.col("unit_price").isNotNull())
        .select("id", "category", "current_stock", "unit_price")
        .join(per, "id", "left")
        .withColumn("_rows", F.coalesce("_rows", F.lit(1)))
    )
    inv = fn.line_value("current_stock", "unit_price")
    agg = p.groupBy("category").agg(
        fn.sum_money(F.col("_qty").cast("decimal(20,0)") * F.col("unit_price")).alias("cogs"),
        F.sum(inv * F.col("_rows")).alias("_inv"),
        F.sum("_rows").cast("long").alias("sku_count"),
    )
    avg_inv = F.col("_inv").cast("double") / F.col("sku_count")
    return agg.select(
        "category",
        "cogs",
        avg_inv.alias("avg_inv_value"),
        "sku_count",
        F.when(avg_inv == 0, F.lit(0.0))
        .otherwise(F.bround(F.col("cogs").cast("double") / avg_inv, 2))
        .alias("turnover_rate"),
    )


def abc_classes(products: DataFrame) -> DataFrame:
    """Pareto classes by stock value: A to 80 %, B to 95 % of the cumulative value.

    The rank and running sum are computed by value ranges (see
    ``ranked_running_sum``), never in one partition.
    """
    v = products.filter(F.col("unit_price").isNotNull() & (F.col("current_stock") > 0)).select(
        "sku", fn.line_value("current_stock", "unit_price").cast("decimal(38,2)").alias("value")
    )
    total = v.agg(F.sum("value").alias("_total"))
    ranked = attach_row(ranked_running_sum(v, "value", "sku", "rank", "_cum"), total)
    # tenths of a percent in whole numbers, halves to even, so that no digit is rounded twice
    whole = ranked.withColumn("_c", (F.col("_cum") * 100).cast("decimal(34,0)") * 1000).withColumn(
        "_t", F.greatest((F.col("_total") * 100).cast("decimal(38,0)"), F.lit(1)))
    whole = whole.withColumn("_q", F.expr("_c div _t")).withColumn("_r", F.expr("2 * (_c % _t)"))
    up = (F.col("_r") > F.col("_t")) | ((F.col("_r") == F.col("_t")) & (F.col("_q") % 2 == 1))
    cum_pct = F.when(F.col("_total") == 0, F.lit(0.0)).otherwise((F.col("_q") + up.cast("long")) / 10.0)
    return whole.select(
        "sku", F.col("rank").cast("long").alias("rank"), fn.money("value").alias("value"), cum_pct.alias("cum_pct")
    ).withColumn(
        "class", F.when(F.col("cum_pct") <= 80, "A").when(F.col("cum_pct") <= 95, "B").otherwise("C")
    )


def supplier_list(suppliers: DataFrame, products: DataFrame) -> DataFrame:
    """Every supplier with its catalogue product count and lead time text."""
    counts = products.filter(F.col("supplier_id").isNotNull()).groupBy(F.col("supplier_id").alias("id")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return suppliers.join(counts, "id", "left").select(
        "id", "name", F.coalesce("_n", F.lit(0)).cast("long").alias("active_skus"), fn.lead_text("lead_days").alias("lead_text")
    )


def supplier_spend(suppliers: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Each supplier's spend recomputed from all of its purchase orders."""
    per = purchase_orders.groupBy(F.col("supplier_id").alias("id")).agg(
        F.sum(fn.line_value("quantity", "unit_cost")).alias("_s")
    )
    return suppliers.select("id").join(per, "id", "left").select("id", fn.money(F.coalesce("_s", F.lit(0))).alias("spend_amount"))


def on_order_from_pos(products: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Quantity on order per product from approved and in-transit orders."""
    per = (
        purchase_orders.filter(F.col("status").isin("approved", "in_transit"))
        .groupBy(F.col("product_id").alias("id"))
        .agg(F.sum(F.col("quantity").cast("long")).alias("_q"))
    )
    return products.select("id").join(per, "id", "left").select("id", F.coalesce("_q", F.lit(0)).cast("long").alias("on_order"))


def filter_options(products: DataFrame) -> DataFrame:
    """Distinct categories and warehouses for the report filters, in code-point order."""
    opts = products.select(F.lit("category").alias("kind"), F.col("category").alias("value")).unionByName(
        products.select(F.lit("warehouse").alias("kind"), F.col("warehouse").alias("value"))
    ).filter(F.col("value").isNotNull()).distinct()
    return opts.withColumn("position", F.row_number().over(Window.partitionBy("kind").orderBy("value")).cast("int"))


def landing_stats(products: DataFrame, suppliers: DataFrame, movements: DataFrame, purchase_orders: DataFrame,
                  as_of: dt.date) -> DataFrame:
    """One-row snapshot for the landing page: catalogue counts and value, reorder count,
    units moved on ``as_of``, stock health, movement count with first and last day, open orders."""
    p = products.agg(
        F.count(F.lit(1)).alias("total_skus"),
        fn.sum_money(fn.line_value("current_stock", "unit_price")).alias("inventory_value"),
        F.count(F.when((F.col("current_stock") <= F.col("reorder_point")) & (F.col("on_order") <= 0), 1))
        .alias("reorder_count"),
        F.countDistinct("warehouse").alias("warehouses"),
    )
    s = suppliers.agg(F.count(F.lit(1)).alias("suppliers"))
    m = movements.agg(
        F.countDistinct("id").alias("movements"),
        fn.utc_date(F.min("created_at")).alias("first_movement"),
        fn.utc_date(F.max("created_at")).alias("last_movement"),
    )
    o = purchase_orders.filter(~F.col("status").isin(fn.PO_CLOSED)).agg(F.count(F.lit(1)).alias("open_pos"))
    row = attach_row(attach_row(attach_row(attach_row(p, s), m), o), _units_on(movements, as_of))
    health = F.when(F.col("total_skus") == 0, F.lit(0)).otherwise(
        F.bround(F.greatest(F.col("total_skus") - F.col("reorder_count"), F.lit(0)) * 100.0 / F.col("total_skus"), 0)
    ).cast("int")
    return row.select(
        "total_skus", "inventory_value", "reorder_count", "suppliers", "warehouses", "units_today",
        health.alias("stock_health"), "movements", "first_movement", "last_movement", "open_pos",
    )


def dashboard_bundle(spark: SparkSession, products: DataFrame, suppliers: DataFrame, movements: DataFrame,
                     as_of: dt.date, low_pct: float = 20, critical_pct: float = 10) -> dict[str, DataFrame]:
    """Every dashboard panel for one day, sharing one cached scan of products and
    one of movements, reduced to one row per id."""
    movements = once_with(movements, "product_id", "type", "quantity", "created_at").drop("id").persist()
    products = products.persist()
    return {
        "kpis": dashboard_kpis(products, movements, as_of, critical_pct),
        "daily_totals": daily_totals(spark, movements, as_of),
        "category_mix": category_mix(products),
        "reorder_queue": reorder_queue(products, low_pct, critical_pct),
        "most_moved": most_moved(products, movements, as_of),
        "slow_movers": slow_movers(products, movements, as_of),
        "top_demand": top_demand(products, movements, as_of),
        "top_sales": top_sales(products, movements, as_of),
        "top_suppliers": top_suppliers_ytd(suppliers, products, movements, as_of),
        "warehouse_profile": warehouse_profile(products),
        "turnover": turnover_by_category(products, movements, as_of),
        "abc": abc_classes(products),
    }


def bundle_as_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels of a bundle as one long table: (panel, row as JSON)."""
    out = None
    for name, df in panels.items():
        part = df.select(F.lit(name).alias("panel"), F.to_json(F.struct(*df.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------- jobs

def dashboard_kpis_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return dashboard_kpis(t.products, t.movements, t.as_of)


def live_dashboard_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return live_dashboard(t.products, t.movements, t.as_of)


def daily_totals_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return daily_totals(spark, t.movements, t.as_of)


def category_mix_job(spark: SparkSession, path: str) -> DataFrame:
    return category_mix(Tables(spark, path).products)


def reorder_queue_job(spark: SparkSession, path: str) -> DataFrame:
    return reorder_queue(Tables(spark, path).products)


def most_moved_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return most_moved(t.products, t.movements, t.as_of)


def slow_movers_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return slow_movers(t.products, t.movements, t.as_of)


def top_demand_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return top_demand(t.products, t.movements, t.as_of)


def top_sales_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return top_sales(t.products, t.movements, t.as_of)


def top_suppliers_ytd_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return top_suppliers_ytd(t.suppliers, t.products, t.movements, t.as_of)


def warehouse_profile_job(spark: SparkSession, path: str) -> DataFrame:
    return warehouse_profile(Tables(spark, path).products)


def turnover_by_category_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return turnover_by_category(t.products, t.movements, t.as_of)


def abc_classes_job(spark: SparkSession, path: str) -> DataFrame:
    return abc_classes(Tables(spark, path).products)


def supplier_list_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return supplier_list(t.suppliers, t.products)


def supplier_spend_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return supplier_spend(t.suppliers, t.purchase_orders)


def on_order_from_pos_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return on_order_from_pos(t.products, t.purchase_orders)


def filter_options_job(spark: SparkSession, path: str) -> DataFrame:
    return filter_options(Tables(spark, path).products)


def landing_stats_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return landing_stats(t.products, t.suppliers, t.movements, t.purchase_orders, t.as_of)


def dashboard_bundle_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return bundle_as_rows(dashboard_bundle(spark, t.products, t.suppliers, t.movements, t.as_of))


# ------------------------------------------------------- results stated in DuckDB SQL


DASHBOARD_KPIS_SQL = f"""
WITH {AS_OF}, {MOVES},
pr AS (
  SELECT count(*) AS total_skus,
         CAST(coalesce(sum(current_stock * unit_price), 0) AS DECIMAL(18,2)) AS inventory_value,
         count(*) FILTER (WHERE current_stock <= reorder_point AND on_order <= 0) AS reorder_count,
         count(*) FILTER (WHERE current_stock <= reorder_point AND on_order <= 0
                          AND (current_stock <= reorder_point * 10 / 100.0 OR current_stock <= 0)) AS critical
  FROM products),
u AS (SELECT coalesce(sum(quantity), 0) AS units_today FROM mv, params WHERE CAST(ts AS DATE) = as_of)
SELECT total_skus, inventory_value, reorder_count, critical, reorder_count - critical AS warning,
       CAST(units_today AS BIGINT) AS units_today,
       CAST(least(100, round_even(greatest(total_skus - reorder_count, 0) * 100.0 / greatest(total_skus, 1), 0))
            AS INTEGER) AS health_pct
FROM pr, u
"""

LIVE_DASHBOARD_SQL = f"""
WITH {AS_OF}, {MOVES},
pr AS (
  SELECT count(*) AS total_skus,
         CAST(round_even(coalesce(sum(current_stock * unit_price), 0), 0) AS BIGINT) AS inventory_value,
         count(*) FILTER (WHERE current_stock <= reorder_point AND on_order <= 0) AS reorder_count,
         count(*) FILTER (WHERE current_stock <= reorder_point * 10 / 100.0 OR current_stock <= 0) AS critical,
         count(*) FILTER (WHERE reorder_point * 10 / 100.0 < current_stock AND current_stock <= reorder_point
                          AND on_order <= 0) AS warning
  FROM products),
u AS (SELECT coalesce(sum(quantity), 0) AS units_today FROM mv, params WHERE CAST(ts AS DATE) = as_of)
SELECT inventory_value, reorder_count, critical, warning, CAST(units_today AS BIGINT) AS units_today,
       CAST(least(100, round_even(greatest(total_skus - reorder_count, 0) * 100.0 / greatest(total_skus, 1), 0))
            AS INTEGER) AS health_pct
FROM pr, u
"""

DAILY_TOTALS_SQL = f"""
WITH {AS_OF}, {MOVES},
days AS (SELECT CAST(unnest(generate_series(as_of - 13, as_of, INTERVAL 1 DAY)) AS DATE) AS day FROM params)
SELECT d.day, CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS total
FROM days d LEFT JOIN mv m ON CAST(m.ts AS DATE) = d.day
GROUP BY d.day
"""

CATEGORY_MIX_SQL = """
SELECT category, count(*) AS count,
       CAST(round_even(count(*) * 100.0 / greatest((SELECT count(*) FROM products), 1), 0) AS INTEGER) AS pct
FROM products WHERE category IS NOT NULL GROUP BY category
"""

REORDER_QUEUE_SQL = """
SELECT sku,
       CAST(row_number() OVER (ORDER BY reorder_point - current_stock DESC, sku) AS INTEGER) AS rank,
       CAST(reorder_point - current_stock AS BIGINT) AS deficit,
       CASE WHEN current_stock <= 0 THEN 'critical'
            WHEN reorder_point <= 0 THEN 'good'
            WHEN current_stock <= reorder_point * 10 / 100.0 THEN 'critical'
            ELSE 'warning' END AS status,
       CASE WHEN demand_rate > 0 AND ordering_cost > 0 AND holding_cost > 0
            THEN CAST(round_even(sqrt(2 * CAST(demand_rate AS DOUBLE) * CAST(ordering_cost AS DOUBLE)
                                      / CAST(holding_cost AS DOUBLE)), 0) AS BIGINT) END AS eoq
FROM products WHERE current_stock <= reorder_point AND on_order <= 0
"""

MOST_MOVED_SQL = f"""
WITH {AS_OF}, {MOVES},
u AS (SELECT product_id, sum(quantity) AS units FROM mv, params
      WHERE ts >= CAST(as_of - 30 AS TIMESTAMP) GROUP BY product_id)
SELECT p.id, p.sku, p.name, CAST(coalesce(u.units, 0) AS BIGINT) AS units
FROM products p LEFT JOIN u ON u.product_id = p.id
ORDER BY units DESC, p.id LIMIT 1
"""

SLOW_MOVERS_SQL = f"""
WITH {AS_OF},
lo AS (SELECT product_id, max(created_at) AS last_ts FROM movements WHERE type = 'OUT' GROUP BY product_id),
x AS (SELECT p.id, p.sku, CAST(timezone('UTC', coalesce(lo.last_ts, p.created_at)) AS DATE) AS last_out
      FROM products p LEFT JOIN lo ON lo.product_id = p.id)
SELECT id, sku, last_out, CAST(greatest(as_of - last_out, 0) AS INTEGER) AS days_idle
FROM x, params ORDER BY last_out, id LIMIT 6
"""

_OUT_WINDOW = f"""
WITH {AS_OF}, {MOVES},
w AS (SELECT m.product_id, coalesce(sum(CASE WHEN m.type = 'OUT' THEN m.quantity ELSE 0 END), 0) AS units
      FROM mv m, params WHERE m.ts >= CAST(as_of - 90 AS TIMESTAMP) GROUP BY m.product_id),
r AS (SELECT p.sku, p.name, p.category, CAST(w.units AS BIGINT) AS units,
             CAST(coalesce(w.units * p.unit_price, 0) AS DECIMAL(18,2)) AS value
      FROM w JOIN products p ON p.id = w.product_id)
"""

TOP_DEMAND_SQL = _OUT_WINDOW + "SELECT * FROM r ORDER BY units DESC, sku LIMIT 10"
TOP_SALES_SQL = _OUT_WINDOW + "SELECT * FROM r ORDER BY value DESC, sku LIMIT 10"

TOP_SUPPLIERS_YTD_SQL = f"""
WITH {AS_OF}, {MOVES},
pin AS (SELECT product_id, sum(quantity) AS q FROM mv, params
        WHERE type = 'IN' AND ts >= CAST(make_date(year(as_of), 1, 1) AS TIMESTAMP) GROUP BY product_id),
ps AS (SELECT p.supplier_id, count(*) AS skus, coalesce(sum(pin.q), 0) AS units_in,
              coalesce(sum(pin.q * p.unit_price), 0) AS spend
       FROM products p LEFT JOIN pin ON pin.product_id = p.id WHERE p.supplier_id IS NOT NULL GROUP BY p.supplier_id)
SELECT s.id, s.name, s.location, CAST(units_in AS BIGINT) AS units_in, CAST(spend AS DECIMAL(18,2)) AS spend,
       CAST(skus AS BIGINT) AS skus
FROM suppliers s JOIN ps ON ps.supplier_id = s.id
ORDER BY spend DESC, units_in DESC, s.id LIMIT 5
"""

WAREHOUSE_PROFILE_SQL = """
SELECT warehouse, count(*) AS sku_count, CAST(coalesce(sum(current_stock), 0) AS BIGINT) AS total_units,
       coalesce(avg(CAST(unit_price AS DOUBLE)), 0) AS avg_price,
       CAST(coalesce(sum(current_stock * unit_price), 0) AS DECIMAL(18,2)) AS total_value
FROM products WHERE warehouse IS NOT NULL GROUP BY warehouse
"""

TURNOVER_BY_CATEGORY_SQL = f"""
WITH {AS_OF}, {MOVES},
o AS (SELECT mv.* FROM mv, params WHERE type = 'OUT' AND ts >= CAST(as_of - 365 AS TIMESTAMP)),
j AS (SELECT p.category, p.current_stock, p.unit_price, o.quantity
      FROM products p LEFT JOIN o ON o.product_id = p.id
      WHERE p.category IS NOT NULL AND p.unit_price IS NOT NULL),
g AS (SELECT category, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(18,2)) AS cogs,
             avg(CAST(current_stock * unit_price AS DOUBLE)) AS avg_inv_value, count(*) AS sku_count
      FROM j GROUP BY category)
SELECT category, cogs, avg_inv_value, sku_count,
       CASE WHEN avg_inv_value = 0 THEN 0.0 ELSE round_even(CAST(cogs AS DOUBLE) / avg_inv_value, 2) END AS turnover_rate
FROM g
"""

ABC_CLASSES_SQL = """
WITH v AS (SELECT sku, current_stock * unit_price AS value FROM products
           WHERE unit_price IS NOT NULL AND current_stock > 0),
r AS (SELECT sku, value, row_number() OVER (ORDER BY value DESC, sku) AS rank,
             sum(value) OVER (ORDER BY value DESC, sku ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(value) OVER () AS total FROM v),
c AS (SELECT sku, rank, value,
             CASE WHEN total = 0 THEN 0.0 ELSE CAST(round_even(CAST(cum AS DECIMAL(38,2)) * 100 / total, 1) AS DOUBLE) END
               AS cum_pct FROM r)
SELECT sku, CAST(rank AS INTEGER) AS rank, CAST(value AS DECIMAL(18,2)) AS value, cum_pct,
       CASE WHEN cum_pct <= 80 THEN 'A' WHEN cum_pct <= 95 THEN 'B' ELSE 'C' END AS class
FROM c
"""

SUPPLIER_LIST_SQL = """
SELECT s.id, s.name, CAST(count(p.id) AS BIGINT) AS active_skus,
       CAST(coalesce(s.lead_days, 0) AS VARCHAR) || ' days' AS lead_text
FROM suppliers s LEFT JOIN products p ON p.supplier_id = s.id
GROUP BY s.id, s.name, s.lead_days
"""

SUPPLIER_SPEND_SQL = """
SELECT s.id, CAST(coalesce(sum(po.quantity * po.unit_cost), 0) AS DECIMAL(18,2)) AS spend_amount
FROM suppliers s LEFT JOIN purchase_orders po ON po.supplier_id = s.id GROUP BY s.id
"""

ON_ORDER_FROM_POS_SQL = """
SELECT p.id, CAST(coalesce(sum(po.quantity), 0) AS BIGINT) AS on_order
FROM products p LEFT JOIN purchase_orders po ON po.product_id = p.id AND po.status IN ('approved', 'in_transit')
GROUP BY p.id
"""

FILTER_OPTIONS_SQL = """
WITH o AS (SELECT DISTINCT 'category' AS kind, category AS value FROM products WHERE category IS NOT NULL
           UNION SELECT DISTINCT 'warehouse', warehouse FROM products WHERE warehouse IS NOT NULL)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) AS INTEGER) AS position FROM o
"""

LANDING_STATS_SQL = f"""
WITH {AS_OF}, {MOVES},
p AS (SELECT count(*) AS total_skus, CAST(coalesce(sum(current_stock * unit_price), 0) AS DECIMAL(18,2)) AS inventory_value,
             count(*) FILTER (WHERE current_stock <= reorder_point AND on_order <= 0) AS reorder_count,
             count(DISTINCT warehouse) AS warehouses FROM products),
m AS (SELECT count(DISTINCT id) AS movements, CAST(min(timezone('UTC', created_at)) AS DATE) AS first_movement,
             CAST(max(timezone('UTC', created_at)) AS DATE) AS last_movement FROM movements),
u AS (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_today FROM mv, params WHERE CAST(ts AS DATE) = as_of)
SELECT total_skus, inventory_value, reorder_count, (SELECT count(*) FROM suppliers) AS suppliers, warehouses,
       units_today,
       CAST(CASE WHEN total_skus = 0 THEN 0
                 ELSE round_even(greatest(total_skus - reorder_count, 0) * 100.0 / total_skus, 0) END AS INTEGER)
         AS stock_health,
       movements, first_movement, last_movement,
       (SELECT count(*) FROM purchase_orders WHERE status NOT IN ('received', 'cancelled')) AS open_pos
FROM p, m, u
"""

"""Reports page: every panel for one parameter set.

Parameters shared by the panels: ``warehouses`` / ``categories`` (lists of
stored values, empty = all), an optional ``period`` of UTC dates and
``as_of``.  Movement-based panels follow one shape: filter the movement scan
on ``created_at`` (pushed to Parquet), keep each id once, pre-aggregate per
product (and day, month or period) so a product with a huge history becomes
a handful of rows before any join, then join the product attributes and
finish the aggregate.  All period bounds are UTC midnights, so aggregating
by UTC day first is exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.functions import core as fn
from stockline.operators.relational import (
    attach_row, day_spine, month_spine, once_with, top_k, top_n_per_group,
)
from stockline.plans.scope import Period, has_filter, in_scope, period_movements, scoped
from stockline.plans.sqlparts import AS_OF, MOVES
from stockline.sources.tables import Tables



def _type_is(t: str) -> Column:
    return F.col("type") == t


def _per_product_day(movements: DataFrame, cond: Column | None = None, types: Sequence[str] | None = None) -> DataFrame:
    """Each movement id once, summed per (product_id, type, UTC day)."""
    m = movements if cond is None else movements.filter(cond)
    if types is not None:
        m = m.filter(F.col("type").isin(list(types)))
    m = once_with(m, "product_id", "type", "quantity", "created_at")
    return m.groupBy("product_id", "type", fn.utc_date("created_at").alias("day")).agg(
        F.sum(F.col("quantity").cast("long")).alias("qty"), F.count(F.lit(1)).alias("rows")
    )


def _per_product(movements: DataFrame, types: Sequence[str] | None, **sums: Column) -> DataFrame:
    """Each movement id once, the given sums per product over all time."""
    m = movements if types is None else movements.filter(F.col("type").isin(list(types)))
    return once_with(m, "product_id", "quantity", "created_at").groupBy("product_id").agg(
        *[F.sum(c.cast("long")).alias(name) for name, c in sums.items()]
    )


def _priced(per: DataFrame, products: DataFrame, cols: Sequence[str] = ()) -> DataFrame:
    """Attach product attributes (inner join on id) to pre-aggregated movements."""
    p = products.select(F.col("id").alias("product_id"), "unit_price", *cols)
    return per.join(p, "product_id")


def _value(qty="qty", price="unit_price") -> Column:
    return F.col(qty).cast("decimal(20,0)") * F.col(price)


def _pct(value: Column, total: Column) -> Column:
    return F.bround(value * 100 / F.when(total == 0, F.lit(1)).otherwise(total), 0).cast("int")


# ------------------------------------------------------------ stock panels

def category_breakdown(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                       categories: Sequence[str] = (), period: Period | None = None) -> DataFrame:
    """Value and units per category with share of the total, from stock or from period movements."""
    p = in_scope(products, warehouses, categories).filter(F.col("category").isNotNull() & F.col("unit_price").isNotNull())
    if period is None:
        per = p.groupBy("category").agg(
            F.sum(fn.line_value("current_stock", "unit_price")).alias("_v"), fn.sum_long("current_stock").alias("units")
        )
    else:
        m = period_movements(movements, period, ["product_id", "quantity"])
        per_prod = m.groupBy("product_id").agg(F.sum(F.col("quantity").cast("long")).alias("qty"))
        per = _priced(per_prod, p, ["category"]).groupBy("category").agg(
            F.sum(_value()).alias("_v"), fn.sum_long("qty").alias("units")
        )
    per = per.withColumn("_v", F.coalesce("_v", F.lit(0)))
    total = per.agg(F.sum("_v").alias("_t"))
    return attach_row(per, total).select(
        "category", fn.money("_v").alias("value"), "units",
        _pct(F.col("_v").cast("double"), F.col("_t").cast("double")).alias("pct"),
    )


def _period_rows(products: DataFrame, movements: DataFrame, period: Period) -> DataFrame:
    """Joined (movement, product) rows of the period, pre-counted per product."""
    m = period_movements(movements, period, ["product_id", "quantity"])
    per = m.groupBy("product_id").agg(F.sum(F.col("quantity").cast("long")).alias("qty"), F.count(F.lit(1)).alias("rows"))
    return _priced(per, products, ["current_stock", "reorder_point", "on_order"])


def report_kpis(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                categories: Sequence[str] = (), period: Period | None = None) -> DataFrame:
    """SKUs, units, value, out-of-stock and below-reorder counts, stock or period mode."""
    p = in_scope(products, warehouses, categories)
    below = (F.col("current_stock") <= F.col("reorder_point")) & (F.col("on_order") <= 0)
    if period is None:
        return p.agg(
            F.count(F.lit(1)).alias("sku_count"),
            fn.sum_long("current_stock").alias("total_units"),
            fn.sum_money(fn.line_value("current_stock", "unit_price")).alias("value"),
            F.count(F.when(F.col("current_stock") <= 0, 1)).alias("out_of_stock"),
            F.count(F.when(below, 1)).alias("below_rop"),
        )
    r = _period_rows(p, movements, period)
    return r.agg(
        F.count(F.lit(1)).alias("sku_count"),
        fn.sum_long("qty").alias("total_units"),
        fn.sum_money(_value()).alias("value"),
        fn.sum_long(F.when(F.col("current_stock") <= 0, F.col("rows"))).alias("out_of_stock"),
        fn.sum_long(F.when(below, F.col("rows"))).alias("below_rop"),
    )


def status_distribution(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                        categories: Sequence[str] = (), period: Period | None = None,
                        critical_pct: float = 10) -> DataFrame:
    """Out-of-stock, critical, warning and healthy counts for the status chart."""
    p = in_scope(products, warehouses, categories)
    rows = p.withColumn("rows", F.lit(1)) if period is None else _period_rows(p, movements, period)
    s, r = F.col("current_stock").cast("long"), F.col("reorder_point").cast("long")
    crit = s * 100 <= r * F.lit(float(critical_pct))
    live = (s > 0) & (r > 0)
    agg = rows.agg(
        fn.sum_long(F.when(s <= 0, F.col("rows"))).alias("out_count"),
        fn.sum_long(F.when(live & crit, F.col("rows"))).alias("critical_count"),
        fn.sum_long(F.when(live & ~crit & (s <= r), F.col("rows"))).alias("warning_count"),
        fn.sum_long("rows").alias("total_count"),
    )
    return agg.select(
        "out_count", "critical_count", "warning_count",
        F.greatest(F.lit(0), F.col("total_count") - F.col("out_count") - F.col("critical_count") - F.col("warning_count"))
        .cast("long").alias("healthy_count"),
        "total_count",
    )


def warehouse_breakdown(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                        categories: Sequence[str] = (), period: Period | None = None) -> DataFrame:
    """SKUs, units and value per stored warehouse, missing ones as 'Unassigned'."""
    p = scoped(products, movements, warehouses, categories, period)
    return p.groupBy(F.coalesce("warehouse", F.lit("Unassigned")).alias("warehouse")).agg(
        F.count(F.lit(1)).alias("sku_count"),
        fn.sum_long("current_stock").alias("units"),
        fn.sum_money(fn.line_value("current_stock", "unit_price")).alias("value"),
    )


def movement_series(spark: SparkSession, products: DataFrame, movements: DataFrame, as_of: dt.date,
                    warehouses: Sequence[str] = (), categories: Sequence[str] = (),
                    date_from: dt.date | None = None, date_to: dt.date | None = None) -> DataFrame:
    """Inbound and outbound units per day on a complete calendar."""
    start = date_from or as_of - dt.timedelta(days=29)
    end = date_to or as_of
    per = _per_product_day(movements, fn.day_range("created_at", start, end), ["IN", "OUT"])
    if warehouses or categories:
        per = per.join(in_scope(products, warehouses, categories).select(F.col("id").alias("product_id")), "product_id", "left_semi")
    daily = per.groupBy("day").agg(
        fn.sum_long(F.when(_type_is("IN"), F.col("qty"))).alias("qty_in"), fn.sum_long(F.when(_type_is("OUT"), F.col("qty"))).alias("qty_out")
    )
    return day_spine(spark, start, end).join(F.broadcast(daily), "day", "left").select(
        "day", fn.day_label("day").alias("label"),
        F.coalesce("qty_in", F.lit(0)).cast("long").alias("qty_in"),
        F.coalesce("qty_out", F.lit(0)).cast("long").alias("qty_out"),
    )


def top_skus_by_value(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                      categories: Sequence[str] = (), period: Period | None = None, k: int = 8) -> DataFrame:
    """SKUs with the highest value, from stock or from period movements."""
    p = in_scope(products, warehouses, categories).filter(F.col("unit_price").isNotNull())
    if period is None:
        rows = p.select("sku", "name", "unit_price", F.col("current_stock").cast("long").alias("units"))
    else:
        m = period_movements(movements, period, ["product_id", "quantity"])
        per = m.groupBy("product_id").agg(F.sum(F.col("quantity").cast("long")).alias("units"))
        rows = _priced(per, p, ["sku", "name"]).withColumn("units", F.coalesce("units", F.lit(0)).cast("long"))
    rows = rows.select("sku", "name", "unit_price", "units", fn.money(_value("units")).alias("value"))
    return top_k(rows, k, [F.col("value").desc(), F.col("sku").asc()])


def supplier_stats(suppliers: DataFrame, products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                   categories: Sequence[str] = (), period: Period | None = None) -> DataFrame:
    """Suppliers with stored figures and their product count under the filter."""
    cols = ["id", "name", "location", "reliability", "lead_days", "spend_amount"]
    p = scoped(products, movements, warehouses, categories, period)
    counts = p.filter(F.col("supplier_id").isNotNull()).groupBy(F.col("supplier_id").alias("id")).agg(
        F.count(F.lit(1)).alias("product_count")
    )
    how = "inner" if has_filter(warehouses, categories, period) else "left"
    return suppliers.select(*cols).join(counts, "id", how).select(
        *cols, F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count")
    )


def _due(p: DataFrame) -> DataFrame:
    return p.filter((F.col("reorder_point") > 0) & (F.col("current_stock") <= F.col("reorder_point")))


def reorder_pressure(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                     categories: Sequence[str] = (), period: Period | None = None, k: int = 12) -> DataFrame:
    """SKUs at or under the reorder point with the thinnest stock cover."""
    p = _due(scoped(products, movements, warehouses, categories, period))
    cov = fn.coverage("current_stock", "reorder_point")
    rows = p.select(
        "sku", "name", "warehouse", "current_stock", "reorder_point", "on_order",
        cov.alias("coverage"), F.round(cov * 100, 0).cast("int").alias("coverage_pct"),
    )
    return top_k(rows, k, [F.col("coverage").asc(), F.col("sku").asc()])


def reorder_by_supplier(suppliers: DataFrame, products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                        categories: Sequence[str] = (), period: Period | None = None, k: int = 10) -> DataFrame:
    """Supplier names with the most SKUs at or under the reorder point."""
    p = _due(scoped(products, movements, warehouses, categories, period)).select(F.col("supplier_id").alias("id"))
    rows = p.join(suppliers.select("id", "name"), "id").groupBy(F.col("name").alias("supplier")).agg(
        F.count(F.lit(1)).alias("skus_below_rop")
    )
    return top_k(rows, k, [F.col("skus_below_rop").desc(), F.col("supplier").asc()])


def report_counts(suppliers: DataFrame, products: DataFrame, purchase_orders: DataFrame, movements: DataFrame,
                  warehouses: Sequence[str] = (), categories: Sequence[str] = (),
                  period: Period | None = None) -> DataFrame:
    """Open orders, suppliers in scope, SKUs due for reorder and the thinnest-cover SKU."""
    p = scoped(products, movements, warehouses, categories, period)
    open_pos = purchase_orders.filter(~F.col("status").isin(fn.PO_CLOSED)).agg(F.count(F.lit(1)).alias("open_pos"))
    if has_filter(warehouses, categories, period):
        sup = p.select(F.col("supplier_id").alias("id")).join(suppliers.select("id"), "id").agg(
            F.countDistinct("id").alias("supplier_count")
        )
    else:
        sup = suppliers.agg(F.count(F.lit(1)).alias("supplier_count"))
    ratio = F.col("current_stock").cast("decimal(12,0)") / F.col("reorder_point").cast("decimal(12,0)")
    under = p.agg(
        F.count(F.when((F.col("current_stock") <= F.col("reorder_point")) & (F.col("on_order") <= 0), 1)).alias("under_rop"),
        F.min(F.when(F.col("reorder_point") > 0, F.struct(ratio.alias("r"), F.col("sku").alias("s")))).alias("_thin"),
    )
    return attach_row(attach_row(open_pos, sup), under).select(
        "open_pos", "supplier_count", "under_rop", F.col("_thin.s").alias("thinnest_sku")
    )


def category_sku_count(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                       categories: Sequence[str] = (), period: Period | None = None) -> DataFrame:
    p = scoped(products, movements, warehouses, categories, period).filter(F.col("category").isNotNull())
    return p.groupBy("category").agg(F.count(F.lit(1)).alias("c"))


def top_stock_value(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                    categories: Sequence[str] = (), period: Period | None = None, k: int = 12) -> DataFrame:
    p = scoped(products, movements, warehouses, categories, period).filter(F.col("unit_price").isNotNull())
    rows = p.select(
        "sku", "name", "category", "warehouse", "current_stock", "reorder_point", "unit_price",
        fn.money(fn.line_value("current_stock", "unit_price")).alias("value"),
    )
    return top_k(rows, k, [F.col("value").desc(), F.col("sku").asc()])


def reorder_by_category(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                        categories: Sequence[str] = (), period: Period | None = None) -> DataFrame:
    p = scoped(products, movements, warehouses, categories, period).filter(F.col("category").isNotNull())
    due = (F.col("reorder_point") > 0) & (F.col("current_stock") <= F.col("reorder_point"))
    return p.groupBy("category").agg(F.count(F.when(due, 1)).alias("below"), F.count(F.lit(1)).alias("total"))


def warehouse_rollup(products: DataFrame, critical_pct: float = 10) -> DataFrame:
    """Per trimmed warehouse straight from the catalogue (no star schema needed)."""
    name = F.trim(F.col("warehouse"))
    s, r = F.col("current_stock").cast("long"), F.col("reorder_point").cast("long")
    critical = (s <= 0) | (s * 100 <= r * F.lit(float(critical_pct)))
    agg = products.groupBy(
        F.when(name.isNull() | (name == ""), F.lit("Unassigned")).otherwise(name).alias("warehouse")
    ).agg(
        F.count(F.lit(1)).alias("skus"),
        fn.sum_long("current_stock").alias("units"),
        fn.sum_money(fn.line_value("current_stock", "unit_price")).alias("value"),
        F.count(F.when(~critical & (s <= r), 1)).alias("low"),
        F.count(F.when(critical, 1)).alias("critical"),
    )
    return agg.withColumn("in_stock", F.col("skus") - F.col("low") - F.col("critical"))


# ---------------------------------------------------------- period figures

def four_periods(as_of: dt.date) -> dict[str, tuple[dt.date, dt.date]]:
    """mtd, ytd, prev_mtd, prev_ytd as [start, end) UTC date pairs."""
    month1 = fn.month_start(as_of)
    prev_month1 = fn.add_months(month1, -1)
    nxt = as_of + dt.timedelta(days=1)
    return {
        "mtd": (month1, nxt),
        "ytd": (dt.date(as_of.year, 1, 1), nxt),
        "prev_mtd": (prev_month1, month1),
        "prev_ytd": (dt.date(as_of.year - 1, 1, 1), fn.same_day_last_year(as_of) + dt.timedelta(days=1)),
    }


def _tag_periods(ts: str, periods: dict[str, tuple[dt.date, dt.date]]) -> Column:
    """Array of the period names an instant falls in (one row may be in several)."""
    tags = [
        F.when((F.col(ts) >= F.lit(fn.utc_midnight(a))) & (F.col(ts) < F.lit(fn.utc_midnight(b))), F.lit(name))
        for name, (a, b) in periods.items()
    ]
    return F.array_compact(F.array(*tags))


def _period_spine(spark: SparkSession, periods) -> DataFrame:
    return spark.createDataFrame([(p,) for p in periods], "period string")


def _in_periods(df: DataFrame, ts: str, periods) -> DataFrame:
    lo = min(a for a, _ in periods.values())
    hi = max(b for _, b in periods.values())
    return df.filter((F.col(ts) >= F.lit(fn.utc_midnight(lo))) & (F.col(ts) < F.lit(fn.utc_midnight(hi))))


def period_scorecard(spark: SparkSession, products: DataFrame, movements: DataFrame, as_of: dt.date,
                     warehouses: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """In/out units and value, distinct SKUs and net units for the four periods in one pass.

    Each movement is tagged with the periods it falls in and exploded, so
    one scan and one grouped aggregate serve all four periods.
    """
    periods = four_periods(as_of)
    m = once_with(_in_periods(movements, "created_at", periods), "product_id", "type", "quantity", "created_at")
    per = m.select("product_id", "type", "quantity", F.explode(_tag_periods("created_at", periods)).alias("period")).groupBy(
        "period", "product_id"
    ).agg(
        fn.sum_long(F.when(_type_is("IN"), F.col("quantity"))).alias("qin"),
        fn.sum_long(F.when(_type_is("OUT"), F.col("quantity"))).alias("qout"),
    )
    rows = _priced(per, in_scope(products, warehouses, categories)).groupBy("period").agg(
        fn.sum_long("qin").alias("units_in"),
        fn.sum_long("qout").alias("units_out"),
        fn.sum_money(_value("qin")).alias("value_in"),
        fn.sum_money(_value("qout")).alias("value_out"),
        F.count(F.lit(1)).alias("skus"),
    )
    out = _period_spine(spark, periods).join(F.broadcast(rows), "period", "left")
    z = F.lit(0).cast("long")
    return out.select(
        "period",
        F.coalesce("units_in", z).alias("units_in"),
        F.coalesce("units_out", z).alias("units_out"),
        F.coalesce("value_in", F.lit(0).cast("decimal(18,2)")).alias("value_in"),
        F.coalesce("value_out", F.lit(0).cast("decimal(18,2)")).alias("value_out"),
        F.coalesce("skus", z).alias("skus"),
        (F.coalesce("units_in", z) - F.coalesce("units_out", z)).alias("net"),
    )


def po_scorecard(spark: SparkSession, purchase_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Purchase-order value and count for the four periods."""
    periods = four_periods(as_of)
    po = _in_periods(purchase_orders, "created_at", periods).select(
        fn.line_value("quantity", "unit_cost").alias("v"), F.explode(_tag_periods("created_at", periods)).alias("period")
    )
    rows = po.groupBy("period").agg(F.sum("v").alias("_v"), F.count(F.lit(1)).alias("po_count"))
    return _period_spine(spark, periods).join(F.broadcast(rows), "period", "left").select(
        "period", fn.money(F.coalesce("_v", F.lit(0))).alias("po_value"), F.coalesce("po_count", F.lit(0)).cast("long").alias("po_count")
    )


def sales_scorecard(spark: SparkSession, products: DataFrame, movements: DataFrame, as_of: dt.date,
                    warehouses: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Revenue, units and outbound movement count for the four periods."""
    periods = four_periods(as_of)
    m = once_with(_in_periods(movements.filter(_type_is("OUT")), "created_at", periods), "product_id", "quantity", "created_at")
    per = m.select("product_id", "quantity", F.explode(_tag_periods("created_at", periods)).alias("period")).groupBy(
        "period", "product_id"
    ).agg(fn.sum_long("quantity").alias("qty"), F.count(F.lit(1)).alias("rows"))
    rows = _priced(per, in_scope(products, warehouses, categories)).groupBy("period").agg(
        fn.sum_money(_value()).alias("revenue"), fn.sum_long("qty").alias("units"), fn.sum_long("rows").alias("orders")
    )
    z = F.lit(0).cast("long")
    return _period_spine(spark, periods).join(F.broadcast(rows), "period", "left").select(
        "period",
        F.coalesce("revenue", F.lit(0).cast("decimal(18,2)")).alias("revenue"),
        F.coalesce("units", z).alias("units"),
        F.coalesce("orders", z).alias("orders"),
    )


# ------------------------------------------------------------ time series

def _priced_months(products: DataFrame, movements: DataFrame, cond: Column | None, types, warehouses, categories,
                   need_price: bool, extra: Sequence[str] = ()) -> DataFrame:
    """Per (product, type, UTC month) sums joined to scoped products."""
    per = _per_product_day(movements, cond, types)
    per = per.groupBy("product_id", "type", F.trunc("day", "month").alias("month")).agg(
        F.sum("qty").alias("qty"), F.sum("rows").alias("rows")
    )
    p = in_scope(products, warehouses, categories)
    if need_price:
        p = p.filter(F.col("unit_price").isNotNull())
    return _priced(per, p, extra)


def yearly_movement(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                    categories: Sequence[str] = ()) -> DataFrame:
    """In/out quantity and value per UTC year."""
    rows = _priced_months(products, movements, None, None, warehouses, categories, True)
    return rows.groupBy(F.year("month").alias("year")).agg(
        fn.sum_long(F.when(_type_is("IN"), F.col("qty"))).alias("in_qty"),
        fn.sum_long(F.when(_type_is("OUT"), F.col("qty"))).alias("out_qty"),
        fn.sum_money(F.when(_type_is("IN"), _value())).alias("in_value"),
        fn.sum_money(F.when(_type_is("OUT"), _value())).alias("out_value"),
    )


def _twelve_months(as_of: dt.date) -> tuple[dt.date, dt.date]:
    last = fn.month_start(as_of)
    return fn.add_months(last, -11), last


def monthly_movement(spark: SparkSession, products: DataFrame, movements: DataFrame, as_of: dt.date,
                     warehouses: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """In/out units per month over the last twelve months, zero-filled."""
    first, last = _twelve_months(as_of)
    rows = _priced_months(products, movements, fn.day_range("created_at", first, as_of), ["IN", "OUT"],
                          warehouses, categories, False)
    per = rows.groupBy("month").agg(
        fn.sum_long(F.when(_type_is("IN"), F.col("qty"))).alias("in_qty"), fn.sum_long(F.when(_type_is("OUT"), F.col("qty"))).alias("out_qty")
    )
    return month_spine(spark, first, last).join(F.broadcast(per), "month", "left").select(
        "month", fn.month_label("month").alias("label"),
        F.coalesce("in_qty", F.lit(0)).cast("long").alias("in_qty"),
        F.coalesce("out_qty", F.lit(0)).cast("long").alias("out_qty"),
    )


def sales_trend(spark: SparkSession, products: DataFrame, movements: DataFrame, as_of: dt.date,
                warehouses: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Outbound units and value per month over the last twelve months, zero-filled."""
    first, last = _twelve_months(as_of)
    rows = _priced_months(products, movements, fn.day_range("created_at", first, as_of), ["OUT"],
                          warehouses, categories, True)
    per = rows.groupBy("month").agg(fn.sum_long("qty").alias("units"), F.sum(_value()).alias("_v"))
    return month_spine(spark, first, last).join(F.broadcast(per), "month", "left").select(
        "month", fn.month_label("month").alias("label"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        fn.money(F.coalesce("_v", F.lit(0))).alias("value"),
    )


def ytd_value_compare(spark: SparkSession, products: DataFrame, movements: DataFrame, as_of: dt.date,
                      warehouses: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Cumulative in+out value per month this year against the same months last year."""
    start = dt.date(as_of.year - 1, 1, 1)
    rows = _priced_months(products, movements, fn.day_range("created_at", start, as_of), ["IN", "OUT"],
                          warehouses, categories, True)
    per = rows.groupBy(F.year("month").alias("y"), F.month("month").alias("month")).agg(F.sum(_value()).alias("v"))
    months = spark.range(1, as_of.month + 1).select(F.col("id").cast("int").alias("month"))
    cur = per.filter(F.col("y") == as_of.year).select("month", F.col("v").alias("cv"))
    prev = per.filter(F.col("y") == as_of.year - 1).select("month", F.col("v").alias("pv"))
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    z = F.lit(0)
    return (
        months.join(F.broadcast(cur), "month", "left").join(F.broadcast(prev), "month", "left")
        .select(
            "month",
            F.date_format(F.make_date(F.lit(2000), F.col("month"), F.lit(1)), "MMM").alias("label"),
            fn.money(F.sum(F.coalesce("cv", z)).over(w)).alias("current"),
            fn.money(F.sum(F.coalesce("pv", z)).over(w)).alias("previous"),
        )
    )


def _category_compare(products: DataFrame, movements: DataFrame, cur: tuple[dt.date, dt.date],
                      prev: tuple[dt.date, dt.date], types, warehouses, categories) -> DataFrame:
    """Per category with any movement ever: value in the current and previous window ([start, end))."""
    one = dt.timedelta(days=1)
    per = _per_product(movements, types, qc=F.when(fn.day_range("created_at", cur[0], cur[1] - one), F.col("quantity")),
                       qp=F.when(fn.day_range("created_at", prev[0], prev[1] - one), F.col("quantity")))
    p = in_scope(products, warehouses, categories).filter(F.col("category").isNotNull() & F.col("unit_price").isNotNull())
    return _priced(per, p, ["category"]).groupBy("category").agg(
        fn.sum_money(_value("qc")).alias("cur"), fn.sum_money(_value("qp")).alias("prev")
    )


def month_category_compare(products: DataFrame, movements: DataFrame, as_of: dt.date,
                           warehouses: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Value moved per category this month (to ``as_of``) against the whole previous month."""
    m1 = fn.month_start(as_of)
    return _category_compare(products, movements, (m1, as_of + dt.timedelta(days=1)), (fn.add_months(m1, -1), m1),
                             None, warehouses, categories)


def sales_month_compare(products: DataFrame, movements: DataFrame, as_of: dt.date,
                        warehouses: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Outbound value per category this month against last month."""
    m1 = fn.month_start(as_of)
    return _category_compare(products, movements, (m1, as_of + dt.timedelta(days=1)), (fn.add_months(m1, -1), m1),
                             ["OUT"], warehouses, categories)


def quarter_start(day: dt.date) -> dt.date:
    return dt.date(day.year, 3 * ((day.month - 1) // 3) + 1, 1)


def sales_quarter_compare(products: DataFrame, movements: DataFrame, as_of: dt.date,
                          warehouses: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Outbound value per category this quarter against the previous quarter (across a year end)."""
    q1 = quarter_start(as_of)
    return _category_compare(products, movements, (q1, as_of + dt.timedelta(days=1)), (fn.add_months(q1, -3), q1),
                             ["OUT"], warehouses, categories)


def sales_rollup(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                 categories: Sequence[str] = (), start: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Outbound units and value since ``start`` rolled up by month, quarter and year."""
    rows = _priced_months(products, movements, F.col("created_at") >= F.lit(fn.utc_midnight(start)), ["OUT"],
                          warehouses, categories, True)
    rows = rows.select(
        F.year("month").alias("year"), F.quarter("month").alias("quarter"), F.month("month").alias("month"),
        "qty", _value().alias("v"),
    )
    r = rows.rollup("year", "quarter", "month").agg(
        fn.sum_long("qty").alias("units"), fn.sum_money("v").alias("value"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter").when(F.col("_g") == 3, "year")
    return r.withColumn("level", level).filter(F.col("level").isNotNull()).select(
        "level", F.col("year").cast("int"), F.col("quarter").cast("int"), F.col("month").cast("int"), "units", "value"
    )


def sales_months_by_year(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                         categories: Sequence[str] = (), start: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Outbound units and value per month nested under each year (at most twelve per year)."""
    months = sales_rollup(products, movements, warehouses, categories, start).filter(F.col("level") == "month")
    return months.groupBy("year").agg(
        F.sort_array(F.collect_list(F.struct("month", "units", "value"))).alias("months"),
        F.sum("units").cast("long").alias("units"), fn.money(F.sum("value")).alias("value"),
    )


def sales_cumulative_compare(spark: SparkSession, products: DataFrame, movements: DataFrame, as_of: dt.date,
                             warehouses: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Cumulative outbound value by month and by quarter for this year and the two before."""
    start = dt.date(as_of.year - 2, 1, 1)
    rows = _priced_months(products, movements, fn.day_range("created_at", start, as_of), ["OUT"],
                          warehouses, categories, True)
    per = rows.groupBy(F.year("month").alias("year"), F.month("month").alias("m")).agg(F.sum(_value()).alias("v"))
    years = [as_of.year - 2, as_of.year - 1, as_of.year]
    q_now = (as_of.month - 1) // 3 + 1
    spine = spark.createDataFrame(
        [("month", y, s, s) for y in years for s in range(1, as_of.month + 1)]
        + [("quarter", y, s, 3 * s) for y in years for s in range(1, q_now + 1)],
        "grain string, year int, step int, last_month int",
    )
    joined = spine.join(F.broadcast(per), (spine.year == per.year) & (per.m <= spine.last_month), "left")
    return joined.groupBy("grain", spine.year.alias("year"), "step").agg(
        fn.money(F.coalesce(F.sum("v"), F.lit(0))).alias("cum")
    )


def sales_by_warehouse(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                       categories: Sequence[str] = ()) -> DataFrame:
    """Outbound units and value per stored warehouse over all time."""
    per = _per_product(movements, ["OUT"], qty=F.col("quantity"))
    p = in_scope(products, warehouses, categories).filter(F.col("warehouse").isNotNull() & F.col("unit_price").isNotNull())
    return _priced(per, p, ["warehouse"]).groupBy("warehouse").agg(
        fn.sum_long("qty").alias("units"), fn.sum_money(_value()).alias("value")
    )


def top_sellers(products: DataFrame, movements: DataFrame, warehouses: Sequence[str] = (),
                categories: Sequence[str] = (), k: int = 12) -> DataFrame:
    """Products with the highest outbound value over all time."""
    per = _per_product(movements, ["OUT"], qty=F.col("quantity"))
    p = in_scope(products, warehouses, categories).filter(F.col("unit_price").isNotNull())
    rows = _priced(per, p, ["sku", "name", "category"]).select(
        "sku", "name", "category", F.col("qty").cast("long").alias("units"), fn.money(_value()).alias("value")
    )
    return top_k(rows, k, [F.col("value").desc(), F.col("sku").asc()])


# --------------------------------------------------------- purchase orders

def po_status_summary(purchase_orders: DataFrame) -> DataFrame:
    """Orders and value per status, with the value still open on every row."""
    per = purchase_orders.groupBy("status").agg(
        F.count(F.lit(1)).alias("c"), F.sum(fn.line_value("quantity", "unit_cost")).alias("_v")
    ).withColumn("_v", F.coalesce("_v", F.lit(0)))
    open_v = per.agg(F.sum(F.when(~F.col("status").isin(fn.PO_CLOSED), F.col("_v"))).alias("_o"))
    return attach_row(per, open_v).select(
        "status", "c", fn.money("_v").alias("value"), fn.money(F.coalesce("_o", F.lit(0))).alias("open_value")
    )


def open_po_board(purchase_orders: DataFrame, suppliers: DataFrame, products: DataFrame,
                  k: int = 12, n: int = 50) -> DataFrame:
    """Open orders due soonest, and the newest ``n`` orders of every status."""
    po = purchase_orders.select(
        "id", "po_number", "status", "eta_date", "created_at", "supplier_id", "product_id",
        fn.money(fn.line_value("quantity", "unit_cost")).alias("value"),
    )
    due = top_k(
        po.filter(~F.col("status").isin(fn.PO_CLOSED)), k,
        [F.col("eta_date").asc_nulls_last(), F.col("po_number").asc()], position="position",
    ).withColumn("kind", F.lit("due"))
    board = top_n_per_group(po, ["status"], n, [F.col("created_at").desc(), F.col("id").desc()], "position").withColumn(
        "kind", F.lit("board")
    )
    rows = due.unionByName(board)
    sup = suppliers.select(F.col("id").alias("supplier_id"), F.col("name").alias("supplier_name"))
    prod = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "sku")
    return rows.join(sup, "supplier_id", "left").join(prod, "product_id", "left").select(
        "kind", "po_number", "status", "position", "eta_date", "supplier_name", "product_name", "sku", "value"
    )


# ----------------------------------------------------------------- bundle

def report_bundle(spark: SparkSession, products: DataFrame, suppliers: DataFrame, movements: DataFrame,
                  purchase_orders: DataFrame, as_of: dt.date, warehouses: Sequence[str] = (),
                  categories: Sequence[str] = (), period: Period | None = None) -> dict[str, DataFrame]:
    """Every report panel for one parameter set.

    The movement scan is read once, reduced to one row per id and cached with only
    the columns the panels use, so no panel drops copies again; the products
    are cached too.
    """
    movements = once_with(movements, "product_id", "type", "quantity", "created_at").drop("id").persist()
    products = products.persist()
    W, C = warehouses, categories
    date_from, date_to = period if period else (None, None)
    return {
        "category_breakdown": category_breakdown(products, movements, W, C, period),
        "kpis": report_kpis(products, movements, W, C, period),
        "status_distribution": status_distribution(products, movements, W, C, period),
        "warehouse_breakdown": warehouse_breakdown(products, movements, W, C, period),
        "movement_series": movement_series(spark, products, movements, as_of, W, C, date_from, date_to),
        "top_skus": top_skus_by_value(products, movements, W, C, period),
        "supplier_stats": supplier_stats(suppliers, products, movements, W, C, period),
        "reorder_pressure": reorder_pressure(products, movements, W, C, period),
        "reorder_by_supplier": reorder_by_supplier(suppliers, products, movements, W, C, period),
        "counts": report_counts(suppliers, products, purchase_orders, movements, W, C, period),
        "period_scorecard": period_scorecard(spark, products, movements, as_of, W, C),
        "po_scorecard": po_scorecard(spark, purchase_orders, as_of),
        "yearly_movement": yearly_movement(products, movements, W, C),
        "ytd_value_compare": ytd_value_compare(spark, products, movements, as_of, W, C),
        "month_category_compare": month_category_compare(products, movements, as_of, W, C),
        "category_sku_count": category_sku_count(products, movements, W, C, period),
        "top_stock_value": top_stock_value(products, movements, W, C, period),
        "po_status_summary": po_status_summary(purchase_orders),
        "open_po_board": open_po_board(purchase_orders, suppliers, products),
        "reorder_by_category": reorder_by_category(products, movements, W, C, period),
        "monthly_movement": monthly_movement(spark, products, movements, as_of, W, C),
        "warehouse_rollup": warehouse_rollup(products),
        "sales_scorecard": sales_scorecard(spark, products, movements, as_of, W, C),
        "sales_rollup": sales_rollup(products, movements, W, C),
        "sales_quarter_compare": sales_quarter_compare(products, movements, as_of, W, C),
        "sales_cumulative_compare": sales_cumulative_compare(spark, products, movements, as_of, W, C),
        "sales_month_compare": sales_month_compare(products, movements, as_of, W, C),
        "sales_trend": sales_trend(spark, products, movements, as_of, W, C),
        "sales_by_warehouse": sales_by_warehouse(products, movements, W, C),
        "top_sellers": top_sellers(products, movements, W, C),
    }


# ------------------------------------------------------------------- jobs

def _t(spark, path):
    return Tables(spark, path)


def category_breakdown_job(spark, path):
    t = _t(spark, path)
    return category_breakdown(t.products, t.movements)


def report_kpis_job(spark, path):
    t = _t(spark, path)
    return report_kpis(t.products, t.movements)


def status_distribution_job(spark, path):
    t = _t(spark, path)
    return status_distribution(t.products, t.movements)


def warehouse_breakdown_job(spark, path):
    t = _t(spark, path)
    return warehouse_breakdown(t.products, t.movements)


def movement_series_job(spark, path):
    t = _t(spark, path)
    return movement_series(spark, t.products, t.movements, t.as_of)


def top_skus_by_value_job(spark, path):
    t = _t(spark, path)
    return top_skus_by_value(t.products, t.movements)


def supplier_stats_job(spark, path):
    t = _t(spark, path)
    return supplier_stats(t.suppliers, t.products, t.movements)


def reorder_pressure_job(spark, path):
    t = _t(spark, path)
    return reorder_pressure(t.products, t.movements)


def reorder_by_supplier_job(spark, path):
    t = _t(spark, path)
    return reorder_by_supplier(t.suppliers, t.products, t.movements)


def report_counts_job(spark, path):
    t = _t(spark, path)
    return report_counts(t.suppliers, t.products, t.purchase_orders, t.movements)


def period_scorecard_job(spark, path):
    t = _t(spark, path)
    return period_scorecard(spark, t.products, t.movements, t.as_of)


def po_scorecard_job(spark, path):
    t = _t(spark, path)
    return po_scorecard(spark, t.purchase_orders, t.as_of)


def yearly_movement_job(spark, path):
    t = _t(spark, path)
    return yearly_movement(t.products, t.movements)


def ytd_value_compare_job(spark, path):
    t = _t(spark, path)
    return ytd_value_compare(spark, t.products, t.movements, t.as_of)


def month_category_compare_job(spark, path):
    t = _t(spark, path)
    return month_category_compare(t.products, t.movements, t.as_of)


def category_sku_count_job(spark, path):
    t = _t(spark, path)
    return category_sku_count(t.products, t.movements)


def top_stock_value_job(spark, path):
    t = _t(spark, path)
    return top_stock_value(t.products, t.movements)


def po_status_summary_job(spark, path):
    return po_status_summary(_t(spark, path).purchase_orders)


def open_po_board_job(spark, path):
    t = _t(spark, path)
    return open_po_board(t.purchase_orders, t.suppliers, t.products)


def reorder_by_category_job(spark, path):
    t = _t(spark, path)
    return reorder_by_category(t.products, t.movements)


def monthly_movement_job(spark, path):
    t = _t(spark, path)
    return monthly_movement(spark, t.products, t.movements, t.as_of)


def warehouse_rollup_job(spark, path):
    return warehouse_rollup(_t(spark, path).products)


def sales_scorecard_job(spark, path):
    t = _t(spark, path)
    return sales_scorecard(spark, t.products, t.movements, t.as_of)


def sales_rollup_job(spark, path):
    t = _t(spark, path)
    return sales_rollup(t.products, t.movements)


def sales_quarter_compare_job(spark, path):
    t = _t(spark, path)
    return sales_quarter_compare(t.products, t.movements, t.as_of)


def sales_cumulative_compare_job(spark, path):
    t = _t(spark, path)
    return sales_cumulative_compare(spark, t.products, t.movements, t.as_of)


def sales_month_compare_job(spark, path):
    t = _t(spark, path)
    return sales_month_compare(t.products, t.movements, t.as_of)


def sales_trend_job(spark, path):
    t = _t(spark, path)
    return sales_trend(spark, t.products, t.movements, t.as_of)


def sales_months_by_year_job(spark, path):
    t = _t(spark, path)
    return sales_months_by_year(t.products, t.movements)


def sales_by_warehouse_job(spark, path):
    t = _t(spark, path)
    return sales_by_warehouse(t.products, t.movements)


def top_sellers_job(spark, path):
    t = _t(spark, path)
    return top_sellers(t.products, t.movements)


def report_bundle_job(spark, path):
    from stockline.plans.dashboard import bundle_as_rows

    t = _t(spark, path)
    return bundle_as_rows(report_bundle(spark, t.products, t.suppliers, t.movements, t.purchase_orders, t.as_of))


# ------------------------------------------------------- results stated in DuckDB SQL
# Default parameters: no warehouse or category filter, no period.

CATEGORY_BREAKDOWN_SQL = """
WITH g AS (SELECT category, coalesce(sum(current_stock * unit_price), 0) AS v,
                  CAST(coalesce(sum(current_stock), 0) AS BIGINT) AS units
           FROM products WHERE category IS NOT NULL AND unit_price IS NOT NULL GROUP BY category),
t AS (SELECT sum(v) AS total FROM g)
SELECT category, CAST(v AS DECIMAL(18,2)) AS value, units,
       CAST(round_even(CAST(v AS DOUBLE) * 100 / CASE WHEN total = 0 THEN 1 ELSE CAST(total AS DOUBLE) END, 0)
            AS INTEGER) AS pct
FROM g, t
"""

REPORT_KPIS_SQL = """
SELECT count(*) AS sku_count, CAST(coalesce(sum(current_stock), 0) AS BIGINT) AS total_units,
       CAST(coalesce(sum(current_stock * unit_price), 0) AS DECIMAL(18,2)) AS value,
       count(*) FILTER (WHERE current_stock <= 0) AS out_of_stock,
       count(*) FILTER (WHERE current_stock <= reorder_point AND on_order <= 0) AS below_rop
FROM products
"""

STATUS_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE current_stock <= 0) AS out_count,
         count(*) FILTER (WHERE current_stock > 0 AND reorder_point > 0
                          AND current_stock <= reorder_point * 10 / 100.0) AS critical_count,
         count(*) FILTER (WHERE current_stock > 0 AND reorder_point > 0
                          AND reorder_point * 10 / 100.0 < current_stock AND current_stock <= reorder_point)
           AS warning_count,
         count(*) AS total_count
  FROM products)
SELECT out_count, critical_count, warning_count,
       CAST(greatest(0, total_count - out_count - critical_count - warning_count) AS BIGINT) AS healthy_count,
       total_count
FROM c
"""

WAREHOUSE_BREAKDOWN_SQL = """
SELECT coalesce(warehouse, 'Unassigned') AS warehouse, count(*) AS sku_count,
       CAST(coalesce(sum(current_stock), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(current_stock * unit_price), 0) AS DECIMAL(18,2)) AS value
FROM products GROUP BY coalesce(warehouse, 'Unassigned')
"""

MOVEMENT_SERIES_SQL = f"""
WITH {AS_OF}, {MOVES},
days AS (SELECT CAST(unnest(generate_series(as_of - 29, as_of, INTERVAL 1 DAY)) AS DATE) AS day FROM params)
SELECT d.day, strftime(d.day, '%d %b') AS label,
       CAST(coalesce(sum(m.quantity) FILTER (WHERE m.type = 'IN'), 0) AS BIGINT) AS qty_in,
       CAST(coalesce(sum(m.quantity) FILTER (WHERE m.type = 'OUT'), 0) AS BIGINT) AS qty_out
FROM days d LEFT JOIN mv m ON CAST(m.ts AS DATE) = d.day
GROUP BY d.day
"""

TOP_SKUS_BY_VALUE_SQL = """
SELECT sku, name, unit_price, CAST(current_stock AS BIGINT) AS units,
       CAST(current_stock * unit_price AS DECIMAL(18,2)) AS value
FROM products WHERE unit_price IS NOT NULL ORDER BY value DESC, sku LIMIT 8
"""

SUPPLIER_STATS_SQL = """
SELECT s.id, s.name, s.location, s.reliability, s.lead_days, s.spend_amount, CAST(count(p.id) AS BIGINT) AS product_count
FROM suppliers s LEFT JOIN products p ON p.supplier_id = s.id
GROUP BY s.id, s.name, s.location, s.reliability, s.lead_days, s.spend_amount
"""

REORDER_PRESSURE_SQL = """
WITH c AS (SELECT sku, name, warehouse, current_stock, reorder_point, on_order,
                  CAST(round(CAST(current_stock AS DECIMAL(18,6)) / reorder_point, 2) AS DECIMAL(10,2)) AS coverage
           FROM products WHERE reorder_point > 0 AND current_stock <= reorder_point)
SELECT sku, name, warehouse, current_stock, reorder_point, on_order, coverage,
       CAST(round(coverage * 100, 0) AS INTEGER) AS coverage_pct
FROM c ORDER BY coverage, sku LIMIT 12
"""

REORDER_BY_SUPPLIER_SQL = """
SELECT s.name AS supplier, count(*) AS skus_below_rop
FROM products p JOIN suppliers s ON s.id = p.supplier_id
WHERE p.reorder_point > 0 AND p.current_stock <= p.reorder_point
GROUP BY s.name ORDER BY skus_below_rop DESC, supplier LIMIT 10
"""

REPORT_COUNTS_SQL = """
SELECT (SELECT count(*) FROM purchase_orders WHERE status NOT IN ('received', 'cancelled')) AS open_pos,
       (SELECT count(*) FROM suppliers) AS supplier_count,
       (SELECT count(*) FROM products WHERE current_stock <= reorder_point AND on_order <= 0) AS under_rop,
       (SELECT sku FROM products WHERE reorder_point > 0
        ORDER BY CAST(current_stock AS DECIMAL(38,18)) / reorder_point, sku LIMIT 1) AS thinnest_sku
"""

_PERIODS = f"""
{AS_OF}, {MOVES},
b AS (SELECT as_of, date_trunc('month', as_of)::DATE AS m1,
             make_date(year(as_of), 1, 1) AS y1,
             (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE AS pm1,
             make_date(year(as_of) - 1, 1, 1) AS py1,
             CASE WHEN month(as_of) = 2 AND day(as_of) = 29 THEN make_date(year(as_of) - 1, 2, 28)
                  ELSE make_date(year(as_of) - 1, month(as_of), day(as_of)) END AS pday
      FROM params),
periods AS (
  SELECT 'mtd' AS period, m1 AS lo, as_of + 1 AS hi FROM b
  UNION ALL SELECT 'ytd', y1, as_of + 1 FROM b
  UNION ALL SELECT 'prev_mtd', pm1, m1 FROM b
  UNION ALL SELECT 'prev_ytd', py1, pday + 1 FROM b)
"""

PERIOD_SCORECARD_SQL = f"""
WITH {_PERIODS},
j AS (SELECT m.*, p.unit_price FROM mv m JOIN products p ON p.id = m.product_id),
r AS (SELECT pe.period,
             coalesce(sum(j.quantity) FILTER (WHERE j.type = 'IN'), 0) AS units_in,
             coalesce(sum(j.quantity) FILTER (WHERE j.type = 'OUT'), 0) AS units_out,
             coalesce(sum(j.quantity * j.unit_price) FILTER (WHERE j.type = 'IN'), 0) AS value_in,
             coalesce(sum(j.quantity * j.unit_price) FILTER (WHERE j.type = 'OUT'), 0) AS value_out,
             count(DISTINCT j.product_id) AS skus
      FROM periods pe LEFT JOIN j ON j.ts >= CAST(pe.lo AS TIMESTAMP) AND j.ts < CAST(pe.hi AS TIMESTAMP)
      GROUP BY pe.period)
SELECT period, CAST(units_in AS BIGINT) AS units_in, CAST(units_out AS BIGINT) AS units_out,
       CAST(value_in AS DECIMAL(18,2)) AS value_in, CAST(value_out AS DECIMAL(18,2)) AS value_out,
       CAST(skus AS BIGINT) AS skus, CAST(units_in - units_out AS BIGINT) AS net
FROM r
"""

PO_SCORECARD_SQL = f"""
WITH {_PERIODS}
SELECT pe.period, CAST(coalesce(sum(po.quantity * po.unit_cost), 0) AS DECIMAL(18,2)) AS po_value,
       CAST(count(po.id) AS BIGINT) AS po_count
FROM periods pe LEFT JOIN purchase_orders po
  ON timezone('UTC', po.created_at) >= CAST(pe.lo AS TIMESTAMP) AND timezone('UTC', po.created_at) < CAST(pe.hi AS TIMESTAMP)
GROUP BY pe.period
"""

SALES_SCORECARD_SQL = f"""
WITH {_PERIODS},
j AS (SELECT m.*, p.unit_price FROM mv m JOIN products p ON p.id = m.product_id WHERE m.type = 'OUT')
SELECT pe.period, CAST(coalesce(sum(j.quantity * j.unit_price), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(sum(j.quantity), 0) AS BIGINT) AS units, CAST(count(j.id) AS BIGINT) AS orders
FROM periods pe LEFT JOIN j ON j.ts >= CAST(pe.lo AS TIMESTAMP) AND j.ts < CAST(pe.hi AS TIMESTAMP)
GROUP BY pe.period
"""

YEARLY_MOVEMENT_SQL = f"""
WITH {MOVES}
SELECT CAST(year(m.ts) AS INTEGER) AS year,
       CAST(coalesce(sum(m.quantity) FILTER (WHERE m.type = 'IN'), 0) AS BIGINT) AS in_qty,
       CAST(coalesce(sum(m.quantity) FILTER (WHERE m.type = 'OUT'), 0) AS BIGINT) AS out_qty,
       CAST(coalesce(sum(m.quantity * p.unit_price) FILTER (WHERE m.type = 'IN'), 0) AS DECIMAL(18,2)) AS in_value,
       CAST(coalesce(sum(m.quantity * p.unit_price) FILTER (WHERE m.type = 'OUT'), 0) AS DECIMAL(18,2)) AS out_value
FROM mv m JOIN products p ON p.id = m.product_id WHERE p.unit_price IS NOT NULL
GROUP BY year(m.ts)
"""

YTD_VALUE_COMPARE_SQL = f"""
WITH {AS_OF}, {MOVES},
v AS (SELECT year(m.ts) AS y, month(m.ts) AS mo, sum(m.quantity * p.unit_price) AS val
      FROM mv m JOIN products p ON p.id = m.product_id, params
      WHERE p.unit_price IS NOT NULL AND m.type IN ('IN', 'OUT') AND m.ts < CAST(as_of + 1 AS TIMESTAMP)
      GROUP BY 1, 2),
months AS (SELECT unnest(range(1, month(as_of) + 1)) AS mo, year(as_of) AS y FROM params)
SELECT CAST(ms.mo AS INTEGER) AS month, strftime(make_date(2000, ms.mo, 1), '%b') AS label,
       CAST(coalesce((SELECT sum(val) FROM v WHERE v.y = ms.y AND v.mo <= ms.mo), 0) AS DECIMAL(18,2)) AS current,
       CAST(coalesce((SELECT sum(val) FROM v WHERE v.y = ms.y - 1 AND v.mo <= ms.mo), 0) AS DECIMAL(18,2)) AS previous
FROM months ms
"""

_CATEGORY_COMPARE = f"""
WITH {AS_OF}, {MOVES},
b AS (SELECT date_trunc('month', as_of)::DATE AS m1, as_of + 1 AS hi,
             (date_trunc('month', as_of) - INTERVAL 1 MONTH)::DATE AS pm1 FROM params),
j AS (SELECT p.category, m.ts, m.quantity * p.unit_price AS v, m.type
      FROM mv m JOIN products p ON p.id = m.product_id
      WHERE p.category IS NOT NULL AND p.unit_price IS NOT NULL __TYPES__)
SELECT category,
       CAST(coalesce(sum(v) FILTER (WHERE ts >= CAST(m1 AS TIMESTAMP) AND ts < CAST(hi AS TIMESTAMP)), 0) AS DECIMAL(18,2)) AS cur,
       CAST(coalesce(sum(v) FILTER (WHERE ts >= CAST(pm1 AS TIMESTAMP) AND ts < CAST(m1 AS TIMESTAMP)), 0) AS DECIMAL(18,2)) AS prev
FROM j, b GROUP BY category
"""

MONTH_CATEGORY_COMPARE_SQL = _CATEGORY_COMPARE.replace("__TYPES__", "")
SALES_MONTH_COMPARE_SQL = _CATEGORY_COMPARE.replace("__TYPES__", "AND m.type = 'OUT'")

SALES_QUARTER_COMPARE_SQL = f"""
WITH {AS_OF}, {MOVES},
b AS (SELECT date_trunc('quarter', as_of)::DATE AS q1, as_of + 1 AS hi,
             (date_trunc('quarter', as_of) - INTERVAL 3 MONTH)::DATE AS pq1 FROM params),
j AS (SELECT p.category, m.ts, m.quantity * p.unit_price AS v
      FROM mv m JOIN products p ON p.id = m.product_id
      WHERE p.category IS NOT NULL AND p.unit_price IS NOT NULL AND m.type = 'OUT')
SELECT category,
       CAST(coalesce(sum(v) FILTER (WHERE ts >= CAST(q1 AS TIMESTAMP) AND ts < CAST(hi AS TIMESTAMP)), 0) AS DECIMAL(18,2)) AS cur,
       CAST(coalesce(sum(v) FILTER (WHERE ts >= CAST(pq1 AS TIMESTAMP) AND ts < CAST(q1 AS TIMESTAMP)), 0) AS DECIMAL(18,2)) AS prev
FROM j, b GROUP BY category
"""

CATEGORY_SKU_COUNT_SQL = "SELECT category, count(*) AS c FROM products WHERE category IS NOT NULL GROUP BY category"

TOP_STOCK_VALUE_SQL = """
SELECT sku, name, category, warehouse, current_stock, reorder_point, unit_price,
       CAST(current_stock * unit_price AS DECIMAL(18,2)) AS value
FROM products WHERE unit_price IS NOT NULL ORDER BY value DESC, sku LIMIT 12
"""

PO_STATUS_SUMMARY_SQL = """
WITH g AS (SELECT status, count(*) AS c, coalesce(sum(quantity * unit_cost), 0) AS v FROM purchase_orders GROUP BY status)
SELECT status, c, CAST(v AS DECIMAL(18,2)) AS value,
       CAST(coalesce((SELECT sum(v) FROM g WHERE status NOT IN ('received', 'cancelled')), 0) AS DECIMAL(18,2)) AS open_value
FROM g
"""

OPEN_PO_BOARD_SQL = """
WITH po AS (SELECT po.*, CAST(po.quantity * po.unit_cost AS DECIMAL(18,2)) AS value FROM purchase_orders po),
due AS (SELECT 'due' AS kind, *, row_number() OVER (ORDER BY eta_date ASC NULLS LAST, po_number) AS position
        FROM po WHERE status NOT IN ('received', 'cancelled')),
board AS (SELECT 'board' AS kind, *, row_number() OVER (PARTITION BY status ORDER BY created_at DESC, id DESC) AS position
          FROM po),
r AS (SELECT * FROM due WHERE position <= 12 UNION ALL SELECT * FROM board WHERE position <= 50)
SELECT r.kind, r.po_number, r.status, CAST(r.position AS INTEGER) AS position, r.eta_date,
       s.name AS supplier_name, p.name AS product_name, p.sku, r.value
FROM r LEFT JOIN suppliers s ON s.id = r.supplier_id LEFT JOIN products p ON p.id = r.product_id
"""

REORDER_BY_CATEGORY_SQL = """
SELECT category, count(*) FILTER (WHERE reorder_point > 0 AND current_stock <= reorder_point) AS below, count(*) AS total
FROM products WHERE category IS NOT NULL GROUP BY category
"""

_TWELVE_MONTHS = f"""
{AS_OF}, {MOVES},
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', as_of) - INTERVAL 11 MONTH,
                                              date_trunc('month', as_of), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM params)
"""

MONTHLY_MOVEMENT_SQL = f"""
WITH {_TWELVE_MONTHS},
j AS (SELECT date_trunc('month', m.ts)::DATE AS month, m.type, m.quantity
      FROM mv m JOIN products p ON p.id = m.product_id, params WHERE m.ts < CAST(as_of + 1 AS TIMESTAMP))
SELECT ms.month, strftime(ms.month, '%b %y') AS label,
       CAST(coalesce(sum(j.quantity) FILTER (WHERE j.type = 'IN'), 0) AS BIGINT) AS in_qty,
       CAST(coalesce(sum(j.quantity) FILTER (WHERE j.type = 'OUT'), 0) AS BIGINT) AS out_qty
FROM months ms LEFT JOIN j ON j.month = ms.month GROUP BY ms.month
"""

SALES_TREND_SQL = f"""
WITH {_TWELVE_MONTHS},
j AS (SELECT date_trunc('month', m.ts)::DATE AS month, m.quantity, m.quantity * p.unit_price AS v
      FROM mv m JOIN products p ON p.id = m.product_id, params
      WHERE m.type = 'OUT' AND p.unit_price IS NOT NULL AND m.ts < CAST(as_of + 1 AS TIMESTAMP))
SELECT ms.month, strftime(ms.month, '%b %y') AS label, CAST(coalesce(sum(j.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(j.v), 0) AS DECIMAL(18,2)) AS value
FROM months ms LEFT JOIN j ON j.month = ms.month GROUP BY ms.month
"""

WAREHOUSE_ROLLUP_SQL = """
WITH p AS (SELECT CASE WHEN warehouse IS NULL OR trim(warehouse) = '' THEN 'Unassigned' ELSE trim(warehouse) END AS wh,
                  current_stock, reorder_point, unit_price,
                  (current_stock <= 0 OR current_stock <= reorder_point * 10 / 100.0) AS crit
           FROM products)
SELECT wh AS warehouse, count(*) AS skus, CAST(coalesce(sum(current_stock), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(current_stock * unit_price), 0) AS DECIMAL(18,2)) AS value,
       count(*) FILTER (WHERE NOT crit AND current_stock <= reorder_point) AS low,
       count(*) FILTER (WHERE crit) AS critical,
       count(*) - count(*) FILTER (WHERE NOT crit AND current_stock <= reorder_point) - count(*) FILTER (WHERE crit)
         AS in_stock
FROM p GROUP BY wh
"""

SALES_ROLLUP_SQL = f"""
WITH {MOVES},
s AS (SELECT CAST(year(m.ts) AS INTEGER) AS y, CAST((month(m.ts) - 1) // 3 + 1 AS INTEGER) AS q,
             CAST(month(m.ts) AS INTEGER) AS mo, m.quantity, m.quantity * p.unit_price AS v
      FROM mv m JOIN products p ON p.id = m.product_id
      WHERE m.type = 'OUT' AND p.unit_price IS NOT NULL AND m.ts >= TIMESTAMP '2024-01-01 00:00:00')
SELECT 'month' AS level, y AS year, q AS quarter, mo AS month, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(v), 0) AS DECIMAL(18,2)) AS value FROM s GROUP BY y, q, mo
UNION ALL
SELECT 'quarter', y, q, NULL, CAST(coalesce(sum(quantity), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS DECIMAL(18,2))
FROM s GROUP BY y, q
UNION ALL
SELECT 'year', y, NULL, NULL, CAST(coalesce(sum(quantity), 0) AS BIGINT), CAST(coalesce(sum(v), 0) AS DECIMAL(18,2))
FROM s GROUP BY y
"""

SALES_CUMULATIVE_COMPARE_SQL = f"""
WITH {AS_OF}, {MOVES},
v AS (SELECT year(m.ts) AS y, month(m.ts) AS mo, sum(m.quantity * p.unit_price) AS val
      FROM mv m JOIN products p ON p.id = m.product_id, params
      WHERE m.type = 'OUT' AND p.unit_price IS NOT NULL AND m.ts < CAST(as_of + 1 AS TIMESTAMP)
      GROUP BY 1, 2),
yrs AS (SELECT unnest(range(year(as_of) - 2, year(as_of) + 1)) AS y FROM params),
spine AS (SELECT 'month' AS grain, y, s AS step, s AS last_month
          FROM yrs, (SELECT unnest(range(1, month(as_of) + 1)) AS s FROM params)
          UNION ALL
          SELECT 'quarter', y, s, 3 * s FROM yrs, (SELECT unnest(range(1, (month(as_of) - 1) // 3 + 2)) AS s FROM params))
SELECT grain, CAST(sp.y AS INTEGER) AS year, CAST(step AS INTEGER) AS step,
       CAST(coalesce(sum(v.val), 0) AS DECIMAL(18,2)) AS cum
FROM spine sp LEFT JOIN v ON v.y = sp.y AND v.mo <= sp.last_month
GROUP BY grain, sp.y, step
"""

SALES_BY_WAREHOUSE_SQL = f"""
WITH {MOVES}
SELECT p.warehouse, CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(m.quantity * p.unit_price), 0) AS DECIMAL(18,2)) AS value
FROM mv m JOIN products p ON p.id = m.product_id
WHERE m.type = 'OUT' AND p.warehouse IS NOT NULL AND p.unit_price IS NOT NULL
GROUP BY p.warehouse
"""

TOP_SELLERS_SQL = f"""
WITH {MOVES}
SELECT p.sku, p.name, p.category, CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(m.quantity * p.unit_price), 0) AS DECIMAL(18,2)) AS value
FROM mv m JOIN products p ON p.id = m.product_id
WHERE m.type = 'OUT' AND p.unit_price IS NOT NULL
GROUP BY p.sku, p.name, p.category ORDER BY value DESC, sku LIMIT 12
"""

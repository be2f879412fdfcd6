"""Column functions and small jobs against hand-made rows (including odd ones)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockline.functions import core as fn
from stockline.plans import quality, reports, star


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("stock,rop,status,label", [
    (0, 10, "critical", "Critical"), (5, 0, "good", "Healthy"), (1, 10, "critical", "Critical"),
    (2, 10, "warning", "Low stock"), (7, 10, "warning", "Monitor"), (11, 10, "good", "Healthy"),
    (None, None, "critical", "Critical"),
])
def test_stock_status(spark, stock, rop, status, label):
    r = _one(spark, fn.stock_status("s", "r"), "s int, r int", (stock, rop))
    assert (r["status"], r["label"]) == (status, label)


@pytest.mark.parametrize("d,s,h,expected", [(100.0, 50.0, 2.0, 70.71067811865476), (0.0, 50.0, 2.0, None), (100.0, None, 2.0, None),
                                           (100.0, 50.0, -1.0, None)])
def test_eoq(spark, d, s, h, expected):
    v = _one(spark, fn.eoq("d", "s", "h"), "d double, s double, h double", (d, s, h))
    assert v == (pytest.approx(expected) if expected is not None else None)


@pytest.mark.parametrize("name,expected", [("Quiet Bolt 7885", "QB"), ("bolt", "BO"), (" x", " X"), ("  two  words", "TW")])
def test_product_initials(spark, name, expected):
    assert _one(spark, fn.word_initials("n"), "n string", (name,)) == expected


@pytest.mark.parametrize("name,code,city,region", [
    ("WH-Pune", "WH-PUN", "Pune", "Central"), ("Warehouse 07 - Orchid Point", "WH07", "Orchid Point", "General"),
    ("Depot", "WH00", "Depot", "General"), ("WH-", "WH-UNK", "Unknown", "General"),
])
def test_warehouse_parts(spark, name, code, city, region):
    r = spark.createDataFrame([(name,)], "n string").select(
        *[v.alias(k) for k, v in fn.warehouse_parts(F.col("n")).items()]
    ).first()
    assert (r["code"], r["city"], r["region"]) == (code, city, region)


@pytest.mark.parametrize("v,text", [(2_500_000.0, "₹ 2.50Cr"), (150_000.0, "₹ 1.5L"), (2500.0, "₹ 2.5K"), (999.9, "₹ 999"),
                                    (None, "₹ 0")])
def test_money_display(spark, v, text):
    assert _one(spark, fn.money_display("v"), "v double", (v,)) == text


def test_same_day_last_year_clamps_leap_day():
    assert fn.same_day_last_year(dt.date(2024, 2, 29)) == dt.date(2023, 2, 28)
    periods = reports.four_periods(dt.date(2024, 2, 29))
    assert periods["prev_ytd"] == (dt.date(2023, 1, 1), dt.date(2023, 3, 1))
    assert periods["prev_mtd"] == (dt.date(2024, 1, 1), dt.date(2024, 2, 1))


def test_date_dimension_week_and_weekday(spark):
    rows = {r["date_key"]: r for r in star.date_dimension(spark, dt.date(2023, 12, 30), dt.date(2024, 3, 1)).collect()}
    jan1 = rows[dt.date(2024, 1, 1)]
    assert (jan1["day_of_week"], jan1["week"], jan1["is_weekend"]) == (1, 0, False)
    assert rows[dt.date(2024, 1, 7)]["week"] == 1 and rows[dt.date(2024, 1, 7)]["is_weekend"]
    assert dt.date(2024, 2, 29) in rows and len(rows) == 63


PRODUCT_SCHEMA = ("id long, sku string, name string, category string, warehouse string, current_stock int, "
                  "reorder_point int, demand_rate double, ordering_cost double, "
                  "holding_cost double, unit_price double, supplier_id long, on_order int")
MONEY_COLUMNS = ["demand_rate", "ordering_cost", "holding_cost", "unit_price"]


def products_df(spark, rows):
    df = spark.createDataFrame([tuple(float(v) if isinstance(v, int) and i in (7, 8, 9, 10) else v
                                      for i, v in enumerate(r)) for r in rows], PRODUCT_SCHEMA)
    return df.select(*[F.col(c).cast("decimal(12,2)") if c in MONEY_COLUMNS else F.col(c) for c in df.columns])


def test_validate_products_rules(spark):
    # made-up catalogue rows, one per rule
    rows = [
        (1, " sku-test-001 ", "Widget", " ", None, 5, None, None, None, None, 10, None, 0),
        (2, "SKU-TEST-001", "Dup", "Tools", "WH-Delhi", 1, 1, None, None, None, 1, None, 0),
        (3, "B", "x" * 151, "Tools", "", -1, 0, -1, None, None, None, None, 0),
        (4, "C", "ok", None, "WH-Pune ", 0, 0, 0, 0, 0, -2, None, 0),
    ]
    out = {r["id"]: r for r in quality.validate_products(products_df(spark, rows)).collect()}
    assert out[1]["sku"] == "SKU-TEST-001" and out[1]["category"] is None and out[1]["warehouse"] == "WH-Pune"
    assert out[1]["accepted"] and out[2]["reasons"] == ["duplicate_sku"]
    assert out[3]["reasons"] == ["name_length", "price_missing", "stock_negative", "cost_negative"]
    assert out[4]["reasons"] == ["price_negative"] and out[4]["warehouse"] == "WH-Pune"


@pytest.mark.parametrize("days,cls", [(75, "critical"), (60, "critical"), (45, "warning"), (10, "")])
def test_idle_class(spark, days, cls):
    assert _one(spark, fn.idle_class("d"), "d int", (days,)) == cls


@pytest.mark.parametrize("rate,cls", [(4.0, "good"), (2.5, "warning"), (1.0, "critical")])
def test_turnover_class(spark, rate, cls):
    assert _one(spark, fn.turnover_class("r"), "r double", (rate,)) == cls


@pytest.mark.parametrize("text,first,last", [("2024-02", dt.date(2024, 2, 1), dt.date(2024, 2, 29)),
                                             ("2023-13", None, None), ("bad", None, None), (None, None, None)])
def test_month_bounds(spark, text, first, last):
    r = _one(spark, fn.month_bounds("t"), "t string", (text,))
    assert (r["first"], r["last"]) == (first, last)


def test_quarter_label(spark):
    assert _one(spark, fn.quarter_label("d"), "d date", (dt.date(2025, 8, 4),)) == "Q3 2025"


@pytest.mark.parametrize("sku,ok", [(" sku-test-001 ", True), ("A", False), ("-AB", False), ("AB CD", False),
                                    ("A" * 51, False), (None, False)])
def test_sku_valid(spark, sku, ok):
    assert _one(spark, fn.sku_valid("s"), "s string", (sku,)) == ok


@pytest.mark.parametrize("text,ok", [("Box of 12 (blue) - 50% off", True), ("<script>", False), ("", True)])
def test_safe_text(spark, text, ok):
    assert _one(spark, fn.safe_text("t"), "t string", (text,)) == ok


def test_status_title_and_reorder_point(spark):
    assert _one(spark, fn.status_title("s"), "s string", ("in_transit",)) == "In Transit"
    assert _one(spark, fn.reorder_point("d", "l", 5), "d double, l int", (2.5, 10)) == pytest.approx(30)

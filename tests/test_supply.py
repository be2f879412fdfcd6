"""Supply planning and past prices on small hand-made tables, against plain loops."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

from stockline.plans import pricing, supply

DAY = dt.date(2025, 12, 31)
PRODUCTS = ("id long, sku string, current_stock int, reorder_point int, demand_rate decimal(12,2), ordering_cost decimal(12,2), "
            "holding_cost decimal(12,2), unit_price decimal(12,2), supplier_id long")
SUPPLIERS = "id long, name string, lead_days int, reliability decimal(5,2)"
ORDERS = ("id long, supplier_id long, product_id long, quantity int, unit_cost decimal(12,2), status string, eta_date date, "
          "created_at timestamp, updated_at timestamp")
MOVES = "id long, product_id long, type string, quantity int, created_at timestamp"


def at(day: int, hour: int = 12, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 12, day, hour, minute, tzinfo=dt.timezone.utc)


def test_requirements_plan_matches_a_loop(spark):
    rng = random.Random(1)
    products = [(i, f"P{i}", rng.choice([0, 5, 400, None]), rng.choice([0, 20, 90]), rng.choice([0, 365, 7300.55, None, -4]),
                 rng.choice([0, 25]), rng.choice([2, None]), 1, rng.choice([1, 2, 9, None])) for i in range(60)]
    suppliers = [(1, "a", 10, 90), (2, "b", -3, 90)]
    orders = [(i, 1, rng.randrange(70), rng.randint(1, 300), 1, rng.choice(["approved", "in_transit", "draft"]),
               rng.choice([None, DAY + dt.timedelta(days=rng.randint(-40, 120))]), at(1), at(1)) for i in range(300)]
    from decimal import Decimal
    money = lambda v: None if v is None else Decimal(str(v))
    p = spark.createDataFrame([(*r[:4], *map(money, r[4:8]), r[8]) for r in products], PRODUCTS)
    o = spark.createDataFrame([(*r[:4], money(r[4]), *r[5:]) for r in orders], ORDERS)
    s = spark.createDataFrame([(*r[:3], money(r[3])) for r in suppliers], SUPPLIERS)
    got = {(r["product_id"], r["week_start"]): tuple(r)[2:] for r in supply.requirements_plan(p, s, o, DAY).collect()}
    assert len(got) == 60 * 13
    for i, _, stock, least, rate, ordering, holding, _, supplier in products:
        closing, rate = stock or 0, money(rate) or 0
        demand = max(0, math.ceil(rate * 7 / 365)) if rate > 0 else 0
        eoq = round(math.sqrt(2 * float(rate) * ordering / holding)) if rate > 0 and ordering and holding else None
        for k in range(13):
            monday = DAY + dt.timedelta(days=1 + 7 * k)
            arrived = sum(q for _, _, pid, q, _, status, eta, _, _ in orders if pid == i and status != "draft" and eta
                          and (eta < monday + dt.timedelta(days=7)) and (k == 0 or eta >= monday))
            available = closing + arrived - demand
            planned = max(eoq or 0, least - available, 1) if available <= least else 0
            closing = available + planned
            lead = {1: 10}.get(supplier, 0)
            assert got[i, monday] == (demand, arrived, available, planned, closing, monday - dt.timedelta(days=lead) if planned else None)
            assert closing >= least


def test_stock_takes_the_latest_receipts_first(spark):
    p = spark.createDataFrame([(1, "A", 25, 0, None, None, None, 3, None), (2, "B", 7, 0, None, None, None, None, None),
                               (3, "C", -2, 0, None, None, None, 5, None), (4, "D", 5, 0, None, None, None, 2, None)],
                              PRODUCTS.replace("decimal(12,2)", "int"))
    p = p.withColumn("unit_price", p["unit_price"].cast("decimal(12,2)"))
    rows = [(1, 1, 1, 10, 2, "received", None, at(1), at(5)), (2, 1, 1, 10, 4, "received", None, at(1), at(5)),  # same moment: id 2 first
            (3, 1, 1, 10, 9, "received", None, at(1), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)),  # half used, another month
            (4, 1, 1, 90, 1, "received", None, at(1), dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)),
            (5, 1, 1, 50, 7, "Received", None, at(1), at(9)), (6, 1, 1, 50, None, "received", None, at(1), at(9)),
            (7, 1, 4, 3, 6, "received", None, at(1), at(9)), (8, 1, None, 3, 6, "received", None, at(1), at(9))]
    o = spark.createDataFrame(rows, ORDERS.replace("unit_cost decimal(12,2)", "unit_cost int"))
    o = o.withColumn("unit_cost", o["unit_cost"].cast("decimal(12,2)"))
    got = {r["id"]: tuple(float(v) for v in tuple(r)[1:]) for r in supply.stock_at_cost(p, o).collect()}
    assert got == {1: (25, 3, 10 * 4 + 10 * 2 + 5 * 9, 0, 75), 2: (0, 0, 0, 7, 0), 3: (0, 0, 0, 0, 0), 4: (3, 1, 18, 2, 10)}


def test_equal_demand_needs_no_safety_stock(spark):
    p = spark.createDataFrame([(i, "x", 0, 4, None, None, None, None, 1) for i in (1, 2, 3)], PRODUCTS)
    s = spark.createDataFrame([(1, "a", 9, None)], SUPPLIERS)
    m = [(d, 1, "OUT", 7, at(d)) for d in range(22, 32)] + [(100, 2, "OUT", 10, at(31)), (100, 2, "OUT", 10, at(31)), (101, 2, "IN", 5, at(30)),
                                                          (102, 2, "OUT", 5, at(21))]
    got = {r["id"]: r for r in supply.safety_stock_levels(p, s, spark.createDataFrame(m, MOVES), DAY, days=10).collect()}
    assert (got[1]["mean_daily"], got[1]["sd_daily"], got[1]["safety_stock"], got[1]["needed_reorder_point"]) == (7, 0, 0, 63)
    assert (got[2]["mean_daily"], got[2]["sd_daily"]) == (1, 3) and abs(got[2]["safety_stock"] - 1.645 * 3 * 3) < 1e-9
    assert (got[3]["mean_daily"], got[3]["safety_stock"], got[3]["reorder_point"]) == (0, 0, 4)


def test_first_receipt_after_the_order_counts(spark):
    s = spark.createDataFrame([(1, "a", 5, None), (2, "a", None, None)], SUPPLIERS)
    o = spark.createDataFrame([(1, 1, 1, 1, None, "draft", dt.date(2025, 12, 12), at(10), at(10)), (2, 1, 1, 1, None, "received", dt.date(2025, 12, 9), at(8), at(8)),
                               (3, 1, 1, 1, None, "received", None, at(8), at(8)), (4, 1, 1, 1, None, "draft", None, at(8), at(8))], ORDERS)
    u = [(1, 1, "received", 1, at(9)), (2, 1, "received", 1, at(12)), (2, 1, "received", 1, at(12)), (3, 1, "received", 1, at(30)), (4, 1, " received", 1, at(11)),
         (5, 2, "received", 1, at(10)), (6, 4, "received", 1, at(12)), (7, 3, "approved", 1, at(9))]
    got = {r["id"]: tuple(r)[1:6] for r in supply.supplier_delivery_record(
        s, o, spark.createDataFrame(u, "update_id long, po_id long, status string, changed_by long, changed_at timestamp")).collect()}
    assert got == {1: (3, (2 + 2 + 4) / 3, 2, 1, 50.0), 2: (0, None, 0, 0, None)}


def test_sales_take_the_last_price_before_them(spark):
    p = spark.createDataFrame([(i, "x", 0, 0, None, None, None, None, None) for i in (1, 2)], PRODUCTS).selectExpr(
        "id", "cast(if(id = 1, 9.5, null) as decimal(12,2)) AS unit_price")
    change = lambda i, when, old, new, **more: (i, "product.update", "product", 1, json.dumps({"field": "unit_price", "old": old, "new": new} | more), when)
    log = [change(1, at(10), 2.5, 3), change(3, at(20, 9), 5, 7.25), change(2, at(20, 9), 3, 5), change(2, at(20, 9), 3, 5),
           change(4, at(21), 1, 99, field="name"), change(5, at(21), "1", "99"), (6, "product.update", "product", 1, '{"field": "unit_price", "old": 1, "ne', at(21)),
           (7, "product.update", "product", 1, "[1]", at(21)), (8, "product.create", "product", 1, log_text := '{"field": "unit_price", "old": 1, "new": 99}', at(21)),
           (9, "product.update", "product", None, log_text, at(21)), (10, "product.update", "product", 1, None, at(21))]
    audit = spark.createDataFrame(log, "id long, action string, target_type string, target_id long, detail string, created_at timestamp")
    moves = [(1, 1, "OUT", 1, at(9)), (2, 1, "OUT", 10, at(10)), (3, 1, "OUT", 100, at(15)), (4, 1, "OUT", 1000, at(20, 8)), (5, 1, "OUT", 10000, at(20, 9)),
             (5, 1, "OUT", 10000, at(20, 9)), (6, 1, "OUT", 100000, at(31, 23)), (7, 1, "out", 5, at(9)), (8, 2, "OUT", 4, at(9)), (9, 3, "OUT", 4, at(9))]
    got = {r["product_id"]: r for r in pricing.sales_at_past_prices(spark.createDataFrame(moves, MOVES), p, audit).collect()}
    assert set(got) == {1, 2} and got[1]["month"] == dt.date(2025, 12, 1)
    assert (got[1]["units"], float(got[1]["value"])) == (111111, 2.5 + 3 * 1110 + 7.25 * 110000) and float(got[1]["current_value"]) == 111111 * 9.5
    assert (got[2]["value"], got[2]["current_value"]) == (0, 0)

"""Report panels under a warehouse / category selection and a period, against pandas."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockline.plans import reports
from stockline.sources.tables import Tables

PERIOD = (dt.date(2025, 6, 1), dt.date(2025, 8, 31))


@pytest.fixture(scope="module")
def frames(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    p = t.products.toPandas()
    m = t.movements.toPandas().drop_duplicates("id")
    m["day"] = pd.to_datetime(m["created_at"], utc=True).dt.tz_convert("UTC").dt.date
    return t, p, m


def _period_rows(p, m, warehouses, categories):
    inside = m[(m["day"] >= PERIOD[0]) & (m["day"] <= PERIOD[1])]
    sel = p.copy()
    if warehouses:
        sel = sel[sel["warehouse"].isin(warehouses)]
    if categories:
        sel = sel[sel["category"].isin(categories)]
    return inside.merge(sel, left_on="product_id", right_on="id", suffixes=("", "_p"))


def test_report_kpis_period_mode(frames):
    t, p, m = frames
    W, C = ["WH-Pune", "WH-Mumbai"], ["Hardware", "Plumbing"]
    got = reports.report_kpis(t.products, t.movements, W, C, PERIOD).first()
    j = _period_rows(p, m, W, C)
    assert got["sku_count"] == j["product_id"].nunique()
    assert got["total_units"] == int(j["quantity"].fillna(0).sum())
    value = sum(float(q) * float(pr) for q, pr in zip(j["quantity"], j["unit_price"]) if pd.notna(q) and pd.notna(pr))
    assert float(got["value"]) == pytest.approx(float(value))
    assert got["out_of_stock"] == int((j["current_stock"] <= 0).sum())
    assert got["below_rop"] == int(((j["current_stock"] <= j["reorder_point"]) & (j["on_order"] <= 0)).sum())


def test_category_breakdown_period_mode(frames):
    t, p, m = frames
    got = {r["category"]: r for r in reports.category_breakdown(t.products, t.movements, [], [], PERIOD).collect()}
    j = _period_rows(p, m, [], [])
    j = j[j["category"].notna() & j["unit_price"].notna()]
    units = j.groupby("category")["quantity"].sum()
    assert set(got) == set(units.index)
    for c, u in units.items():
        assert got[c]["units"] == int(u)
    assert sum(r["pct"] for r in got.values()) == pytest.approx(100, abs=len(got))


def test_selection_equals_prefiltered_catalogue(frames):
    t, p, m = frames
    W, C = ["WH-Delhi"], ["Electrical", "electrical"]
    pre = t.products.filter(F.col("warehouse").isin(W) & F.col("category").isin(C))
    for panel in (reports.warehouse_breakdown, reports.reorder_by_category, reports.category_sku_count):
        a = sorted(map(tuple, panel(t.products, t.movements, W, C).collect()))
        b = sorted(map(tuple, panel(pre, t.movements).collect()))
        assert a == b


def test_period_active_filter_keeps_moving_products(frames):
    t, p, m = frames
    got = reports.category_sku_count(t.products, t.movements, [], [], PERIOD).collect()
    active = set(m[(m["day"] >= PERIOD[0]) & (m["day"] <= PERIOD[1])]["product_id"].dropna().astype(int))
    exp = p[p["id"].isin(active) & p["category"].notna()].groupby("category").size()
    assert {r["category"]: r["c"] for r in got} == exp.to_dict()


def test_movement_series_one_bound_keeps_full_calendar(spark, frames):
    t, p, m = frames
    rows = reports.movement_series(spark, t.products, t.movements, dt.date(2025, 12, 31),
                                   date_from=dt.date(2025, 12, 1)).collect()
    days = sorted(r["day"] for r in rows)
    assert len(days) == 31 and days[0] == dt.date(2025, 12, 1) and days[-1] == dt.date(2025, 12, 31)
    assert {r["label"] for r in rows} >= {"01 Dec", "31 Dec"}


def test_months_by_year_add_up_to_the_year_rollup(frames):
    t, p, m = frames
    nested = {r["year"]: r for r in reports.sales_months_by_year(t.products, t.movements).collect()}
    years = {r["year"]: r for r in reports.sales_rollup(t.products, t.movements).filter("level = 'year'").collect()}
    assert set(nested) == set(years)
    for y, r in nested.items():
        assert r["units"] == years[y]["units"] and r["value"] == years[y]["value"]
        assert sum(x["units"] for x in r["months"]) == r["units"]
        assert [x["month"] for x in r["months"]] == sorted(x["month"] for x in r["months"])

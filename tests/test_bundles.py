"""The bundles' panels equal the same panels computed one by one."""

from __future__ import annotations

import os

import pytest

from stockline.plans import dashboard, reports
from stockline.sources.tables import Tables


def rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def tables(spark, data_dir) -> Tables:
    return Tables(spark, os.path.join(data_dir, "odd"))


def test_report_panels_share_one_movement_table(spark, tables):
    t = tables
    bundle = reports.report_bundle(spark, t.products, t.suppliers, t.movements, t.purchase_orders, t.as_of)
    for name, panel in {
        "period_scorecard": reports.period_scorecard(spark, t.products, t.movements, t.as_of),
        "yearly_movement": reports.yearly_movement(t.products, t.movements),
        "month_category_compare": reports.month_category_compare(t.products, t.movements, t.as_of),
        "sales_scorecard": reports.sales_scorecard(spark, t.products, t.movements, t.as_of),
        "sales_by_warehouse": reports.sales_by_warehouse(t.products, t.movements),
        "top_sellers": reports.top_sellers(t.products, t.movements),
    }.items():
        assert rows(bundle[name]) == rows(panel), name


def test_report_panels_of_a_period(spark, tables):
    t = tables
    period = (t.as_of.replace(day=1), t.as_of)
    bundle = reports.report_bundle(spark, t.products, t.suppliers, t.movements, t.purchase_orders, t.as_of, period=period)
    assert rows(bundle["category_breakdown"]) == rows(reports.category_breakdown(t.products, t.movements, period=period))
    assert rows(bundle["status_distribution"]) == rows(reports.status_distribution(t.products, t.movements, period=period))


def test_dashboard_panels_share_one_movement_table(spark, tables):
    t = tables
    bundle = dashboard.dashboard_bundle(spark, t.products, t.suppliers, t.movements, t.as_of)
    for name, panel in {
        "kpis": dashboard.dashboard_kpis(t.products, t.movements, t.as_of),
        "daily_totals": dashboard.daily_totals(spark, t.movements, t.as_of),
        "most_moved": dashboard.most_moved(t.products, t.movements, t.as_of),
        "top_suppliers": dashboard.top_suppliers_ytd(t.suppliers, t.products, t.movements, t.as_of),
        "turnover": dashboard.turnover_by_category(t.products, t.movements, t.as_of),
    }.items():
        assert rows(bundle[name]) == rows(panel), name

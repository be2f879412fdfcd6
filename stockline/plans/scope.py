"""Report scope: the warehouse / category multi-select and the period filters.

``warehouses`` and ``categories`` are lists of stored values; an empty list
means no filter.  A period is a pair of UTC dates ``(from, to)``, both
inclusive, either may be None.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockline.functions.core import day_range
from stockline.operators.relational import once_with

Period = tuple[dt.date | None, dt.date | None]


def in_scope(products: DataFrame, warehouses: Sequence[str] = (), categories: Sequence[str] = ()) -> DataFrame:
    """Products whose warehouse and category are in the chosen lists."""
    out = products
    if warehouses:
        out = out.filter(F.col("warehouse").isin(list(warehouses)))
    if categories:
        out = out.filter(F.col("category").isin(list(categories)))
    return out


def has_filter(warehouses: Sequence[str] = (), categories: Sequence[str] = (), period: Period | None = None) -> bool:
    return bool(warehouses) or bool(categories) or period is not None


def period_movements(movements: DataFrame, period: Period | None, cols: Sequence[str]) -> DataFrame:
    """Movements of the period (each id once), with the requested columns.

    A missing start or end leaves that side open.
    """
    start, end = period if period else (None, None)
    m = movements.filter(day_range("created_at", start, end)) if period else movements
    return once_with(m, *cols)


def period_active(products: DataFrame, movements: DataFrame, period: Period | None) -> DataFrame:
    """Products that have at least one movement in the period (left semi join)."""
    if period is None:
        return products
    active = period_movements(movements, period, ["product_id"]).select(F.col("product_id").alias("id"))
    return products.join(active, "id", "left_semi")


def scoped(
    products: DataFrame,
    movements: DataFrame,
    warehouses: Sequence[str] = (),
    categories: Sequence[str] = (),
    period: Period | None = None,
) -> DataFrame:
    """Products passing the warehouse, category and period-active filters."""
    return period_active(in_scope(products, warehouses, categories), movements, period)

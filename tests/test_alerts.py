"""Reorder alerts: several arrivals with restarts against a plain loop."""

from __future__ import annotations

import os

import pandas as pd

from helpers import id_cuts, write_part
from stockline.sources.tables import Tables
from stockline.streaming import alerts


def level(balance, least, pct=10):
    return 2 if balance <= 0 or balance * 100 <= least * pct else int(balance <= least)


def loop(movements: pd.DataFrame, products: pd.DataFrame) -> list[tuple]:
    stock = {p.id: int(p.current_stock) for p in products.fillna({"current_stock": 0}).itertuples()}
    least = dict(zip(products["id"], products["reorder_point"].fillna(0), strict=True))
    sku = dict(zip(products["id"], products["sku"], strict=True))
    found = []
    for m in movements.drop_duplicates("id").sort_values("id").itertuples():
        if m.product_id not in stock or m.type not in ("IN", "OUT", "ADJUSTMENT", "RETURN") or not m.quantity > 0:
            continue
        before = stock[m.product_id]
        after = before + int(m.quantity) * (-1 if m.type == "OUT" else 1)
        if after < 0:
            continue
        stock[m.product_id] = after
        old, new = level(before, least[m.product_id]), level(after, least[m.product_id])
        if new > old:
            found.append((m.id, int(m.product_id), sku[m.product_id], m.created_at, ["", "warning", "critical"][new], before, after))
    return found


def test_alerts_across_restarts_equal_a_loop(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    want = loop(t.movements.toPandas(), t.products.toPandas())
    assert {w[4] for w in want} == {"warning", "critical"}
    seen = 0
    for i, (low, high) in enumerate(id_cuts(t.movements, 5)):
        write_part(t.movements, low, high, f"{tmp_path}/source/part-{i}")
        if i == 3:  # a file that was delivered before comes again
            write_part(t.movements, *id_cuts(t.movements, 5)[1], f"{tmp_path}/source/again")
        if i in (1, 2, 4):  # the job stops after each run and starts again
            got = alerts.run_alerts(spark, f"{tmp_path}/source/*", t.products, f"{tmp_path}/job", files_per_batch=1).toPandas()
            assert seen < len(got) < len(want) or i == 4  # alerts come as movements arrive
            seen = len(got)
    assert sorted(got.itertuples(index=False, name=None)) == want


def test_levels():
    import numpy as np

    assert alerts.stock_levels(np.array([51, 50, 6, 5, 0]), 50, 10).tolist() == [0, 1, 1, 2, 2]
    assert alerts.stock_levels(np.array([1, 0]), 0, 10).tolist() == [0, 2]

"""Stock ledger: the fold against a plain loop, slicing, and the streaming form."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import id_cuts, write_part
from stockline.operators import relational
from stockline.operators.ledger_fold import fold_arrays, fold_sorted
from stockline.plans import ledger
from stockline.plans.ledger_slices import stock_ledger_sliced
from stockline.sources.tables import Tables, newest_rows
from stockline.streaming import jobs


def brute_force(movements: pd.DataFrame, products: pd.DataFrame) -> dict:
    bal = {int(i): (int(s) if pd.notna(s) else 0) for i, s in zip(products["id"], products["current_stock"])}
    out = {}
    for r in movements.drop_duplicates("id").sort_values("id").itertuples():
        if pd.isna(r.product_id) or int(r.product_id) not in bal:
            out[r.id] = (False, "invalid", None)
            continue
        pid = int(r.product_id)
        ok = r.type in ("IN", "OUT", "ADJUSTMENT", "RETURN") and pd.notna(r.quantity) and r.quantity > 0
        if not ok:
            out[r.id] = (False, "invalid", bal[pid])
        elif r.type == "OUT" and r.quantity > bal[pid]:
            out[r.id] = (False, "negative_balance", bal[pid])
        else:
            bal[pid] += -int(r.quantity) if r.type == "OUT" else int(r.quantity)
            out[r.id] = (True, None, bal[pid])
    return out


def as_map(df) -> dict:
    return {r["id"]: (r["accepted"], r["reason"], r["balance_after"]) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_matches_loop(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    expected = brute_force(t.movements.toPandas(), t.products.toPandas())
    assert as_map(ledger.stock_ledger(t.movements, t.products)) == expected


def test_fold_vectors():
    # stock 10: OUT 4 -> 6, IN 4 -> 10, OUT 10 -> 0, OUT 11 rejected
    acc, bal = fold_arrays(10, np.array([-4, 4, -10, -11]), np.array([True, False, True, True]), np.array([True] * 4))
    assert list(acc) == [True, True, True, False] and list(bal) == [6, 10, 0, 0]
    acc, bal = fold_arrays(0, np.array([5, 0]), np.array([False, False]), np.array([True, False]))
    assert list(bal) == [5, 5] and list(acc) == [True, False]


def test_fold_many_rejections():
    n = 500
    signed = np.array([-1000] * n + [5])
    acc, bal = fold_arrays(3, signed, np.array([True] * n + [False]), np.array([True] * (n + 1)))
    assert not acc[:n].any() and bal[-1] == 8


def test_fold_carries_one_product_over_batches():
    rows = pd.DataFrame({"id": range(9), "product_id": [1] + [2] * 7 + [3], "type": ["IN"] + ["OUT"] * 7 + ["IN"], "quantity": [2] * 9,
                         "valid": [True] * 9, "opening": [1] + [9] * 7 + [5]})
    whole = pd.concat(fold_sorted(iter([rows])))
    for size in (1, 2, 4):
        parts = pd.concat(fold_sorted(rows.iloc[a:a + size] for a in range(0, 9, size)))
        assert parts.reset_index(drop=True).equals(whole)
    assert list(whole["balance_after"]) == [3, 7, 5, 3, 1, 1, 1, 1, 7] and whole["accepted"].sum() == 6


def test_recording_the_ledger_twice_adds_nothing(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    effects = ledger.ledger_effects(ledger.stock_ledger(t.movements, t.products), t.movements, t.products)
    for _ in range(2):
        ledger.record_ledger(effects, path)
        assert {n: spark.read.parquet(f"{path}/{n}").count() for n in effects} == {n: e.count() for n, e in effects.items()}


def test_recording_later_movements_updates_the_stock(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    middle = t.movements.approxQuantile("id", [0.5], 0)[0]
    for movements in (t.movements.filter(F.col("id") <= middle), t.movements):
        effects = ledger.ledger_effects(ledger.stock_ledger(movements, t.products), movements, t.products)
        ledger.record_ledger(effects, path)
        stored = newest_rows(spark, f"{path}/stock", ["product_id"])
        assert sorted(stored.collect()) == sorted(effects["stock"].collect())
    assert spark.read.parquet(f"{path}/audit").count() == effects["audit"].count()


@pytest.mark.parametrize("slices", [1, 4, 9])
def test_sliced_ledger_equals_a_loop(spark, data_dir, tmp_path, slices):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    expected = brute_force(t.movements.toPandas(), t.products.toPandas())
    assert as_map(stock_ledger_sliced(t.movements, t.products, str(tmp_path), slices)) == expected


def test_sliced_ledger_with_one_busy_product(spark, tmp_path):
    rng = np.random.default_rng(3)
    n = 600
    rows = [(i + 1, 1 if i % 10 else 2, "OUT" if rng.random() < (0.2 if i < 300 else 0.7) else "IN", int(rng.integers(0, 40)), None) for i in range(n)]
    m = spark.createDataFrame(rows, "id long, product_id long, type string, quantity int, sku string")
    p = spark.createDataFrame([(1, 5), (2, None), (3, 8)], "id long, current_stock int")
    got = as_map(stock_ledger_sliced(m, p, str(tmp_path), 6))
    assert got == brute_force(m.toPandas(), p.toPandas())
    assert any(r[1] == "negative_balance" for r in got.values())
    folded = [spark.read.parquet(str(f)).count() for f in tmp_path.glob("folded-*")]
    assert 0 < sum(folded) < n  # covered slices need no fold
    assert got and stock_ledger_sliced(m.limit(0), p, f"{tmp_path}/none").count() == 0


def test_ledger_balance_never_negative(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    out = ledger.stock_ledger(t.movements, t.products)
    assert out.filter("balance_after < 0").count() == 0


def test_ledger_stream_equals_batch_across_restarts(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = f"{work}/source"
    products = t.products
    for i, (lo, hi) in enumerate(id_cuts(t.movements, 6)):
        write_part(t.movements, lo, hi, f"{src}/part-{i:03d}")
        if i % 2 == 1:  # stop and restart the job every second arrival
            stream = jobs.ledger_stream(jobs.file_stream(spark, f"{src}/*", "movements"), products)
            jobs.run_available_now(stream, f"{work}/checkpoint", sink=jobs.ledger_sink(f"{work}/out"))
    assert as_map(jobs.ledger_result(spark, f"{work}/out")) == as_map(ledger.stock_ledger(t.movements, products))


def test_ledger_stream_calls_do_not_grow_with_the_products(spark, tmp_path):
    n = 40_000
    spark.range(n).selectExpr("id", "id as product_id", "cast(null as string) as sku", "if(id % 2 = 0, 'IN', 'OUT') as type", "3 as quantity").write.parquet(f"{tmp_path}/in")
    products = spark.range(n - 1).selectExpr("id", "cast(id % 5 as int) as current_stock")
    stream = jobs.ledger_stream(jobs.file_stream(spark, f"{tmp_path}/in", "movements"), products)
    query = jobs.run_available_now(stream, f"{tmp_path}/checkpoint", sink=jobs.ledger_sink(f"{tmp_path}/out"))
    assert 0 < max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress) <= jobs.LEDGER_GROUPS
    got = jobs.ledger_result(spark, f"{tmp_path}/out").selectExpr("count(*)", "count_if(accepted)", "count_if(reason = 'invalid')").first()
    assert tuple(got) == (n, n // 2 + sum(i % 5 > 2 for i in range(1, n - 1, 2)), 1)


def test_ledger_effects(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    decisions = ledger.stock_ledger(t.movements, t.products)
    effects = ledger.ledger_effects(decisions, t.movements, t.products)
    m = t.movements.toPandas()
    expected = brute_force(m, t.products.toPandas())
    assert effects["audit"].count() == sum(1 for v in expected.values() if v[0])
    assert effects["rejected"].count() == sum(1 for v in expected.values() if not v[0])
    final = {int(p): (int(s) if pd.notna(s) else None) for p, s in t.products.toPandas()[["id", "current_stock"]].values}
    owner = dict(zip(m["id"], m["product_id"]))
    for mid in sorted(expected):
        if expected[mid][2] is not None:
            final[int(owner[mid])] = expected[mid][2]
    stock = {r["product_id"]: r["current_stock"] for r in effects["stock"].collect()}
    assert stock == final


def test_ledger_tasks_keep_their_size_as_movements_grow(spark, monkeypatch):
    monkeypatch.setattr(relational, "TASK_ROWS", 50, raising=False)
    m = spark.range(2000).selectExpr("id", "id % 300 as product_id", "cast(null as string) as sku", "if(id % 3 = 0, 'IN', 'OUT') as type",
                                     "cast(id % 7 as int) as quantity", "1L as user_id", "timestamp '2024-01-01' as created_at")
    p = spark.range(290).selectExpr("id", "cast(if(id % 4 = 0, null, id % 9) as int) as current_stock")
    decisions = ledger.stock_ledger(m, p)
    expected = brute_force(m.toPandas(), p.toPandas())
    assert as_map(decisions) == expected
    assert decisions.rdd.getNumPartitions() >= 40
    effects = ledger.ledger_effects(decisions, m, p)
    assert effects["audit"].rdd.getNumPartitions() == 40
    assert effects["audit"].count() == sum(v[0] for v in expected.values())

"""Relational operators against plain Python."""

from __future__ import annotations

import decimal
import random

from pyspark.sql import functions as F

from stockline.operators.relational import busy_keys, join_spread, ranked_running_sum, top_n_distinct, top_n_per_group
from stockline.operators.sessions import sessionize


def test_ranked_running_sum_with_a_dominant_value(spark):
    rng = random.Random(3)
    # a third of the rows share one value, the rest are spread out
    rows = [(f"S{i:05d}", decimal.Decimal("5.00") if i % 3 == 0 else decimal.Decimal(rng.randint(1, 900)) / 4)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "sku string, value decimal(18,2)")
    got = {r["sku"]: (r["rank"], r["running"]) for r in ranked_running_sum(df, "value", "sku", parts=8).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    total = decimal.Decimal(0)
    for i, (sku, v) in enumerate(ordered, start=1):
        total += v
        assert got[sku] == (i, total)


def test_top_n_distinct_counts_copies_once(spark):
    rows = [(i % 3, i) for i in range(60)] * 4 + [(0, 57)] * 500 + [(None, 1), (None, 1), (0, None)]
    df = spark.createDataFrame(rows, "g int, v int").repartition(6)
    got = sorted((r["g"], r["position"], r["v"]) for r in top_n_distinct(df.where("g is not null"), ["g"], 3, [F.col("v").desc()], "position").collect())
    assert got == [(g, p + 1, 57 + g - 3 * p) for g in range(3) for p in range(3)]
    assert [r["v"] for r in top_n_distinct(df, [], 4, [F.col("v").desc()], "position").orderBy("position").collect()] == [59, 58, 57, 56]
    plan = top_n_distinct(df, ["g"], 3, [F.col("v").desc()], "position")._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan  # rows beyond the limit do not travel


def test_top_n_per_group_with_one_big_group(spark):
    rows = [(1 if i < 700 else i % 5 + 2, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "g long, v long")
    out = top_n_per_group(df, ["g"], 3, [F.col("v").desc()], "pos").collect()
    by = {}
    for r in out:
        by.setdefault(r["g"], []).append((r["pos"], r["v"]))
    assert sorted(by[1]) == [(1, 699), (2, 698), (3, 697)]
    assert all(len(v) == 3 for v in by.values())


def test_sessionize_across_day_chunks(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1, 23, 50)
    # made-up activity: one session spanning midnight, a logout, then a gap
    events = [(1, 1, "login", t0), (2, 1, "view", t0 + dt.timedelta(minutes=20)),
              (3, 1, "logout", t0 + dt.timedelta(minutes=30)), (4, 1, "login", t0 + dt.timedelta(minutes=31)),
              (5, 1, "view", t0 + dt.timedelta(days=3)), (6, 2, "view", t0)]
    df = spark.createDataFrame(events, "id long, user_id long, action string, created_at timestamp")
    out = sessionize(df, "user_id", "created_at", "id", 3600, F.col("action") == "logout")
    got = {r["id"]: r["session"] for r in out.collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 2, 5: 3, 6: 1}


def test_ranks_are_whole_over_many_rows(spark, tmp_path):
    spark.range(300_000).selectExpr("cast(id as string) as sku", "cast(id % 5000 as decimal(12,2)) as v", "id % 7 as more").write.parquet(f"{tmp_path}/rows")
    out = ranked_running_sum(spark.read.parquet(f"{tmp_path}/rows"), "v", "sku")
    row = out.selectExpr("count(distinct rank) as n", "min(rank) as a", "max(rank) as z", "max(running) as s", "count(distinct more) as m").first()
    assert (row["n"], row["a"], row["z"], int(row["s"])) == (300_000, 1, 300_000, 60 * sum(range(5000)))


def test_join_spread_divides_busy_keys(spark):
    rows = spark.range(3000).selectExpr("id", "if(id % 10 = 0, null, if(id % 3 = 0, id % 7, 1)) as key")
    names = spark.createDataFrame([(k, f"n{k}") for k in range(6)], "key long, name string")
    busy = busy_keys(rows, "key", 500)
    assert [r["key"] for r in busy.collect()] == [1]
    got = join_spread(rows, names, "key", busy)
    assert sorted(got.collect(), key=lambda r: r["id"]) == sorted(rows.join(names, "key", "left").collect(), key=lambda r: r["id"])

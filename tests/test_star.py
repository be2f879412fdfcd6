"""Star schema storage: full build, skipped run, incremental build equal to a full build."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from stockline.functions.core import utc_midnight
from stockline.plans import star
from stockline.sources.tables import Tables


def _facts(spark, store):
    return sorted(map(tuple, spark.read.parquet(store.path("fact_movement_daily")).select(*star.FACT_COLUMNS).collect()))


def assert_equal_stars(one, other):
    """Every table and every day, the bookkeeping apart."""
    for table in one.TABLES[:-1]:
        mine, theirs = one.read(table), other.read(table)
        assert sorted(map(str, mine.select(*sorted(mine.columns)).collect())) == sorted(map(str, theirs.select(*sorted(mine.columns)).collect())), table


def test_incremental_equals_full(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    m = t.movements
    w = int(m.select(F.col("id").cast("double").alias("i")).approxQuantile("i", [0.8], 0.0)[0])
    inc = star.StarStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    summary = star.build_star(spark, inc, t.products, t.suppliers, m.filter(F.col("id") <= w), t.as_of)
    assert not summary["skipped"] and summary["counts"]["fact_movement_daily"] > 0
    row = star.etl_summary(spark, summary).first()
    assert row["skipped"] is False and row["incremental"] is False and "dim_date" in row["counts"]
    summary, rebuilt = star.update_star(spark, inc, t.products, t.suppliers, m, t.as_of)
    assert summary["incremental"] and not summary["skipped"] and rebuilt is not None
    assert inc.watermark() == m.agg(F.max("id")).first()[0]

    full = star.StarStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    star.build_star(spark, full, t.products, t.suppliers, m, t.as_of)
    assert _facts(spark, inc) == _facts(spark, full)
    assert_equal_stars(inc, full)
    assert [r["incremental"] for r in inc.read("etl_runs").collect()].count(True) == 1

    # nothing new: the next run is skipped; a rerun after a stop gives the same star
    summary, rebuilt = star.update_star(spark, inc, t.products, t.suppliers, m, t.as_of)
    assert summary["skipped"] and rebuilt is None
    inc.write_state({"movement_watermark": w, "last_built_day": t.as_of.isoformat()})
    star.update_star(spark, inc, t.products, t.suppliers, m, t.as_of)
    assert _facts(spark, inc) == _facts(spark, full)
    dims = spark.read.parquet(inc.path("dim_product"))
    assert dims.count() == dims.select("natural_key").distinct().count()


def test_a_run_over_the_last_days_equals_a_full_build(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    before = t.as_of - dt.timedelta(days=4)
    recent = t.movements.filter(F.col("created_at") >= F.lit(utc_midnight(t.as_of - dt.timedelta(days=50))))
    early = recent.filter(F.col("created_at") < F.lit(utc_midnight(before + dt.timedelta(days=1))))
    inc, full = (star.StarStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")) for _ in range(2))
    star.build_star(spark, inc, t.products, t.suppliers, early, before)
    # ids above the first build's watermark only: the last days, as they arrive later
    later = recent.join(early.select("id"), "id", "left_anti").withColumn("id", F.col("id") + 10**9)
    every = early.unionByName(later)
    star.update_star(spark, inc, t.products, t.suppliers, every, t.as_of)
    star.build_star(spark, full, t.products, t.suppliers, every, t.as_of)
    assert_equal_stars(inc, full)


def test_full_build_replaces_previous_version(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    store = star.StarStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    star.build_star(spark, store, t.products, t.suppliers, t.movements.limit(100), t.as_of)
    first = store.current()
    star.build_star(spark, store, t.products, t.suppliers, t.movements, t.as_of)
    assert store.current() != first
    assert store.read("fact_movement_daily").count() == star.movement_fact(t.products, t.movements, None, t.as_of).count()


def test_extend_dimensions_is_insert_only(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    existing = star.dimension_rows(
        t.products.filter(F.col("id") < 50).withColumn("name", F.lit("stale")), t.suppliers.limit(0)
    )
    out = star.extend_dimensions(existing, t.products, t.suppliers)
    keys = out.select("kind", "natural_key")
    assert keys.count() == keys.distinct().count()
    assert out.filter((F.col("kind") == "product") & (F.col("name") == "stale")).count() == existing.count()
    assert out.filter(F.col("kind") == "product").count() == t.products.select("sku").distinct().count()


def test_new_warehouse_and_later_day_keep_the_star_equal(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    before = t.as_of - dt.timedelta(days=5)
    early = t.movements.filter(F.col("created_at") < F.lit(utc_midnight(before + dt.timedelta(days=1))))
    store = star.StarStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    star.build_star(spark, store, t.products, t.suppliers, early, before)
    codes = {r["warehouse_name"]: r["warehouse_code"] for r in store.read("dim_warehouse").collect()}
    name = min(codes)
    # a made-up warehouse whose name sorts before one with the same code
    moved = t.products.withColumn("warehouse", F.when(F.col("id") == 1, F.concat(F.lit(name[:6]), F.lit("!"))).otherwise(F.col("warehouse")))
    star.update_star(spark, store, moved, t.suppliers, t.movements, t.as_of)
    after = {r["warehouse_name"]: r["warehouse_code"] for r in store.read("dim_warehouse").collect()}
    assert {k: after[k] for k in codes} == codes and len(set(after.values())) == len(after)
    assert store.read("dim_date").agg(F.max("date_key")).first()[0] == t.as_of
    assert store.read("dim_date").count() == store.read("dim_date").distinct().count()


def test_daily_facts_shuffle_each_movement_once_and_each_stock_row_not_at_all(spark):
    day = lambda d: dt.datetime(2024, 3, d, 12, tzinfo=dt.timezone.utc)
    rows = [(1, "A", "IN", 5, day(1)), (2, "A", "OUT", 2, day(2)), (2, "A", "OUT", 2, day(2)), (3, "A", "IN", 4, day(4)),
            (4, "A", "RETURN", 9, day(4)), (5, "B", "OUT", None, day(3)), (6, None, "IN", 1, day(3))]
    movements = spark.createDataFrame(rows, "id long, sku string, type string, quantity int, created_at timestamp")
    products = spark.createDataFrame([("A", "WH-Pune", 10), ("B", " WH-Pune ", None), ("C", " ", 3)], "sku string, warehouse string, current_stock int")
    products = products.withColumn("unit_price", F.lit("1.50").cast("decimal(12,2)")).withColumn("reorder_point", F.lit(1))
    end = dt.date(2024, 3, 4)
    facts, stock = star.movement_fact(products, movements, None, end), star.inventory_fact(products, movements, end, 4)
    assert sorted((r["date_key"].day, r["sku"], r["in_qty"], r["out_qty"]) for r in facts.collect()) == [
        (1, "A", 5, 0), (2, "A", 0, 2), (3, "B", 0, 0), (4, "A", 4, 0)]
    assert sorted((r["sku"], r["date_key"].day, r["stock_on_hand"]) for r in stock.collect()) == [
        ("A", 1, 8), ("A", 2, 6), ("A", 3, 6), ("A", 4, 10), ("B", 1, 0), ("B", 2, 0), ("B", 3, 0), ("B", 4, 0)]
    for fact in (facts, stock):
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(id" not in plan and "hashpartitioning(sku" in plan
    assert "date_key" not in "".join(line for line in plan.splitlines() if "Join" in line)

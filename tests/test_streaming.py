"""Streaming jobs fed file by file, stopped and restarted, against their batch results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from helpers import id_cuts, write_part
from stockline.plans import star
from stockline.sources import ingest
from stockline.sources.tables import Tables
from stockline.streaming import jobs


@pytest.fixture(scope="module")
def odd_tables(spark, data_dir):
    path = os.path.join(data_dir, "odd")
    return path, Tables(spark, path), duck(path)


def _feed(spark, df, parts, run, restart_every=2):
    """Deliver ``df`` as ``parts`` files in id order, running the job after every few."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/source"
    cuts = id_cuts(df, parts)
    for i, (lo, hi) in enumerate(cuts):
        write_part(df, lo, hi, f"{src}/part-{i:03d}")
        if i % restart_every == restart_every - 1 or i == len(cuts) - 1:
            run(f"{src}/*")


def test_dedupe_stream(spark, odd_tables):
    path, t, con = odd_tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run(src):
        jobs.run_available_now(jobs.dedupe_events(jobs.file_stream(spark, src, "audit_log")), f"{work}/ck",
                               path=f"{work}/out")
    _feed(spark, t.audit_log, 5, run)
    assert_same(spark.read.parquet(f"{work}/out"), con, jobs.DEDUPE_EVENTS_STREAM_SQL)


def test_live_kpis_stream(spark, odd_tables):
    path, t, con = odd_tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run(src):
        jobs.run_available_now(jobs.file_stream(spark, src, "movements"), f"{work}/ck",
                               sink=jobs.live_kpis_sink(t.products, f"{work}/raw", f"{work}/out"))
    _feed(spark, t.movements, 4, run)
    assert_same(jobs.latest_rows(spark, f"{work}/out", ["day"]), con, jobs.LIVE_KPIS_STREAM_SQL)


def test_live_kpis_count_rows_however_late(spark, odd_tables):
    _, t, _ = odd_tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write = jobs.live_kpis_sink(t.products, f"{work}/raw", f"{work}/out")
    row = t.movements.orderBy("id").limit(1)
    new = row.withColumn("created_at", F.lit("2025-06-30 12:00:00").cast("timestamp"))
    old = row.withColumn("id", F.col("id") + 1).withColumn("created_at", F.lit("2025-05-01 12:00:00").cast("timestamp"))
    for i, batch in enumerate([new, old, old]):
        write(batch, i)
    got = {str(r["day"]): r["movements"] for r in jobs.latest_rows(spark, f"{work}/out", ["day"]).collect()}
    assert got == {"2025-06-30": 1, "2025-05-01": 1}


def test_activity_windows_stream(spark, odd_tables):
    path, t, con = odd_tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run(src):
        s = jobs.activity_windows_stream(jobs.file_stream(spark, src, "audit_log"))
        jobs.run_available_now(s, f"{work}/ck", sink=jobs.batch_folder_sink(f"{work}/out"), mode="update")
    _feed(spark, t.audit_log, 4, run)
    assert_same(jobs.latest_rows(spark, f"{work}/out", ["window_start"]), con, jobs.ACTIVITY_WINDOW_STREAM_SQL)


def test_daily_totals_stream_within_bounds(spark, odd_tables):
    path, t, con = odd_tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run(src):
        s = jobs.daily_totals_stream(jobs.file_stream(spark, src, "movements"))
        jobs.run_available_now(s, f"{work}/ck", sink=jobs.batch_folder_sink(f"{work}/out"), mode="append")
    _feed(spark, t.movements, 4, run)
    rows = spark.read.parquet(f"{work}/out").collect()
    got = {r["day"]: r["total"] for r in rows}
    assert len(rows) == len(got)  # each day once, when it is closed
    full = {r[0]: r[1] for r in con.sql(
        "SELECT CAST(timezone('UTC', created_at) AS DATE), coalesce(sum(quantity), 0) "
        "FROM (SELECT DISTINCT id, created_at, quantity FROM movements) GROUP BY 1").fetchall()}
    assert set(got) <= set(full)
    # on-time rows dominate: most days are complete
    assert sum(got[d] == full[d] for d in got) > 0.8 * len(full)


def test_movement_stream_ingest(spark, odd_tables):
    path, t, con = odd_tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run(src):
        jobs.run_available_now(jobs.file_stream(spark, src, "movements"), f"{work}/ck",
                               sink=jobs.ingest_sink(t.products, f"{work}/movements", f"{work}/quarantine"))
    _feed(spark, t.movements, 4, run)
    got = spark.read.parquet(f"{work}/movements").select(*ingest.INGEST_COLUMNS)
    assert_same(got, con, ingest.MOVEMENT_INGEST_SQL)
    quarantined = spark.read.parquet(f"{work}/quarantine")
    assert quarantined.count() == quarantined.select("id").distinct().count() > 0


def test_star_stream_equals_full_build(spark, odd_tables):
    path, t, con = odd_tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def run(src):
        jobs.run_available_now(jobs.file_stream(spark, src, "movements"), f"{work}/ck",
                               sink=jobs.star_sink(t.products, t.suppliers, work))
    _feed(spark, t.movements, 3, run)
    got = spark.read.parquet(f"{work}/fact_movement_daily").select(*star.FACT_COLUMNS)
    assert_same(got, con, star.STAR_FULL_BUILD_SQL)
    moved = t.products.join(t.movements.selectExpr("product_id as id"), "id", "left_semi")
    keys = [r["natural_key"] for r in spark.read.parquet(f"{work}/dim_product").collect()]
    assert sorted(keys) == sorted(r["sku"] for r in moved.select("sku").distinct().collect())
    sellers = [r["natural_key"] for r in spark.read.parquet(f"{work}/dim_supplier").collect()]
    assert len(sellers) == len(set(sellers)) > 0


def test_ingest_rerun_adds_nothing(spark, odd_tables):
    path, t, con = odd_tables
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = ingest.read_movement_files(spark, f"{path}/movements.parquet")
    for _ in range(2):
        ok, bad = ingest.ingest_movements(raw, t.products)
        ingest.append_movements(ok, bad, f"{work}/movements", f"{work}/quarantine")
    stored = spark.read.parquet(f"{work}/movements")
    assert stored.count() == stored.select("id").distinct().count()
    assert stored.filter(F.col("reference") == "").count() == 0

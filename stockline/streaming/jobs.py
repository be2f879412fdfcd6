"""Structured Streaming forms of the ledger, live figures, windows,
de-duplication, ingest and star facts.

Every job reads a folder (or glob) of arriving files with a declared schema
and keeps its progress and state in a checkpoint folder, so a stopped job
resumes where it left off.  Sinks are idempotent per micro-batch: aggregate
updates are written to ``<sink>/batch_id=<n>`` (a replayed batch overwrites
its own folder) and read back as the newest row per key; append sinks skip
ids they already hold.  ``run_available_now`` drains what has arrived and
stops, which is how a scheduled job or a test runs them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from stockline.functions import core as fn
from stockline.operators.ledger_fold import ledger_state_step
from stockline.plans.star import (day_parts, dimension_rows, movement_fact, warehouse_dimension, with_surrogate_key,
                                  write_by_day)
from stockline.sources.ingest import append_movements, ingest_movements
from stockline.sources.tables import SCHEMAS, append_once, read_table

# ------------------------------------------------------------------ plumbing


def stream_source(base: str, name: str) -> str:
    """Stream path of a table: its folder, or a one-file glob when the table is a single file."""
    path = os.path.join(base, f"{name}.parquet")
    if os.path.isdir(path):
        return path
    return os.path.join(base, f"[{name[0]}]{name[1:]}.parquet")


def file_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of arriving Parquet files of one operational table, declared schema."""
    r = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(path)


def run_available_now(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
                      path: str | None = None, mode: str = "append") -> StreamingQuery:
    """Process everything that has arrived, then stop (blocks until done)."""
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode).trigger(availableNow=True)
    q = w.foreachBatch(sink).start() if sink is not None else w.format("parquet").start(path)
    q.awaitTermination()
    return q


def batch_folder_sink(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each micro-batch to its own folder (replays overwrite it)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Newest version of every key in a batch-folder sink."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n", "batch_id")


# ------------------------------------------------------------- aggregations

def dedupe_events(events: DataFrame, lateness: str = "3 days", key: str = "id", ts: str = "created_at") -> DataFrame:
    """Each id once; state is kept only for ``lateness`` of event time."""
    return events.withWatermark(ts, lateness).dropDuplicatesWithinWatermark([key])


def daily_totals_stream(movements: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Units per UTC day as one-day event-time windows; appended, each day comes once, when it is closed."""
    m = dedupe_events(movements, lateness)
    return m.groupBy(F.window("created_at", "1 day")).agg(fn.sum_long("quantity").alias("total")).select(
        fn.utc_date(F.col("window.start")).alias("day"), "total"
    )


def live_kpis(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Daily figures of movements (each id once) joined to the catalogue prices."""
    m = movements.join(
        products.select(F.col("id").alias("product_id"), F.col("unit_price").alias("_price")), "product_id", "left"
    )
    q = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    is_out = F.col("type") == "OUT"
    return m.groupBy(F.window("created_at", "1 day")).agg(
        F.count(F.lit(1)).alias("movements"),
        F.sum(q).alias("units"),
        F.sum(F.when(F.col("type") == "IN", q).otherwise(0)).alias("in_units"),
        F.sum(F.when(is_out, q).otherwise(0)).alias("out_units"),
        F.sum(F.when(is_out, F.coalesce(q.cast("decimal(20,0)") * F.col("_price"), F.lit(0)))).alias("_ov"),
    ).select(
        fn.utc_date(F.col("window.start")).alias("day"), "movements", "units", "in_units", "out_units",
        fn.money(F.coalesce("_ov", F.lit(0))).alias("out_value"),
    )


def activity_windows_stream(audit: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Audit events in sliding 24-hour windows starting every whole hour."""
    a = dedupe_events(audit, lateness)
    return a.groupBy(F.window("created_at", "24 hours", "1 hour")).agg(F.count(F.lit(1)).alias("events")).select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "events"
    )


# ------------------------------------------------------------------ ledger

LEDGER_STATE = "keys array<long>, balances array<long>, last_ids array<long>"
LEDGER_OUT = "id long, product_id long, accepted boolean, reason string, balance_after long"
NO_PRODUCT = -(2 ** 63)
#: Groups that the products are divided into; a stream keeps this number for as long as its checkpoint.
LEDGER_GROUPS = 1024


def ledger_stream(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Stock ledger over a movement stream: one balance per product in state,
    with many products in one state entry, since each entry costs a call.

    Rows are decided in id order within a batch, batches in arrival order;
    a replayed id (not above the product's last decided id) is skipped.
    Opening balances come from the catalogue by a stream-static join.
    Movements without a product have no balance and are spread by id.
    """
    types = fn.MOVEMENT_TYPES
    opening = products.select(
        F.col("id").alias("product_id"), F.coalesce("current_stock", F.lit(0)).cast("long").alias("opening")
    )
    valid = (
        F.col("product_id").isNotNull() & F.col("type").isNotNull() & F.col("type").isin(types)
        & F.col("quantity").isNotNull() & (F.col("quantity") > 0)
    )
    change = F.when(valid, F.when(F.col("type") == "OUT", -F.col("quantity")).otherwise(F.col("quantity"))).otherwise(0)
    key = F.coalesce(F.col("product_id"), F.pmod("id", F.lit(1024)) + NO_PRODUCT)
    m = movements.select("id", "product_id", change.cast("long").alias("change"), key.alias("key")).join(opening, "product_id", "left")
    return m.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(LEDGER_GROUPS))).groupBy("group").applyInPandasWithState(
        ledger_state_step, LEDGER_OUT, LEDGER_STATE, "append", GroupStateTimeout.NoTimeout
    )


def ledger_sink(path: str, movements_lookup: Callable[[], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """Accepted and rejected decisions to two folders, one batch folder each."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter("accepted").write.mode("overwrite").parquet(f"{path}/accepted/batch_id={batch_id}")
        batch.filter(~F.col("accepted")).write.mode("overwrite").parquet(f"{path}/rejected/batch_id={batch_id}")
        batch.filter("accepted").select(
            F.lit("movement.record").alias("action"), F.lit("movement").alias("target_type"),
            F.col("id").alias("target_id"),
            F.to_json(F.struct("product_id", F.col("balance_after").alias("new_stock"))).alias("detail"),
        ).write.mode("overwrite").parquet(f"{path}/audit/batch_id={batch_id}")
        batch.unpersist()
    return write


def ledger_result(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/accepted").unionByName(spark.read.parquet(f"{path}/rejected")).drop("batch_id")


# ---------------------------------------------------- ingest and star facts

def ingest_sink(products: DataFrame, target: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """Validate each micro-batch and append it once per id (restart-safe)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = ingest_movements(batch, products)
        append_movements(accepted, rejected, target, quarantine)
    return write


def touched_days(batch: DataFrame, raw_store: str) -> tuple[DataFrame, list] | None:
    """Store the batch's new movements (each id once, by month) and return every
    stored movement of the UTC days the batch touched, with those days.  Rows
    may be late by any length of time; a repeated batch stores nothing twice."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["id"]).withColumn("month", F.trunc(fn.utc_date("created_at"), "month")).persist()
    days = [r["d"] for r in rows.select(fn.utc_date("created_at").alias("d")).distinct().collect()]
    if not days:
        rows.unpersist()
        return None
    try:
        have = spark.read.parquet(raw_store).join(
            F.broadcast(rows.select("month").distinct()), "month", "left_semi"
        ).select("id")
        new = rows.join(have, "id", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        new = rows
    new.write.mode("append").partitionBy("month").parquet(raw_store)
    rows.unpersist()
    months = sorted({d.replace(day=1) for d in days})
    stored = spark.read.parquet(raw_store).filter(F.col("month").isin(months)).filter(fn.utc_date("created_at").isin(days))
    return stored, days


def extend_star_dimensions(batch: DataFrame, products: DataFrame, suppliers: DataFrame, root: str) -> DataFrame:
    """Add warehouses not stored yet, and the products (with their suppliers) that
    first appear in ``batch``; stored rows stay as they are.  Returns the stored warehouses."""
    spark = batch.sparkSession
    path = f"{root}/dim_warehouse"
    try:
        known = spark.read.parquet(path)
    except Exception as err:  # first batch
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        known = None
    append_once(warehouse_dimension(products, known), path, ["warehouse_name"])
    moved = products.join(batch.select(F.col("product_id").alias("id")), "id", "left_semi")
    theirs = suppliers.join(moved.select(F.col("supplier_id").alias("id")), "id", "left_semi")
    rows = with_surrogate_key(dimension_rows(moved, theirs))
    for kind in ("product", "supplier"):
        append_once(rows.filter(F.col("kind") == kind).dropDuplicates(["natural_key"]), f"{root}/dim_{kind}", ["natural_key"])
    return spark.read.parquet(path)


def star_sink(products: DataFrame, suppliers: DataFrame, root: str) -> Callable[[DataFrame, int], None]:
    """Keep the star below ``root`` current: add new dimension keys, then rebuild exactly
    the days a batch touched from every stored movement, overwriting only those partitions."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if touched := touched_days(batch, f"{root}/raw"):
            stored, days = touched
            warehouses = extend_star_dimensions(batch, products, suppliers, root)
            facts = movement_fact(products, stored, None, max(days), warehouses)
            write_by_day(facts, f"{root}/fact_movement_daily", day_parts(products), dynamic=True)
    return write


def live_kpis_sink(products: DataFrame, raw_store: str, path: str) -> Callable[[DataFrame, int], None]:
    """Daily figures of the days each batch touched, one folder per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if touched := touched_days(batch, raw_store):
            live_kpis(touched[0], products).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


# ------------------------------------------------------------------- jobs
# Each job streams one table of a folder (new files arriving there are
# picked up on the next run) into sinks under a fresh folder inside the
# cluster's checkpoint directory, then returns the sink's final result.

def _workdir(spark: SparkSession, name: str) -> str:
    import uuid

    from stockline.sources.tables import require_checkpoint_dir

    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _products(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["products"]).parquet(os.path.join(base, "products.parquet"))


def dedupe_events_stream_job(spark: SparkSession, base: str) -> DataFrame:
    work = _workdir(spark, "dedupe-events")
    stream = dedupe_events(file_stream(spark, stream_source(base, "audit_log"), "audit_log"))
    run_available_now(stream, f"{work}/checkpoint", path=f"{work}/out")
    return spark.read.schema(SCHEMAS["audit_log"]).parquet(f"{work}/out")


def daily_totals_stream_job(spark: SparkSession, base: str) -> DataFrame:
    work = _workdir(spark, "daily-totals")
    stream = daily_totals_stream(file_stream(spark, stream_source(base, "movements"), "movements"))
    run_available_now(stream, f"{work}/checkpoint", sink=batch_folder_sink(f"{work}/out"), mode="append")
    return spark.read.parquet(f"{work}/out").drop("batch_id")


def live_kpis_stream_job(spark: SparkSession, base: str) -> DataFrame:
    work = _workdir(spark, "live-kpis")
    stream = file_stream(spark, stream_source(base, "movements"), "movements")
    run_available_now(stream, f"{work}/checkpoint", sink=live_kpis_sink(_products(spark, base), f"{work}/raw", f"{work}/out"))
    return latest_rows(spark, f"{work}/out", ["day"])


def activity_window_stream_job(spark: SparkSession, base: str) -> DataFrame:
    work = _workdir(spark, "activity-windows")
    stream = activity_windows_stream(file_stream(spark, stream_source(base, "audit_log"), "audit_log"))
    run_available_now(stream, f"{work}/checkpoint", sink=batch_folder_sink(f"{work}/out"), mode="update")
    return latest_rows(spark, f"{work}/out", ["window_start"])


def ledger_stream_job(spark: SparkSession, base: str) -> DataFrame:
    work = _workdir(spark, "ledger")
    stream = ledger_stream(file_stream(spark, stream_source(base, "movements"), "movements"), _products(spark, base))
    run_available_now(stream, f"{work}/checkpoint", sink=ledger_sink(f"{work}/out"))
    return ledger_result(spark, f"{work}/out")


def movement_stream_ingest_job(spark: SparkSession, base: str) -> DataFrame:
    from stockline.sources.ingest import INGEST_COLUMNS

    work = _workdir(spark, "ingest")
    stream = file_stream(spark, stream_source(base, "movements"), "movements")
    run_available_now(stream, f"{work}/checkpoint",
                      sink=ingest_sink(_products(spark, base), f"{work}/movements", f"{work}/quarantine"))
    return spark.read.parquet(f"{work}/movements").select(*INGEST_COLUMNS)


def star_stream_job(spark: SparkSession, base: str) -> DataFrame:
    from stockline.plans.star import FACT_COLUMNS

    work = _workdir(spark, "star")
    stream = file_stream(spark, stream_source(base, "movements"), "movements")
    run_available_now(stream, f"{work}/checkpoint",
                      sink=star_sink(_products(spark, base), read_table(spark, base, "suppliers"), work))
    return spark.read.parquet(f"{work}/fact_movement_daily").select(*FACT_COLUMNS)


# ------------------------------------------------------- results stated in DuckDB SQL
# Final results after a whole stream equal these batch statements.

LIVE_KPIS_STREAM_SQL = """
WITH m AS (SELECT DISTINCT id, product_id, type, quantity, timezone('UTC', created_at) AS ts FROM movements)
SELECT CAST(ts AS DATE) AS day, count(*) AS movements, CAST(coalesce(sum(coalesce(quantity, 0)), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(coalesce(quantity, 0)) FILTER (WHERE type = 'IN'), 0) AS BIGINT) AS in_units,
       CAST(coalesce(sum(coalesce(quantity, 0)) FILTER (WHERE type = 'OUT'), 0) AS BIGINT) AS out_units,
       CAST(coalesce(sum(coalesce(quantity, 0) * p.unit_price) FILTER (WHERE type = 'OUT'), 0) AS DECIMAL(18,2))
         AS out_value
FROM m LEFT JOIN products p ON p.id = m.product_id
GROUP BY CAST(ts AS DATE)
"""

DEDUPE_EVENTS_STREAM_SQL = "SELECT DISTINCT * FROM audit_log"

ACTIVITY_WINDOW_STREAM_SQL = """
WITH e AS (SELECT DISTINCT id, timezone('UTC', created_at) AS ts FROM audit_log),
w AS (SELECT id, date_trunc('hour', ts) - to_hours(k) AS ws FROM e, range(0, 24) t(k))
SELECT ws AS window_start, ws + INTERVAL 24 HOUR AS window_end, count(*) AS events FROM w GROUP BY ws
"""

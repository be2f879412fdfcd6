"""Movement ingest: raw movement files into the clean, month-partitioned
movement table, with rejected rows quarantined with their reasons.

``ingest_movements`` is the pure transformation; ``append_movements`` writes
a batch so that rerunning the same files adds nothing twice: ids already in
the target (looked up only in the months the batch touches, so partition
pruning limits the read) are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockline.functions import core as fn
from stockline.plans.quality import movement_checks
from stockline.sources.tables import SCHEMAS, Tables, run_folder

INGEST_COLUMNS = ["id", "product_id", "sku", "type", "quantity", "reference", "notes", "user_id", "created_at", "month"]


def read_movement_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Raw movement files with the declared movement schema (no inference)."""
    reader = spark.read.schema(SCHEMAS["movements"])
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def clean_text(c) -> Column:
    """Trim surrounding white space; empty text becomes null."""
    t = F.regexp_replace(fn._c(c), r"(?U)^\s+|\s+$", "")
    return F.when(t != "", t)


def ingest_movements(raw: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected): accepted rows cleaned and stamped with their
    UTC month, rejected rows with the list of reasons."""
    checked = movement_checks(raw, products, _psku="sku")
    ok = checked.filter("accepted").select(
        "id", "product_id", F.col("_psku").alias("sku"), "type", "quantity",
        clean_text("reference").alias("reference"), clean_text("notes").alias("notes"),
        "user_id", "created_at", F.trunc(fn.utc_date("created_at"), "month").alias("month"),
    )
    bad = checked.filter(~F.col("accepted")).drop("accepted", "_psku")
    return ok, bad


def _existing_ids(spark: SparkSession, path: str, months: DataFrame | None) -> DataFrame | None:
    try:
        t = spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if months is not None:
        t = t.join(F.broadcast(months), "month", "left_semi")
    return t.select("id")


def append_movements(accepted: DataFrame, rejected: DataFrame, target: str, quarantine: str) -> None:
    """Append accepted rows partitioned by month and rejected rows to quarantine, once per id."""
    spark = accepted.sparkSession
    months = accepted.select("month").distinct()
    have = _existing_ids(spark, target, months)
    new = accepted if have is None else accepted.join(have, "id", "left_anti")
    new.write.mode("append").partitionBy("month").parquet(target)
    seen = _existing_ids(spark, quarantine, None)
    bad = rejected if seen is None else rejected.join(seen, "id", "left_anti")
    bad.write.mode("append").parquet(quarantine)


def movement_ingest_job(spark: SparkSession, path: str) -> DataFrame:
    """Load the movement files into a table by month below the checkpoint folder and return that table."""
    t = Tables(spark, path)
    folder = run_folder(spark, "ingest")
    accepted, rejected = ingest_movements(read_movement_files(spark, f"{path}/movements.parquet"), t.products)
    append_movements(accepted.select(*INGEST_COLUMNS), rejected, f"{folder}/movements", f"{folder}/quarantine")
    return spark.read.schema(accepted.select(*INGEST_COLUMNS).schema).parquet(f"{folder}/movements").select(*INGEST_COLUMNS)


# ------------------------------------------------------- results stated in DuckDB SQL

_WS = "'^[\\s\\pZ\\x{85}]+|[\\s\\pZ\\x{85}]+$'"

MOVEMENT_INGEST_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM movements),
p AS (SELECT DISTINCT id, sku FROM products),
c AS (SELECT m.*, p.sku AS psku, regexp_replace(m.reference, {_WS}, '', 'g') AS ref,
             regexp_replace(m.notes, {_WS}, '', 'g') AS nts
      FROM m JOIN p ON p.id = m.product_id
      WHERE m.type IN ('IN', 'OUT', 'ADJUSTMENT', 'RETURN') AND m.quantity > 0)
SELECT id, product_id, psku AS sku, type, quantity, CASE WHEN ref <> '' THEN ref END AS reference,
       CASE WHEN nts <> '' THEN nts END AS notes, user_id, created_at,
       CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
FROM c
"""

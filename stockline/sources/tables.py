"""Explicit-schema readers for the operational tables.

Every table is read with a declared schema (no inference) so a job fails
fast on drift and Catalyst can prune columns and push filters into the
Parquet scan.  ``Tables`` is a thin lazy accessor: nothing is read until a
DataFrame is used, and each DataFrame is a plain scan the optimizer can
still prune.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockline.functions.core import utc_date

MONEY = T.DecimalType(12, 2)
TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "suppliers": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("initials", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("lead_days", T.IntegerType()),
        T.StructField("spend_amount", MONEY),
        T.StructField("reliability", T.DecimalType(5, 2)),
        T.StructField("tone", T.StringType()),
        T.StructField("created_at", TS),
    ]),
    "products": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("warehouse", T.StringType()),
        T.StructField("current_stock", T.IntegerType()),
        T.StructField("reorder_point", T.IntegerType()),
        T.StructField("demand_rate", MONEY),
        T.StructField("ordering_cost", MONEY),
        T.StructField("holding_cost", MONEY),
        T.StructField("unit_price", MONEY),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("on_order", T.IntegerType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "movements": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("reference", T.StringType()),
        T.StructField("notes", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", TS),
    ]),
    "purchase_orders": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("po_number", T.StringType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_cost", MONEY),
        T.StructField("status", T.StringType()),
        T.StructField("eta_date", T.DateType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]),
    "po_status_updates": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("po_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_by", T.LongType()),
        T.StructField("changed_at", TS),
    ]),
    "app_users": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("last_login", TS),
        T.StructField("created_at", TS),
    ]),
    "audit_log": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("target_type", T.StringType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("detail", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("created_at", TS),
    ]),
    "setting_changes": T.StructType([
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("updated_at", TS),
    ]),
}


def table_path(base: str, name: str) -> str:
    """Location of one table under a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one operational table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one folder.

    ``Tables(spark, path).movements`` is a scan of ``path/movements.parquet``;
    the default reporting day ``as_of`` is the UTC date of the newest
    movement, read once with a one-row aggregate.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._as_of: dt.date | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)

    @property
    def as_of(self) -> dt.date:
        if self._as_of is None:
            self._as_of = latest_day(self.movements)
        return self._as_of


def latest_day(movements: DataFrame) -> dt.date:
    """UTC date of the newest movement (today's date when there are none)."""
    row = movements.agg(F.max("created_at").alias("m")).select(utc_date(F.col("m")).alias("d")).first()
    if row is None or row["d"] is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return row["d"]


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write there; on a cluster
    the folder is set by whoever runs it, never chosen by this library.  A
    single-machine session (``local`` master) without one gets a fresh
    folder of its own, since there every task sees the same disk.
    """
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockline-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder of the cluster")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for what one run of a job writes, below the shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it as read back, so that further outputs do not compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or none if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return None


def append_once(new: DataFrame, path: str, keys: list[str]) -> None:
    """Append rows whose keys are not in the table at ``path`` yet (rerun-safe)."""
    existing = stored_rows(new.sparkSession, path)
    if existing is not None:
        new = new.join(existing.select(*keys), keys, "left_anti")
    new.write.mode("append").parquet(path)


def append_changed(new: DataFrame, path: str, keys: list[str]) -> None:
    """Append a new version of every row that differs from the newest one with its keys."""
    spark = new.sparkSession
    if stored_rows(spark, path) is not None:
        new = new.subtract(newest_rows(spark, path, keys).select(*new.columns))
    new.withColumn("written", F.lit(time.time_ns())).write.mode("append").parquet(path)


def newest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of every row that ``append_changed`` wrote."""
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c != "written"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "written").alias("row"))
    return newest.select("row.*")

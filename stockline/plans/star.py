"""Daily star schema: calendar, warehouse, product and supplier dimensions,
daily movement facts and trailing daily inventory facts.

The facts are pure functions of the operational tables (``movement_fact``,
``inventory_fact``) so the same code serves the full build, the incremental
build, the streaming build and the read-side panels.  ``StarStore`` owns the
storage: a full build writes a new version folder and then adds one commit
marker, so every table of a build becomes visible at once or not at all; an
incremental build overwrites only the affected ``date_key`` partitions of
the current version and stores the new watermark last, so a run stopped
half-way is simply run again.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from stockline.functions import core as fn
from stockline.operators.relational import task_count
from stockline.plans.sqlparts import AS_OF, MOVES
from stockline.sources.tables import Tables, require_checkpoint_dir

FACT_COLUMNS = ["date_key", "warehouse_code", "sku", "in_qty", "out_qty", "net_qty", "in_value", "out_value"]


# -------------------------------------------------------------- dimensions

def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per calendar day with year, quarter, month, names, ISO weekday,
    Sunday-based week of year and weekend flag."""
    d = F.col("date_key")
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date_key"))
    return days.select(
        "date_key",
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.floor((F.dayofyear(d) - 1 + 7 - (F.dayofweek(d) - 1)) / 7).cast("int").alias("week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def date_dimension_for(spark: SparkSession, movements: DataFrame, as_of: dt.date) -> DataFrame:
    """Calendar from the first movement's UTC day to ``as_of``."""
    row = movements.agg(fn.utc_date(F.min("created_at")).alias("d")).first()
    start = row["d"] if row and row["d"] else as_of
    return date_dimension(spark, start, as_of)


def warehouse_dimension(products: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct trimmed warehouse names with a unique code, city and region.

    Names sharing a base code are taken in code-point order; the first keeps
    the code and the later ones get '-2', '-3', ...  With the ``existing``
    dimension, its rows stay as they are and new names count on from the
    highest number that their base code has there.
    """
    names = products.select(F.trim("warehouse").alias("warehouse_name")).filter(
        F.col("warehouse_name").isNotNull() & (F.col("warehouse_name") != "")
    ).distinct()
    parts = fn.warehouse_parts(F.col("warehouse_name"))
    w = names.select("warehouse_name", parts["code"].alias("_base"), parts["city"].alias("city"), parts["region"].alias("region"))
    n = F.row_number().over(Window.partitionBy("_base").orderBy("warehouse_name"))
    if existing is not None:
        base = fn.warehouse_parts(F.col("warehouse_name"))["code"]
        number = F.coalesce(F.expr("try_cast(substring(warehouse_code, length(_base) + 2) as int)"), F.lit(1))
        used = existing.withColumn("_base", base).groupBy("_base").agg(F.max(number).alias("_used"))
        w = w.join(existing.select("warehouse_name"), "warehouse_name", "left_anti").join(used, "_base", "left")
        n = n + F.coalesce("_used", F.lit(0))
    new = w.withColumn("_n", n).select(
        "warehouse_name",
        F.when(F.col("_n") == 1, F.col("_base")).otherwise(F.concat(F.col("_base"), F.lit("-"), F.col("_n").cast("string")))
        .alias("warehouse_code"),
        "city", "region",
    )
    return new if existing is None else existing.select(*new.columns).unionByName(new)


def _product_dim_rows(products: DataFrame) -> DataFrame:
    return products.select(
        F.lit("product").alias("kind"), F.col("sku").alias("natural_key"), "name", "category", "supplier_id",
        "unit_price", F.lit(None).cast("string").alias("location"), F.lit(None).cast("decimal(5,2)").alias("reliability"),
        F.lit(None).cast("int").alias("lead_days"),
    )


def _supplier_dim_rows(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        F.lit("supplier").alias("kind"), F.col("id").cast("string").alias("natural_key"), "name",
        F.lit(None).cast("string").alias("category"), F.lit(None).cast("long").alias("supplier_id"),
        F.lit(None).cast("decimal(12,2)").alias("unit_price"), "location", "reliability", "lead_days",
    )


def dimension_rows(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Product and supplier dimension rows from the current source tables."""
    return _product_dim_rows(products).unionByName(_supplier_dim_rows(suppliers))


def with_surrogate_key(dim: DataFrame) -> DataFrame:
    """Stable surrogate key from (kind, natural key): the same on every run, no shuffle."""
    return dim.withColumn("key", F.xxhash64("kind", "natural_key"))


def extend_dimensions(existing: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Insert-only (type 0) dimension: existing rows kept as stored, new keys
    added with current source values, nothing deleted."""
    current = dimension_rows(products, suppliers)
    new = current.join(existing.select("kind", "natural_key"), ["kind", "natural_key"], "left_anti")
    cols = current.columns
    return existing.select(*cols).unionByName(new.select(*cols))


# ------------------------------------------------------------------- facts

def _located_products(products: DataFrame, warehouses: DataFrame | None = None) -> DataFrame:
    """Products with a non-blank trimmed warehouse and that warehouse's code, from a stored dimension if given."""
    wh = (warehouse_dimension(products) if warehouses is None else warehouses).select("warehouse_name", "warehouse_code")
    p = products.select(
        "sku", F.trim("warehouse").alias("warehouse_name"), "unit_price", "current_stock", "reorder_point"
    ).filter(F.col("warehouse_name").isNotNull() & (F.col("warehouse_name") != ""))
    return p.join(wh, "warehouse_name")


def _per_day(movements: DataFrame, start: dt.date | None, end: dt.date, **parts: Column) -> DataFrame:
    """Sums of ``parts`` per (sku, UTC day) of ``start..end``, each movement id once.

    Copies of a movement have its sku and day, so one shuffle by these brings
    together both the copies to drop and the rows to add up.
    """
    rows = movements.filter(fn.day_range("created_at", start, end) & F.col("sku").isNotNull()).select(
        "id", "sku", fn.utc_date("created_at").alias("date_key"), *(c.cast("long").alias(name) for name, c in parts.items()))
    each = rows.repartition(task_count(movements), "sku", "date_key").dropDuplicates(["id", "sku", "date_key"])
    return each.groupBy("sku", "date_key").agg(*(F.sum(name).alias(name) for name in parts))


def movement_fact(products: DataFrame, movements: DataFrame, start: dt.date | None, end: dt.date,
                  warehouses: DataFrame | None = None) -> DataFrame:
    """Daily movement facts per (day, warehouse, sku) for UTC days ``start..end``.

    Movements are matched to products by exact sku, counted once per id and
    summed per (sku, day) before the join, so a busy product is one row per
    day when it meets the catalogue.  Days with only other movement types
    still give a row of zeros.
    """
    q = F.coalesce("quantity", F.lit(0))
    per = _per_day(movements, start, end, in_qty=F.when(F.col("type") == "IN", q).otherwise(0),
                   out_qty=F.when(F.col("type") == "OUT", q).otherwise(0))
    joined = per.join(_located_products(products, warehouses), "sku")
    price = F.coalesce(F.col("unit_price"), F.lit(0).cast("decimal(12,2)"))
    return joined.select(
        "date_key", "warehouse_code", "sku", "in_qty", "out_qty",
        (F.col("in_qty") - F.col("out_qty")).alias("net_qty"),
        fn.money(F.col("in_qty").cast("decimal(20,0)") * price).alias("in_value"),
        fn.money(F.col("out_qty").cast("decimal(20,0)") * price).alias("out_value"),
    )


def inventory_fact(products: DataFrame, movements: DataFrame, as_of: dt.date, days: int = 30,
                   start: dt.date | None = None, warehouses: DataFrame | None = None) -> DataFrame:
    """Stock on hand per (day, warehouse, sku), walked back from current stock.

    stock(d) = current stock - net IN/OUT of the days after d up to ``as_of``.
    Only the window's movements are read.  A product's net changes, one per day
    at most, are joined to it as one list, and its days are written out from
    that row, so the many rows of the fact take no part in a join or a window.
    ``start`` overrides the first day (used by incremental builds).
    """
    first = start or (as_of - dt.timedelta(days=days - 1))
    if first > as_of:
        first = as_of
    q = F.coalesce("quantity", F.lit(0))
    net = _per_day(movements, first + dt.timedelta(days=1), as_of,
                   net=F.when(F.col("type") == "IN", q).when(F.col("type") == "OUT", -q).otherwise(0))
    changes = net.groupBy("sku").agg(F.collect_list(F.struct("date_key", "net")).alias("_changes"))
    # few rows that become many: an explicit number keeps adaptive execution from merging them
    n = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    p = _located_products(products, warehouses).repartition(n, "sku").join(changes, "sku", "left").withColumn(
        "date_key", F.explode(F.sequence(F.lit(first), F.lit(as_of), F.expr("interval 1 day"))))
    later = F.aggregate("_changes", F.lit(0).cast("long"),
                        lambda total, c: total + F.when(c["date_key"] > F.col("date_key"), c["net"]).otherwise(0))
    stock = F.coalesce("current_stock", F.lit(0)).cast("long")
    walked = p.withColumn("stock_on_hand", stock - F.coalesce(later, F.lit(0)))
    price = F.coalesce(F.col("unit_price"), F.lit(0).cast("decimal(12,2)"))
    return walked.select(
        "date_key", "warehouse_code", "sku", F.col("stock_on_hand").cast("long"), "reorder_point",
        fn.money(F.col("stock_on_hand").cast("decimal(20,0)") * price).alias("inventory_value"),
    )


# ---------------------------------------------------------- read-side panels

def warehouse_analytics(products: DataFrame, inventory: DataFrame, critical_pct: float = 10) -> DataFrame:
    """Per-warehouse snapshot of the latest inventory fact day."""
    last = inventory.agg(F.max("date_key").alias("date_key"))
    snap = inventory.join(last, "date_key", "left_semi")
    s, r = F.col("stock_on_hand"), F.col("reorder_point").cast("long")
    critical = (s <= 0) | (s * 100 <= r * F.lit(float(critical_pct)))
    agg = snap.groupBy("warehouse_code").agg(
        F.count(F.lit(1)).alias("skus"),
        fn.sum_long("stock_on_hand").alias("units"),
        fn.sum_money("inventory_value").alias("value"),
        F.count(F.when(~critical & (s <= r), 1)).alias("low"),
        F.count(F.when(critical, 1)).alias("critical"),
    )
    wh = warehouse_dimension(products)
    return agg.join(wh, "warehouse_code").select(
        "warehouse_code", "warehouse_name", "city", "region", "skus", "units", "value", "low", "critical",
        (F.col("skus") - F.col("low") - F.col("critical")).alias("in_stock"),
    )


def warehouse_movement(products: DataFrame, fact: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Per-warehouse sums of the movement facts over the trailing ``days``."""
    start = as_of - dt.timedelta(days=days - 1)
    f = fact.filter((F.col("date_key") >= F.lit(start)) & (F.col("date_key") <= F.lit(as_of)))
    agg = f.groupBy("warehouse_code").agg(
        *[fn.sum_long(c).alias(c) for c in ("in_qty", "out_qty", "net_qty")],
        *[fn.sum_money(c).alias(c) for c in ("in_value", "out_value")],
    )
    wh = warehouse_dimension(products).select("warehouse_code", "warehouse_name")
    return agg.join(wh, "warehouse_code").select(
        "warehouse_code", "warehouse_name", "in_qty", "out_qty", "net_qty", "in_value", "out_value"
    )


# ----------------------------------------------------------------- storage

#: Rows of one day that one writer task takes.
DAY_ROWS = 500_000


def day_parts(products: DataFrame, busiest: int | None = None) -> int:
    """Writer tasks for a day: a day's facts have one row per product at most.

    Movement facts have no more rows than the ``busiest`` day has movements, if that is known.
    """
    rows = products.count()
    return 1 + (rows if busiest is None else min(rows, busiest)) // DAY_ROWS


def movement_span(movements: DataFrame) -> Row:
    """The first UTC day, the highest id and the number of movements on the busiest day, from one scan."""
    days = movements.groupBy(fn.utc_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("rows"), F.max("id").alias("id"))
    return days.agg(F.min("day").alias("first"), F.max("id").alias("newest"), F.max("rows").alias("busiest")).first()


def write_by_day(df: DataFrame, path: str, parts: int = 1, dynamic: bool = False) -> None:
    """Write a fact partitioned by ``date_key``, each day by ``parts`` tasks with one file each.

    With ``dynamic`` only the days present in ``df`` are replaced.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    w = df.repartition(n, "date_key", F.pmod(F.xxhash64("sku"), F.lit(parts))).write.mode("overwrite")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    w.partitionBy("date_key").parquet(path)


class StarStore:
    """Versioned star schema under one root folder.

    ``<root>/v-<id>/<table>`` holds the tables of one full build and
    the newest marker file in ``<root>/_commits`` names the live version.  A table that a later run
    replaces as a whole gets a folder of its own, named by a marker in ``_replaced``.  Paths go through
    the Hadoop FileSystem API, so the root may be any cluster file system.
    """

    TABLES = ["dim_date", "dim_warehouse", "dim_product", "dim_supplier",
              "fact_movement_daily", "fact_inventory_daily", "etl_state"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _newest(self, folder: str, suffix: str = "") -> str | None:
        """What the newest marker file in a folder names, of those for ``suffix``."""
        p = self._Path(f"{self.root}/{folder}")
        if not self._fs.exists(p):
            return None
        names = [st.getPath().getName() for st in self._fs.listStatus(p)]
        names = [n for n in names if "." in n and not n.startswith(".") and n.endswith(suffix)]
        return max(names).split(".", 1)[1] if names else None

    def _mark(self, folder: str, name: str) -> None:
        """Add one new marker file (nothing is renamed or removed)."""
        self._fs.create(self._Path(f"{self.root}/{folder}/{time.time_ns():020d}.{name}"), False).close()

    def current(self) -> str | None:
        """The live version."""
        return self._newest("_commits")

    def path(self, table: str, version: str | None = None) -> str:
        version = version or self.current()
        return f"{self.root}/{version}/{self._newest(f'{version}/_replaced', f'.{table}') or table}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))

    def write_full(self, tables: dict[str, DataFrame], parts: dict[str, int]) -> str:
        """Write a new version; ``parts`` has the writer tasks for a day of each fact table."""
        version = "v-" + uuid.uuid4().hex
        for name, df in tables.items():
            if name in parts:
                write_by_day(df, self.path(name, version), parts[name])
            else:
                df.write.mode("overwrite").parquet(self.path(name, version))
        self._mark("_commits", version)
        return version

    def overwrite_days(self, table: str, df: DataFrame, parts: int = 1) -> None:
        """Replace only the ``date_key`` partitions present in ``df``."""
        write_by_day(df, self.path(table), parts, dynamic=True)

    def replace(self, table: str, df: DataFrame, parts: int = 1) -> None:
        """Put a new fact table in the place of the old one once it is complete."""
        version, name = self.current(), f"{uuid.uuid4().hex}.{table}"
        write_by_day(df, f"{self.root}/{version}/{name}", parts)
        self._mark(f"{version}/_replaced", name)

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def watermark(self) -> int | None:
        if self.current() is None:
            return None
        value = self.state().get("movement_watermark")
        return None if value is None else int(value)

    def state(self) -> dict:
        """The newest state: one row per key and run was appended, never changed."""
        rows = self.read("etl_state").groupBy("key").agg(F.max_by("value", "written").alias("value")).collect()
        return {r["key"]: r["value"] for r in rows}

    def write_state(self, state: dict) -> None:
        """Append a new state in one file; a stop before it is complete leaves the old one."""
        written = time.time_ns()
        rows = [(k, str(v), written) for k, v in state.items()]
        self.append("etl_state", self.spark.createDataFrame(rows, "key string, value string, written long").coalesce(1))


def _summary(store: StarStore, counts: dict[str, int], skipped: bool, incremental: bool) -> dict:
    """The run's summary, also appended to the star's table ``etl_runs``."""
    summary = {"counts": counts, "skipped": skipped, "incremental": incremental}
    store.append("etl_runs", etl_summary(store.spark, summary).coalesce(1))
    return summary


def build_star(spark: SparkSession, store: StarStore, products: DataFrame, suppliers: DataFrame,
               movements: DataFrame, as_of: dt.date, inventory_days: int = 30) -> dict:
    """Full rebuild: every table written to a new version, then made live at once."""
    span = movement_span(movements)
    wm = span["newest"]
    dims = with_surrogate_key(dimension_rows(products, suppliers))
    tables = {
        "dim_date": date_dimension(spark, span["first"] or as_of, as_of),
        "dim_warehouse": warehouse_dimension(products),
        "dim_product": dims.filter(F.col("kind") == "product"),
        "dim_supplier": dims.filter(F.col("kind") == "supplier"),
        "fact_movement_daily": movement_fact(products, movements, None, as_of),
        "fact_inventory_daily": inventory_fact(products, movements, as_of, inventory_days),
        "etl_state": spark.createDataFrame(
            [("movement_watermark", str(wm if wm is not None else 0), 0), ("last_built_day", as_of.isoformat(), 0)],
            "key string, value string, written long",
        ),
    }
    version = store.write_full(tables, {"fact_movement_daily": day_parts(products, span["busiest"] or 0),
                                        "fact_inventory_daily": day_parts(products)})
    counts = {name: store.spark.read.parquet(store.path(name, version)).count() for name in tables}
    return _summary(store, counts, skipped=False, incremental=False)


def incremental_days(movements: DataFrame, watermark: int, last_built: dt.date) -> dt.date | None:
    """First day to rebuild: the earlier of the first new movement's day and the day after the last build."""
    row = movements.filter(F.col("id") > watermark).agg(fn.utc_date(F.min("created_at")).alias("d")).first()
    if row is None or row["d"] is None:
        return None
    return min(row["d"], last_built + dt.timedelta(days=1))


def update_star(spark: SparkSession, store: StarStore, products: DataFrame, suppliers: DataFrame,
                movements: DataFrame, as_of: dt.date, inventory_days: int = 30) -> tuple[dict, DataFrame | None]:
    """Incremental run: rebuild the affected days from all movements, add new
    dimension rows, then advance the watermark.  Stock is walked back from
    today's, so every day of the inventory window is affected and built anew.  Returns (summary, rebuilt fact
    rows as stored); the rebuilt rows are None when the run is skipped."""
    state = store.state()
    watermark = int(state.get("movement_watermark", 0))
    last_built = dt.date.fromisoformat(state.get("last_built_day", as_of.isoformat()))
    first = incremental_days(movements, watermark, last_built)
    if first is None:
        return _summary(store, {}, skipped=True, incremental=True), None
    known = store.read("dim_warehouse")
    new = warehouse_dimension(products, known).join(known.select("warehouse_name"), "warehouse_name", "left_anti")
    store.append("dim_warehouse", new.select(*known.columns))
    warehouses, calendar = store.read("dim_warehouse"), store.read("dim_date")
    begin = min(first, calendar.agg(F.min("date_key").alias("d")).first()["d"] or first)
    store.append("dim_date", date_dimension(spark, begin, as_of).join(calendar.select("date_key"), "date_key", "left_anti")
                 .select(*calendar.columns))
    facts = movement_fact(products, movements, first, as_of, warehouses)
    span = movement_span(movements)
    store.overwrite_days("fact_movement_daily", facts, day_parts(products, span["busiest"]))
    store.replace("fact_inventory_daily", inventory_fact(products, movements, as_of, inventory_days, warehouses=warehouses),
                  day_parts(products))
    for kind, table in (("product", "dim_product"), ("supplier", "dim_supplier")):
        existing = store.read(table)
        new = with_surrogate_key(dimension_rows(products, suppliers)).filter(F.col("kind") == kind).join(
            existing.select("natural_key"), "natural_key", "left_anti"
        )
        store.append(table, new.select(*existing.columns))
    store.write_state({"movement_watermark": span["newest"], "last_built_day": as_of.isoformat()})
    rebuilt = store.read("fact_movement_daily").filter(F.col("date_key") >= F.lit(first))
    summary = _summary(store, {"fact_movement_daily": rebuilt.count()}, skipped=False, incremental=True)
    summary["first_day"] = first.isoformat()
    return summary, rebuilt


def etl_summary(spark: SparkSession, summary: dict) -> DataFrame:
    """The run summary as a one-row DataFrame (counts as JSON text)."""
    return spark.createDataFrame(
        [(json.dumps(summary["counts"], sort_keys=True), summary["skipped"], summary["incremental"])],
        "counts string, skipped boolean, incremental boolean",
    )


# ------------------------------------------------------------------- jobs

def date_dimension_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return date_dimension_for(spark, t.movements, t.as_of)


def warehouse_dimension_job(spark: SparkSession, path: str) -> DataFrame:
    return warehouse_dimension(Tables(spark, path).products)


def inventory_daily_facts_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return inventory_fact(t.products, t.movements, t.as_of)


def star_full_build_job(spark: SparkSession, path: str) -> DataFrame:
    """Build the whole star below the checkpoint folder and return its movement facts."""
    t = Tables(spark, path)
    store = StarStore(spark, f"{require_checkpoint_dir(spark)}/star-{uuid.uuid4().hex}")
    build_star(spark, store, t.products, t.suppliers, t.movements, t.as_of)
    return store.read("fact_movement_daily").select(*FACT_COLUMNS)


def warehouse_analytics_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    # the snapshot needs only the last day of the inventory walk
    return warehouse_analytics(t.products, inventory_fact(t.products, t.movements, t.as_of, days=1))


def warehouse_movement_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    start = t.as_of - dt.timedelta(days=29)
    return warehouse_movement(t.products, movement_fact(t.products, t.movements, start, t.as_of), t.as_of)


# ------------------------------------------------------- results stated in DuckDB SQL

_WAREHOUSES = """
wn AS (SELECT DISTINCT trim(warehouse) AS n FROM products WHERE warehouse IS NOT NULL AND trim(warehouse) <> ''),
wp AS (SELECT n, CASE WHEN strpos(n, ' - ') > 0 THEN trim(substr(n, strpos(n, ' - ') + 3)) ELSE n END AS body FROM wn),
wc AS (SELECT n, CASE WHEN starts_with(body, 'WH-') THEN trim(substr(body, 4)) ELSE body END AS c0,
              regexp_replace(n, '[^0-9]', '', 'g') AS digits FROM wp),
wd AS (SELECT n, CASE WHEN c0 IS NULL OR c0 = '' THEN 'Unknown' ELSE c0 END AS city, digits FROM wc),
wb AS (SELECT n, city,
              CASE WHEN starts_with(n, 'WH-') THEN 'WH-' || upper(substr(city, 1, 3))
                   ELSE 'WH' || CASE WHEN digits = '' THEN '00' ELSE lpad(substr(digits, 1, 2), 2, '0') END END AS base,
              CASE city WHEN 'Pune' THEN 'Central' WHEN 'Mumbai' THEN 'West' WHEN 'Delhi' THEN 'North'
                        WHEN 'Bengaluru' THEN 'South' WHEN 'Chennai' THEN 'South' ELSE 'General' END AS region
       FROM wd),
wh AS (SELECT n AS warehouse_name, CASE WHEN rn = 1 THEN base ELSE base || '-' || CAST(rn AS VARCHAR) END AS warehouse_code,
              city, region
       FROM (SELECT *, row_number() OVER (PARTITION BY base ORDER BY n) AS rn FROM wb)),
lp AS (SELECT p.sku, p.unit_price, p.current_stock, p.reorder_point, wh.warehouse_code
       FROM products p JOIN wh ON wh.warehouse_name = trim(p.warehouse))
"""

WAREHOUSE_DIMENSION_SQL = f"WITH {_WAREHOUSES} SELECT warehouse_name, warehouse_code, city, region FROM wh"

DATE_DIMENSION_SQL = f"""
WITH {AS_OF},
s AS (SELECT CAST(min(timezone('UTC', created_at)) AS DATE) AS d0 FROM movements),
d AS (SELECT CAST(unnest(generate_series(d0, as_of, INTERVAL 1 DAY)) AS DATE) AS date_key FROM s, params)
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(month(date_key) AS INTEGER) AS month, strftime(date_key, '%b') AS month_name,
       CAST(day(date_key) AS INTEGER) AS day_of_month, CAST(isodow(date_key) AS INTEGER) AS day_of_week,
       CAST(strftime(date_key, '%U') AS INTEGER) AS week, isodow(date_key) IN (6, 7) AS is_weekend
FROM d
"""

_FACT = f"""
{AS_OF}, {MOVES}, {_WAREHOUSES},
f AS (SELECT CAST(m.ts AS DATE) AS date_key, lp.warehouse_code, lp.sku,
             coalesce(sum(coalesce(m.quantity, 0)) FILTER (WHERE m.type = 'IN'), 0) AS in_qty,
             coalesce(sum(coalesce(m.quantity, 0)) FILTER (WHERE m.type = 'OUT'), 0) AS out_qty,
             any_value(lp.unit_price) AS price
      FROM mv m JOIN lp ON lp.sku = m.sku, params WHERE m.ts < CAST(as_of + 1 AS TIMESTAMP)
      GROUP BY 1, 2, 3),
fact AS (SELECT date_key, warehouse_code, sku, CAST(in_qty AS BIGINT) AS in_qty, CAST(out_qty AS BIGINT) AS out_qty,
                CAST(in_qty - out_qty AS BIGINT) AS net_qty,
                CAST(in_qty * coalesce(price, 0) AS DECIMAL(18,2)) AS in_value,
                CAST(out_qty * coalesce(price, 0) AS DECIMAL(18,2)) AS out_value
         FROM f)
"""

STAR_FULL_BUILD_SQL = f"WITH {_FACT} SELECT * FROM fact"

WAREHOUSE_MOVEMENT_SQL = f"""
WITH {_FACT}
SELECT fact.warehouse_code, any_value(wh.warehouse_name) AS warehouse_name,
       CAST(sum(in_qty) AS BIGINT) AS in_qty, CAST(sum(out_qty) AS BIGINT) AS out_qty, CAST(sum(net_qty) AS BIGINT) AS net_qty,
       CAST(sum(in_value) AS DECIMAL(18,2)) AS in_value, CAST(sum(out_value) AS DECIMAL(18,2)) AS out_value
FROM fact JOIN wh ON wh.warehouse_code = fact.warehouse_code, params
WHERE date_key >= as_of - 29 AND date_key <= as_of
GROUP BY fact.warehouse_code
"""

INVENTORY_DAILY_FACTS_SQL = f"""
WITH {AS_OF}, {MOVES}, {_WAREHOUSES},
days AS (SELECT CAST(unnest(generate_series(as_of - 29, as_of, INTERVAL 1 DAY)) AS DATE) AS d FROM params),
net AS (SELECT m.sku, CAST(m.ts AS DATE) AS d,
               sum(CASE WHEN m.type = 'IN' THEN coalesce(m.quantity, 0)
                        WHEN m.type = 'OUT' THEN -coalesce(m.quantity, 0) ELSE 0 END) AS n
        FROM mv m, params WHERE m.ts < CAST(as_of + 1 AS TIMESTAMP) GROUP BY 1, 2),
w AS (SELECT days.d AS date_key, lp.warehouse_code, lp.sku, lp.reorder_point, lp.unit_price,
             coalesce(lp.current_stock, 0)
               - coalesce((SELECT sum(n) FROM net WHERE net.sku = lp.sku AND net.d > days.d), 0) AS soh
      FROM lp, days)
SELECT date_key, warehouse_code, sku, CAST(soh AS BIGINT) AS stock_on_hand, reorder_point,
       CAST(soh * coalesce(unit_price, 0) AS DECIMAL(18,2)) AS inventory_value
FROM w
"""

WAREHOUSE_ANALYTICS_SQL = f"""
WITH {_WAREHOUSES},
x AS (SELECT *, (current_stock <= 0 OR current_stock <= reorder_point * 10 / 100.0) AS crit FROM lp),
g AS (SELECT warehouse_code, count(*) AS skus, CAST(coalesce(sum(current_stock), 0) AS BIGINT) AS units,
             CAST(coalesce(sum(current_stock * coalesce(unit_price, 0)), 0) AS DECIMAL(18,2)) AS value,
             count(*) FILTER (WHERE NOT crit AND current_stock <= reorder_point) AS low,
             count(*) FILTER (WHERE crit) AS critical
      FROM x GROUP BY warehouse_code)
SELECT g.warehouse_code, wh.warehouse_name, wh.city, wh.region, skus, units, value, low, critical,
       skus - low - critical AS in_stock
FROM g JOIN wh ON wh.warehouse_code = g.warehouse_code
"""


__all__ = [
    "StarStore", "build_star", "update_star", "movement_fact", "inventory_fact", "date_dimension",
    "warehouse_dimension", "extend_dimensions", "etl_summary",
]

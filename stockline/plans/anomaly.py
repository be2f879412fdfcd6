"""Anomaly detection on daily movement totals for every product at once.

The z-score rule and the control limits are native Spark over the
product's daily history (windows partitioned by product hold at most
``days`` rows each).  Mean and variance come from exact integer sums, so a
value exactly at the threshold is flagged as the rule says.  The isolation
forest runs per product in ``applyInPandas``.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.operators import models
from stockline.operators.relational import top_n_per_group
from stockline.plans.forecast import _history_sql, daily_history, per_series
from stockline.sources.tables import Tables, append_once, run_folder, written

KEEP = 25


def _is_integral(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() in ("long", "integer", "short", "byte")


def _series_stats(history: DataFrame) -> DataFrame:
    """mu and sigma per product: sigma = max(population sd, 0.5); one value gives (value, 1).

    Integral totals use exact integer sums (the variance numerator
    n x S2 - S1^2 is exact); other inputs use double aggregates.
    """
    y = F.col("y")
    if _is_integral(history, "y"):
        s = history.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(y.cast("decimal(38,0)")).alias("s1"),
            F.sum((y.cast("decimal(38,0)") * y.cast("decimal(38,0)"))).alias("s2"),
        )
        mu = F.col("s1").cast("double") / F.col("n").cast("double")
        var_num = F.col("n").cast("decimal(38,0)") * F.col("s2") - F.col("s1") * F.col("s1")
        sd = F.sqrt(var_num.cast("double") / (F.col("n").cast("double") * F.col("n").cast("double")))
    else:
        s = history.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("n"), F.lit(None).cast("decimal(38,0)").alias("s1"),
            F.avg(y.cast("double")).alias("_mu"), F.stddev_pop(y.cast("double")).alias("_sd"),
        )
        mu, sd = F.col("_mu"), F.col("_sd")
    return s.select(
        "product_id", "n", "s1",
        mu.alias("mu"),
        F.when(F.col("n") < 2, F.lit(1.0)).otherwise(F.greatest(sd, F.lit(0.5))).alias("sigma"),
    )


def _scored(history: DataFrame) -> DataFrame:
    h = history.join(_series_stats(history), "product_id")
    z = (F.col("y").cast("double") - F.col("mu")) / F.col("sigma")
    return h.withColumn("_z", z)


def _describe(z: Column) -> tuple[Column, Column]:
    return (
        F.when(z > 0, F.lit("spike")).otherwise(F.lit("drop")),
        F.bround(z, 2),
    )


def anomaly_zscore(history: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Days at least ``threshold`` standard deviations from the product's mean; 25 strongest kept."""
    s = _scored(history).filter(F.abs("_z") >= F.lit(float(threshold)))
    kind, zr = _describe(F.col("_z"))
    s = s.withColumn("z_score", zr).withColumn("type", kind).withColumn(
        "count", F.count(F.lit(1)).over(Window.partitionBy("product_id"))
    )
    kept = top_n_per_group(s, ["product_id"], KEEP, [F.abs("z_score").desc(), F.col("day").asc()], "rank")
    return kept.select(
        "product_id", "day", "rank", F.col("y").cast("double").alias("value"), "z_score",
        F.least(F.lit(95.0), F.abs("_z") * 30 + 55).alias("confidence"), "type", F.col("count").cast("long"),
    )


def anomaly_forest(history: DataFrame, contamination: float = 0.05, threshold: float = 3.0,
                   min_points: int = 14) -> DataFrame:
    """Isolation-forest flags per product, or the z-score rows (model 'zscore')
    for short series and for series where the forest flags nothing."""
    scored = _scored(history)
    long = scored.filter(F.col("n") >= min_points)
    flags = per_series(long, functools.partial(models.forest_flags, contamination=contamination), models.FOREST_SCHEMA).filter("flagged")
    f = long.join(flags, ["product_id", "day"])
    kind, zr = _describe(F.col("_z"))
    f = f.select(
        "product_id", "day", F.lit("isolation_forest").alias("model"), F.col("y").cast("double").alias("value"),
        zr.alias("z_score"),
        F.bround(F.least(F.lit(99.0), F.greatest(F.lit(60.0), F.abs("score") * 35 + 60)), 1).alias("confidence"),
        kind.alias("type"),
    ).withColumn("count", F.count(F.lit(1)).over(Window.partitionBy("product_id")))
    forest = top_n_per_group(f, ["product_id"], KEEP, [F.abs("z_score").desc(), F.col("day").asc()], "_rank").drop("_rank")
    z = anomaly_zscore(history, threshold).join(forest.select("product_id").distinct(), "product_id", "left_anti")
    z = z.select("product_id", "day", F.lit("zscore").alias("model"), "value", "z_score", "confidence", "type", "count")
    return forest.select(*z.columns).unionByName(z)


def spc_limits(history: DataFrame, limit: float = 3.0) -> DataFrame:
    """Control-chart mean, sigma, UCL and LCL of each product's daily totals.

    The mean is rounded half-even from the exact ratio of integer sums.
    """
    s = _series_stats(history)
    if _is_integral(history, "y"):
        # exact half-even rounding of s1 / n to 2 places from the integer quotient and remainder
        s = s.withColumn("_num", (F.col("s1") * 100).cast("long")).withColumn("_r", F.expr("pmod(_num, n)"))
        s = s.withColumn("_q", F.expr("(_num - _r) div n"))
        half = F.col("_r") * 2
        q = F.when(half > F.col("n"), F.col("_q") + 1).when(
            (half == F.col("n")) & (F.col("_q") % 2 != 0), F.col("_q") + 1
        ).otherwise(F.col("_q"))
        mean = (q / 100.0).cast("double")
    else:
        mean = F.bround("mu", 2)
    return s.select(
        "product_id",
        mean.alias("mean"),
        F.bround("sigma", 2).alias("sigma"),
        F.bround(F.col("mu") + F.lit(float(limit)) * F.col("sigma"), 2).alias("ucl"),
        F.bround(F.greatest(F.lit(0.0), F.col("mu") - F.lit(float(limit)) * F.col("sigma")), 2).alias("lcl"),
    )


def anomaly_run(products: DataFrame, history: DataFrame, contamination: float = 0.05,
                threshold: float = 3.0) -> DataFrame:
    """Forest-or-z-score anomalies of catalogue products with their control limits."""
    a = anomaly_forest(history, contamination, threshold)
    lim = spc_limits(history, threshold)
    return a.join(products.select(F.col("id").alias("product_id"), "sku"), "product_id").join(lim, "product_id").select(
        "product_id", "sku", "day", "model", "z_score", "confidence", "type", "mean", "ucl", "lcl"
    )


def anomaly_log_rows(run: DataFrame, run_id: str, detected_at: dt.datetime) -> DataFrame:
    """One anomaly-log row per kept anomaly with a readable description."""
    desc = F.format_string(
        "%s on %s: %+.2f sigma (mean %.2f)", F.initcap("type"), F.col("day").cast("string"), F.col("z_score"), F.col("mean")
    )
    return run.select(
        F.lit(run_id).alias("run_id"), "product_id", F.col("type").alias("anomaly_type"), "z_score", "confidence",
        desc.alias("description"), "day", F.lit(detected_at).alias("detected_at"),
        F.xxhash64(F.lit(run_id), "product_id", "day").alias("log_id"),
    )


def save_anomaly_run(run: DataFrame, path: str, run_id: str | None = None,
                     detected_at: dt.datetime | None = None) -> str:
    """Append a run to the anomaly log; rerunning the same run id adds nothing."""
    run_id = run_id or uuid.uuid4().hex
    rows = anomaly_log_rows(run, run_id, detected_at or dt.datetime.now(dt.timezone.utc))
    append_once(rows, path, ["run_id", "product_id", "day"])
    return run_id


def recent_anomalies(log: DataFrame, products: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest anomaly-log entries with product sku and name."""
    top = log.orderBy(F.col("detected_at").desc(), F.col("log_id").desc()).limit(n)
    return top.join(products.select(F.col("id").alias("product_id"), "sku", "name"), "product_id", "left").select(
        "log_id", "product_id", "sku", "name", "anomaly_type", "z_score", "confidence", "detected_at"
    )


def anomaly_portfolio(products: DataFrame, history: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Products with z-score anomalies: kept count, largest |z| and the top anomaly."""
    z = anomaly_zscore(history, threshold)
    per = z.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.max(F.abs("z_score")).alias("max_z"),
        F.min_by(F.struct("day", "z_score"), "rank").alias("_top"),
    )
    return per.join(products.select(F.col("id").alias("product_id"), "sku"), "product_id").select(
        "product_id", "sku", "anomaly_count", "max_z", F.col("_top.day").alias("top_day"), F.col("_top.z_score").alias("top_z")
    )


# ------------------------------------------------------------------- jobs

def _hist(spark, path):
    t = Tables(spark, path)
    return t, daily_history(t.movements, t.as_of, 120)


def anomaly_zscore_job(spark: SparkSession, path: str) -> DataFrame:
    return anomaly_zscore(_hist(spark, path)[1])


def anomaly_isolation_forest_job(spark: SparkSession, path: str) -> DataFrame:
    return anomaly_forest(_hist(spark, path)[1])


def spc_limits_job(spark: SparkSession, path: str) -> DataFrame:
    return spc_limits(_hist(spark, path)[1])


def anomaly_run_job(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Find every product's anomalies, append them to the anomaly log in ``store`` (or a new folder), return them."""
    t, h = _hist(spark, path)
    folder = run_folder(spark, "anomalies")
    run = written(anomaly_run(t.products, h), f"{folder}/rows")
    save_anomaly_run(run, f"{store or folder}/log")
    return run


def anomaly_portfolio_job(spark: SparkSession, path: str) -> DataFrame:
    t, h = _hist(spark, path)
    return anomaly_portfolio(t.products, h)


# ------------------------------------------------------- results stated in DuckDB SQL

_STATS = _history_sql(120) + """,
st AS (SELECT product_id, count(*) AS n, sum(y) AS s1, avg(y) AS mu, stddev_pop(y) AS sd FROM h GROUP BY product_id),
zz AS (SELECT h.*, n, mu, CASE WHEN n < 2 THEN 1.0 ELSE greatest(sd, 0.5) END AS sigma,
              (y - mu) / CASE WHEN n < 2 THEN 1.0 ELSE greatest(sd, 0.5) END AS z
       FROM h JOIN st USING (product_id))
"""

_ZSCORE = _STATS + """,
fl AS (SELECT *, round_even(z, 2) AS z_score, count(*) OVER (PARTITION BY product_id) AS cnt FROM zz WHERE abs(z) >= 3),
kept AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY abs(z_score) DESC, day) AS rank FROM fl),
zs AS (SELECT product_id, day, CAST(rank AS INTEGER) AS rank, CAST(y AS DOUBLE) AS value, z_score,
              least(95, abs(z) * 30 + 55) AS confidence, CASE WHEN z > 0 THEN 'spike' ELSE 'drop' END AS type,
              cnt AS count
       FROM kept WHERE rank <= 25)
"""

ANOMALY_ZSCORE_SQL = "WITH " + _ZSCORE + " SELECT * FROM zs"

SPC_LIMITS_SQL = "WITH " + _STATS + """,
q AS (SELECT product_id, n, s1, mu, CASE WHEN n < 2 THEN 1.0 ELSE greatest(sd, 0.5) END AS sigma,
             CAST(floor(100.0 * s1 / n) AS BIGINT) AS q0 FROM st),
r AS (SELECT *, 100 * s1 - q0 * n AS rem FROM q)
SELECT product_id,
       CAST(CASE WHEN 2 * rem > n THEN q0 + 1 WHEN 2 * rem = n AND q0 % 2 <> 0 THEN q0 + 1 ELSE q0 END AS DOUBLE) / 100
         AS mean,
       round_even(sigma, 2) AS sigma, round_even(mu + 3 * sigma, 2) AS ucl, round_even(greatest(0, mu - 3 * sigma), 2) AS lcl
FROM r
"""

ANOMALY_PORTFOLIO_SQL = "WITH " + _ZSCORE + """
SELECT zs.product_id, p.sku, count(*) AS anomaly_count, max(abs(z_score)) AS max_z,
       arg_min(day, rank) AS top_day, arg_min(z_score, rank) AS top_z
FROM zs JOIN products p ON p.id = zs.product_id
GROUP BY zs.product_id, p.sku
"""

"""Demand forecasts for every product at once.

Input of every model is the daily history: per product, the sum of moved
quantity per UTC day over a trailing window (days without movements have no
row).  The moving-average model is plain Spark (window aggregates and an
in-row ``explode`` over the horizon).  The seasonal and ARIMA models run per
product in ``applyInPandas`` on at most ``days`` rows per product; products
with too short a history use the moving average, exactly.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockline.functions import core as fn
from stockline.operators import models
from stockline.operators.relational import once, top_n_per_group
from stockline.plans.sqlparts import AS_OF, MOVES
from stockline.sources.tables import Tables, append_once, run_folder, written

FORECAST_COLUMNS = ["product_id", "step", "ds", "yhat", "lower", "upper", "baseline", "accuracy"]


def daily_history(movements: DataFrame, as_of: dt.date, days: int = 180) -> DataFrame:
    """(product_id, day, y): quantity moved per UTC day, any type, each id once."""
    start = as_of - dt.timedelta(days=days - 1)
    m = once(
        movements.filter(F.col("product_id").isNotNull() & fn.day_range("created_at", start, as_of))
        .select("id", "product_id", "quantity", "created_at")
    )
    return m.groupBy("product_id", fn.utc_date("created_at").alias("day")).agg(fn.sum_long("quantity").alias("y"))


def moving_average_stats(history: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Per series (``keys``): last day, baseline, band sigma and slope of the moving-average model."""
    w_all = Window.partitionBy(*keys)
    h = history.withColumn("n", F.count(F.lit(1)).over(w_all)).withColumn(
        "rd", F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("day").desc()))
    )
    win = F.least(F.lit(14), F.greatest(F.lit(3), F.floor(F.col("n") / 4)))
    y = F.col("y").cast("double")
    stats = h.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.max("day").alias("last_day"),
        F.avg(F.when(F.col("rd") <= win, y)).alias("baseline"),
        F.stddev_pop(F.when(F.col("rd") <= win, y)).alias("_sd"),
        F.avg(F.when(F.col("rd") <= win + 1, y)).alias("_s_last"),
        F.min_by(y, F.col("day")).alias("_v1"),
    )
    sigma = F.when(F.col("n") == 1, F.greatest(F.col("baseline") * 0.1, F.lit(1.0))).otherwise(F.col("_sd"))
    slope = (F.col("_s_last") - F.col("_v1")) / F.col("n")
    return stats.select(*keys, "last_day", "baseline", sigma.alias("sigma"), slope.alias("slope"))


def moving_average(history: DataFrame, horizon: int = 90) -> DataFrame:
    """Moving-average forecast with a 95 % band for every product with history."""
    rows = moving_average_stats(history).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))))
    yhat = F.greatest(F.lit(0.0), F.col("baseline") + F.col("slope") * F.col("step"))
    return rows.select(
        "product_id",
        F.col("step").cast("int"),
        F.date_add("last_day", F.col("step")).alias("ds"),
        yhat.alias("yhat"),
        F.greatest(F.lit(0.0), yhat - 1.96 * F.col("sigma")).alias("lower"),
        (yhat + 1.96 * F.col("sigma")).alias("upper"),
        "baseline",
        F.lit(78.0).alias("accuracy"),
    )


def moving_average_cache_rows(history: DataFrame, run_id, generated_at, horizon: int) -> DataFrame:
    """Forecast-cache rows of moving-average runs, built per product without
    exploding the horizon: the points are generated inside the row.

    ``run_id`` and ``generated_at`` are constants for one run, or Columns when
    ``history`` carries a ``run`` column with several runs' windows (one
    aggregation then serves all runs).
    """
    keys = ("run", "product_id") if "run" in history.columns else ("product_id",)
    st = moving_average_stats(history, keys)

    def point(k):
        yhat = F.greatest(F.lit(0.0), st["baseline"] + st["slope"] * k)
        return F.struct(
            k.cast("int").alias("step"), F.date_add(st["last_day"], k.cast("int")).cast("string").alias("ds"),
            yhat.alias("yhat"), F.greatest(F.lit(0.0), yhat - 1.96 * st["sigma"]).alias("lower"),
            (yhat + 1.96 * st["sigma"]).alias("upper"),
        )

    points = F.transform(F.sequence(F.lit(1), F.lit(int(horizon))), point)
    def as_col(v):
        return v if isinstance(v, Column) else F.lit(v)

    return st.select(
        as_col(run_id).alias("run_id"), "product_id", F.lit("moving_average").alias("model"),
        F.lit(int(horizon)).alias("horizon"), F.lit(78.0).alias("accuracy"),
        F.to_json(F.struct(F.col("baseline"), F.lit(78.0).alias("accuracy"), points.alias("points"))).alias("payload"),
        as_col(generated_at).alias("generated_at"),
    )


def per_series(history: DataFrame, kernel, schema: str) -> DataFrame:
    """Run a one-product kernel on every product's history.

    The fits are much work on few rows, so an explicit number of partitions
    keeps adaptive execution from merging them into one task.
    """
    n = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = history.select("product_id", "day", "y").repartition(n, "product_id").sortWithinPartitions("product_id", "day")
    return rows.mapInPandas(models.per_product(kernel), schema)


def _by_length(history: DataFrame, *points: int) -> list[DataFrame]:
    """Histories of fewer days than the first of ``points``, of fewer than the second, and so on; then the others."""
    # few rows that become one per step: an explicit number keeps adaptive execution from merging them
    n = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    h = history.repartition(n, "product_id").withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("product_id")))
    bounds = zip((0, *points), (*points, None), strict=True)
    return [h.filter((F.col("_n") >= a) & (F.lit(True) if b is None else F.col("_n") < b)).drop("_n") for a, b in bounds]


def _model_or_average(history: DataFrame, horizon: int, min_points: int, kernel) -> DataFrame:
    short, long = _by_length(history, min_points)
    fitted = per_series(long, functools.partial(kernel, horizon=horizon), models.FORECAST_SCHEMA)
    return moving_average(short, horizon).unionByName(fitted)


def seasonal(history: DataFrame, horizon: int = 90) -> DataFrame:
    """Trend plus day-of-week model; moving average below 14 points."""
    return _model_or_average(history, horizon, 14, models.seasonal_forecast)


def arima(history: DataFrame, horizon: int = 90) -> DataFrame:
    """ARIMA(1,1,1) with a 95 % interval; moving average below 20 points."""
    return _model_or_average(history, horizon, 20, models.arima_forecast)


def ensemble(history: DataFrame, horizon: int = 90) -> DataFrame:
    """Mean of the seasonal and ARIMA forecasts per product and step.

    Products long enough for both models are fitted in one pass.  Those too
    short for ARIMA only take the moving average in its place, and those too
    short for both are their moving average, which needs no joining of steps.
    """
    short, middle, long = _by_length(history, 14, 20)
    both = per_series(long, functools.partial(models.ensemble_forecast, horizon=horizon), models.FORECAST_SCHEMA)
    a, b = seasonal(middle, horizon).alias("a"), moving_average(middle, horizon).alias("b")
    mean = [((F.col(f"a.{c}") + F.col(f"b.{c}")) / 2).alias(c) for c in FORECAST_COLUMNS[3:]]
    rest = a.join(b, ["product_id", "step"]).select("product_id", "step", F.col("a.ds").alias("ds"), *mean)
    rest = rest.unionByName(moving_average(short, horizon))
    return both.unionByName(rest).withColumn("accuracy", F.bround("accuracy", 2))


MODELS = {"prophet": seasonal, "arima": arima, "ensemble": ensemble, "moving_average": moving_average}


def forecast_run(products: DataFrame, history: DataFrame, model: str = "prophet", horizon: int = 90) -> DataFrame:
    """The chosen model's rows for every catalogue product with history, with sku and name."""
    rows = MODELS[model](history, horizon)
    return rows.join(products.select(F.col("id").alias("product_id"), "sku", "name"), "product_id").select(
        "product_id", "sku", "name", F.lit(model).alias("model"), *FORECAST_COLUMNS[1:]
    )


def cache_rows(run: DataFrame, run_id: str, generated_at: dt.datetime, horizon: int) -> DataFrame:
    """One forecast-cache row per product and run: model, horizon, accuracy and the result as JSON.

    A product's result holds at most ``horizon`` steps, so collecting it into
    one JSON document per product is bounded.
    """
    points = F.struct("step", F.col("ds").cast("string").alias("ds"), "yhat", "lower", "upper")
    per = run.groupBy("product_id", "model").agg(
        F.first("baseline").alias("baseline"), F.first("accuracy").alias("accuracy"),
        F.sort_array(F.collect_list(points)).alias("points"),
    )
    return per.select(
        F.lit(run_id).alias("run_id"), "product_id", "model", F.lit(int(horizon)).alias("horizon"), "accuracy",
        F.to_json(F.struct("baseline", "accuracy", "points")).alias("payload"),
        F.lit(generated_at).alias("generated_at"),
    )


def save_forecast_run(run: DataFrame, path: str, horizon: int, run_id: str | None = None,
                      generated_at: dt.datetime | None = None) -> str:
    """Append a run to the forecast cache once per (run_id, product_id)."""
    run_id = run_id or uuid.uuid4().hex
    generated_at = generated_at or dt.datetime.now(dt.timezone.utc)
    rows = cache_rows(run, run_id, generated_at, horizon).withColumn("cache_id", F.xxhash64("run_id", "product_id"))
    append_once(rows, path, ["run_id", "product_id"])
    return run_id


def recent_forecasts(cache: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest cached runs per product with baseline and first step read back from JSON.

    The two fields needed are read by JSON path before runs are ranked, so
    that no stored result is shuffled or sorted.
    """
    read = cache.select(
        "product_id", "model", F.col("horizon").cast("int"), "accuracy", "generated_at", "cache_id",
        F.get_json_object("payload", "$.baseline").cast("double").alias("baseline"),
        F.get_json_object("payload", "$.points[0].yhat").cast("double").alias("first_yhat"),
    )
    top = top_n_per_group(read, ["product_id"], n, [F.col("generated_at").desc(), F.col("cache_id").desc()], "position")
    return top.select("product_id", "position", "model", "horizon", "accuracy", "generated_at", "baseline", "first_yhat")


def forecast_portfolio(products: DataFrame, forecast: DataFrame, horizon: int) -> DataFrame:
    """Predicted units over the horizon, baseline, change against baseline and accuracy per product."""
    per = forecast.groupBy("product_id").agg(
        F.sum("yhat").alias("_sum"), F.first("baseline").alias("_b"), F.first("accuracy").alias("accuracy")
    )
    b = F.when(F.col("_b") == 0, F.lit(1.0)).otherwise(F.col("_b"))
    return per.join(products.select(F.col("id").alias("product_id"), "sku"), "product_id").select(
        "product_id", "sku",
        F.floor(F.round("_sum", 6)).cast("long").alias("predicted_units"),
        F.bround(F.round("_b", 9), 1).alias("baseline_r"),
        # rounding to 9 places first removes summation noise, so a true tie rounds to even
        F.bround(F.round((F.col("_sum") / horizon / b - 1) * 100, 9), 1).alias("delta_pct"),
        "accuracy",
    )


def forecast_headline(portfolio: DataFrame, surge_pct: float = 8) -> DataFrame:
    """Total predicted units and the first product (smallest id) whose demand surges past ``surge_pct``."""
    surging = F.col("delta_pct") > surge_pct
    return portfolio.agg(
        F.coalesce(F.sum("predicted_units"), F.lit(0)).cast("long").alias("total_units"),
        F.min_by(F.when(surging, F.struct("sku", "delta_pct")), F.when(surging, F.col("product_id"))).alias("_r"),
    ).select("total_units", F.col("_r.sku").alias("recommended_sku"), F.col("_r.delta_pct").alias("recommended_delta"))


def forecast_backtest(history: DataFrame, as_of: dt.date, holdout_days: int = 14, model: str = "moving_average",
                      horizon: int = 90) -> DataFrame:
    """Held-out accuracy per product: fit on the history before the last
    ``holdout_days`` days, forecast, and compare with the days actually moved.

    Only days with movements are compared (the history has no zero rows).
    accuracy = clamp(100 - 100 x MAE / max(mean actual, 1), 0, 100).
    """
    cut = as_of - dt.timedelta(days=holdout_days - 1)
    train = history.filter(F.col("day") < F.lit(cut))
    test = history.filter(F.col("day") >= F.lit(cut)).select("product_id", F.col("day").alias("ds"), "y")
    pred = MODELS[model](train, horizon).select("product_id", "ds", "yhat")
    j = test.join(pred, ["product_id", "ds"])
    per = j.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"),
        F.avg(F.col("y").cast("double")).alias("_mean"),
    )
    acc = 100 - 100 * F.col("mae") / F.greatest(F.col("_mean"), F.lit(1.0))
    return per.select(
        "product_id", F.lit(model).alias("model"), F.col("days").cast("long"), "mae",
        F.bround(F.least(F.lit(100.0), F.greatest(F.lit(0.0), acc)), 2).alias("accuracy"),
    )


# ------------------------------------------------------------------- jobs

def _hist(spark, path, days=180):
    t = Tables(spark, path)
    return t, daily_history(t.movements, t.as_of, days)


def daily_sku_history_job(spark: SparkSession, path: str) -> DataFrame:
    return _hist(spark, path)[1]


def forecast_moving_average_job(spark: SparkSession, path: str) -> DataFrame:
    return moving_average(_hist(spark, path)[1])


def forecast_seasonal_job(spark: SparkSession, path: str) -> DataFrame:
    return seasonal(_hist(spark, path)[1])


def forecast_arima_job(spark: SparkSession, path: str) -> DataFrame:
    return arima(_hist(spark, path)[1])


def forecast_ensemble_job(spark: SparkSession, path: str) -> DataFrame:
    return ensemble(_hist(spark, path)[1])


def forecast_run_job(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Forecast every product, add the run to the forecast cache in ``store`` (or a new folder), return its rows."""
    t, h = _hist(spark, path)
    folder = run_folder(spark, "forecast")
    run = written(forecast_run(t.products, h), f"{folder}/rows")
    save_forecast_run(run, f"{store or folder}/cache", horizon=90)
    return run


def forecast_portfolio_job(spark: SparkSession, path: str) -> DataFrame:
    t, h = _hist(spark, path)
    return forecast_portfolio(t.products, moving_average(h, 30), 30)


def forecast_backtest_job(spark: SparkSession, path: str) -> DataFrame:
    t, h = _hist(spark, path)
    return forecast_backtest(h, t.as_of)


def forecast_headline_job(spark: SparkSession, path: str) -> DataFrame:
    t, h = _hist(spark, path)
    return forecast_headline(forecast_portfolio(t.products, moving_average(h, 30), 30))


# ------------------------------------------------------- results stated in DuckDB SQL

def _history_sql(days: int) -> str:
    return f"""
{AS_OF}, {MOVES},
h AS (SELECT product_id, CAST(ts AS DATE) AS day, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS y
      FROM mv, params
      WHERE product_id IS NOT NULL AND ts >= CAST(as_of - {days - 1} AS TIMESTAMP) AND ts < CAST(as_of + 1 AS TIMESTAMP)
      GROUP BY 1, 2)
"""


def _moving_average_sql(horizon: int) -> str:
    return _history_sql(180) + f""",
r AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS n,
             row_number() OVER (PARTITION BY product_id ORDER BY day DESC) AS rd FROM h),
w AS (SELECT *, least(14, greatest(3, n // 4)) AS win FROM r),
s AS (SELECT product_id, any_value(n) AS n, max(day) AS last_day,
             avg(y) FILTER (WHERE rd <= win) AS baseline, stddev_pop(y) FILTER (WHERE rd <= win) AS sd,
             avg(y) FILTER (WHERE rd <= win + 1) AS s_last, arg_min(y, day) AS v1
      FROM w GROUP BY product_id),
k AS (SELECT *, CASE WHEN n = 1 THEN greatest(baseline * 0.1, 1.0) ELSE sd END AS sigma, (s_last - v1) / n AS slope
      FROM s),
steps AS (SELECT k.*, unnest(range(1, {horizon + 1})) AS step FROM k),
ma AS (SELECT product_id, CAST(step AS INTEGER) AS step, last_day + CAST(step AS INTEGER) AS ds,
              greatest(0, baseline + slope * step) AS yhat,
              greatest(0, greatest(0, baseline + slope * step) - 1.96 * sigma) AS lower,
              greatest(0, baseline + slope * step) + 1.96 * sigma AS upper,
              baseline, 78.0 AS accuracy
       FROM steps)
"""


DAILY_SKU_HISTORY_SQL = "WITH " + _history_sql(180) + " SELECT * FROM h"

FORECAST_MOVING_AVERAGE_SQL = "WITH " + _moving_average_sql(90) + " SELECT * FROM ma"

_PORTFOLIO = _moving_average_sql(30) + """,
g AS (SELECT product_id, sum(yhat) AS s, any_value(baseline) AS b, any_value(accuracy) AS accuracy
      FROM ma GROUP BY product_id),
pf AS (SELECT g.product_id, p.sku, CAST(floor(round(s, 6)) AS BIGINT) AS predicted_units, round_even(round(b, 9), 1) AS baseline_r,
              round_even(round((s / 30 / CASE WHEN b = 0 THEN 1 ELSE b END - 1) * 100, 9), 1) AS delta_pct, accuracy
       FROM g JOIN products p ON p.id = g.product_id)
"""

FORECAST_PORTFOLIO_SQL = "WITH " + _PORTFOLIO + " SELECT * FROM pf"

FORECAST_HEADLINE_SQL = "WITH " + _PORTFOLIO + """
SELECT CAST(coalesce(sum(predicted_units), 0) AS BIGINT) AS total_units,
       (SELECT sku FROM pf WHERE delta_pct > 8 ORDER BY product_id LIMIT 1) AS recommended_sku,
       (SELECT delta_pct FROM pf WHERE delta_pct > 8 ORDER BY product_id LIMIT 1) AS recommended_delta
FROM pf
"""

"""Side effects of the jobs: logs and caches written once per run, drafts applied, CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from stockline.plans import anomaly, forecast
from stockline.sources.tables import Tables


def _t(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "odd"))


def test_anomaly_log_written_once_per_run(spark, data_dir):
    t = _t(spark, data_dir)
    run = anomaly.anomaly_run(t.products, forecast.daily_history(t.movements, t.as_of, 120))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/anomaly_log"
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rid = anomaly.save_anomaly_run(run, path, "run-1", when)
    anomaly.save_anomaly_run(run, path, rid, when)
    log = spark.read.parquet(path)
    assert log.count() == run.count() > 0
    assert log.filter(F.col("description").isNull()).count() == 0
    recent = anomaly.recent_anomalies(log, t.products, 10)
    assert recent.count() == min(10, log.count())


def test_forecast_cache_written_once_per_product_and_run(spark, data_dir):
    t = _t(spark, data_dir)
    h = forecast.daily_history(t.movements, t.as_of, 180)
    run = forecast.forecast_run(t.products, h, "arima", 14)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/forecast_cache"
    for _ in range(2):
        forecast.save_forecast_run(run, path, 14, run_id="r1")
    cache = spark.read.parquet(path)
    assert cache.count() == run.select("product_id").distinct().count()
    back = forecast.recent_forecasts(cache, 5).collect()
    first = {r["product_id"]: r["yhat"] for r in run.filter("step = 1").collect()}
    assert all(abs(r["first_yhat"] - first[r["product_id"]]) < 1e-9 for r in back)


def test_runs_into_one_store_add_up(spark, data_dir, tmp_path):
    path = os.path.join(data_dir, "odd")
    rows = [anomaly.anomaly_run_job(spark, path, str(tmp_path)).count() for _ in range(2)]
    log = spark.read.parquet(f"{tmp_path}/log")
    assert log.count() == sum(rows) > 0 and log.select("run_id").distinct().count() == 2


def test_stored_forecasts_are_read_before_runs_are_ranked(spark):
    cache = spark.range(4).selectExpr("id as cache_id", "id % 2 as product_id", "'moving_average' as model", "1 as horizon", "78.0D as accuracy",
                                      "timestamp_seconds(id) as generated_at", """concat('{"baseline":2.5,"points":[{"yhat":', id, '.5}]}') as payload""")
    recent = forecast.recent_forecasts(cache.repartition(2), 1)
    assert {(r["product_id"], r["baseline"], r["first_yhat"]) for r in recent.collect()} == {(0, 2.5, 2.5), (1, 2.5, 3.5)}
    plan = recent._jdf.queryExecution().optimizedPlan().toString()  # the last step comes first
    assert plan.index("Window") < plan.index("get_json_object")

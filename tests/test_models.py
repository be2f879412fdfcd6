"""Forecast and anomaly rules checked against hand-computed vectors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from helpers import history, pattern
from stockline.operators import models
from stockline.plans import anomaly, forecast


def _ma(spark, values, horizon=3):
    return forecast.moving_average(history(spark, values), horizon).orderBy("step").collect()


def test_moving_average_five_points(spark):
    rows = _ma(spark, pattern(5))
    assert rows[0]["baseline"] == pytest.approx(56)
    assert [r["yhat"] for r in rows] == pytest.approx([57, 58, 59])
    assert rows[0]["lower"] == pytest.approx(53.79933340276332)
    assert rows[0]["upper"] == pytest.approx(60.20066659723668)
    assert rows[0]["accuracy"] == 78.0


@pytest.mark.parametrize("values,baseline", [
    (pattern(2), 51), (pattern(8), 57.333333333333336), (list(range(1, 61)), 53.5), (pattern(60), 56),
])
def test_moving_average_baselines(spark, values, baseline):
    assert _ma(spark, values)[0]["baseline"] == pytest.approx(baseline)


def test_moving_average_two_points_band(spark):
    assert _ma(spark, pattern(2))[0]["lower"] == pytest.approx(49.54)


def test_moving_average_single_point(spark):
    r = _ma(spark, [5])[0]
    assert r["baseline"] == pytest.approx(5)
    assert (r["lower"], r["upper"]) == pytest.approx((3.04, 6.96))


def test_moving_average_ds_follows_last_day(spark):
    rows = _ma(spark, pattern(5), horizon=2)
    assert (rows[1]["ds"] - rows[0]["ds"]).days == 1


def test_ensemble_short_history_equals_moving_average(spark):
    rows = forecast.ensemble(history(spark, pattern(10)), 3).orderBy("step").collect()
    assert rows[0]["yhat"] == pytest.approx(52.45)
    assert rows[0]["lower"] == pytest.approx(49.24933340276332)
    assert rows[0]["upper"] == pytest.approx(55.650666597236686)
    assert rows[0]["baseline"] == pytest.approx(52)
    assert rows[0]["accuracy"] == pytest.approx(78)


def test_ensemble_joins_steps_only_where_the_models_differ(spark, monkeypatch):
    fitted, seasonal = [], forecast.seasonal
    monkeypatch.setattr(forecast, "seasonal", lambda h, horizon: fitted.append(h) or seasonal(h, horizon))
    h = history(spark, pattern(13), 1).unionByName(history(spark, pattern(16), 2)).unionByName(history(spark, pattern(30), 3))
    rows = forecast.ensemble(h, 4).toPandas().sort_values(["product_id", "step"])
    assert [r[0] for r in fitted[0].select("product_id").distinct().collect()] == [2]
    assert rows["product_id"].tolist() == [1] * 4 + [2] * 4 + [3] * 4
    parts = [f(h, 4).toPandas().sort_values(["product_id", "step"]) for f in (seasonal, forecast.arima)]
    for c in ("yhat", "lower", "upper", "baseline"):
        assert rows[c].to_numpy() == pytest.approx((parts[0][c].to_numpy() + parts[1][c].to_numpy()) / 2)


def test_seasonal_and_arima_fall_back_below_their_minimum(spark):
    h = history(spark, pattern(13))
    ma = forecast.moving_average(h, 5).orderBy("step").toPandas()
    pd.testing.assert_frame_equal(forecast.seasonal(h, 5).orderBy("step").toPandas(), ma)
    h19 = history(spark, pattern(19))
    pd.testing.assert_frame_equal(
        forecast.arima(h19, 5).orderBy("step").toPandas(), forecast.moving_average(h19, 5).orderBy("step").toPandas()
    )


def test_seasonal_fits_a_weekly_pattern(spark):
    rows = forecast.seasonal(history(spark, pattern(56)), 7).orderBy("step").collect()
    assert rows[0]["accuracy"] > 99
    assert all(r["lower"] <= r["yhat"] <= r["upper"] for r in rows)
    # the pattern continues: the next value after 56 points is base + 2 x (56 mod 7)
    assert rows[0]["yhat"] == pytest.approx(50, abs=0.5)


def test_arima_interval_widens_and_stays_non_negative(spark):
    rng = np.random.default_rng(7)
    y = [int(v) for v in np.round(100 + np.cumsum(rng.normal(0, 3, 60)))]
    rows = forecast.arima(history(spark, y), 10).orderBy("step").collect()
    widths = [r["upper"] - r["lower"] for r in rows]
    assert widths[-1] >= widths[0]
    assert all(r["lower"] >= 0 for r in rows)
    assert 0 <= rows[0]["accuracy"] <= 99.5
    assert rows[0]["baseline"] == pytest.approx(float(np.mean(y[-14:])))


def _z(spark, values, t, kind="long"):
    return anomaly.anomaly_zscore(history(spark, values, kind=kind), t).orderBy("rank").collect()


def test_zscore_small_z_confidence(spark):
    assert _z(spark, [10, 30] * 4, 0)[0]["confidence"] == pytest.approx(85.0)


def test_zscore_single_spike(spark):
    rows = _z(spark, [0] * 7 + [400], 2.5)
    assert len(rows) == 1 and rows[0]["count"] == 1
    assert rows[0]["confidence"] == pytest.approx(95.0) and rows[0]["type"] == "spike"


def test_zscore_types_at_zero(spark):
    by_value = {r["value"]: r for r in _z(spark, [5, 10, 15], 0)}
    assert by_value[10]["type"] == "drop" and by_value[10]["z_score"] == 0
    assert by_value[5]["z_score"] == pytest.approx(-1.22)
    assert by_value[15]["z_score"] == pytest.approx(1.22)


def test_zscore_keeps_25_and_counts_all(spark):
    rows = _z(spark, [5, 10, 15] * 10, 0)
    assert rows[0]["count"] == 30 and len(rows) == 25
    assert abs(rows[0]["z_score"]) == pytest.approx(1.22) and rows[0]["value"] == 5


def test_zscore_orders_by_magnitude(spark):
    assert _z(spark, [2, 20, 4], 0.4)[0]["value"] == 20


def test_zscore_threshold_equality_counts(spark):
    values = [0, 100, 200, 0, 100, 200, 0, 100, 200, 0]
    mu = sum(values) / len(values)
    sigma = max(math.sqrt(sum((v - mu) ** 2 for v in values) / len(values)), 0.5)
    rows = _z(spark, values, (200 - mu) / sigma)
    assert rows[0]["count"] == 3


@pytest.mark.parametrize("values,expected", [
    ([1.0, 2.0], {"mean": 1.5, "sigma": 0.5}),
    ([1.111] * 3, {"mean": 1.11, "sigma": 0.5, "ucl": 2.61, "lcl": 0.0}),
    ([10.111] * 3, {"mean": 10.11, "ucl": 11.61, "lcl": 8.61}),
    ([1.0, 2.234], {"sigma": 0.62}),
])
def test_spc_limits(spark, values, expected):
    r = anomaly.spc_limits(history(spark, values, kind="double")).first()
    for k, v in expected.items():
        assert r[k] == pytest.approx(v)


def test_spc_mean_rounds_exact_ties_to_even(spark):
    # 107 / 40 = 2.675 exactly: half-even gives 2.68 (2.675 is not exact in binary)
    values = [3] * 27 + [2] * 13
    assert anomaly.spc_limits(history(spark, values)).first()["mean"] == pytest.approx(2.68)


def test_forest_flags_lone_spike(spark):
    rows = anomaly.anomaly_forest(history(spark, pattern(120, spike_at=60))).collect()
    assert rows and rows[0]["model"] == "isolation_forest"
    spike = [r for r in rows if r["value"] == 250]
    assert spike and spike[0]["z_score"] == pytest.approx(10.64) and spike[0]["type"] == "spike"
    assert 60 <= spike[0]["confidence"] <= 99


def test_forest_boundary_length_fourteen(spark):
    rows = anomaly.anomaly_forest(history(spark, pattern(14, spike_at=7))).collect()
    assert rows[0]["model"] == "isolation_forest"
    assert any(r["value"] == 250 and r["z_score"] == pytest.approx(3.6) for r in rows)


def test_forest_short_series_uses_zscore(spark):
    rows = anomaly.anomaly_forest(history(spark, pattern(8, spike_at=4, mult=10)), threshold=2).collect()
    assert rows and {r["model"] for r in rows} == {"zscore"}


def test_isolation_scores_rank_outlier_highest():
    x = np.array(pattern(60, spike_at=30), dtype=float)
    s = models.isolation_scores(x)
    assert int(np.argmax(s)) == 30


def test_backtest_perfect_on_a_constant_series(spark):
    import datetime as dt

    h = history(spark, [20] * 40, start=dt.date(2024, 1, 1))
    r = forecast.forecast_backtest(h, dt.date(2024, 2, 9), holdout_days=14).first()
    assert r["days"] == 14 and r["mae"] == pytest.approx(0) and r["accuracy"] == pytest.approx(100)


def test_backtest_held_out_error_matches_hand_count(spark):
    import datetime as dt

    values = [10] * 20 + [16] * 14
    h = history(spark, values, start=dt.date(2024, 1, 1))
    r = forecast.forecast_backtest(h, dt.date(2024, 2, 3), holdout_days=14).first()
    # fit on twenty 10s: flat forecast 10, held-out actual 16 -> MAE 6, accuracy 100 - 600/16
    assert r["mae"] == pytest.approx(6) and r["accuracy"] == pytest.approx(62.5)

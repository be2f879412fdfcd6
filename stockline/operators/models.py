"""Per-product model kernels run inside ``applyInPandas``.

Each kernel receives one product's daily history (at most a few hundred
rows: one row per day with movements in the trailing window), so a group is
bounded by the window length however busy the product is.  Only numpy and
pandas are used:

* ``seasonal_forecast``: least squares on an intercept, a linear trend in
  days and six day-of-week effects; the band is 1.96 residual standard
  deviations.
* ``arima_forecast``: ARIMA(1,1,1) without constant fitted by conditional
  sum of squares (coarse grid, then two refinements); the 95 % interval comes
  from the psi weights of the integrated process.
* ``isolation_scores``: an isolation forest on the one-dimensional values
  (random split points between the node's minimum and maximum, subsamples of
  at most 256 values, depth limit log2 of the subsample) with the usual
  average-path-length normalisation.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

FORECAST_SCHEMA = ("product_id long, step int, ds date, yhat double, lower double, upper double, "
                   "baseline double, accuracy double")
FOREST_SCHEMA = "product_id long, day date, flagged boolean, score double"

Z95 = 1.96


def per_product(kernel):
    """mapInPandas function that runs a one-product kernel over rows sorted by
    product, holding one batch and one product's history at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None  # rows of the product that may go on in the next batch
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if not len(rows):
                continue
            last = rows["product_id"] == rows["product_id"].iloc[-1]
            held = rows[last]
            done = [kernel(g) for _, g in rows[~last].groupby("product_id", sort=False)]
            if done:
                yield pd.concat(done, ignore_index=True)
        if held is not None:
            yield kernel(held)
    return run


def ensemble_forecast(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Mean of the seasonal and the ARIMA forecast of one product."""
    a, b = seasonal_forecast(pdf, horizon), arima_forecast(pdf, horizon)
    for c in ("yhat", "lower", "upper", "baseline", "accuracy"):
        a[c] = (a[c] + b[c]) / 2
    return a


def accuracy(y: np.ndarray, fitted: np.ndarray) -> float:
    """100 - 100 x mean absolute in-sample error / max(mean, 1), clamped to 0..99.5, 2 places."""
    mae = float(np.mean(np.abs(y - fitted))) if len(y) else 0.0
    acc = 100.0 - 100.0 * mae / max(float(np.mean(y)) if len(y) else 0.0, 1.0)
    return round(min(99.5, max(0.0, acc)), 2)


def _frame(pid, last_day, yhat, lower, upper, baseline, acc) -> pd.DataFrame:
    h = len(yhat)
    steps = np.arange(1, h + 1)
    return pd.DataFrame({
        "product_id": np.full(h, pid, dtype=np.int64),
        "step": steps.astype(np.int32),
        "ds": [last_day + dt.timedelta(days=k) for k in steps.tolist()],
        "yhat": yhat, "lower": lower, "upper": upper,
        "baseline": np.full(h, baseline), "accuracy": np.full(h, acc),
    })


def _clamped_band(yhat: np.ndarray, half: np.ndarray):
    y = np.maximum(0.0, yhat)
    lower = np.minimum(y, np.maximum(0.0, yhat - half))
    upper = np.maximum(y, np.maximum(0.0, yhat + half))
    return y, lower, upper


def seasonal_forecast(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Trend plus weekly seasonality fitted to one product's history."""
    pdf = pdf.sort_values("day")
    days = pd.to_datetime(pdf["day"])
    y = pdf["y"].to_numpy(dtype=float)
    t0 = days.iloc[0]
    t = ((days - t0).dt.days).to_numpy(dtype=float)
    dow = days.dt.dayofweek.to_numpy()

    def design(tt, dd):
        cols = [np.ones_like(tt), tt] + [(dd == k).astype(float) for k in range(1, 7)]
        return np.column_stack(cols)

    X = design(t, dow)
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    fitted = X @ coef
    resid_sd = float(np.std(y - fitted))
    last = days.iloc[-1]
    future = pd.date_range(last + pd.Timedelta(days=1), periods=horizon)
    tf = ((future - t0).days).to_numpy(dtype=float)
    Xf = design(tf, future.dayofweek.to_numpy())
    raw = Xf @ coef
    yhat, lower, upper = _clamped_band(raw, np.full(horizon, Z95 * resid_sd))
    baseline = float(np.mean(y[-30:]))
    return _frame(int(pdf["product_id"].iloc[0]), last.date(), yhat, lower, upper, baseline, accuracy(y, fitted))


def _css(d: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Residual paths of d_t = phi d_{t-1} + e_t + theta e_{t-1} for a grid of (phi, theta)."""
    e_prev = np.zeros_like(phi)
    sse = np.zeros_like(phi)
    for k in range(1, len(d)):
        e = d[k] - phi * d[k - 1] - theta * e_prev
        sse += e * e
        e_prev = e
    return sse, e_prev


def _fit_arma11(d: np.ndarray) -> tuple[float, float]:
    best = (0.0, 0.0)
    centre, span, step = (0.0, 0.0), 0.95, 0.05
    for _ in range(3):
        ph = np.clip(np.arange(centre[0] - span, centre[0] + span + 1e-9, step), -0.99, 0.99)
        th = np.clip(np.arange(centre[1] - span, centre[1] + span + 1e-9, step), -0.99, 0.99)
        P, Q = np.meshgrid(ph, th, indexing="ij")
        sse, _ = _css(d, P.ravel(), Q.ravel())
        i = int(np.argmin(sse))
        best = (float(P.ravel()[i]), float(Q.ravel()[i]))
        centre, span, step = best, step * 2, step / 5
    return best


def arima_forecast(pdf: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """ARIMA(1,1,1) forecast with a 95 % interval for one product's history."""
    pdf = pdf.sort_values("day")
    y = pdf["y"].to_numpy(dtype=float)
    d = np.diff(y)
    phi, theta = _fit_arma11(d)
    e = np.zeros(len(d))
    for k in range(1, len(d)):
        e[k] = d[k] - phi * d[k - 1] - theta * e[k - 1]
    sigma2 = float(np.mean(e[1:] ** 2)) if len(d) > 1 else 0.0
    fitted = np.concatenate([[y[0], y[1]], y[1:-1] + (d[1:] - e[1:])]) if len(d) > 1 else y.copy()
    dhat = np.empty(horizon)
    prev_d, prev_e = d[-1], e[-1]
    for k in range(horizon):
        dhat[k] = phi * prev_d + (theta * prev_e if k == 0 else 0.0)
        prev_d = dhat[k]
    raw = y[-1] + np.cumsum(dhat)
    psi = np.ones(horizon)
    if horizon > 1:
        psi[1:] = (phi + theta) * phi ** np.arange(horizon - 1)
    cum = np.cumsum(psi)
    half = Z95 * np.sqrt(sigma2 * np.cumsum(cum ** 2))
    yhat, lower, upper = _clamped_band(raw, half)
    baseline = float(np.mean(y[-14:]))
    last = pd.Timestamp(pdf["day"].iloc[-1]).date()
    return _frame(int(pdf["product_id"].iloc[0]), last, yhat, lower, upper, baseline, accuracy(y, fitted))


def _avg_path(m: float) -> float:
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1) + 0.5772156649015329) - 2.0 * (m - 1) / m


def isolation_scores(x: np.ndarray, trees: int = 80, seed: int = 42) -> np.ndarray:
    """Anomaly score in (0, 1] of every value; higher is more isolated.

    In one dimension every tree node holds a contiguous range of the sorted
    sample and of the sorted values, so a split is two binary searches and
    a tree is grown with an explicit stack instead of recursion.
    """
    n = len(x)
    psi = n
    limit = math.ceil(math.log2(max(psi, 2)))
    rng = np.random.default_rng(seed)
    order = np.argsort(x, kind="stable")
    xs = x[order]
    depth = np.zeros(n)
    for _ in range(trees):
        sample = np.sort(x[rng.choice(n, size=psi, replace=False)])
        stack = [(0, psi, 0, n, 0)]
        while stack:
            a, b, c, d, level = stack.pop()
            if c >= d:
                continue
            m = b - a
            if level >= limit or m <= 1 or sample[a] == sample[b - 1]:
                depth[c:d] += level + _avg_path(m)
                continue
            split = rng.uniform(sample[a], sample[b - 1])
            k = a + int(np.searchsorted(sample[a:b], split, side="left"))
            j = c + int(np.searchsorted(xs[c:d], split, side="left"))
            stack.append((k, b, j, d, level + 1))
            stack.append((a, k, c, j, level + 1))
    mean_depth = np.empty(n)
    mean_depth[order] = depth / trees
    return np.power(2.0, -mean_depth / _avg_path(psi))


def forest_flags(pdf: pd.DataFrame, contamination: float, trees: int = 80, seed: int = 42) -> pd.DataFrame:
    """Flag the most isolated ``contamination`` share of one product's days.

    The decision value is the negated score minus its ``contamination``
    quantile: negative values are flagged, and |decision| feeds confidence.
    """
    pdf = pdf.sort_values("day")
    x = pdf["y"].to_numpy(dtype=float)
    s = -isolation_scores(x, trees=trees, seed=seed)
    offset = float(np.percentile(s, 100.0 * contamination))
    decision = s - offset
    return pd.DataFrame({
        "product_id": pdf["product_id"].to_numpy(dtype=np.int64),
        "day": pdf["day"].to_numpy(),
        "flagged": decision < 0,
        "score": decision,
    })


# Ship these kernels to Python workers by value, so workers need numpy and
# pandas but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Seasonal ARIMA, ADF and timeline laws on series built by the tests."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewatch.functions import adf, sarima
from casewatch.operators import timeseries

SEASONAL = [0, 5, 9, 4, -2, -8, -10, -6, -1, 2, 3, 4]


def month(i):
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


def series_df(spark, named):
    rows = [(name, month(i), float(v)) for name, values in named.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "disease string, month date, cases double")


def trend_series(n=48):
    return [100 + 2 * t + SEASONAL[t % 12] for t in range(n)]


def test_zero_difference_series_forecasts_exactly(spark):
    out = timeseries.sarima_forecast(series_df(spark, {"a": trend_series()})).orderBy("step").collect()
    assert [r.forecast for r in out] == pytest.approx([196, 203, 209, 206, 202, 198])
    assert all(r.lower == r.forecast == r.upper and r.status == "ok" for r in out)
    assert out[0].month == dt.date(2024, 1, 1)


def test_short_failed_and_order(spark):
    good = trend_series()
    bad = list(good)
    bad[20] = math.inf
    named = {"short": good[:17], "enough": good[:18], "bad": bad, "good": good}
    rows = timeseries.sarima_forecast(series_df(spark, named)).collect()
    status = {}
    for r in rows:
        status.setdefault(r.disease, set()).add(r.status)
    assert status == {"short": {"too_short"}, "enough": {"ok"}, "bad": {"failed"}, "good": {"ok"}}
    shuffled = series_df(spark, {"a": trend_series()}).orderBy(F.rand(5))
    again = timeseries.sarima_forecast(shuffled).orderBy("step").collect()
    assert [r.forecast for r in again] == pytest.approx([196, 203, 209, 206, 202, 198])


def test_interval_laws_on_noisy_series(spark):
    rng = np.random.default_rng(4)
    values = [v + rng.normal(0, 5) for v in trend_series(60)]
    out = timeseries.sarima_forecast(series_df(spark, {"n": values}), horizon=12).orderBy("step").collect()
    widths = [r.upper - r.lower for r in out]
    assert all(r.lower <= r.forecast <= r.upper for r in out)
    assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))


def test_fit_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    n = 600
    e = rng.normal(size=n)
    w = np.zeros(n)
    phi, theta = 0.6, -0.3
    for t in range(n):
        w[t] = phi * (w[t - 1] if t else 0) + e[t] + theta * (e[t - 1] if t else 0)
    y = np.zeros(n + 13)
    for t in range(13, n + 13):
        y[t] = w[t - 13] + y[t - 1] + y[t - 12] - y[t - 13]
    params = sarima.fit(y)
    assert params[0] == pytest.approx(phi, abs=0.1) and params[1] == pytest.approx(theta, abs=0.1)
    # without a seasonal pattern the seasonal AR and MA factors are not identified separately;
    # whatever they are, they must cancel each other
    assert abs(params[2] + params[3]) < 0.15


def test_adf_known_statistics():
    y = np.array([12, 15, 11, 18, 14, 13, 19, 12, 16, 14, 20, 11, 15, 17, 12, 18, 13, 16, 19, 12, 14, 17, 13, 18],
                 dtype=float)
    x, target = adf._design(y, 0, 0)
    beta, ssr, _ = adf._ols(x, target)
    se = math.sqrt(ssr / (len(target) - 2) * np.linalg.inv(x.T @ x)[1, 1])
    assert beta[1] / se == pytest.approx(-9.252420, abs=1e-6) and len(target) == 23
    result = adf.adf(y)
    assert result["lag"] == 1 and result["n_obs"] == 22
    assert result["adf_stat"] == pytest.approx(-5.951932, abs=1e-6)
    for stat, p in ((-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.10)):
        assert adf.mackinnon_p(stat) == pytest.approx(p, abs=0.002)
    assert adf.adf(np.full(30, 7.0)) is None


def test_adf_operator(spark):
    rng = np.random.default_rng(2)
    walk = np.cumsum(rng.normal(size=60)).tolist()
    noise = rng.normal(size=60).tolist()
    out = {r.disease: r for r in timeseries.adf_test(series_df(spark, {"walk": walk, "noise": noise,
                                                                       "flat": [3.0] * 30})).collect()}
    assert out["noise"].is_stationary and out["noise"].diff_order == 0
    assert out["walk"].diff_order in (1, 2)
    assert out["flat"].adf_stat is None and out["flat"].diff_order is None


def test_timeline_stand_in_forecast(spark):
    values = trend_series(30)
    rows = timeseries.forecast_timeline(series_df(spark, {"a": values})).collect()
    forecast = sorted((r.step, r.forecast) for r in rows if r.kind == "forecast")
    t = len(values) - 1
    assert forecast == [(h, float(values[t + h - 12] + values[t] - values[t - 12])) for h in range(1, 7)]
    assert sum(r.kind == "history" for r in rows) == 30


def test_timeline_of_a_fitted_forecast(spark):
    series = series_df(spark, {"a": trend_series(), "short": trend_series(10)})
    rows = timeseries.timeline(timeseries.fill_gaps(series), timeseries.sarima_forecast(series)).collect()
    kinds = {(r.disease, r.kind) for r in rows}
    assert kinds == {("a", "history"), ("a", "forecast"), ("short", "history")}
    assert sum(r.kind == "forecast" for r in rows) == 6


def test_error_by_horizon(spark):
    rng = np.random.default_rng(9)
    noisy = [v + rng.normal(0, 3) for v in trend_series(60)]
    out = timeseries.forecast_error_by_horizon(series_df(spark, {"exact": trend_series(60), "noisy": noisy}))
    rows = {(r.disease, r.step): r for r in out.collect()}
    assert {s for d, s in rows if d == "exact"} == set(range(1, 7))
    assert all(rows[("exact", h)].rmse == pytest.approx(0.0, abs=1e-6) for h in range(1, 7))
    assert all(rows[("exact", h)].n == 6 for h in range(1, 7))
    assert all(r.mae <= r.rmse + 1e-12 and 0.0 <= r.coverage <= 1.0 for r in rows.values())


def test_series_of_every_length_forecast_near_their_level():
    """Generated series near 130 with a yearly wave; the shortest has 18 months."""
    for months in (18, 26, 34, 38, 60):
        errors = []
        for seed in range(30):
            noise = np.random.default_rng(1000 * months + seed).normal(0, 5, months + 6)
            series = 130 + 10 * np.sin(2 * np.pi * np.arange(months + 6) / 12) + noise
            mean, _, _ = sarima.forecast(series[:months], sarima.fit(series[:months]), 6)
            errors.append(np.sqrt(np.mean((mean - series[months:]) ** 2)))
        assert np.mean(errors) < 12 and max(errors) < 30

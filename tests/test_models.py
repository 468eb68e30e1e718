"""ARIMA, VAR and LSTM against independent computations on small series."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from quotecast.functions.columns import MICROS_PER_HOUR
from quotecast.models import arima
from quotecast.operators import pairs, resample

T0 = dt.datetime(2024, 1, 1)
AAA = [100, 102, 101, 105, 104, 108, 111, 109, 114, 113, 118, 122, 119, 125, 127, 126, 132, 131, 137, 140]
BBB = [50, 49, 52, 51, 55, 53, 54, 58, 56, 60, 59, 57, 62, 64, 61, 66, 63, 68, 70, 67]


def hourly(spark, series: dict):
    rows = [
        (f"{k}{i:03d}", k, T0 + dt.timedelta(hours=i), float(v))
        for k, vals in series.items()
        for i, v in enumerate(vals)
    ]
    return spark.createDataFrame(rows, "id string, base_currency string, timestamp timestamp, price double")


def exact_negloglik(phi, d):
    """Brute-force profile likelihood with the full n x n stationary covariance."""
    n = len(d)
    g = list(arima.ar_autocovariance(phi))
    while len(g) < n:
        g.append(sum(phi[i] * g[-1 - i] for i in range(len(phi))))
    cov = np.array(g[:n])[np.abs(np.subtract.outer(np.arange(n), np.arange(n)))]
    _, logdet = np.linalg.slogdet(cov)
    q = d @ np.linalg.solve(cov, d)
    return 0.5 * n * np.log(q) + 0.5 * logdet, q / n


def fit_one(spark, values, steps=3):
    grid = resample.asof_grid(hourly(spark, {"AAA": values}), MICROS_PER_HOUR, index="_i")
    stats = arima.difference_stats(grid, ["base_currency"])
    return arima.fit_arima(stats, ["base_currency"], steps).collect()[0]


def random_walk(n, seed):
    rng = np.random.default_rng(seed)
    d = np.zeros(n)
    e = rng.normal(0, 1, n)
    for t in range(n):
        d[t] = e[t] + 0.4 * (d[t - 1] if t else 0) - 0.2 * (d[t - 2] if t > 1 else 0)
    return list(100 + np.cumsum(d))


@pytest.mark.parametrize("seed", [1, 2])
def test_arima_maximises_exact_likelihood(spark, seed):
    y = random_walk(120, seed)
    row = fit_one(spark, y)
    phi = np.array([row[f"phi{k}"] for k in range(1, 6)])
    d = np.diff(y)
    best, s2 = exact_negloglik(phi, d)
    assert row.sigma2 == pytest.approx(s2, rel=1e-9)
    rng = np.random.default_rng(0)
    for _ in range(30):
        trial = phi + rng.normal(0, 1e-3, 5)
        if arima.ar_to_pacf(trial) is not None:
            assert exact_negloglik(trial, d)[0] >= best - 1e-9
    # Forecast: expected differences summed onto the last level.
    hist = list(d)
    level = y[-1]
    want = []
    for _ in range(3):
        nxt = float(np.dot(phi, hist[::-1][:5]))
        hist.append(nxt)
        level += nxt
        want.append(level)
    assert row.forecast == pytest.approx(want, rel=1e-12)


def test_arima_statuses(spark):
    assert fit_one(spark, AAA[:10]).status == "too_short"
    flat = fit_one(spark, [7.0] * 20)
    assert flat.status == "flat" and flat.forecast == [7.0, 7.0, 7.0]
    ok = fit_one(spark, AAA)
    assert ok.status == "ok" and ok.points == 20


def var_panel(spark, series):
    df = hourly(spark, series)
    prs = spark.createDataFrame([("AAA", "BBB")], "symbol_a string, symbol_b string")
    return pairs.scale_panel(pairs.align_exact(df, prs))


def test_residual_diagnostics_match_numpy(spark):
    y = random_walk(150, 4)
    grid = resample.asof_grid(hourly(spark, {"AAA": y}), MICROS_PER_HOUR, index="_i")
    stats = arima.difference_stats(grid, ["base_currency"])
    fits = arima.fit_arima(stats, ["base_currency"], 0)
    row = arima.residual_diagnostics(grid, fits, ["base_currency"], lags=10).collect()[0]
    fit = fits.collect()[0]
    phi = np.array([fit[f"phi{k}"] for k in range(1, 6)])
    d = np.diff(y)
    e = np.array([d[t] - phi @ d[t - 5 : t][::-1] for t in range(5, len(d))])
    c = e - e.mean()
    acf = [np.sum(c[k:] * c[:-k]) / np.sum(c * c) for k in range(1, 11)]
    n = len(e)
    q = n * (n + 2) * sum(a * a / (n - k) for k, a in enumerate(acf, start=1))
    assert row.residuals == n
    assert row.residual_mean == pytest.approx(e.mean(), abs=1e-12)
    assert row.acf1 == pytest.approx(acf[0], rel=1e-9)
    assert row.ljung_box_q == pytest.approx(q, rel=1e-9)
    assert fit.max_root_modulus == pytest.approx(np.max(np.abs(np.roots(np.r_[1.0, -phi]))), rel=1e-12)
    assert fit.max_root_modulus < 1.0

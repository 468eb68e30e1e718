"""ARIMA over outages equals the plain fit without gaps and a dense Gaussian computation with them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from quotecast.models import arima
from quotecast.models.arima_gaps import GappedSeries, forecast_known_hours

TRIALS = np.array([[-0.3, 0.2, 0.1, 0.0, 0.1], [0.5, 0.0, 0.1, 0.0, 0.0], [0.0, 0.0, 0.0, 0.0, -0.9]])


def walk(n: int, missing, seed: int = 3) -> np.ndarray:
    """A random series of ``n`` levels without the hours in ``missing``."""
    rng = np.random.default_rng(seed)
    d = np.zeros(n)
    for t in range(n):
        past = d[max(0, t - 2): t][::-1]
        d[t] = np.dot([-0.4, 0.2][: len(past)], past) + rng.normal()
    levels = 500 + np.cumsum(d)
    levels[list(missing)] = np.nan
    return levels


def level_covariance(phi: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the ``n`` levels after the first one, for noise of variance 1."""
    g = list(arima.ar_autocovariance(phi))
    while len(g) < n:
        g.append(float(np.dot(phi, g[: -len(phi) - 1: -1])))
    lag = np.arange(n)
    total = np.tril(np.ones((n, n)))
    return total @ np.array(g)[np.abs(lag[:, None] - lag[None, :])] @ total.T


SCATTERED = [i for i in range(1, 119) if (i * 7) % 5 < 2]
GAPS = {
    "none": [], "one": [40], "long": range(30, 55), "early": [2, 5], "late": [113, 116], "two close": [50, 53], "scattered": SCATTERED,
    "after seven hours": [7], "before the last": [118],
}


@pytest.mark.parametrize("missing", GAPS.values(), ids=GAPS.keys())
def test_likelihood_and_forecast_equal_a_dense_computation(missing):
    levels, steps = walk(120, missing), 24
    series = GappedSeries(levels)
    known = np.flatnonzero(~np.isnan(levels[1:]))
    y = levels[1:][known] - levels[0]
    squares, logs = series.fit_errors(TRIALS)
    for k, phi in enumerate(TRIALS):
        cov = level_covariance(phi, 119 + steps)
        seen = cov[np.ix_(known, known)]
        assert squares[k] == pytest.approx(y @ np.linalg.solve(seen, y), rel=1e-8)
        assert logs[k] == pytest.approx(np.linalg.slogdet(seen)[1], abs=1e-7)
        ahead = np.arange(119, 119 + steps)
        gain = np.linalg.solve(seen, cov[np.ix_(known, ahead)]).T
        mean, sd = series.forecast(phi, 2.5, steps)
        assert mean == pytest.approx(levels[0] + gain @ y, rel=1e-9)
        left = np.diag(cov[np.ix_(ahead, ahead)] - gain @ cov[np.ix_(known, ahead)])
        assert sd == pytest.approx(np.sqrt(2.5 * left), rel=1e-7)


def test_fit_without_gaps_equals_the_plain_fit():
    levels = walk(300, [])
    d = np.diff(levels)
    lagged = np.stack([d[5 - k: len(d) - k] for k in range(6)])
    want_phi, want_sigma2 = arima.fit_ar_exact(lagged @ lagged.T, d[:5], len(d))
    phi, sigma2 = GappedSeries(levels).fit()
    assert phi == pytest.approx(want_phi, abs=1e-5)
    assert sigma2 == pytest.approx(want_sigma2, rel=1e-7)


def test_no_nearby_parameters_are_likelier():
    series = GappedSeries(walk(200, range(60, 190, 3)))
    phi, _ = series.fit()
    nearby = phi + np.random.default_rng(1).normal(0, 0.01, (50, 5))
    assert (series.cost(nearby) >= series.cost(phi[None]) - 1e-9).all()


def test_parameters_at_a_unit_root_are_passed_over():
    series = GappedSeries(walk(60, [20, 21, 50]))
    costs = series.cost(np.array([[1.0, 0.0, 0.0, 0.0, 0.0], [0.5, 0.0, 0.0, 0.0, 0.0]]))
    assert not np.isfinite(costs[0]) and np.isfinite(costs[1])


def test_random_walk_variance_grows_with_the_gap():
    levels = np.array([1.0, np.nan, np.nan, 4.0, 5.0, 6.0, 7.0, np.nan, 11.0])
    phi, sigma2 = GappedSeries(levels).random_walk()
    assert not phi.any() and sigma2 == pytest.approx((9 / 3 + 1 + 1 + 1 + 16 / 2) / 5)


def test_forecast_rows_of_short_flat_and_gapped_symbols(spark):
    start = dt.datetime(2024, 1, 1)
    prices = {"SHORT": [5.0] * 10, "FLAT": [7.0] * 11, "GAPS": walk(80, [20, 21, 50]).tolist()}
    rows = [(k, start + dt.timedelta(hours=i), v) for k, vs in prices.items() for i, v in enumerate(vs) if v == v]
    bars = spark.createDataFrame(rows, "base_currency string, hour timestamp, price double")
    out = sorted(forecast_known_hours(bars, ["base_currency"], 24).collect())
    assert [(r.base_currency, r.step) for r in out] == [(k, i) for k in ("FLAT", "GAPS") for i in range(1, 25)]
    assert all(r.forecast == r.lower == r.upper == 7.0 for r in out[:24])
    assert out[0].timestamp == start + dt.timedelta(hours=11) and out[-1].timestamp == start + dt.timedelta(hours=103)
    widths = [r.upper - r.lower for r in out[24:]]
    assert all(r.lower < r.forecast < r.upper for r in out[24:]) and widths == sorted(widths)

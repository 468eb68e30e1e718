"""ARIMA(5,1,0) on hourly prices of which some are unknown.

The differences of the levels are a stationary AR(p), as in
:mod:`quotecast.models.arima`, but not every hour has a level.  The likelihood of
the known levels, given the first, comes in two parts:

* An hour that follows ``p + 1`` known hours has an ordinary residual.  Together
  these hours are one matrix of summed products.
* The others lie in short stretches around the gaps.  A Kalman filter runs over
  all stretches, and for all trial parameters, at once.

A feed with few outages thus costs little more than one without.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.functions.columns import MICROS_PER_HOUR, from_micros, micros
from quotecast.models.arima import MIN_POINTS, ORDER, ar_autocovariance, ar_to_pacf, pacf_to_ar, spread_by_key


# Fewer known hours, or a smaller share of them, can't tell five coefficients apart.
MIN_KNOWN = 50
MIN_KNOWN_SHARE = 0.25


def stationary_covariance(phi: np.ndarray) -> np.ndarray:
    """Covariance of ``p`` neighbouring differences, for noise of variance 1."""
    lag = np.arange(len(phi))
    return ar_autocovariance(phi)[np.abs(lag[:, None] - lag[None, :])]


def kalman(levels: np.ndarray, phis: np.ndarray, state: np.ndarray, cov: np.ndarray):
    """Run the filter over many stretches of hours, for many parameters.

    ``levels`` is (stretches, hours) with NaN for unknown ones, ``phis`` is
    (parameters, p).  ``state``, (parameters, stretches, p + 1), and its ``cov``
    hold the level and the last ``p`` differences, newest first, before the first
    hour.  Returns the sums of squared standardised errors and of log variances of each
    parameter, and each hour's level and variance as expected from the hours before.
    """
    p = phis.shape[1]
    step = np.zeros((len(phis), 1, p + 1, p + 1))
    step[:, 0, 0, 0] = 1.0
    step[:, 0, 0, 1:] = step[:, 0, 1, 1:] = phis
    step[:, 0, np.arange(2, p + 1), np.arange(1, p)] = 1.0
    back = np.swapaxes(step, -1, -2)
    squares, logs = np.zeros(len(phis)), np.zeros(len(phis))
    means, variances = [], []
    for y in levels.T:
        state = (step @ state[..., None])[..., 0]
        cov = step @ cov @ back
        cov[..., :2, :2] += 1.0
        # The hour's own noise has variance 1; rounding may hide it behind the large variances of near unit roots.
        mean, var = state[..., 0], np.maximum(cov[..., 0, 0], 1.0)
        means.append(mean)
        variances.append(var)
        known = ~np.isnan(y)
        if known.any():
            error = np.where(known, y - mean, 0.0)
            squares += (error**2 / var).sum(axis=1)
            logs += np.where(known, np.log(var), 0.0).sum(axis=1)
            gain = np.where(known[:, None], cov[..., 0] / var[..., None], 0.0)
            state = state + gain * error[..., None]
            cov = cov - gain[..., :, None] * cov[..., None, 0, :]
            cov[:, known, 0, :] = cov[:, known, :, 0] = 0.0
    return squares, logs, np.stack(means, axis=-1), np.stack(variances, axis=-1)


class GappedSeries:
    """One series' hourly levels, NaN where unknown; over ``p + 1``, of which the first and last are known."""

    def __init__(self, levels: np.ndarray, p: int = ORDER):
        self.p = p
        self.base = levels[0]
        self.levels = levels - self.base
        known = ~np.isnan(levels)
        self.errors = int(known.sum()) - 1
        # An hour is plain if it and the p + 1 hours before it are known.
        plain = np.zeros(len(levels), dtype=bool)
        plain[p + 1:] = np.lib.stride_tricks.sliding_window_view(known, p + 2).all(axis=1)
        at = np.flatnonzero(plain)
        differences = np.diff(self.levels, prepend=np.nan)
        lagged = np.stack([differences[at - k] for k in range(p + 1)], axis=1)
        self.gram = lagged.T @ lagged
        edges = np.flatnonzero(np.diff(np.concatenate([[True], ~plain[1:], [False]]).astype(int))) + 1
        # Stretches of other hours: the first follows the first level, each other one a plain hour.
        starts, ends = np.concatenate([[1], edges[1::2]]), edges[0::2]
        self.stretches = [(s, e) for s, e in zip(starts, ends) if s < len(levels)]
        longest = max(e - s for s, e in self.stretches)
        self.padded = np.full((len(self.stretches), longest), np.nan)
        for row, (s, e) in zip(self.padded, self.stretches):
            row[: e - s] = self.levels[s:e]
        self.before = np.stack([self._state(s) for s, _ in self.stretches])

    def _state(self, start: int) -> np.ndarray:
        if start == 1:
            return np.zeros(self.p + 1)
        return np.concatenate([[self.levels[start - 1]], np.diff(self.levels[start - self.p - 1: start])[::-1]])

    def _first_covariance(self, phis: np.ndarray, stretches: int) -> np.ndarray:
        cov = np.zeros((len(phis), stretches, self.p + 1, self.p + 1))
        for own, phi in zip(cov, phis):
            try:
                own[0, 1:, 1:] = stationary_covariance(phi)
            except np.linalg.LinAlgError:
                # So close to a unit root that it can't be told from one: such parameters have no likelihood.
                own[0] = np.nan
        return cov

    def fit_errors(self, phis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Summed squared errors, for noise of variance 1, and summed log variances at each of ``phis``."""
        state = np.broadcast_to(self.before, (len(phis), *self.before.shape))
        squares, logs, _, _ = kalman(self.padded, phis, state, self._first_covariance(phis, len(self.before)))
        weights = np.concatenate([np.ones((len(phis), 1)), -phis], axis=1)
        return squares + np.einsum("ki,ij,kj->k", weights, self.gram, weights), logs

    def cost(self, phis: np.ndarray) -> np.ndarray:
        """Negative log-likelihood at each of ``phis`` with its best noise variance, up to a constant."""
        # Next to a unit root the sums may overflow; such parameters are passed over.
        with np.errstate(all="ignore"):
            squares, logs = self.fit_errors(phis)
            return 0.5 * self.errors * np.log(squares) + 0.5 * logs

    def fit(self) -> tuple[np.ndarray, float]:
        """The most likely coefficients and noise variance."""

        def cost(points: np.ndarray) -> np.ndarray:
            out = np.full(len(points), np.inf)
            inside = np.abs(points).max(axis=1) < 12
            if inside.any():
                out[inside] = self.cost(np.stack([pacf_to_ar(np.tanh(u)) for u in points[inside]]))
            return np.where(np.isfinite(out), out, np.inf)

        starts = [np.zeros(self.p), np.r_[-0.5, np.zeros(self.p - 1)]]
        if np.linalg.matrix_rank(self.gram[1:, 1:]) == self.p:
            r = ar_to_pacf(np.linalg.solve(self.gram[1:, 1:], self.gram[1:, 0]))
            if r is not None and np.abs(r).max() < 0.999:
                starts.append(np.arctanh(r))
        best = min((minimise(cost, s) for s in starts), key=lambda found: found[1])
        phi = pacf_to_ar(np.tanh(best[0]))
        return phi, float(self.fit_errors(phi[None])[0][0]) / self.errors

    def random_walk(self) -> tuple[np.ndarray, float]:
        """Coefficients of 0 and their most likely noise variance."""
        phi = np.zeros(self.p)
        return phi, float(self.fit_errors(phi[None])[0][0]) / self.errors

    def forecast(self, phi: np.ndarray, sigma2: float, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """The next levels and their standard deviations, given all known levels."""
        start, end = self.stretches[-1]
        first = start == 1
        if end < len(self.levels):
            start, first = len(self.levels), False
        ahead = np.concatenate([self.levels[start:], np.full(steps, np.nan)])[None]
        cov = self._first_covariance(phi[None], 1) if first else np.zeros((1, 1, self.p + 1, self.p + 1))
        _, _, mean, var = kalman(ahead, phi[None], self._state(start)[None, None], cov)
        return self.base + mean[0, 0, -steps:], np.sqrt(sigma2 * var[0, 0, -steps:])


def minimise(cost: Callable, x: np.ndarray, h: float = 1e-4, passes: int = 60) -> tuple[np.ndarray, float]:
    """Damped Newton steps for a function that takes many points at once; returns the point and its cost."""
    k = len(x)
    eye = np.eye(k) * h
    i, j = np.triu_indices(k, 1)
    pairs = eye[i] + eye[j]
    around = np.concatenate([np.zeros((1, k)), eye, -eye, pairs, -pairs])
    lengths = 0.5 ** np.arange(20)
    for _ in range(passes):
        f = cost(x + around)
        if not np.isfinite(f).all():
            break
        here, up, down = f[0], f[1: k + 1], f[k + 1: 2 * k + 1]
        both_up, both_down = np.split(f[2 * k + 1:], 2)
        slope = (up - down) / (2 * h)
        curve = np.diag((up - 2 * here + down) / h**2)
        curve[i, j] = curve[j, i] = (both_up + both_down + 2 * here - up[i] - up[j] - down[i] - down[j]) / (2 * h**2)
        w, v = np.linalg.eigh(curve)
        w = np.maximum(np.abs(w), 1e-6 * max(1.0, np.abs(w).max()))
        step = -v @ ((v.T @ slope) / w)
        tried = cost(x + lengths[:, None] * step)
        better = np.flatnonzero(tried <= here + 1e-4 * lengths * (slope @ step))
        if not len(better):
            break
        x = x + lengths[better[0]] * step
        # Newton steps square the error, so the point after a gain this small is the best one.
        if here - tried[better[0]] < 1e-9:
            break
    return x, float(cost(x[None])[0])


def forecast_known_hours(bars: DataFrame, keys: Sequence[str], steps: int, z: float = 1.96) -> DataFrame:
    """Forecast each key's next ``steps`` hourly prices with limits ``z`` standard deviations away.

    ``bars`` has one row (keys, hour, price) for each hour with a price.  Keys
    with under 11 such hours give no rows.  With under 50, or under a quarter of
    all hours, the price is taken for a random walk.  A price that never changes is
    forecast to stay, without doubt.
    """
    keys = list(keys)
    values = ["forecast", "lower", "upper"]
    schema = T.StructType([
        *[bars.schema[k] for k in keys], T.StructField("step", T.IntegerType()), T.StructField("_us", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in values],
    ])

    def forecast(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        if len(pdf) < MIN_POINTS:
            return pd.DataFrame(columns=schema.names)
        hour = (pdf["_us"] // MICROS_PER_HOUR).to_numpy()
        levels = np.full(hour.max() - hour.min() + 1, np.nan)
        levels[hour - hour.min()] = pdf["price"]
        # Means of equal prices may differ in their last digits.
        if np.ptp(pdf["price"]) <= 1e-14 * pdf["price"].abs().max():
            mean, sd = np.full(steps, levels[0]), np.zeros(steps)
        else:
            series = GappedSeries(levels)
            enough = len(pdf) >= max(MIN_KNOWN, MIN_KNOWN_SHARE * len(levels))
            mean, sd = series.forecast(*(series.fit() if enough else series.random_walk()), steps)
        step = np.arange(1, steps + 1)
        return pd.DataFrame({
            **dict(zip(keys, key)), "step": step, "_us": (hour.max() + step) * MICROS_PER_HOUR,
            "forecast": mean, "lower": mean - z * sd, "upper": mean + z * sd,
        })

    rows = spread_by_key(bars.select(*keys, micros("hour").alias("_us"), "price"), keys)
    out = rows.groupBy(*keys).applyInPandas(forecast, schema)
    return out.select(*keys, "step", from_micros(F.col("_us")).alias("timestamp"), *values)

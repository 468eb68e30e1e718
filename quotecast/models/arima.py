"""ARIMA(p,1,0) fitted by exact Gaussian maximum likelihood, for every series at once.

With ``d[t] = y[t] - y[t-1]``, the model is a zero-mean stationary AR(p) on the
differences.  Its exact likelihood depends on the data only through

* ``n``, the number of differences,
* the first ``p`` differences (their joint stationary density), and
* the ``(p+1) x (p+1)`` matrix ``M[i][j] = sum_t d[t-i] d[t-j]`` over ``t = p+1..n``,

so Spark reduces each regular series to one row of these statistics with
``lag`` and ``sum`` (the series is already a grid, bounded by its time range).
The five-parameter maximisation then runs per key on that row in a
``mapInPandas`` task: a damped Newton search over partial autocorrelations
``tanh(u)``, which keeps every iterate stationary, on the profile likelihood
``-n/2 log(Q(phi)/n) - 1/2 log|G(phi)|`` with the noise variance concentrated
out (``sigma2 = Q/n``).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotecast.operators.series import TIME

ORDER = 5
MIN_POINTS = 2 * ORDER + 1


def spread_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash the per-key rows over the cluster's task slots before a per-key solve.

    The statistics table is tiny in bytes but each row costs a numerical
    optimisation; without this, adaptive execution would coalesce it into one
    task and the solves would run one after another.
    """
    slots = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(1, slots), *keys)


# --------------------------------------------------------------------------
# Spark side: sufficient statistics per series
# --------------------------------------------------------------------------


def difference_stats(
    grid: DataFrame,
    keys: Sequence[str],
    index: str = "_i",
    time: str = "timestamp",
    value: str = "price",
    p: int = ORDER,
) -> DataFrame:
    """One row per key with the statistics the exact AR(p) likelihood needs.

    ``grid`` holds one row per key and grid position ``index`` (0, 1, ...).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(index)
    d = F.col(value) - F.lag(value).over(w)
    lagged = grid.select(*keys, index, time, value, d.alias("_d0"))
    for k in range(1, p + 1):
        lagged = lagged.withColumn(f"_d{k}", F.lag("_d0", k).over(w))
    full = F.col(f"_d{p}").isNotNull()
    sums = []
    for i in range(p + 1):
        for j in range(i, p + 1):
            sums.append(
                F.sum(F.when(full, F.col(f"_d{i}") * F.col(f"_d{j}"))).alias(f"_m{i}_{j}")
            )
    heads = [
        F.max(F.when(F.col(index) == k, F.col("_d0"))).alias(f"_h{k}") for k in range(1, p + 1)
    ]
    agg = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.max(F.struct(index, time, value)).alias("_last"),
        F.max_by(F.array(*[F.col(f"_d{k}") for k in range(p)]), F.col(index)).alias("_tail"),
        *heads,
        *sums,
    )
    m = F.array(
        *[
            F.coalesce(F.col(f"_m{min(i, j)}_{max(i, j)}"), F.lit(0.0))
            for i in range(p + 1)
            for j in range(p + 1)
        ]
    )
    return agg.select(
        *keys,
        "points",
        F.col(f"_last.{time}").alias("last_timestamp"),
        F.col(f"_last.{value}").alias("last_price"),
        F.array(*[F.col(f"_h{k}") for k in range(1, p + 1)]).alias("head"),
        F.col("_tail").alias("tail"),
        m.alias("gram"),
    )


def running_difference_stats(grid: DataFrame, points: DataFrame, keys: Sequence[str], index: str = "_i", p: int = ORDER) -> DataFrame:
    """The statistics of :func:`difference_stats` for the grid up to each of many points.

    ``points`` has the ``keys``, a position ``index`` and further columns, which
    stay.  The sums run along each key's grid once, however many points it has.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(index)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    lagged = grid.select(*keys, index, TIME, "price", (F.col("price") - F.lag("price").over(w)).alias("_d0"))
    for k in range(1, p + 1):
        lagged = lagged.withColumn(f"_d{k}", F.lag("_d0", k).over(w))
    full = F.col(f"_d{p}").isNotNull()
    sums = {
        (i, j): F.coalesce(F.sum(F.when(full, F.col(f"_d{i}") * F.col(f"_d{j}"))).over(upto), F.lit(0.0))
        for i in range(p + 1) for j in range(i, p + 1)
    }
    lagged = lagged.withColumns({f"_m{i}_{j}": total for (i, j), total in sums.items()})
    lagged = lagged.withColumns({f"_h{k}": F.max(F.when(F.col(index) == k, F.col("_d0"))).over(upto) for k in range(1, p + 1)})
    return points.join(lagged, [*keys, index]).select(
        *points.columns,
        (F.col(index) + 1).cast("int").alias("points"),
        F.col(TIME).alias("last_timestamp"),
        F.col("price").alias("last_price"),
        F.array(*[f"_h{k}" for k in range(1, p + 1)]).alias("head"),
        F.array(*[f"_d{k}" for k in range(p)]).alias("tail"),
        F.array(*[f"_m{min(i, j)}_{max(i, j)}" for i in range(p + 1) for j in range(p + 1)]).alias("gram"),
    )


# --------------------------------------------------------------------------
# Python side: the per-key likelihood maximisation (small dense algebra)
# --------------------------------------------------------------------------


def pacf_to_ar(r: np.ndarray) -> np.ndarray:
    """Durbin-Levinson: partial autocorrelations to AR coefficients."""
    phi = np.zeros(0)
    for rk in r:
        phi = np.concatenate([phi - rk * phi[::-1], [rk]])
    return phi


def ar_to_pacf(phi: np.ndarray) -> np.ndarray | None:
    """Inverse of :func:`pacf_to_ar`; None when ``phi`` is not stationary."""
    phi = np.array(phi, dtype=float)
    p = len(phi)
    r = np.zeros(p)
    for k in range(p, 0, -1):
        rk = phi[k - 1]
        if not abs(rk) < 1.0:
            return None
        r[k - 1] = rk
        if k > 1:
            phi = (phi[: k - 1] + rk * phi[: k - 1][::-1]) / (1.0 - rk * rk)
    return r


def ar_autocovariance(phi: np.ndarray) -> np.ndarray:
    """Autocovariances gamma_0..gamma_p of a stationary AR(p) with unit noise."""
    p = len(phi)
    a = np.eye(p + 1)
    for k in range(p + 1):
        for i in range(1, p + 1):
            a[k, abs(k - i)] -= phi[i - 1]
    rhs = np.zeros(p + 1)
    rhs[0] = 1.0
    return np.linalg.solve(a, rhs)


def _profile(phi: np.ndarray, gram: np.ndarray, head: np.ndarray, n: int):
    """(negative profile log-likelihood, Q) at ``phi``."""
    p = len(phi)
    try:
        g = ar_autocovariance(phi)
        cov = g[np.abs(np.subtract.outer(np.arange(p), np.arange(p)))]
        sign, logdet = np.linalg.slogdet(cov)
        if sign <= 0 or not np.isfinite(logdet):
            return np.inf, np.nan
        v = np.concatenate([[1.0], -phi])
        q = float(head @ np.linalg.solve(cov, head) + v @ gram @ v)
    except np.linalg.LinAlgError:
        return np.inf, np.nan
    if not q > 0:
        return np.inf, q
    return 0.5 * n * np.log(q) + 0.5 * logdet, q


def _objective(u, gram, head, n):
    return _profile(pacf_to_ar(np.tanh(u)), gram, head, n)[0]


def _grad_hess(f, x, fx, h=1e-4):
    k = len(x)
    g = np.zeros(k)
    hs = np.zeros((k, k))
    e = np.eye(k) * h
    fp = np.array([f(x + e[i]) for i in range(k)])
    fm = np.array([f(x - e[i]) for i in range(k)])
    g = (fp - fm) / (2 * h)
    for i in range(k):
        hs[i, i] = (fp[i] - 2 * fx + fm[i]) / (h * h)
        for j in range(i + 1, k):
            fpp = f(x + e[i] + e[j])
            fmm = f(x - e[i] - e[j])
            hs[i, j] = hs[j, i] = (fpp - fp[i] - fp[j] + 2 * fx - fm[i] - fm[j] + fmm) / (
                2 * h * h
            )
    return g, hs


def _newton(f, x0, max_iter=100):
    x = np.array(x0, dtype=float)
    fx = f(x)
    for _ in range(max_iter):
        g, hs = _grad_hess(f, x, fx)
        if not np.all(np.isfinite(g)) or not np.all(np.isfinite(hs)):
            break
        w, v = np.linalg.eigh(hs)
        w = np.maximum(np.abs(w), 1e-6 * max(1.0, np.max(np.abs(w))))
        step = -v @ ((v.T @ g) / w)
        slope = float(g @ step)
        t = 1.0
        moved = False
        while t > 1e-12:
            xn = x + t * step
            fn = f(xn)
            if np.isfinite(fn) and fn <= fx + 1e-4 * t * slope:
                moved = True
                break
            t *= 0.5
        if not moved:
            break
        small = np.max(np.abs(xn - x)) < 1e-11
        x, fx = xn, fn
        if small:
            break
    return x, fx


def fit_ar_exact(gram: np.ndarray, head: np.ndarray, n: int, p: int = ORDER):
    """Maximise the exact AR(p) likelihood; returns (phi, sigma2) or None if flat."""
    gram = np.asarray(gram, dtype=float).reshape(p + 1, p + 1)
    head = np.asarray(head, dtype=float)
    if gram[0, 0] == 0.0 and not np.any(head):
        return None
    starts = [np.zeros(p)]
    try:
        cls = np.linalg.solve(gram[1:, 1:], gram[1:, 0])
        r = ar_to_pacf(cls)
        if r is not None and np.all(np.abs(r) < 0.999):
            starts.insert(0, np.arctanh(r))
    except np.linalg.LinAlgError:
        pass

    def f(u):
        return _objective(u, gram, head, n)

    best = None
    for s in starts:
        u, fu = _newton(f, s)
        if best is None or fu < best[1]:
            best = (u, fu)
    phi = pacf_to_ar(np.tanh(best[0]))
    _, q = _profile(phi, gram, head, n)
    return phi, q / n


def root_modulus(phi: np.ndarray) -> float:
    """Largest modulus of the roots of z^p - phi1 z^(p-1) - ... - phip; below 1 means stationary."""
    if not np.any(phi):
        return 0.0
    return float(np.max(np.abs(np.roots(np.concatenate([[1.0], -np.asarray(phi, dtype=float)])))))


def residual_diagnostics(
    grid: DataFrame, fits: DataFrame, keys: Sequence[str], index: str = "_i", lags: int = 10, p: int = ORDER
) -> DataFrame:
    """Per key: residual mean and spread, lag-1 autocorrelation and the Ljung-Box Q over ``lags`` lags.

    Residuals are ``e[t] = d[t] - sum_i phi_i d[t-i]`` for every difference
    with ``p`` predecessors, computed by joining the fitted coefficients (one
    row per key) back to the key's grid; the windows run over the grid, whose
    size is bounded by the time range.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(index)
    d = F.col("price") - F.lag("price").over(w)
    diffs = grid.select(*keys, index, "price").withColumn("_d", d)
    coef = fits.where(F.col("status") == "ok").select(*keys, *[F.col(f"phi{k}") for k in range(1, p + 1)])
    with_coef = diffs.join(coef, keys)
    resid = F.col("_d")
    for k in range(1, p + 1):
        resid = resid - F.col(f"phi{k}") * F.lag("_d", k).over(w)
    res = with_coef.select(*keys, index, resid.alias("_e")).where(F.col("_e").isNotNull())
    mean = F.avg("_e").over(Window.partitionBy(*keys))
    centred = res.withColumn("_c", F.col("_e") - mean)
    w2 = Window.partitionBy(*keys).orderBy(index)
    lagged = centred
    for k in range(1, lags + 1):
        lagged = lagged.withColumn(f"_c{k}", F.lag("_c", k).over(w2))
    agg = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("residuals"),
        F.avg("_e").alias("residual_mean"),
        F.stddev_pop("_e").alias("residual_sd"),
        F.sum(F.col("_c") * F.col("_c")).alias("_ss"),
        *[F.sum(F.col("_c") * F.col(f"_c{k}")).alias(f"_s{k}") for k in range(1, lags + 1)],
    )
    n = F.col("residuals").cast("double")
    acf = [F.col(f"_s{k}") / F.col("_ss") for k in range(1, lags + 1)]
    q = sum(acf[k - 1] * acf[k - 1] / (n - F.lit(k)) for k in range(1, lags + 1))
    return agg.select(
        *keys,
        "residuals",
        "residual_mean",
        "residual_sd",
        F.when(F.col("_ss") > 0, acf[0]).alias("acf1"),
        F.when((F.col("_ss") > 0) & (n > lags), n * (n + F.lit(2)) * q).alias("ljung_box_q"),
    )


def forecast_differences(phi: np.ndarray, tail: np.ndarray, last: float, steps: int) -> np.ndarray:
    """Levels ``y[n+1..n+steps]`` from the last differences (oldest first) and level."""
    p = len(phi)
    hist = list(np.asarray(tail, dtype=float)[-p:])
    level = float(last)
    out = []
    for _ in range(steps):
        d = float(np.dot(phi, hist[::-1][:p]))
        hist.append(d)
        level += d
        out.append(level)
    return np.array(out)


FIT_FIELDS = [
    T.StructField("points", T.IntegerType()),
    T.StructField("last_timestamp", T.TimestampType()),
    T.StructField("last_price", T.DoubleType()),
    *[T.StructField(f"phi{k}", T.DoubleType()) for k in range(1, ORDER + 1)],
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("max_root_modulus", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
]


def fit_arima(stats: DataFrame, keys: Sequence[str], steps: int) -> DataFrame:
    """Fit every key's row of :func:`difference_stats` and forecast ``steps`` levels.

    ``status`` is ``ok``, ``flat`` (all differences zero: coefficients 0, the
    forecast repeats the last level) or ``too_short`` (under 11 grid points:
    no coefficients, no forecast).
    """
    keys = list(keys)
    key_fields = [stats.schema[k] for k in keys]
    schema = T.StructType([*key_fields, *FIT_FIELDS])
    out_cols = [f.name for f in schema.fields]

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                rec = rec._asdict()
                n_points = int(rec["points"])
                base = {k: rec[k] for k in keys}
                base.update(
                    points=n_points,
                    last_timestamp=rec["last_timestamp"],
                    last_price=rec["last_price"],
                )
                params = {f"phi{k}": None for k in range(1, ORDER + 1)}
                if n_points < MIN_POINTS:
                    rows.append(
                        {**base, **params, "sigma2": None, "max_root_modulus": None, "status": "too_short", "forecast": None}
                    )
                    continue
                gram = np.array(rec["gram"], dtype=float)
                head = np.array(rec["head"], dtype=float)
                fitted = fit_ar_exact(gram, head, n_points - 1)
                if fitted is None:
                    phi, sigma2, status = np.zeros(ORDER), 0.0, "flat"
                else:
                    (phi, sigma2), status = fitted, "ok"
                fc = forecast_differences(phi, np.array(rec["tail"], dtype=float)[::-1], rec["last_price"], steps)
                params = {f"phi{k}": float(phi[k - 1]) for k in range(1, ORDER + 1)}
                rows.append(
                    {
                        **base,
                        **params,
                        "sigma2": float(sigma2),
                        "max_root_modulus": root_modulus(phi),
                        "status": status,
                        "forecast": fc.tolist(),
                    }
                )
            yield pd.DataFrame(rows, columns=out_cols)

    return spread_by_key(stats, keys).mapInPandas(fit_batches, schema)


def forecast_rows(fits: DataFrame, keys: Sequence[str], step_micros: int) -> DataFrame:
    """Explode fitted forecasts into ``(keys, step, timestamp, forecast)`` rows."""
    keys = list(keys)
    exploded = fits.where(F.col("forecast").isNotNull()).select(
        *keys, "last_timestamp", F.posexplode("forecast").alias("_pos", "forecast")
    )
    step = (F.col("_pos") + 1).cast("int")
    return exploded.select(
        *keys,
        step.alias("step"),
        F.timestamp_micros(F.unix_micros("last_timestamp") + step * F.lit(step_micros)).alias("timestamp"),
        "forecast",
    )

"""Resamplers against pandas on generated irregular series (hypothesis)."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotecast.functions.columns import MICROS_PER_HOUR
from quotecast.operators import resample

T0 = dt.datetime(2024, 1, 1)

ticks = st.lists(
    st.tuples(
        st.sampled_from(["A", "b", " A"]),
        st.integers(min_value=0, max_value=40 * 3600),  # seconds after T0, repeats allowed
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
    ),
    min_size=1,
    max_size=60,
)


def frame(spark, rows):
    data = [(f"id{i}", k, T0 + dt.timedelta(seconds=s), p) for i, (k, s, p) in enumerate(rows)]
    return spark.createDataFrame(data, "id string, base_currency string, timestamp timestamp, price double")


def pandas_asof(rows, step="h"):
    out = {}
    pdf = pd.DataFrame(rows, columns=["k", "s", "p"])
    pdf["t"] = T0 + pd.to_timedelta(pdf["s"], unit="s")
    for k, g in pdf.groupby("k"):
        s = g.groupby("t")["p"].mean().sort_index()
        grid = s.asfreq(step, method="pad")
        for t, v in grid.items():
            out[(k, t.to_pydatetime())] = v
    return out


def pandas_filled_hours(rows):
    out = {}
    pdf = pd.DataFrame(rows, columns=["k", "s", "p"])
    pdf["t"] = T0 + pd.to_timedelta(pdf["s"], unit="s")
    for k, g in pdf.groupby("k"):
        s = g.groupby("t")["p"].mean().sort_index()
        bars = s.resample("h").mean().ffill()
        for t, v in bars.items():
            out[(k, t.to_pydatetime())] = v
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ticks)
def test_asof_grid_matches_pandas(spark, rows):
    got = {
        (r.base_currency, r.timestamp): r.price
        for r in resample.asof_grid(frame(spark, rows), MICROS_PER_HOUR).collect()
    }
    want = pandas_asof(rows)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-9 * max(1.0, abs(v))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ticks)
def test_filled_hourly_means_match_pandas(spark, rows):
    bars = resample.hourly_mean_bars(frame(spark, rows))
    got = {(r.base_currency, r.hour): r.price for r in resample.fill_hourly_bars(bars).collect()}
    want = pandas_filled_hours(rows)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-9 * max(1.0, abs(v))

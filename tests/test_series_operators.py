"""Resamplers, moving averages and blocked windows on small hand-built series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotecast.functions.columns import MICROS_PER_HOUR
from quotecast.operators import quality, resample, series

T0 = dt.datetime(2024, 1, 1)


def at(h, m=0):
    return T0 + dt.timedelta(hours=h, minutes=m)


# One irregular series with a tie, a gap and a tick after the last grid point.
IRREGULAR = [
    ("0", at(0, 10), 10.0),
    ("1", at(0, 10), 14.0),
    ("2", at(0, 50), 18.0),
    ("3", at(1, 10), 20.0),
    ("4", at(1, 40), 26.0),
    ("5", at(4, 5), 30.0),
    ("6", at(4, 30), 40.0),
]


@pytest.fixture()
def irregular(spark):
    return spark.createDataFrame(
        [(i, "AAA", t, p) for i, t, p in IRREGULAR], "id string, base_currency string, timestamp timestamp, price double"
    )


def test_collapse_stamps(irregular):
    rows = {r.timestamp: (r.price, r.ticks) for r in series.collapse_stamps(irregular).collect()}
    assert rows[at(0, 10)] == (12.0, 2)
    assert len(rows) == 6


def test_asof_hourly_grid(irregular):
    got = [(r.timestamp, r.price) for r in resample.asof_grid(irregular, MICROS_PER_HOUR).orderBy("timestamp").collect()]
    assert got == [(at(0, 10), 12.0), (at(1, 10), 20.0), (at(2, 10), 26.0), (at(3, 10), 26.0), (at(4, 10), 30.0)]


def test_hourly_means_filled(irregular):
    bars = resample.hourly_mean_bars(irregular)
    got = [(r.hour, r.price, r.filled) for r in resample.fill_hourly_bars(bars).orderBy("hour").collect()]
    assert got == [
        (at(0), 15.0, False),
        (at(1), 23.0, False),
        (at(2), 23.0, True),
        (at(3), 23.0, True),
        (at(4), 35.0, False),
    ]


def random_series(spark, n=3000, keys=("KRN", "krn", " KRN "), seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for k, key in enumerate(keys):
        m = n // (k + 1)
        secs = np.sort(rng.integers(0, 30 * 86400, size=m))
        # Repeated stamps on purpose.
        secs[1::7] = secs[0::7][: len(secs[1::7])]
        secs = np.sort(secs)
        prices = 100 * np.exp(np.cumsum(rng.normal(0, 0.01, size=m)))
        for j in range(m):
            rows.append((f"{key}-{j:06d}", key, T0 + dt.timedelta(seconds=int(secs[j])), float(prices[j])))
    return spark.createDataFrame(rows, "id string, base_currency string, timestamp timestamp, price double")


def pandas_averages(pdf):
    out = []
    for _, g in pdf.sort_values(["base_currency", "timestamp", "id"]).groupby("base_currency"):
        g = g.copy()
        g["sma"] = g["price"].rolling(5).mean()
        g["ema"] = g["price"].ewm(span=5, adjust=False).mean()
        out.append(g)
    return pd.concat(out).set_index("id")


def test_feed_gaps_blocked(spark):
    df = random_series(spark, n=400)
    a = quality.feed_gaps(df, 3600, block_micros=7 * MICROS_PER_HOUR).collect()
    b = quality.feed_gaps(df, 3600).collect()
    assert sorted(a) == sorted(b)
    pdf = df.toPandas()
    expected = 0
    for _, g in pdf.groupby("base_currency"):
        s = np.sort(g["timestamp"].unique())
        expected += int((np.diff(s) > np.timedelta64(3600, "s")).sum())
    assert len(a) == expected


def test_first_and_last_rows_order_by_id(spark):
    rows = [("b", "X", at(0), 1.0), ("a", "X", at(0), 2.0), ("c", "X", at(1), 3.0)]
    df = spark.createDataFrame(rows, "id string, base_currency string, timestamp timestamp, price double")
    first = [r.id for r in series.first_n_rows(df, 2).orderBy("position").collect()]
    last = [r.id for r in series.last_n_rows(df, 2).orderBy("recency").collect()]
    assert first == ["a", "b"]
    assert last == ["c", "b"]


def test_clean_prices_drops_bad_rows(spark):
    rows = [
        ("1", 1.5, "KRN", "USD", at(0)),
        ("2", float("nan"), "KRN", "USD", at(0)),
        ("3", float("inf"), "KRN", "USD", at(0)),
        ("4", None, "KRN", "USD", at(0)),
        ("5", 2.0, None, "USD", at(0)),
        ("6", 2.0, "KRN", "USD", None),
        ("7", 2.0, " krn", None, at(0)),
    ]
    df = spark.createDataFrame(
        rows, "id string, amount float, base_currency string, target_currency string, timestamp timestamp"
    )
    got = sorted((r.id, r.base_currency) for r in series.clean_prices(df).collect())
    assert got == [("1", "KRN"), ("7", " krn")]


def test_chart_lines_keep_first_and_last_of_tied_stamps_without_sorting_by_text(spark):
    rows = [("b", 2.0), ("a", 1.0), ("d", 4.0), ("c", None)]
    at = dt.datetime(2024, 1, 1)
    ticks = spark.createDataFrame([(i, "AAA", at, v) for i, v in rows], "id string, base_currency string, timestamp timestamp, price double")
    chart = series.chart_lines(ticks, ["price"], 10)
    assert chart.collect() == [("AAA", "price", 0, 1.0, 4.0, 1.0, 4.0)]
    assert "SortAggregate" not in chart._jdf.queryExecution().executedPlan().toString()

"""Streams equal their batch computation and resume after a stop without loss or repeats."""

from __future__ import annotations

import datetime as dt
import json
import os

import numpy as np
import pandas as pd
import pytest
from quotecast.operators import resample
from quotecast.schemas import TICK
from quotecast.streaming import state

T0 = dt.datetime(2024, 1, 1)


def tick_rows(n=300, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for j in range(n):
        key = ["KRN", "VEX", " krn"][j % 3]
        t = T0 + dt.timedelta(minutes=int(rng.integers(0, 3000)))
        amount = 1e30 if j == 5 else float(np.round(100 + rng.normal(0, 5), 3))
        rows.append((f"id-{j:05d}", amount, key, "USD", t))
    # Odd rows: bad amounts, missing symbol, missing time, a repeated quote.
    rows += [
        ("bad-1", float("nan"), "KRN", "USD", T0),
        ("bad-2", None, "KRN", "USD", T0),
        ("bad-3", 1.0, None, "USD", T0),
        ("bad-4", 1.0, "KRN", "USD", None),
        ("rep-1", rows[0][1], rows[0][2], "USD", rows[0][4]),
    ]
    return rows


def write_in_files(spark, rows, folder, parts, schema=TICK):
    """Rows split over ``parts`` files in an order unrelated to time."""
    chunks = np.array_split(np.arange(len(rows)), parts)
    for k, idx in enumerate(chunks):
        spark.createDataFrame([rows[i] for i in idx], schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part-{k}")
        )


def stream_folder(folder):
    return os.path.join(folder, "*")


class KeptState:
    """Keeps one key's state between calls, as the state store does."""

    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = value


def test_seen_offsets_are_kept_as_runs():
    rng = np.random.default_rng(2)
    kept, seen = KeptState(), set()
    missing = {17, 18, 40}
    sent = np.array([i for i in range(100) if i not in missing] * 2)
    rng.shuffle(sent)
    for part in np.array_split(sent, 12):
        chunks = [pd.DataFrame({"offset": c, "value": [b"x"] * len(c), state.SLICE: 0}) for c in np.array_split(part, 3)]
        got = [o for out in state.first_copies(("quotes", 0, 0), iter(chunks), kept) for o in out["offset"]]
        assert len(got) == len(set(got)) and set(got) == set(part.tolist()) - seen
        seen |= set(got)
    assert kept.value == ([0, 19, 41], [16, 39, 99])


def topic_rows(seed=9):
    """Made-up messages of three symbols over three days, partly late, with copies, resent and unusable ones."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(400):
        amount = ["n/a", "NaN", None][i % 3] if i % 40 == 7 else f"{100 + rng.normal(0, 5):.3f}"
        base = ["KRN", "KRN", "VEX", " krn"][i % 4]
        minutes = i * 10 - (int(rng.integers(0, 1500)) if i % 9 == 0 else 0)
        value = json.dumps({"data": {"amount": amount, "base": base}}).encode()
        rows.append((None, value, "quotes", i % 2, i, T0 + dt.timedelta(minutes=minutes + 2000), 0))
    rows[30] = (None, b"{", "quotes", 0, 30, T0, 0)
    # Older than all other ticks of its symbol, and last to arrive: its grid starts earlier.
    rows.append((None, b'{"data": {"amount": 99.5, "base": "VEX"}}', "quotes", 0, 900, T0 + dt.timedelta(minutes=7), 0))
    rows.append((None, b'{"data": {"amount": "5", "base": "NEW"}}', "quotes", 0, 901, T0, 0))
    return rows + rows[100:110]

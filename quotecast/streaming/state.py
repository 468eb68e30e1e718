"""Per-key state functions for ``applyInPandasWithState``.

Rows reach a state function in no particular order and in chunks, so each
function folds chunk by chunk into a bounded state and sorts what it keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T

from quotecast.operators.blocks import BLOCK

# ---- topic positions seen so far -------------------------------------------

SLICE = "_slice"
SLICE_BITS = 16

POSITIONS_STATE = T.StructType(
    [
        T.StructField("starts", T.ArrayType(T.LongType())),
        T.StructField("ends", T.ArrayType(T.LongType())),
    ]
)


def unseen(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which offsets lie in none of the sorted, disjoint runs ``starts..ends`` (ends included)."""
    run = np.searchsorted(starts, offsets, side="right") - 1
    return (run < 0) | (offsets > np.append(ends, -1)[run])


def add_to_runs(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs with new offsets added; runs that touch become one."""
    lows, highs = np.concatenate([starts, offsets]), np.concatenate([ends, offsets])
    order = np.argsort(lows)
    lows, highs = lows[order], highs[order]
    gap = lows[1:] > highs[:-1] + 1
    return lows[np.append(True, gap)], highs[np.append(gap, True)]


def first_copies(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Pass on each message of one (topic, partition, slice of offsets) once.

    The state holds runs of consecutive offsets.  A slice without gaps is one
    run, so the state grows with missing messages, not with those received.
    Rows without an offset count as copies of one message.
    """
    starts, ends = (np.array(x, dtype=np.int64) for x in (state.get if state.exists else ([], [])))
    for pdf in chunks:
        pdf = pdf.drop_duplicates("offset")
        offsets = pdf["offset"].fillna(-1).to_numpy(dtype=np.int64)
        new = unseen(offsets, starts, ends)
        if new.any():
            starts, ends = add_to_runs(offsets[new], starts, ends)
            yield pdf[new].drop(columns=SLICE)
    state.update((starts.tolist(), ends.tolist()))


# ---- clock-hour mean of per-stamp means ------------------------------------

HOUR_MICROS = 3_600_000_000

HOURLY_STATE = T.StructType(
    [
        T.StructField("stamps", T.ArrayType(T.LongType())),
        T.StructField("sums", T.ArrayType(T.DoubleType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
    ]
)

HOURLY_OUTPUT = T.StructType(
    [
        T.StructField("base_currency", T.StringType()),
        T.StructField("_hour_us", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("ticks", T.LongType()),
    ]
)


def _merge_stamps(stamps, sums, counts):
    """Sum duplicate stamps: sorted unique stamps with their total sums and counts."""
    uniq, inv = np.unique(stamps, return_inverse=True)
    return (
        uniq,
        np.bincount(inv, weights=sums, minlength=len(uniq)),
        np.bincount(inv, weights=counts, minlength=len(uniq)).astype(np.int64),
    )


def hourly_mean_state(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Per-stamp sums and counts of one (symbol, UTC day); emit the changed hours' means.

    An hour's price is the plain mean of its stamps' means.  The state of a
    day is bounded by its distinct stamps, and a late row simply updates its
    stamp, whatever micro-batch it arrives in.
    """
    if state.exists:
        old_stamps, old_sums, old_counts = state.get
        stamps = np.asarray(old_stamps, dtype=np.int64)
        sums = np.asarray(old_sums, dtype=float)
        counts = np.asarray(old_counts, dtype=np.int64)
    else:
        stamps = np.zeros(0, dtype=np.int64)
        sums = np.zeros(0)
        counts = np.zeros(0, dtype=np.int64)
    touched = []
    for pdf in chunks:
        us = pdf["_us"].to_numpy(dtype=np.int64)
        touched.append(np.unique(us - us % HOUR_MICROS))
        stamps = np.concatenate([stamps, us])
        sums = np.concatenate([sums, pdf["price"].to_numpy(dtype=float)])
        counts = np.concatenate([counts, np.ones(len(us), dtype=np.int64)])
        stamps, sums, counts = _merge_stamps(stamps, sums, counts)
    state.update((stamps.tolist(), sums.tolist(), counts.tolist()))
    hours = stamps - stamps % HOUR_MICROS
    changed = np.unique(np.concatenate(touched)) if touched else np.zeros(0, dtype=np.int64)
    keep = np.isin(hours, changed)
    h_uniq, h_inv = np.unique(hours[keep], return_inverse=True)
    means = sums[keep] / counts[keep]
    price = np.bincount(h_inv, weights=means) / np.bincount(h_inv)
    ticks = np.bincount(h_inv, weights=counts[keep]).astype(np.int64)
    yield pd.DataFrame(
        {"base_currency": key[0], "_hour_us": h_uniq, "price": price, "ticks": ticks}
    )


# ---- rows behind the moving averages, summed per symbol and day ------------

AVERAGES_STATE = T.StructType(
    [
        T.StructField("stamps", T.ArrayType(T.LongType())),
        T.StructField("ids", T.ArrayType(T.StringType())),
        T.StructField("prices", T.ArrayType(T.DoubleType())),
    ]
)

AVERAGES_OUTPUT = T.StructType(
    [
        T.StructField("base_currency", T.StringType()),
        T.StructField(BLOCK, T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("first_price", T.DoubleType()),
        T.StructField("offset", T.DoubleType()),
        T.StructField("_last_us", T.LongType()),
        T.StructField("newest", T.ArrayType(T.DoubleType())),
    ]
)


def block_state_function(window: int = 5, span: int = 5):
    """A state function keeping the rows of one (symbol, UTC day) in (timestamp, id) order.

    A late row is merged into place, and the day's summary is emitted again: its
    last ``window`` prices and the sums that chain the exponential average from
    day to day (see :mod:`quotecast.operators.smoothing`).
    """
    a = 2.0 / (span + 1.0)

    def fold(key, chunks: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        parts = [pdf[["_us", "id", "price"]] for pdf in chunks]
        if state.exists:
            stamps, ids, prices = state.get
            parts.append(pd.DataFrame({"_us": list(stamps), "id": list(ids), "price": list(prices)}))
        day = pd.concat(parts, ignore_index=True).sort_values(["_us", "id"], kind="mergesort")
        prices = day["price"].to_numpy(dtype=float)
        state.update((day["_us"].tolist(), day["id"].tolist(), prices.tolist()))
        offset = 0.0
        for x in prices.tolist():
            offset = a * x + (1.0 - a) * offset
        yield pd.DataFrame(
            {
                "base_currency": [key[0]],
                BLOCK: [key[1]],
                "rows": [len(prices)],
                "first_price": [prices[0]],
                "offset": [offset],
                "_last_us": [int(day["_us"].iloc[-1])],
                "newest": [prices[-window:].tolist()],
            }
        )

    return fold

"""Column expressions used across operators.

Time bucketing is done on epoch microseconds so that hours and days are UTC
whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(col_of(ts))


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def utc_floor(ts: str | Column, step_micros: int) -> Column:
    """Truncate a timestamp to a multiple of ``step_micros`` since the epoch (UTC)."""
    us = micros(ts)
    return from_micros(us - F.pmod(us, F.lit(step_micros)))


def utc_hour(ts: str | Column) -> Column:
    return utc_floor(ts, MICROS_PER_HOUR)


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def is_finite(x: str | Column) -> Column:
    """True for a non-null number that is neither NaN nor infinite."""
    x = col_of(x)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_or_null(x: str | Column) -> Column:
    x = col_of(x)
    return F.when(is_finite(x), x)


# Decimal notation, NaN and Infinity; casts alone would take type suffixes such as 12d, too.
NUMBER_TEXT = r"^\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity)\s*$"


def number_text(text: str | Column) -> Column:
    """The text if it states a number, else null."""
    text = col_of(text)
    return F.when(text.rlike(NUMBER_TEXT), text)


def text_to_float(text: str | Column) -> Column:
    """Text to a 32-bit float: null if not a number, NaN, or +-Infinity on overflow."""
    return number_text(text).try_cast("float")


def position_uuid(*parts: str | Column) -> Column:
    """A UUID-formatted id derived only from the given columns (an MD5 of them).

    Rerunning a job over the same input gives the same ids, and different
    inputs give different ids with overwhelming probability.
    """
    joined = F.concat_ws("\u0000", *[col_of(p).cast("string") for p in parts])
    h = F.md5(joined)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def json_string(text: str | Column) -> Column:
    """A text value encoded as a JSON string literal, quotes included."""
    arr = F.to_json(F.array(col_of(text)))
    return F.regexp_extract(arr, r"^\[(.*)\]$", 1)

"""Row comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9):
    """Rows as sorted tuples with floats rounded to ``digits`` significant digits."""
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_rows_close(got, want, rel: float = 1e-9) -> None:
    """Equal row sets, floats compared with a relative tolerance."""
    got_rows = normalise(got, digits=17)
    want_rows = normalise(want, digits=17)
    assert len(got_rows) == len(want_rows)
    def key(row):
        return repr(normalise([row], digits=6)[0])

    for g, w in zip(sorted(got_rows, key=key), sorted(want_rows, key=key)):
        assert _close(g, w, rel), (g, w)

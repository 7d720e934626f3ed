"""Order-insensitive comparison of result rows with a tolerance for doubles."""

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, label=""):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not close(x, y)]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[0]}"


def assert_same_frames(a, b, label=""):
    """Two DataFrames hold the same rows, repeats included. Collected on purpose: the
    frames are test-sized, and ``exceptAll`` between plans that share a scan can trip an
    attribute-binding error in the optimizer."""
    assert a.columns == b.columns, f"{label}: columns {a.columns} != {b.columns}"
    assert_same_rows(a.collect(), b.collect(), label)

"""Row comparison helpers for the tests."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), "" if x is None else x) for x in row)


def assert_same_rows(got, expected, tol: float = 1e-6) -> None:
    """Multiset equality of rows, floats compared with a tolerance."""
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    for a, b in zip(g, e):
        assert len(a) == len(b), f"{a} != {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(float(x) - float(y)) <= tol, f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"

"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def _norm(v, digits):
    if isinstance(v, (list, tuple)) or (hasattr(v, "__len__") and not isinstance(v, (str, bytes, dict))):
        return tuple(_norm(x, digits) for x in v)
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if type(v) is datetime.date:  # DuckDB hands dates to pandas as timestamps
        return pd.Timestamp(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, digits) + 0.0
    return v


def rows(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in df.itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    """Equal as multisets of rows, doubles within a relative tolerance."""
    assert list(actual.columns) == list(expected.columns)
    a, b = rows(actual, 12), rows(expected, 12)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert x == y, (ra, rb)

"""Order-insensitive comparison of a Spark result with an SQL oracle."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 3):.3f}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[list(columns)].itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns=None, tol=None, ordered=False):
    """Multiset equality on ``columns`` (default: the expected ones).

    ``tol`` maps a column to an absolute tolerance; other floats must agree
    to a relative 1e-9.
    """
    columns = list(columns or expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"missing columns {missing}"
    tol = tol or {}
    a = rows_of(actual, columns)
    e = rows_of(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    bad = []
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    ok = x is None and y is None
                else:
                    ok = math.isclose(x, y, rel_tol=1e-9, abs_tol=tol.get(c, 1e-9))
            else:
                ok = x == y
            if not ok:
                bad.append((c, x, y, ra, re_))
                break
        if len(bad) > 5:
            break
    assert not bad, f"mismatches: {bad[:5]}"

"""Helpers to compare a Spark result with an expected table, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (dt.date, pd.Timestamp)):
        ts = pd.Timestamp(v)
        return (ts.tz_convert(None) if ts.tzinfo else ts).isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            if math.isinf(v):
                out.append((1, "inf" if v > 0 else "-inf"))
            else:
                out.append((1, f"{v:.5g}"))
        else:
            out.append((1, str(v)))
    return out


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return sorted(rows, key=_sort_key)


def close(a, b, rtol=1e-6, atol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return (isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b)
                and all(close(x, y, rtol, atol) for x, y in zip(a, b)))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    return a == b


def diff_tables(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None,
                rtol: float = 1e-6, atol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two tables compared as sorted multisets of rows."""
    columns = columns or list(expected.columns)
    problems = []
    missing = [c for c in columns if c not in actual.columns]
    if missing:
        return [f"missing columns {missing}"]
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for i, (ra, re_) in enumerate(zip(a, e)):
        bad = [(c, x, y) for c, x, y in zip(columns, ra, re_) if not close(x, y, rtol, atol)]
        if bad:
            problems.append(f"row {i}: {bad[:4]}")
            if len(problems) >= limit:
                break
    return problems

"""Comparing a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())  # DuckDB hands dates over as timestamps
    if isinstance(v, np.generic):
        return v.item()
    if v is pd.NaT:
        return None
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else v)
                 for v in row)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, key: list[str] | None = None,
                     rel: float = 1e-9) -> None:
    """Assert the two results hold the same rows, column for column, in any order."""
    columns = list(spark_df.columns)
    assert list(duck_pdf.columns) == columns, (list(duck_pdf.columns), columns)
    left = rows_of(spark_df.toPandas(), columns)
    right = rows_of(duck_pdf, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} sql {len(right)}"
    if key:
        idx = [columns.index(k) for k in key]
        left.sort(key=lambda r: _key([r[i] for i in idx]))
        right.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        left.sort(key=_key)
        right.sort(key=_key)
    bad = [(a, b) for a, b in zip(left, right) if not same_value(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"

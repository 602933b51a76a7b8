"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import numbers

import pandas as pd


def _norm(value, digits: int):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, numbers.Number):
        value = float(value)
        if math.isnan(value):
            return None
        return round(value, digits) + 0.0
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.to_pydatetime().isoformat()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day).isoformat()
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, list):
        return tuple(value)
    return value


def _close(x, y, digits: int) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=10.0**-digits, abs_tol=10.0**-digits)
    return x == y


def _same(a, b, digits: int) -> bool:
    return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))


def _sort_key(r):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in r)


def rows(pdf: pd.DataFrame, columns, digits: int) -> list:
    out = []
    for rec in pdf[list(columns)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, duck_pdf: pd.DataFrame, digits: int = 9, ordered_by=None):
    """Spark rows equal DuckDB rows; doubles equal within 10**-digits (relative or absolute)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    a = rows(got, got.columns, 17)
    b = rows(duck_pdf, got.columns, 17)
    assert len(a) == len(b), (len(a), len(b))
    mismatched = [(x, y) for x, y in zip(a, b) if not _same(x, y, digits)]
    assert not mismatched, mismatched[:5]
    if ordered_by:
        keys = got[list(ordered_by)].astype(object).values.tolist()
        assert keys == sorted(keys, key=lambda r: tuple((x is None, x) for x in r)), "not ordered"
    return got

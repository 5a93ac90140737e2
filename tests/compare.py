"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

import datetime
import math

import pandas as pd


def _norm(v, digits):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return round(v, digits) + 0.0
    if isinstance(v, datetime.date) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return int(v)
    return v


def rows(pdf: pd.DataFrame, digits: int = 6):
    cols = sorted(pdf.columns)
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT else x, digits) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, digits: int = 6):
    assert sorted(spark_pdf.columns) == sorted(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a, b = rows(spark_pdf, digits), rows(duck_pdf, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"

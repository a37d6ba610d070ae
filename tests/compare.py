"""Order-insensitive comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, Decimal):
        return round(float(v), places)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, places) for x in v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(records, columns, places: int):
    return sorted(
        (tuple(_norm(r[c], places) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(spark_df, duck_rel, places: int = 4, max_show: int = 5):
    """Spark DataFrame vs DuckDB relation: same columns, same multiset of rows."""
    cols = spark_df.columns
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], cols, places)
    ref_df = duck_rel.df()
    assert list(ref_df.columns) == cols, f"columns differ: {list(ref_df.columns)} vs {cols}"
    want = rows_of(ref_df.to_dict("records"), cols, places)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:max_show]
        only_want = [r for r in want if r not in gs][:max_show]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs reference {len(want)}\n"
            f"only in spark: {only_got}\nonly in reference: {only_want}"
        )

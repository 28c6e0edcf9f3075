"""Row comparison helpers: order-free, with floats rounded and dates unified."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def rows_of(frame: pd.DataFrame) -> list:
    return sorted((tuple(norm(v) for v in r) for r in frame.itertuples(index=False)), key=repr)


def spark_rows(df) -> list:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)

"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for name in out.columns:
        col = out[name]
        if isinstance(col.dtype, pd.DatetimeTZDtype):
            out[name] = col.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[name]):
            out[name] = out[name].astype("datetime64[us]")
    return out


def _cell(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, np.ndarray):
        return tuple(_cell(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_cell(v) for v in value)
    if isinstance(value, np.generic):
        value = value.item()
        if isinstance(value, float) and math.isnan(value):
            return None
    if value is pd.NaT:
        return None
    if isinstance(value, datetime.date) and not isinstance(value, datetime.datetime):
        return np.datetime64(value, "us")
    if isinstance(value, pd.Timestamp):
        return value.to_datetime64().astype("datetime64[us]")
    return value


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = _normalise(frame[columns])
    rows = [tuple(_cell(v) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    """Order-insensitive comparison of two tables; nulls and NaN compare equal."""
    columns = columns or list(expected.columns)
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == v or (math.isnan(u) and math.isnan(v)), f"row {i} column {c}: {u!r} != {v!r}"
            else:
                assert u == v, f"row {i} column {c}: {u!r} != {v!r}"

"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_pydatetime() if not hasattr(v, "hour") else v
    return v


def _key(row, keys):
    return tuple((x is None, "" if x is None else x) for x in (row[k] for k in keys))


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def frames_match(spark_df, duck_pdf: pd.DataFrame, keys: list[str], tol: float = 1e-9, max_bad: int = 0):
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_pdf.columns), (list(got.columns), list(duck_pdf.columns))
    cols = list(got.columns)
    g = sorted(({c: _norm(v) for c, v in zip(cols, r)} for r in got.itertuples(index=False)), key=lambda r: _key(r, keys))
    d = sorted(({c: _norm(v) for c, v in zip(cols, r)} for r in duck_pdf.itertuples(index=False)), key=lambda r: _key(r, keys))
    assert len(g) == len(d), f"row count {len(g)} != {len(d)}"
    bad = [(a, b) for a, b in zip(g, d) if not all(_close(a[c], b[c], tol) for c in cols)]
    assert len(bad) <= max_bad, f"{len(bad)} rows differ, first: {bad[:3]}"

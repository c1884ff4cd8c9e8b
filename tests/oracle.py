"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "project_metadata", "reports", "metrics", "creators", "report_docs", "creator_dump", "smell_catalog", "templates", "deliveries",
)


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``location`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return repr(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return repr(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = v.tolist() if isinstance(v, np.ndarray) else v
        return repr([_norm(x) for x in items])
    if isinstance(v, float):
        # toPandas turns nulls of numeric columns into NaN, so both count as missing.
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, float(v), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return a == b or abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9) -> None:
    """The two frames hold the same rows as multisets (columns compared by name)."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    a = sorted(_rows(spark_pdf), key=_key)
    b = sorted(_rows(duck_pdf), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs reference {len(b)}"
    for ra, rb in zip(a, b):
        assert all(_close(x, y, rel) for x, y in zip(ra, rb)), f"rows differ:\n spark     {ra}\n reference {rb}"

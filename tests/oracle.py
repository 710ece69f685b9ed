"""Compare a query's DataFrame with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "wine_samples",
    "sample_files",
    "sample_lines",
    "models",
    "model_terms",
    "forest_nodes",
    "prediction_log",
    "score_requests", "request_answers",
]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, tables_dir: str, sql: str) -> tuple[bool, str]:
    """(equal, message) after rounding doubles to six places and sorting rows."""
    ours = spark_df.toPandas()
    theirs = duckdb_frame(tables_dir, sql)
    if list(ours.columns) != list(theirs.columns):
        return False, f"columns differ: {list(ours.columns)} vs {list(theirs.columns)}"
    a, b = rows(ours, list(ours.columns)), rows(theirs, list(theirs.columns))
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    if diffs:
        return False, f"{len(diffs)} rows differ, first: {diffs[0]}"
    return True, f"{len(a)} rows equal"

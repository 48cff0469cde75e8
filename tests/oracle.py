"""Comparing a Spark result with a DuckDB query over the same Parquet tables.

Both results are reduced to multisets of canonical rows: floats rounded to
ten significant digits, timestamps as UTC ISO text, dates as ISO text,
arrays as tuples, NULL and NaN as ``None``. Row order is ignored unless the
caller asks for it.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per ``<name>.parquet`` table."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        return None if math.isnan(f) else float(f"{f:.10g}")
    if isinstance(v, bool | np.bool_):
        return bool(v)
    if isinstance(v, int | np.integer):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_canon(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def canonical_rows(rows: list[tuple]) -> list[tuple]:
    return [tuple(_canon(v) for v in r) for r in rows]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Columns and rows of a Spark DataFrame, as Python values."""
    collected = df.collect()
    return list(df.columns), [tuple(r) for r in collected]


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False) -> str | None:
    """``None`` when the Spark result equals the SQL result, else a short
    description of the first differences."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = canonical_rows(s_rows), canonical_rows(d_rows)
    if ordered:
        if a != b:
            diffs = [(i, x, y) for i, (x, y) in enumerate(zip(a, b)) if x != y][:5]
            return f"ordered rows differ (spark {len(a)}, sql {len(b)}): {diffs}"
        return None
    ca, cb = Counter(a), Counter(b)
    if ca != cb:
        only_spark = list((ca - cb).items())[:5]
        only_sql = list((cb - ca).items())[:5]
        return f"rows differ (spark {len(a)}, sql {len(b)}); only spark: {only_spark}; only sql: {only_sql}"
    return None

"""Compare a Spark result with rows computed by DuckDB over the same Parquet tables.

Used by the test suite and by the command-line check: both frames are sorted
on every column and compared cell by cell, floats with a relative tolerance.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import DataFrame

from basketlab.sources.tables import TABLE_NAMES


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each raw table registered as a view of its Parquet file."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dt.datetime):
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v)
                 for v in row)


def frames_differ(spark_df: DataFrame, expected: pd.DataFrame, rel: float = 1e-7,
                  abs_tol: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between a Spark frame and expected rows (empty when they match)."""
    cols = spark_df.columns
    missing = [c for c in cols if c not in expected.columns]
    if missing:
        return [f"expected rows lack columns {missing}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.toPandas()[cols].itertuples(index=False)] \
        if spark_df.count() else []
    exp = [tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False)]
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} != expected {len(exp)}")
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if a is None or b is None:
                same = a is None and b is None
            elif isinstance(a, (float, int)) and isinstance(b, (float, int)):
                try:
                    same = math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
                except (TypeError, ValueError):
                    same = False
            else:
                same = a == b
            if not same:
                problems.append(f"{c}: got {a!r} expected {b!r} in row {g}")
                break
        if len(problems) >= limit:
            break
    return problems

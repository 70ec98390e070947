"""Compare Spark results with DuckDB results as multisets of normalised rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb

PROJECT_TABLES = ("conn_log", "holdout_log", "log_lines", "detector_scores")


def data_root() -> Path:
    """The folder holding the test tables, from TEST_DATA_DIR."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the project tables as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if hasattr(v, "tzinfo") else v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def spark_rows(df, digits: int = 6) -> Counter:
    return rows_of([r.asDict() for r in df.collect()], df.columns, digits)


def duck_rows(con, sql: str, columns, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = [dict(zip(names, r)) for r in rel.fetchall()]
    return rows_of(out, columns, digits)


def assert_same_rows(df, con, sql: str, digits: int = 6) -> None:
    got = spark_rows(df, digits)
    want = duck_rows(con, sql, df.columns, digits)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )

"""Table folders, a DuckDB view of them, and comparable rows for the tests."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

from arenaflow.sources.tables import TABLE_NAMES


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR, which must be set)."""
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(dir_name: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``dir_name`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir(dir_name)}/{t}.parquet')")
    return con


def norm(v):
    """A comparable form of a value: floats to 9 significant digits, timestamps in UTC, rows as tuples."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def rows_of(df) -> Counter:
    return Counter(norm(tuple(r)) for r in df.collect())


def assert_same_rows(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """The DataFrame and the SQL result hold the same columns and the same multiset of rows."""
    res = con.sql(sql)
    assert list(df.columns) == list(res.columns)
    got = rows_of(df)
    want = Counter(norm(tuple(r)) for r in res.fetchall())
    only_got = list((got - want).elements())[:3]
    only_want = list((want - got).elements())[:3]
    assert got == want, f"only in Spark: {only_got}; only in SQL: {only_want}"

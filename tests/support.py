"""Test support: run a Spark result and a SQL statement (DuckDB) over the same
Parquet tables and compare them as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = ("customers", "loyalty_segments", "customer_extracts", "sales_orders",
              "ret_customers", "ret_orders", "ret_order_costs", "ret_tickets")


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def spark_rows(df: DataFrame) -> list[tuple]:
    """Rows of ``df`` with times as text, so that far-future years survive."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duckdb_rows(sql: str, location: str, tables=RAW_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    desc = con.execute(f"DESCRIBE SELECT * FROM ({sql})").fetchall()
    cols = []
    for name, dtype, *_ in desc:
        q = f'"{name}"'
        if dtype.startswith("TIMESTAMP"):
            cols.append(f"strftime(CAST({q} AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f') AS {q}")
        elif dtype == "DATE":
            cols.append(f"strftime({q}, '%Y-%m-%d') AS {q}")
        else:
            cols.append(q)
    rows = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    return [d[0] for d in desc], [tuple(r) for r in rows]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, str) and v[:1] == "+" and v[1:2].isdigit():
        return v[1:]
    return v


def _rounded(v):
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, tuple):
        return tuple(_rounded(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, f"{float(v):.12e}"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare_rows(actual: list[tuple], expected: list[tuple]) -> str | None:
    """None when the two row multisets match, else a short description."""
    from collections import Counter
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if len(a) != len(e):
        return f"row count {len(a)} != {len(e)}"
    if Counter(_rounded(r) for r in a) == Counter(_rounded(r) for r in e):
        return None
    a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if not _close(x, y):
            return f"row {i}: {x!r} != {y!r}"
    return None


def assert_matches_sql(df: DataFrame, sql: str, location: str) -> None:
    names, expected = duckdb_rows(sql, location)
    assert list(df.columns) == names, f"columns {df.columns} != {names}"
    problem = compare_rows(spark_rows(df), expected)
    assert problem is None, problem

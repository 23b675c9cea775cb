"""Compare a Spark DataFrame with SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

def duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(source_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("dec", str(value.normalize()) if value == value.to_integral() else str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 9))
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    return value


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v) for v in row) for row in cur.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return list(df.columns), Counter(tuple(_norm(v) for v in row) for row in df.collect())


def diff_rows(df, con, sql: str, limit: int = 5) -> str | None:
    """None when the DataFrame and the SQL give the same columns and the same multiset of rows."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = sql_rows(con, sql)
    if s_names != d_names:
        return f"columns differ: spark {s_names} vs sql {d_names}"
    if s_rows == d_rows:
        return None
    only_spark = list((s_rows - d_rows).elements())[:limit]
    only_sql = list((d_rows - s_rows).elements())[:limit]
    return (
        f"rows differ: spark {sum(s_rows.values())} vs sql {sum(d_rows.values())}; "
        f"only in spark {only_spark}; only in sql {only_sql}"
    )

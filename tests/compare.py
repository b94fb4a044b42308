"""Helpers that compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("entity_extract", "extract_lines", "value_map", "target_entities", "load_log", "match_labels")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets with the same column names, else a short description."""
    res = con.execute(sql)
    d_cols = [c[0] for c in res.description]
    d_rows = rows_of(res.fetchall())
    s_cols = list(spark_df.columns)
    s_rows = rows_of(spark_df.collect())
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} reference {d_cols}"
    if s_rows == d_rows:
        return None
    only_s = list((s_rows - d_rows).elements())[:limit]
    only_d = list((d_rows - s_rows).elements())[:limit]
    return (
        f"rows differ: spark {sum(s_rows.values())} reference {sum(d_rows.values())}\n"
        f"  only spark: {only_s}\n  only reference: {only_d}"
    )

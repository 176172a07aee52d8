"""Order-insensitive comparison of a Spark DataFrame with a DuckDB statement
over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["result_docs", "arrivals", "ip_lookups", "ip_blocks", "source_pdfs", "legacy_enriched"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal as multisets with the same columns, else a description."""
    cols, expected = duck_rows(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: spark {df.columns} vs sql {cols}"
    got = spark_rows(df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return f"rows spark={len(got)} sql={len(expected)}\nonly in spark: {extra}\nonly in sql: {missing}"

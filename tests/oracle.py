"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables.

Rows are compared as multisets after rounding floating values, so row order and
the summation order of floating aggregates do not matter."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("books", "readers", "book_ratings", "rating_events", "rec_requests", "reader_factors", "book_factors")
SQL_DIRS = [Path(__file__).resolve().parent.parent / "shelfwise" / "plans",
            Path(__file__).resolve().parent.parent / "shelfwise" / "streaming"]


def expected_sql(name: str) -> str:
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p.read_text()
    raise FileNotFoundError(name)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df, data_dir: str, sql: str):
    """Return a list of differences (empty when the results agree)."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        problems.append(f"columns differ: spark {scols} vs sql {dcols}")
        return problems
    a = Counter(tuple(_norm(v) for v in r) for r in srows)
    b = Counter(tuple(_norm(v) for v in r) for r in drows)
    if a != b:
        only_s = list((a - b).elements())[:5]
        only_d = list((b - a).elements())[:5]
        problems.append(f"rows differ: spark {len(srows)} vs sql {len(drows)}; only spark {only_s}; only sql {only_d}")
    return problems

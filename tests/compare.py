"""Helpers comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from quarry.sources.schemas import EXTRACTS

TABLES = EXTRACTS + ("feed_lines",)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, source_dir: str, tables=TABLES):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def assert_same_bag(spark_df, sql: str, source_dir: str, ignore: tuple[str, ...] = ()):
    expected, names = duckdb_rows(sql, source_dir)
    cols = [c for c in spark_df.columns if c not in ignore]
    assert [n for n in names if n not in ignore] == cols, (names, spark_df.columns)
    keep = [i for i, n in enumerate(names) if n not in ignore]
    exp = bag([tuple(r[i] for i in keep) for r in expected])
    got = bag(spark_df.select(*cols).collect())
    missing, extra = exp - got, got - exp
    assert not missing and not extra, (
        f"missing {sum(missing.values())}: {list(missing)[:5]} extra {sum(extra.values())}: {list(extra)[:5]}")

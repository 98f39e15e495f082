"""Comparing Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("post_lines", "statuses", "messages", "lexicon", "modifiers", "tracked_phrases")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def normal(value, digits: int = 9):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dict):
        return tuple(normal(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normal(v, digits) for v in value)
    return value


def as_multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(normal(v, digits) for v in row) for row in rows)


def compare(spark_df, root: str, sql: str, digits: int = 9, ordered_by: str | None = None) -> None:
    columns, expected = duckdb_rows(root, sql)
    assert spark_df.columns == columns, (spark_df.columns, columns)
    got_rows = [tuple(r) for r in spark_df.collect()]
    got, want = as_multiset(got_rows, digits), as_multiset(expected, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
    if ordered_by is not None:
        i = columns.index(ordered_by)
        assert [normal(r[i]) for r in got_rows] == [normal(r[i]) for r in expected]

"""Comparison helpers: order-insensitive row multisets with a float tolerance."""

from __future__ import annotations

import math
from collections import Counter

import duckdb


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        digits = 9 - int(math.floor(math.log10(abs(v))))
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duckdb_rows(sql: str, tables: dict[str, str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same_rows(actual, expected) -> None:
    a, e = normalized(actual), normalized(expected)
    missing = list((e - a).items())[:5]
    extra = list((a - e).items())[:5]
    assert a == e, f"missing {missing} extra {extra}"

"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb


def normalise(value, digits: int = 6):
    if isinstance(value, dict):
        return ("map",) + tuple(sorted((normalise(k), normalise(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def duckdb_rows(base: str, sql: str, tables: list[str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    names = tables or [f[:-8] for f in os.listdir(base) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con.execute(sql).fetchall()


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def bag(rows, digits: int = 6) -> Counter:
    return Counter(normalise(tuple(r), digits) for r in rows)


def assert_same_bag(spark_result, expected_rows, digits: int = 6):
    got = bag(spark_rows(spark_result), digits)
    want = bag(expected_rows, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")

"""Comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal

import duckdb

TABLES = (
    "social_profiles",
    "place_listings",
    "site_profiles",
    "feed_files",
    "feed_updates",
    "customer",
    "nation",
    "region",
)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [norm(tuple(r)) for r in df.collect()]


def sql_rows(con, sql: str) -> list[tuple]:
    return [norm(tuple(r)) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if ordered:
        assert actual == expected
        return
    a, e = collections.Counter(actual), collections.Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert a == e, f"{len(actual)} vs {len(expected)} rows; missing {missing}; unexpected {extra}"

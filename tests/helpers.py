"""Shared test helpers: DuckDB views over the input tables and bag comparison."""

import math
import os

import duckdb

TABLES = ("yellow_trips", "green_trips", "weather_payloads", "listing_pages", "meter_messages")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        if os.path.exists(f"{root}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same_as_sql(df, root: str, sql: str) -> None:
    """The Spark frame holds the same columns and rows (as a bag) as the SQL."""
    res = duck(root).sql(sql)
    assert df.columns == res.columns
    expected = sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=_key)
    assert rows_of(df) == expected

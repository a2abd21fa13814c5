"""Compare Spark rows with what DuckDB returns over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

TABLES = [
    "results", "competitions", "competition_events", "competition_venues", "venue_rooms",
    "schedule_activities", "concise_single_results", "concise_average_results", "countries",
    "disciplines", "round_types",
]


def duck(path: str):
    """A DuckDB connection with one view per input table of ``path``."""
    import duckdb

    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, label: str = ""):
    """The Spark DataFrame and the DuckDB query hold the same multiset of rows."""
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{label}: spark {sum(got.values())} rows, oracle {sum(want.values())} rows\n"
            f"only in spark: {extra}\nonly in oracle: {missing}"
        )

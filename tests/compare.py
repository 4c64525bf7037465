"""Helpers to compare Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb

from cohortmine.sources.tables import TABLES, table_path


def normalize(value):
    """A hashable, order-comparable form of a result value."""
    if value is None:
        return ("~null",)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("n", round(value, 9))
    if isinstance(value, int):
        return ("n", float(value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(normalize(v) for v in value))
    if isinstance(value, datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    return ("s", str(value))


def spark_rows(df):
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return [tuple(normalize(v) for v in row) for row in rows]


def assert_same_rows(actual, expected, ordered: bool = False):
    if ordered:
        assert actual == expected
    else:
        assert sorted(actual, key=repr) == sorted(expected, key=repr)

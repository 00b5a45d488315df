"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | Decimal):
        f = float(v)
        if math.isnan(f):
            return "nan"
        r = round(f, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dt.datetime | dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


# DuckDB type names and the Spark type each must come back as.
DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string", "DATE": "date",
                 "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean"}


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.dtypes], rel.fetchall()


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, con, sql: str):
    cols, types, expected = duck_rows(con, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    for (name, spark_type), duck_type in zip(spark_df.dtypes, types):
        if duck_type in DUCK_TO_SPARK:
            assert DUCK_TO_SPARK[duck_type] == spark_type, (name, spark_type, duck_type)
    a, b = bag(got), bag(expected)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; extra {extra}; missing {missing}")

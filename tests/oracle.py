"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame


# DuckDB result types and the Spark types they stand for.
SPARK_TYPE_OF = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR[]": "array<string>",
}


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple], list[str]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall(), [SPARK_TYPE_OF.get(str(t), str(t)) for t in rel.types]


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df: DataFrame, sql: str, root: str, digits: int = 6) -> int:
    """Same columns and types, in order, and the same multiset of rows (floats rounded)."""
    cols, expected, types = duckdb_rows(sql, root)
    assert list(df.columns) == list(cols), (df.columns, cols)
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert spark_types == types, list(zip(cols, spark_types, types))
    got = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows(df))
    want = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
            f"missing {missing}; unexpected {extra}"
        )
    return sum(got.values())

"""Writers and readers for the tables a job hands on: Parquet tables, JSON
archives partitioned by endpoint, and CSV exports that read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Timestamps in text files keep microseconds and an explicit UTC offset.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# CSV null marker used when reading: nulls are written as an unquoted empty
# field and empty strings as "", and only the former becomes null again.
CSV_NULL_MARKER = "\u0001null\u0001"

# UTF-8 byte-order mark some CSV writers put before the header.
BYTE_ORDER_MARK = "\ufeff"

ARCHIVE_SCHEMA = (
    "file_name string, league_id bigint, fetched_at timestamp, body string, endpoint string"
)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table at a new ``path``; an existing path is an error,
    never silently replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a written table; with ``schema`` an empty partitioned table reads as empty."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_archive(payloads: DataFrame, path: str) -> None:
    """Archive payloads as JSON lines, one folder per endpoint.

    The body is stored as text, so it reads back character for character;
    endpoint names with slashes are escaped in folder names and restored on
    read.
    """
    (
        payloads.select("file_name", "endpoint", "league_id", "fetched_at", "body")
        .write.mode("errorifexists")
        .partitionBy("endpoint")
        .option("timestampFormat", ISO_MICROS)
        .option("encoding", "UTF-8")
        .json(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(ARCHIVE_SCHEMA)
        .option("timestampFormat", ISO_MICROS)
        .option("encoding", "UTF-8")
        .json(path)
        .select("file_name", "endpoint", "league_id", "fetched_at", "body")
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Export as CSV with a header, replacing an earlier export at ``path``
    (an export is meant to be refreshed in place).

    Quotes are doubled (RFC 4180), blanks at either end are kept, line
    breaks stay inside quoted fields, null is an empty field and the empty
    string is "", and timestamps keep microseconds.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("timestampFormat", ISO_MICROS)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export back with its declared schema (no inference)."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL_MARKER)
        .option("emptyValue", "")
        .option("timestampFormat", ISO_MICROS)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def ddl_of(df: DataFrame) -> str:
    """The frame's schema as a DDL string, to read its export back."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def scan_csv(spark: SparkSession, path: str, drop_index: bool = True) -> DataFrame:
    """Read CSV files of unknown layout: header row, inferred types, UTF-8 with
    or without a byte-order mark, quoted line breaks.

    Files written with a leading unnamed index column get it as ``_c0``;
    ``drop_index`` removes it. Inference reads the data an extra time, so
    tables read repeatedly should declare a schema and use ``read_csv``.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    first = df.columns[0] if df.columns else None
    if drop_index and first in ("_c0", "", BYTE_ORDER_MARK):
        df = df.drop(first)
    return df.toDF(*[c.lstrip(BYTE_ORDER_MARK) for c in df.columns])

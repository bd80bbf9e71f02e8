"""Statistics of every column of a table, without naming any."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens.operators.grouping import grouped_statistics, subset_aggregate

STATISTICS = ("sum", "max", "min", "mean", "median", "mode", "std")
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _value(field: T.StructField) -> Column:
    """A column as text that differs wherever its values do; empty text is null."""
    column = _quoted(field.name)
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(column).cast("string")
    if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType, T.VariantType)):
        return F.to_json(column)
    return F.nullif(column.cast("string"), F.lit(""))


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of numbers or booleans, and text columns that hold decimal numbers alone.

    One aggregation over the table decides for all text columns together. A text
    column without any value isn't numeric.
    """
    fields = df.schema.fields
    texts = [field for field in fields if isinstance(field.dataType, T.StringType)]
    numbers = {field.name for field in fields if isinstance(field.dataType, (T.NumericType, T.BooleanType))}
    if texts:
        all_numbers = df.agg(*(F.bool_and(_value(field).rlike(_DECIMAL)).alias(str(i)) for i, field in enumerate(texts))).first()
        numbers |= {field.name for field, yes in zip(texts, all_numbers) if yes}
    return [field.name for field in fields if field.name in numbers]


def column_statistics(df: DataFrame, keys: dict[str, Column], columns: Sequence[str] | None = None) -> DataFrame:
    """Statistics of ``columns``, by default all of ``df``, for every subset of ``keys``.

    ``keys`` names the grouping columns of the result and says how each follows
    from a row of ``df``; they may have names that ``df`` uses itself. Returns a
    row per grouping and column: ``column_name``, ``count`` and ``nunique``, and
    for numeric columns ``STATISTICS`` as well. True counts as 1.

    Each row becomes one row per column before it is counted, so that all columns
    share one shuffle of their distinct values.
    """
    fields = [field for field in df.schema.fields if columns is None or field.name in columns]
    numeric = set(numeric_columns(df.select(*(_quoted(field.name) for field in fields))))

    def long(chosen: list[T.StructField], value) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(field.name).alias("column_name"), value(field).alias("value")) for field in chosen))
        return df.select(*(key.alias(name) for name, key in keys.items()), F.inline(cells))

    parts = []
    if numbers := [field for field in fields if field.name in numeric]:
        number = lambda field: F.nullif(_quoted(field.name), F.lit("")).cast("double") if isinstance(field.dataType, T.StringType) else _quoted(field.name).cast("double")
        parts.append(grouped_statistics(long(numbers, number), list(keys), scope=["column_name"]))
    if others := [field for field in fields if field.name not in numeric]:
        counts = [F.count("value").alias("count"), F.count_distinct("value").alias("nunique")]
        found = subset_aggregate(long(others, _value), list(keys), counts, scope=["column_name"])
        parts.append(found.select("*", *(F.lit(None).cast("double").alias(name) for name in STATISTICS)))
    result = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return result.select("grouping", *keys, "column_name", "count", "nunique", *STATISTICS)

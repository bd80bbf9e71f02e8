"""CSV files held as text in a table column, read into typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.session import run_dir
from draftlens.sources.sinks import read_table, write_table
from draftlens.sources.tables import LeagueData

DRAFT_COLUMNS = {
    "id": "bigint", "league": "bigint", "entry": "bigint", "element": "bigint", "round": "int", "pick": "int",
    "was_auto": "boolean", "choice_time": "string", "entry_name": "string", "player_first_name": "string",
    "player_last_name": "string",
}
# A record or field is quoted parts, in which separators are text, and other characters.
_RECORD = r'\n((?:"[^"]*+"|[^"\n]++)*+)'
_FIELD = r',((?:"[^"]*+"|[^",]++)*+)'


def _fields(record: Column) -> Column:
    """The fields of a record without their quotes; empty ones are null."""

    def plain(field: Column) -> Column:
        inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        value = F.when(field.startswith('"'), inner).otherwise(field)
        return F.when(value != "", value)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1)), plain)


def _typed(value: Column, kind: str) -> Column:
    if kind == "string":
        return value
    if kind == "boolean":
        return F.when(F.lower(value) == "true", True).when(F.lower(value) == "false", False)
    return F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value.try_cast(kind))


def parse_csv_text(files: DataFrame, columns: dict[str, str] = DRAFT_COLUMNS) -> DataFrame:
    """One row per record of all ``files`` (``file_name``, ``content``), with typed ``columns``.

    Columns are found by their header's name in each file; one that a file lacks
    is null. Text stays exactly as written, line breaks in quotes included; an
    empty field, or one that doesn't fit its type, is null. Blank lines and a byte
    order mark are no data.
    """
    text = F.concat(F.lit("\n"), F.regexp_replace("content", "\\A\ufeff", ""))
    lines = F.transform(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1)), lambda line: F.regexp_replace(line, r"\r\z", ""))
    records = files.select("file_name", F.filter(lines, lambda line: line != "").alias("lines")).where(F.size("lines") > 1)
    fields = records.select(
        "file_name", _fields(F.get("lines", F.lit(0))).alias("header"), F.explode(F.slice("lines", 2, F.size("lines"))).alias("line")
    ).select("file_name", "header", _fields(F.col("line")).alias("fields"))
    return fields.select(
        "file_name",
        *(
            _typed(F.get("fields", (F.array_position("header", name) - 1).cast("int")), kind).alias(name)
            for name, kind in columns.items()
        ),
    )


def run_import_csv_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Import exported draft files and write them as one table."""
    path = f"{run_dir(spark, 'csv_extracts')}/table"
    write_table(parse_csv_text(LeagueData.read(spark, root).csv_extracts), path)
    return read_table(spark, path)

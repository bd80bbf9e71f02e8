"""Operators over keyed series: latest row per key, runs, grids, pivots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Rows that one task sorts or groups, a few hundred MB at most.
ROWS_PER_TASK = 500_000


def tasks_for(stored: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """How many tasks the rows of ``stored`` need, so that none grows with the table.

    The session's number of shuffle partitions is fixed, and adaptive execution merges
    them by compressed size. Counting a Parquet table reads only footers.
    """
    return stored.count() // rows_per_task + stored.sparkSession.sparkContext.defaultParallelism


def dealt_by(df: DataFrame, *keys: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``df`` shuffled by ``keys`` into as many tasks as its rows need."""
    return df.repartition(tasks_for(df, rows_per_task), *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str]
) -> DataFrame:
    """One row per key: the ``carry`` columns of the row with the greatest ``order``.

    A ``max_by`` aggregation rather than a ranking window, so it is planned
    as a partial aggregation: each task keeps only its latest row per key
    before the shuffle. Rows tied on ``order`` must be identical.
    """
    latest = F.max_by(F.struct(F.col(order), *[F.col(c) for c in carry]), F.col(order))
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, "_latest.*")


def consecutive_runs(
    df: DataFrame, keys: Sequence[str], step: str, first: str = "first", last: str = "last"
) -> DataFrame:
    """Maximal runs of consecutive integer ``step`` values per key.

    Gaps-and-islands: within a key, ``step - row_number`` is constant along a
    run of consecutive values, so it names the run. Input rows must be
    distinct per ``(keys, step)``.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(step)
    island = F.col(step) - F.row_number().over(w)
    return (
        df.select(*keys, step)
        .withColumn("_island", island)
        .groupBy(*keys, "_island")
        .agg(F.min(step).alias(first), F.max(step).alias(last))
        .drop("_island")
    )


def dense_grid(rows: DataFrame, scope: Sequence[str], a: str, b: str) -> DataFrame:
    """Every observed ``a`` times every observed ``b`` within each ``scope``.

    An equi-join on the scope: the grid is only as large as each scope's
    own ``a`` and ``b`` values, never a cross product of the whole table.
    """
    scope = list(scope)
    left = rows.select(*scope, a).distinct()
    right = rows.select(*scope, b).distinct()
    return left.join(right, scope, "inner")


def add_zero_origin(
    df: DataFrame, keys: Sequence[str], step: str, zeros: Sequence[str], origin: int = 0
) -> DataFrame:
    """Add one row per key at ``step = origin`` with every ``zeros`` column 0."""
    types = dict(df.dtypes)
    start = df.select(*keys).distinct().select(
        *keys,
        F.lit(origin).cast(types[step]).alias(step),
        *[F.lit(0).cast(types[z]).alias(z) for z in zeros],
    )
    return df.unionByName(start, allowMissingColumns=True)


def pivot_matrix(
    df: DataFrame,
    rows: Sequence[str],
    column: str,
    values: Sequence[int],
    value: str,
    prefix: str,
    cast: str = "long",
) -> DataFrame:
    """Rows by ``column`` matrix of ``value``: one output column per listed value.

    The column values are given, so Spark needs no extra pass to find them;
    cells with no row are null. Two rows for one cell are an error, as either
    value would hide the other.
    """

    def cell(v: int) -> Column:
        here = F.col(column) == F.lit(v)
        twice = F.raise_error(F.lit(f"more than one row for {column} {v}"))
        only = F.max(F.when(here, F.col(value))).cast(cast)
        return F.when(F.count_if(here) > 1, twice.cast(cast)).otherwise(only).alias(f"{prefix}{v}")

    return df.groupBy(*rows).agg(*(cell(v) for v in values))

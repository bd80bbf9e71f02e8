"""Average-tie ranking that scales to groups of any size.

The rank of a value is ``1 + (rows with a better value) + (peers - 1) / 2``,
so ties share the mean of the places they occupy (50, 50, 40 rank 1.5, 1.5,
3). A window over the rows themselves would put a whole group, or the whole
table for a global rank, into one task. Instead the rows are first counted
per distinct value (a partial aggregation, so a hot group is pre-aggregated
before it is shuffled), the small table of counts is ranked with a running
sum, and the rank is joined back on the value. Points and counts are
integers with few distinct values, so the count table stays small and the
join back is usually a broadcast; if it is large, Spark falls back to a
sort-merge join and adaptive execution splits skewed keys.

``window_average_rank`` computes the same rank in one window pass. It reads
its input once instead of twice, so it is the better plan when the data
bounds each group (one league's entries in one gameweek), and the count
table is the safer one when a group can be as large as the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def average_rank_table(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    out: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """One row per distinct non-null ``(by..., value)`` with its average rank."""
    by = list(by)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("_peers"))
    )
    order = F.col(value).desc() if descending else F.col(value).asc()
    better = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("_peers").over(better), F.lit(0))
    rank = F.lit(1.0) + ahead + (F.col("_peers") - F.lit(1)) / F.lit(2.0)
    return counts.select(*by, value, rank.alias(out))


def average_rank(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    out: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Add ``out``, the average-tie rank of ``value`` within ``by`` (null stays null)."""
    table = average_rank_table(df, value, by, out, descending)
    return df.join(table, on=[*by, value], how="left")


def sliced_average_rank(df: DataFrame, value: str, out: str = "rank", slices: int = 64, descending: bool = True) -> DataFrame:
    """Add ``out``, the average-tie rank of a continuous ``value`` among all rows (null stays null).

    A measure such as a ratio has nearly as many values as rows, so that one window
    over the table of counts would put it into a single task. The distinct values are
    cut into ``slices`` of about equal size at their approximate quantiles. Each slice
    ranks its own values, and the rows of the slices before it are added. Equal values
    are one row of the counts, so a tie never crosses slices. Reads ``df`` three
    times: pass a stored table where it is costly.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_peers"))
    shares = [i / slices for i in range(1, slices)]
    bounds = counts.select(F.percentile_approx(value, shares, 100 * slices)).first()[0] or []
    kind = df.schema[value].dataType
    edges = F.array(*(F.lit(b) for b in sorted(set(bounds)))).cast(f"array<{kind.simpleString()}>")
    sliced = counts.withColumn("_slice", F.size(F.filter(edges, lambda edge: edge <= F.col(value))))
    order = lambda c: F.col(c).desc() if descending else F.col(c).asc()
    before = (Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("_slice").agg(F.sum("_peers").alias("_rows"))
    earlier = sizes.select("_slice", F.sum("_rows").over(Window.orderBy(order("_slice")).rowsBetween(*before)).alias("_earlier"))
    within = F.sum("_peers").over(Window.partitionBy("_slice").orderBy(order(value)).rowsBetween(*before))
    ahead = F.coalesce("_earlier", F.lit(0)) + F.coalesce("_within", F.lit(0))
    ranks = sliced.withColumn("_within", within).join(F.broadcast(earlier), "_slice").select(
        value, (F.lit(1.0) + ahead + (F.col("_peers") - 1) / F.lit(2.0)).alias(out)
    )
    return df.join(ranks, value, "left").select(*df.columns, out)


def window_average_rank(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    out: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """The same average-tie rank as a single window pass over ``df``.

    For groups whose size the data bounds, such as one league's entries in
    one gameweek: one shuffle and one sort, and ``df`` is computed once,
    where the count-table form reads it twice.
    """
    order = F.col(value).desc() if descending else F.col(value).asc()
    w = Window.partitionBy(*by).orderBy(order)
    ties = F.count(F.lit(1)).over(w.rangeBetween(0, 0))
    rank = F.rank().over(w) + (ties - F.lit(1)) / F.lit(2.0)
    return df.withColumn(out, F.when(F.col(value).isNotNull(), rank.cast("double")))

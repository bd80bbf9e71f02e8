"""Equal-width histograms with an automatically chosen bin count, per group.

The width is the smaller of the Freedman-Diaconis width ``2 IQR n^(-1/3)``
and the Sturges width ``range / (ceil(log2 n) + 1)``; Sturges alone when the
IQR is 0, and one bin when the range is 0. The bin count is
``ceil(range / width)`` and the bins then split the range evenly; the last
bin includes the maximum.

Everything is computed from a table of counts per distinct value, so a
group of any size is summarised by partial aggregation before it is shuffled.
Range, quartiles and bins then come from windows over each group's counts, in
one pass; empty bins are listed too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def auto_histogram(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """``by..., bin, lo, hi, count`` for the non-null ``value`` rows of each group."""
    by = list(by)
    x = F.col("_x")
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(*by).orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = counts.select(
        *by, "_x", "_n",
        F.sum("_n").over(upto).alias("_upto"), F.sum("_n").over(whole).alias("_total"),
        F.min("_x").over(whole).alias("_min"), F.max("_x").over(whole).alias("_max"),
    )

    def quantile(q: float) -> Column:
        place = (F.col("_total") - F.lit(1)) * F.lit(q)
        low, high = (F.min(F.when(F.col("_upto") > at, x)).over(whole) for at in (F.floor(place), F.ceil(place)))
        return low + (place - F.floor(place)) * (high - low)

    n, span = F.col("_total").cast("double"), F.col("_max") - F.col("_min")
    sturges = span / (F.ceil(F.log2(n)) + F.lit(1))
    freedman = F.lit(2.0) * F.col("_iqr") * F.pow(n, F.lit(-1.0 / 3.0))
    width = F.when(F.col("_iqr") == 0, sturges).otherwise(F.least(sturges, freedman))
    bins = F.when(span == 0, F.lit(1)).otherwise(F.ceil(span / width)).cast("int")
    sized = (
        ranked.withColumn("_iqr", quantile(0.75) - quantile(0.25))
        .withColumn("_k", bins)
        .withColumn("_w", span / F.col("_k"))
    )
    lo, w, k, guess = (F.col(name) for name in ("_min", "_w", "_k", "_guess"))
    placed = sized.withColumn(
        "_guess", F.when(w == 0, F.lit(1)).otherwise(F.least(F.greatest(F.floor((x - lo) / w) + 1, F.lit(1)), k)).cast("int")
    )
    # Dividing can round a value across the edge that it stands on.
    own = (
        F.when((guess > 1) & (x < lo + (guess - 1) * w), guess - 1)
        .when((guess < k) & (x >= lo + guess * w), guess + 1)
        .otherwise(guess)
    )
    cell = lambda number, count: F.struct(number.cast("int").alias("bin"), count.cast("long").alias("count"))
    # The row of a group's smallest value brings all of the group's bins, empty ones included.
    empty = F.when(x == lo, F.transform(F.sequence(F.lit(1), k), lambda number: cell(number, F.lit(0)))).otherwise(F.array())
    cells = placed.select(*by, "_min", "_w", F.inline(F.concat(F.array(cell(own, F.col("_n"))), empty)))
    found = cells.groupBy(*by, "bin").agg(F.first("_min").alias("_min"), F.first("_w").alias("_w"), F.sum("count").alias("count"))
    return found.select(*by, "bin", (lo + (F.col("bin") - 1) * w).alias("lo"), (lo + F.col("bin") * w).alias("hi"), "count")

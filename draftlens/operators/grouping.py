"""Aggregation over every non-empty subset of keys, and grouped statistics.

``subset_aggregate`` is one ``GROUPING SETS`` aggregation: Spark expands each
row once per set and aggregates them all in a single shuffle with map-side
partial aggregation, instead of one pass per subset. A grouping is named by
its keys joined with ``_``. A row whose key in the current subset is a real
null is left out of that grouping only (it still counts where that key is
not used); ``grouping_id`` tells such nulls from the nulls of unused keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_subsets(keys: Sequence[str]) -> list[tuple[str, ...]]:
    """Every non-empty subset of ``keys``, smallest first, in key order."""
    keys = list(keys)
    return [c for r in range(1, len(keys) + 1) for c in combinations(keys, r)]


def subset_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    scope: Sequence[str] = (),
    subsets: Sequence[Sequence[str]] | None = None,
    names: dict[tuple[str, ...], str] | None = None,
    name_col: str = "grouping",
) -> DataFrame:
    """Aggregate ``aggs`` by ``scope`` plus each subset of ``keys``.

    ``scope`` columns (a league, a measure) are part of every grouping.
    Returns ``name_col``, the scope, every key (null where unused) and the
    aggregates, with no grand total.
    """
    keys, scope = list(keys), list(scope)
    subsets = [tuple(s) for s in (subsets or key_subsets(keys))]
    names = names or {}
    cols = scope + keys
    sets = [scope + list(s) for s in subsets]
    gid = F.grouping_id(*cols)
    n = len(cols)

    def gid_of(subset: tuple[str, ...]) -> int:
        used = set(scope) | set(subset)
        return sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in used)

    name = None
    keep = None
    gid_col = F.col("_gid")
    for s in subsets:
        is_set = gid_col == F.lit(gid_of(s))
        label = F.lit(names.get(s, "_".join(s)))
        name = F.when(is_set, label) if name is None else name.when(is_set, label)
        present = F.lit(True)
        for k in [*scope, *s]:
            present = present & F.col(k).isNotNull()
        cond = is_set & present
        keep = cond if keep is None else (keep | cond)

    grouped = df.groupingSets(sets, *cols).agg(*aggs, gid.alias("_gid"))
    return (
        grouped.where(keep)
        .withColumn(name_col, name)
        .select(name_col, *cols, *[c for c in grouped.columns if c not in cols and c != "_gid"])
    )


def unpivot_measures(
    df: DataFrame, ids: Sequence[str], measures: Sequence[str], value: str = "value"
) -> DataFrame:
    """Long form: one row per input row and measure, values as doubles."""
    wide = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return wide.unpivot(list(ids), list(measures), "measure", value)


def grouped_statistics(
    long: DataFrame,
    keys: Sequence[str],
    scope: Sequence[str] = (),
    subsets: Sequence[Sequence[str]] | None = None,
    names: dict[tuple[str, ...], str] | None = None,
    value: str = "value",
    tasks: int | None = None,
) -> DataFrame:
    """sum, max, min, count, mean, median, mode, nunique and std of ``value``.

    Computed per grouping set of ``keys`` (within ``scope``) over non-null
    values, all from one grouping-sets aggregation that counts rows per
    distinct value: the input is read once, partial aggregation shrinks
    every group before the shuffle, and no group's rows are ever held
    together. Windows over each group's (small) table of distinct values
    give the running counts for the median and the mean for a two-pass
    sample variance; a group whose values are all null keeps a row with
    sum 0, count 0 and null statistics.

    With ``tasks``, rows are shuffled once, by ``scope``, to that many tasks, and
    stay there. This suits many scopes of limited size whose values hardly
    repeat, so that counting them first would not shrink the groups.
    """
    scope, keys = list(scope), list(keys)
    marked = long.select(
        *scope, *keys,
        F.col(value).isNotNull().alias("_has"),
        F.coalesce(F.col(value).cast("double"), F.lit(0.0)).alias("_v"),
    )
    group = ["grouping", *scope, *keys]
    if tasks:
        subsets = [tuple(s) for s in (subsets or key_subsets(keys))]
        kinds = dict(marked.dtypes)

        def place(subset: tuple[str, ...]) -> Column:
            """The row's group in the grouping by ``subset``; null if one of its keys is."""
            used = [F.when(F.lit(k in subset), F.col(k)).cast(kinds[k]).alias(k) for k in keys]
            named = F.struct(F.lit((names or {}).get(subset, "_".join(subset))).alias("grouping"), *used)
            return F.when(reduce(Column.__and__, (F.col(k).isNotNull() for k in subset)), named)

        placed = F.explode(F.array_compact(F.array(*map(place, subsets)))).alias("_group")
        present = reduce(Column.__and__, (F.col(s).isNotNull() for s in scope))
        dealt = marked.where(present).repartition(tasks, *scope).select(*scope, "_has", "_v", placed)
        counts = dealt.select(*scope, "_has", "_v", "_group.*").groupBy(*group, "_has", "_v").agg(F.count(F.lit(1)).alias("_n"))
    else:
        counts = subset_aggregate(
            marked, keys, [F.count(F.lit(1)).alias("_n")],
            scope=scope + ["_has", "_v"], subsets=subsets, names=names,
        )
    has = F.col("_has")
    n = F.when(has, F.col("_n")).otherwise(F.lit(0))
    # Group totals and running counts use one ordered window (whole-group
    # frame for totals), so the count table is sorted once.
    w_order = Window.partitionBy(*group).orderBy(F.col("_has").desc(), "_v")
    w_group = w_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_run = w_order.rowsBetween(Window.unboundedPreceding, 0)
    staged = counts.select(
        *group, "_has", "_v", n.alias("_w"),
        F.sum(n).over(w_group).alias("_total"),
        F.sum(n * F.col("_v")).over(w_group).alias("_sum"),
        F.sum(n).over(w_run).alias("_cum"),
    ).withColumn("_mean", F.try_divide("_sum", "_total"))
    h = (F.col("_total") - F.lit(1)) * F.lit(0.5)
    lo_v = F.min(F.when(has & (F.col("_cum") > F.floor(h)), F.col("_v")))
    hi_v = F.min(F.when(has & (F.col("_cum") > F.ceil(h)), F.col("_v")))
    out = staged.groupBy(*group).agg(
        F.first("_total").alias("count"),
        F.first("_sum").alias("sum"),
        F.first("_mean").alias("_mean"),
        F.max(F.when(has, F.col("_v"))).alias("max"),
        F.min(F.when(has, F.col("_v"))).alias("min"),
        lo_v.alias("_lo"),
        hi_v.alias("_hi"),
        F.first(h - F.floor(h)).alias("_frac"),
        F.count_if(has).alias("nunique"),
        F.max_by(F.when(has, F.col("_v")), F.struct(F.col("_w"), -F.col("_v"))).alias("mode"),
        F.sum(F.col("_w") * F.pow(F.col("_v") - F.col("_mean"), F.lit(2.0))).alias("_ss"),
    )
    total = F.col("count")
    return out.select(
        *group,
        F.coalesce(F.col("sum"), F.lit(0.0)).alias("sum"),
        "max",
        "min",
        total.cast("long").alias("count"),
        F.when(total > 0, F.col("_mean")).alias("mean"),
        (F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))).alias("median"),
        F.when(total > 0, F.col("mode")).cast("double").alias("mode"),
        F.col("nunique").cast("long").alias("nunique"),
        F.when(total > 1, F.sqrt(F.col("_ss") / (total - F.lit(1)))).alias("std"),
    )



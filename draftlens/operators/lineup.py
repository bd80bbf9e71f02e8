"""Best k rows per group under a minimum and maximum per category.

Used for the best eleven a squad could have fielded: at least and at most so
many goalkeepers, defenders, midfielders and forwards. The selection is two
windows over each group, which replaces a per-squad solver loop:

1. number each category's rows by score (then the tie-break);
2. the first ``min`` are *required*, the next up to ``max`` *optional*, the
   rest *excluded*;
3. number the group's rows by tier, score and tie-break; a row is chosen
   when it is not excluded and its number is at most ``k``.

Because required rows come first, every minimum is met before optional rows
compete for the remaining places, and no maximum can be exceeded. Groups are
single squads, so each window partition is small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Squad-position quotas of the draft game, min and max per position code.
LINEUP_QUOTAS: dict[str, tuple[int, int]] = {
    "GKP": (1, 1),
    "DEF": (3, 5),
    "MID": (2, 5),
    "FWD": (1, 3),
}
LINEUP_SIZE = 11


def _lookup(category: Column, table: Mapping[str, int]) -> Column:
    expr = None
    for key, val in table.items():
        expr = (F.when if expr is None else expr.when)(category == F.lit(key), F.lit(val))
    return expr


def quota_top_k(
    df: DataFrame,
    group: Sequence[str],
    category: str,
    score: str,
    tiebreak: str,
    quotas: Mapping[str, tuple[int, int]] = LINEUP_QUOTAS,
    k: int = LINEUP_SIZE,
    out: str = "ideal",
    compat: bool = False,
) -> DataFrame:
    """Add boolean ``out``: whether the row is among the group's best ``k``.

    With ``compat``, a category with n rows where ``min < n < max`` keeps only
    ``min(max - n, n - min)`` optional rows, reproducing an older selection
    whose cap on optional rows went wrong for short categories.
    """
    group = list(group)
    cat = F.col(category)
    lo = _lookup(cat, {c: q[0] for c, q in quotas.items()})
    hi = _lookup(cat, {c: q[1] for c, q in quotas.items()})
    by_score = [F.col(score).desc(), F.col(tiebreak).asc()]
    w_cat = Window.partitionBy(*group, category).orderBy(*by_score)
    w_cat_all = Window.partitionBy(*group, category)
    pos_rank = F.row_number().over(w_cat)
    cap = hi
    if compat:
        n = F.count(F.lit(1)).over(w_cat_all)
        cap = F.when((n > lo) & (n < hi), lo + F.least(hi - n, n - lo)).otherwise(hi)
    tier = (
        F.when(lo.isNull(), F.lit(2))
        .when(pos_rank <= lo, F.lit(0))
        .when(pos_rank <= cap, F.lit(1))
        .otherwise(F.lit(2))
    )
    tiered = df.withColumn("_tier", tier)
    w_group = Window.partitionBy(*group).orderBy(F.col("_tier").asc(), *by_score)
    chosen = (F.col("_tier") < F.lit(2)) & (F.row_number().over(w_group) <= F.lit(k))
    return tiered.withColumn(out, chosen).drop("_tier")

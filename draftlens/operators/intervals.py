"""Bootstrap intervals around group means."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mean_interval(
    df: DataFrame, by: Sequence[str], value: str, confidence: float = 0.95, draws: int = 20_000, seed: int = 0
) -> DataFrame:
    """The mean of ``value`` in each group, with the bootstrap interval of that mean.

    A bootstrap draws as many rows as the group has, with replacement, and takes
    their mean; the interval holds the middle ``confidence`` of such means. How often
    a draw takes each distinct value follows a multinomial distribution, so groups
    are first counted per value, and a group costs as much as it has distinct values,
    however many rows it has. Round a continuous measure first.

    Nulls don't count, and a group without values has no row. Returns ``by``, ``n``,
    ``mean``, ``low`` and ``high``. The same ``seed`` gives the same interval.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_value")).agg(F.count("*").alias("_n"))
    tail = 50 * (1 - confidence)

    def draw(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_value")
        values, n = group["_value"].to_numpy(), group["_n"].to_numpy()
        total, lowest = n.sum(), values[0]
        times = np.random.default_rng(seed).multinomial(total, n / total, size=draws)
        low, high = np.percentile(times @ (values - lowest) / total, [tail, 100 - tail]) + lowest
        row = group[by].head(1)
        return row.assign(n=total, mean=n @ (values - lowest) / total + lowest, low=low, high=high)

    keys = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.select(*by).schema)
    return counts.groupBy(*by).applyInPandas(draw, f"{keys}, n long, mean double, low double, high double")

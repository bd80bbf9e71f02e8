"""Every manager's chance of winning the league, from the scores so far."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from draftlens.plans.managers import manager_weeks
from draftlens.plans.squads import entries
from draftlens.sources.tables import LeagueData

SEASON_GAMEWEEKS = 38


def winning_chances(scores: list[np.ndarray], left: int) -> np.ndarray:
    """Each manager's chance of the greatest final total, where a first place shared by n counts 1/n.

    ``scores`` holds a manager's gameweek scores so far. Each of the ``left``
    gameweeks to come repeats one of them, all equally likely. The chances are
    exact: final totals are distributed as repeated convolutions of the scores.

    With b the chance that a rival ends below a total and t that of a tie, the mean
    of 1/n is the integral over u from 0 to 1 of the product of b + t u over all
    rivals: a polynomial, which Gauss-Legendre nodes integrate exactly.
    """
    lows = [int(s.sum() + left * s.min()) for s in scores]
    highs = [int(s.sum() + left * s.max()) for s in scores]
    least = min(lows)
    ties = np.zeros((len(scores), max(highs) - least + 1))
    for own, low, high, s in zip(ties, lows, highs, scores):
        once = np.bincount(s - s.min()) / len(s)
        total = np.ones(1)
        for _ in range(left):
            total = np.convolve(total, once)
        own[low - least : high - least + 1] = total
    below = np.cumsum(ties, axis=1) - ties
    chances = np.zeros(len(scores))
    for node, weight in zip(*np.polynomial.legendre.leggauss(len(scores) // 2 + 1)):
        factors = below + ties * (node + 1) / 2
        before, after = np.ones_like(factors), np.ones_like(factors)
        before[1:] = np.cumprod(factors[:-1], axis=0)
        after[:-1] = np.cumprod(factors[:0:-1], axis=0)[::-1]
        chances += weight / 2 * (ties * before * after).sum(axis=1)
    return chances


def title_odds(data: LeagueData, after: int = 28, last: int = SEASON_GAMEWEEKS) -> DataFrame:
    """Points so far, expected final points and the chance of the title for each manager after gameweek ``after``.

    Gameweeks without any match are left out, and later results aren't looked at.
    Leagues are worked out side by side, each in one task: a draft league has at
    most 16 managers.
    """
    left = last - after

    def chances(league: pd.DataFrame) -> pd.DataFrame:
        scores = league.groupby("entry")["points"]
        own = [points.to_numpy(np.int64) for _, points in scores]
        return pd.DataFrame({
            "entry": np.array(list(scores.groups), np.int64),
            "points_so_far": np.array([s.sum() for s in own], np.int64),
            "expected_total": [s.sum() + left * s.mean() for s in own],
            "title_chance": winning_chances(own, left),
        })

    played = data.player_history.select("event").distinct()
    weeks = manager_weeks(data).where(f"event <= {int(after)} and points is not null").join(played, "event", "left_semi")
    found = weeks.select("league_id", "entry", "points").groupBy("league_id").applyInPandas(
        chances, "entry long, points_so_far long, expected_total double, title_chance double"
    )
    return found.join(entries(data), "entry").select("league_id", "entry", "manager", "points_so_far", "expected_total", "title_chance")


def run_title_odds(spark: SparkSession, root: str) -> DataFrame:
    return title_odds(LeagueData.read(spark, root))

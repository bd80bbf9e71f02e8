"""Manager strength from weekly placings, one league at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from draftlens.plans.managers import manager_weeks
from draftlens.plans.squads import entries
from draftlens.sources.tables import LeagueData

_STEPS = 200
_CLOSE = 1e-12


def fit_strengths(points: np.ndarray) -> np.ndarray:
    """Strengths under which the placings of ``points`` (gameweeks by managers, NaN if absent) are most likely.

    Each gameweek is a ranking: a manager of strength s beats those with as many
    or fewer points, whose strengths add up to S, with chance s / S. One made-up win
    and one defeat against a manager of strength 1 keep every strength finite.
    Newton steps on the logarithms, halved while they don't help, end at the only
    maximum.
    """
    weeks, managers = np.nonzero(~np.isnan(points))
    beaten = points[weeks] <= points[weeks, managers][:, None]
    places = np.bincount(managers, minlength=points.shape[1])

    def likelihood(logs: np.ndarray) -> float:
        own = logs.sum() - 2 * np.logaddexp(0, logs).sum()
        return logs @ places - np.log(beaten @ np.exp(logs)).sum() + own

    logs = np.zeros(points.shape[1])
    best = likelihood(logs)
    for _ in range(_STEPS):
        strengths = np.exp(logs)
        chances = beaten * strengths
        chances /= chances.sum(axis=1, keepdims=True)
        even = strengths / (1 + strengths)
        slope = places - chances.sum(axis=0) + 1 - 2 * even
        bend = np.diag(chances.sum(axis=0) + 2 * even * (1 - even)) - chances.T @ chances
        step = np.linalg.solve(bend, slope)
        while (reached := likelihood(logs + step)) < best and np.abs(step).max(initial=0) > _CLOSE:
            step /= 2
        logs, best = logs + step, reached
        if np.abs(step).max(initial=0) <= _CLOSE:
            break
    return np.exp(logs)


def manager_strength(data: LeagueData) -> DataFrame:
    """Every manager's strength within the league, judged by all weekly placings instead of points.

    A gameweek counts if at least two of the league's managers have different
    scores. Leagues are fitted side by side, each in one task: a draft league has
    at most 16 managers and 38 gameweeks.
    """

    def fit(league: pd.DataFrame) -> pd.DataFrame:
        spread = league.groupby("event")["points"].transform("nunique")
        counted = league[spread > 1]
        table = counted.pivot(index="event", columns="entry", values="points")
        return pd.DataFrame({
            "entry": table.columns.to_numpy(np.int64),
            "gameweeks": table.notna().sum().to_numpy(np.int64),
            "strength": fit_strengths(table.to_numpy(float)),
        })

    weeks = manager_weeks(data).where("points is not null").select("league_id", "entry", "event", "points")
    fitted = weeks.groupBy("league_id").applyInPandas(fit, "entry long, gameweeks long, strength double")
    return fitted.join(entries(data), "entry").select("league_id", "entry", "manager", "gameweeks", "strength")


def run_manager_strength(spark: SparkSession, root: str) -> DataFrame:
    return manager_strength(LeagueData.read(spark, root))

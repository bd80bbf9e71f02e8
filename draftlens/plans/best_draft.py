"""The best draft each manager could have made, had the season's points been known."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.sources.tables import LeagueData

_RESULT = "id long, league long, entry long, pick int, element long, best_element long, drafted_points long, best_points long"
_NEVER = np.iinfo(np.int64).max


def best_choice(points: np.ndarray, kinds: np.ndarray, until: np.ndarray, picks: np.ndarray, quotas: np.ndarray) -> list[int] | None:
    """The players with most ``points`` that ``picks`` can take, in pick order; None if no choice is possible.

    Player i has position ``kinds[i]`` and can be taken by picks up to ``until[i]``.
    ``quotas`` says how many players of each position are needed, one for each pick.
    Players are looked at by rising ``until``. A choice is possible if, of the players
    gone by then, no more are chosen than there were picks, so only the number
    chosen of each position matters: a table with a value for each such count.
    """
    shape = tuple(quotas + 1)
    filled = np.indices(shape).sum(axis=0)
    best = np.full(shape, -np.inf)
    best.flat[0] = 0
    order = _useful(points, kinds, until, quotas)
    taken = []
    for player in order:
        kind = kinds[player]
        here = [slice(None)] * len(shape)
        before = here.copy()
        here[kind], before[kind] = slice(1, None), slice(None, -1)
        better = np.full(shape, -np.inf)
        better[tuple(here)] = best[tuple(before)] + points[player]
        better[filled > np.count_nonzero(picks <= until[player])] = -np.inf
        taken.append(better > best)
        best = np.maximum(best, better)
    if best.flat[-1] == -np.inf:
        return None
    at, chosen = quotas.copy(), []
    for player, choice in zip(reversed(order), reversed(taken)):
        if choice[tuple(at)]:
            chosen.append(player)
            at[kinds[player]] -= 1
    return chosen[::-1]


def _useful(points: np.ndarray, kinds: np.ndarray, until: np.ndarray, quotas: np.ndarray) -> list[int]:
    """Players by rising ``until``. Of those never taken, only as many as the position needs matter."""
    order = np.lexsort((-points, until))
    free = dict(enumerate(quotas.tolist()))
    kept = []
    for player in order.tolist():
        if until[player] == _NEVER:
            free[kinds[player]] -= 1
        if free[kinds[player]] >= 0 and quotas[kinds[player]]:
            kept.append(player)
    return kept


def best_draft(data: LeagueData) -> DataFrame:
    """Each draft choice with the player whom the best draft from the same seat takes instead.

    The other managers' choices stay as they were. A pick can take any player whom
    nobody else had taken before it and who was in the game at the league's first
    choice; each position is drafted as often as it really was. ``best_element`` and
    ``best_points`` are null if no draft meets these conditions. Choices of unknown
    players are left out.

    Each league is solved in one task. The players of the season, some hundreds as
    the game has it, are sent to all tasks.
    """
    fields = ["id", "element_type", "total_points", "added"]
    players = data.elements.select(*fields).toPandas().drop_duplicates("id").sort_values("id")
    numbers, kinds, points = (players[name].to_numpy() for name in fields[:3])
    points = players["total_points"].fillna(0).to_numpy(np.int64)

    def solve(league: pd.DataFrame) -> pd.DataFrame:
        late = (players["added"] > league["choice_time"].min()).to_numpy()
        rows = []
        for entry, own in league.groupby("entry", dropna=False):
            own = own.sort_values(["pick", "id"])
            others = league[league["entry"] != entry].groupby("element")["pick"].min()
            until = others.reindex(numbers).fillna(-1).to_numpy(np.int64)
            until[until < 0] = _NEVER
            places = np.searchsorted(numbers, own["element"])
            known, quotas = np.unique(kinds[places], return_counts=True)
            able = np.flatnonzero(np.isin(kinds, known) & ~late)
            chosen = best_choice(points[able], np.searchsorted(known, kinds[able]), until[able], own["pick"].to_numpy(), quotas)
            own = own.assign(drafted_points=points[places].sum(), best_element=None, best_points=None)
            if chosen is not None:
                own["best_element"], own["best_points"] = numbers[able[chosen]], points[able[chosen]].sum()
            rows.append(own)
        return pd.concat(rows)[[column.split()[0] for column in _RESULT.split(", ")]].astype({"best_element": "Int64", "best_points": "Int64"})

    choices = data.draft_choices.join(data.elements.select(F.col("id").alias("element")).distinct(), "element", "left_semi")
    return choices.select("id", "league", "entry", "pick", "element", "choice_time").groupBy("league").applyInPandas(solve, _RESULT)


def run_best_draft_in_hindsight(spark: SparkSession, root: str) -> DataFrame:
    return best_draft(LeagueData.read(spark, root))

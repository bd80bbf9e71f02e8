"""Best drafts, manager strengths and missing squads on made-up leagues."""

from __future__ import annotations

import random
from datetime import datetime
from itertools import permutations

import numpy as np
import pytest

from draftlens import LeagueData
from draftlens.operators.itemsets import frequent_sets
from draftlens.plans.best_draft import best_draft
from draftlens.plans.squads import fill_missing_squads
from draftlens.plans.strength import fit_strengths, manager_strength


@pytest.mark.parametrize("seed", range(4))
def test_best_drafts_equal_an_exhaustive_search(spark, seed):
    draw = random.Random(seed)
    start = datetime(2030, 8, 1)
    players = [
        (i, draw.randint(1, 2), draw.randint(-2, 9), draw.choice([None, start, start, datetime(2030, 9, 1)])) for i in range(9)
    ]
    choices = []
    for league in (1, 2):
        order = draw.sample(range(9), 7) + [99]
        choices += [(len(choices) + i, league, 10 * league + i % 3, i + 1, element, start) for i, element in enumerate(order)]
    data = LeagueData(spark, frames={
        "elements": spark.createDataFrame(players, "id long, element_type int, total_points int, added timestamp"),
        "draft_choices": spark.createDataFrame(choices, "id long, league long, entry long, pick int, element long, choice_time timestamp"),
    })
    found = {r.id: r for r in best_draft(data).collect()}
    known = {p[0]: p for p in players}
    choices = [c for c in choices if c[4] in known]
    assert set(found) == {c[0] for c in choices}
    for entry in {c[2] for c in choices}:
        own = sorted((c for c in choices if c[2] == entry), key=lambda c: c[3])
        others = {c[4]: c[3] for c in choices if c[1] == own[0][1] and c[2] != entry}
        kinds = sorted(known[c[4]][1] for c in own)

        def possible(taken) -> bool:
            free = all(others.get(x, 99) >= c[3] and (known[x][3] is None or known[x][3] <= start) for c, x in zip(own, taken))
            return free and sorted(known[x][1] for x in taken) == kinds

        best = max((sum(known[x][2] for x in taken) for taken in permutations(known, len(own)) if possible(taken)), default=None)
        rows = [found[c[0]] for c in own]
        assert {r.best_points for r in rows} == {best}
        assert {r.drafted_points for r in rows} == {sum(known[c[4]][2] for c in own)}
        if best is not None:
            assert possible([r.best_element for r in rows]) and sum(known[r.best_element][2] for r in rows) == best


def test_strengths_are_where_the_likelihood_has_no_slope():
    random_ = np.random.default_rng(3)
    points = random_.integers(20, 60, (38, 9)).astype(float) + np.arange(9)
    points[random_.random(points.shape) < 0.1] = np.nan
    points[:, 8] = np.where(np.isnan(points[:, 8]), np.nan, 99)
    strengths = fit_strengths(points)
    slope = 1 - 2 * strengths / (1 + strengths)
    for week in points:
        for i in np.flatnonzero(~np.isnan(week)):
            beaten = week <= week[i]
            slope[i] += 1
            slope -= np.where(beaten, strengths, 0) / strengths[beaten].sum()
    assert np.abs(slope).max() < 1e-8
    assert np.allclose(strengths, fit_strengths(points * 2)) and strengths.argmax() == 8


def test_known_strengths_are_recovered():
    # Made-up seasons: the lowest of exponential times at these rates scores most.
    rates = np.array([0.5, 1.0, 2.0, 4.0])
    times = np.random.default_rng(1).exponential(1 / rates, (20_000, 4))
    found = fit_strengths(-times)
    assert np.allclose(found / found[1], rates, rtol=0.05)


def test_only_gameweeks_with_different_scores_count(spark):
    weeks = [(1, 1, 50), (2, 1, 50), (1, 2, 60), (2, 2, 40), (2, 2, 40), (1, 3, 70), (3, 1, 9), (4, 1, 5), (4, 2, 7), (9, 1, 1)]
    data = LeagueData(spark, frames={
        "manager_history": spark.createDataFrame([(*w, 0) for w in weeks], "entry long, event int, points int, total_points int"),
        "league_entries": spark.createDataFrame([(1, 1, "AA"), (2, 1, None), (3, 2, "CC"), (4, 3, "DD")], "entry_id long, league_id long, short_name string"),
    })
    found = {r.entry: tuple(r) for r in manager_strength(data).collect()}
    assert set(found) == {1, 2} and found[1][:4] == (1, 1, "AA", 1) and found[2][:4] == (1, 2, None, 1)
    assert found[1][4] > 1 > found[2][4]


def test_frequent_sets_equal_counts_of_all_sets(spark):
    draw = random.Random(2)
    baskets = [[draw.choice([1, 1, 2, 2, 3, 4, 5, 6, 7, None]) for _ in range(draw.randint(0, 6))] for _ in range(300)] + [None]
    held = [set(b) - {None} for b in baskets if b and set(b) - {None}]
    share = lambda *items: sum(set(items) <= b for b in held) / len(held)
    expected = {}
    for a in range(1, 8):
        for b in range(a + 1, 8):
            for c in (None, *range(b + 1, 8)):
                items = [i for i in (a, b, c) if i]
                if share(*items) >= 0.04:
                    expected[a, b, c] = (round(share(*items) * len(held)), share(*items), share(*items) / np.prod([share(i) for i in items]))
    df = spark.createDataFrame([(b,) for b in baskets], "items array<long>")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in frequent_sets(df, "items", 0.04).collect()}
    assert set(found) == set(expected) and any(c for _, _, c in found)
    assert all(found[key] == pytest.approx(expected[key]) for key in found)
    assert frequent_sets(df.limit(0), "items", 0.04).count() == 0


def test_missing_squads_follow_the_moves(spark):
    moves = [(1, 11, 2, 3, 1, "a"), (1, 11, 2, 3, 1, "a"), (2, 11, 2, 4, 2, "di"), (3, 11, 3, 1, 3, "a"), (4, 11, 5, 9, 2, "a"), (5, 12, 1, 7, None, "a")]
    at = datetime(2030, 1, 1)
    data = LeagueData(spark, frames={
        "league_entries": spark.createDataFrame([(11, 1, "AA"), (12, 1, "BB")], "entry_id long, league_id long, short_name string"),
        "manager_history": spark.createDataFrame([(11, e) for e in (1, 2, 3, 4, 5)] + [(12, 1), (99, 1)], "entry long, event int"),
        "draft_choices": spark.createDataFrame([(11, 1), (11, 2), (12, 5), (12, None)], "entry long, element long"),
        "transactions": spark.createDataFrame(moves, "id long, entry long, event int, element_in long, element_out long, result string"),
        "gw_squads": spark.createDataFrame(
            [(11, 1, at, []), (11, 4, at, [(8, 1), (2, 2), (None, 3)])], "manager long, event int, fetched_at timestamp, picks array<struct<element: long, position: int>>"
        ),
    })
    found = sorted(tuple(r)[1:] for r in fill_missing_squads(data).collect())
    # Gameweek 2 swaps 1 for 3 and gameweek 3 swaps back; gameweek 5 starts from the fetched squad of 4.
    assert found == [
        (11, 1, 1, 0), (11, 1, 2, 0), (11, 2, 2, 0), (11, 2, 3, 0), (11, 3, 1, 0), (11, 3, 2, 0), (11, 5, 8, 4), (11, 5, 9, 4), (12, 1, 5, 0), (12, 1, 7, 0)
    ]

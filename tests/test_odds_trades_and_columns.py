"""Title odds, suggested trades and statistics of unnamed columns on made-up leagues, against exhaustive search."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from draftlens import LeagueData
from draftlens.operators.columns import column_statistics
from draftlens.plans import trade_ideas
from draftlens.plans.odds import title_odds, winning_chances
from draftlens.plans.trade_ideas import trade_suggestions

KINDS = ["GKP", "DEF", "MID", "FWD"]


@pytest.mark.parametrize("managers", [1, 2, 3, 4])
def test_chances_equal_every_possible_ending(managers):
    draw = random.Random(managers)
    scores = [np.array([draw.randint(-1, 3) for _ in range(3)]) for _ in range(managers)]
    won, endings = np.zeros(managers), 0
    for ending in product(*(list(product(s, repeat=2)) for s in scores)):
        totals = np.array([s.sum() + sum(e) for s, e in zip(scores, ending)])
        first = totals == totals.max()
        won, endings = won + first / first.sum(), endings + 1
    assert np.allclose(winning_chances(scores, 2), won / endings)


def test_odds_use_each_gameweek_once_and_nothing_later(spark):
    weeks = [(1, 1, 10, 10), (1, 2, 20, 30), (1, 2, 20, 30), (1, 3, 0, 30), (1, 4, 99, 129), (2, 1, 15, 15), (2, 2, 15, 30), (9, 1, 50, 50)]
    data = LeagueData(spark, frames={
        "manager_history": spark.createDataFrame(weeks, "entry long, event int, points int, total_points int"),
        "league_entries": spark.createDataFrame([(1, 7, "A"), (2, 7, "B"), (3, 7, "C")], "entry_id long, league_id long, short_name string"),
        "player_history": spark.createDataFrame([(1,), (2,), (4,)], "event int"),
    })
    found = {r.entry: r for r in title_odds(data, after=3, last=5).collect()}
    assert set(found) == {1, 2}
    assert [found[1].points_so_far, found[1].expected_total, found[2].expected_total] == [30, 60, 60]
    assert [found[1].title_chance, found[2].title_chance] == pytest.approx([0.5, 0.5])


def _value(squad, form, kind):
    """The best eleven by trying them all."""
    best = None
    for eleven in combinations(squad, 11):
        n = Counter(kind[x] for x in eleven)
        if n["GKP"] == 1 and 3 <= n["DEF"] <= 5 and 2 <= n["MID"] <= 5 and 1 <= n["FWD"] <= 3:
            best = max(sum(form[x] for x in eleven), -99 if best is None else best)
    return best


@pytest.mark.parametrize("seed", range(2))
def test_suggested_trades_equal_an_exhaustive_search(spark, seed):
    draw = random.Random(seed)
    shapes = [(1, 6, 4, 3), (2, 4, 6, 2), (1, 6, 3, 4), (2, 2, 5, 3)]
    kind, squads = {}, {}
    for entry, shape in enumerate(shapes):
        squads[entry] = []
        for name, n in zip(KINDS, shape):
            for _ in range(n):
                kind[len(kind) + 1] = name
                squads[entry].append(len(kind))
    shared = next(x for x in squads[0] if kind[x] == "MID")
    squads[1][[kind[x] for x in squads[1]].index("MID")] = shared
    matches = [(x, event, draw.randint(-1, 9)) for x in kind for event in (3, 4, 8, 8) if draw.random() < 0.8]
    form = {x: sum(p for y, event, p in matches if x == y and event > 3) for x in kind}
    late, early = datetime(2030, 9, 2), datetime(2030, 9, 1)
    pick = lambda x: {"element": x, "position": 1}
    fetched = [(entry, 8, late, [pick(x) for x in [*squad, 999]]) for entry, squad in squads.items()]
    fetched += [(0, 8, early, [pick(1)]), (1, 7, late, [pick(1)]), *fetched[:1]]
    data = LeagueData(spark, frames={
        "gw_squads": spark.createDataFrame(fetched, "manager long, event int, fetched_at timestamp, picks array<struct<element long, position int>>"),
        "league_entries": spark.createDataFrame([(e, 5, str(e)) for e in squads], "entry_id long, league_id long, short_name string"),
        "player_history": spark.createDataFrame(matches, "element long, event int, total_points int"),
        "elements": spark.createDataFrame([(x, 1, KINDS.index(k)) for x, k in kind.items()] + [(999, 1, 9)], "id long, team int, element_type int"),
        "teams": spark.createDataFrame([(1, "T", "Team")], "id int, short_name string, name string"),
        "element_types": spark.createDataFrame(list(enumerate(KINDS)), "id int, singular_name_short string"),
    })
    found = {(r.entry_a, r.entry_b): r for r in trade_suggestions(data).collect()}
    expected = {}
    for a, b in combinations(squads, 2):
        before = [_value(squads[x], form, kind) for x in (a, b)]
        if None in before:
            continue
        own, other = (sorted(set(squads[x]) - set(squads[y])) for x, y in ((a, b), (b, a)))
        known = {}

        def gain(side, squad, out, new):
            key = side, tuple(sorted((kind[x], form[x]) for x in out)), tuple(sorted((kind[x], form[x]) for x in new))
            if key not in known:
                known[key] = _value([x for x in squad if x not in out] + list(new), form, kind) - before[side]
            return known[key]

        best = max(
            (min(gains), max(gains), gains[0])
            for out in combinations(own, 2)
            for new in combinations(other, 2)
            if sorted(kind[x] for x in out) == sorted(kind[x] for x in new)
            for gains in [(gain(0, squads[a], out, new), gain(1, squads[b], new, out))]
        )
        if best[0] > 0:
            expected[a, b] = best
            row = found[a, b]
            assert gain(0, squads[a], row.gives_a, row.gives_b) == row.gain_a
            assert gain(1, squads[b], row.gives_b, row.gives_a) == row.gain_b
    assert {k: (min(r.gain_a, r.gain_b), max(r.gain_a, r.gain_b), r.gain_a) for k, r in found.items()} == expected
    assert expected


def test_statistics_of_columns_of_any_type_and_name(spark):
    rows = [
        ("a", 1, True, "1.0", "x", "", [1], datetime(2030, 1, 1)),
        ("a", 3, False, "1", "X", None, [1], datetime(2030, 1, 2)),
        ("b", None, None, "", "5", "", None, None),
        (None, 7, True, "-2", "x\n", "", [2], None),
    ]
    table = spark.createDataFrame(
        rows, "`group` string, n int, flag boolean, `text.number` string, word string, nothing string, items array<int>, time timestamp"
    )
    found = {(r.group, r.column_name): r for r in column_statistics(table, {"group": F.col("group")}).collect()}
    assert len(found) == 2 * len(table.columns)
    of = lambda group, name: [found[group, name][x] for x in ("count", "nunique", "sum", "median", "mode")]
    assert of("a", "n") == [2, 2, 4, 2, 1]
    assert of("b", "n") == [0, 0, 0, None, None]
    assert of("a", "flag") == [2, 2, 1, 0.5, 0]
    assert of("a", "text.number") == [2, 1, 2, 1, 1]
    assert of("a", "word") == [2, 2, None, None, None]
    assert of("a", "nothing") == [0, 0, None, None, None]
    assert of("a", "items") == [2, 1, None, None, None]
    assert of("a", "time") == [2, 2, None, None, None]
    assert found["a", "n"].std == pytest.approx(2**0.5) and found["b", "n"].std is None


def test_pairs_of_squads_with_equal_positions_are_worked_out_together(monkeypatch):
    draw = random.Random(5)
    kinds = [kind for kind, n in zip(KINDS, (2, 5, 5, 3)) for _ in range(n)]
    squad = lambda first: [{"position": kind, "element": first + i, "form": draw.randint(-1, 30)} for i, kind in enumerate(kinds)]
    pairs = [{"league_id": 1, "entry_a": i, "entry_b": 1000 + i, "squad_a": squad(0), "squad_b": squad(100)} for i in range(150)]
    batch = pa.RecordBatch.from_pylist(pairs)
    alone = [row for i in range(len(batch)) for found in trade_ideas._search([batch.slice(i, 1)]) for row in found.to_pylist()]
    calls, best_trades = [], trade_ideas.best_trades
    monkeypatch.setattr(trade_ideas, "best_trades", lambda *sides: calls.append(sides) or best_trades(*sides))
    together = [row for found in trade_ideas._search([batch]) for row in found.to_pylist()]
    assert together and together == alone
    assert len(calls) == 3

"""Squad totals kept current and owners at kickoff, against plain Python on made-up seasons."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from draftlens import LeagueData
from draftlens.plans.kickoff import owner_at_kickoff
from draftlens.streaming.squad_totals import current_totals, refresh_squad_totals, squad_total_changes, totals_store

_SQUADS = (
    "manager long, event int, fetched_at timestamp, picks array<struct<element: long, position: int>>, "
    "subs array<struct<element_in: long, element_out: long, event: int>>"
)
_START = datetime(2030, 1, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def season():
    """Entries 1 to 6 in leagues 1 and 65, whose slices of the store differ from that of league 2."""
    draw = random.Random(12)
    entries = [(e, {1: 1, 2: 1, 3: 1, 4: 65, 5: 65, 6: 2}[e]) for e in range(1, 7)]
    history = [
        (i, draw.randint(1, 9), event := draw.randint(1, 4), draw.randint(-3, 12), _START + timedelta(hours=24 * event + draw.choice([0, 6, 30])))
        for i in range(60)
    ]
    fetches = []
    for entry in [*range(1, 7), 99]:
        for event in range(1, 5):
            for _ in range(draw.randint(0, 3)):
                slots = draw.sample(range(1, 16), 6)
                picks = [(draw.choice([*range(1, 10), None]), draw.choice([slot, None, slot])) for slot in slots]
                subs = [(draw.randint(1, 9), draw.randint(1, 9), event) for _ in range(draw.randint(0, 2))]
                at = _START + timedelta(hours=24 * event + draw.choice([0, 0, 5, 6, 29, 30, 60]))
                fetches.append((entry, event, at, draw.choice([picks, picks, picks, [], None]), draw.choice([subs, None])))
    unique = {row[:3]: row for row in fetches}
    return entries, history, list(unique.values())


def _data(spark, season) -> LeagueData:
    entries, history, fetches = season
    return LeagueData(spark, frames={
        "league_entries": spark.createDataFrame([(*row, f"m{row[0]}") for row in entries], "entry_id long, league_id long, short_name string"),
        "player_history": spark.createDataFrame(history, "id long, element long, event int, total_points int, kickoff_time timestamp"),
        "gw_squads": spark.createDataFrame(fetches + fetches[::5], _SQUADS),
    })


def _totals(season) -> dict:
    """Scored and benched points of each squad's latest fetch."""
    entries, history, fetches = season
    points = lambda element, event: sum(h[3] for h in history if h[1] == element and h[2] == event)
    found = {}
    for entry, event, _, picks, subs in sorted(fetches, key=lambda row: row[2]):
        scored = benched = 0
        for element, position in picks or []:
            if position is not None and position <= 11:
                scored += points(element, event)
            else:
                benched += points(element, event)
        moved = sum(points(i, event) - points(o, event) for i, o, _ in subs or [])
        if entry in dict(entries):
            found[entry, event] = (scored + moved, benched - moved)
    return found


@pytest.mark.parametrize("seed", [0, 1])
def test_totals_equal_a_rebuild_after_any_order_of_fetches(spark, season, seed):
    data, store = _data(spark, season), totals_store(spark, f"{tempfile.mkdtemp(prefix='draftlens-test-')}/store")
    fetches = season[2][:]
    random.Random(seed).shuffle(fetches)
    for part in fetches[: len(fetches) // 2], fetches[len(fetches) // 3 :], fetches:
        refresh_squad_totals(store, spark.createDataFrame(part, _SQUADS), data)
    expected = _totals(season)
    assert {(r.entry, r.event): (r.scored, r.benched) for r in current_totals(store).collect()} == expected
    changes = squad_total_changes(store).groupBy("entry", "event").agg(F.sum("scored_change"), F.sum("benched_change")).collect()
    assert {row[:2]: row[2:] for row in map(tuple, changes)} == {key: total for key, total in expected.items() if total != (0, 0)} | {
        row[:2]: (0, 0) for row in map(tuple, changes) if expected[row[:2]] == (0, 0)
    }
    before = sorted(squad_total_changes(store).collect())
    refresh_squad_totals(store, spark.createDataFrame(fetches, _SQUADS), data)
    assert sorted(squad_total_changes(store).collect()) == before


def test_only_slices_with_new_fetches_are_read(spark, season, capsys):
    data, store = _data(spark, season), totals_store(spark, f"{tempfile.mkdtemp(prefix='draftlens-test-')}/store")
    refresh_squad_totals(store, data.gw_squads, data)
    part = store.read(where=F.col("league_slice").isin([2]))
    part.explain("formatted")
    assert "PartitionFilters: [isnotnull(league_slice" in capsys.readouterr().out
    assert {r.entry for r in part.collect()} == {6}


def test_owners_equal_a_search_of_all_fetches(spark, season):
    entries, history, fetches = season
    expected = {}
    for match, element, event, _, kickoff in history:
        for league in {league for _, league in entries}:
            owners = []
            for entry in (e for e, its in entries if its == league):
                known = max((f for f in fetches if f[0] == entry and f[2] < kickoff), key=lambda f: (f[1], f[2]), default=None)
                if known and element in [pick[0] for pick in known[3] or []]:
                    owners.append((known[1], known[2], -entry))
            if owners:
                squad_event, fetched_at, entry = max(owners)
                expected[match, league] = (element, event, -entry, squad_event, fetched_at)
    found = {(r.id, r.league_id): (*tuple(r)[2:6], r.fetched_at.astimezone(timezone.utc)) for r in owner_at_kickoff(_data(spark, season)).collect()}
    assert expected and found == expected

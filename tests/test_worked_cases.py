"""Reports on two made-up leagues, with every expected row worked out by hand.

League 1 has the entries 11 (AA) and 12 (BB), league 2 has 21 (CC). Player 1
plays twice in gameweek 3; players 2 and 3 have equal season points.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from draftlens import LeagueData
from draftlens.plans import draft, managers, ownership, transfers

_TABLES = {
    "league_entries": (
        "entry_id long, league_id long, short_name string, entry_name string",
        [(11, 1, "AA", "Alphas"), (12, 1, "BB", "Betas"), (21, 2, "CC", None)],
    ),
    "elements": (
        "id long, web_name string, total_points int",
        [(1, "One", 18), (2, "Two", 12), (3, "Three", 12), (4, "Four", None)],
    ),
    "player_history": (
        "id long, element long, event int, total_points int, minutes int",
        [(100, 1, 1, 5, 90), (101, 2, 1, 2, 90), (102, 3, 1, 1, 9), (103, 1, 2, 0, 0), (104, 2, 2, 7, 90),
         (105, 1, 3, 4, 90), (106, 1, 3, 9, 90), (107, 2, 3, 3, 90), (108, 3, 3, 9, 90)],
    ),
    "draft_choices": (
        "id long, league long, entry long, element long, round int, pick int, was_auto boolean, player_last_name string",
        [(1, 1, 11, 1, 1, 1, False, "A"), (2, 1, 12, 2, 1, 2, False, "B"), (3, 1, 12, 3, 2, 3, True, "B"),
         (4, 1, 11, 4, 2, 4, True, "A"), (5, 2, 21, 3, 1, 1, False, None), (6, 2, 99, 9, 1, 2, False, "Z")],
    ),
    "transactions": (
        "id long, entry long, event int, element_in long, element_out long, kind string, result string",
        [(1, 12, 2, 2, 3, "w", "a"), (1, 12, 2, 2, 3, "w", "a"), (2, 11, 2, 2, 1, "w", "di"), (3, 11, 1, 3, 2, "f", "a"),
         (4, 12, 2, 1, 3, "w", "do"), (5, 12, 2, 1, 3, "w", None), (6, 99, 3, 1, 2, "w", "a")],
    ),
    "manager_history": (
        "entry long, event int, points int, total_points int",
        [(11, 1, 50, 50), (11, 2, 40, 90), (11, 2, 40, 90), (12, 1, 50, 50), (12, 2, 40, 90), (21, 1, 60, 60), (99, 1, 99, 99)],
    ),
}
#: Entry, gameweek, day of the fetch, and (player, slot) of each pick. Slots from 12 on are the bench.
_SQUADS = [
    (11, 1, 1, [(1, 1), (2, 12)]), (12, 1, 1, [(3, 1)]), (21, 1, 1, [(1, 1)]),
    (11, 2, 2, [(1, 1)]), (12, 2, 2, [(2, 1)]),
    (11, 3, 3, [(2, 1)]), (11, 3, 4, [(1, 1)]), (12, 3, 3, [(2, 12)]), (21, 3, 3, [(3, 1)]),
]


@pytest.fixture(scope="module")
def data(spark):
    frames = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in _TABLES.items()}
    squads = [(m, e, datetime(2030, 1, day), picks) for m, e, day, picks in _SQUADS]
    frames["gw_squads"] = spark.createDataFrame(
        squads, "manager long, event int, fetched_at timestamp, picks array<struct<element: long, position: int>>"
    )
    return LeagueData(spark, frames=frames)


def _rows(df) -> set[tuple]:
    rows = [tuple(row) for row in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_waiver_summary(data):
    assert _rows(transfers.waiver_summary(data)) == {
        (1, 11, "AA", 1, 0, 0, 0, 0, 0.0, 0.0),
        (1, 11, "AA", 2, 0, 1, 0, 1, 0.0, 1.0),
        (1, 12, "BB", 1, 0, 0, 0, 0, 0.0, 0.0),
        (1, 12, "BB", 2, 1, 0, 1, 1, 0.5, 0.0),
    }


def test_current_owners_come_from_the_latest_fetch_of_the_last_gameweek(data):
    assert _rows(ownership.current_ownership(data)) == {
        (1, 1, 3, 11, "AA"), (1, 2, 3, 12, "BB"), (1, 3, 3, None, None),
        (2, 1, 3, None, None), (2, 2, 3, None, None), (2, 3, 3, 21, "CC"),
    }


def test_draft_picks_share_the_rank_of_equal_points(data):
    assert _rows(draft.draft_picks_annotated(data)) == {
        (1, 1, 11, 1, 1, 1, False, "A", "One", 18, 1.0, "AA", "AA"),
        (2, 1, 12, 2, 1, 2, False, "B", "Two", 12, 2.5, "BB", "BB"),
        (3, 1, 12, 3, 2, 3, True, "B", "Three", 12, 2.5, "BB", None),
        (4, 1, 11, 4, 2, 4, True, "A", "Four", None, None, "AA", None),
        (5, 2, 21, 3, 1, 1, False, None, "Three", 12, 1.0, "CC", "CC"),
        (6, 2, 99, 9, 1, 2, False, "Z", None, None, None, None, None),
    }


def test_ownership_share_counts_leagues_with_squads(data):
    assert _rows(ownership.ownership_share(data)) == {
        (1, 1, 2, 2, 2, 1.0, 1.0), (1, 2, 1, 0, 2, 0.5, 0.0), (1, 3, 1, 1, 2, 0.5, 0.5),
        (2, 1, 1, 1, 1, 1.0, 1.0), (2, 2, 1, 1, 1, 1.0, 1.0),
        (3, 1, 1, 1, 2, 0.5, 0.5), (3, 2, 1, 0, 2, 0.5, 0.0), (3, 3, 1, 1, 2, 0.5, 0.5),
    }


def test_hindsight_compares_points_while_the_player_was_kept(data):
    assert _rows(ownership.transfer_hindsight(data)) == {
        (1, 1, 12, 2, 2, 3, 3, 2, 10, 9, 1),
        (3, 1, 11, 1, 3, 2, None, 0, 0, 0, 0),
    }


def test_season_standings_share_places(data):
    assert _rows(managers.season_standings(data)) == {
        (1, 11, "AA", "Alphas", 90, 2, 2, 1.5), (1, 12, "BB", "Betas", 90, 2, 2, 1.5), (2, 21, "CC", None, 60, 1, 1, 1.0),
    }


def test_global_gameweek_rank(data):
    assert _rows(managers.global_gameweek_rank(data)) == {
        (21, 1, 2, 60, 1.0, 1.0, 1.0), (11, 1, 1, 50, 2.5, 2.5, 0.0), (12, 1, 1, 50, 2.5, 2.5, 0.0),
        (11, 2, 1, 40, 1.5, 4.5, 0.0), (12, 2, 1, 40, 1.5, 4.5, 0.0),
    }

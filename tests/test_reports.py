"""Reports on tiny leagues built here: ranking rules, nulls and league isolation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from draftlens import LeagueData
from draftlens.plans import charts, managers, ownership
from draftlens.plans.players import reconcile_points

T0 = dt.datetime(2026, 8, 1)
PICK = "struct<element bigint, position int, multiplier int, is_captain boolean, is_vice_captain boolean>"
SUB = "struct<element_in bigint, element_out bigint, event int>"


def _league(spark, entries, history, squads, transactions, matches, extra=None):
    """A made-up league: entries (entry, league, short name), weekly history
    (entry, event, points, total), squads (entry, event, [(element, slot)]),
    transactions (id, entry, event, kind, result) and matches
    (id, element, event, points)."""
    frames = {
        "league_entries": spark.createDataFrame(
            [(e, e, l, f"Team {e}", s, None, None, T0, 1) for e, l, s in entries],
            "entry_id bigint, id bigint, league_id bigint, entry_name string, short_name string, "
            "player_first_name string, player_last_name string, joined_time timestamp, waiver_pick int",
        ),
        "manager_history": spark.createDataFrame(
            [(e, ev, p, t, None, None, None, None) for e, ev, p, t in history],
            "entry bigint, event int, points int, total_points int, rank int, rank_sort int, "
            "event_transfers int, points_on_bench int",
        ),
        "gw_squads": spark.createDataFrame(
            [(e, ev, T0, [(el, slot, 1, False, False) for el, slot in picks], [])
             for e, ev, picks in squads],
            f"manager bigint, event int, fetched_at timestamp, picks array<{PICK}>, subs array<{SUB}>",
        ),
        "transactions": spark.createDataFrame(
            [(i, e, ev, 1, 2, k, r, "2026-08-01T00:00:00.000000Z") for i, e, ev, k, r in transactions],
            "id bigint, entry bigint, event int, element_in bigint, element_out bigint, kind string, "
            "result string, added string",
        ),
        "player_history": spark.createDataFrame(
            [(i, el, 1, 1, True, T0, ev, 90, 0, 0, 0, 0, None, 0, p) for i, el, ev, p in matches],
            "id bigint, element bigint, fixture bigint, opponent_team int, was_home boolean, "
            "kickoff_time timestamp, event int, minutes int, goals_scored int, assists int, "
            "clean_sheets int, goals_conceded int, bonus int, yellow_cards int, total_points int",
        ),
        "elements": spark.createDataFrame(
            [(el, f"P{el}", 1 + el % 2, 1 + el % 4, 0, 0, 0) for el in range(1, 20)],
            "id bigint, web_name string, team int, element_type int, total_points int, "
            "goals_scored int, assists int",
        ),
        "teams": spark.createDataFrame([(1, "One", "ONE"), (2, "Two", "TWO")], "id int, name string, short_name string"),
        "element_types": spark.createDataFrame(
            [(1, "GKP"), (2, "DEF"), (3, "MID"), (4, "FWD")], "id int, singular_name_short string"
        ),
    }
    frames.update(extra or {})
    return LeagueData(spark, frames=frames)


def test_summary_ranks_and_nulls(spark):
    data = _league(
        spark,
        entries=[(1, 7, "A"), (2, 7, "B"), (3, 7, "C")],
        history=[(1, 1, 40, 40), (2, 1, 0, 0), (3, 1, 30, 30)],
        # entry 1 benches element 10 (slot 12); entry 2 benches element 11; entry 3 has no bench
        squads=[(1, 1, [(10, 12), (12, 1)]), (2, 1, [(11, 13)]), (3, 1, [(13, 1)])],
        transactions=[(1, 1, 1, "w", "a"), (2, 1, 1, "w", "a"), (3, 2, 1, "w", "a"), (4, 3, 1, "w", "di")],
        matches=[(100, 10, 1, 4), (101, 11, 1, 6), (102, 12, 1, 40), (103, 13, 1, 30)],
    )
    rows = {r["entry"]: r for r in managers.manager_summary(data).collect()}
    assert [rows[e]["successful_transfers"] for e in (1, 2, 3)] == [2, 1, 0]
    assert [rows[e]["successful_transfers_rank_by_gw"] for e in (1, 2, 3)] == [1.0, 2.0, 0.0]
    assert [rows[e]["successful_transfers_rank"] for e in (1, 2, 3)] == [1, 2, 3]
    # bench points over zero weekly points: no ratio, gameweek rank 0, no error
    assert rows[2]["bench_points_div_total_points"] == 0.0
    assert rows[2]["bench_points_div_total_points_rank_by_gw"] == 0.0
    # no bench rows: points including bench is null, then 0, even with 30 points
    assert rows[3]["points_on_bench"] == 0 and rows[3]["points_inc_bench"] == 0
    assert rows[3]["points_inc_bench_rank_by_gw"] == 0.0
    assert rows[1]["points_inc_bench"] == 44


def test_compat_bench_ratio_truncates_before_season_rank(spark):
    data = _league(
        spark,
        entries=[(1, 7, "A"), (2, 7, "B"), (3, 7, "C")],
        history=[(1, 1, 10, 10), (2, 1, 10, 10), (3, 1, 10, 10)],
        squads=[(e, 1, [(10 + e, 12)]) for e in (1, 2, 3)],
        transactions=[],
        matches=[(100, 11, 1, 9), (101, 12, 1, 5), (102, 13, 1, 1)],
    )
    fixed = {r["entry"]: r["bench_points_div_total_points_rank"] for r in managers.manager_summary(data).collect()}
    old = {r["entry"]: r["bench_points_div_total_points_rank"] for r in managers.manager_summary(data, compat=True).collect()}
    assert fixed == {1: 1, 2: 2, 3: 3}
    assert old == {1: 2, 2: 2, 3: 2}


def _two_leagues(spark):
    entries = [(1, 7, "A"), (2, 7, "A"), (3, 8, "C"), (4, 8, "D")]
    history = [(e, ev, 10 * e + ev, 10 * e * ev) for e in (1, 2, 3, 4) for ev in (1, 2)]
    squads = [(e, ev, [(e, 1), (10 + e, 12)]) for e in (1, 2, 3, 4) for ev in (1, 2)]
    transactions = [(e * 10 + ev, e, ev, "w", "a" if e % 2 else "do") for e in (1, 2, 3, 4) for ev in (1, 2)]
    matches = [(i, el, ev, el % 7) for i, (el, ev) in enumerate((el, ev) for el in range(1, 15) for ev in (1, 2))]
    return entries, history, squads, transactions, matches


def test_two_leagues_together_equal_each_alone(spark):
    entries, history, squads, transactions, matches = _two_leagues(spark)
    both = _league(spark, entries, history, squads, transactions, matches)
    for league in (7, 8):
        mine = [e for e in entries if e[1] == league]
        ids = {e[0] for e in mine}
        alone = _league(
            spark, mine, [h for h in history if h[0] in ids], [s for s in squads if s[0] in ids],
            [t for t in transactions if t[1] in ids], matches,
        )
        for report in (managers.manager_summary, ownership.squad_totals, charts.player_timeline):
            a = sorted(tuple(r) for r in report(both).where(F.col("league_id") == league).collect())
            b = sorted(tuple(r) for r in report(alone).collect())
            assert a == b, report.__name__


def test_entries_sharing_a_short_name_stay_apart(spark):
    entries, history, squads, transactions, matches = _two_leagues(spark)
    data = _league(spark, entries, history, squads, transactions, matches)
    heat = charts.manager_heatmap(data).where((F.col("league_id") == 7) & (F.col("measure") == "gw_points"))
    assert sorted(r["entry"] for r in heat.collect()) == [1, 2]


def test_weekly_points_reconcile_with_running_totals(spark):
    data = _league(
        spark,
        entries=[(1, 7, "A")],
        history=[(1, 1, 10, 10), (1, 2, 5, 15), (1, 3, 7, 21)],
        squads=[], transactions=[], matches=[],
        extra={"elements": spark.createDataFrame([], "id bigint, total_points int")},
    )
    rows = [tuple(r) for r in reconcile_points(data).collect()]
    assert rows == [("manager", 1, 3, 21, 22)]


def test_histogram_leaves_out_listed_gameweeks(spark):
    entries, history, squads, transactions, matches = _two_leagues(spark)
    data = _league(spark, entries, history, squads, transactions, matches)
    every = charts.score_histogram(data, exclude_events=[])
    without_two = charts.score_histogram(data, exclude_events=[2])
    counts = {r["league_id"]: 0 for r in every.collect()}
    for r in without_two.collect():
        counts[r["league_id"]] += r["count"]
    assert counts == {7: 2, 8: 2}
    assert sum(r["count"] for r in every.collect()) == 8

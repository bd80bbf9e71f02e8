"""Queries without an exact SQL statement: approximate ones against exact
counts within their error bound, and stage jobs against the reports they write."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from draftlens import LeagueData
from draftlens.plans import managers, stages, transfers
from draftlens.sources.sinks import read_table


def test_point_quantiles_are_within_one_percent_in_rank(spark, sf001):
    data = LeagueData.read(spark, sf001)
    weeks = managers.manager_weeks(data).select("event", "points").collect()
    by_event = defaultdict(list)
    for r in weeks:
        by_event[r["event"]].append(r["points"])
    rows = managers.approx_points_quantiles(data).collect()
    assert len(rows) == 5 * len(by_event)
    for r in rows:
        points = by_event[r["event"]]
        n = len(points)
        assert r["n"] == n and r["value"] in points
        below = sum(p < r["value"] for p in points)
        at_or_below = sum(p <= r["value"] for p in points)
        assert below <= (r["q"] + 0.01) * n
        assert at_or_below >= (r["q"] - 0.01) * n


def test_requesters_are_within_five_percent(spark, sf001):
    data = LeagueData.read(spark, sf001)
    exact = {
        r["element_in"]: (r["e"], r["i"])
        for r in data.transactions.groupBy("element_in")
        .agg(F.count_distinct("entry").alias("e"), F.count_distinct("id").alias("i"))
        .collect()
    }
    rows = transfers.approx_requesters(data).collect()
    assert {r["element_in"] for r in rows} == set(exact)
    for r in rows:
        entries, ids = exact[r["element_in"]]
        assert abs(r["requesters"] - entries) <= 0.05 * entries
        assert r["requests"] == ids


def _multiset(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_chart_stage_writes_what_the_reports_return(spark, sf0001, tmp_path):
    written = stages.build_chart_tables(LeagueData.read(spark, sf0001), str(tmp_path / "charts"))
    fresh = LeagueData.read(spark, sf0001)
    for name, report in stages.CHART_TABLES.items():
        assert _multiset(read_table(spark, written[name])) == _multiset(report(fresh)), name
    assert set(written) == {"manager_heatmap", "points_series", "rank_series", "score_histogram"}


def test_report_stage_writes_every_report(spark, sf0001, tmp_path):
    written = stages.build_league_reports(LeagueData.read(spark, sf0001), str(tmp_path / "reports"))
    assert set(written) == set(stages.LEAGUE_REPORTS)
    fresh = LeagueData.read(spark, sf0001)
    for name in ("manager_summary", "waiver_summary", "draft_by_round", "current_ownership"):
        assert _multiset(read_table(spark, written[name])) == _multiset(stages.LEAGUE_REPORTS[name](fresh)), name

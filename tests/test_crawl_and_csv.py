"""Crawled documents and CSV text. All documents and files here are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json

from draftlens.plans.season import unpack_season, weekly_report
from draftlens.session import run_dir
from draftlens.sources.crawl import league_payload_items, missing_payloads
from draftlens.sources.csv_text import parse_csv_text

_T0 = dt.datetime(2026, 8, 1)


def _landed(spark, documents):
    """Documents as (file name, endpoint, body), each fetched a day after the one before."""
    rows = [
        (name, endpoint, 7, _T0 + dt.timedelta(days=i), body if isinstance(body, str) else json.dumps(body))
        for i, (name, endpoint, body) in enumerate(documents)
    ]
    return spark.createDataFrame(rows, "file_name string, endpoint string, league_id bigint, fetched_at timestamp, body string")


_CRAWL = [
    ("game/1.json", "game", {"current_event": 2}),
    ("game/2.json", "game", "<html>"),
    ("bootstrap-static/1.json", "bootstrap-static", {"elements": [{"id": 2, "web_name": "B"}, {"id": 1}], "teams": []}),
    ("league/7/details/1.json", "league/details", {"league": {"id": 7}, "league_entries": [{"entry_id": 70, "short_name": "AB"}]}),
    ("element-summary/1/1.json", "element-summary", {"fixtures": [], "history": [{"id": 5, "event": 1, "total_points": 6}] * 2}),
    ("element-summary/2/1.json", "element-summary", '{"fixtures": []} {}'),
    ("entry/70/event/1/1.json", "entry/event", {"picks": [{"element": 1, "position": 12}], "subs": [], "other": [1]}),
    ("entry/70/event/1/2.json", "entry/event", "cut sh"),
    ("entry/70/history/1.json", "entry/history", {"history": [{"event": 1, "points": 30}, {"event": 1, "points": 30}, {"event": 2, "points": 9}]}),
    ("draft/league/7/transactions/1.json", "draft/league/transactions", {"transactions": [
        {"id": 1, "entry": 70, "event": 1, "result": "a"}, {"id": 1, "entry": 70, "event": 1, "result": "a"},
        {"id": "2", "entry": 70, "event": 1, "result": "di"}, {"id": 3, "entry": 70, "event": 2, "result": None},
    ]}),
]


def test_missing_requests_count_their_unusable_documents(spark):
    rows = {(r.endpoint, r.id, r.event): r.rejected for r in missing_payloads(_landed(spark, _CRAWL), gameweeks=1).collect()}
    assert rows == {
        ("element-summary", 2, None): 1, ("event/live", None, 1): 0, ("draft/choices", 7, None): 0, ("entry/event", 70, 2): 0,
    }
    assert missing_payloads(_landed(spark, _CRAWL).limit(0), gameweeks=0).count() == 0


def test_league_documents_unpack_by_section(spark):
    rows = league_payload_items(_landed(spark, _CRAWL)).collect()
    found = {(r.section, r.seq): (r.manager, r.event, r.id, json.loads(r.item)) for r in rows}
    assert len(rows) == len(found) == 7
    assert found["picks", 1] == (70, 1, None, {"element": 1, "position": 12})
    assert found["league", 1] == (None, None, 7, {"id": 7})
    assert [found["transactions", i][2] for i in (1, 2, 3, 4)] == [1, 1, None, 3]


def test_weekly_report_from_documents(spark):
    tables = unpack_season(_landed(spark, _CRAWL), run_dir(spark, "season-test"))
    rows = sorted(tuple(r) for r in weekly_report(tables).collect())
    assert rows == [(7, 70, 1, "AB", 30, 6, 2, 1), (7, 70, 2, "AB", 9, 0, 0, 0)]


def test_csv_text_is_read_exactly(spark):
    names = ["  Blank , XI ", 'The "Best"', "two\r\nlines", "NA", "", "007", "Łódź ⚽", '"', ",", "null"]
    out = io.StringIO(newline="")
    writer = csv.writer(out)
    writer.writerow(["", "entry_name", "id", "unknown", "was_auto"])
    writer.writerows([i, name, i if i % 2 else "x1", "?", "TRUE" if i % 3 else "False"] for i, name in enumerate(names))
    files = [("a", "\ufeff" + out.getvalue()), ("b", "id,pick\n5,\n5,\"2\""), ("c", None), ("d", ""), ("e", "id\n")]
    rows = parse_csv_text(spark.createDataFrame(files, "file_name string, content string")).collect()
    first = [r for r in rows if r.file_name == "a"]
    assert [r.entry_name for r in first] == [name or None for name in names]
    assert [r.id for r in first] == [i if i % 2 else None for i in range(len(names))]
    assert [r.was_auto for r in first] == [i % 3 != 0 for i in range(len(names))]
    assert [(r.id, r.pick, r.entry_name) for r in rows if r.file_name != "a"] == [(5, None, None), (5, 2, None)]

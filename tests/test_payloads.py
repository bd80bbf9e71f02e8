"""Payload validation and unpacking on small payloads made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from draftlens.sources import payloads as P
from draftlens.sources.ingest import payload_keys

SCHEMA = "file_name string, endpoint string, league_id bigint, fetched_at timestamp, body string"
T0 = dt.datetime(2027, 1, 1, 12, 0, 0)


def _payloads(spark, rows):
    return spark.createDataFrame(
        [(f, e, l, T0 + dt.timedelta(hours=i), b) for i, (f, e, l, b) in enumerate(rows)], SCHEMA
    )


def test_rejects_go_to_quarantine_with_reason(spark):
    df = _payloads(spark, [
        ("entry/1/history/1.json", "entry/history", None, '"error"'),
        ("league/1/element-status/1.json", "league/element-status", 1, "<html>502</html>"),
        ("league/1/element-status/2.json", "league/element-status", 1, '{"element_status": [{"ele'),
        ("league/1/element-status/3.json", "league/element-status", 1, '{"detail": "Not found."}'),
        ("league/1/element-status/4.json", "league/element-status", 1, '{"Element_Status": []}'),
        ("league/1/element-status/5.json", "league/element-status", 1, '{"element_status": []}'),
        ("x/1.json", "some/other", None, '{"element_status": []}'),
    ])
    accepted, rejected = P.split_payloads(df)
    reasons = {r["file_name"]: r["reason"] for r in rejected.collect()}
    assert reasons == {
        "entry/1/history/1.json": "not_object",
        "league/1/element-status/1.json": "not_object",
        "league/1/element-status/2.json": "not_object",
        "league/1/element-status/3.json": "missing_key",
        "league/1/element-status/4.json": "missing_key",
        "x/1.json": "missing_key",
    }
    assert [r["file_name"] for r in accepted.collect()] == ["league/1/element-status/5.json"]


def test_a_rejected_payload_adds_no_rows(spark):
    good = json.dumps({"element_status": [{"element": 1, "owner": 7, "status": "o"}]})
    df = _payloads(spark, [
        ("league/1/element-status/1.json", "league/element-status", 1, good),
        ("league/1/element-status/2.json", "league/element-status", 1, '"error"'),
    ])
    rows = P.element_status_rows(df).collect()
    assert [(r["league_id"], r["element"], r["owner"], r["in_accepted_trade"]) for r in rows] == [(1, 1, 7, None)]


def test_scan_keys_are_sorted_by_code_point(spark):
    df = _payloads(spark, [("g/1.json", "game", None, '{"b": 1, "B": 2, "a": {"z": []}, "é": 0}')])
    row = P.scan_payloads(df).first()
    assert row["is_object"] and row["top_keys"] == ["B", "a", "b", "é"]


def test_sections_by_shape(spark):
    body = json.dumps({"elements": [{"id": 1}, {"id": 2}], "settings": {"a": 1}, "n": 3, "empty": [], "s": "[x"})
    df = _payloads(spark, [("bootstrap-static/1.json", "bootstrap-static", None, body)])
    got = {(r["section"], r["shape"], r["rows"], r["table_name"]) for r in P.unpack_sections(df).collect()}
    assert got == {
        ("elements", "list", 2, "bootstrap-static_elements"),
        ("settings", "object", 1, "bootstrap-static_settings"),
        ("empty", "list", 0, "bootstrap-static_empty"),
    }


def test_bootstrap_items_keep_their_values(spark):
    body = json.dumps({
        "elements": [{"id": 3, "web_name": "Ødegaard ⚽"}, {"web_name": "no id"}],
        "teams": [{"id": 1, "name": "A"}],
        "element_types": {"id": 4, "singular_name_short": "FWD"},
        "events": [{"id": 1}],
    }, ensure_ascii=False)
    df = _payloads(spark, [("bootstrap-static/1.json", "bootstrap-static", None, body)])
    items = P.bootstrap_items(df).collect()
    got = sorted((r["section"], r["id"] or -1, json.dumps(json.loads(r["item"]), sort_keys=True)) for r in items)
    want = sorted([
        ("elements", 3, json.dumps({"id": 3, "web_name": "Ødegaard ⚽"}, sort_keys=True)),
        ("elements", -1, json.dumps({"web_name": "no id"}, sort_keys=True)),
        ("teams", 1, json.dumps({"id": 1, "name": "A"}, sort_keys=True)),
        ("element_types", 4, json.dumps({"id": 4, "singular_name_short": "FWD"}, sort_keys=True)),
    ])
    assert got == want


def test_player_items_are_tagged_from_the_request(spark):
    body = json.dumps({"history": [{"element": 99, "total_points": 3}], "fixtures": [{"event": 5}]})
    df = _payloads(spark, [
        ("element-summary/7/1.json", "element-summary", None, body),
        ("element-summary/7/2.json", "element-summary", None, body),
        ("element-summary/8/1.json", "element-summary", None, '{"history": []}'),
    ])
    rows = P.player_summary_items(df).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["element"] == 7 and json.loads(r["item"])["element"] == 7


def test_manager_profile_loses_its_league_list(spark):
    body = json.dumps({"history": [{"event": 1, "points": 50}], "entry": {"name": "X", "league_set": [1, 2]}})
    df = _payloads(spark, [("entry/42/history/1.json", "entry/history", None, body)])
    got = {r["section"]: json.loads(r["item"]) for r in P.manager_history_items(df).collect()}
    assert got == {"history": {"event": 1, "points": 50, "entry": 42}, "entry": {"name": "X", "entry": 42}}


def test_gameweek_fixtures_take_the_event_from_the_file(spark):
    body = json.dumps({"elements": {}, "fixtures": [{"id": 1, "event": 2}, {"id": 2}]})
    df = _payloads(spark, [("event/3/live/1.json", "event/live", None, body)])
    rows = P.gameweek_fixture_items(df).collect()
    assert sorted(json.loads(r["item"])["id"] for r in rows) == [1, 2]
    assert all(r["event"] == 3 and json.loads(r["item"])["event"] == 3 for r in rows)


def test_trade_items_keep_times_as_text(spark):
    body = json.dumps({"trades": [
        {"id": 1, "offered_entry": 10, "received_entry": 11, "offer_time": "2026-08-29T16:22:58.000000Z",
         "response_time": None, "state": "p", "tradeitems": [{"element_in": 1, "element_out": 2}, {"element_in": 3, "element_out": 4}]},
        {"id": 2, "tradeitems": []},
    ]})
    df = _payloads(spark, [("draft/league/5/trades/1.json", "draft/league/trades", 5, body)])
    rows = P.trade_item_rows(df).collect()
    assert [(r["trade_id"], r["offer_time"], r["response_time"], r["element_in"]) for r in rows] == [
        (1, "2026-08-29T16:22:58.000000Z", None, 1), (1, "2026-08-29T16:22:58.000000Z", None, 3)
    ]


def test_crawl_keys_follow_the_newest_game_payload(spark):
    df = _payloads(spark, [
        ("game/1.json", "game", None, '{"current_event": 2}'),
        ("game/2.json", "game", None, '["maintenance"]'),
    ])
    elements = spark.createDataFrame([(1,), (3,)], "id bigint")
    entries = spark.createDataFrame([(100,), (200,)], "entry_id bigint")
    keys = payload_keys(df, elements, entries, gameweeks=3)
    got = sorted((r["request"], r["id"] or 0, r["event"] or 0) for r in keys.collect())
    assert got == sorted(
        [("element-summary", i, 0) for i in (1, 2, 3)]
        + [("entry-history", e, 0) for e in (100, 200)]
        + [("entry-event", e, g) for e in (100, 200) for g in (1, 2)]
        + [("event-live", 0, g) for g in (1, 2, 3)]
    )
    zero = _payloads(spark, [("game/1.json", "game", None, '{"current_event": 0}')])
    assert payload_keys(zero, elements, entries).where(F.col("request") == "entry-event").count() == 0

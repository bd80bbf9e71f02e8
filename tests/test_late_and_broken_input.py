"""Fetches that land late, payloads with text after the object, and groups without values."""

from __future__ import annotations

import datetime as dt
import tempfile

from draftlens.operators.grouping import grouped_statistics
from draftlens.sources.payloads import scan_payloads, split_payloads
from draftlens.streaming.squads import GW_SQUADS_SCHEMA, refresh_squads_merge

_PAYLOADS = "file_name string, endpoint string, league_id long, fetched_at timestamp, body string"


def test_fetches_landing_late_for_an_applied_day_are_stored(spark):
    # made-up squads of one player each
    def fetch(manager, hour, element):
        return (manager, 1, dt.datetime(2026, 8, 1, hour), [(element, 1, 1, False, False)], None)

    store = tempfile.mkdtemp(prefix="draftlens-test-")
    landed = [fetch(1, 9, 10)]
    for late in ([], [fetch(1, 12, 11), fetch(2, 8, 20)], [fetch(1, 7, 12)]):
        landed += late
        rows = refresh_squads_merge(spark, spark.createDataFrame(landed, GW_SQUADS_SCHEMA), store)
    assert sorted((r.manager, r.element) for r in rows.collect()) == [(1, 11), (2, 20)]


def test_only_a_single_whole_object_counts(spark):
    # made-up bodies, most of them damaged on purpose
    bodies = {
        '{"current_event": 3}': True, ' {"current_event": {"a": [1]}} \n': True, '{"current_event": 3} <html>': False,
        '{"current_event": 3}{"a": 1}': False, '{"current_event": 3}}': False, '{"current_event": 3}, "x": {}': False,
        '{"current_event": ': False, '[1]': False, '"text"': False, "": False,
    }
    rows = [(body, "game", None, dt.datetime(2026, 8, 1), body) for body in bodies]
    found = scan_payloads(spark.createDataFrame(rows, _PAYLOADS)).collect()
    assert {r.file_name: r.is_object for r in found} == bodies


def test_payloads_of_unlisted_endpoints_miss_their_key(spark):
    rows = [(body, "other", None, dt.datetime(2026, 8, 1), body) for body in ("<html>", '{"a": 1}')]
    accepted, rejected = split_payloads(spark.createDataFrame(rows, _PAYLOADS))
    assert accepted.count() == 0 and {r.reason for r in rejected.collect()} == {"missing_key"}


def test_a_group_without_values_has_statistics(spark):
    long = spark.createDataFrame([(1, None), (1, None), (2, 4.0)], "k int, value double")
    found = {r.k: r for r in grouped_statistics(long, ["k"], subsets=[["k"]]).collect()}
    assert (found[1]["sum"], found[1]["count"], found[1]["mean"]) == (0.0, 0, None)
    assert (found[2]["sum"], found[2]["mean"]) == (4.0, 4.0)

"""Work that must not grow faster than the tables: batches of a stream, rows of a task."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from draftlens.operators.itemsets import frequent_sets
from draftlens.plans import squads, stages
from draftlens.plans.ownership import ownership_share, squad_totals
from draftlens.plans.transfers import league_transactions, waiver_demand
from draftlens.sources.sinks import write_table
from draftlens.sources.tables import LeagueData, stream_table
from draftlens.streaming.squads import GW_SQUADS_SCHEMA, squad_store, stream_squad_upsert
from draftlens.streaming.transfers import TRANSACTIONS_SCHEMA, counts_store, stream_transfer_counts


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="draftlens-test-")


def _state_class(spark, checkpoint: str) -> str:
    first = spark.read.text(f"{checkpoint}/offsets/0").where("value like '%providerClass%'").first()[0]
    return first.split('providerClass":"')[1].split('"')[0].rsplit(".", 1)[-1]


def test_small_files_of_transactions_stream_in_one_batch(spark):
    base = _scratch()
    rows = [(i % 20, 1 + i % 2, 1, 5, 6, "w", "a", None) for i in range(40)]
    spark.createDataFrame(rows, TRANSACTIONS_SCHEMA).repartition(6).write.parquet(f"{base}/t.parquet")
    entries = spark.createDataFrame([(1, 7), (2, 7)], "entry_id bigint, league_id bigint")
    source = stream_table(spark, f"{base}/t.parquet", TRANSACTIONS_SCHEMA)
    stream_transfer_counts(spark, source, entries, f"{base}/store", f"{base}/checkpoint").awaitTermination()
    store = counts_store(spark, f"{base}/store")
    assert sorted(tuple(r) for r in store.read().collect()) == [(7, 1, 1, 10, 10, 10), (7, 2, 1, 10, 10, 10)]
    assert store.latest_version() == 0
    assert _state_class(spark, f"{base}/checkpoint") == "RocksDBStateStoreProvider"


def test_small_files_of_squads_stream_in_one_batch(spark):
    base = _scratch()
    fetches = spark.range(12).selectExpr(
        "id % 3 as manager", "1 as event", "timestamp_seconds(id) as fetched_at",
        "array(named_struct('element', id, 'position', 1, 'multiplier', 1, 'is_captain', false, 'is_vice_captain', false)) as picks",
        "cast(null as array<struct<element_in bigint, element_out bigint, event int>>) as subs",
    )
    fetches.repartition(5).write.parquet(f"{base}/s.parquet")
    source = stream_table(spark, f"{base}/s.parquet", GW_SQUADS_SCHEMA)
    stream_squad_upsert(spark, source, f"{base}/store", f"{base}/checkpoint").awaitTermination()
    store = squad_store(spark, f"{base}/store")
    assert sorted((r.manager, r.picks[0].element) for r in store.read().collect()) == [(0, 9), (1, 10), (2, 11)]
    assert store.latest_version() == 0


def _tasks(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_requests_are_dealt_to_tasks_by_their_number(spark):
    requests = spark.range(2_000_000).selectExpr(
        "id", "id % 1000 as entry", "1 as event", "5L as element_in", "6L as element_out", "'w' as kind", "'a' as result",
        "'' as added",
    )
    entries = spark.range(1000).selectExpr("id as entry_id", "id div 10 as league_id", "'AB' as short_name")
    data = LeagueData(spark, frames={"transactions": requests, "league_entries": entries})
    assert _tasks(league_transactions(data)) == 4 + spark.sparkContext.defaultParallelism


def test_squads_are_dealt_to_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(squads, "SQUADS_PER_TASK", 100, raising=False)
    fetches = spark.range(1000).selectExpr("id as manager", "1 as event", "timestamp_seconds(id) as fetched_at", "array(id) as picks")
    data = LeagueData(spark, frames={"gw_squads": fetches})
    assert _tasks(squads.latest_squads(data)) == 10 + spark.sparkContext.defaultParallelism


def test_match_rows_of_all_leagues_are_not_shuffled(spark, capsys):
    slot = "element bigint, position int"
    fetches = [(1, 1, 0, [(5, 1), (6, 12)]), (2, 1, 0, [(6, 1)]), (3, 1, 0, None)]
    data = LeagueData(spark, frames={
        "gw_squads": spark.createDataFrame(fetches, f"manager bigint, event int, fetched_at int, picks array<struct<{slot}>>"),
        "league_entries": spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "entry_id bigint, league_id bigint"),
        "player_history": spark.createDataFrame(
            [(10, 5, 1, 2, 90), (11, 6, 1, 3, 90), (12, 9, 1, 4, 90), (13, 9, 1, 1, 9), (14, 5, 2, 0, 0)],
            "id bigint, element bigint, event int, total_points int, minutes int",
        ),
    })
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = squads.ownership_rows(data)
        found = {(r.league_id, r.id, r.manager, r.started) for r in rows.collect()}
        rows.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    owned = {(7, 10, 1, True), (7, 11, 1, False), (7, 11, 2, True)}
    free = {(7, 12), (7, 13), (7, 14), (8, 10), (8, 11), (8, 12), (8, 13), (8, 14)}
    assert found == owned | {(*row, None, None) for row in free}
    assert not [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line and "element" in line]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def _requests(spark) -> LeagueData:
    rows = [(1, 1, 1, 5, 6, "w", "a", ""), (2, 1, 1, 5, 7, "w", None, ""), (3, 2, 1, 5, 7, "w", "di", ""), (4, 3, 1, 5, 6, "f", "a", "")]
    return LeagueData(spark, frames={
        "transactions": spark.createDataFrame(rows, TRANSACTIONS_SCHEMA),
        # Entry 3 plays in two leagues.
        "league_entries": spark.createDataFrame([(1, 7, "A"), (2, 7, "B"), (3, 7, "C"), (3, 8, "C")], "entry_id bigint, league_id bigint, short_name string"),
        "waiver_orders": spark.createDataFrame([(1, 1, 2), (2, 1, 1)], "entry bigint, event int, waiver_pick int"),
    })


def test_demand_meets_league_by_league_in_tasks_that_grow_in_number(spark, capsys):
    found = waiver_demand(_requests(spark))
    counts = ["requests", "entries", "leagues", "accepted", "failed", "pending"]
    assert [tuple(r) for r in found.select(*counts).collect()] == [(5, 3, 2, 3, 1, 1)]
    plan = _plan(found, capsys)
    assert "Expand" not in plan and plan.count("REPARTITION_BY_NUM") == 2


def _squads(spark) -> LeagueData:
    picks = "array<struct<element bigint, position int>>"
    fetches = [(1, 1, 0, [(5, 1), (6, 12)]), (2, 1, 0, [(6, 1)]), (3, 1, 0, [(6, 13)])]
    return LeagueData(spark, frames={
        "gw_squads": spark.createDataFrame(fetches, f"manager bigint, event int, fetched_at int, picks {picks}"),
        "league_entries": spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "entry_id bigint, league_id bigint"),
        "player_history": spark.createDataFrame(
            [(10, 5, 1, 2, 90), (11, 6, 1, 3, 80), (12, 9, 1, 4, 70)], "id bigint, element bigint, event int, total_points int, minutes int"
        ),
    })


def test_ownership_share_leaves_a_row_per_player_and_league_before_counting(spark, capsys):
    found = ownership_share(_squads(spark))
    rows = {r.element: (r.owned_leagues, r.started_leagues, r.leagues) for r in found.collect()}
    assert rows == {5: (1, 1, 2), 6: (2, 1, 2)}
    assert "Expand" not in _plan(found, capsys)


def test_squad_totals_stay_with_their_owner(spark, capsys):
    found = squad_totals(_squads(spark))
    rows = {(r.row_set, r.grouping, r.league_id, r.manager, r.event): (r.matches, r.total_points, r.minutes) for r in found.collect()}
    assert rows["all", "event", 7, None, 1] == (4, 12, 320)
    assert rows["bench", "event", 7, None, 1] == rows["bench", "manager", 7, 1, None] == (1, 3, 80)
    assert rows["all", "manager", 7, 1, None] == rows["all", "manager_event", 7, 1, 1] == (2, 5, 170)
    assert "Expand" not in _plan(found, capsys)


def test_report_stage_shuffles_owned_matches_once_for_line_ups(spark, sf0001, monkeypatch):
    plans = {}

    def write(df, path, *args):
        plans[path.rsplit("/", 1)[-1]] = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
        return write_table(df, path, *args)

    monkeypatch.setattr(stages, "write_table", write)
    stages.build_league_reports(LeagueData(spark, sf0001), _scratch())
    shuffles = [line for line in plans["ideal_lineup"].splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "position" in line]


def test_only_counts_of_sets_are_shuffled(spark, capsys):
    baskets = spark.createDataFrame([([1, 2, 3],), ([3, 2, 1],), ([2, 4],)], "items array<long>")
    found = frequent_sets(baskets, "items", 0.5)
    assert sorted((r.item_1, r.item_2, r.item_3 or 0, r.baskets) for r in found.collect()) == [(1, 2, 0, 2), (1, 2, 3, 2), (1, 3, 0, 2), (2, 3, 0, 2)]
    shuffles = [line for line in _plan(found, capsys).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("hashpartitioning(a#" in line for line in shuffles)

"""Round trips through written tables, the versioned store and the streaming jobs."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from draftlens.sources.ingest import ingest_picks
from draftlens.sources.sinks import ddl_of, read_archive, read_csv, write_archive, write_csv
from draftlens.streaming.squads import (
    GW_SQUADS_SCHEMA,
    exploded_picks,
    refresh_squads_merge,
    squad_store,
    stream_squad_upsert,
)
from draftlens.streaming.transfers import (
    TRANSACTIONS_SCHEMA,
    counts_store,
    stream_transfer_counts,
    transfer_success_from_counts,
)


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="draftlens-test-")


def test_csv_round_trip_keeps_every_value(spark):
    # made-up names with commas, quotes, breaks, blanks, accents and emoji
    rows = [
        (1, "  Wynulbrç, \"United\" ⚽", "LM", dt.datetime(2026, 6, 17, 22, 52, 58, 120008)),
        (2, "", "ab", dt.datetime(2026, 7, 1)),
        (3, None, "", None),
        (4, "line\nbreak\r\nend  ", " x ", dt.datetime(2026, 7, 1, 0, 0, 0, 1)),
        (5, "back\\slash \"\"", "q\"", dt.datetime(2026, 7, 1)),
    ]
    df = spark.createDataFrame(rows, "entry_id bigint, entry_name string, short_name string, joined_time timestamp")
    path = f"{_scratch()}/csv"
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, ddl_of(df))
    assert sorted(back.collect()) == sorted(df.collect())


def test_archive_round_trip(spark):
    rows = [
        ("league/1/element-status/1.json", "league/element-status", 1, dt.datetime(2027, 5, 27, 5, 39, 1, 5), '{"x": "é😀"}'),
        ("game/1.json", "game", None, dt.datetime(2027, 1, 1), '{"current_event": 3}'),
    ]
    df = spark.createDataFrame(rows, "file_name string, endpoint string, league_id bigint, fetched_at timestamp, body string")
    path = f"{_scratch()}/archive"
    write_archive(df, path)
    assert sorted(read_archive(spark, path).collect()) == sorted(df.collect())


def _fetches(spark, n_managers=6, seed=1):
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2026, 8, 1, 10, 0, 0)
    for m in range(n_managers):
        for e in range(1, 6):
            for f in range(rnd.randint(1, 3)):
                picks = [(rnd.randint(1, 60), slot, 1, False, False) for slot in range(1, 16)]
                if rnd.random() < 0.1:
                    picks = []
                when = base + dt.timedelta(days=7 * e + rnd.randint(0, 30), hours=f)
                rows.append((100 + m, e, when, picks, []))
                if rnd.random() < 0.2:
                    rows.append((100 + m, e, when, picks, []))
    return spark.createDataFrame(rows, GW_SQUADS_SCHEMA)


def test_squad_merge_is_idempotent_and_equals_latest_fetch(spark):
    fetches = _fetches(spark)
    store = f"{_scratch()}/store"
    first = refresh_squads_merge(spark, fetches, store, cutoff_day=20_680)
    again = refresh_squads_merge(spark, fetches, store)
    want = sorted(tuple(r) for r in ingest_picks(fetches).select("manager", "event", "element", "position", "played").collect())
    for result in (first, again):
        got = sorted(tuple(r) for r in result.select("manager", "event", "element", "position", "played").collect())
        assert got == want
    log = squad_store(spark, store).log()
    assert log.select("batch").distinct().count() == log.count()
    stored = squad_store(spark, store)
    before = sorted(tuple(r) for r in stored.read().collect())
    stored.compact()
    assert sorted(tuple(r) for r in stored.read().collect()) == before


def _land_in_files(df, folder, parts):
    shuffled = df.withColumn("_part", (F.rand(seed=3) * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part_{p:03d}"
        )
    return [f"{folder}/part_{p:03d}" for p in range(parts)]


def test_squad_stream_survives_a_restart(spark):
    fetches = _fetches(spark, seed=2)
    landing = _scratch()
    _land_in_files(fetches, f"{landing}/in", 6)
    store, checkpoint = f"{_scratch()}/store", f"{_scratch()}/ck"
    source = spark.readStream.schema(GW_SQUADS_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True
    ).parquet(f"{landing}/in")
    query = stream_squad_upsert(spark, source, store, checkpoint, available_now=False)
    query.processAllAvailable()
    query.stop()
    restarted = stream_squad_upsert(spark, source, store, checkpoint)
    restarted.awaitTermination()
    got = sorted(tuple(r) for r in exploded_picks(squad_store(spark, store).read()).drop("fetched_at").collect())
    want = sorted(tuple(r) for r in ingest_picks(fetches).collect())
    assert got == want


def test_transfer_stream_ignores_repeated_ids(spark):
    rows = [
        (1, 10, 1, 5, 6, "w", "a", "2026-08-01T00:00:00.000000Z"),
        (1, 10, 1, 5, 6, "w", "a", "2026-08-01T00:00:00.000000Z"),
        (2, 10, 1, 5, 7, "w", "di", "2026-08-01T00:00:00.000000Z"),
        (3, 11, 2, 8, 9, "f", None, "2026-08-09T00:00:00.000000Z"),
        (4, 99, 2, 8, 9, "f", "a", "2026-08-09T00:00:00.000000Z"),
    ]
    df = spark.createDataFrame(rows, TRANSACTIONS_SCHEMA)
    entries = spark.createDataFrame([(10, 1, "AB"), (11, 1, "AB")], "entry_id bigint, league_id bigint, short_name string")
    landing = _scratch()
    _land_in_files(df, f"{landing}/in", 3)
    source = spark.readStream.schema(TRANSACTIONS_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True
    ).parquet(f"{landing}/in")
    store = f"{_scratch()}/store"
    stream_transfer_counts(spark, source, entries, store, f"{_scratch()}/ck", compact_every=2).awaitTermination()
    assert counts_store(spark, store).log().where("base").count() >= 1
    out = transfer_success_from_counts(counts_store(spark, store).read(), entries)
    got = {(r["grouping"], r["entry"], r["event"]): (r["attempted_transfers"], r["successful_transfers"], r["manager"])
           for r in out.collect()}
    assert got == {
        ("event", None, 1): (2, 1, None), ("event", None, 2): (0, 0, None),
        ("entry", 10, None): (2, 1, "AB"), ("entry", 11, None): (0, 0, "AB"),
        ("entry_event", 10, 1): (2, 1, "AB"), ("entry_event", 11, 2): (0, 0, "AB"),
    }


def test_live_points_stream_survives_a_restart(spark):
    from draftlens.streaming.live_points import HISTORY_SCHEMA, live_scores, scores_store, stream_live_points

    # made-up matches: element 1 plays twice in gameweek 1, element 2 once, element 3 is benched
    matches = spark.createDataFrame(
        [(i, el, 1, 1, True, dt.datetime(2026, 8, 1, 12 + i), ev, 90, 0, 0, 0, 0, None, 0, pts)
         for i, (el, ev, pts) in enumerate([(1, 1, 5), (1, 1, 3), (2, 1, -1), (3, 1, 9), (1, 2, 7)])],
        HISTORY_SCHEMA,
    )
    starters = spark.createDataFrame(
        [(7, 100, 1, 1), (7, 100, 1, 2), (7, 100, 2, 1), (7, 101, 1, 2)],
        "league_id bigint, entry bigint, event int, element bigint",
    )
    squads = spark.createDataFrame(
        [(7, 100, 1), (7, 100, 2), (7, 101, 1), (7, 101, 2)], "league_id bigint, entry bigint, event int"
    )
    landing = _scratch()
    _land_in_files(matches, f"{landing}/in", 3)
    source = spark.readStream.schema(HISTORY_SCHEMA).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", True
    ).parquet(f"{landing}/in")
    store, checkpoint = f"{_scratch()}/store", f"{_scratch()}/ck"
    first = stream_live_points(spark, source, starters, store, checkpoint, available_now=False)
    first.processAllAvailable()
    first.stop()
    stream_live_points(spark, source, starters, store, checkpoint).awaitTermination()
    got = {(r["entry"], r["event"]): (r["live_points"], r["matches"])
           for r in live_scores(scores_store(spark, store).read(), squads).collect()}
    assert got == {(100, 1): (7, 3), (100, 2): (7, 1), (101, 1): (-1, 1), (101, 2): (0, 0)}


def test_scan_csv_reads_files_with_a_mark_and_an_index_column(spark):
    from draftlens.sources.sinks import scan_csv

    folder = _scratch()
    with open(f"{folder}/players.csv", "w", encoding="utf-8-sig") as f:
        # made-up rows as an index-first export with a byte-order mark writes them
        f.write(',id,web_name,total_points\n0,1,"Ødegaard, M",120\n1,2,"Line\nbreak",-3\n')
    df = scan_csv(spark, folder)
    assert df.columns == ["id", "web_name", "total_points"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "Ødegaard, M", 120), (2, "Line\nbreak", -3)]
    assert dict(df.dtypes)["total_points"] == "int"


def test_store_ignores_a_version_written_but_never_logged(spark):
    from draftlens.sources.store import VersionedTable

    schema = "k bigint, v_count bigint"
    path = f"{_scratch()}/store"
    store = VersionedTable(spark, path, schema, ["k"])
    rows = spark.createDataFrame([(1, 10), (2, 20)], schema)
    # a run that stopped after writing its rows but before logging them
    rows.write.parquet(f"{path}/versions/v=0/a=stopped")
    assert store.read().count() == 0 and store.next_version() == 0
    store.commit(rows, 0)
    store.commit(spark.createDataFrame([(2, 25), (3, 30)], schema), 1)
    assert sorted(tuple(r) for r in store.read().collect()) == [(1, 10), (2, 25), (3, 30)]
    assert sorted(tuple(r) for r in store.read(before=1).collect()) == [(1, 10), (2, 20)]
    store.compact()
    assert sorted(tuple(r) for r in store.read().collect()) == [(1, 10), (2, 25), (3, 30)]

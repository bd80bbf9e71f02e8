"""Stage one: landed payloads and raw league tables into clean tables.

Each ``ingest_*`` function is a pure DataFrame transformation; each
``run_*`` function reads the inputs under a folder, writes the result as a
table under a fresh run folder in the cluster's shared folder, and returns
what reads back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.scalar import iso_instant, is_starter
from draftlens.operators.series import latest_per_key
from draftlens.session import run_dir
from draftlens.sources import payloads as P
from draftlens.sources.sinks import (
    ddl_of,
    read_archive,
    read_csv,
    read_table,
    write_archive,
    write_csv,
    write_table,
)
from draftlens.sources.tables import LeagueData

# Gameweeks in a season: the live-gameweek payloads a crawl expects.
SEASON_GAMEWEEKS = 38


def ingest_picks(gw_squads: DataFrame) -> DataFrame:
    """One row per slot of each manager-gameweek's latest squad fetch, with ``played``."""
    latest = latest_per_key(gw_squads, ["manager", "event"], "fetched_at", ["picks"])
    return latest.select("manager", "event", F.inline("picks")).select(
        "manager", "event", "element", "position", "multiplier", "is_captain",
        "is_vice_captain", is_starter("position").alias("played"),
    )


def ingest_auto_subs(gw_squads: DataFrame) -> DataFrame:
    """Automatic substitutions of the latest fetch, numbered in the order they were made."""
    latest = latest_per_key(gw_squads, ["manager", "event"], "fetched_at", ["subs"])
    return latest.select("manager", "event", F.posexplode("subs").alias("_pos", "_sub")).select(
        "manager", "event",
        (F.col("_pos") + 1).cast("int").alias("seq_per_wk_per_manager"),
        F.col("_sub.element_in").alias("element_in"),
        F.col("_sub.element_out").alias("element_out"),
    )


def ingest_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions once per id, with the request time also parsed as a UTC instant."""
    return transactions.dropDuplicates(["id"]).select(
        "id", "entry", "event", "element_in", "element_out", "kind", "result", "added",
        iso_instant("added").alias("added_at"),
    )


def payload_keys(
    payloads: DataFrame, elements: DataFrame, entries: DataFrame,
    gameweeks: int = SEASON_GAMEWEEKS,
) -> DataFrame:
    """Every request a crawl must make: each player, entry history, entry-gameweek so far, gameweek.

    The current gameweek comes from the newest accepted game payload as a
    scalar subquery; entry-gameweek keys are generated per entry with
    ``sequence``, so no key list is ever built on the driver.
    """
    games = P.accepted_of(payloads, "game").select(
        "fetched_at", F.try_variant_get(F.col("_v"), "$.current_event", "int").alias("ce")
    )
    current = games.select(F.max_by("ce", "fetched_at")).scalar()
    players = elements.agg(F.max("id").alias("_top")).select(
        F.lit("element-summary").alias("request"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("_top").cast("long"))).alias("id"),
        F.lit(None).cast("int").alias("event"),
    )
    ids = entries.select(F.col("entry_id").alias("id"))
    histories = ids.select(
        F.lit("entry-history").alias("request"), "id", F.lit(None).cast("int").alias("event")
    )
    so_far = F.when(current >= 1, F.sequence(F.lit(1), current)).otherwise(
        F.array().cast("array<int>")
    )
    entry_events = ids.select(
        F.lit("entry-event").alias("request"), "id", F.explode(so_far).alias("event")
    )
    live = elements.agg(F.count(F.lit(1)).alias("_n")).select(
        F.lit("event-live").alias("request"), F.lit(None).cast("long").alias("id"),
        F.explode(F.sequence(F.lit(1), F.lit(gameweeks))).alias("event"),
    )
    return players.unionByName(histories).unionByName(entry_events).unionByName(live)


def _written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = f"{run_dir(spark, job)}/table"
    write_table(df, path)
    return read_table(spark, path)


def run_scan_payloads(spark: SparkSession, root: str) -> DataFrame:
    return P.scan_payloads(LeagueData.read(spark, root).raw_payloads)


def run_guard_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Validate payloads and write the rejects to a quarantine table of their own."""
    _, rejected = P.split_payloads(LeagueData.read(spark, root).raw_payloads)
    quarantine = _written(spark, rejected, "quarantine")
    return quarantine.select("file_name", "endpoint", "league_id", "reason")


def run_unpack_sections(spark: SparkSession, root: str) -> DataFrame:
    return P.unpack_sections(LeagueData.read(spark, root).raw_payloads)


def run_payload_keys(spark: SparkSession, root: str) -> DataFrame:
    data = LeagueData.read(spark, root)
    return payload_keys(data.raw_payloads, data.elements, data.league_entries)


def run_archive_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Archive accepted payloads as JSON by endpoint and read the archive back."""
    accepted, _ = P.split_payloads(LeagueData.read(spark, root).raw_payloads)
    path = f"{run_dir(spark, 'archive')}/payloads"
    write_archive(accepted, path)
    return read_archive(spark, path)


def run_ingest_element_status(spark: SparkSession, root: str) -> DataFrame:
    rows = P.element_status_rows(LeagueData.read(spark, root).raw_payloads)
    return _written(spark, rows, "element_status")


def run_ingest_trades(spark: SparkSession, root: str) -> DataFrame:
    rows = P.trade_item_rows(LeagueData.read(spark, root).raw_payloads)
    return _written(spark, rows, "trade_items")


def run_ingest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    rows = P.snapshot_rows(LeagueData.read(spark, root).raw_payloads)
    return _written(spark, rows, "snapshots")


def run_ingest_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """Unpack bootstrap payloads; each section is written as its own table."""
    items = P.bootstrap_items(LeagueData.read(spark, root).raw_payloads)
    path = f"{run_dir(spark, 'bootstrap')}/sections"
    write_table(items, path, partition_by=["section"])
    return read_table(spark, path, items.schema).select("file_name", "section", "id", "item")


def run_ingest_player_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Player history and fixtures, each section written as its own table."""
    items = P.player_summary_items(LeagueData.read(spark, root).raw_payloads)
    path = f"{run_dir(spark, 'player_summaries')}/sections"
    write_table(items, path, partition_by=["section"])
    return read_table(spark, path, items.schema).select("file_name", "section", "element", "item")


def run_ingest_manager_histories(spark: SparkSession, root: str) -> DataFrame:
    """Manager profiles and weekly history, each section written as its own table."""
    items = P.manager_history_items(LeagueData.read(spark, root).raw_payloads)
    path = f"{run_dir(spark, 'manager_histories')}/sections"
    write_table(items, path, partition_by=["section"])
    return read_table(spark, path, items.schema).select("file_name", "section", "entry", "item")


def run_ingest_gameweek_fixtures(spark: SparkSession, root: str) -> DataFrame:
    items = P.gameweek_fixture_items(LeagueData.read(spark, root).raw_payloads)
    return _written(spark, items, "gameweek_fixtures")


def run_ingest_picks(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, ingest_picks(LeagueData.read(spark, root).gw_squads), "picks")


def run_ingest_auto_subs(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, ingest_auto_subs(LeagueData.read(spark, root).gw_squads), "auto_subs")


def run_ingest_transactions(spark: SparkSession, root: str) -> DataFrame:
    rows = ingest_transactions(LeagueData.read(spark, root).transactions)
    return _written(spark, rows, "transactions")


def run_export_csv(spark: SparkSession, root: str) -> DataFrame:
    """Export league entries as CSV, overwriting, and read them back with their own types."""
    entries = LeagueData.read(spark, root).league_entries
    path = f"{run_dir(spark, 'export')}/league_entries_csv"
    write_csv(entries, path)
    return read_csv(spark, path, ddl_of(entries))

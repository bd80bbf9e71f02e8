"""Live gameweek scores: starters' match points summed as match rows arrive.

Match rows stream in kickoff order and are joined to the static table of
starters (latest squads of league entries, slots 1-11), which is written
once to the shared folder so each micro-batch reads it instead of
recomputing the squads. A stateful aggregation keeps each entry's running
score; each micro-batch's changed scores replace their keys in a stored
table. Entries whose starters have not played yet read as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.plans.squads import latest_squads, league_picks
from draftlens.session import run_dir
from draftlens.sources.sinks import read_table, write_table
from draftlens.sources.store import VersionedTable
from draftlens.sources.tables import LeagueData

HISTORY_SCHEMA = (
    "id bigint, element bigint, fixture bigint, opponent_team int, was_home boolean, "
    "kickoff_time timestamp, event int, minutes int, goals_scored int, assists int, "
    "clean_sheets int, goals_conceded int, bonus int, yellow_cards int, total_points int"
)
SCORES_SCHEMA = "league_id bigint, entry bigint, event int, live_points bigint, matches bigint"
MATCHES_PER_FILE = 10_000
_KEYS = ["league_id", "entry", "event"]


def scores_store(spark: SparkSession, path: str) -> VersionedTable:
    """Stored results keyed by (league, entry, gameweek); the newest version of a key wins."""
    return VersionedTable(spark, path, SCORES_SCHEMA, _KEYS)


def starters(data: LeagueData) -> DataFrame:
    return league_picks(data).where(F.col("started")).select(
        "league_id", "entry", "event", "element"
    )


def squads_of_entries(data: LeagueData) -> DataFrame:
    members = data.league_entries.select(F.col("entry_id").alias("entry"), "league_id")
    return latest_squads(data).select(F.col("manager").alias("entry"), "event").join(
        members, "entry"
    ).select(*_KEYS)


def stream_live_points(
    spark: SparkSession, source: DataFrame, starter_rows: DataFrame, store_path: str,
    checkpoint: str, available_now: bool = True, compact_every: int = 32,
):
    store = scores_store(spark, store_path)
    scores = (
        source.select("element", "event", "total_points")
        .join(starter_rows, ["element", "event"])
        .groupBy(*_KEYS)
        .agg(
            F.sum("total_points").cast("long").alias("live_points"),
            F.count(F.lit(1)).alias("matches"),
        )
    )

    def upsert(changed: DataFrame, batch_id: int) -> None:
        store.commit(changed, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            store.commit(store.read(), batch_id, base=True)

    writer = (
        scores.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def live_scores(stored: DataFrame, squads: DataFrame) -> DataFrame:
    """Every squad's live score so far, 0 before any of its starters has played."""
    return squads.join(stored, _KEYS, "left").select(
        *_KEYS,
        F.coalesce(F.col("live_points"), F.lit(0)).cast("long").alias("live_points"),
        F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"),
    )


def history_stream_source(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                          files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(HISTORY_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_stream_live_manager_points(spark: SparkSession, root: str) -> DataFrame:
    base = run_dir(spark, "live_points")
    data = LeagueData.read(spark, root)
    write_table(starters(data), f"{base}/starters")
    starter_rows = read_table(spark, f"{base}/starters")
    # A season's matches are few (about 26,000 rows); one task writes the files in kickoff order.
    ordered = data.player_history.repartition(1).sortWithinPartitions("kickoff_time", "id")
    ordered.write.option("maxRecordsPerFile", MATCHES_PER_FILE).parquet(f"{base}/matches")
    source = history_stream_source(spark, f"{base}/matches")
    stream_live_points(
        spark, source, starter_rows, f"{base}/store", f"{base}/checkpoint"
    ).awaitTermination()
    stored = scores_store(spark, f"{base}/store").read()
    return live_scores(stored, squads_of_entries(data))

"""Keep the picks table current as squad fetches land, in batches or as a stream.

The stored table keeps one row per (manager, gameweek): the newest fetch's
``fetched_at`` and its picks list. Merging is "newest fetch wins", which is
associative, commutative and idempotent, so arrival order, late fetches,
repeated batches and restarts cannot change the result, and each update
only writes the pairs it changes. The picks rows are
exploded from the stored lists when read, so a newest fetch with an empty
list still overrides an older full one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.scalar import is_starter, utc_day
from draftlens.operators.series import latest_per_key
from draftlens.session import run_dir, state_on_disk
from draftlens.sources.store import VersionedTable
from draftlens.sources.tables import LeagueData, stream_table

SQUADS_SCHEMA = (
    "manager bigint, event int, fetched_at timestamp, "
    "picks array<struct<element bigint, position int, multiplier int, "
    "is_captain boolean, is_vice_captain boolean>>"
)
GW_SQUADS_SCHEMA = (
    SQUADS_SCHEMA + ", subs array<struct<element_in bigint, element_out bigint, event int>>"
)


def squad_store(spark: SparkSession, path: str) -> VersionedTable:
    """The stored squads: one row per (manager, event), the newest fetch winning."""
    return VersionedTable(spark, path, SQUADS_SCHEMA, ["manager", "event"], order="fetched_at")


def exploded_picks(squads: DataFrame) -> DataFrame:
    """One picks row per slot of each stored squad, with the starter flag."""
    return squads.select("manager", "event", "fetched_at", F.inline("picks")).select(
        "manager", "event", "element", "position", "multiplier", "is_captain",
        "is_vice_captain", is_starter("position").alias("played"), "fetched_at",
    )


def apply_day_batches(store: VersionedTable, fetches: DataFrame) -> int:
    """Store every fetch of ``fetches`` that is newer than the stored one; returns how many days are new.

    Fetches are compared row by row, so one that lands late for a day already
    applied still counts, and rerunning after a stop (or with overlapping
    input) adds nothing twice. Every day read is recorded as applied, also one whose
    fetches were all superseded. All days are merged in one step: with "newest
    fetch wins", that gives the same table as applying them in day order.
    """
    newest = latest_per_key(fetches, ["manager", "event"], "fetched_at", ["picks"])
    stored = store.read().select("manager", "event", F.col("fetched_at").alias("stored_at"))
    newer = newest.join(stored, ["manager", "event"], "left").where(
        F.col("stored_at").isNull() | (F.col("fetched_at") > F.col("stored_at"))
    ).drop("stored_at")
    days = fetches.select(utc_day("fetched_at").alias("batch")).distinct().join(store.applied_batches(), "batch", "left_anti")
    count = days.count()
    if count == 0 and newer.isEmpty():
        return 0
    store.commit(newer, store.next_version(), days if count else None)
    return count


def refresh_squads_merge(spark: SparkSession, fetches: DataFrame, store_path: str,
                         cutoff_day: int | None = None) -> DataFrame:
    """Merge squad fetches into the stored table and return its picks rows.

    With ``cutoff_day``, days up to it are applied first and the rest in a
    second step, as two separate arrivals would be.
    """
    store = squad_store(spark, store_path)
    if cutoff_day is not None:
        apply_day_batches(store, fetches.where(utc_day("fetched_at") <= F.lit(cutoff_day)))
    apply_day_batches(store, fetches)
    return exploded_picks(store.read()).select(
        "manager", "event", "element", "position", "played", "fetched_at"
    )


def run_refresh_squads_merge(spark: SparkSession, root: str) -> DataFrame:
    """Apply the squad fetches to an empty store in two arrivals: the first half of
    the season's fetch days, then everything (the first half again included)."""
    fetches = LeagueData.read(spark, root).gw_squads
    days = fetches.select(utc_day("fetched_at").alias("d"))
    middle = days.select(F.percentile_approx("d", 0.5)).first()[0]
    return refresh_squads_merge(spark, fetches, f"{run_dir(spark, 'squad_store')}/store", middle)


def stream_squad_upsert(
    spark: SparkSession, source: DataFrame, store_path: str, checkpoint: str,
    available_now: bool = True, compact_every: int = 32,
):
    """Start a streaming upsert of squad fetches into the stored table.

    The newest fetch per (manager, event) is kept in the aggregation's state
    (checkpointed), and each micro-batch's changed pairs are committed to
    the store as version ``batch_id``: only the changed pairs are written.
    A replayed batch writes the same rows again, which the store's
    newest-row-per-key read collapses, so a restart never duplicates rows.
    Every ``compact_every`` batches the current rows are also written as a
    base at that batch's version, so reads never span many deltas.
    """
    store = squad_store(spark, store_path)
    newest = latest_per_key(source, ["manager", "event"], "fetched_at", ["picks"])

    def upsert(changed: DataFrame, batch_id: int) -> None:
        store.commit(changed, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            store.commit(store.read(), batch_id, base=True)

    writer = (
        newest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(spark):
        return writer.start()


def squad_stream_source(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                        files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(GW_SQUADS_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_stream_squad_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed squad fetches into the picks table and return its rows."""
    base = run_dir(spark, "squad_stream")
    source = stream_table(spark, f"{root}/gw_squads.parquet", GW_SQUADS_SCHEMA)
    query = stream_squad_upsert(spark, source, f"{base}/store", f"{base}/checkpoint")
    query.awaitTermination()
    return exploded_picks(squad_store(spark, f"{base}/store").read()).drop("fetched_at")

"""Transfer success maintained as transactions arrive as a stream.

Repeated rows (same transaction id) are dropped by a streaming
``dropDuplicates`` whose state remembers every id seen; there is no
watermark, so no request is ever dropped for arriving late. The stream is
joined to the static league entries and counted per (league, entry,
gameweek) in a stateful aggregation; each micro-batch's changed counts
replace their keys in a stored table. The report's groupings (by gameweek,
by entry, by both) are cheap re-aggregations of that stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.scalar import ratio
from draftlens.operators.grouping import subset_aggregate
from draftlens.session import run_dir, state_on_disk
from draftlens.sources.store import VersionedTable
from draftlens.sources.tables import LeagueData, stream_table

TRANSACTIONS_SCHEMA = (
    "id bigint, entry bigint, event int, element_in bigint, element_out bigint, "
    "kind string, result string, added string"
)
COUNTS_SCHEMA = (
    "league_id bigint, entry bigint, event int, attempted bigint, successful bigint, requests bigint"
)
_KEYS = ["league_id", "entry", "event"]


def counts_store(spark: SparkSession, path: str) -> VersionedTable:
    """Stored results keyed by (league, entry, gameweek); the newest version of a key wins."""
    return VersionedTable(spark, path, COUNTS_SCHEMA, _KEYS)


def stream_transfer_counts(
    spark: SparkSession, source: DataFrame, league_entries: DataFrame, store_path: str,
    checkpoint: str, available_now: bool = True, compact_every: int = 32,
):
    store = counts_store(spark, store_path)
    members = league_entries.select(F.col("entry_id").alias("entry"), "league_id")
    counts = (
        source.dropDuplicates(["id"])
        .join(members, "entry")
        .groupBy(*_KEYS)
        .agg(
            F.count("result").alias("attempted"),
            F.count_if(F.col("result") == F.lit("a")).alias("successful"),
            F.count(F.lit(1)).alias("requests"),
        )
    )

    def upsert(changed: DataFrame, batch_id: int) -> None:
        store.commit(changed, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            store.commit(store.read(), batch_id, base=True)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(spark):
        return writer.start()


def transfer_success_from_counts(counts: DataFrame, league_entries: DataFrame) -> DataFrame:
    """The transfer success report from stored per (league, entry, gameweek) counts."""
    names = league_entries.select(F.col("entry_id").alias("entry"), F.col("short_name").alias("_name"))
    out = subset_aggregate(
        counts.join(names, "entry", "left"),
        ["entry", "event"],
        [
            F.sum("attempted").alias("attempted_transfers"),
            F.sum("successful").alias("successful_transfers"),
            F.max("_name").alias("_manager"),
        ],
        scope=["league_id"],
        subsets=[("event",), ("entry",), ("entry", "event")],
        names={("event",): "event", ("entry",): "entry", ("entry", "event"): "entry_event"},
    )
    return out.select(
        "grouping", "league_id", "entry",
        F.when(F.col("entry").isNotNull(), F.col("_manager")).alias("manager"),
        "event",
        F.col("attempted_transfers").cast("long").alias("attempted_transfers"),
        F.col("successful_transfers").cast("long").alias("successful_transfers"),
        ratio("successful_transfers", "attempted_transfers").alias("successful_proportion"),
    )


def transactions_stream_source(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                               files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(TRANSACTIONS_SCHEMA)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_stream_transfer_success(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed transactions through the counts and return the report."""
    base = run_dir(spark, "transfer_stream")
    entries = LeagueData.read(spark, root).league_entries
    source = stream_table(spark, f"{root}/transactions.parquet", TRANSACTIONS_SCHEMA)
    stream_transfer_counts(
        spark, source, entries, f"{base}/store", f"{base}/checkpoint"
    ).awaitTermination()
    counts = counts_store(spark, f"{base}/store").read()
    return transfer_success_from_counts(counts, entries)

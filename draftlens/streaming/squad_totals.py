"""Scored and benched points of every squad, kept current as squad fetches land.

A later fetch of a squad takes back what the earlier one added: the store keeps the
squad's totals after every day that brought a fetch of it, with the change that day.
The newest row of a squad holds its current totals, and each row's change is its
total minus the one before, so the changes of all days add up to the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions.scalar import is_starter, utc_day
from draftlens.operators.series import latest_per_key
from draftlens.session import run_dir
from draftlens.sources.store import VersionedTable
from draftlens.sources.tables import LeagueData

_SLICES = 64
TOTALS_SCHEMA = (
    "league_id bigint, entry bigint, event int, day date, fetched_at timestamp, "
    "scored bigint, benched bigint, scored_change bigint, benched_change bigint, league_slice int"
)


def totals_store(spark: SparkSession, path: str) -> VersionedTable:
    """The stored totals, with a row per squad and day and a folder for each slice of the leagues."""
    return VersionedTable(spark, path, TOTALS_SCHEMA, ["entry", "event", "day"], order="fetched_at", slices="league_slice")


def current_totals(store: VersionedTable) -> DataFrame:
    """Each squad's totals after its latest fetch: league_id, entry, event, scored, benched."""
    newest = latest_per_key(store.read(), ["entry", "event"], "fetched_at", ["league_id", "scored", "benched"])
    return newest.select("league_id", "entry", "event", "scored", "benched")


def squad_points(squads: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``scored`` and ``benched``, the squads' points from ``picks`` and ``subs``.

    Starters' points are scored and those of all others benched. A substitution
    moves the points of the player coming in from one to the other, and those of the
    player going out back. A player's points are those of all matches in the gameweek.
    """
    points = history.groupBy("element", "event").agg(F.sum("total_points").alias("points"))
    item = lambda element, scored: F.struct(element.cast("long").alias("element"), scored.alias("starts"), F.lit(1).alias("sign"))
    moved = lambda element, sign: F.struct(element.cast("long").alias("element"), F.lit(None).cast("boolean").alias("starts"), F.lit(sign).alias("sign"))
    picked = F.transform("picks", lambda p: item(p["element"], is_starter(p["position"])))
    subbed = F.flatten(F.transform("subs", lambda s: F.array(moved(s["element_in"], 1), moved(s["element_out"], -1))))
    none = F.array().cast("array<struct<element: bigint, starts: boolean, sign: int>>")
    keys = squads.drop("picks", "subs").columns
    items = squads.select(*keys, F.explode_outer(F.concat(F.coalesce(picked, none), F.coalesce(subbed, none))).alias("item"))
    valued = items.select(*keys, "item.*").join(points, ["element", "event"], "left")
    signed = F.coalesce("points", F.lit(0)) * F.coalesce("sign", F.lit(0))
    return valued.groupBy(*keys).agg(
        F.sum(F.when(F.coalesce("starts", F.lit(True)), signed).otherwise(0)).alias("scored"),
        F.sum(F.when(F.col("starts"), 0).when(F.col("starts").isNull(), -signed).otherwise(signed)).alias("benched"),
    )


def refresh_squad_totals(store: VersionedTable, fetches: DataFrame, data: LeagueData) -> None:
    """Bring the stored totals up to date with ``fetches`` of any number of days.

    Only squads with a fetch newer than the stored one are worked on, and only the
    slices of the store that hold their leagues are read. All new days are applied in
    one pass: a squad's fetches are put in order, and each is compared with the one
    before. A fetch older than the stored one changes nothing, nor does a repeated
    one, so the final totals don't depend on the order of arrival. The new rows
    become visible in one step; a run that stops before it leaves no trace.
    """
    slice_of = F.pmod("league_id", F.lit(_SLICES)).cast("int")
    day = F.date_from_unix_date(utc_day("fetched_at").cast("int"))
    entries = data.league_entries.select(F.col("entry_id").alias("entry"), "league_id")
    daily = latest_per_key(fetches.withColumn("day", day), ["manager", "event", "day"], "fetched_at", ["picks", "subs"])
    daily = daily.withColumnRenamed("manager", "entry").join(entries, "entry").withColumn("league_slice", slice_of)
    slices = [row[0] for row in daily.select("league_slice").distinct().collect()]

    known = latest_per_key(
        store.read(where=F.col("league_slice").isin(slices)), ["entry", "event"], "fetched_at",
        ["day", "scored", "benched", "scored_change", "benched_change"],
    )
    # A second row for a day replaces the first one, so it starts from the totals before that day.
    kept = lambda total: F.col(f"known.{total}") - F.when(F.col("known.day") == F.col("daily.day"), F.col(f"known.{total}_change")).otherwise(0)
    newer = (
        daily.alias("daily")
        .join(known.alias("known"), ["entry", "event"], "left")
        .where("known.fetched_at is null or daily.fetched_at > known.fetched_at")
        .select("daily.*", kept("scored").alias("was_scored"), kept("benched").alias("was_benched"))
    )
    in_order = Window.partitionBy("entry", "event").orderBy("fetched_at")
    change = lambda total: F.col(total) - F.coalesce(F.lag(total).over(in_order), F.col(f"was_{total}"), F.lit(0))
    totals = squad_points(newer, data.player_history).select(
        "*", change("scored").alias("scored_change"), change("benched").alias("benched_change")
    )
    store.commit(totals, store.next_version())


def squad_total_changes(store: VersionedTable) -> DataFrame:
    """What each day's fetches changed: a row per day and squad whose totals are others than before."""
    return store.read().where("scored_change != 0 or benched_change != 0").select(
        "day", "league_id", "entry", "event", "scored_change", "benched_change"
    )


def run_refresh_squad_totals(spark: SparkSession, root: str) -> DataFrame:
    """Apply the first half of the fetch days, then all days, write the totals and return all changes."""
    data, folder = LeagueData.read(spark, root), run_dir(spark, "squad_totals")
    store = totals_store(spark, f"{folder}/store")
    middle = data.gw_squads.select(F.percentile_approx(utc_day("fetched_at"), 0.5)).first()[0]
    refresh_squad_totals(store, data.gw_squads.where(utc_day("fetched_at") <= F.lit(middle)), data)
    refresh_squad_totals(store, data.gw_squads, data)
    current_totals(store).write.parquet(f"{folder}/totals")
    return squad_total_changes(store)

"""Tables behind the league charts: heatmaps, running points, rank lines, the
score histogram, player timelines and the single-player chart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions.scalar import bench_label
from draftlens.operators.grouping import unpivot_measures
from draftlens.operators.histogram import auto_histogram
from draftlens.operators.series import add_zero_origin, pivot_matrix
from draftlens.plans.managers import manager_summary, manager_weeks
from draftlens.plans.ownership import ownership_history
from draftlens.plans.squads import entries, history_rows, ownership_rows
from draftlens.sources.tables import LeagueData

# Measures drawn as manager-by-gameweek heatmaps.
HEATMAP_MEASURES = ["gw_points", "points_on_bench", "attempted_transfers", "successful_transfers"]
# Gameweeks in a season; the heatmap has one column for each.
SEASON_GAMEWEEKS = 38
# Player charted when no id is given.
DEFAULT_CHART_PLAYER = 30
# Owner text of an unowned player in the charts.
NO_OWNER = "None"


def manager_heatmap(data: LeagueData, gameweeks: int = SEASON_GAMEWEEKS) -> DataFrame:
    """One row per entry and measure with the measure's value in each gameweek."""
    long = unpivot_measures(
        manager_summary(data), ["league_id", "entry", "manager", "event"], HEATMAP_MEASURES
    )
    return pivot_matrix(
        long, ["league_id", "entry", "manager", "measure"], "event",
        list(range(1, gameweeks + 1)), "value", "gw_",
    )


def points_series(data: LeagueData) -> DataFrame:
    """Running total points per entry by gameweek, from a zero point at gameweek 0."""
    rows = manager_summary(data).select("league_id", "entry", "manager", "event", "total_points")
    return add_zero_origin(rows, ["league_id", "entry", "manager"], "event", ["total_points"])


def rank_series(data: LeagueData) -> DataFrame:
    """Each entry's gameweek rank of running total points."""
    return manager_summary(data).select(
        "league_id", "entry", "manager", "event", "total_points_rank_by_gw"
    )


def score_histogram(data: LeagueData, exclude_events: Sequence[int] | None = None) -> DataFrame:
    """Distribution of weekly scores per league in automatically chosen bins.

    Gameweeks without any match are left out: by default those with no
    match history rows, or the given list.
    """
    scores = manager_weeks(data).select("league_id", "event", F.coalesce("points", F.lit(0)).alias("gw_points"))
    if exclude_events is None:
        played = history_rows(data).select("event").distinct()
        scores = scores.join(played, "event", "left_semi")
    else:
        scores = scores.where(~F.col("event").isin(list(exclude_events)))
    return auto_histogram(scores, "gw_points", ["league_id"])


def player_timeline(data: LeagueData) -> DataFrame:
    """Points per gameweek for every player and league, with owner and bench label.

    A double gameweek shows the mean of its matches.
    """
    names = entries(data).select(F.col("entry").alias("manager"), F.col("manager").alias("owner"))
    rows = ownership_history(data).join(names, "manager", "left")
    out = rows.groupBy("league_id", "element", "event", F.col("manager").alias("owner_entry")).agg(
        F.first("web_name").alias("web_name"),
        F.first("owner").alias("owner"),
        F.avg("total_points").alias("points"),
        F.bool_and("started").alias("started"),
    )
    return out.select(
        "league_id", "element", "event", "owner_entry", "web_name",
        F.when(F.col("owner_entry").isNull(), F.lit(NO_OWNER)).otherwise(F.col("owner")).alias("owner"),
        "points", bench_label("started").alias("label"),
    )


def player_chart_series(data: LeagueData, element: int = DEFAULT_CHART_PLAYER) -> DataFrame:
    """One player's points per gameweek in each league, with owner, bench label and owner order.

    Only the player's own matches are paired with the leagues. Owners are
    numbered within each league by the first gameweek they appear, ties by
    owner text.
    """
    history = history_rows(data).where(F.col("element") == F.lit(element))
    rows = ownership_rows(data, history)
    names = entries(data).select(F.col("entry").alias("manager"), F.col("manager").alias("owner"))
    rows = rows.join(names, "manager", "left")
    per_week = rows.groupBy("league_id", "event").agg(
        F.avg("total_points").alias("points"),
        F.min(F.struct(F.col("manager").isNull().alias("_unowned"), "manager", "owner", "started"))
        .alias("_o"),
    )
    per_week = per_week.select(
        "league_id", "event", "points",
        F.when(F.col("_o.manager").isNull(), F.lit(NO_OWNER)).otherwise(F.col("_o.owner")).alias("owner"),
        bench_label(F.col("_o.started")).alias("label"),
    )
    firsts = per_week.groupBy("league_id", "owner").agg(F.min("event").alias("_first"))
    order = Window.partitionBy("league_id").orderBy("_first", "owner")
    firsts = firsts.withColumn("owner_order", F.dense_rank().over(order).cast("int"))
    web = data.elements.where(F.col("id") == F.lit(element)).select(F.col("web_name"))
    return (
        per_week.join(firsts, ["league_id", "owner"])
        .withColumn("web_name", web.select(F.first("web_name")).scalar())
        .select("league_id", "event", "web_name", "points", "owner", "label", "owner_order")
    )


def run_manager_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return manager_heatmap(LeagueData.read(spark, root))


def run_points_series(spark: SparkSession, root: str) -> DataFrame:
    return points_series(LeagueData.read(spark, root))


def run_rank_series(spark: SparkSession, root: str) -> DataFrame:
    return rank_series(LeagueData.read(spark, root))


def run_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    return score_histogram(LeagueData.read(spark, root))


def run_player_timeline(spark: SparkSession, root: str) -> DataFrame:
    return player_timeline(LeagueData.read(spark, root))


def run_player_chart_series(spark: SparkSession, root: str) -> DataFrame:
    return player_chart_series(LeagueData.read(spark, root))

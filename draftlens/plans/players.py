"""Player reports: annotated players, season totals, match points by grouping,
the best match rows per position and the points reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.operators.columns import column_statistics
from draftlens.operators.grouping import subset_aggregate
from draftlens.operators.intervals import mean_interval
from draftlens.operators.lineup import LINEUP_QUOTAS
from draftlens.sources.tables import LeagueData


def players_annotated(data: LeagueData) -> DataFrame:
    """Every player with his team's short name and name and his position code.

    Teams (20 per season) and positions (4) are dimension tables whose size
    the game fixes, so they are broadcast; every player row is kept.
    """

    def build() -> DataFrame:
        teams = data.teams.select(
            F.col("id").alias("team"),
            F.col("short_name").alias("team_short_name"),
            F.col("name").alias("team_name"),
        )
        types = data.element_types.select(
            F.col("id").alias("element_type"), F.col("singular_name_short").alias("position")
        )
        return (
            data.elements.join(F.broadcast(teams), "team", "left")
            .join(F.broadcast(types), "element_type", "left")
        )

    return data.derived("players_annotated", build)


def players_annotated_report(data: LeagueData) -> DataFrame:
    return players_annotated(data).select(
        "id", "web_name", "team", "element_type", "status", "total_points",
        "team_short_name", "team_name", "position",
    )


def player_totals(data: LeagueData) -> DataFrame:
    """Season totals by position, by team and by both, as grouping sets."""
    return subset_aggregate(
        players_annotated(data),
        ["position", "team_name"],
        [
            F.count(F.lit(1)).alias("players"),
            F.coalesce(F.sum("total_points"), F.lit(0)).cast("long").alias("total_points"),
            F.coalesce(F.sum("goals_scored"), F.lit(0)).cast("long").alias("goals_scored"),
            F.coalesce(F.sum("assists"), F.lit(0)).cast("long").alias("assists"),
        ],
    )


def points_by_team_position_event(data: LeagueData) -> DataFrame:
    """Match points over all seven non-empty subsets of team, position and gameweek."""
    players = players_annotated(data).select(
        F.col("id").alias("element"), "team_name", "position"
    )
    matches = data.player_history.join(players, "element")
    return subset_aggregate(
        matches,
        ["team_name", "position", "event"],
        [
            F.count(F.lit(1)).alias("matches"),
            F.sum("total_points").cast("long").alias("total_points"),
            F.sum("minutes").cast("long").alias("minutes"),
            F.sum("goals_scored").cast("long").alias("goals_scored"),
            F.sum("assists").cast("long").alias("assists"),
            F.coalesce(F.sum("bonus"), F.lit(0)).cast("long").alias("bonus"),
        ],
    )


def top_players_by_position(data: LeagueData) -> DataFrame:
    """Each gameweek's best match rows per position, up to the position's squad maximum.

    A ``row_number`` window per (gameweek, position) over the season's match
    history, ties broken by the lower history id; a player with two matches
    can take two places.
    """
    players = players_annotated(data).select(F.col("id").alias("element"), "position")
    matches = data.player_history.select("id", "element", "event", "total_points").join(
        players, "element"
    )
    limit = None
    for pos, (_, most) in LINEUP_QUOTAS.items():
        limit = (F.when if limit is None else limit.when)(F.col("position") == pos, F.lit(most))
    w = Window.partitionBy("event", "position").orderBy(F.col("total_points").desc(), "id")
    return (
        matches.withColumn("_k", limit)
        .where(F.col("_k").isNotNull())
        .withColumn("place", F.row_number().over(w))
        .where(F.col("place") <= F.col("_k"))
        .select("event", "position", "place", "id", "element", "total_points")
    )


def reconcile_points(data: LeagueData) -> DataFrame:
    """Published totals that disagree with the rows they summarise.

    'player': a player's published season total against the sum of his
    match points. 'manager': each published running total against the sum
    of that entry's weekly points up to and including the gameweek.
    """
    match_sums = data.player_history.groupBy("element").agg(
        F.sum("total_points").cast("long").alias("computed")
    )
    players = (
        data.elements.select(F.col("id").alias("element"), "total_points")
        .join(match_sums, "element", "left")
        .select(
            F.lit("player").alias("check"),
            F.col("element").alias("subject"),
            F.lit(None).cast("int").alias("event"),
            F.col("total_points").cast("long").alias("published"),
            F.coalesce(F.col("computed"), F.lit(0)).cast("long").alias("computed"),
        )
    )
    history = data.manager_history.dropDuplicates()
    upto = Window.partitionBy("entry").orderBy("event").rangeBetween(Window.unboundedPreceding, 0)
    managers = history.select(
        F.lit("manager").alias("check"),
        F.col("entry").alias("subject"),
        "event",
        F.col("total_points").cast("long").alias("published"),
        F.sum("points").over(upto).cast("long").alias("computed"),
    )
    both = players.unionByName(managers)
    return both.where(~F.col("published").eqNullSafe(F.col("computed")))


def run_players_annotated(spark: SparkSession, root: str) -> DataFrame:
    return players_annotated_report(LeagueData.read(spark, root))


def run_player_totals(spark: SparkSession, root: str) -> DataFrame:
    return player_totals(LeagueData.read(spark, root))


def run_points_by_team_position_event(spark: SparkSession, root: str) -> DataFrame:
    return points_by_team_position_event(LeagueData.read(spark, root))


def run_top_players_by_position(spark: SparkSession, root: str) -> DataFrame:
    return top_players_by_position(LeagueData.read(spark, root))


def run_reconcile_points(spark: SparkSession, root: str) -> DataFrame:
    return reconcile_points(LeagueData.read(spark, root))


def position_points_interval(data: LeagueData) -> DataFrame:
    """Average match points per position and gameweek, with the 95 percent interval a chart draws around it."""
    players = players_annotated(data).where("position is not null").select(F.col("id").alias("element"), "position")
    matches = data.player_history.select("element", "event", "total_points").join(players, "element")
    found = mean_interval(matches, ["position", "event"], "total_points")
    return found.select("position", "event", F.col("n").alias("matches"), F.col("mean").alias("mean_points"), "low", "high")


def run_position_points_interval(spark: SparkSession, root: str) -> DataFrame:
    return position_points_interval(LeagueData.read(spark, root))


def player_stats_all_columns(data: LeagueData) -> DataFrame:
    """Statistics of every column of the player table by position, by team and by both, whatever columns there are."""
    teams = data.teams.select("id", "name")
    types = data.element_types.select("id", "singular_name_short")
    lookup = lambda table: F.create_map(*(F.lit(value) for row in table.collect() for value in row))
    keys = {"position": lookup(types)[F.col("element_type")], "team_name": lookup(teams)[F.col("team")]}
    return column_statistics(data.elements, keys)


def run_player_stats_all_columns(spark: SparkSession, root: str) -> DataFrame:
    return player_stats_all_columns(LeagueData.read(spark, root))

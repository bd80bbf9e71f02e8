"""Ownership reports: match rows with their owners, squad totals, position
order, ownership share across leagues, ownership spells and current owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.operators.series import consecutive_runs, tasks_for
from draftlens.plans.players import players_annotated
from draftlens.plans.squads import (
    SQUADS_PER_TASK,
    entries,
    history_rows,
    latest_squads,
    league_events,
    league_picks,
    owned_match_rows,
    ownership_rows,
    unowned_match_rows,
)
from draftlens.plans.transfers import ACCEPTED, league_transactions
from draftlens.sources.tables import LeagueData


def _player_labels(data: LeagueData) -> DataFrame:
    return players_annotated(data).select(
        F.col("id").alias("element"), "team_short_name", "position", "web_name",
        F.col("total_points").alias("current_points"),
    )


def ownership_history(data: LeagueData) -> DataFrame:
    """Every match row of every known player in every league, with owner and starter flag."""

    def build() -> DataFrame:
        return ownership_rows(data).join(_player_labels(data), "element").select(
            "league_id", "id", "element", "event", "total_points", "manager", "started",
            "team_short_name", "position", "web_name", "current_points",
        )

    return data.derived("ownership_history", build)


def unowned_history(data: LeagueData) -> DataFrame:
    """The rows of ownership_history without an owner."""

    def build() -> DataFrame:
        return unowned_match_rows(data, history_rows(data)).join(_player_labels(data), "element").select(
            "league_id", "id", "element", "event", "total_points", "web_name", "position",
        )

    return data.derived("unowned_history", build)


def owned_history(data: LeagueData) -> DataFrame:
    """The owned part of ownership_history, built without the league-by-match product."""

    def build() -> DataFrame:
        return (
            owned_match_rows(data)
            .drop("position")
            .join(_player_labels(data), "element")
            .select(
                "league_id", "id", "element", "event", "total_points",
                F.col("entry").alias("manager"), "started",
                "team_short_name", "position", "web_name", "current_points",
            )
        )

    return data.derived("owned_history", build)


_TOTALS = ["matches", "total_points", "minutes"]


def squad_totals(data: LeagueData) -> DataFrame:
    """Match points of benched, started and all rows by owner, by gameweek and by both.

    Owned rows are summed per squad first and then tagged with their sets ('all'
    plus 'started' or 'bench'). An owner's squads stay in one task. Unowned rows only
    count in the 'all' by-gameweek totals, which are computed without building the
    league-by-match product: per league and gameweek they are the whole
    gameweek's matches, plus owned rows, minus the distinct owned matches.
    """
    owned = owned_match_rows(data).withColumnRenamed("entry", "manager")
    added = [F.sum(name).alias(name) for name in _TOTALS]
    squads = owned.groupBy("league_id", "manager", "event", "started").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("total_points").alias("total_points"), F.sum("minutes").alias("minutes")
    )
    row_sets = F.explode(F.array(F.lit("all"), F.when(F.col("started"), "started").otherwise("bench")))
    tagged = squads.withColumn("row_set", row_sets).groupBy("row_set", "league_id", "manager", "event").agg(*added)
    week = lambda grouping, event: F.struct(F.lit(grouping).alias("grouping"), event.alias("event"), *_TOTALS)
    seasons = tagged.groupBy("row_set", "league_id", "manager").agg(
        F.collect_list(week("manager_event", F.col("event"))).alias("weeks"), *added
    )
    season = week("manager", F.lit(None).cast(owned.schema["event"].dataType))
    by_manager = seasons.select("row_set", "league_id", "manager", F.inline(F.array_append("weeks", season)))
    by_event = tagged.where("row_set != 'all'").groupBy("row_set", "league_id", "event").agg(*added).withColumn("grouping", F.lit("event"))
    by_owner = by_manager.unionByName(by_event, allowMissingColumns=True)

    history = history_rows(data)
    whole = history.groupBy("event").agg(
        F.count(F.lit(1)).alias("h_matches"),
        F.sum("total_points").alias("h_points"),
        F.sum("minutes").alias("h_minutes"),
    )
    # Each match with its owners but the first, who count on top of the whole gameweek.
    again = lambda name: F.coalesce(F.sum(name), F.lit(0)) - F.coalesce(F.first(name), F.lit(0))
    with_owner = (
        owned.repartition(tasks_for(data.gw_squads, SQUADS_PER_TASK), "league_id", "event")
        .groupBy("league_id", "event", "id")
        .agg((F.count(F.lit(1)) - 1).alias("matches"), again("total_points").alias("points"), again("minutes").alias("minutes"))
        .groupBy("league_id", "event")
        .agg(*(F.sum(name).alias(f"o_{name}") for name in ("matches", "points", "minutes")))
    )
    grid = league_events(data, history).join(whole, "event")
    all_by_event = grid.join(with_owner, ["league_id", "event"], "left")

    def total(kind: str):
        h, o = (F.coalesce(F.col(f"{p}_{kind}"), F.lit(0)) for p in ("h", "o"))
        return (h + o).cast("long")

    all_rows = all_by_event.select(
        F.lit("all").alias("row_set"), F.lit("event").alias("grouping"), "league_id",
        F.lit(None).cast("long").alias("manager"), "event",
        total("matches").alias("matches"), total("points").alias("total_points"),
        total("minutes").alias("minutes"),
    )
    return by_owner.select(
        "row_set", "grouping", "league_id", "manager", "event",
        F.col("matches").cast("long").alias("matches"), "total_points", "minutes",
    ).unionByName(all_rows)


def squad_position_order(data: LeagueData) -> DataFrame:
    """Each owned squad's match rows numbered within their position by points, then history id."""
    w = Window.partitionBy("league_id", "manager", "event", "position").orderBy(
        F.col("total_points").desc(), F.col("id").asc()
    )
    return owned_history(data).select(
        "league_id", "id", "manager", "event", "position", "element", "total_points",
        F.row_number().over(w).alias("position_order"),
    )


def ownership_share(data: LeagueData) -> DataFrame:
    """Share of leagues owning, and starting, each player in each gameweek.

    Picks of a league's gameweek meet in one task, which leaves a row per player.
    """
    squads = latest_squads(data).select("manager", "event").join(
        data.league_entries.select(F.col("entry_id").alias("manager"), "league_id"), "manager"
    )
    leagues = squads.groupBy("event").agg(F.count_distinct("league_id").alias("leagues"))
    picks = league_picks(data).repartition(tasks_for(data.gw_squads, SQUADS_PER_TASK), "league_id", "event")
    by_league = picks.where("league_id is not null").groupBy("league_id", "event", "element").agg(F.bool_or("started").alias("started"))
    owned = by_league.groupBy("event", "element").agg(
        F.count("*").alias("owned_leagues"), F.count_if("started").alias("started_leagues")
    )
    out = owned.join(leagues, "event")
    return out.select(
        "event", "element",
        F.col("owned_leagues").cast("long").alias("owned_leagues"),
        F.col("started_leagues").cast("long").alias("started_leagues"),
        F.col("leagues").cast("long").alias("leagues"),
        (F.col("owned_leagues") / F.col("leagues")).alias("owned_share"),
        (F.col("started_leagues") / F.col("leagues")).alias("started_share"),
    )


def ownership_spells(data: LeagueData) -> DataFrame:
    """Unbroken runs of consecutive gameweeks in which one entry held a player."""
    holdings = league_picks(data).select("league_id", "element", "entry", "event").distinct()
    runs = consecutive_runs(
        holdings, ["league_id", "element", "entry"], "event", "first_event", "last_event"
    )
    return runs.select(
        "league_id", "element", "entry",
        F.col("first_event").cast("int").alias("first_event"),
        F.col("last_event").cast("int").alias("last_event"),
        (F.col("last_event") - F.col("first_event") + 1).cast("int").alias("gameweeks"),
    )


def current_ownership(data: LeagueData) -> DataFrame:
    """Each player's owner in each league at the latest gameweek of the match history.

    Only the latest gameweek's matches are paired with the leagues, so the
    product stays one gameweek wide.
    """
    return data.derived("current_ownership", lambda: _current_ownership(data))


def _current_ownership(data: LeagueData) -> DataFrame:
    history = history_rows(data)
    last = history.select(F.max("event")).scalar()
    latest = history.where(F.col("event") == last)
    known = data.elements.select(F.col("id").alias("element"))
    rows = ownership_rows(data, latest).join(known, "element")
    first = rows.groupBy("league_id", "element", "event").agg(
        F.min(F.struct("id", F.col("manager").alias("owner_entry"))).alias("_first")
    )
    names = entries(data).select(F.col("entry").alias("owner_entry"), F.col("manager").alias("owner"))
    return (
        first.select("league_id", "element", "event", "_first.owner_entry")
        .join(names, "owner_entry", "left")
        .select("league_id", "element", "event", "owner_entry", "owner")
    )


def run_ownership_history(spark: SparkSession, root: str) -> DataFrame:
    return ownership_history(LeagueData.read(spark, root))


def run_squad_totals(spark: SparkSession, root: str) -> DataFrame:
    return squad_totals(LeagueData.read(spark, root))


def run_squad_position_order(spark: SparkSession, root: str) -> DataFrame:
    return squad_position_order(LeagueData.read(spark, root))


def run_ownership_share(spark: SparkSession, root: str) -> DataFrame:
    return ownership_share(LeagueData.read(spark, root))


def run_ownership_spells(spark: SparkSession, root: str) -> DataFrame:
    return ownership_spells(LeagueData.read(spark, root))


def run_current_ownership(spark: SparkSession, root: str) -> DataFrame:
    return current_ownership(LeagueData.read(spark, root))


def transfer_hindsight(data: LeagueData) -> DataFrame:
    """For each accepted move: the incoming player's points while the entry kept
    him, against what the outgoing player scored over the same gameweeks.

    The holding is the ownership spell of the incoming player by that entry
    that contains the move's gameweek (none if the squads never show him
    then). Spells are few per (league, player, entry), so that range condition is
    a filter after a bounded equi-join. A player's season of matches is one row,
    and each move looks up two of them.
    """
    moves = league_transactions(data).where(F.col("result") == F.lit(ACCEPTED)).select(
        "id", "league_id", "entry", "event", "element_in", "element_out"
    )
    spells = ownership_spells(data).select(
        "league_id", F.col("element").alias("element_in"), "entry", "first_event", "last_event"
    )
    contains = (F.col("first_event") <= F.col("event")) & (F.col("event") <= F.col("last_event"))
    held = (
        moves.join(spells, ["league_id", "element_in", "entry"], "left")
        .groupBy("id", "league_id", "entry", "event", "element_in", "element_out")
        .agg(F.max(F.when(contains, F.col("last_event"))).alias("held_until"))
    )
    matches = data.player_history.groupBy("element").agg(F.collect_list(F.struct("event", "total_points")).alias("_matches"))

    def with_points(moves: DataFrame, side: str, name: str) -> DataFrame:
        """Add the points that the player in ``side`` scored from the move until the holding ended."""
        within = F.filter("_matches", lambda m: (m["event"] >= F.col("event")) & (m["event"] <= F.col("held_until")))
        total = F.aggregate(within, F.lit(0).cast("long"), lambda sum_, m: sum_ + F.coalesce(m["total_points"], F.lit(0)))
        found = moves.join(matches.withColumnRenamed("element", side), side, "left")
        return found.withColumn(name, F.coalesce(total, F.lit(0).cast("long"))).drop("_matches")

    out = with_points(with_points(held, "element_in", "points_in"), "element_out", "points_out")
    pin, pout = F.col("points_in"), F.col("points_out")
    return out.select(
        "id", "league_id", "entry", "event", "element_in", "element_out",
        F.col("held_until").cast("int").alias("held_until"),
        F.coalesce(F.col("held_until") - F.col("event") + 1, F.lit(0)).cast("int").alias("gameweeks_held"),
        pin, pout, (pin - pout).alias("gain"),
    )


def run_transfer_hindsight(spark: SparkSession, root: str) -> DataFrame:
    return transfer_hindsight(LeagueData.read(spark, root))

"""Squads and ownership: who had which player in which gameweek, per league.

A squad is the picks list of the latest fetch of a manager's team for a
gameweek; earlier fetches (taken before automatic substitutions) are ignored.
Every frame here is memoised on the ``LeagueData`` it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions.scalar import is_starter
from draftlens.operators.itemsets import frequent_sets
from draftlens.operators.series import dealt_by, latest_per_key, tasks_for
from draftlens.session import run_dir
from draftlens.sources.tables import LeagueData

#: About half a million match rows, at a season's 26,000.
LEAGUES_PER_TASK = 20
#: About 750,000 picks.
SQUADS_PER_TASK = 50_000


def latest_squads(data: LeagueData) -> DataFrame:
    """One row per (manager, event): the latest fetch's ``fetched_at`` and picks.

    A manager's squads stay in one task, in few enough rows for those made of their picks.
    """

    def build() -> DataFrame:
        fetches = dealt_by(data.gw_squads, "manager", rows_per_task=SQUADS_PER_TASK)
        return latest_per_key(fetches, ["manager", "event"], "fetched_at", ["picks"])

    return data.derived("latest_squads", build)


def squad_picks(data: LeagueData) -> DataFrame:
    """One row per slot of each latest squad, with the ``played`` starter flag."""

    def build() -> DataFrame:
        return latest_squads(data).select(
            "manager", "event", "fetched_at", F.inline("picks")
        ).withColumn("played", is_starter("position"))

    return data.derived("squad_picks", build)


def entries(data: LeagueData) -> DataFrame:
    """League entries keyed by entry id, with the short name as ``manager``."""
    return data.league_entries.select(
        F.col("entry_id").alias("entry"), "league_id", F.col("short_name").alias("manager")
    )


def league_squads(data: LeagueData) -> DataFrame:
    """Latest squads of league entries: league_id, entry, event and picks."""

    def build() -> DataFrame:
        known = data.league_entries.select(F.col("entry_id").alias("manager"), "league_id")
        return latest_squads(data).select("manager", "event", "picks").join(known, "manager").select(
            "league_id", F.col("manager").alias("entry"), "event", "picks"
        )

    return data.derived("league_squads", build)


def league_picks(data: LeagueData) -> DataFrame:
    """Picks of league entries: league_id, entry, event, element, position, started.

    The join to league entries runs on whole squads (one row per manager and
    gameweek) before the picks are exploded, so fifteen times fewer rows
    cross the shuffle.
    """

    def build() -> DataFrame:
        return league_squads(data).select("league_id", "entry", "event", F.inline("picks")).select(
            "league_id", "entry", "event", "element", "position",
            is_starter("position").alias("started"),
        )

    return data.derived("league_picks", build)


def history_rows(data: LeagueData) -> DataFrame:
    return data.player_history.select(
        "id", "element", "event", "total_points", "minutes"
    )


def owned_match_rows(data: LeagueData) -> DataFrame:
    """Match rows of owned players: each pick joined to the player's matches that gameweek.

    A double gameweek gives two rows per pick. Match history is a season
    table of fixed size, so Spark broadcasts it and the picks are not
    shuffled for this join.
    """

    def build() -> DataFrame:
        return league_picks(data).join(history_rows(data), ["element", "event"])

    return data.derived("owned_match_rows", build)


def league_events(data: LeagueData, history: DataFrame) -> DataFrame:
    """Every league of league_entries with every gameweek from the first to the last of ``history``."""
    lo = history.select(F.min("event")).scalar()
    hi = history.select(F.max("event")).scalar()
    leagues = data.league_entries.select("league_id").distinct()
    return leagues.select("league_id", F.explode(F.sequence(lo, hi)).alias("event"))


def unowned_match_rows(data: LeagueData, history: DataFrame) -> DataFrame:
    """In every league, the rows of ``history`` whose player no entry listed that gameweek.

    Only squads are shuffled, to their league and gameweek, where the players they
    list are taken from all who played. The match rows, many times as many, are
    made last, from a season's history of fixed size that is broadcast. The number
    of tasks grows with the number of leagues.
    """
    week = ["league_id", "event"]
    tasks = max(
        int(data.spark.conf.get("spark.sql.shuffle.partitions")),
        data.league_entries.select("league_id").distinct().count() // LEAGUES_PER_TASK + 1,
    )
    played = F.broadcast(history.groupBy("event").agg(F.collect_set("element").alias("players")))
    squads = league_squads(data).join(played, "event", "left_semi").select(*week, "picks.element").repartition(tasks, *week)
    listed = squads.groupBy(*week).agg(F.flatten(F.collect_list("element")).alias("listed"))
    grid = league_events(data, history).repartition(tasks, *week).join(listed, week, "left").join(played, "event")
    free = F.when(F.col("listed").isNull(), F.col("players")).otherwise(F.array_except("players", "listed"))
    return grid.select(*week, F.explode(free).alias("element")).join(F.broadcast(history), ["element", "event"])


def ownership_rows(data: LeagueData, history: DataFrame | None = None) -> DataFrame:
    """Every match row in every league, with the owning entry that gameweek.

    Columns: league_id, id, element, event, total_points, minutes, manager
    (the owner's entry id) and started; both null when no entry of the
    league lists the player. A player listed by several entries gives one
    row each. Unowned rows are kept, so this has a row per league and match.
    """
    if history is None:
        return data.derived("ownership_rows", lambda: ownership_rows(data, history_rows(data)))
    matches = ["league_id", "id", "element", "event", "total_points", "minutes"]
    owned = league_picks(data).join(F.broadcast(history), ["element", "event"]).select(*matches, F.col("entry").alias("manager"), "started")
    return owned.unionByName(unowned_match_rows(data, history).select(*matches), allowMissingColumns=True)


def players_owned_together(data: LeagueData, least_share: float = 0.005) -> DataFrame:
    """Pairs and triples of players that squads often list together, over all leagues and gameweeks.

    Of a fetch, only its players are shuffled, once: the latest squads are written and then read for each count.
    """
    managers = data.league_entries.select(F.col("entry_id").alias("manager"))
    fetches = data.gw_squads.select("manager", "event", "fetched_at", F.col("picks.element").alias("players"))
    dealt = fetches.repartition(tasks_for(data.gw_squads, SQUADS_PER_TASK), "manager")
    path = run_dir(data.spark, "squads_together")
    latest_per_key(dealt, ["manager", "event"], "fetched_at", ["players"]).join(managers, "manager", "left_semi").select("players").write.parquet(path)
    squads = data.spark.read.parquet(path)
    found = frequent_sets(squads, "players", least_share)
    return found.select(*(F.col(f"item_{i}").alias(f"element_{i}") for i in (1, 2, 3)), F.col("baskets").alias("squads"), "share", "lift")


def missing_squads(data: LeagueData) -> DataFrame:
    """Every gameweek of a league entry without a squad, with the latest earlier one that has one (else 0)."""
    fetched = latest_squads(data).where(F.size("picks") > 0).select(F.col("manager").alias("entry"), "event", F.lit(True).alias("fetched"))
    played = data.manager_history.select("entry", "event").distinct()
    weeks = played.join(fetched, ["entry", "event"], "full").join(entries(data).select("entry", "league_id"), "entry")
    earlier = Window.partitionBy("entry").orderBy("event").rowsBetween(Window.unboundedPreceding, -1)
    base = F.last(F.when(F.col("fetched"), F.col("event")), ignorenulls=True).over(earlier)
    return weeks.withColumn("base_event", F.coalesce(base, F.lit(0))).where("fetched is null").drop("fetched")


def fill_missing_squads(data: LeagueData) -> DataFrame:
    """The players of squads that were never fetched, rebuilt from the last known squad and the moves since.

    Without an earlier squad, the draft is the base, as gameweek 0. A player belongs
    to the squad if the base lists him and accepted transactions have brought him in
    as often as they sent him away since, or brought him in once more.
    """
    missing = missing_squads(data)
    squads = latest_squads(data).select(F.col("manager").alias("entry"), F.col("event").alias("base_event"), F.explode("picks.element").alias("element"))
    drafted = data.draft_choices.select("entry", F.lit(0).alias("base_event"), "element")
    based = missing.join(squads.unionByName(drafted).distinct(), ["entry", "base_event"]).withColumn("change", F.lit(1))

    accepted = data.transactions.where("result = 'a'").dropDuplicates(["id"])
    sides = F.array(F.struct(F.col("element_in").alias("element"), F.lit(1).alias("change")), F.struct(F.col("element_out").alias("element"), F.lit(-1).alias("change")))
    moves = accepted.select("entry", F.col("event").alias("moved"), F.inline(sides))
    since = missing.join(moves, "entry").where("moved > base_event and moved <= event").drop("moved")
    return (
        based.unionByName(since)
        .where("element is not null")
        .groupBy("league_id", "entry", "event", "element", "base_event")
        .agg(F.sum("change").alias("listed"))
        .where("listed >= 1")
        .select("league_id", "entry", "event", "element", "base_event")
    )


def run_players_owned_together(spark: SparkSession, root: str) -> DataFrame:
    return players_owned_together(LeagueData.read(spark, root))


def run_fill_missing_squads(spark: SparkSession, root: str) -> DataFrame:
    """Write the rebuilt squads and return them."""
    path = run_dir(spark, "missing_squads")
    fill_missing_squads(LeagueData.read(spark, root)).write.parquet(path)
    return spark.read.parquet(path)

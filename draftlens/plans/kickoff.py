"""Ownership as it could be told when each match kicked off."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.sources.tables import LeagueData


def known_squads(data: LeagueData) -> DataFrame:
    """For every squad fetch of a league entry, the time during which it was the entry's known squad.

    The known squad is the one of the latest gameweek fetched so far, and of that
    gameweek the latest fetch. A fetch counts only after its own time, ``fetched_at``,
    and until the next fetch of that or a later gameweek, ``until`` (null if none).
    Fetches of an earlier gameweek than one already known are left out.
    """
    entries = data.league_entries.select(F.col("entry_id").alias("manager"), "league_id")
    by_time = data.gw_squads.groupBy("manager", "fetched_at").agg(F.max_by(F.struct("event", "picks"), "event").alias("squad"))
    in_order = Window.partitionBy("manager").orderBy("fetched_at")
    latest = F.max("squad.event").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    known = by_time.withColumn("latest", latest).where(F.col("squad.event") == F.col("latest"))
    known = known.withColumn("until", F.lead("fetched_at").over(in_order))
    return known.join(entries, "manager").select("league_id", F.col("manager").alias("entry"), "squad.*", "fetched_at", "until")


def owner_at_kickoff(data: LeagueData) -> DataFrame:
    """The owner of every player at the kickoff of each match, in each league that had one.

    An as-of join: each pick of a known squad meets the player's matches that kicked
    off while the squad was known. A match row has few columns and a season about
    26,000 of them, which Spark broadcasts by their measured size; picks then stay
    where they are, however many leagues own the busiest player. If several entries
    of a league list him, the latest gameweek wins, then the latest fetch, then the
    smallest entry.
    """
    picks = known_squads(data).select(
        "league_id", "entry", F.col("event").alias("squad_event"), "fetched_at", "until", F.explode("picks.element").alias("element")
    )
    matches = data.player_history.select("id", "element", "event", "kickoff_time")
    during = (F.col("kickoff_time") > F.col("fetched_at")) & (F.col("until").isNull() | (F.col("kickoff_time") <= F.col("until")))
    newest = F.struct("squad_event", "fetched_at", (-F.col("entry")).alias("_order"), "entry", "element", "event")
    owners = picks.join(matches, "element").where(during).groupBy("id", "league_id").agg(F.max(newest).alias("o"))
    return owners.select("id", "league_id", "o.element", "o.event", "o.entry", "o.squad_event", "o.fetched_at")


def run_owner_at_kickoff(spark: SparkSession, root: str) -> DataFrame:
    return owner_at_kickoff(LeagueData.read(spark, root))

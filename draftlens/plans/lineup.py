"""Best possible lineups: the eleven match rows each squad could have started,
and the points lost by the lineup actually chosen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.lineup import quota_top_k
from draftlens.plans.ownership import owned_history, unowned_history
from draftlens.plans.squads import entries
from draftlens.sources.tables import LeagueData

_COLUMNS = [
    "league_id", "id", "element", "event", "total_points", "entry", "manager",
    "started", "position", "web_name", "ideal",
]


def ideal_owned_rows(data: LeagueData, compat: bool = False) -> DataFrame:
    """Owned match rows with ``ideal``: in the squad's best eleven under the position quotas.

    Each squad and gameweek is one small window partition. Unowned rows are
    kept out of the windows; they would all share a null owner and pile
    into one partition.
    """

    def build() -> DataFrame:
        owned = owned_history(data).withColumnRenamed("manager", "entry")
        chosen = quota_top_k(
            owned, ["league_id", "entry", "event"], "position", "total_points", "id",
            compat=compat,
        )
        names = entries(data).select("entry", "manager")
        return chosen.join(names, "entry", "left").select(*_COLUMNS)

    return data.derived(("ideal_owned_rows", compat), build)


def ideal_lineup(data: LeagueData, compat: bool = False) -> DataFrame:
    """Every ownership row with ``ideal``; null for unowned rows."""
    unowned = unowned_history(data).select("league_id", "id", "element", "event", "total_points", "position", "web_name")
    return ideal_owned_rows(data, compat).unionByName(unowned, allowMissingColumns=True)


def lineup_efficiency(data: LeagueData) -> DataFrame:
    """Starters' points against the best lineup's points per entry and gameweek."""
    rows = ideal_owned_rows(data)
    out = rows.groupBy("league_id", "entry", "event").agg(
        F.coalesce(F.sum(F.when(F.col("started"), F.col("total_points"))), F.lit(0))
        .cast("long").alias("started_points"),
        F.coalesce(F.sum(F.when(F.col("ideal"), F.col("total_points"))), F.lit(0))
        .cast("long").alias("ideal_points"),
        F.count_if(F.col("ideal")).cast("long").alias("ideal_rows"),
    )
    return out.select(
        "league_id", "entry", "event", "started_points", "ideal_points",
        (F.col("ideal_points") - F.col("started_points")).alias("lost_points"),
        "ideal_rows",
    )


def run_ideal_lineup(spark: SparkSession, root: str) -> DataFrame:
    return ideal_lineup(LeagueData.read(spark, root))


def run_ideal_lineup_compat(spark: SparkSession, root: str) -> DataFrame:
    return ideal_lineup(LeagueData.read(spark, root), compat=True)


def run_lineup_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return lineup_efficiency(LeagueData.read(spark, root))

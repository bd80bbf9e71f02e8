"""Draft review: each initial pick with the player's season points and current
owner, and totals per drafting manager and per draft round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.rank import average_rank
from draftlens.plans.ownership import current_ownership
from draftlens.plans.squads import entries
from draftlens.sources.tables import LeagueData


def draft_picks_annotated(data: LeagueData) -> DataFrame:
    """Each draft choice with player name, season points and their rank, and owners."""

    def build() -> DataFrame:
        players = data.elements.select(
            F.col("id").alias("element"), F.col("web_name").alias("player"),
            F.col("total_points").alias("current_points"),
        )
        choices = data.draft_choices.select(
            "id", "league", "entry", "element", "round", "pick", "was_auto", "player_last_name"
        ).join(players, "element", "left")
        ranked = average_rank(choices, "current_points", ["league"], "current_points_rank")
        original = entries(data).select("entry", F.col("manager").alias("original_owner"))
        current = current_ownership(data).select(
            F.col("league_id").alias("league"), "element", F.col("owner").alias("current_owner")
        )
        return (
            ranked.join(original, "entry", "left")
            .join(current, ["league", "element"], "left")
            .select(
                "id", "league", "entry", "element", "round", "pick", "was_auto",
                "player_last_name", "player", "current_points", "current_points_rank",
                "original_owner", "current_owner",
            )
        )

    return data.derived("draft_picks_annotated", build)


def _draft_totals() -> list:
    return [
        F.count(F.lit(1)).alias("picks"),
        F.count_if(F.col("was_auto")).alias("auto_picks"),
        F.coalesce(F.sum("current_points"), F.lit(0)).cast("long").alias("current_points"),
        F.coalesce(F.sum("current_points_rank"), F.lit(0.0)).alias("current_points_rank"),
    ]


def draft_by_manager(data: LeagueData) -> DataFrame:
    """Draft totals per drafting entry; the surname is a label, so namesakes stay apart."""
    out = draft_picks_annotated(data).groupBy("league", "entry").agg(
        F.mode("player_last_name", deterministic=True).alias("player_last_name"),
        F.sum("round").cast("long").alias("round_sum"),
        *_draft_totals(),
    )
    return out.select(
        "league", "entry", "player_last_name", F.col("picks").cast("long").alias("picks"),
        "round_sum", F.col("auto_picks").cast("long").alias("auto_picks"),
        "current_points", "current_points_rank",
    )


def draft_by_round(data: LeagueData) -> DataFrame:
    """Draft totals per round within each league."""
    out = draft_picks_annotated(data).groupBy("league", "round").agg(*_draft_totals())
    return out.select(
        "league", "round", F.col("picks").cast("long").alias("picks"),
        F.col("auto_picks").cast("long").alias("auto_picks"),
        "current_points", "current_points_rank",
    )


def run_draft_picks_annotated(spark: SparkSession, root: str) -> DataFrame:
    return draft_picks_annotated(LeagueData.read(spark, root))


def run_draft_by_manager(spark: SparkSession, root: str) -> DataFrame:
    return draft_by_manager(LeagueData.read(spark, root))


def run_draft_by_round(spark: SparkSession, root: str) -> DataFrame:
    return draft_by_round(LeagueData.read(spark, root))

"""Documents of a full crawl: league documents and squads unpacked, and what is still missing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.session import run_dir
from draftlens.sources import payloads as P
from draftlens.sources.ingest import SEASON_GAMEWEEKS
from draftlens.sources.sinks import read_table, write_table
from draftlens.sources.tables import LeagueData

_LEAGUE_ENDPOINTS = ["draft/league/transactions", "league/details", "draft/choices"]
_SQUAD_SECTIONS = ["picks", "subs"]


def _number(pattern: str, group: int = 1) -> Column:
    """A number in the file name, or null."""
    return F.regexp_extract("file_name", pattern, group).try_cast("bigint")


def league_payload_items(payloads: DataFrame) -> DataFrame:
    """Items of all accepted league documents and weekly squads, tagged with their request.

    Every list or object of a league document is a section; of a squad only the
    picks and substitutions are. A list gives a row per item, numbered from 1 in
    ``seq``, an object one row. ``item`` is its JSON text and ``id`` its integer id.
    """
    wanted = payloads.where(F.col("endpoint").isin([*_LEAGUE_ENDPOINTS, "entry/event"]))
    accepted = P.parsed(wanted).where(P.is_accepted(P.CRAWL_KEYS))
    sections = accepted.select("file_name", "endpoint", "league_id", F.explode("_top").alias("section", "_value")).where(
        (F.col("endpoint") != "entry/event") | F.col("section").isin(_SQUAD_SECTIONS)
    )
    as_list = F.try_variant_get("_value", "$", "array<variant>")
    as_object = F.try_variant_get("_value", "$", "map<string,variant>")
    items = F.when(as_list.isNotNull(), as_list).when(as_object.isNotNull(), F.array("_value"))
    squad = r"^entry/(\d+)/event/(\d+)/"
    own_id = F.try_variant_get("_item", "$.id", "variant")
    return sections.select("*", F.posexplode(items).alias("_at", "_item")).select(
        "file_name",
        "section",
        (F.col("_at") + 1).alias("seq"),
        "league_id",
        _number(squad).alias("manager"),
        _number(squad, 2).cast("int").alias("event"),
        F.when(F.schema_of_variant(own_id) == "BIGINT", F.try_variant_get("_item", "$.id", "bigint")).alias("id"),
        F.to_json("_item").alias("item"),
    )


def missing_payloads(payloads: DataFrame, gameweeks: int = SEASON_GAMEWEEKS) -> DataFrame:
    """Every request a full crawl needs for which no usable document has landed.

    The newest usable documents say what to expect: the game status the current
    gameweek, the bootstrap document the players, each league's details its
    entries. ``rejected`` counts the unusable documents that landed for a request.
    """
    read = P.parsed(payloads).withColumn("_ok", P.is_accepted(P.CRAWL_KEYS))
    newest = F.struct("fetched_at", "file_name")

    def latest(endpoint: str, path: str, kind: str, *keys: str) -> DataFrame:
        own = read.where(F.col("_ok") & (F.col("endpoint") == endpoint))
        return own.groupBy(*keys).agg(F.max_by(F.try_variant_get("_v", path, kind), newest).alias("found"))

    league = _number(r"^league/(\d+)/details/")
    current = latest("game", "$.current_event", "int").select("found").scalar()
    players = latest("bootstrap-static", "$.elements", "array<struct<id bigint>>").select(F.array_max("found.id").alias("last"))
    leagues = (
        read.where(F.col("_ok") & (F.col("endpoint") == "league/details"))
        .groupBy(league.alias("id"))
        .agg(F.max_by(F.try_variant_get("_v", "$.league_entries", "array<struct<entry_id bigint>>"), newest).alias("entries"))
    )
    entries = leagues.select(F.explode("entries.entry_id").alias("id")).where("id is not null").distinct()
    up_to = lambda last, last_type: F.when(last >= 1, F.sequence(F.lit(1).cast(last_type), last.cast(last_type)))
    no_event = F.lit(None).cast("int").alias("event")
    expected = [
        players.select(F.lit("element-summary").alias("endpoint"), F.explode(up_to(F.col("last"), "bigint")).alias("id"), no_event),
        payloads.sparkSession.range(1, gameweeks + 1).select(
            F.lit("event/live").alias("endpoint"), F.lit(None).cast("bigint").alias("id"), F.col("id").cast("int").alias("event")
        ),
        *(leagues.select(F.lit(name).alias("endpoint"), "id", no_event) for name in ("draft/league/transactions", "draft/choices")),
        entries.select(F.lit("entry/history").alias("endpoint"), "id", no_event),
        entries.select(F.lit("entry/event").alias("endpoint"), "id", F.explode(up_to(current, "int")).alias("event")),
    ]
    is_live = F.col("endpoint") == "event/live"
    landed = (
        read.select(
            "endpoint",
            F.when(~is_live, _number(r"^[a-z/-]+/(\d+)/")).alias("id"),
            F.when(is_live, _number(r"^event/(\d+)/")).otherwise(_number(r"^entry/\d+/event/(\d+)/")).cast("int").alias("event"),
            "_ok",
        )
        .groupBy("endpoint", "id", "event")
        .agg(F.bool_or("_ok").alias("usable"), F.count("*").alias("n"))
    )
    wanted, got = reduce(DataFrame.unionByName, expected).alias("w"), landed.alias("g")
    same = [F.col(f"w.{key}").eqNullSafe(F.col(f"g.{key}")) for key in ("endpoint", "id", "event")]
    return wanted.join(got, same, "left").where(~F.coalesce("usable", F.lit(False))).select(
        "w.endpoint", "w.id", "w.event", F.coalesce("n", F.lit(0)).cast("bigint").alias("rejected")
    )


def run_ingest_league_payloads(spark: SparkSession, root: str) -> DataFrame:
    """League documents and squads, each section written as its own table."""
    items = league_payload_items(LeagueData.read(spark, root).season_payloads)
    path = f"{run_dir(spark, 'league_payloads')}/sections"
    write_table(items, path, partition_by=["section"])
    return read_table(spark, path, items.schema).select(items.columns)


def run_missing_payloads(spark: SparkSession, root: str) -> DataFrame:
    return missing_payloads(LeagueData.read(spark, root).season_payloads)

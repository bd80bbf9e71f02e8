"""From landed documents alone to the weekly manager report, as one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.scalar import STARTING_SLOTS
from draftlens.plans.transfers import ACCEPTED
from draftlens.session import run_dir
from draftlens.sources.payloads import CRAWL_KEYS, split_payloads
from draftlens.sources.sinks import read_table, write_archive, write_table
from draftlens.sources.tables import LeagueData

#: Where each table comes from: endpoint, its list, and the typed fields of an item.
SECTIONS = {
    "players": ("bootstrap-static", "elements", "id bigint, web_name string, team int, element_type int, status string, total_points int"),
    "teams": ("bootstrap-static", "teams", "id int, name string, short_name string"),
    "matches": ("element-summary", "history", "id bigint, fixture bigint, event int, minutes int, total_points int"),
    "league_entries": ("league/details", "league_entries", "entry_id bigint, id bigint, entry_name string, short_name string, waiver_pick int"),
    "draft_choices": ("draft/choices", "choices", "id bigint, element bigint, entry bigint, round int, pick int, was_auto boolean, choice_time string"),
    "transactions": (
        "draft/league/transactions", "transactions",
        "id bigint, entry bigint, event int, element_in bigint, element_out bigint, kind string, result string, added string",
    ),
    "squads": ("entry/event", "picks", "element bigint, position int, multiplier int, is_captain boolean, is_vice_captain boolean"),
    "substitutions": ("entry/event", "subs", "element_in bigint, element_out bigint"),
    "manager_history": ("entry/history", "history", "event int, points int, total_points int"),
}


def unpack_season(payloads: DataFrame, out: str) -> dict[str, DataFrame]:
    """Archive usable documents, set the others aside with a reason, and write every table of ``SECTIONS``.

    Only the newest usable document of a request is unpacked. Rows carry the
    player, league or entry of their request in ``request_id`` and, for squads,
    its gameweek in ``request_event``.
    """
    spark = payloads.sparkSession
    accepted, rejected = split_payloads(payloads, CRAWL_KEYS)
    write_archive(accepted, f"{out}/archive")
    write_table(rejected, f"{out}/quarantine")
    number = lambda pattern: F.regexp_extract("request", pattern, 1).try_cast("bigint")
    newest = (
        accepted.groupBy("endpoint", F.regexp_replace("file_name", "/[^/]*$", "").alias("request"))
        .agg(F.max_by("body", F.struct("fetched_at", "file_name")).alias("body"))
        .select("endpoint", number(r"^[a-z/-]+/(\d+)").alias("request_id"), number(r"/event/(\d+)$").cast("int").alias("request_event"), "body")
    )
    write_table(newest, f"{out}/newest", partition_by=["endpoint"])
    newest = read_table(spark, f"{out}/newest", newest.schema)
    tables = {}
    for name, (endpoint, section, fields) in SECTIONS.items():
        items = F.try_variant_get(F.parse_json("body"), f"$.{section}", "array<variant>")
        rows = newest.where(F.col("endpoint") == endpoint).select("request_id", "request_event", F.explode(items).alias("item"))
        typed = [F.try_variant_get("item", f"$.{field}", kind).alias(field) for field, kind in (x.split() for x in fields.split(", "))]
        write_table(rows.select("request_id", "request_event", *typed), f"{out}/{name}")
        tables[name] = read_table(spark, f"{out}/{name}")
    return tables


def weekly_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Points, bench points and transfers of every league entry and gameweek; repeated items count once."""
    members = tables["league_entries"].select(
        F.col("request_id").alias("league_id"), F.col("entry_id").alias("entry"), F.col("short_name").alias("manager")
    ).dropDuplicates(["league_id", "entry"])
    weeks = tables["manager_history"].select(F.col("request_id").alias("entry"), "event", F.col("points").alias("gw_points"))
    benched = tables["squads"].where(F.col("position") > STARTING_SLOTS).select(
        F.col("request_id").alias("entry"), F.col("request_event").alias("event"), "element"
    )
    matches = tables["matches"].withColumnRenamed("request_id", "element").distinct()
    bench = benched.distinct().join(matches, ["element", "event"]).groupBy("entry", "event").agg(F.sum("total_points").alias("points_on_bench"))
    moves = tables["transactions"].dropDuplicates(["id"]).groupBy("entry", "event").agg(
        F.count("result").alias("attempted_transfers"), F.count_if(F.col("result") == ACCEPTED).alias("successful_transfers")
    )
    return (
        members.join(weeks.dropDuplicates(["entry", "event"]), "entry")
        .join(bench, ["entry", "event"], "left")
        .join(moves, ["entry", "event"], "left")
        .fillna(0, ["points_on_bench", "attempted_transfers", "successful_transfers"])
        .select("league_id", "entry", "event", "manager", "gw_points", "points_on_bench", "attempted_transfers", "successful_transfers")
    )


def run_season_from_payloads(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "season")
    write_table(weekly_report(unpack_season(LeagueData.read(spark, root).season_payloads, out)), f"{out}/report")
    return read_table(spark, f"{out}/report")

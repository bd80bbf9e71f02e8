"""The three stages as single jobs: land payloads, build league reports,
build chart tables. Each writes its tables under one output folder and
returns a small table describing what it wrote."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators.series import tasks_for
from draftlens.plans import charts, draft, lineup, managers, ownership, players, transfers
from draftlens.plans.squads import SQUADS_PER_TASK, latest_squads, owned_match_rows
from draftlens.session import run_dir
from draftlens.sources import payloads as P
from draftlens.sources.sinks import read_table, write_archive, write_table
from draftlens.sources.tables import LeagueData

# Endpoints the landing stage handles; the others belong to other ingest jobs.
LANDED_ENDPOINTS = ["league/element-status", "draft/league/trades", "pl/event-status", "game"]

# Tables of a stage that are written at the same time.
WRITTEN_AT_ONCE = 4


def _write_all(tables: dict[str, Callable[[], DataFrame]]) -> None:
    """Write tables that don't need each other to their paths, a few at a time.

    Spark runs the jobs side by side, so a table with few tasks left doesn't
    keep the other cores waiting. The first failure is raised once all have ended.
    """
    with ThreadPoolExecutor(WRITTEN_AT_ONCE) as pool:
        writes = [pool.submit(lambda path, build: write_table(build(), path), *table) for table in tables.items()]
    for write in writes:
        write.result()


def land_payloads(payloads: DataFrame, out: str) -> DataFrame:
    """Validate, archive, unpack and quarantine one batch of landed payloads.

    Writes ``archive`` (accepted payloads as JSON by endpoint),
    ``element_status``, ``trades`` (one row per trade), ``trade_items``,
    ``snapshots`` (game and event-status payloads, whole) and
    ``quarantine`` (rejects with their reason). The payloads are read and
    parsed once, into ``_shared/parsed`` with a folder per endpoint, and each
    table is built from the folders it needs. Returns one row per payload
    with whether it was accepted and how many table rows it yielded.
    """
    parsed = P.parsed(payloads.where(F.col("endpoint").isin(LANDED_ENDPOINTS))).drop("_top")
    write_table(parsed, f"{out}/_shared/parsed", ["endpoint"])
    mine = read_table(payloads.sparkSession, f"{out}/_shared/parsed", parsed.schema)
    accepted, rejected = P.split_payloads(mine)
    write_archive(accepted, f"{out}/archive")
    _write_all({
        f"{out}/element_status": lambda: P.element_status_rows(mine),
        f"{out}/trades": lambda: P.trade_rows(mine),
        f"{out}/trade_items": lambda: P.trade_item_rows(mine),
        f"{out}/snapshots": lambda: P.snapshot_rows(mine),
        f"{out}/quarantine": lambda: rejected,
    })

    def list_size(key: str):
        items = F.try_variant_get(F.col("_v"), f"$.{key}", "array<variant>")
        return F.coalesce(F.array_size(items), F.lit(0))

    counted = accepted.select(
        "file_name", "endpoint", "league_id", F.lit(True).alias("accepted"),
        F.when(F.col("endpoint") == "league/element-status", list_size("element_status"))
        .when(F.col("endpoint") == "draft/league/trades", list_size("trades"))
        .otherwise(F.lit(1))
        .cast("long")
        .alias("rows"),
    )
    refused = rejected.select(
        "file_name", "endpoint", "league_id", F.lit(False).alias("accepted"),
        F.lit(0).cast("long").alias("rows"),
    )
    return counted.unionByName(refused)


def run_land_payloads(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "landing")
    summary = land_payloads(LeagueData.read(spark, root).raw_payloads, out)
    write_table(summary, f"{out}/summary")
    return read_table(spark, f"{out}/summary")


def _pin(data: LeagueData, shared: dict[str, tuple]) -> None:
    """Write frames many reports share (path: key, report) and use the written tables from then on."""
    _write_all({path: partial(report, data) for path, (_, report) in shared.items()})
    for path, (key, _) in shared.items():
        data.use(key, read_table(data.spark, path))


def _written_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    parts = [
        read_table(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
        )
        for name, path in written.items()
    ]
    return reduce(DataFrame.unionByName, parts)


LEAGUE_REPORTS = {
    "players_annotated": players.players_annotated_report,
    "player_totals": players.player_totals,
    "ownership_history": ownership.ownership_history,
    "squad_totals": ownership.squad_totals,
    "transfers_annotated": transfers.transfers_annotated,
    "transfer_success": transfers.transfer_success,
    "waiver_summary": transfers.waiver_summary,
    "manager_summary": managers.manager_summary,
    "manager_summary_stats": managers.manager_summary_stats,
    "ideal_lineup": lineup.ideal_lineup,
    "current_ownership": ownership.current_ownership,
    "draft_picks_annotated": draft.draft_picks_annotated,
    "draft_by_manager": draft.draft_by_manager,
    "draft_by_round": draft.draft_by_round,
}


def build_league_reports(data: LeagueData, out: str) -> dict[str, str]:
    """Write every league report for all leagues in one run; returns report paths.

    Tables that feed several reports (the latest squads with their players'
    matches, the league transactions, and four of the reports themselves) are
    written first and read back: later reports start from those tables
    instead of recomputing them, and a lost executor only repeats work
    since the last written table.
    """
    written = {name: f"{out}/{name}" for name in LEAGUE_REPORTS}
    _pin(data, {
        f"{out}/_shared/latest_squads": ("latest_squads", latest_squads),
        f"{out}/_shared/league_transactions": ("league_transactions", transfers.league_transactions),
    })
    _pin(data, {
        f"{out}/_shared/owned_match_rows": ("owned_match_rows", owned_match_rows),
        written["manager_summary"]: (("manager_summary", False), managers.manager_summary),
        written["ownership_history"]: ("ownership_history", ownership.ownership_history),
        written["current_ownership"]: ("current_ownership", ownership.current_ownership),
    })
    # A written table has lost its order by owner; both steps that choose a line-up need it.
    tasks = tasks_for(data.gw_squads, SQUADS_PER_TASK)
    data.use("owned_history", ownership.owned_history(data).repartition(tasks, "manager"))
    data.use("unowned_history", ownership.ownership_history(data).where("manager is null"))
    _pin(data, {written["draft_picks_annotated"]: ("draft_picks_annotated", draft.draft_picks_annotated)})
    shared = {"manager_summary", "ownership_history", "current_ownership", "draft_picks_annotated"}
    _write_all({written[name]: partial(report, data) for name, report in LEAGUE_REPORTS.items() if name not in shared})
    return written


def run_build_league_reports(spark: SparkSession, root: str) -> DataFrame:
    written = build_league_reports(LeagueData.read(spark, root), run_dir(spark, "league_reports"))
    return _written_counts(spark, written)


CHART_TABLES = {
    "manager_heatmap": charts.manager_heatmap,
    "points_series": charts.points_series,
    "rank_series": charts.rank_series,
    "score_histogram": charts.score_histogram,
}


def build_chart_tables(data: LeagueData, out: str) -> dict[str, str]:
    """Write the tables behind the league charts from one written manager summary."""
    _pin(data, {f"{out}/_shared/manager_summary": (("manager_summary", False), managers.manager_summary)})
    written = {name: f"{out}/{name}" for name in CHART_TABLES}
    _write_all({written[name]: partial(table, data) for name, table in CHART_TABLES.items()})
    return written


def run_build_chart_tables(spark: SparkSession, root: str) -> DataFrame:
    written = build_chart_tables(LeagueData.read(spark, root), run_dir(spark, "chart_tables"))
    return _written_counts(spark, written)

"""Manager reports: weekly scores, bench points, the manager summary with its
gameweek and season ranks, summary statistics, standings and global ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions.scalar import STARTING_SLOTS, ratio, truncate_to_int
from draftlens.operators.grouping import grouped_statistics, unpivot_measures
from draftlens.operators.rank import average_rank, sliced_average_rank, window_average_rank
from draftlens.operators.series import tasks_for
from draftlens.plans.squads import entries, owned_match_rows
from draftlens.plans.transfers import transfer_counts
from draftlens.session import run_dir
from draftlens.sources.tables import LeagueData

# The seven measures of the manager summary, in report order.
SUMMARY_MEASURES = [
    "gw_points",
    "total_points",
    "points_on_bench",
    "points_inc_bench",
    "bench_points_div_total_points",
    "attempted_transfers",
    "successful_transfers",
]

# Manager-summary columns described by the summary statistics.
STATS_MEASURES = [
    "gw_points",
    "gw_rank_by_gw",
    "total_points_rank_by_gw",
    "points_on_bench",
    "points_on_bench_rank_by_gw",
    "points_inc_bench",
    "points_inc_bench_rank_by_gw",
    "bench_points_div_total_points_rank_by_gw",
    "successful_transfers",
    "successful_transfers_rank_by_gw",
    "attempted_transfers",
    "attempted_transfers_rank_by_gw",
]


#: Each gives 12 values, and each value is in three groups.
WEEKS_PER_TASK = 25_000


def _zero_filled(c: str, type_name: str):
    return F.coalesce(F.col(c), F.lit(0)).cast(type_name)


def manager_weeks(data: LeagueData) -> DataFrame:
    """Weekly manager history of league entries, one row per (entry, event).

    Repeated copies of a row collapse in a partial aggregation.
    """

    def build() -> DataFrame:
        once = data.manager_history.select("entry", "event", "points", "total_points")
        once = once.dropDuplicates(["entry", "event"])
        return once.join(entries(data), "entry")

    return data.derived("manager_weeks", build)


def bench_points(data: LeagueData) -> DataFrame:
    """Match points of each squad's bench (slots after 11) per entry and gameweek."""
    return (
        owned_match_rows(data)
        .where(F.col("position") > F.lit(STARTING_SLOTS))
        .groupBy("entry", "event")
        .agg(F.sum("total_points").cast("long").alias("points_on_bench"))
    )


def bench_points_by_gameweek(data: LeagueData) -> DataFrame:
    """Points scored, points left on the bench and the gameweek rank within the league."""
    weeks = manager_weeks(data).join(bench_points(data), ["entry", "event"], "left")
    weeks = weeks.select(
        "league_id", "entry", "event", "manager",
        F.col("points").cast("int").alias("gw_points"),
        F.coalesce(F.col("points_on_bench"), F.lit(0)).cast("long").alias("points_on_bench"),
    )
    ranked = window_average_rank(weeks, "gw_points", ["league_id", "event"], "_rank")
    return ranked.select(
        "league_id", "entry", "event", "manager", "gw_points", "points_on_bench",
        truncate_to_int("_rank").alias("gw_rank_by_gw"),
    )


def manager_summary(data: LeagueData, compat: bool = False) -> DataFrame:
    """Seven measures per entry and gameweek, each with a gameweek and a season rank.

    ``{m}_rank_by_gw`` ranks the non-null values within (league, gameweek);
    ``{m}_rank`` ranks all of a league's rows with null as 0 and truncates
    the rank to an integer. Ranks share the mean place on ties. After
    ranking, every remaining null becomes 0. ``compat`` truncates the bench
    ratio to an integer before its season rank, as an older report did.
    """
    key = ("manager_summary", compat)

    def build() -> DataFrame:
        counts = transfer_counts(data)
        weeks = (
            manager_weeks(data)
            .join(counts, ["entry", "event"], "left")
            .join(bench_points(data), ["entry", "event"], "left")
        )
        gw = F.col("points").cast("long")
        bench = F.col("points_on_bench")
        base = weeks.select(
            "league_id", "entry", "event", "manager",
            gw.alias("gw_points"),
            F.col("total_points").cast("long").alias("total_points"),
            bench.alias("points_on_bench"),
            (bench + gw).alias("points_inc_bench"),
            ratio(bench, gw).alias("bench_points_div_total_points"),
            F.nullif(F.col("attempted_transfers"), F.lit(0)).cast("long").alias("attempted_transfers"),
            F.nullif(F.col("successful_transfers"), F.lit(0)).cast("long").alias("successful_transfers"),
        )
        return _rank_summary(base, compat)

    return data.derived(key, build)


def _rank_summary(base: DataFrame, compat: bool) -> DataFrame:
    """Both rank families for all seven measures over one long form.

    The measures are unpivoted to (entry, event, measure, value) and
    hash-partitioned once by (league, measure); every rank window (within
    the gameweek and over the season) is clustered by a superset of those
    keys, so all of them run on that one partitioning, one sort each, and
    the rows are then pivoted back to one per entry and gameweek. Even a
    very large league is spread over one partition per measure.
    """
    ids = ["league_id", "entry", "event", "manager"]
    long = unpivot_measures(base, ids, SUMMARY_MEASURES).repartition("league_id", "measure")
    season = F.coalesce(F.col("value"), F.lit(0.0))
    if compat:
        ratio_name = F.lit("bench_points_div_total_points")
        season = F.when(F.col("measure") == ratio_name, season.cast("long").cast("double")).otherwise(season)
    long = long.withColumn("season_value", season)
    # Rank and tie count share one ordered window (the tie count is a
    # zero-width range frame), so each family costs a single sort.
    week = Window.partitionBy("league_id", "event", "measure").orderBy(F.col("value").desc_nulls_last())
    year = Window.partitionBy("league_id", "measure").orderBy(F.col("season_value").desc())
    by_gw = F.rank().over(week) + (
        F.count(F.lit(1)).over(week.rangeBetween(0, 0)) - F.lit(1)
    ) / F.lit(2.0)
    by_season = F.rank().over(year) + (
        F.count(F.lit(1)).over(year.rangeBetween(0, 0)) - F.lit(1)
    ) / F.lit(2.0)
    ranked = long.select(
        "*",
        F.when(F.col("value").isNotNull(), by_gw).alias("rank_by_gw"),
        by_season.cast("double").alias("season_rank"),
    )

    def pick(m: str, c: str):
        return F.max(F.when(F.col("measure") == F.lit(m), F.col(c)))

    aggs = []
    for m in SUMMARY_MEASURES:
        aggs += [pick(m, "value").alias(m), pick(m, "rank_by_gw").alias(f"{m}_rank_by_gw"),
                 pick(m, "season_rank").alias(f"_{m}_rank")]
    wide = ranked.groupBy(*ids).agg(*aggs)
    cols = list(ids)
    for m in SUMMARY_MEASURES:
        value_type = "double" if m == "bench_points_div_total_points" else "long"
        season_name = "gw_points_rank" if m == "gw_points" else f"{m}_rank"
        by_gw_col = (
            truncate_to_int(_zero_filled(f"{m}_rank_by_gw", "double")).alias("gw_rank_by_gw")
            if m == "gw_points"
            else _zero_filled(f"{m}_rank_by_gw", "double").alias(f"{m}_rank_by_gw")
        )
        cols += [
            _zero_filled(m, value_type).alias(m),
            by_gw_col,
            truncate_to_int(F.col(f"_{m}_rank")).alias(season_name),
        ]
    return wide.select(*cols)


def manager_summary_stats(data: LeagueData) -> DataFrame:
    """sum, max, min, count, mean, median, mode, nunique and std of twelve summary
    columns by entry, by gameweek and by both, within each league."""
    summary = manager_summary(data)
    long = unpivot_measures(summary, ["league_id", "entry", "event"], STATS_MEASURES)
    return grouped_statistics(
        long,
        ["entry", "event"],
        scope=["league_id", "measure"],
        subsets=[("entry",), ("event",), ("entry", "event")],
        names={("entry",): "entry", ("event",): "event", ("entry", "event"): "entry_event"},
        tasks=tasks_for(data.manager_history, rows_per_task=WEEKS_PER_TASK),
    ).select(
        "grouping", "league_id", "entry", "event", "measure",
        "sum", "max", "min", "count", "mean", "median", "mode", "nunique", "std",
    )


def season_standings(data: LeagueData) -> DataFrame:
    """Each entry's final points, last gameweek and place in its league."""
    once = data.manager_history.dropDuplicates()
    known = once.join(
        data.league_entries.select(
            F.col("entry_id").alias("entry"), "league_id",
            F.col("short_name").alias("manager"), "entry_name",
        ),
        "entry",
    )
    finals = known.groupBy("league_id", "entry", "manager", "entry_name").agg(
        F.max(F.struct("event", "total_points")).alias("_last"),
        F.count_distinct("event").alias("gameweeks"),
    )
    finals = finals.select(
        "league_id", "entry", "manager", "entry_name",
        F.col("_last.total_points").cast("int").alias("final_points"),
        F.col("_last.event").cast("int").alias("last_event"),
        F.col("gameweeks").cast("long").alias("gameweeks"),
    )
    return average_rank(finals, "final_points", ["league_id"], "place").select(
        "league_id", "entry", "manager", "entry_name", "final_points", "last_event",
        "gameweeks", "place",
    )


def scored_weeks(data: LeagueData) -> DataFrame:
    """League entries' weekly points, one row per (entry, event) (greatest points on conflicts)."""
    once = data.manager_history.dropDuplicates()
    known = once.join(
        data.league_entries.select(F.col("entry_id").alias("entry"), "league_id"), "entry"
    )
    return known.groupBy("entry", "event", "league_id").agg(F.max("points").alias("points"))


def global_gameweek_rank(data: LeagueData) -> DataFrame:
    """Every manager's weekly score ranked against all managers of all leagues.

    Ranks come from tables of counts per distinct score, so neither a whole
    gameweek nor the whole table is ever sorted in one task.
    """
    weeks = scored_weeks(data)
    counts = weeks.where("points is not null").groupBy("event", "points").agg(F.count(F.lit(1)).alias("_n"))
    week = Window.partitionBy("event").orderBy("points")
    smaller = F.coalesce(F.sum("_n").over(week.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = F.sum("_n").over(week.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # A place shared by n counts as the mean of the n places.
    place = lambda total, below, n: total - below - (n - F.lit(1)) / F.lit(2.0)
    by_event = counts.select(
        "event", "points",
        place(rows, smaller, F.col("_n")).alias("event_rank"),
        F.when(rows == 1, F.lit(1.0)).otherwise(smaller / (rows - F.lit(1))).alias("event_percentile"),
    )
    overall = counts.groupBy("points").agg(F.sum("_n").alias("_n"))
    season = Window.orderBy("points")
    smaller = F.coalesce(F.sum("_n").over(season.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = F.sum("_n").over(season.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    overall = overall.select("points", place(rows, smaller, F.col("_n")).alias("overall_rank"))
    return (
        weeks.join(by_event.join(overall, "points"), ["event", "points"], "left")
        .select(
            "entry", "event", "league_id", F.col("points").cast("int").alias("points"),
            "event_rank", "overall_rank", "event_percentile",
        )
    )


# Quantiles of weekly points reported per gameweek.
POINT_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_points_quantiles(data: LeagueData, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of weekly points per gameweek across all leagues.

    ``percentile_approx`` keeps a mergeable sketch per task, so each
    gameweek costs one partial aggregation; the returned value is always a
    score that occurs, with rank error at most 1/accuracy of the rows.
    """
    weeks = manager_weeks(data)
    qs = F.array(*[F.lit(q) for q in POINT_QUANTILES])
    agg = weeks.groupBy("event").agg(
        F.percentile_approx("points", qs, accuracy).alias("_values"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "event", "n",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))),
    ).select(
        "event",
        F.col("col.q").cast("double").alias("q"),
        F.col("col.value").cast("int").alias("value"),
        F.col("n").cast("long").alias("n"),
    )


def run_bench_points_by_gameweek(spark: SparkSession, root: str) -> DataFrame:
    return bench_points_by_gameweek(LeagueData.read(spark, root))


def run_manager_summary(spark: SparkSession, root: str) -> DataFrame:
    return manager_summary(LeagueData.read(spark, root))


def run_manager_summary_compat(spark: SparkSession, root: str) -> DataFrame:
    return manager_summary(LeagueData.read(spark, root), compat=True)


def run_manager_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return manager_summary_stats(LeagueData.read(spark, root))


def run_season_standings(spark: SparkSession, root: str) -> DataFrame:
    return season_standings(LeagueData.read(spark, root))


def run_global_gameweek_rank(spark: SparkSession, root: str) -> DataFrame:
    return global_gameweek_rank(LeagueData.read(spark, root))


def run_approx_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_points_quantiles(LeagueData.read(spark, root))


def all_play_table(data: LeagueData) -> DataFrame:
    """League tables in which every entry meets every rival in every gameweek.

    Results come from how many entries scored each number of points, so no pair
    of entries is formed however large a league is.
    """
    scores = data.manager_history.dropDuplicates(["entry", "event"]).select("entry", "event", "points").join(entries(data), "entry")
    week = Window.partitionBy("league_id", "event")
    below = week.orderBy("points").rowsBetween(Window.unboundedPreceding, -1)
    counts = scores.groupBy("league_id", "event", "points").agg(F.count("*").alias("n")).select(
        "league_id", "event", "points", "n", F.coalesce(F.sum("n").over(below), F.lit(0)).alias("wins"), F.sum("n").over(week).alias("all")
    )
    table = (
        scores.join(counts, ["league_id", "event", "points"])
        .groupBy("league_id", "entry", "manager")
        .agg(
            F.sum("wins").alias("wins"),
            F.sum(F.col("n") - 1).alias("draws"),
            F.sum(F.col("all") - F.col("n") - F.col("wins")).alias("losses"),
        )
        .withColumn("win_share", ratio(F.col("wins") + F.col("draws") / 2, F.col("wins") + F.col("draws") + F.col("losses")))
    )
    return average_rank(table, "win_share", ["league_id"], "place").select(
        "league_id", "entry", "manager", "wins", "draws", "losses", "win_share", "place"
    )


def run_all_play_table(spark: SparkSession, root: str) -> DataFrame:
    return all_play_table(LeagueData.read(spark, root))


def bench_ratios(data: LeagueData) -> DataFrame:
    """Bench points relative to points scored, per entry and gameweek; 0 without points or bench matches."""
    share = ratio("points_on_bench", "points")
    return manager_weeks(data).join(bench_points(data), ["entry", "event"], "left").select(
        "league_id", "entry", "event", F.coalesce(share, F.lit(0.0)).alias("bench_ratio")
    )


def run_bench_ratio_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every manager's gameweek ranked by its bench ratio among all leagues and gameweeks."""
    path = run_dir(spark, "bench_ratios")
    bench_ratios(LeagueData.read(spark, root)).write.parquet(path)
    return sliced_average_rank(spark.read.parquet(path), "bench_ratio", "overall_rank")

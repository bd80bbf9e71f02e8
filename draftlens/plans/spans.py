"""Statistics of any span of gameweeks, answered from one stored summary per gameweek.

A manager active in several gameweeks counts once in a span, so weekly numbers can't
be added. The summaries hold sketches of the distinct managers and players, which
merge without counting anyone twice, and how often each score occurred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.session import run_dir
from draftlens.sources.tables import LeagueData

SEASON_GAMEWEEKS = 38
#: Sketches of 2^14 cells are off by less than 1 percent in two of three cases.
_SKETCH_BITS = 14
_QUANTILES = {"points_q10": 0.1, "points_q50": 0.5, "points_q90": 0.9}


def summarise_gameweeks(data: LeagueData) -> DataFrame:
    """One row per gameweek: event, sketches of ``requesters`` and ``wanted`` players, and ``scores``.

    ``scores`` holds the number of managers for each number of points. Both tables
    are counted where they are; only sketches and counts are shuffled.
    """
    sketch = lambda column, name: F.hll_sketch_agg(column, _SKETCH_BITS).alias(name)
    requests = data.transactions.groupBy("event").agg(sketch("entry", "requesters"), sketch("element_in", "wanted"))
    weeks = data.manager_history.dropDuplicates(["entry", "event"])
    counts = weeks.groupBy("event", "points").agg(F.count("*").alias("n"))
    scores = counts.groupBy("event").agg(F.collect_list(F.struct("points", "n")).alias("scores"))
    return requests.join(scores, "event", "full")


def span_statistics(summaries: DataFrame, gameweeks: int = SEASON_GAMEWEEKS) -> DataFrame:
    """Every span of gameweeks, from the stored summaries alone.

    Columns: first_event, last_event, ``requesters`` and ``players_wanted`` (distinct,
    approximate), ``scores`` (exact) and the 10, 50 and 90 percent quantiles of
    points. A quantile is the smallest score that so large a share of managers don't
    exceed, null without scores.
    """
    spark = summaries.sparkSession
    first = spark.range(1, gameweeks + 1).select(F.col("id").cast("int").alias("first_event"))
    spans = first.select("first_event", F.explode(F.sequence("first_event", F.lit(gameweeks))).alias("last_event"))
    weeks = spans.select("*", F.explode(F.sequence("first_event", "last_event")).alias("event"))
    merged = weeks.join(summaries, "event")
    span = ["first_event", "last_event"]
    distinct = lambda sketch, name: F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(name)
    people = merged.groupBy(*span).agg(distinct("requesters", "requesters"), distinct("wanted", "players_wanted"))

    counts = merged.select(*span, F.inline("scores")).groupBy(*span, "points").agg(F.sum("n").alias("n"))
    running = Window.partitionBy(*span).orderBy("points")
    whole = running.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = counts.select("*", F.sum("n").over(running).alias("up_to"), F.sum("n").over(whole).alias("all"))
    reached = lambda share: F.min(F.when(F.col("up_to") >= F.col("all") * share, F.col("points")))
    scores = placed.groupBy(*span).agg(
        F.sum("n").alias("scores"), *(reached(share).cast("int").alias(name) for name, share in _QUANTILES.items())
    )
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return spans.join(people, span, "left").join(scores, span, "left").select(
        *span, zero("requesters"), zero("players_wanted"), zero("scores"), *_QUANTILES
    )


def run_gameweek_span_stats(spark: SparkSession, root: str) -> DataFrame:
    """Write the weekly summaries, then answer all spans from them."""
    path = run_dir(spark, "gameweek_summaries")
    summarise_gameweeks(LeagueData.read(spark, root)).write.parquet(path)
    return span_statistics(spark.read.parquet(path))

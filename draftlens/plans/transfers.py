"""Transfer reports: annotated transactions, success rates, waiver outcomes,
demand per player and the points each accepted move gained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.scalar import ratio, rounded_share
from draftlens.operators.grouping import subset_aggregate
from draftlens.operators.series import dealt_by, dense_grid, latest_per_key, tasks_for
from draftlens.plans.squads import entries
from draftlens.sources.payloads import trade_rows
from draftlens.sources.tables import LeagueData

# Waiver result codes and the report column each is counted in.
WAIVER_RESULTS = {
    "a": "accepted",
    "di": "player_in_not_available",
    "do": "player_out_not_available",
}
ACCEPTED = "a"


def league_transactions(data: LeagueData) -> DataFrame:
    """Transactions once per id, of league entries, with league_id and manager.

    Rows sharing an id are copies from re-downloads, of one entry and gameweek.
    The rows are shuffled once, by entry: that serves removing the copies, the
    join to the league entries and every count per entry and gameweek.
    Transactions of entries outside league_entries are dropped.
    """

    def build() -> DataFrame:
        once = dealt_by(data.transactions, "entry").dropDuplicates(["entry", "event", "id"])
        return once.join(entries(data), "entry")

    return data.derived("league_transactions", build)


def transfers_annotated(data: LeagueData) -> DataFrame:
    """Every transaction with league, manager short name and the names of the players in and out."""
    names = data.elements.select("id", "web_name")
    players_in = names.select(F.col("id").alias("element_in"), F.col("web_name").alias("player_in"))
    players_out = names.select(F.col("id").alias("element_out"), F.col("web_name").alias("player_out"))
    return (
        league_transactions(data)
        .join(players_in, "element_in", "left")
        .join(players_out, "element_out", "left")
        .select(
            "id", "league_id", "entry", "manager", "event", "element_in", "element_out",
            "kind", "result", "added", "player_in", "player_out",
        )
    )


def transfer_counts(data: LeagueData) -> DataFrame:
    """Attempted (non-null result) and successful (accepted) transfers per entry and gameweek."""
    return league_transactions(data).groupBy("entry", "event").agg(
        F.count("result").alias("attempted_transfers"),
        F.count_if(F.col("result") == F.lit(ACCEPTED)).alias("successful_transfers"),
    )


def transfer_success(data: LeagueData, compat: bool = False) -> DataFrame:
    """Attempted and successful transfers and their ratio by gameweek, by entry and by both.

    One grouping-sets aggregation within each league. Groups without a
    success are kept with 0; ``compat`` drops them, as an older report did.
    """
    rows = league_transactions(data)
    out = subset_aggregate(
        rows,
        ["entry", "event"],
        [
            F.count("result").alias("attempted_transfers"),
            F.count_if(F.col("result") == F.lit(ACCEPTED)).alias("successful_transfers"),
            F.max("manager").alias("_manager"),
        ],
        scope=["league_id"],
        subsets=[("event",), ("entry",), ("entry", "event")],
        names={("event",): "event", ("entry",): "entry", ("entry", "event"): "entry_event"},
    )
    out = out.select(
        "grouping",
        "league_id",
        "entry",
        F.when(F.col("entry").isNotNull(), F.col("_manager")).alias("manager"),
        "event",
        F.col("attempted_transfers").cast("long").alias("attempted_transfers"),
        F.col("successful_transfers").cast("long").alias("successful_transfers"),
        ratio("successful_transfers", "attempted_transfers").alias("successful_proportion"),
    )
    if compat:
        out = out.where(F.col("successful_transfers") > 0)
    return out


def waiver_summary(data: LeagueData) -> DataFrame:
    """Waiver outcomes on a dense grid of every entry and gameweek seen in a league.

    The grid comes from all transactions, the counts from waivers only;
    grid cells without waivers get zeros.
    """
    rows = league_transactions(data)
    grid = dense_grid(rows, ["league_id"], "entry", "event")
    waivers = rows.where(F.col("kind") == F.lit("w"))
    counts = waivers.groupBy("entry", "event").agg(
        *[
            F.count_if(F.col("result") == F.lit(code)).alias(name)
            for code, name in WAIVER_RESULTS.items()
        ]
    )
    names = entries(data).select("entry", "manager")
    out = grid.join(counts, ["entry", "event"], "left").join(names, "entry", "left")
    a, di, do = (F.coalesce(F.col(n), F.lit(0)).cast("long") for n in WAIVER_RESULTS.values())
    return out.select(
        "league_id", "entry", "manager", "event",
        a.alias("accepted"),
        di.alias("player_in_not_available"),
        do.alias("player_out_not_available"),
        (di + do).alias("failed"),
        rounded_share(a, a + di + do).alias("accepted_ratio"),
        rounded_share(di, a + di).alias("rejected_ratio"),
    )


def waiver_demand(data: LeagueData) -> DataFrame:
    """Requests per player and gameweek across all leagues.

    Requests are counted per entry first, then per league, so that each entry and
    each league is one row when the counts of all leagues are added up. The
    season's most wanted player is a hot key only there, and is added up in every
    task before his rows meet.
    """
    player = ["event", "element_in"]
    counts = {
        "requests": F.count(F.lit(1)),
        "accepted": F.count_if(F.col("result") == F.lit(ACCEPTED)),
        "failed": F.count_if(F.col("result").isin("di", "do")),
        "pending": F.count_if(F.col("result").isNull()),
    }
    by_entry = league_transactions(data).groupBy("entry", *player).agg(
        *(count.alias(name) for name, count in counts.items()), F.collect_set("league_id").alias("leagues")
    )
    placed = by_entry.select(*player, *counts, F.posexplode_outer("leagues").alias("place", "league_id"))
    # An entry of several leagues counts once, but in each of them.
    once = F.coalesce("place", F.lit(0)) == 0
    by_league = placed.repartition(tasks_for(data.transactions), "league_id", "event").groupBy("league_id", *player).agg(
        F.count_if(once).alias("entries"), *(F.sum(F.when(once, F.col(name))).alias(name) for name in counts)
    )
    return by_league.groupBy(*player).agg(
        F.sum("requests").alias("requests"),
        F.sum("entries").alias("entries"),
        F.count("league_id").alias("leagues"),
        *(F.sum(name).alias(name) for name in ("accepted", "failed", "pending")),
    )


def transfer_net_points(data: LeagueData) -> DataFrame:
    """For each accepted move, the gameweek points of the players in and out."""
    points = data.player_history.groupBy("element", "event").agg(
        F.sum("total_points").cast("long").alias("points")
    )
    moves = league_transactions(data).where(F.col("result") == F.lit(ACCEPTED))
    p_in = points.select(F.col("element").alias("element_in"), "event", F.col("points").alias("points_in"))
    p_out = points.select(F.col("element").alias("element_out"), "event", F.col("points").alias("points_out"))
    out = moves.join(p_in, ["element_in", "event"], "left").join(p_out, ["element_out", "event"], "left")
    pin = F.coalesce(F.col("points_in"), F.lit(0)).cast("long")
    pout = F.coalesce(F.col("points_out"), F.lit(0)).cast("long")
    return out.select(
        "id", "league_id", "entry", "event", "element_in", "element_out",
        pin.alias("points_in"), pout.alias("points_out"), (pin - pout).alias("net"),
    )


def approx_requesters(data: LeagueData, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct requesting managers and exact request count per player.

    HyperLogLog++ sketches merge across tasks, so the distinct count costs
    one partial aggregation even for the most wanted player. The exact
    request count deduplicates (player, id) pairs first, then counts per
    player with map-side partial counts. The two run as separate
    aggregations: in one aggregation next to a distinct count, the
    sketch buffers would go through the slower distinct-aggregate path.
    """
    t = data.transactions
    sketch = t.groupBy("element_in").agg(F.approx_count_distinct("entry", rsd).alias("requesters"))
    requests = (
        t.select("element_in", "id").distinct().groupBy("element_in")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return sketch.join(requests, "element_in").select("element_in", "requesters", "requests")


def run_transfers_annotated(spark: SparkSession, root: str) -> DataFrame:
    return transfers_annotated(LeagueData.read(spark, root))


def run_transfer_success(spark: SparkSession, root: str) -> DataFrame:
    return transfer_success(LeagueData.read(spark, root))


def run_transfer_success_compat(spark: SparkSession, root: str) -> DataFrame:
    return transfer_success(LeagueData.read(spark, root), compat=True)


def run_waiver_summary(spark: SparkSession, root: str) -> DataFrame:
    return waiver_summary(LeagueData.read(spark, root))


def run_waiver_demand(spark: SparkSession, root: str) -> DataFrame:
    return waiver_demand(LeagueData.read(spark, root))


def run_transfer_net_points(spark: SparkSession, root: str) -> DataFrame:
    return transfer_net_points(LeagueData.read(spark, root))


def run_approx_requesters(spark: SparkSession, root: str) -> DataFrame:
    return approx_requesters(LeagueData.read(spark, root))


# Trade state code of an accepted trade in the landed trade payloads.
TRADE_ACCEPTED = "a"


def trade_summary(data: LeagueData) -> DataFrame:
    """Trades per league entry: offered, received, accepted, and players moved.

    Trades come from the accepted trade payloads of each league; a trade
    fetched in several payloads counts once, as its latest fetch shows it.
    Each trade gives two rows, one for the offering and one for the
    receiving entry, so the count per entry is a plain aggregation.
    """
    trades = latest_per_key(
        trade_rows(data.raw_payloads), ["league_id", "id"], "fetched_at",
        ["offered_entry", "received_entry", "state", "tradeitems"],
    )
    accepted = F.col("state") == F.lit(TRADE_ACCEPTED)
    moved = F.coalesce(F.array_size("tradeitems"), F.lit(0))
    sides = trades.select(
        "league_id", "id", "state",
        F.explode(F.array(
            F.struct(F.col("offered_entry").alias("entry"), F.lit(True).alias("offered")),
            F.struct(F.col("received_entry").alias("entry"), F.lit(False).alias("offered")),
        )).alias("side"),
        moved.alias("players"),
    ).select("league_id", "id", "state", "players", "side.entry", "side.offered")
    out = sides.where(F.col("entry").isNotNull()).groupBy("league_id", "entry").agg(
        F.count_if(F.col("offered")).alias("offered"),
        F.count_if(~F.col("offered")).alias("received"),
        F.count_if(F.col("offered") & accepted).alias("offered_accepted"),
        F.count_if(~F.col("offered") & accepted).alias("received_accepted"),
        F.coalesce(F.sum(F.when(accepted, F.col("players"))), F.lit(0)).alias("players_swapped"),
    )
    names = entries(data).select("entry", "manager")
    return out.join(names, "entry", "left").select(
        "league_id", "entry", "manager",
        *[F.col(c).cast("long").alias(c) for c in
          ("offered", "received", "offered_accepted", "received_accepted", "players_swapped")],
    )


def run_trade_summary(spark: SparkSession, root: str) -> DataFrame:
    return trade_summary(LeagueData.read(spark, root))

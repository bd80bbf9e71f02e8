"""Operators on small frames built here, against hand-worked values and brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from draftlens.functions.scalar import rounded_share, truncate_to_int
from draftlens.operators.grouping import grouped_statistics, subset_aggregate, unpivot_measures
from draftlens.operators.histogram import auto_histogram
from draftlens.operators.lineup import LINEUP_QUOTAS, quota_top_k
from draftlens.operators.rank import average_rank
from draftlens.operators.series import add_zero_origin, consecutive_runs, dense_grid, pivot_matrix


def _ranks(spark, values, by=None):
    rows = [(i, by[i] if by else 0, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, g int, v int")
    out = average_rank(df, "v", ["g"], "r").orderBy("i").collect()
    return [r["r"] for r in out]


def test_ties_share_the_mean_place_and_null_stays_null(spark):
    assert _ranks(spark, [50, 50, 40, None]) == [1.5, 1.5, 3.0, None]


def test_filled_then_truncated_rank(spark):
    df = spark.createDataFrame([(0, 9), (1, 9), (2, 9), (3, None)], "i int, v int")
    filled = df.withColumn("f", F.coalesce("v", F.lit(0)))
    out = average_rank(filled, "f", [], "r").select("i", truncate_to_int("r").alias("r"))
    assert [r["r"] for r in out.orderBy("i").collect()] == [2, 2, 2, 4]


def test_rank_matches_pandas_on_random_groups(spark):
    rnd = random.Random(7)
    values = [rnd.choice([None, 0, 1, 2, 3, 5, 8]) for _ in range(300)]
    groups = [rnd.randrange(4) for _ in range(300)]
    got = _ranks(spark, values, groups)
    frame = pd.DataFrame({"v": values, "g": groups}, dtype="float")
    want = frame.groupby("g")["v"].rank(ascending=False).tolist()
    for a, b in zip(got, want):
        assert (a is None and np.isnan(b)) or a == b


def test_half_to_even_rounding_of_shares(spark):
    df = spark.createDataFrame([(1, 8), (23, 40), (0, 0), (1, 3)], "a int, w int")
    out = [r[0] for r in df.select(rounded_share("a", "w")).collect()]
    assert out == [0.12, 0.57, 0.0, 0.33]


def test_subset_aggregate_drops_null_keys_per_grouping(spark):
    # manager 1 scores 5 in gameweek 1; an unowned row scores 7 in the same gameweek
    df = spark.createDataFrame([(1, 1, 5), (None, 1, 7)], "manager int, event int, p int")
    out = subset_aggregate(df, ["manager", "event"], [F.sum("p").alias("p")])
    got = {(r["grouping"], r["manager"], r["event"]): r["p"] for r in out.collect()}
    assert got == {("event", None, 1): 12, ("manager", 1, None): 5, ("manager_event", 1, 1): 5}


def test_all_null_group_sums_to_zero_and_mean_is_null(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "k int, v int")
    out = subset_aggregate(
        df, ["k"], [F.coalesce(F.sum("v"), F.lit(0)).alias("s"), F.avg("v").alias("m")]
    ).first()
    assert out["s"] == 0 and out["m"] is None


def test_grouped_statistics_match_pandas(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(3), rnd.randrange(4), rnd.choice([None, 1, 2, 2, 3, 7])) for _ in range(200)]
    df = spark.createDataFrame(rows, "a int, b int, x int")
    long = unpivot_measures(df, ["a", "b"], ["x"])
    out = grouped_statistics(long, ["a", "b"], scope=["measure"], subsets=[("a",)]).toPandas()
    frame = pd.DataFrame(rows, columns=["a", "b", "x"]).astype({"x": "float"})
    for a, group in frame.groupby("a"):
        row = out[out["a"] == a].iloc[0]
        vals = group["x"].dropna()
        assert row["sum"] == pytest.approx(vals.sum())
        assert row["count"] == len(vals)
        assert row["median"] == pytest.approx(vals.median())
        assert row["std"] == pytest.approx(vals.std())
        assert row["nunique"] == vals.nunique()
        counts = vals.value_counts()
        assert row["mode"] == min(counts[counts == counts.max()].index)


def test_std_of_one_value_is_null(spark):
    long = unpivot_measures(spark.createDataFrame([(1, 4)], "a int, x int"), ["a"], ["x"])
    assert grouped_statistics(long, ["a"], scope=["measure"]).first()["std"] is None


def _squad(spark, rows):
    frame = spark.createDataFrame(
        [(1, i, pos, pts) for i, (pos, pts) in enumerate(rows)], "g int, id int, position string, pts int"
    )
    return frame


def test_best_eleven_meets_quotas(spark):
    rows = [("GKP", 5), ("GKP", 4)] + [("DEF", p) for p in (2, 2, 2, 1, 1)] + \
           [("MID", p) for p in (9, 9, 9, 8)] + [("FWD", 3)] * 3
    df = _squad(spark, rows)
    best = quota_top_k(df, ["g"], "position", "pts", "id").where("ideal")
    assert best.agg(F.sum("pts")).first()[0] == 55
    old = quota_top_k(df, ["g"], "position", "pts", "id", compat=True).where("ideal")
    assert old.agg(F.sum("pts")).first()[0] == 48


def _brute_force(rows):
    best = None
    for pick in itertools.combinations(range(len(rows)), min(11, len(rows))):
        counts = {p: 0 for p in LINEUP_QUOTAS}
        for i in pick:
            counts[rows[i][0]] += 1
        if all(LINEUP_QUOTAS[p][0] <= counts[p] <= LINEUP_QUOTAS[p][1] for p in counts):
            total = sum(rows[i][1] for i in pick)
            best = total if best is None else max(best, total)
    return best


def test_best_eleven_equals_brute_force(spark):
    rnd = random.Random(11)
    squads = []
    for g in range(25):
        # made-up squads: 15 picks and sometimes a double gameweek row
        rows = [("GKP", rnd.randint(-2, 12)) for _ in range(2)]
        rows += [("DEF", rnd.randint(-2, 12)) for _ in range(5)]
        rows += [("MID", rnd.randint(-2, 15)) for _ in range(5)]
        rows += [("FWD", rnd.randint(-2, 15)) for _ in range(3)]
        if g % 3 == 0:
            rows.append(rnd.choice(rows))
        squads.append(rows)
    data = [(g, i, pos, pts) for g, rows in enumerate(squads) for i, (pos, pts) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, id int, position string, pts int")
    chosen = quota_top_k(df, ["g"], "position", "pts", "id").where("ideal")
    totals = {r["g"]: r["s"] for r in chosen.groupBy("g").agg(F.sum("pts").alias("s")).collect()}
    sizes = {r["g"]: r["n"] for r in chosen.groupBy("g").count().withColumnRenamed("count", "n").collect()}
    for g, rows in enumerate(squads):
        assert sizes[g] == 11
        assert totals[g] == _brute_force(rows)


def test_histogram_of_equal_values_is_one_bin(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (1, 5)], "g int, x int")
    out = auto_histogram(df, "x", ["g"]).collect()
    assert [(r["bin"], r["count"]) for r in out] == [(1, 3)]


def test_histogram_matches_numpy_classic_rule(spark):
    rnd = random.Random(5)
    for trial in range(6):
        xs = [rnd.randint(0, 90) for _ in range(rnd.randint(5, 300))]
        df = spark.createDataFrame([(1, x) for x in xs], "g int, x int")
        out = auto_histogram(df, "x", ["g"]).orderBy("bin").collect()
        a = np.asarray(xs, dtype=float)
        span = a.max() - a.min()
        sturges = span / (np.ceil(np.log2(a.size)) + 1)
        iqr = np.subtract(*np.percentile(a, [75, 25]))
        width = sturges if iqr == 0 else min(sturges, 2 * iqr * a.size ** (-1 / 3))
        k = 1 if span == 0 else int(np.ceil(span / width))
        want, _ = np.histogram(a, bins=k, range=(a.min(), a.max()))
        assert [r["count"] for r in out] == list(want)


def test_consecutive_runs_split_at_gaps(spark):
    df = spark.createDataFrame([(1, e) for e in (1, 2, 3, 5, 6, 9)], "k int, e int")
    runs = sorted((r["first"], r["last"]) for r in consecutive_runs(df, ["k"], "e").collect())
    assert runs == [(1, 3), (5, 6), (9, 9)]


def test_dense_grid_stays_within_scope(spark):
    df = spark.createDataFrame([(1, "a", 1), (1, "b", 2), (2, "c", 3)], "l int, m string, e int")
    grid = sorted(tuple(r) for r in dense_grid(df, ["l"], "m", "e").collect())
    assert grid == [(1, "a", 1), (1, "a", 2), (1, "b", 1), (1, "b", 2), (2, "c", 3)]


def test_zero_origin_and_pivot(spark):
    df = spark.createDataFrame([(1, 1, 10), (1, 2, 20), (2, 2, 5)], "m int, event int, v long")
    series = add_zero_origin(df, ["m"], "event", ["v"])
    assert sorted(tuple(r) for r in series.where("event = 0").collect()) == [(1, 0, 0), (2, 0, 0)]
    matrix = {r["m"]: (r["gw_1"], r["gw_2"]) for r in pivot_matrix(df, ["m"], "event", [1, 2], "v", "gw_").collect()}
    assert matrix == {1: (10, 20), 2: (None, 5)}


def test_pivot_refuses_two_rows_for_one_cell(spark):
    df = spark.createDataFrame([(1, 1, 10), (1, 1, None), (2, 2, 5)], "m int, event int, v long")
    with pytest.raises(Exception, match="more than one row for event 1"):
        pivot_matrix(df, ["m"], "event", [1, 2], "v", "gw_").collect()
    assert pivot_matrix(df, ["m"], "event", [2], "v", "gw_").count() == 2


def test_grouped_statistics_can_shuffle_rows_once(spark, capsys):
    rows = [("x", 1, 1, 2.0), ("x", 1, 2, 2.0), ("x", 2, None, None), ("y", 1, 1, 5.0), ("x", None, 2, 7.0), (None, 1, 1, 1.0)]
    long = spark.createDataFrame(rows, "measure string, a int, b int, value double")
    names = {("a",): "first"}
    counted = grouped_statistics(long, ["a", "b"], scope=["measure"], names=names)
    dealt = grouped_statistics(long, ["a", "b"], scope=["measure"], names=names, tasks=3)
    assert sorted(map(str, dealt.collect())) == sorted(map(str, counted.collect()))
    dealt.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("Exchange") == 1

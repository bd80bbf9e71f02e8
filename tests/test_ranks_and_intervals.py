"""Ranks of continuous measures, intervals around means and spans of gameweeks, against pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from draftlens import LeagueData
from draftlens.operators.intervals import mean_interval
from draftlens.operators.rank import sliced_average_rank
from draftlens.plans.spans import span_statistics, summarise_gameweeks


@pytest.mark.parametrize("slices", [1, 2, 7, 64])
@pytest.mark.parametrize("descending", [True, False])
def test_continuous_ranks_equal_those_of_pandas(spark, slices, descending):
    random = np.random.default_rng(slices)
    # A third of the rows share one value, and many others are tied in small groups.
    values = np.concatenate([random.normal(size=300), np.zeros(250), random.integers(-3, 4, 200) / 4, [np.inf, -np.inf]])
    rows = [(i, float(v), 0) for i, v in enumerate(values)] + [(-1, None, 0)]
    df = spark.createDataFrame(rows, "id long, value double, _rows int").repartition(5)
    found = {r.id: r["rank"] for r in sliced_average_rank(df, "value", slices=slices, descending=descending).collect()}
    assert found.pop(-1) is None
    assert found == pd.Series(values).rank(ascending=not descending).to_dict()


def test_no_rows_have_no_ranks(spark):
    assert sliced_average_rank(spark.createDataFrame([], "value double"), "value").count() == 0
    assert sliced_average_rank(spark.createDataFrame([(None,)], "value double"), "value").first()["rank"] is None


def test_intervals_equal_a_bootstrap_of_the_rows(spark):
    random = np.random.default_rng(8)
    values = random.exponential(4, 60).round()
    rows = [("a", float(v)) for v in values] + [("same", 3.3)] * 9 + [("one", -2.0), ("none", None), ("a", None)]
    found = {r.by: r for r in mean_interval(spark.createDataFrame(rows, "by string, value double"), ["by"], "value").collect()}
    assert set(found) == {"a", "same", "one"}
    assert tuple(found["same"])[1:] == (9, 3.3, 3.3, 3.3) and tuple(found["one"])[1:] == (1, -2.0, -2.0, -2.0)
    means = random.choice(values, (40_000, 60)).mean(axis=1)
    low, high = np.percentile(means, [2.5, 97.5])
    assert found["a"].n == 60 and found["a"].mean == pytest.approx(values.mean())
    assert abs(found["a"].low - low) < 0.05 * (high - low) and abs(found["a"].high - high) < 0.05 * (high - low)


def test_intervals_cover_the_true_mean(spark):
    # Made-up points with a known mean of 3: about 95 of 100 intervals hold it.
    points = np.random.default_rng(6).poisson(3, (600, 50))
    df = spark.createDataFrame(pd.DataFrame({"by": np.repeat(np.arange(600), 50), "value": points.ravel()}))
    held = [r.low <= 3 <= r.high for r in mean_interval(df, ["by"], "value", draws=2000).collect()]
    assert len(held) == 600 and 0.92 <= np.mean(held) <= 0.97


def test_spans_equal_counts_over_their_gameweeks(spark):
    random = np.random.default_rng(4)
    requests = pd.DataFrame({"entry": random.integers(0, 40, 300), "element_in": random.integers(0, 25, 300), "event": random.choice([1, 2, 4, 5], 300)})
    weeks = pd.DataFrame({"entry": range(90), "event": random.choice([1, 2, 3, 5], 90), "points": random.integers(-2, 30, 90)})
    frames = {
        "transactions": spark.createDataFrame(requests),
        "manager_history": spark.createDataFrame(pd.concat([weeks, weeks[:20]])),
    }
    found = span_statistics(summarise_gameweeks(LeagueData(spark, frames=frames)), 6).collect()
    assert len(found) == 21
    for r in found:
        inside = requests[requests.event.between(r.first_event, r.last_event)]
        points = np.sort(weeks[weeks.event.between(r.first_event, r.last_event)].points)
        assert (r.requesters, r.players_wanted, r.scores) == (inside.entry.nunique(), inside.element_in.nunique(), len(points))
        exact = [int(points[int(np.ceil(q * len(points))) - 1]) for q in (0.1, 0.5, 0.9)] if len(points) else [None] * 3
        assert [r.points_q10, r.points_q50, r.points_q90] == exact

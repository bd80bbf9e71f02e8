"""Whitening against NumPy on small, odd vectors."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from draftlens.llm.whitening import quantized, whiten_vectors

_SCHEMA = "vec_id long, embedding array<float>, x string, deviation string"


def _folder() -> str:
    return f"{tempfile.mkdtemp(prefix='draftlens-test-')}/run"


def _vectors(spark, rows, offset=100_000):
    frame = spark.createDataFrame([(key, vector, "clash", "clash") for key, vector in rows], _SCHEMA)
    return frame.select("vec_id", "deviation", quantized("embedding", 1024, offset).alias("x"))


def _rows():
    random = np.random.default_rng(3)
    base = random.normal(size=(40, 5)) @ random.normal(size=(5, 5))
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(base.astype(np.float32))]
    return rows + [(100 + i, rows[7][1]) for i in range(30)] + [(7, rows[7][1]), (None, rows[3][1])]


# Made-up broken vectors: none of them may count.
_BROKEN = [(900, None), (901, [1.0, None, 2.0, 3.0, 4.0]), (902, [float("nan")] * 5), (903, [float("inf")] * 5), (904, []), (905, [1.0])]


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitened_vectors_equal_those_of_numpy(spark, count_copies):
    rows = _rows()
    found = whiten_vectors(_vectors(spark, rows + _BROKEN), _folder(), 3, count_copies).collect()
    x = np.array([np.floor(1024 * np.array(v, float)) for _, v in rows]).astype(int) + 100_000
    fit = x if count_copies else np.unique(x, axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, ddof=0))
    n, sums = len(fit), fit.sum(axis=0)
    assert len(found) == 3 * len(rows)
    assert {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    expected = []
    for (key, _), vector in zip(rows, x):
        for c in range(3):
            value = (vector - sums / n) @ directions[:, -1 - c] / np.sqrt(variances[-1 - c])
            expected.append((str(key), c + 1, int(((n * vector - sums) ** 2).sum()), abs(value), variances[-1 - c] / variances.sum()))
    got = sorted((str(r.vec_id), r.component, r.deviation, abs(r.whitened), r.explained) for r in found)
    for a, b in zip(got, sorted(expected), strict=True):
        assert a[:3] == b[:3] and np.allclose(a[3:], b[3:], atol=1e-8)


def test_a_component_has_one_sign_for_all_rows(spark):
    found = whiten_vectors(_vectors(spark, [(i, [float(i), 2.0 * i]) for i in range(9)]), _folder()).collect()
    values = [r.whitened for r in sorted(found, key=lambda r: r.vec_id)]
    assert len(values) == 9 and (values == sorted(values) or values == sorted(values, reverse=True))


def test_tables_without_variance_give_no_rows(spark):
    for rows in [[], _BROKEN[:4], [(1, [1.0, 2.0])] * 3, [(1, [])]]:
        assert whiten_vectors(_vectors(spark, rows), _folder()).count() == 0


def test_far_entries_are_bounded_and_leave_an_unknown_deviation(spark):
    found = whiten_vectors(_vectors(spark, [(1, [3e38, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 1.0])]), _folder(), 1).collect()
    assert {r.vec_id: r.deviation is None for r in found} == {1: True, 2: True, 3: True}
    assert all(np.isfinite(r.whitened) for r in found)


def test_a_vector_without_entries_on_the_grid_stays_null(spark):
    rows = spark.createDataFrame([(1, [0.5, -0.0001])], "vec_id long, e array<double>").select(quantized(F.col("e"), 10).alias("x"))
    assert rows.first().x == [5, -1]

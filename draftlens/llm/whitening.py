"""Whitened embeddings: uncorrelated components of variance one.

Vectors are put on an integer grid first. Equal vectors are then equal exactly,
so each distinct one is worked on once, with its number of copies as weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Finite entries beyond this count as it, so that sums over the vectors stay exact.
_FARTHEST = float(1 << 40)


def quantized(column: str, steps: int, offset: int = 0) -> Column:
    """A vector's entries as integers: whole steps of 1 / ``steps``, rounded down, plus ``offset``.

    Null for a null vector and for one with a null, NaN or infinite entry.
    """
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    bounded = lambda c: F.greatest(F.least(F.lit(steps) * c.cast("double"), F.lit(_FARTHEST)), F.lit(-_FARTHEST))
    return F.when(finite, F.transform(column, lambda c: F.floor(bounded(c)) + F.lit(offset).cast("long")))


def whiten_vectors(vectors: DataFrame, folder: str, most: int = 8, count_copies: bool = True) -> DataFrame:
    """Project integer vectors on their ``most`` strongest principal components, each scaled to variance one.

    ``vectors`` needs ``vec_id`` and ``x`` (array<long>); other columns are
    ignored. The covariance is that of all vectors, or with ``count_copies``
    off that of the distinct ones. ``folder`` is a new folder that all nodes
    reach; the distinct vectors are stored there.

    Returns a row per vector and component: ``vec_id``, ``component`` (from 1,
    by falling variance), ``n`` (vectors that the covariance counts),
    ``deviation`` (``n`` * ``n`` times the squared distance from the mean, exact;
    null beyond the range of a long), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity, at most, in any entry).

    Repeated rows and null ids are rows like others. Null vectors have no rows,
    nor have those of another length than most (the longer on a tie), which
    share no space with the rest. Components without variance are left out, so
    that a table of equal vectors gives no rows.
    """
    spark = vectors.sparkSession
    vectors = vectors.where("x is not null").select("vec_id", "x")
    vectors.groupBy("x").agg(F.count("*").alias("copies")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    lengths = distinct.select("x", weight.alias("weight")).groupBy(F.size("x").alias("size")).agg(F.sum("weight").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    size, n = usual or (0, 0)
    distinct = distinct.where(F.size("x") == size).select("x", weight.alias("weight"))

    sums = _added(distinct, lambda x, weight: weight @ x, size, size, "long")
    whole = sums // max(n, 1)
    part = (sums - whole * n) / max(n, 1)
    centred = lambda x: (x - whole) - part
    covariance = _covariance(distinct, centred, size, size, n)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    rounding = size * np.finfo(float).eps * variances[:1].sum()
    kept = min(most, int((variances > rounding).sum()))
    scaled = directions[:, :kept] / np.sqrt(variances[:kept])
    whitened = lambda x: centred(x) @ scaled
    means = _added(distinct, lambda x, weight: weight @ whitened(x), size, kept, "double") / max(n, 1)
    error = np.abs(_covariance(distinct, lambda x: whitened(x) - means, size, kept, n) - np.eye(kept)).max(initial=0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, size)
            apart = n * x - sums
            # Sums of 64-bit integers wrap, which leaves those within the range right.
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            places = pa.array(np.arange(len(x) + 1, dtype=np.int32) * kept)
            lists = pa.ListArray.from_arrays(places, pa.array(whitened(x).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], ["x", "deviation", "components"])

    projected = distinct.mapInArrow(project, "x array<long>, deviation long, components array<double>")
    share = F.array(*(F.lit(float(v)) for v in variances[:kept] / max(variances.sum(), 1e-300))).cast("array<double>")
    return vectors.join(projected, "x").select("vec_id", "deviation", F.posexplode("components").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(share, "place").alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), size)


def _covariance(distinct: DataFrame, centred: Callable, size: int, width: int, n: int) -> np.ndarray:
    """Weighted covariance of centred rows, each task multiplying its own."""

    def product(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
        rows = centred(x)
        return ((rows * weight[:, None]).T @ rows).ravel()

    return _added(distinct, product, size, width * width, "double").reshape(width, width) / max(n, 1)


def _added(distinct: DataFrame, of: Callable, size: int, places: int, kind: str) -> np.ndarray:
    """The sum over all tasks of the ``places`` numbers that ``of`` makes from vectors and weights.

    Tasks add up their own rows, Spark adds up the tasks' sums place by place, and
    only one number for each place reaches the driver.
    """
    dtype = np.int64 if kind == "long" else np.float64

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(places, dtype)
        for batch in batches:
            total += of(_matrix(batch, size), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(places)), pa.array(total)], ["place", "value"])

    sums = distinct.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.toArrow()
    total = np.zeros(places, dtype)
    total[found["place"].to_numpy()] = found["value"].to_numpy()
    return total

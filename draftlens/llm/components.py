"""Connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame, folder: str) -> DataFrame:
    """Link every node of ``links`` (``a``, ``b``: long) to the smallest node it reaches.

    Each task first joins what its own links connect. Then, in rounds, every node
    passes the smallest node near it on to its neighbours, until nothing changes;
    the number of rounds grows with the logarithm of the longest chain. Only
    minima are gathered by node, so a node with very many links is no hot spot.
    Every round is written to a folder of its own below ``folder``. Returns
    ``node`` and ``root``, for nodes that aren't a root themselves.
    """
    spark, before, turn = links.sparkSession, None, 0
    links = links.mapInArrow(_join_locally, "a long, b long")
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = now, turn + 1
        links = _pass_on(_pass_on(links, larger=True), larger=False)


def _pass_on(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours, and itself, to the smallest of them all."""
    both = links.select("a", "b").union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    near = both.join(least, "a")
    if larger:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = near.select("b", "least").union(near.select("a", "least")).toDF("a", "b")
    return moved.where("a > b").distinct()


def _join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    above: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (up := above.get(top, top)) != top:
            top = up
        while node != top:
            above[node], node = top, above.get(node, top)
        return top

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            above[max(a, b)] = min(a, b)
    pairs = np.array([(node, root(node)) for node in list(above)], np.int64).reshape(-1, 2)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

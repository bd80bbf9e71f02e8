"""Sets of items that often occur together."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sets(baskets: DataFrame, items: str, least_share: float) -> DataFrame:
    """Pairs and triples of items that at least ``least_share`` of all baskets hold together.

    ``items`` is an array; nulls and repeats in it don't count, nor do baskets
    without items. The search goes level by level: pairs are formed only of items that
    are frequent on their own, and triples only of frequent pairs. Each basket forms
    its own sets, and only counts of sets are shuffled. Baskets must be small, as
    squads are: one of n frequent items forms n * n / 2 pairs. They are read four times.

    Returns ``item_1`` < ``item_2`` < ``item_3`` (null in a pair), ``baskets`` that hold
    the set, their ``share`` of all, and ``lift``: the share relative to what chance
    would give, which is the product of the items' own shares.
    """
    spark = baskets.sparkSession
    held = baskets.select(F.array_sort(F.array_distinct(F.array_compact(items))).alias("items")).where(F.size("items") > 0)
    total = held.count()
    enough = F.col("baskets") >= least_share * total
    singles = held.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("baskets")).where(enough)
    # At most (items in a basket) / least_share items can be frequent, so they fit on the driver.
    counts = {row.item: row.baskets for row in singles.collect()}

    if not counts:
        kind = singles.schema["item"].dataType.simpleString()
        return spark.createDataFrame([], f"item_1 {kind}, item_2 {kind}, item_3 {kind}, baskets long, share double, lift double")
    kind = held.schema["items"].dataType.elementType
    names = sorted(counts)
    sets = f"a {kind.simpleString()}, b {kind.simpleString()}, c {kind.simpleString()}, baskets long"

    def frequent(pairs: np.ndarray | None) -> DataFrame:
        return held.mapInArrow(_count_sets(names, pairs), sets).groupBy("a", "b", "c").agg(F.sum("baskets").alias("baskets")).where(enough)

    # These are few as well: at most (pairs in a basket) / least_share.
    pairs = frequent(None).collect()
    together, place = np.zeros((len(names), len(names)), bool), {item: i for i, item in enumerate(names)}
    for pair in pairs:
        together[place[pair.a], place[pair.b]] = True

    own = F.create_map(*(F.lit(x) for item, n in counts.items() for x in (item, n / total)))
    found = spark.createDataFrame(pairs, sets).unionAll(frequent(together))
    share = F.col("baskets") / F.lit(total)
    chance = own[F.col("a")] * own[F.col("b")] * F.when(F.col("c").isNull(), 1.0).otherwise(own[F.col("c")])
    return found.select(
        F.col("a").alias("item_1"), F.col("b").alias("item_2"), F.col("c").alias("item_3"), "baskets", share.alias("share"), (share / chance).alias("lift")
    )


def _count_sets(names: list, pairs: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the pairs of ``names`` in baskets of sorted items or, given which ``pairs`` are frequent, the triples made of those."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            baskets, n = batch.column(0), len(names)
            known = pa.array(names, baskets.type.value_type)
            items = pc.fill_null(pc.index_in(baskets.flatten(), known), -1).to_numpy().astype(np.int64)
            owner = pc.list_parent_indices(baskets).to_numpy()[items >= 0]
            items = items[items >= 0]
            sizes = np.bincount(owner, minlength=len(baskets))
            codes = [np.empty(0, np.int64)]
            for size in np.unique(sizes[sizes > (1 if pairs is None else 2)]).tolist():
                alike = items[sizes[owner] == size].reshape(-1, size)
                a, b, *c = (alike[:, at].ravel() for at in np.array(list(combinations(range(size), 2 if pairs is None else 3))).T)
                if c:
                    kept = pairs[a, b] & pairs[a, c[0]] & pairs[b, c[0]]
                    a, b, c = a[kept], b[kept], c[0][kept]
                codes.append((a * n + b) * n + (c if pairs is not None else 0))
            codes, baskets = np.unique(np.concatenate(codes), return_counts=True)
            a, b, c = (known.take(pa.array(x)) for x in (codes // n // n, codes // n % n, codes % n))
            if pairs is None:
                c = pa.nulls(len(codes), known.type)
            yield pa.RecordBatch.from_arrays([a, b, c, pa.array(baskets.astype(np.int64))], ["a", "b", "c", "baskets"])

    return count

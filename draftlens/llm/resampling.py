"""Choose documents that resemble a target corpus, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.samples import labelled_sample
from draftlens.llm.words import split_words, text_slices


def resample_documents(
    docs: DataFrame,
    labels: DataFrame,
    folder: str,
    share: float = 0.8,
    label: str = "quality",
    most_target: int = 20_000,
    slots: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Draw ``share`` of the documents, without replacement, in proportion to their importance.

    Two generative models count hashed words and word pairs: one over the
    target, up to ``most_target`` documents labelled 1, and one over all of
    ``docs``. A document's weight is the ratio of its probabilities under the
    two. Adding Gumbel noise to the logarithm of the weight and taking the
    largest sums draws from the weights exactly.

    Returns ``doc_id``, ``log_weight`` and ``gumbel_key`` of the documents drawn;
    equal keys at the border are all drawn. A null or empty text weighs 1. If no
    document is labelled 1, all weigh 1. ``folder`` takes the weights of all
    documents, a few numbers each.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    target = labelled_sample(docs, labels.where(F.col(label) == 1), label, most_target).select("text")
    raw, wanted = (_model(x, slots) for x in (docs.select("text"), target))
    ratio = np.log(wanted) - np.log(raw) if np.ptp(wanted) else np.zeros(slots)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch.column(1)):
                owner, slot = _slots(batch.column(1).slice(at, to - at), slots)
                weights = np.bincount(owner, ratio[slot], to - at)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, to - at), pa.array(weights)], ["doc_id", "log_weight"])

    key = docs.schema["doc_id"].dataType.simpleString()
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    docs.mapInArrow(weigh, f"doc_id {key}, log_weight double").withColumn(
        "gumbel_key", F.col("log_weight") - F.log(-F.log(uniform))
    ).write.parquet(folder)
    weighed = spark.read.parquet(folder)
    return weighed.where(F.col("gumbel_key") >= kth_largest(weighed, "gumbel_key", round(share * weighed.count())))


def _slots(texts: pa.Array, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the slot of every word and word pair."""
    words = split_words(texts)
    hashes, owner = words.hashes(), words.owner()
    starts, pairs = words.runs(hashes, 2)
    return np.concatenate([owner, owner[starts]]), (np.concatenate([hashes, pairs]) % np.uint64(slots)).astype(np.int64)


def _model(texts: DataFrame, slots: int) -> np.ndarray:
    """The probability of each slot, with one added to every count; ``slots`` numbers reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.int64)
        for batch in batches:
            for at, to in text_slices(batch.column(0)):
                total += np.bincount(_slots(batch.column(0).slice(at, to - at), slots)[1], minlength=slots)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    counts = np.ones(slots)
    for row in texts.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.slot] += row.n
    return counts / counts.sum()


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 2_000) -> float:
    """The ``k``-th largest value of a double column, by ever finer histograms.

    Each pass counts the rows of ``bins`` equal bins and goes on inside the one
    that holds the value, so no task sorts all rows and only counts reach the driver.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None or k <= 0:
        return float("inf")
    while True:
        width = (high - low) / bins
        if width == 0 or low + width == low:
            return low
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)).alias("bin")
        inside = rows.where(F.col(column).between(low, high))
        found = inside.groupBy(place).agg(F.count("*"), F.min(column), F.max(column)).collect()
        for _, n, least, most in sorted(found, reverse=True):
            if k <= n:
                low, high = least, most
                break
            k -= n
        if k == n:
            return low

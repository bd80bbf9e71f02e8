"""Bounded samples of labelled documents, for models that are trained on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``docs`` with the ``label`` of up to ``most`` labelled documents, drawn by a hash of their ids.

    Rows without an id or a label don't count, and an id labelled twice counts
    once, with its largest label. The drawn ids are few by definition, so they are
    broadcast and the texts aren't shuffled. Returns ``doc_id``, the columns of
    ``docs`` beside it and ``label``.
    """
    drawn = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.join(F.broadcast(drawn), "doc_id")

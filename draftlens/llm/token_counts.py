"""Count documents and tokens in flat token files that have no index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.llm.files import mapped

_BLOCK_IDS = 1 << 22


def count_tokens(files: DataFrame, end_id: int, folder: str, dtype: str = "<u2", block_ids: int = _BLOCK_IDS) -> DataFrame:
    """The place and length of every document in flat files of token ids.

    ``files`` has a row per file: ``ids``, its path, and ``n_ids``, its length.
    The files have no offsets; a document ends with ``end_id``. Every file is cut
    into blocks, and each task searches whole blocks for that id at once. A
    document may start in one block and end in a later one: a prefix scan over
    the blocks' last separators gives each block the place where its first
    document starts, and the number of documents before it.

    Returns ``ids``, ``document`` (its number in the file, from 0), ``start``
    and ``n_tokens`` with the end id. Ids after the last separator are a
    document that was cut short: ``complete`` is false for it. Null and empty
    files have no documents. ``folder`` keeps the blocks' summary between the
    two passes; it has a row per block.
    """
    spark = files.sparkSession
    size = F.col("n_ids")
    blocks = files.where(size > 0).select(
        "ids", size, F.explode(F.sequence(F.lit(0).cast("long"), size - 1, F.lit(block_ids).cast("long"))).alias("block")
    )

    def separators(row: dict) -> np.ndarray:
        ids = mapped(row["ids"], dtype, row["block"], block_ids)
        return np.flatnonzero(ids == end_id) + row["block"]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [separators(row) for row in batch.to_pylist()]
            last = pa.array([int(x[-1]) + 1 if len(x) else None for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, last, pa.array(list(map(len, found)), pa.int64())],
                ["ids", "n_ids", "block", "last", "n_ends"],
            )

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = separators(row) + 1
                complete = np.ones(len(ends), bool)
                if row["block"] + block_ids >= row["n_ids"] and (ends[-1] if len(ends) else row["open"]) < row["n_ids"]:
                    ends, complete = np.append(ends, row["n_ids"]), np.append(complete, False)
                starts = np.concatenate([[row["open"]], ends[:-1]])[: len(ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["ids"]] * len(ends), pa.string()),
                        pa.array(np.arange(len(ends)) + row["before"]),
                        pa.array(starts.astype(np.int64)),
                        pa.array((ends - starts).astype(np.int64)),
                        pa.array(complete),
                    ],
                    ["ids", "document", "start", "n_tokens", "complete"],
                )

    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = blocks.repartition(spread, "ids", "block")
    found.mapInArrow(summarise, "ids string, n_ids long, block long, last long, n_ends long").write.parquet(folder)
    before = Window.partitionBy("ids").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = spark.read.parquet(folder).select(
        "ids",
        "n_ids",
        "block",
        F.coalesce(F.max("last").over(before), F.lit(0)).alias("open"),
        F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("before"),
    )
    return stitched.repartition(spread, "ids", "block").mapInArrow(
        locate, "ids string, document long, start long, n_tokens long, complete boolean"
    )

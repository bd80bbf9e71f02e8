"""Token files: flat unsigned integers, with 64-bit document offsets beside them.

A training job maps the files into memory and reads any document or any window
of ids without parsing. Each file holds a range of document ids in ascending
order; a small index table lists the files with their place in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.llm.encoding import encoder, read_vocabulary
from draftlens.llm.files import create, mapped, new_name

#: Stands for a null document id in the files.
NO_ID = np.iinfo(np.int64).min
_OUT_BYTES = 4 << 20
_INDEX = "ids string, offsets string, documents string, first_id long, n_documents long, n_ids long"


def write_token_files(
    docs: DataFrame,
    vocabulary: str,
    folder: str,
    end_id: int,
    short: bool = True,
    partitions: int | None = None,
    special_tokens: bool = False,
    ordered: bool = True,
) -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending order of ``doc_id``.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Each document ends with ``end_id``; a null or empty text is that id
    alone. Rows with equal ids are documents of their own; null ids come first.
    ``short`` stores two bytes an id, for vocabularies up to 65,536. Names of special
    tokens in a text are ordinary text, unless ``special_tokens`` is set. With
    ``ordered`` off, documents stay in the order and the partitions in which they are
    read, which saves the shuffle.

    Returns the index, also kept in ``folder``/index: a row per file with
    ``start``, the number of ids in all files before it (a prefix sum over the
    files' sizes). No documents give no files and an empty index.
    """
    spark = docs.sparkSession
    source, dtype = read_vocabulary(vocabulary), "<u2" if short else "<u4"
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(source, short, special_tokens).encode, np.array([end_id], dtype).tobytes()
        first, n_ids, n_documents, names = None, 0, 0, [new_name(folder, x) for x in (".ids", ".offsets", ".documents")]
        for batch in batches:
            if not batch.num_rows:
                continue
            if first is None:
                files = [create(name) for name in names]
                files[1].write(np.zeros(1, "<i8").tobytes())
            keys = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8")
            first = int(keys[0]) if first is None else first
            sizes = []
            for ids in ids_of(x.as_py() for x in batch.column(1)):
                files[0].write(ids + end)
                sizes.append(len(ids) // len(end) + 1)
            ends = n_ids + np.cumsum(sizes)
            files[1].write(ends.astype("<i8").tobytes())
            files[2].write(keys.tobytes())
            n_ids, n_documents = int(ends[-1]), n_documents + len(keys)
        if first is not None:
            for file in files:
                file.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([x]) for x in (*names, first, n_documents, n_ids)],
                ["ids", "offsets", "documents", "first_id", "n_documents", "n_ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if ordered:
        rows = rows.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    rows.mapInArrow(write, _INDEX).write.parquet(f"{folder}/files")
    before = Window.orderBy("first_id", "ids").rowsBetween(Window.unboundedPreceding, -1)
    index = spark.read.parquet(f"{folder}/files").select(
        "*", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), F.lit(dtype).alias("dtype")
    )
    index.write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files that `write_token_files` wrote to ``folder``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, little-endian unsigned 32-bit integers with the end id.
    """
    index = spark.read.parquet(f"{folder}/index")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets = mapped(row["ids"], row["dtype"]), mapped(row["offsets"], "<i8")
                keys, at = mapped(row["documents"], "<i8"), 0
                while at < len(keys):
                    most = offsets[at] + _OUT_BYTES // 4
                    to = max(at + 1, int(np.searchsorted(offsets, most, "right")) - 1)
                    block = ids[offsets[at] : offsets[to]].astype("<u4").tobytes()
                    bounds = ((offsets[at : to + 1] - offsets[at]) * 4).astype(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys[at:to], mask=keys[at:to] == NO_ID),
                            pa.array(offsets[at:to] + row["start"]),
                            pa.array(np.diff(offsets[at : to + 1])),
                            pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(bounds), pa.py_buffer(block)]),
                        ],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )
                    at = to

    files = max(1, index.count())
    return index.repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")

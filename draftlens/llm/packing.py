"""Training sequences without padding: documents cut into power-of-two lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.encoding import KEPT_PIECES, encoder, read_vocabulary

_OUT_BYTES = 4 << 20
_PIECES = "doc_id {}, start long, length long, doc_tokens long, ids binary"


def cut_lengths(size: int, longest: int) -> list[int]:
    """The powers of two, largest first and none over ``longest``, that add up to ``size``."""
    rest = size % longest
    return [longest] * (size // longest) + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1]


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    longest: int = 2048,
    special_tokens: bool = False,
    kept_pieces: int = KEPT_PIECES,
) -> DataFrame:
    """Encode whole texts and cut each into sequences of binary lengths.

    A document of 2,500 ids becomes sequences of 2048, 256, 128, 64 and 4. Each
    sequence holds one piece of one document, so attention never crosses
    documents and nothing is padded; a training batch takes sequences of one
    ``length``, the bucket. ``longest`` must be a power of two.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document ends with ``end_id``, and a null or empty text is that id alone. Names
    of special tokens in a text are ordinary text, unless ``special_tokens`` is set.
    Fewer ``kept_pieces`` of text in a worker's store take less memory and more time.
    Returns a row per piece: ``doc_id``, ``start`` (the document's ids before
    it), ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` (unique) and ``offset`` (always 0). It is one pass over the
    texts, without a shuffle.
    """
    source = read_vocabulary(vocabulary)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(source, False, special_tokens, kept_pieces).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[int] = []
            whole: list[bytes] = []
            size = 0
            for row, ids in enumerate(ids_of(x.as_py() for x in batch.column(1))):
                rows.append(row)
                whole.append(ids + end)
                size += len(whole[-1])
                if size > _OUT_BYTES:
                    yield _pieces(batch.column(0), rows, whole, longest)
                    rows, whole, size = [], [], 0
            if rows:
                yield _pieces(batch.column(0), rows, whole, longest)

    key = docs.select("doc_id").schema[0].dataType.simpleString()
    pieces = docs.select("doc_id", "text").mapInArrow(pack, _PIECES.format(key))
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def _pieces(keys: pa.Array, rows: list[int], whole: list[bytes], longest: int) -> pa.RecordBatch:
    tokens = [len(ids) // 4 for ids in whole]
    cuts = [cut_lengths(n, longest) for n in tokens]
    counts = [len(cut) for cut in cuts]
    lengths = np.fromiter((x for cut in cuts for x in cut), np.int64, sum(counts))
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    before = np.repeat(np.cumsum(tokens) - tokens, counts)
    ids = [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(b"".join(whole))]
    return pa.RecordBatch.from_arrays(
        [
            keys.take(pa.array(np.repeat(rows, counts))),
            pa.array(bounds[:-1] - before),
            pa.array(lengths),
            pa.array(np.repeat(tokens, counts)),
            pa.Array.from_buffers(pa.binary(), len(lengths), ids),
        ],
        ["doc_id", "start", "length", "doc_tokens", "ids"],
    )


def write_buckets(pieces: DataFrame, folder: str) -> DataFrame:
    """Write the sequences with a folder for each length, the bucket a batch is drawn from, and read them back.

    A filter on ``length`` then reads that bucket alone.
    """
    pieces.write.option("compression", "zstd").partitionBy("length").parquet(folder)
    return pieces.sparkSession.read.schema(pieces.schema).parquet(folder).select(pieces.columns)

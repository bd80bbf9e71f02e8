"""Find which hashes of a corpus occur in more than one place, without a row for each.

Documents are dealt into segments of bounded size. A segment sends each bucket of
hash values one sorted array of its distinct values; a bucket compares the
arrays and returns to each segment those of its values that repeat. A value that
is everywhere takes one entry a segment, so no bucket grows with its copies.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.words import text_slices

_SEGMENT_CHARACTERS = 8 << 20
SENT = "bucket long, segment long, hashes binary, marked binary, multiple binary"


def segmented(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id`` and ``text`` of ``docs`` with a ``segment`` each, and how many segments there are."""
    docs = docs.select("doc_id", "text")
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    n = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), characters // _SEGMENT_CHARACTERS + 1)
    return docs.withColumn("segment", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n))), n


def texts_of(table: pa.Table) -> list[tuple[pa.Array, pa.Array]]:
    """Ids and texts of a segment, in slices of bounded size."""
    table = table.combine_chunks()
    if not table.num_rows:
        return []
    ids, texts = (table[name].combine_chunks() for name in ("doc_id", "text"))
    return [(ids.slice(at, to - at), texts.slice(at, to - at)) for at, to in text_slices(texts)]


def _packed(values: np.ndarray) -> bytes:
    """Sorted values byte by byte of significance: their upper bytes compress to almost nothing."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


class Repeats:
    """One search for repeated hashes over ``segments`` segments.

    With ``exact``, values keep all 64 bits; otherwise 32 bits beside their
    bucket, which lets about one value in 10,000 pass by chance.
    """

    def __init__(self, segments: int, exact: bool):
        self.buckets = 2 * segments
        self.dtype = np.uint64 if exact else np.uint32

    def _keys(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = hashes if self.dtype is np.uint64 else (hashes >> np.uint64(32)).astype(np.uint32)
        return (hashes % np.uint64(self.buckets)).astype(np.int64), values

    def sent(self, segment: int, hashes: np.ndarray, marked: np.ndarray) -> pa.Table:
        """A segment's hashes as rows for their buckets. Only values that are ``marked`` somewhere can repeat."""
        bucket, values = self._keys(hashes)
        order = np.lexsort((values, bucket))
        bucket, values, marked = bucket[order], values[order], marked[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (bucket[1:] != bucket[:-1])
        first = np.flatnonzero(new)
        counts = np.diff(np.append(first, len(values)))
        marked = np.logical_or.reduceat(marked, first) if len(first) else marked
        bucket, values, multiple = bucket[first], values[first], counts > 1
        used, starts = np.unique(bucket, return_index=True)
        spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(bucket)]))
        return pa.table(
            {
                "bucket": pa.array(used, pa.int64()),
                "segment": pa.array([segment] * len(used), pa.int64()),
                "hashes": pa.array([_packed(values[a:b]) for a, b in spans], pa.binary()),
                "marked": pa.array([np.packbits(marked[a:b]).tobytes() for a, b in spans], pa.binary()),
                "multiple": pa.array([np.packbits(multiple[a:b]).tobytes() for a, b in spans], pa.binary()),
            }
        )

    def repeated(self, sent: DataFrame) -> DataFrame:
        """For each segment, those of its values that occur in another place and are marked in one."""
        dtype = self.dtype

        def compare(table: pa.Table) -> pa.Table:
            rows = table.to_pylist()
            values = [_unpacked(row["hashes"], dtype) for row in rows]
            flags = [
                np.concatenate([np.unpackbits(np.frombuffer(row[name], np.uint8), count=len(v)) for row, v in zip(rows, values)])
                for name in ("marked", "multiple")
            ]
            together = np.concatenate(values)
            order = np.argsort(together, kind="stable")
            ordered = together[order]
            first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            counts = np.diff(np.append(first, len(ordered)))
            marked, multiple = (np.maximum.reduceat(flag[order], first) > 0 for flag in flags)
            hit = np.empty(len(together), bool)
            hit[order] = np.repeat(marked & (multiple | (counts > 1)), counts)
            own = [v[h] for v, h in zip(values, np.split(hit, np.cumsum([len(v) for v in values])[:-1]))]
            kept = [i for i, v in enumerate(own) if len(v)]
            return pa.table(
                {
                    "segment": pa.array([rows[i]["segment"] for i in kept], pa.int64()),
                    "bucket": pa.array([rows[i]["bucket"] for i in kept], pa.int64()),
                    "hashes": pa.array([_packed(own[i]) for i in kept], pa.binary()),
                }
            )

        return sent.groupBy("bucket").applyInArrow(compare, "segment long, bucket long, hashes binary")

    def member(self, answer: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
        """A test of whether hashes of a segment are among the repeated values it got back."""
        parts = [(row["bucket"], _unpacked(row["hashes"], self.dtype)) for row in answer.to_pylist()]
        parts.sort(key=lambda part: part[0])
        values = np.concatenate([np.empty(0, self.dtype), *(v for _, v in parts)])
        bounds = np.zeros(self.buckets + 1, np.int64)
        for bucket, v in parts:
            bounds[bucket + 1] = len(v)
        bounds = np.cumsum(bounds)
        if self.dtype is np.uint64:
            values = np.sort(values)
            return lambda hashes: _among(hashes, values)
        keys = (np.repeat(np.arange(self.buckets), np.diff(bounds)).astype(np.uint64) << np.uint64(32)) | values

        def among(hashes: np.ndarray) -> np.ndarray:
            bucket, short = self._keys(hashes)
            return _among((bucket.astype(np.uint64) << np.uint64(32)) | short, keys)

        return among


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values



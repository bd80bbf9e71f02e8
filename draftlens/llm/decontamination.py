"""Find benchmark passages in training texts with a positional inverted index.

The index is cut by document, as in a search engine: each segment holds a few
thousand documents with the sorted postings of all their words. A search reads
every segment once, so neither building nor searching shuffles the texts, and a
word that is everywhere only lengthens one list in each segment.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm.words import split_words, text_slices

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_ALPHANUMERIC = (_BYTES >= 128) | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 48) & (_BYTES <= 57)
_SEGMENT_BYTES = 8 << 20
_BLOCK_CHARACTERS = 16 << 20
_MOST_CANDIDATES = 1 << 21
_MATCHES = "array<struct<start: int, end: int, item_id: {}>>"


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write the postings of every word of ``docs`` (``doc_id``, ``text``) to ``folder``.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z in lower case. A segment has the words' 64-bit hashes in
    ascending order, how often each occurs, and all positions, word by word. A
    null or empty text is a document without words.
    """

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch.column(1), _SEGMENT_BYTES):
                words = split_words(batch.column(1).slice(at, to - at), _ALPHANUMERIC, _LOWER)
                hashes = words.hashes()
                order = np.argsort(hashes, kind="stable")
                terms, counts = np.unique(hashes[order], return_counts=True)
                parts = [words.bounds.astype("<u4"), terms, counts.astype("<u4"), order.astype("<u4")]
                keys = batch.column(0).slice(at, to - at)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([uuid.uuid4().hex]),
                        pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                        *(pa.array([part.tobytes()]) for part in parts),
                    ],
                    ["segment", "doc_ids", "bounds", "terms", "counts", "positions"],
                )

    key = docs.select("doc_id").schema[0].dataType.simpleString()
    docs.select("doc_id", "text").mapInArrow(
        invert, f"segment string, doc_ids array<{key}>, bounds binary, terms binary, counts binary, positions binary"
    ).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def find_passages(
    index: DataFrame,
    benchmark: DataFrame,
    folder: str,
    window: int = 10,
    slop: int = 0,
    shortest: int = 1,
    block_characters: int = _BLOCK_CHARACTERS,
) -> DataFrame:
    """Where passages of ``benchmark`` (``item_id``, ``text``) occur in the indexed documents.

    A passage is any ``window`` consecutive words of an item, or all words of a
    shorter one; items of fewer than ``shortest`` words aren't searched for. The search starts at the passage's rarest word of a segment and
    keeps the places where every other word has a posting at its own distance.
    In a proximity match, each word may stand up to ``slop`` words from its place
    behind a common start, in the same document.

    Returns a row for every document: ``doc_id``, ``n_words``, ``matches``, the spans
    of words (``start``, ``end`` after the last) in which passages of an item occur,
    and ``near``, the same for proximity matches, with ``slop`` words on both sides.

    Each task gets a block of items of about ``block_characters``. A benchmark of
    several blocks is searched for block by block: the matches of one are written
    to ``folder`` before the next is loaded, so the driver and the tasks never hold
    more than one.
    """
    key = benchmark.select("item_id").schema[0].dataType.simpleString()
    ids = index.select("doc_ids").schema[0].dataType.elementType.simpleString()
    result = f"segment string, row int, doc_id {ids}, n_words long, matches {_MATCHES.format(key)}, near {_MATCHES.format(key)}"
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = characters // block_characters + 1
    if blocks == 1:
        found = index.mapInArrow(_search(items.toArrow(), window, slop, shortest), result)
        return found.select("doc_id", "n_words", "matches", "near")
    read = index.sparkSession.read
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block")
    items.select("*", number).repartition("block").write.partitionBy("block").parquet(f"{folder}/items")
    parts = read.parquet(f"{folder}/items")
    for block in range(blocks):
        part = parts.where(F.col("block") == block).select("item_id", "text").toArrow()
        found = index.mapInArrow(_search(part, window, slop, shortest), result)
        # The first block lists every document, the others only those with matches.
        found.where((F.size("near") > 0) | F.lit(block == 0)).write.parquet(f"{folder}/found/{block}")
    joined = read.schema(result).parquet(*(f"{folder}/found/{block}" for block in range(blocks))).groupBy("segment", "row")
    return joined.agg(
        F.first("doc_id").alias("doc_id"),
        F.first("n_words").alias("n_words"),
        *(F.flatten(F.collect_list(name)).alias(name) for name in ("matches", "near")),
    ).select("doc_id", "n_words", "matches", "near")


def _search(items: pa.Table, window: int, slop: int, shortest: int):
    """A function from index segments to their documents' matches."""
    words = split_words(items["text"].combine_chunks(), _ALPHANUMERIC, _LOWER)
    vocabulary, terms = np.unique(words.hashes(), return_inverse=True)
    sizes = np.diff(words.bounds)
    passages = []
    for size in {window, *sizes[(sizes >= max(1, shortest)) & (sizes < window)].tolist()}:
        whole = sizes >= max(window, shortest) if size == window else sizes == size
        counts = np.where(whole, sizes - size + 1, 0)
        item = np.repeat(np.arange(len(sizes)), counts)
        start = words.bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)
        if len(item):
            both = np.concatenate([item[:, None], terms[start[:, None] + np.arange(size)]], 1)
            both = np.unique(both, axis=0)
            passages.append((both[:, 0], both[:, 1:]))
    item_ids = items["item_id"].combine_chunks()

    def listed(spans: np.ndarray, bounds: np.ndarray) -> pa.Array:
        doc, item, start, end = spans
        matches = pa.StructArray.from_arrays(
            [pa.array((start - bounds[doc]).astype(np.int32)), pa.array((end - bounds[doc]).astype(np.int32)), item_ids.take(pa.array(item))],
            ["start", "end", "item_id"],
        )
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(len(bounds))).astype(np.int32)), matches)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment, doc_ids, *parts = (column[row] for column in batch.columns)
                bounds, own, counts, positions = (
                    np.frombuffer(part.as_buffer(), kind) for part, kind in zip(parts, ("<u4", "<u8", "<u4", "<u4"))
                )
                bounds = bounds.astype(np.int64)
                postings = bounds, own, counts.astype(np.int64), positions
                matches = listed(_spans(passages, vocabulary, *postings, 0), bounds)
                near = listed(_spans(passages, vocabulary, *postings, slop), bounds) if slop else matches
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([segment.as_py()] * n, pa.string()),
                        pa.array(np.arange(n, dtype=np.int32)),
                        doc_ids.values,
                        pa.array(np.diff(bounds)),
                        matches,
                        near,
                    ],
                    ["segment", "row", "doc_id", "n_words", "matches", "near"],
                )

    return search


def _spans(passages, vocabulary, bounds, own, counts, positions, slop):
    """Matches in a segment as document, item, first word and end, merged and sorted by document."""
    place = np.minimum(np.searchsorted(own, vocabulary), max(0, len(own) - 1))
    known = own[place] == vocabulary if len(own) else np.zeros(len(vocabulary), bool)
    first = np.cumsum(counts) - counts
    how_many = np.where(known, counts[place], 0) if len(own) else np.zeros(len(vocabulary), np.int64)
    postings = (np.repeat(np.arange(len(own)), counts) << 32) + positions
    found = [np.empty((0, 4), np.int64)]
    for items, terms in passages:
        rarity = how_many[terms]
        alive = np.flatnonzero(rarity.min(1) > 0)
        if not len(alive):
            continue
        rarest = rarity[alive].argmin(1)
        lists = rarity[alive, rarest]
        cut = np.flatnonzero(np.diff(np.cumsum(lists) // _MOST_CANDIDATES)) + 1
        for some in np.split(np.arange(len(alive)), cut):
            which = np.repeat(some, lists[some])
            nth = np.arange(len(which)) - np.repeat(np.cumsum(lists[some]) - lists[some], lists[some])
            passage, offset = alive[which], rarest[which]
            anchor = positions[first[place[terms[passage, offset]]] + nth].astype(np.int64)
            doc = np.searchsorted(bounds, anchor, "right") - 1
            start = anchor - offset
            # The rarest word may be out of place itself: what is left within twice the distance is tried from every start.
            for reach in [2 * slop, slop] if slop else [0]:
                if reach < 2 * slop:
                    start = (start[:, None] + np.arange(-slop, slop + 1)).ravel()
                    passage, doc = np.repeat(passage, 2 * slop + 1), np.repeat(doc, 2 * slop + 1)
                for k in np.argsort(rarity[alive].mean(0)):
                    base = place[terms[passage, k]].astype(np.int64) << 32
                    low = np.maximum(start + k - reach, bounds[doc])
                    high = np.minimum(start + k + reach, bounds[doc + 1] - 1)
                    at = np.minimum(np.searchsorted(postings, base + low), len(postings) - 1)
                    kept = (low <= high) & (postings[at] >= base + low) & (postings[at] <= base + high)
                    passage, start, doc = passage[kept], start[kept], doc[kept]
            end = np.minimum(start + terms.shape[1] + slop, bounds[doc + 1])
            found.append(np.stack([doc, items[passage], np.maximum(start - slop, bounds[doc]), end], 1))
    spans = np.concatenate(found)
    spans = spans[np.lexsort(spans.T[::-1])]
    if len(spans):
        same = (spans[1:, :2] == spans[:-1, :2]).all(1)
        new = np.concatenate([[True], ~same | (spans[1:, 2] > spans[:-1, 3])])
        last = np.concatenate([np.flatnonzero(new)[1:], [len(spans)]]) - 1
        spans = np.concatenate([spans[new, :3], spans[last, 3:]], 1)
    return spans.T


def covered_words(matches: Column) -> Column:
    """How many words lie inside any span of ``matches``, each counted once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].cast("long").alias("start"), m["end"].cast("long").alias("end"))))
    none = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("total"))

    def add(done: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0).cast("long"), span["end"] - F.greatest(span["start"], done["reach"]))
        return F.struct(F.greatest(done["reach"], span["end"]).alias("reach"), (done["total"] + new).alias("total"))

    return F.aggregate(spans, none, add, lambda done: done["total"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    folder: str,
    window: int = 10,
    slop: int = 0,
    shortest: int = 1,
    block_characters: int = _BLOCK_CHARACTERS,
) -> DataFrame:
    """Index ``docs`` in ``folder`` and search it: ``doc_id``, ``n_words``, ``matches``, ``near``, ``n_hit``, ``items`` and ``near_items``."""
    index = build_index(docs, f"{folder}/index")
    found = find_passages(index, benchmark, f"{folder}/search", window, slop, shortest, block_characters)
    items = lambda matches: F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item_id"].cast("string"))))
    return found.select("*", covered_words(F.col("matches")).alias("n_hit"), items("matches").alias("items"), items("near").alias("near_items"))

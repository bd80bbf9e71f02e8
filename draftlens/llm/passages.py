"""Remove passages that occur more than once in a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from draftlens.llm.repeats import SENT, Repeats, segmented, texts_of
from draftlens.llm.words import split_words


def remove_repeats(docs: DataFrame, window: int = 35, respace: bool = True) -> DataFrame:
    """Remove every word inside ``window`` consecutive words that also start anywhere else.

    Reference blocks of (``window`` + 1) / 2 words are taken one after another
    from every text, so any repeated window holds a whole block of one of its
    copies. All rolling runs of that length probe the blocks. Around each hit the
    windows are compared in full, which extends it to the longest exact repeat.
    All copies go, the first included, also within one document; windows are
    judged on the texts as they came.

    ``docs`` needs ``doc_id`` and ``text``; words are split at ASCII white space.
    Returns for each row ``doc_id``, ``n_words``, ``removed`` (spans of words,
    ``start`` and ``end`` after the last) and ``kept_text``, the other words joined
    by one space. Null and short texts lose nothing. Without ``respace``, texts that
    lose nothing stay exactly as they are. The texts are shuffled once.
    """
    block = (window + 1) // 2
    docs, segments = segmented(docs)
    anchors, windows = Repeats(segments, exact=False), Repeats(segments, exact=True)

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        hashes, marked = [np.empty(0, np.uint64)], [np.empty(0, bool)]
        for _, texts in texts_of(table):
            words = split_words(texts)
            starts, runs = words.runs(words.hashes(), block)
            hashes.append(runs)
            marked.append((starts - words.bounds[words.owner()[starts]]) % block == 0)
        return anchors.sent(key[0].as_py(), np.concatenate(hashes), np.concatenate(marked))

    def extend(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        hit, found = anchors.member(answer), [np.empty(0, np.uint64)]
        for _, texts in texts_of(table):
            words = split_words(texts)
            hashes = words.hashes()
            starts, runs = words.runs(hashes, window)
            found.append(runs[_near_hits(words, hashes, starts, hit)])
        found = np.concatenate(found)
        return windows.sent(key[0].as_py(), found, np.ones(len(found), bool))

    def _near_hits(words, hashes, starts, hit) -> np.ndarray:
        """Whether a window holds a run that a reference block matches."""
        places, runs = words.runs(hashes, block)
        hits = np.zeros(len(words) + 1, np.int64)
        hits[places + 1] = hit(runs)
        hits = np.cumsum(hits)
        return hits[starts + window - block + 1] > hits[starts]

    def remove(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        repeated, out = windows.member(answer), []
        for ids, texts in texts_of(table):
            words = split_words(texts)
            starts, runs = words.runs(words.hashes(), window)
            starts = starts[repeated(runs)]
            steps = np.zeros(len(words) + 1, np.int64)
            np.add.at(steps, starts, 1)
            np.add.at(steps, starts + window, -1)
            out.append(_without(ids, texts, words.bounds, np.cumsum(steps)[:-1] > 0, respace))
        return pa.concat_tables(out)

    own = docs.groupBy("segment")
    hits = anchors.repeated(own.applyInArrow(probe, SENT))
    repeats = windows.repeated(own.cogroup(hits.groupBy("segment")).applyInArrow(extend, SENT))
    key = docs.schema["doc_id"].dataType.simpleString()
    return own.cogroup(repeats.groupBy("segment")).applyInArrow(
        remove, f"doc_id {key}, n_words long, removed array<struct<start: int, end: int>>, kept_text string"
    )


def _without(ids: pa.Array, texts: pa.Array, bounds: np.ndarray, gone: np.ndarray, respace: bool) -> pa.Table:
    """Texts without the words that are ``gone``."""
    edges = np.concatenate([[False], gone[1:] != gone[:-1]]) if len(gone) else gone
    edges[bounds[:-1][bounds[:-1] < len(gone)]] = True
    first = np.flatnonzero(edges)
    last = np.append(first[1:], len(gone))[: len(first)]
    first, last = first[gone[first]], last[gone[first]]
    owner = np.searchsorted(bounds, first, "right") - 1
    own = np.searchsorted(owner, np.arange(len(ids) + 1)).astype(np.int32)
    start, end = (first - bounds[owner]).astype(np.int32), (last - bounds[owner]).astype(np.int32)
    kept = []
    for row, text in enumerate(texts.cast(pa.binary())):
        if not respace and own[row] == own[row + 1]:
            kept.append(text.as_py())
            continue
        words = (text.as_py() or b"").split()
        for i in range(own[row + 1] - 1, own[row] - 1, -1):
            del words[start[i] : end[i]]
        kept.append(b" ".join(words))
    return pa.table(
        {
            "doc_id": ids,
            "n_words": pa.array(np.diff(bounds)),
            "removed": pa.ListArray.from_arrays(pa.array(own), pa.StructArray.from_arrays([pa.array(start), pa.array(end)], ["start", "end"])),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
        }
    )

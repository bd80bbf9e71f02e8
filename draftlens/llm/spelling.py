"""Spelling variants: words one letter apart, grouped under their most frequent form.

Two words that differ by one letter have nearly equal letter counts: the squared
distance of the counts is 1 for a letter more or less and 2 for another letter.
Products of count matrices give these distances for whole blocks of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Every letter belongs to one of so many sets. How often a word uses each set places it in a block.
_SETS = 6
_SET_OF = np.arange(256) % _SETS
_STEP = (np.int64(1) << (10 * np.arange(_SETS, dtype=np.int64))).astype(np.int64)
#: Letters fall into so many columns of the count matrices. Accented ones share columns, which can only lower a distance.
_COLUMNS = 32
_ROWS = 1024
#: Words of a block: its own, and guests of equal length or one letter shorter.
_AT_HOME, _AS_LONG, _SHORTER = range(3)


def count_words(docs: DataFrame, shortest: int = 6, least: int = 5) -> DataFrame:
    """How often each word of at least ``shortest`` letters occurs in all texts, from ``least`` times on.

    A word is a longest run of Latin letters; only A to Z are put in lower case.
    ``docs`` needs ``text``. Returns ``word`` and ``n``.
    """
    words = F.explode(F.regexp_extract_all("text", F.lit(f"({_LETTERS[:-1]}{{{shortest},}})"), F.lit(1)))
    counted = docs.select(words.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    lowered = counted.groupBy(F.translate("word", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return lowered.where(F.col("n") >= least)


def group_spellings(words: DataFrame, folder: str, ratio: int = 5) -> DataFrame:
    """Lead each word to the most frequent of the words that are one letter away.

    ``words`` needs ``word`` and its number of occurrences ``n``, as ``count_words``
    returns them. The numbers of repeated words add up; null and empty words and
    those with characters beyond U+00FF are left out. Two words are near if one inserted, deleted or replaced letter
    makes them equal. A word's ``form`` is its near word with the largest ``n``
    (of several, the first in order of code points), if that is at least ``ratio``
    times its own, and larger.

    Returns ``word``, ``form``, ``root`` (where forms of forms end; the word itself
    without one), ``n``, ``n_near`` (near words) and ``form_n``. ``folder`` is a new
    folder that all nodes reach.

    Every word is compared with those in its block and the neighbouring ones, so
    the work is in proportion to the pairs of words with similar letters, not to
    all pairs. No pair is missed.
    """
    spark = words.sparkSession
    latin = words.where(F.col("word").rlike(r"^[\x01-\xFF]+$"))
    latin.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")

    placed = words.select(F.encode("word", "ISO-8859-1").alias("word"), "n").mapInArrow(
        _placed, "length int, block long, kind int, word binary, n long"
    )
    sorted_blocks = placed.repartition("length", "block").sortWithinPartitions("length", "block", "kind")
    pairs = sorted_blocks.mapInArrow(_near_pairs, "word binary, n long, near binary, near_n long")
    one_way = pairs.select(F.decode("word", "ISO-8859-1").alias("word"), "n", F.decode("near", "ISO-8859-1").alias("near"), "near_n")
    other_way = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = (
        one_way.select(F.inline(other_way))
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    )
    frequent = (-F.col("best.less") >= ratio * F.col("n")) & (-F.col("best.less") > F.col("n"))
    words.join(best, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    steps, turn = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    further = True
    while further:
        following = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps.join(following, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/roots_{turn}")
        steps = spark.read.parquet(f"{folder}/roots_{turn}")
        further, turn = not steps.where("moved").isEmpty(), turn + 1
    return forms.join(steps.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _letters(words: pa.Array, length: int) -> np.ndarray:
    """Words of one length as rows of letters."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset :]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[0] + len(words) * length].reshape(-1, length)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word in its own block, and as a guest in the blocks where a near word may be at home.

    One letter more raises the count of one set, and another letter moves one from
    a set to another. Of two near words, exactly one is the guest of the other.
    """
    swaps = [(less, more) for less in range(_SETS) for more in range(less + 1, _SETS)]
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch.column(0).buffers()[1], np.int32)[batch.column(0).offset :][: len(batch) + 1])
        for length in np.unique(sizes):
            rows = np.flatnonzero(sizes == length)
            taken = batch.take(pa.array(rows))
            sets = _SET_OF[_letters(taken.column(0), length)]
            counts = np.stack([(sets == k).sum(axis=1) for k in range(_SETS)], axis=1)
            home, every = counts @ _STEP, np.arange(len(rows))
            copies = [(every, home, length, _AT_HOME)]
            copies += [(every, home + step, length + 1, _SHORTER) for step in _STEP]
            for less, more in swaps:
                able = np.flatnonzero(counts[:, less])
                copies.append((able, home[able] - _STEP[less] + _STEP[more], length, _AS_LONG))
            for which, block, size, kind in copies:
                words = taken.take(pa.array(which))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(which), size, np.int32)),
                        pa.array(block),
                        pa.array(np.full(len(which), kind, np.int32)),
                        words.column(0),
                        words.column(1),
                    ],
                    ["length", "block", "kind", "word", "n"],
                )


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among those at home in a block, and between them and its guests.

    Rows come block by block, those at home first. Only these are held, as bytes.
    """
    at, home = None, []
    for batch in batches:
        length, block, kind = (batch.column(i).to_numpy() for i in range(3))
        changes = (np.diff(length) != 0) | (np.diff(block) != 0) | (np.diff(kind) != 0)
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if (length[start], block[start]) != at:
                at, home = (length[start], block[start]), []
            if kind[start] != _AT_HOME and not home:
                continue
            for a in range(start, end, _ROWS):
                part = batch.slice(a, min(_ROWS, end - a))
                letters = _letters(part.column(3), int(length[start]) - (kind[start] == _SHORTER))
                new = (part.column(3), part.column(4), letters, *_letter_counts(letters))
                for old in home:
                    yield from _compared(new, old, False)
                if kind[start] == _AT_HOME:
                    yield from _compared(new, new, True)
                    home.append(new)


def _letter_counts(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each word has the letters of each column, and the squared length of that vector."""
    places = np.arange(len(letters))[:, None] * _COLUMNS + letters % _COLUMNS
    counts = np.bincount(places.ravel(), minlength=len(letters) * _COLUMNS).reshape(-1, _COLUMNS).astype(np.float32)
    return counts, (counts * counts).sum(axis=1)


def _compared(new: tuple, old: tuple, same: bool) -> Iterator[pa.RecordBatch]:
    """Pairs at a squared distance of at most two whose letters differ by one edit."""
    far = new[4][:, None] + old[4][None, :] - 2 * (new[3] @ old[3].T)
    if same:
        far[np.tril_indices(len(far))] = 9
    i, j = np.nonzero(far <= 2)
    a, b = new[2][i], old[2][j]
    if a.shape[1] == b.shape[1]:
        near = (a != b).sum(axis=1) == 1
    else:
        ahead = np.cumprod(a == b[:, :-1], axis=1).sum(axis=1)
        behind = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
        near = ahead + behind >= a.shape[1]
    if near.any():
        i, j = pa.array(i[near]), pa.array(j[near])
        yield pa.RecordBatch.from_arrays(
            [new[0].take(i), new[1].take(i), old[0].take(j), old[1].take(j)], ["word", "n", "near", "near_n"]
        )

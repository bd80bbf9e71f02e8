"""Full training sequences: whole documents packed into as few sequences as can be found.

Packing starts with the best fit of each document. Exchanges between sequences
with free places then fill some at the cost of others, until these are empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.encoding import encoder, read_vocabulary

#: Pieces are packed together up to so many ids and so many pieces.
_WINDOW_IDS = 6 << 20
_WINDOW_PIECES = 30_000
_OUT_BYTES = 4 << 20
#: A sequence with at most this share of free places is left as it is.
_FREE_SHARE = 64
#: So many of the emptiest sequences are tried before a search ends.
_GIVERS = 8


def fill_sequences(
    docs: DataFrame, vocabulary: str, end_id: int, folder: str, longest: int = 4096, special_tokens: bool = False
) -> DataFrame:
    """Encode whole texts and pack them into sequences of at most ``longest`` ids.

    Only longer documents are cut, into pieces of ``longest`` ids and a rest. Each
    task packs the documents it reads, a window at a time. Pieces in sequences
    that keep many free places, a few for each task, are packed again together, in
    ever fewer tasks.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document ends with ``end_id``, and a null or empty text is that id alone.
    Repeated rows and null ids are documents of their own. Names of special
    tokens in a text are ordinary text, unless ``special_tokens`` is set.
    ``folder`` is a new folder that all nodes reach.

    Returns a row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its
    document's ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset`` (ids before it in the sequence).
    """
    spark, source = docs.sparkSession, read_vocabulary(vocabulary)
    key = docs.select("doc_id").limit(0).toArrow().schema.field(0).type
    schema = f"doc_id {docs.select('doc_id').schema[0].dataType.simpleString()}, piece int, start long, length long, ids binary, sequence_id long, offset long, unfilled boolean"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ids_of, end = encoder(source, special_tokens=special_tokens).encode, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), ids_of(x.as_py() for x in batch.column(1))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                    yield doc_id, piece, at // 4, ids[at : at + 4 * longest]

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def packed(rows: DataFrame, pieces: Callable, turn: int) -> DataFrame:
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = turn << 56 | TaskContext.get().partitionId() << 32
            yield from _batches(_sequences(pieces(batches), longest), first, longest, key)

        rows.mapInArrow(pack, schema).write.option("compression", "zstd").parquet(f"{folder}/turn_{turn}")
        return spark.read.schema(schema).parquet(f"{folder}/turn_{turn}")

    done, tasks = [], None
    found = packed(docs.select("doc_id", "text"), cut, 0)
    for turn in count(1):
        unfilled = found.where("unfilled")
        left = -(-(unfilled.agg(F.sum("length")).first()[0] or 0) // _WINDOW_IDS)
        if not left or tasks is not None and left >= tasks:
            return reduce(DataFrame.unionAll, [*done, found]).drop("unfilled")
        done.append(found.where("not unfilled"))
        found, tasks = packed(unfilled.select("doc_id", "piece", "start", "ids").repartition(left), stored, turn), left


def pack_pieces(sizes: list[int], longest: int) -> list[list[int]]:
    """Numbers of the pieces in each sequence, for pieces of ``sizes`` up to ``longest``."""
    sequences = _best_fit(sizes, longest)
    _exchange(sequences, sizes, longest)
    return [pieces for pieces in sequences if pieces]


def _best_fit(sizes: list[int], longest: int) -> list[list[int]]:
    """Each piece, longest first, in the fullest sequence with room for it."""
    sequences: list[list[int]] = []
    free: list[tuple[int, int]] = []
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = bisect_left(free, (sizes[piece], -1))
        room, place = free.pop(at) if at < len(free) else (longest, len(sequences))
        if place == len(sequences):
            sequences.append([])
        sequences[place].append(piece)
        if room > sizes[piece]:
            insort(free, (room - sizes[piece], place))
    return sequences


def _exchange(sequences: list[list[int]], sizes: list[int], longest: int) -> None:
    """Fill sequences from the emptiest ones, until no fewer are possible or nothing fits.

    A giver hands over a piece, or swaps one or two for one, or one for two. Each
    such step moves ids to a fuller sequence, so the sum of squared fills grows.
    """
    fills = [sum(sizes[i] for i in pieces) for pieces in sequences]
    surplus = len(sequences) - -(-sum(fills) // longest)
    giver = 0
    while surplus > 0 and giver < _GIVERS:
        unfilled = sorted((s for s, fill in enumerate(fills) if 0 < fill < longest), key=fills.__getitem__)
        if giver >= len(unfilled):
            return
        source, moved = unfilled[giver], False
        for target in reversed(unfilled[giver + 1 :]):
            while sequences[source] and fills[target] < longest:
                given, taken = _best_step(sequences[source], sequences[target], sizes, longest - fills[target])
                if not given:
                    break
                sequences[source] = [i for i in sequences[source] if i not in given] + taken
                sequences[target] = [i for i in sequences[target] if i not in taken] + given
                more = sum(sizes[i] for i in given) - sum(sizes[i] for i in taken)
                fills[target] += more
                fills[source] -= more
                moved = True
            if not sequences[source]:
                surplus -= 1
                break
        giver = 0 if moved else giver + 1


def _best_step(source: list[int], target: list[int], sizes: list[int], room: int) -> tuple[list[int], list[int]]:
    """Pieces to hand over and to take back that fill most of the target's ``room``; none if nothing fits."""
    own, other = ({sizes[i]: i for i in pieces} for pieces in (source, target))
    a, b = np.array(list(own)), np.array([0, *other])
    give, take = list(own.values()), list(other.values())
    most, step = 0, ([], [])

    def better(net: np.ndarray) -> tuple[int, int] | None:
        nonlocal most
        net = np.where(net <= room, net, 0)
        best = int(net.argmax())
        if net.flat[best] <= most:
            return None
        most = int(net.flat[best])
        return divmod(best, net.shape[1])

    if found := better(a[:, None] - b):
        step = [give[found[0]]], [take[found[1] - 1]] if found[1] else []
    if most < room and len(a) > 1 and len(b) > 1:
        i, j = np.triu_indices(len(a), 1)
        if found := better((a[i] + a[j])[:, None] - b[1:]):
            step = [give[i[found[0]]], give[j[found[0]]]], [take[found[1]]]
    if most < room and len(b) > 2:
        i, j = np.triu_indices(len(b) - 1, 1)
        if found := better(a[:, None] - (b[1:][i] + b[1:][j])):
            step = [give[found[0]]], [take[i[found[1]]], take[j[found[1]]]]
    return step


def _sequences(pieces: Iterable[tuple], longest: int) -> Iterator[list[tuple]]:
    """Pieces grouped into sequences. Those with many free places wait for the next window."""
    held: list[tuple] = []
    size = 0
    for piece in pieces:
        if len(piece[3]) == 4 * longest:
            yield [piece]
            continue
        held.append(piece)
        size += len(piece[3]) // 4
        if size >= _WINDOW_IDS or len(held) >= _WINDOW_PIECES:
            filled, unfilled = [], []
            for sequence in _packed(held, longest):
                (unfilled if _unfilled(sequence, longest) else filled).append(sequence)
            if len(unfilled) > len(filled):
                filled, unfilled = filled + unfilled, []
            yield from filled
            held = [piece for sequence in unfilled for piece in sequence]
            size = sum(len(piece[3]) // 4 for piece in held)
    yield from _packed(held, longest)


def _packed(held: list[tuple], longest: int) -> Iterator[list[tuple]]:
    for numbers in pack_pieces([len(piece[3]) // 4 for piece in held], longest):
        yield [held[i] for i in numbers]


def _unfilled(sequence: list[tuple], longest: int) -> bool:
    return longest - sum(len(piece[3]) // 4 for piece in sequence) > longest // _FREE_SHARE


def _batches(sequences: Iterable[list[tuple]], first: int, longest: int, key: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows of sequences numbered from ``first``, in batches of bounded size."""
    rows: list[tuple] = []
    size = 0
    for number, sequence in enumerate(sequences, first):
        offset, unfilled = 0, _unfilled(sequence, longest)
        for doc_id, piece, start, ids in sequence:
            rows.append((doc_id, piece, start, len(ids) // 4, ids, number, offset, unfilled))
            offset += len(ids) // 4
        size += 4 * offset
        if size >= _OUT_BYTES:
            yield _batch(rows, key)
            rows, size = [], 0
    if rows:
        yield _batch(rows, key)


def _batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
    kinds = [key, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset", "unfilled"]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

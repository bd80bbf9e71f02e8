"""Join documents whose sets of word n-grams are nearly equal."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from draftlens.llm.components import smallest_reachable
from draftlens.llm.repeats import SENT, Repeats
from draftlens.llm.words import NOT_SPACE, mixed, split_words, text_slices

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_SLOTS = 1 << 18
_PARTS = 64
_SKETCH_WORDS = 4
#: Sets of more n-grams than this have a second, longer sketch: the short one can't tell them apart.
_LARGE = 512
_SEGMENT_SHINGLES = 8 << 20
#: Rows of 64 bits in the map of ids whose texts are read again.
_MARKS = 1 << 17
#: Bytes kept of an n-gram's hash: in a pair of texts of 20,000 words, one meets another by chance in 2,500 pairs.
_SHORT = 5
_FARTHER = 8


class _Sets:
    """The n-gram sets of some texts: tokens by text, the rarest first."""

    def __init__(self, texts: pa.Array, width: int, frequency: np.ndarray | None = None):
        words = split_words(texts, NOT_SPACE, _LOWER)
        hashes, owner = words.hashes(), words.owner()
        lengths = np.diff(words.bounds)
        starts, tokens = words.runs(hashes, width)
        owners, found = [owner[starts]], [tokens]
        for short in np.unique(lengths[(lengths > 0) & (lengths < width)]):
            starts, tokens = words.runs(hashes, int(short))
            whole = lengths[owner[starts]] == short
            owners.append(owner[starts][whole])
            found.append(tokens[whole])
        owner, tokens = np.concatenate(owners), np.concatenate(found)
        order = np.lexsort((tokens, owner))
        owner, tokens = owner[order], tokens[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (tokens[1:] != tokens[:-1])
        self.owner, self.tokens = owner[new], tokens[new]
        self.bounds = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.bounds)
        if frequency is not None:
            rarity = frequency[_slot(self.tokens)]
            order = np.lexsort((self.tokens, rarity, self.owner))
            self.ranked = self.tokens[order]
            self.place = np.arange(len(self.tokens)) - self.bounds[self.owner]

    def prefixes(self, percent: int) -> np.ndarray:
        """Which ranked tokens are among the first, of which two similar sets share one."""
        return self.place < (self.sizes - -(-percent * self.sizes // 100) + 1)[self.owner]

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each whole set."""
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(self.tokens ^ np.uint64(0xA5A5A5A5)))])
        return mixed(sums[self.bounds[1:]] - sums[self.bounds[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)


def _slot(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(_SLOTS)).astype(np.int64)


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many n-grams of all texts fall into each of a fixed number of slots."""
    size = _SLOTS // _PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SLOTS, np.int64)
        for batch in batches:
            for at, to in text_slices(batch.column(0)):
                total += np.bincount(_slot(_Sets(batch.column(0).slice(at, to - at), width).tokens), minlength=_SLOTS)
        parts = [part.astype("<u4").tobytes() for part in total.reshape(_PARTS, size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int64()), pa.array(parts)], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int64()), pa.array([x.tobytes() for x in totals.values()], pa.binary())], ["part", "counts"]
        )

    counted = docs.select("text").mapInArrow(count, "part long, counts binary").repartition("part")
    out = np.zeros((_PARTS, size), np.int64)
    for row in counted.mapInArrow(add, "part long, counts binary").collect():
        out[row.part] += np.frombuffer(row.counts, np.int64)
    return out.ravel()


def join_near_duplicates(docs: DataFrame, folder: str, width: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``width``-word n-grams have a Jaccard similarity of ``percent`` or more.

    Each set is ordered by how common its n-grams are in the corpus, the rarest
    first. Two similar sets share one of their first n-grams, so only these are
    joined, once per distinct set: exact copies meet as one. Pairs are dropped by
    their lengths, by the shared n-gram's positions, and by a sketch that bounds
    how much the rest of the sets differ. What remains is verified on the sets.
    Documents that a chain of links connects already aren't compared again: a
    large group of near copies takes a few links for each document, not all pairs.

    ``docs`` needs ``doc_id`` (a long) and ``text``. A-Z count as lower case; words
    are split at ASCII white space. A text of fewer words is one n-gram; a text
    without words has an empty set and no links. Returns for each row ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach from
    it. ``folder`` takes the intermediate tables.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    docs.mapInArrow(
        _describe(width, percent, _frequencies(docs, width)),
        "doc_id long, n_shingles long, node long, sketch binary, outline binary, tokens array<long>",
    ).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    _shared_tokens(sets).dropDuplicates(["node"]).write.parquet(f"{folder}/nodes")
    roots = _link_sets(spark.read.parquet(f"{folder}/nodes"), docs, width, percent, folder)
    joined = sets.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn("class", F.coalesce("root", "node"))
    least = joined.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    component = F.when(F.col("n_shingles") > 0, F.col("least"))
    return joined.join(least, "class", "left").select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))


def _describe(width: int, percent: int, frequency: np.ndarray):
    """A row per text: its set's size, hash, sketches and first tokens."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch.column(1)):
                sets = _Sets(batch.column(1).slice(at, to - at), width, frequency)
                first = sets.prefixes(percent)
                bounds = np.searchsorted(sets.owner[first], np.arange(to - at + 1)).astype(np.int32)
                bits = np.zeros((to - at, 64 * _SKETCH_WORDS), np.int64)
                spread = mixed(sets.tokens)
                np.add.at(bits, (sets.owner, (spread % np.uint64(64 * _SKETCH_WORDS)).astype(np.int64)), 1)
                sketches = np.packbits((bits & 1).astype(np.uint8), axis=1)
                columns = {
                    "doc_id": batch.column(0).slice(at, to - at),
                    "n_shingles": pa.array(sets.sizes.astype(np.int64)),
                    "node": pa.array(sets.keys()),
                    "sketch": pa.array([sketch.tobytes() for sketch in sketches], pa.binary()),
                    "outline": pa.array([_outline(spread[a:b]) for a, b in zip(sets.bounds, sets.bounds[1:])], pa.binary()),
                    "tokens": pa.ListArray.from_arrays(pa.array(bounds), pa.array(sets.ranked[first].view(np.int64))),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return describe


def _outline(spread: np.ndarray) -> bytes | None:
    """Parities of a large set's n-grams in at least half as many slots, a power of two."""
    if len(spread) <= _LARGE:
        return None
    slots = 1 << (len(spread) // 2).bit_length()
    counts = np.bincount((spread % np.uint64(slots)).astype(np.int64), minlength=slots)
    return np.packbits((counts & 1).astype(np.uint8)).tobytes()


def _shared_tokens(sets: DataFrame) -> DataFrame:
    """The sets that share a first token with another text, with these tokens and their places."""
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    segments = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // _SEGMENT_SHINGLES + 1)
    shared = Repeats(segments, exact=False)

    def first_tokens(key: tuple, table: pa.Table) -> pa.Table:
        _, one = np.unique(table["node"].to_numpy(), return_index=True)
        found = table["tokens"].combine_chunks().take(pa.array(one)).flatten().to_numpy().view(np.uint64)
        return shared.sent(key[0].as_py(), found, np.ones(len(found), bool))

    def keep_shared(key: tuple, table: pa.Table, answer: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lengths = table["tokens"].combine_chunks().value_lengths().to_numpy() if len(table) else np.empty(0, np.int64)
        tokens = table["tokens"].combine_chunks().flatten().to_numpy() if len(table) else np.empty(0, np.int64)
        owner = np.repeat(np.arange(len(table)), lengths)
        places = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        kept = shared.member(answer)(tokens.view(np.uint64))
        bounds = pa.array(np.searchsorted(owner[kept], np.arange(len(table) + 1)).astype(np.int32))
        out = table.select(["doc_id", "node", "size", "sketch", "outline"])
        out = out.append_column("tokens", pa.ListArray.from_arrays(bounds, pa.array(tokens[kept])))
        out = out.append_column("places", pa.ListArray.from_arrays(bounds, pa.array(places[kept].astype(np.int32))))
        return out.filter(pa.array(np.diff(bounds.to_numpy()) > 0))

    segment = F.pmod(F.xxhash64("doc_id", "node"), F.lit(segments)).alias("segment")
    size = F.col("n_shingles").cast("int").alias("size")
    own = sets.where("n_shingles > 0").select("doc_id", "node", size, "sketch", "outline", "tokens", segment).groupBy("segment")
    answers = shared.repeated(own.applyInArrow(first_tokens, SENT))
    return own.cogroup(answers.groupBy("segment")).applyInArrow(
        keep_shared, "doc_id long, node long, size int, sketch binary, outline binary, tokens array<long>, places array<int>"
    )


def _link_sets(nodes: DataFrame, docs: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """The root of every distinct set that is linked to another (``node``, ``root``).

    The sets that share a token stand in order of size. The first round compares
    neighbours, later ones sets ever farther apart, and only sets not yet connected.
    Only the texts of pairs that both sketches let through are read again.
    """
    spark = nodes.sparkSession
    pair = F.explode(F.arrays_zip("tokens", "places")).alias("pair")
    posting = F.col("pair.tokens").alias("token"), "size", "node", F.col("pair.places").alias("place"), "root", "sketch"
    outlines = nodes.select("node", "size", "outline")
    roots, near, turn = nodes.select("node", F.col("node").alias("root")).limit(0), 1, 0
    rooted = nodes.withColumn("root", F.col("node")).select("size", "node", "root", "sketch", pair).select(*posting)
    while True:
        far = near * (_FARTHER if turn else 2)
        rooted.repartition("token").sortWithinPartitions("token", "size", "node").mapInArrow(
            _pairs(near, far, percent), "a long, b long"
        ).distinct().write.parquet(f"{folder}/pairs/{turn}")
        found = spark.read.parquet(f"{folder}/pairs/{turn}")
        if not found.isEmpty():
            found.join(outlines.toDF("a", "size_a", "outline_a"), "a").join(outlines.toDF("b", "size_b", "outline_b"), "b").select(
                "a", "b", "size_a", "size_b", "outline_a", "outline_b"
            ).mapInArrow(_alike(percent), "a long, b long").write.parquet(f"{folder}/likely/{turn}")
            found = spark.read.parquet(f"{folder}/likely/{turn}")
            needed = found.select("a").union(found.select("b")).distinct().toDF("node").join(nodes.select("node", "doc_id"), "node")
            needed.write.parquet(f"{folder}/needed/{turn}")
            needed = spark.read.parquet(f"{folder}/needed/{turn}")
            again = _with_ids(docs, needed).select("text").mapInArrow(_whole_sets(width), "node long, shingles binary")
            again.join(needed, "node", "left_semi").dropDuplicates(["node"]).write.parquet(f"{folder}/compared/{turn}")
            compared = spark.read.parquet(f"{folder}/compared/{turn}")
            verified = (
                found.join(compared.toDF("a", "first"), "a")
                .join(compared.toDF("b", "second"), "b")
                .select("a", "b", "first", "second")
                .mapInArrow(_verify(percent), "a long, b long")
            )
            roots = smallest_reachable(roots.toDF("a", "b").union(verified), f"{folder}/roots/{turn}")
        # Only tokens whose sets aren't all connected yet, and not all compared, go on.
        root = F.coalesce("found", "node").alias("root")
        linked = roots.withColumnRenamed("root", "found")
        if turn:
            rooted = rooted.join(linked, "node", "left").select("token", "size", "node", "place", root, "sketch")
        else:
            rooted = nodes.join(linked, "node", "left").select("size", "node", root, "sketch", pair).select(*posting)
        same = Window.partitionBy("token")
        rooted = rooted.select("*", F.min("root").over(same).alias("low"), F.max("root").over(same).alias("high"), F.count("*").over(same).alias("n"))
        rooted.where((F.col("low") != F.col("high")) & (F.col("n") > far)).drop("low", "high", "n").write.parquet(f"{folder}/open/{turn}")
        rooted = spark.read.parquet(f"{folder}/open/{turn}")
        if rooted.isEmpty():
            return roots
        near, turn = far, turn + 1


def _with_ids(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most rows whose ids aren't in ``wanted``, told by a bit map of fixed size, so no text is shuffled."""
    spread = F.xxhash64("doc_id")
    slot, bit = F.pmod(spread, F.lit(_MARKS)).alias("slot"), F.shiftrightunsigned(spread, 58).cast("int").alias("bit")
    marks = wanted.select(slot, bit).groupBy("slot").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("marks"))
    return docs.select("*", slot, bit).join(F.broadcast(marks), "slot").where(F.expr("getbit(marks, bit) = 1")).select(*docs.columns)


def _whole_sets(width: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch.column(0)):
                sets = _Sets(batch.column(0).slice(at, to - at), width)
                short = (sets.tokens >> np.uint64(64 - 8 * _SHORT)).view(np.uint8).reshape(-1, 8)[:, :_SHORT]
                parts = [np.ascontiguousarray(short[a:b].T).tobytes() for a, b in zip(sets.bounds, sets.bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(sets.keys()), pa.array(parts, pa.binary())], ["node", "shingles"])

    return describe


def _alike(percent: int):
    """Drop pairs of large sets whose longer sketches differ too much."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b, first, second in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
                most = a + b - 2 * -(-percent * (a + b) // (100 + percent))
                kept.append(first is None or second is None or _difference(first, second) <= most)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return compare


def _difference(first: bytes, second: bytes) -> int:
    """In how many slots two outlines differ; the longer one is folded to the other's length."""
    a, b = sorted((np.frombuffer(x, np.uint8) for x in (first, second)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum())


def _pairs(near: int, far: int, percent: int):
    """Pairs of sets that stand ``near`` up to ``far`` places apart among those with one token."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
            new.append(np.frombuffer(b"".join(batch.column(5).to_pylist()), np.uint64).reshape(-1, _SKETCH_WORDS))
            rows = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            before = len(rows[0]) - len(new[0])
            found = [np.empty((0, 2), np.int64)]
            for step in range(near, min(far, len(rows[0]))):
                second = np.arange(max(step, before), len(rows[0]))
                second = second[(rows[0][second] == rows[0][second - step]) & (rows[4][second] != rows[4][second - step])]
                found.append(_likely(rows, second - step, second, percent))
            held = [x[-(far - 1) :] if far > 1 else x[:0] for x in rows]
            pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return pair


def _likely(rows: list[np.ndarray], first: np.ndarray, second: np.ndarray, percent: int) -> np.ndarray:
    """Drop pairs that can't be similar, by length, position and the rest's least difference."""
    _, sizes, nodes, places, _, sketches = rows
    a, b = sizes[first].astype(np.int64), sizes[second].astype(np.int64)
    least = -(-percent * (a + b) // (100 + percent))
    kept = 100 * np.minimum(a, b) >= percent * np.maximum(a, b)
    kept &= np.minimum(a - places[first], b - places[second]) >= least
    first, second, most = first[kept], second[kept], (a + b - 2 * least)[kept]
    differ = np.bitwise_count(sketches[first] ^ sketches[second]).sum(1)
    return np.stack([nodes[first], nodes[second]], 1)[differ <= most]


def _verify(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for first, second in zip(batch.column(2), batch.column(3)):
                a, b = (_shingles(x.as_buffer()) for x in (first, second))
                common = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return verify


def _shingles(data: pa.Buffer) -> np.ndarray:
    parts = np.frombuffer(data, np.uint8).reshape(_SHORT, -1)
    out = np.zeros((parts.shape[1], 8), np.uint8)
    out[:, :_SHORT] = parts.T
    return out.view(np.uint64).ravel()

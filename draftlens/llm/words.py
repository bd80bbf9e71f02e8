"""Words of Arrow text columns as flat numpy arrays, and hashes of word runs.

Texts are worked on as bytes, a bounded slice at a time: no Python object is
made for a word. UTF-8 never uses ASCII bytes inside a longer character, so
splitting bytes at ASCII separators splits the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~((_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13))

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_RUN_BASE = 0xD6E8FEB86659FD93
_HASH_BLOCK = 1 << 18
SLICE_BYTES = 1 << 20


def text_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column of at most ``most`` bytes, or of one longer text.

    A worker outlives its tasks, so what earlier columns took goes back to the system first.
    """
    pa.default_memory_pool().release_unused()
    sizes = np.asarray(column.cast(pa.large_string()).fill_null("").cast(pa.large_binary()).buffers()[1])
    offsets = sizes.view(np.int64)[: len(column) + 1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, min(to, len(column))
        at = min(to, len(column))


@dataclass
class Words:
    """Words of some texts: byte ``starts`` and ``ends`` in ``data``, and in
    ``bounds`` each text's first word (one entry more than texts)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes."""
        ends = self.ends if longest is None else np.minimum(self.ends, self.starts + longest)
        out = np.empty(len(self), np.uint64)
        at = 0
        while at < len(self):
            first = int(self.starts[at])
            to = max(at + 1, int(np.searchsorted(self.starts, first + _HASH_BLOCK)))
            last = int(self.ends[to - 1])
            forth, back = _powers(last - first)
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum((self.data[first:last].astype(np.uint64) + np.uint64(1)) * forth, out=sums[1:])
            a, b = self.starts[at:to] - first, ends[at:to] - first
            out[at:to] = mixed((sums[b] - sums[a]) * back[a])
            at = to
        return out

    def runs(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words of all runs of ``length`` words inside one text, and their hashes."""
        if len(hashes) < length:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        starts = np.arange(len(hashes) - length + 1)
        inside = starts + length <= np.repeat(self.bounds[1:], np.diff(self.bounds))[: len(starts)]
        return starts[inside], mixed(_rolling(hashes, length)[inside])


def split_words(column: pa.Array, is_word: np.ndarray = NOT_SPACE, table: np.ndarray | None = None) -> Words:
    """Words of a text column: longest runs of bytes for which ``is_word`` holds.

    ``table`` maps the bytes first, for instance to lower case. Null texts have no words.
    """
    binary = column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    binary = pa.concat_arrays([binary]) if binary.offset == 0 else pa.array(binary.to_pylist(), pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64, len(binary) + 1) if len(binary) else np.zeros(1, np.int64)
    raw = binary.buffers()[2] if len(binary) else None
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and offsets[-1] else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if table is not None:
        data = table[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    first[edges] = inside[1:-1][edges]
    last[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` neighbours, built by doubling."""
    out, done, part, width = None, 0, hashes, 1
    size = len(hashes) - length + 1
    while True:
        if length & width:
            shifted = part[done : done + size]
            out = shifted.copy() if out is None else out * np.uint64(pow(_RUN_BASE, width, 1 << 64)) + shifted
            done += width
        if done == length:
            return out
        part = part[:-width] * np.uint64(pow(_RUN_BASE, width, 1 << 64)) + part[width:]
        width *= 2


_made: tuple[np.ndarray, np.ndarray] = (np.empty(0, np.uint64), np.empty(0, np.uint64))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; those for usual blocks are kept."""
    global _made
    if len(_made[0]) >= size:
        return _made[0][:size], _made[1][:size]
    made = []
    for base in (_BASE, _BASE_INVERSE):
        powers = np.full(max(size, 2 * _HASH_BLOCK), base, np.uint64)
        powers[0] = 1
        made.append(np.cumprod(powers))
    if size <= 2 * _HASH_BLOCK:
        _made = (made[0], made[1])
    return made[0][:size], made[1][:size]

"""Text to token ids with a public tokenizer, as raw little-endian integers.

A corpus repeats its words, so a worker keeps the ids of every piece of text it
has met. Texts are cut only where the tokenizer itself always cuts, which makes
the joined ids equal to those of the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

#: White space as the tokenizers split it: a space leads the word it precedes.
_PIECES = re.compile(r" ?\S+|\s+(?!\S)|\s")
#: The mark between pieces, and characters that Python and the tokenizers disagree on as white space.
_UNSURE = re.compile("[\x00\x01\x1c-\x1f\x85]")
_MARK = " \x01"
_MARKED_TOGETHER = 200
KEPT_PIECES = 600_000
_LONGEST_KEPT = 64
_GROUP_CHARACTERS = 2_000_000


def read_vocabulary(path: str) -> str:
    """The tokenizer's JSON, read on the driver and sent to the tasks with the function."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoder(vocabulary: str, short: bool = False, special_tokens: bool = False, kept_pieces: int = KEPT_PIECES) -> Encoder:
    """The encoder of a Python worker, which later tasks find with the words of earlier ones."""
    return Encoder(vocabulary, short, special_tokens, kept_pieces)


class Encoder:
    """Encodes texts with the tokenizer ``vocabulary`` (its JSON).

    The tokenizer must cut texts at white space, as byte-level and word-level
    BPE tokenizers do. Ids come as bytes: unsigned integers of two bytes if
    ``short`` (for vocabularies up to 65,536), else of four. Names of special
    tokens inside a text are ordinary text, unless ``special_tokens`` is set: then
    each becomes its own id, so that a text can hold an end-of-document id.
    Memory is bounded: beyond ``kept_pieces``, those not met since the last time are
    dropped. A worker holds up to twice as many, at about 150 bytes each.
    """

    def __init__(self, vocabulary: str, short: bool = False, special_tokens: bool = False, kept_pieces: int = KEPT_PIECES):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = not special_tokens
        names = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = os.path.commonprefix(names) if special_tokens and names else None
        self._dtype = np.dtype("<u2" if short else "<u4")
        self._most = kept_pieces
        self._known: dict[str, bytes] = {"": b""}
        self._older: dict[str, bytes] = {}
        self._mark = self._tokenizer.encode(_MARK, add_special_tokens=False).ids

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for encoding in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(encoding.ids, self._dtype).tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Keep the ids of pieces that each start with white space and hold more than that.

        A call of the library costs more than the work on a word, so many are
        encoded as one text with a mark between them, and its ids cut at the mark.
        """
        width, tail = self._dtype.itemsize, len(self._mark) - 1
        blocks = [pieces[i : i + _MARKED_TOGETHER] for i in range(0, len(pieces), _MARKED_TOGETHER)]
        for block, ids in zip(blocks, self._ids([_MARK.join(b) + _MARK for b in blocks])):
            marks = np.flatnonzero(np.frombuffer(ids, self._dtype) == self._mark[-1])
            ends = ((marks - tail) * width).tolist()
            starts = [0, *((marks[:-1] + 1) * width).tolist()]
            self._known.update(zip(block, map(ids.__getitem__, map(slice, starts, ends)), strict=True))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > _GROUP_CHARACTERS:
                yield from self._encode_group(group)
                group, size = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[bytes]:
        """Cut before every space and line break; longer runs of white space need the full pattern."""
        if len(self._known) > self._most:
            self._known, self._older = {"": b""}, self._known
        known, older = self._known, self._older
        cut = [t.replace(" ", "\x00 ").replace("\n", "\x00\n").split("\x00") for t in texts]
        new = set().union(*cut).difference(known)
        met = new.intersection(older) if older else ()
        known.update(zip(met, map(older.__getitem__, met)))
        new.difference_update(met)
        runs = {piece for piece in new if piece.isspace()}
        if runs:
            for i, parts in enumerate(cut):
                if not runs.isdisjoint(parts):
                    cut[i] = _PIECES.findall(texts[i])
                    new.update(part for part in cut[i] if part not in known)
        unsure = set(filter(_UNSURE.search, new))
        alone = [piece for piece in new if piece[0] not in " \n" or piece.isspace() or piece in unsure]
        self._learn(list(new.difference(alone)))
        known.update(zip(alone, self._ids(alone)))
        for text, parts in zip(texts, cut):
            if "\x00" in text or self._special is not None and self._special in text or unsure and not unsure.isdisjoint(parts):
                yield from self._ids([text])
            else:
                yield b"".join(map(known.__getitem__, parts))
        for piece in new:
            if len(piece) > _LONGEST_KEPT or piece in unsure or piece.isspace():
                del known[piece]

"""Words, word runs and token ids against plain Python and the tokenizer itself."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from draftlens.llm.encoding import Encoder, read_vocabulary
from draftlens.llm.words import split_words, text_slices


def _texts(letters: list[str], n: int = 500) -> list[str | None]:
    draw = random.Random(3)
    return [None] + ["".join(draw.choice(letters) for _ in range(draw.randint(0, 25))) for _ in range(n)]


@pytest.mark.parametrize("length", [1, 2, 5, 18])
def test_words_and_runs(length):
    texts = _texts(["a", "b", "é", " ", "\n", "ab", "\t"])
    words = split_words(pa.array(texts))
    starts, runs = words.runs(words.hashes(), length)
    found, seen, at = 0, {}, 0
    for row, text in enumerate(texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert words.bounds[row + 1] - words.bounds[row] == len(own)
        for i in range(len(own) - length + 1):
            assert starts[found] == at + i
            assert seen.setdefault(tuple(own[i : i + length]), runs[found]) == runs[found]
            found += 1
        at += len(own)
    assert found == len(starts) and len(set(seen.values())) == len(seen)


def test_slices_cover_all_rows():
    slices = list(text_slices(pa.array(["x" * 10, None, "", "y" * 90, "z"]), 20))
    assert slices == [(0, 3), (3, 4), (4, 5)]
    assert list(text_slices(pa.array([], pa.string()))) == []


@pytest.mark.parametrize("special", [False, True])
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_joined_ids_equal_those_of_the_whole_text(name, special):
    letters = ["a", "b", " ", " ", "\n", "\t", "\r", "\x1c", "\x85", "\xa0", "'s", "é", "1", "##", "\x00", "\x01", "Σ"]
    texts = _texts([*letters, "́", "<|endoftext|>"], 5_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, tokenizer = Encoder(read_vocabulary(path), special_tokens=special), Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    whole = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == whole

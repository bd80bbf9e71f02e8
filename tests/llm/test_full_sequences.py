"""Packing into full sequences: every id once, gapless, and few sequences."""

from __future__ import annotations

import os
import random
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from draftlens.llm import full_sequences
from draftlens.llm.full_sequences import fill_sequences, pack_pieces

# Made-up texts: nulls, an empty one, repeated rows, a null id, a special token's name and a long text.
_TEXTS = [(1, None), (2, ""), (3, "again"), (3, "again"), (None, "no id"), (4, "word " * 900), (5, "a <|endoftext|> b")]


def _packed(spark, texts, longest, partitions=3, **options):
    rows = spark.createDataFrame([(*row, "clash", "clash") for row in texts], "doc_id long, text string, ids string, piece string")
    folder = f"{tempfile.mkdtemp(prefix='draftlens-test-')}/run"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return fill_sequences(rows.repartition(partitions), vocabulary, 1, folder, longest, **options)


def _check(found, texts, longest, special=False):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = not special
    whole = sorted((str(key), [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]) for key, text in texts)
    ids = lambda r: np.frombuffer(r.ids, "<u4").tolist()
    pieces = sorted((str(r.doc_id), r.piece, r.start, ids(r)) for r in found)
    cut = sorted((key, i // longest, i, x[i : i + longest]) for key, x in whole for i in range(0, len(x), longest))
    assert pieces == cut and all(r.length == len(ids(r)) for r in found)
    sequences: dict = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= longest
    return len(sequences), -(-sum(sequences.values()) // longest)


@pytest.mark.parametrize("special", [False, True])
def test_every_id_has_one_place(spark, special):
    found = _packed(spark, _TEXTS, 64, special_tokens=special).collect()
    sequences, least = _check(found, _TEXTS, 64, special)
    assert sequences == least


def test_tasks_share_their_unfilled_sequences(spark, monkeypatch):
    draw = random.Random(4)
    texts = [(i, " ".join(["word"] * draw.randint(0, 90))) for i in range(600)]
    found = _packed(spark, texts, 128, partitions=20).collect()
    sequences, least = _check(found, texts, 128)
    assert sequences <= least + 1


def test_no_documents(spark):
    found = _packed(spark, _TEXTS, 64)
    assert _packed(spark, [], 64).collect() == [] and found.columns[:4] == ["doc_id", "piece", "start", "length"]


def test_exchanges_reach_the_least_number():
    # Best fit alone puts 4 with 4 and needs a fifth sequence; 4, 3 and 3 fill one.
    sizes = [5, 5, 4, 3, 3, 5, 5, 4, 3, 3]
    packed = pack_pieces(sizes, 10)
    assert len(packed) == 4 and sorted(i for s in packed for i in s) == list(range(10))
    draw = random.Random(9)
    for longest in 10, 100, 4096:
        sizes = [min(longest, 1 + int(draw.expovariate(5 / longest))) for _ in range(2000)]
        packed = pack_pieces(sizes, longest)
        assert sorted(i for s in packed for i in s) == list(range(2000))
        assert all(sum(sizes[i] for i in s) <= longest for s in packed)
        assert len(packed) == -(-sum(sizes) // longest)


def test_pieces_over_half_a_sequence_stay_alone():
    assert len(pack_pieces([6] * 50, 10)) == 50
    assert pack_pieces([], 10) == []


def test_windows_pass_on_what_stays_unfilled(monkeypatch):
    monkeypatch.setattr(full_sequences, "_WINDOW_PIECES", 20)
    pieces = [(i, 0, 0, b"0000" * n) for i, n in enumerate([9, 4, 3, 7, 2, 5, 6, 1] * 30)]
    packed = list(full_sequences._sequences(pieces, 12))
    assert sorted(p[0] for s in packed for p in s) == list(range(240))
    assert len(packed) <= -(-sum(len(p[3]) // 4 for p in pieces) // 12) + 8

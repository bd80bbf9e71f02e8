"""Token files, packing and separator scans against the tokenizer and plain Python."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from draftlens.llm.packing import pack_documents
from draftlens.llm.queries import run_packing
from draftlens.llm.token_counts import count_tokens
from draftlens.llm.token_files import read_token_files, write_token_files

# Made-up texts: nulls, an empty one, repeated rows, a null id, and one far longer than a sequence.
_TEXTS = [
    (5, "one two  three\n"), (2, None), (2, ""), (9, "Straße 漢字 <|endoftext|>"), (None, "no id"),
    (7, "again"), (7, "again"), (-3, "word " * 5000),
]
_SCHEMA = "doc_id long, text string, ids string, length string"


def _folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='draftlens-test-')}/run"


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encoded(name: str, end_id: int) -> dict:
    tokenizer = Tokenizer.from_file(_vocabulary(name))
    tokenizer.encode_special_tokens = True
    return {
        (key, text): [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id] for key, text in _TEXTS
    }


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "clash", "clash") for row in _TEXTS], _SCHEMA).repartition(3)


@pytest.mark.parametrize("short", [True, False])
def test_token_files_give_back_every_document_in_order(spark, docs, short):
    folder = _folder()
    write_token_files(docs, _vocabulary("byte_bpe_50k.json"), folder, end_id=2, short=short, partitions=3)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, -3, 2, 2, 5, 7, 7, 9]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    read = sorted((r.doc_id is None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found)
    whole = _encoded("byte_bpe_50k.json", 2)
    assert read == sorted((key is None, key or 0, whole[key, text]) for key, text in _TEXTS)
    assert all(r.n_tokens * 4 == len(r.ids) for r in found)


def test_no_documents_give_no_files(spark, docs):
    folder = _folder()
    assert write_token_files(docs.limit(0), _vocabulary("byte_bpe_50k.json"), folder, end_id=2).count() == 0
    assert read_token_files(spark, folder).count() == 0


def test_pieces_are_powers_of_two_and_join_to_whole_documents(spark, docs):
    pieces = pack_documents(docs.where("doc_id is null or doc_id != 7 or ids is null"), _vocabulary("word_bpe_49k.json"), end_id=1).collect()
    whole = _encoded("word_bpe_49k.json", 1)
    assert all(r.length & (r.length - 1) == 0 and 0 < r.length <= 2048 and r.offset == 0 for r in pieces)
    assert len({r.sequence_id for r in pieces}) == len(pieces)
    for key, text in [row for row in _TEXTS if row[0] not in (2, 7)]:
        own = sorted((r for r in pieces if r.doc_id == key), key=lambda r: r.start)
        assert [i for r in own for i in np.frombuffer(r.ids, "<u4")] == whole[key, text]
        assert {r.doc_tokens for r in own} == {len(whole[key, text])}
    assert [r.length for r in pieces if r.doc_id == 2] == [1, 1]
    assert pack_documents(docs.limit(0), _vocabulary("word_bpe_49k.json"), end_id=1).count() == 0


def test_sequences_come_from_buckets_of_equal_length(spark, docs):
    folder = tempfile.mkdtemp(prefix="draftlens-test-")
    docs.withColumns({"lang": F.lit("en"), "n_chars": F.length("text")}).write.parquet(f"{folder}/documents.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    rows = lambda found: sorted((str(r.doc_id), r.start, r.length, r.doc_tokens) for r in found)
    for packed, special in (run_packing(spark, folder), True), (corpus_pipeline.pack_sequences(spark, documents, folder), False):
        pieces = pack_documents(docs, _vocabulary("word_bpe_49k.json"), end_id=1, special_tokens=special)
        found = packed.withColumn("file", F.input_file_name()).collect()
        assert rows(found) == rows(pieces.collect()) and len({r.sequence_id for r in found}) == len(found)
        assert all(f"/length={r.length}/" in r.file for r in found)
    empty = corpus_pipeline.pack_sequences(spark, documents.limit(0), folder)
    assert empty.count() == 0 and empty.dtypes == pieces.dtypes


@pytest.mark.parametrize("block", [1, 3, 7, 100])
def test_separators_are_stitched_across_blocks(spark, block):
    files = {"closed": [4, 0, 0, 5, 6, 7, 8, 9, 1, 2, 0], "open": [3, 3, 0, 3, 3, 3, 3], "none": [1] * 9, "empty": []}
    folder, expected = tempfile.mkdtemp(prefix="draftlens-test-"), []
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(f"{folder}/{name}")
        ends = [i + 1 for i, x in enumerate(ids) if x == 0]
        bounds = [0, *ends] + ([len(ids)] if ids and ids[-1] else [])
        for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
            expected.append((name, i, a, b - a, ids[b - 1] == 0))
    rows = [(f"file://{folder}/{name}", len(ids), "clash") for name, ids in files.items()] + [("file:///nowhere", None, None)]
    index = spark.createDataFrame(rows, "ids string, n_ids long, document string")
    found = count_tokens(index, 0, _folder(), block_ids=block).collect()
    assert sorted((os.path.basename(r.ids), *r[1:]) for r in found) == sorted(expected)
    assert count_tokens(index.limit(0), 0, _folder()).count() == 0

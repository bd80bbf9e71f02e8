"""The corpus pipeline on a small made-up corpus with one case for every stage."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

_DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(start: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


@pytest.fixture(scope="module")
def tables(spark):
    texts = {
        1: _words(0, 200), 2: _words(0, 199), 3: _words(0, 200),  # near and exact copies
        4: "too short", 5: None, 6: "", 7: "buy it now ok yes " * 30,  # rejected by the base rules
        8: _words(1000, 80) + " " + _words(5000, 60), 9: _words(5000, 60) + " " + _words(2000, 80),  # a shared passage
        10: _words(3000, 50) + " " + _words(9000, 12) + " " + _words(3100, 50),  # a benchmark item
        11: "Kept  as\nit is: " + _words(4000, 60),
    }
    folder = tempfile.mkdtemp(prefix="draftlens-test-")
    rows = [(key, text, "en", "web", None if text is None else len(text)) for key, text in texts.items()]
    spark.createDataFrame(rows, _DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, _words(9000, 12)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, tables)
        assert out.schema.simpleString() == docs.schema.simpleString()
        docs = spark.createDataFrame(out.collect(), docs.schema)
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept == [[1, 2, 3, 8, 9, 10, 11], [1, 8, 9, 10, 11], [1, 8, 9, 10, 11], [1, 8, 9, 11]]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts == {1: _words(0, 200), 8: _words(1000, 80), 9: _words(2000, 80), 11: "Kept  as\nit is: " + _words(4000, 60)}
    assert all(r.n_chars == len(r.text) for r in docs.collect())

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    packed: dict[int, list[int]] = {}
    for row in sorted(corpus_pipeline.run(spark, tables).collect(), key=lambda r: (r.doc_id, r.start)):
        packed.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
    assert packed == {key: [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for key, text in texts.items()}


def test_repeated_and_missing_ids(spark, tables):
    # Made-up rows: (id, text, whether and as what the text must come out).
    shared, leak = _words(5000, 60), _words(9000, 12)
    rows = [
        (1, _words(100, 90), _words(100, 90)), (1, _words(100, 90), None),  # one row twice
        (2, _words(1000, 70) + " " + shared, _words(1000, 70)), (2, _words(2000, 70) + " " + shared, _words(2000, 70)),
        (2, _words(2500, 70), _words(2500, 70)),  # three texts under one id
        (None, "too short", None), (None, _words(100, 89), None), (None, _words(3000, 50) + " " + leak, None),
        (None, _words(4000, 70), _words(4000, 70)), (None, _words(4500, 70), _words(4500, 70)), (None, _words(4500, 70), None),
    ]
    docs = spark.createDataFrame([(key, text, "en", "web", len(text)) for key, text, _ in rows], _DOCS)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, tables).collect(), docs.schema)
    found = sorted((str(r.doc_id), r.text, r.n_chars) for r in docs.collect())
    assert found == sorted((str(key), out, len(out)) for key, _, out in rows if out)


def test_short_benchmark_items_are_leaks_unless_very_short(spark):
    # Made-up questions of eight, five and four words.
    items = ["Which river runs through the city of Ulm?", "Who painted the blue horses?", "In the same year"]
    folder = tempfile.mkdtemp(prefix="draftlens-test-")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    texts = [f"{_words(0, 30)} {item} {_words(50, 30)}" for item in [*items, "which river runs through Ulm"]]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in enumerate(texts)], _DOCS)
    assert sorted(r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, folder).collect()) == [2, 3]


def test_other_columns_survive_whatever_their_names(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet").drop("n_chars")
    for name in "row_key", "row", "component_id", "first":
        documents = documents.withColumn(name, documents.doc_id * 2)
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, tables).collect(), documents.schema)
    found = docs.collect()
    assert sorted(r.doc_id for r in found) == [1, 8, 9, 11]
    assert all(r.row_key == r.row == r.component_id == r["first"] == 2 * r.doc_id for r in found)

"""Corpus operators on small made-up rows, against plain Python."""

from __future__ import annotations

import random
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from draftlens.llm.decontamination import find_contamination
from draftlens.llm.near_duplicates import _alike, _outline, join_near_duplicates
from draftlens.llm.passages import remove_repeats
from draftlens.llm.warc import read_warc, write_warc

_DOCS = "doc_id long, text string, segment string"


def _words(start: int, n: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n))


def _folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='draftlens-test-')}/run"


@pytest.fixture(scope="module")
def docs(spark):
    texts = {
        1: _words(0, 60), 2: _words(0, 60), 3: _words(0, 59) + " other", 4: None, 5: "", 6: "one two",
        7: "One  two", 8: _words(500, 40) + "\n" + _words(10, 36), 9: _words(900, 80),
    }
    return spark.createDataFrame([(k, v, "clash") for k, v in texts.items()], _DOCS)


def test_near_duplicates(docs):
    found = {r.doc_id: r.component_id for r in join_near_duplicates(docs, _folder(), 4, 85).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9}
    assert join_near_duplicates(docs.limit(0), _folder()).count() == 0


def test_unrelated_large_texts_are_not_compared_whole():
    spread = np.random.default_rng(7).integers(0, 1 << 63, 8000).astype(np.uint64)
    sets = {0: spread[:2100], 1: spread[150:2200], 2: spread[3000:5080], 3: spread[5100:5500]}
    pairs = [(0, 1), (0, 2), (1, 2), (0, 3)]
    sizes = [[len(sets[pair[i]]) for pair in pairs] for i in (0, 1)]
    outlines = [pa.array([_outline(sets[pair[i]]) for pair in pairs], pa.binary()) for i in (0, 1)]
    columns = [pa.array([a for a, _ in pairs]), pa.array([b for _, b in pairs]), *map(pa.array, sizes), *outlines]
    batch = pa.RecordBatch.from_arrays(columns, ["a", "b", "size_a", "size_b", "outline_a", "outline_b"])
    kept = [tuple(row.values()) for found in _alike(85)(iter([batch])) for row in found.to_pylist()]
    # A set without an outline is small enough for the short sketch, so its pairs go on.
    assert kept == [(0, 1), (0, 3)]


def test_repeated_passages(docs):
    found = {r.doc_id: [tuple(x) for x in r.removed] for r in remove_repeats(docs).collect()}
    assert found == {1: [(0, 60)], 2: [(0, 60)], 3: [(0, 59)], 4: [], 5: [], 6: [], 7: [], 8: [(40, 76)], 9: []}


def test_contamination(spark, docs):
    items = spark.createDataFrame([(1, _words(905, 12)), (2, "TWO"), (3, None), (4, "...")], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in find_contamination(docs, items, _folder()).collect()}
    assert {k: v for k, v in found.items() if v[0]} == {6: (1, ["2"]), 7: (1, ["2"]), 9: (12, ["1"])}


@pytest.mark.parametrize("slop", [1, 2])
def test_proximity_matches_equal_brute_force(spark, slop):
    draw = random.Random(slop)
    texts = [[draw.choice("abcdefgh") for _ in range(draw.randrange(25))] for _ in range(150)]
    items = [[draw.choice("abcdefgh") for _ in range(size)] for size in (3, 4, 5, 6, 8)]
    expected = {}
    for key, words in enumerate(texts):
        for item, wanted in enumerate(items):
            for passage in [wanted[i : i + 5] for i in range(max(1, len(wanted) - 4))]:
                for start in range(-slop, len(words)):
                    if all(word in words[max(0, start + k - slop) : max(0, start + k + slop + 1)] for k, word in enumerate(passage)):
                        span = range(max(0, start - slop), min(len(words), start + len(passage) + slop))
                        expected.setdefault((key, item), set()).update(span)
    tables = [spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(rows)], f"{name} long, text string") for rows, name in ((texts, "doc_id"), (items, "item_id"))]
    found = {}
    for row in find_contamination(*tables, _folder(), window=5, slop=slop).collect():
        for match in row.near:
            found.setdefault((row.doc_id, match.item_id), set()).update(range(match.start, match.end))
        assert set(row["items"]) <= set(row.near_items)
    assert found == expected and expected


def test_archives_are_read_whole_in_any_ranges(spark):
    rows = [(i, None if i == 3 else f"http://a/{i}\n", "x" * 1200 if i % 2 else f"é{i}" * i) for i in range(40)] + [(None, "", None)]
    archives = write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), _folder())
    found = read_warc(spark, archives, 500).withColumn("sha1", F.sha1("payload")).collect()
    assert len(found) == 41 and sum(r.record_type == "revisit" for r in found) == 19
    assert {r.refers_to for r in found} == {None, "<urn:page:39>"}
    assert all(r.sha1 in (None, r.payload_digest) for r in found)

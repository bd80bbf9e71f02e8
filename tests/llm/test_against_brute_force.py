"""Corpus operators on random texts full of copies, shared passages and benchmark items, against plain Python."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter

import pytest

from draftlens.llm.decontamination import find_contamination
from draftlens.llm.near_duplicates import join_near_duplicates
from draftlens.llm.passages import remove_repeats

SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def _folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='draftlens-test-')}/run"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: near copies, exact copies, passages shared across and within documents, a very long one."""
    draw = random.Random(5)
    fresh = lambda n: [draw.choice(["", "É", "x-"]) + str(draw.randrange(4000)) for _ in range(n)]
    shared = [fresh(draw.randrange(8, 60)) for _ in range(12)]
    rows: list[list[str]] = []
    for _ in range(240):
        if rows and draw.random() < 0.45:
            words = list(draw.choice(rows))
            for _ in range(draw.randrange(4)):
                if words:
                    words[draw.randrange(len(words))] = str(draw.randrange(4000))
        else:
            words = fresh(draw.randrange(90))
            for _ in range(draw.randrange(3)):
                at = draw.randrange(len(words) + 1)
                words[at:at] = draw.choice(shared)
        rows.append(words)
    rows.append(fresh(30_000) + shared[0] + fresh(9) + shared[0])
    joined = {i: "".join(word + draw.choice([" ", " ", "\n", "\t "]) for word in words) for i, words in enumerate(rows)}
    return joined | {900: None, 901: "", 902: " \n", 903: "A b", 904: "a  B"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)


@pytest.mark.parametrize("block_characters", [1 << 24, 1500])
def test_exact_benchmark_passages(spark, texts, docs, block_characters):
    draw = random.Random(6)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = {0: None, 1: "", 2: "a B", 3: "never seen before"}
    for key in range(4, 44):
        words = split(texts[draw.randrange(240)])
        at = draw.randrange(len(words) + 1)
        items[key] = " ".join(["new", *words[at : at + draw.choice([3, 9, 10, 14, 40])], "words"][draw.randrange(2) :])
    windows: dict[tuple, set] = {}
    for key, text in items.items():
        words = split(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(str(key))
    expected = {}
    for key, text in texts.items():
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if which := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= which
        expected[key] = len(words), len(hit), sorted(found)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    rows = find_contamination(docs, benchmark, _folder(), block_characters=block_characters).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in rows} == expected
    assert sum(hit > 0 for _, hit, _ in expected.values()) > 20


@pytest.mark.parametrize("window", [8, 35])
def test_repeated_passages(texts, docs, window):
    starts = Counter()
    words = {key: SPACES.findall(text or "") for key, text in texts.items()}
    for own in words.values():
        starts.update(tuple(own[at : at + window]) for at in range(len(own) - window + 1))
    expected = {}
    for key, own in words.items():
        cut = set()
        for at in range(len(own) - window + 1):
            if starts[tuple(own[at : at + window])] > 1:
                cut |= set(range(at, at + window))
        expected[key] = len(own), len(cut), " ".join(word for i, word in enumerate(own) if i not in cut)
    found = {r.doc_id: (r.n_words, sum(x.end - x.start for x in r.removed), r.kept_text) for r in remove_repeats(docs, window=window).collect()}
    assert found == expected


def test_near_duplicates(texts, docs):
    sets = {}
    for key, text in texts.items():
        words = SPACES.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[at : at + 4]) for at in range(max(1, len(words) - 3))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b]) if a < b else 0
            if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {key: low if g == high else g for key, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_near_duplicates(docs, _folder(), width=4, percent=85).collect()}
    assert found == {key: (len(own), group[key]) for key, own in sets.items()}
    assert len(set(group.values())) < 200

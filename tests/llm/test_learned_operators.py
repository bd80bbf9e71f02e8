"""Statistics, learned rules, toxicity scores and resampling on small made-up texts."""

from __future__ import annotations

import random
import re
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from draftlens.llm.quality_rules import judge_documents, learn_rules, text_statistics
from draftlens.llm.resampling import kth_largest, resample_documents
from draftlens.llm.toxicity import score_toxicity, train_toxicity

_DOCS = "doc_id long, text string, lang string, n_words string, score string"
_LABELS = "doc_id long, quality int, toxic int, text string"


def _folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='draftlens-test-')}/run"


def _counts(text: str | None) -> tuple:
    """The documented counts, word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_text_statistics_equal_plain_counts(spark):
    draw = random.Random(1)
    parts = ["a", "b", "é漢", " ", " ", "\n", "\n", "\t", "#", "a b a b a b ", "\x0b", "\xa0"]
    texts = [None, "", " \n\n ", "x\nx\nx", "a b c d e " * 40] + ["".join(draw.choices(parts, k=60)) for _ in range(200)]
    docs = spark.createDataFrame([(i, text, None, "clash", None) for i, text in enumerate(texts)], _DOCS)
    found = {r.doc_id: tuple(r)[1:] for r in text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    assert found == {i: _counts(text) for i, text in enumerate(texts)}
    assert text_statistics(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts. Bad ones are full of symbols; toxic ones hold the invented word "grubbish"."""
    draw = random.Random(2)
    vocabulary = [f"{a}{b}{c}" for a in "bdfk" for b in "aeiou" for c in ("n", "rt", "lo", "st")]
    docs, labels = [], []
    for i in range(900):
        words = draw.choices(vocabulary, k=draw.randint(30, 90))
        bad, toxic = i % 3 == 0, i % 4 == 1
        if bad:
            words = [word[:-1] + draw.choice("#|$") for word in words]
        if toxic:
            words.insert(draw.randrange(len(words)), draw.choice(["grubbish", "Grubbishly"]))
        docs.append((i, " ".join(words), draw.choice(["en", "de", None]), "clash", None))
        labels.append((i, int(not bad), int(toxic), "clash"))
    docs += [(900, None, "en", None, None), (901, "", None, None, None)]
    labels += [(None, 1, 1, None), (900, None, None, None), (3, 0, 0, None)]
    return spark.createDataFrame(docs, _DOCS).repartition(4).cache(), spark.createDataFrame(labels, _LABELS)


def test_learned_rules_reject_bad_documents_and_keep_good_ones(labelled):
    docs, labels = labelled
    rules = learn_rules(docs, labels.where("doc_id < 600"))
    assert rules and "symbol_share" in str(rules[0])
    kept = {r.doc_id: r.kept for r in judge_documents(docs, labels.where("doc_id < 600")).collect()}
    unseen = range(600, 900)
    assert sum(kept[i] == (i % 3 != 0) for i in unseen) >= 0.98 * len(unseen)
    assert not kept[900] and not kept[901]


def test_without_labels_only_the_base_rules_reject(labelled):
    docs, labels = labelled
    judged = judge_documents(docs, labels.limit(0))
    assert judged.where(F.col("kept") == F.col("base_failed")).count() == 0
    assert judged.where("kept").count() == 900


def test_toxicity_of_held_out_texts(labelled):
    docs, labels = labelled
    model = train_toxicity(docs, labels.where("doc_id < 600"))
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert len(found) == 902 and all(0 <= r.score <= 1 for r in found.values())
    unseen = range(600, 900)
    assert sum((found[i].score >= 0.5) == (i % 4 == 1) for i in unseen) >= 0.95 * len(unseen)
    assert found[900].score == found[901].score < 0.5


def test_toxicity_without_both_labels_is_zero(labelled):
    docs, labels = labelled
    for some in (labels.limit(0), labels.where("toxic = 0")):
        assert score_toxicity(docs, train_toxicity(docs, some)).where("score > 1e-9").count() == 0


def test_resampling_prefers_documents_like_the_target(labelled):
    docs, labels = labelled
    drawn = resample_documents(docs, labels, _folder(), share=0.5).collect()
    assert len(drawn) == 451 and len({r.doc_id for r in drawn}) == 451
    assert sum(r.doc_id % 3 != 0 for r in drawn) >= 0.95 * len(drawn)
    everything = resample_documents(docs, labels.limit(0), _folder(), share=1.0)
    assert everything.count() == 902 and everything.where("log_weight != 0").count() == 0
    assert resample_documents(docs.limit(0), labels, _folder()).count() == 0


def test_kth_largest_with_ties(spark):
    draw = random.Random(4)
    values = [draw.choice([0.0, -1e9, 1e-9, 3.5, draw.random()]) for _ in range(300)]
    rows = spark.createDataFrame([(x,) for x in values], "x double").cache()
    for k in (1, 2, 57, 150, 299, 300):
        assert kth_largest(rows, "x", k, bins=5) == sorted(values, reverse=True)[k - 1]

"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import tempfile

from draftlens.llm.spelling import count_words, group_spellings


def _folder() -> str:
    return f"{tempfile.mkdtemp(prefix='draftlens-test-')}/run"


def _edits(word: str, letters: str) -> set[str]:
    cut = range(len(word))
    less = {word[:i] + word[i + 1 :] for i in cut}
    other = {word[:i] + c + word[i + 1 :] for i in cut for c in letters}
    more = {word[:i] + c + word[i:] for i in range(len(word) + 1) for c in letters}
    return (less | other | more) - {word}


def _expected(counts: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    letters = "".join(sorted(set("".join(counts))))
    near = {word: [w for w in _edits(word, letters) if w in counts] for word in counts}
    forms = {}
    for word, found in near.items():
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * counts[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), n, len(near[w]), forms[w] and counts[forms[w]]) for w, n in counts.items()}


def _grouped(spark, counts: dict[str, int]) -> dict[str, tuple]:
    words = spark.createDataFrame([(*row, "clash") for row in counts.items()], "word string, n long, form string")
    return {r.word: tuple(r)[1:] for r in group_spellings(words, _folder()).collect()}


def test_near_words_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    counts: dict[str, int] = {}
    for _ in range(400):
        word = "".join(draw.choices("abeiouzàÿß", k=draw.randint(1, 9)))
        counts[word] = draw.choice([5, 5, 6, 25, 700, 10**6])
        for _ in range(2):
            counts.setdefault(draw.choice(sorted(_edits(word, "aeà")) or ["a"]) or "a", draw.choice([5, 5, 30]))
    assert _grouped(spark, counts) == _expected(counts)


def test_forms_of_forms_end_at_one_root(spark):
    # Each word is one letter longer than the last and ten times as frequent.
    chain = {"x" + "abcdefghijk"[:k]: 10**k for k in range(12)}
    found = _grouped(spark, chain)
    assert found == _expected(chain) and {row[1] for row in found.values()} == {"xabcdefghijk"}


def test_a_block_larger_than_one_slice_is_compared_whole(spark):
    # Made-up words with the same letters in another order, and one with a letter replaced.
    draw = random.Random(1)
    counts = {"".join(draw.sample("abcdefgh", 8)): 5 for _ in range(2500)}
    counts |= {word[:3] + "z" + word[4:]: 50 for word in list(counts)[::100]}
    assert _grouped(spark, counts) == _expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    long = "Straße " * 30_000
    texts = ["Ärger ärger ÄRGER", "Letters letters LETTERS x1letters", None, "", "short", "letters-letters", long, long]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = {r.word: r.n for r in count_words(docs, 5, 2).collect()}
    assert found == {"letters": 6, "straße": 60_000, "Ärger": 2}
    assert count_words(docs.limit(0)).count() == 0


def test_odd_rows(spark):
    words = spark.createDataFrame([("letter", 5), ("letter", 5), (None, 9), ("", 9), ("漢字", 9), ("letters", 50)], "word string, n long")
    rows = {tuple(r) for r in group_spellings(words, _folder()).collect()}
    assert rows == {("letter", "letters", "letters", 10, 1, 50), ("letters", None, "letters", 50, 1, None)}
    assert group_spellings(words.limit(0), _folder()).count() == 0

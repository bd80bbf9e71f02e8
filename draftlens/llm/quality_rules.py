"""Quality rules learned from labelled text statistics, as ordered Spark conditions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.llm.samples import labelled_sample
from draftlens.llm.words import NOT_SPACE, split_words, text_slices

_BYTES = np.arange(256)
_NOT_LINE_BREAK = _BYTES != 10
_SYMBOLS = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_CHARACTERS = NOT_SPACE & ((_BYTES & 0xC0) != 0x80)
_COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
    "n_upper", "n_exclamations",
]
#: What a rule may compare with a threshold. Shares of nothing are 0.
FEATURES = {
    "n_words": F.col,
    "word_length": lambda _: _share("word_chars", "n_words"),
    "symbol_share": lambda _: _share("n_symbols", "word_chars"),
    "dup_line_share": lambda _: _share("n_dup_lines", "n_lines"),
    "repeat_word_share": lambda _: _share("n_repeat_words", "n_words"),
    "distinct_word_share": lambda _: _share("n_distinct_words", "n_words"),
    "upper_share": lambda _: _share("n_upper", "word_chars"),
    "exclamation_share": lambda _: _share("n_exclamations", "n_words"),
}


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole).cast("double")), F.lit(0.0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over the whole text of each row of ``docs`` (``doc_id``, ``text``).

    Words are split at ASCII white space. ``word_chars`` counts their code
    points, ``n_symbols`` the characters #*$%&|<>, ``n_lines`` the lines that have
    a word, ``n_dup_lines`` those among them that equal an earlier line, and
    ``n_repeat_words`` the words inside five-word windows that the text holds
    more than once, the first of them included. All counts of a null or empty
    text are 0. Other columns of ``docs`` are dropped.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch.column(1)):
                counts = _count(batch.column(1).slice(at, to - at))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), *(pa.array(x.astype(np.int64)) for x in counts)],
                    ["doc_id", *_COUNTS],
                )

    key = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {key}, " + ", ".join(f"{x} long" for x in _COUNTS))


def _count(texts: pa.Array) -> list[np.ndarray]:
    words, lines = split_words(texts), split_words(texts, _NOT_LINE_BREAK)
    hashes, owner, n = words.hashes(), words.owner(), len(texts)

    def characters(kind: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(kind[words.data])])
        return sums[words.offsets[1:]] - sums[words.offsets[:-1]]

    full = np.searchsorted(words.starts, lines.starts) < np.searchsorted(words.starts, lines.ends)
    line_owner = lines.owner()[full]
    starts, runs = words.runs(hashes, 5)
    repeated = starts[~_first_only(owner[starts], runs)]
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + 5, -1)
    per_text = lambda of, weights=None: np.bincount(of, weights, n)
    n_lines = per_text(line_owner)
    return [
        np.diff(words.bounds),
        characters(_CHARACTERS),
        characters(_SYMBOLS),
        n_lines,
        n_lines - per_text(_distinct(line_owner, lines.hashes()[full])),
        per_text(owner, np.cumsum(steps)[:-1] > 0),
        per_text(_distinct(owner, hashes)),
        characters(_UPPER),
        characters(_BYTES == 33),
    ]


def _distinct(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The text of each distinct hash of a text."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new]


def _first_only(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether a hash occurs once in its text."""
    order = np.lexsort((hashes, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    alone = np.ones(len(owner), bool)
    alone[order[1:][same]] = False
    alone[order[:-1][same]] = False
    return alone


@dataclass(frozen=True)
class Rule:
    """Thresholds that all hold for the texts a rule rejects: (feature, at least, threshold)."""

    conditions: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        out = F.lit(True)
        for name, at_least, threshold in self.conditions:
            value = FEATURES[name](name)
            out = out & (value >= threshold if at_least else value <= threshold)
        return out

    def __str__(self) -> str:
        return " and ".join(f"{n} {'>=' if up else '<='} {t:.4g}" for n, up, t in self.conditions)


def learn_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    most_rows: int = 20_000,
    precision: float = 0.97,
    most_rules: int = 12,
) -> list[Rule]:
    """Learn an ordered list of rules that recognise documents labelled 0.

    Sequential covering: a rule grows one threshold at a time, by the
    information gained on two thirds of the rows, is pruned on the other third,
    and the documents it rejects are set aside for the next rule. Learning stops
    when a pruned rule is right for less than ``precision`` of what it rejects,
    so that documents worth keeping stay. It uses up to ``most_rows`` labelled
    documents of ``docs`` (``doc_id``, ``text``); only these are counted, and a few
    numbers of each reach the driver. Without documents of both labels there are no rules.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, label, most_rows)
    counted = text_statistics(sample.select(F.struct("doc_id", "label").alias("doc_id"), "text"))
    rows = counted.select(
        *(FEATURES[name](name).cast("double").alias(name) for name in FEATURES),
        (F.col("doc_id.label") == 0).alias("bad"),
        F.xxhash64("doc_id.doc_id").alias("order"),
    ).toPandas().sort_values("order", ignore_index=True)
    values, bad = rows[list(FEATURES)].to_numpy(float), rows["bad"].to_numpy(bool)
    pruning = np.arange(len(rows)) % 3 == 2
    rules: list[Rule] = []
    while len(rules) < most_rules and bad[~pruning].any() and not bad.all():
        grown = _grow(values[~pruning], bad[~pruning])
        conditions = _prune(grown, values[pruning], bad[pruning])
        hit = _holds(conditions, values)
        right, all_hit = int(bad[hit & pruning].sum()), int((hit & pruning).sum())
        if not conditions or right < 2 or right < precision * all_hit or bad[hit].mean() < precision:
            break
        names = list(FEATURES)
        rules.append(Rule(tuple((names[f], up, float(t)) for f, up, t in conditions)))
        values, bad, pruning = values[~hit], bad[~hit], pruning[~hit]
    return rules


def _holds(conditions: list, values: np.ndarray) -> np.ndarray:
    out = np.ones(len(values), bool)
    for feature, up, threshold in conditions:
        out &= values[:, feature] >= threshold if up else values[:, feature] <= threshold
    return out


def _grow(values: np.ndarray, bad: np.ndarray, most: int = 4) -> list[tuple[int, bool, float]]:
    conditions: list[tuple[int, bool, float]] = []
    inside = np.ones(len(values), bool)
    while len(conditions) < most and not bad[inside].all():
        now = np.log2(bad[inside].mean())
        best, best_gain = None, 0.0
        for feature in range(values.shape[1]):
            column, target = values[inside, feature], bad[inside]
            for threshold in np.unique(np.quantile(column, np.linspace(0, 1, 101), method="nearest")):
                for up in (True, False):
                    hit = column >= threshold if up else column <= threshold
                    right = target[hit].sum()
                    if right and (gain := right * (np.log2(right / hit.sum()) - now)) > best_gain:
                        best, best_gain = (feature, up, threshold), gain
        if best is None:
            break
        conditions.append(best)
        inside = _holds(conditions, values)
    return conditions


def _prune(conditions: list, values: np.ndarray, bad: np.ndarray) -> list:
    """The first conditions that do best on rows that the rule didn't grow on."""

    def worth(kept: list) -> float:
        target = bad[_holds(kept, values)]
        return (2 * target.sum() - len(target)) / max(1, len(target))

    return max((conditions[:n] for n in range(len(conditions), 0, -1)), key=worth, default=[])


def verdict(rules: list[Rule]) -> Column:
    """An ordered conditional: the first rule that holds rejects a document, otherwise it stays."""
    if not rules:
        return F.lit(True)
    out = F.when(rules[0].column(), False)
    for rule in rules[1:]:
        out = out.when(rule.column(), False)
    return out.otherwise(True)


def base_failed(fewest_words: int = 10, most_repeated: int = 20) -> Column:
    """Whether a text is too short, or over ``most_repeated`` percent of its words repeat."""
    return (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def apply_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """``statistics`` with ``base_failed`` and ``kept``."""
    judged = statistics.withColumn("base_failed", base_failed())
    return judged.withColumn("kept", ~F.col("base_failed") & verdict(rules))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every document with ``base_failed`` and ``kept``, by rules learned from ``labels``."""
    return apply_rules(text_statistics(docs), learn_rules(docs, labels))

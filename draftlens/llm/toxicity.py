"""A small convolutional text classifier for toxicity, trained with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.llm.samples import labelled_sample
from draftlens.llm.words import Words, split_words, text_slices

_BYTES = np.arange(256)
_LETTERS = (_BYTES >= 128) | (_BYTES >= 97) & (_BYTES <= 122)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: A word is embedded by itself and by its first bytes, so unseen endings of a known stem are recognised.
_STEMS = (None, 4, 5, 6)
_SLICE_BYTES = 1 << 19
_BATCH = 32


@dataclass
class ToxicityModel:
    """Hashed word embeddings, convolutions of several widths, max pooling, and a logistic output."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: float
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def slots(self, words: Words) -> np.ndarray:
        """The embedding rows of every word, one for each kind of stem."""
        size = len(self.embeddings)
        return np.stack([(words.hashes(n) >> np.uint64(7 * i)) % np.uint64(size) for i, n in enumerate(_STEMS)], 1).astype(np.int32)

    def responses(self, slots: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """Every filter at every word; a run that leaves its text meets zeros."""
        words = self.embeddings[slots[:, 0]]
        for column in slots.T[1:]:
            words += self.embeddings[column]
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(slots))
        out = []
        for filters in self.filters:
            total = words @ filters[0]
            for j in range(1, len(filters)):
                total[:-j] += (words[j:] @ filters[j]) * (left[:-j] > j)[:, None]
            out.append(total)
        return out

    def logits(self, slots: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """One number a text; texts without words get the bias."""
        pooled = np.zeros((len(bounds) - 1, len(self.weights)), np.float32)
        full = np.diff(bounds) > 0
        if full.any():
            found = [np.maximum.reduceat(x, bounds[:-1][full], 0) for x in self.responses(slots, bounds)]
            pooled[full] = np.maximum(np.concatenate(found, 1), 0)
        return pooled @ self.weights + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probabilities that whole texts are toxic."""
        words = split_words(texts, _LETTERS, _LOWER)
        return _logistic(self.scale[0] * self.logits(self.slots(words), words.bounds) + self.scale[1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    most_rows: int = 10_000,
    size: int = 1 << 16,
    width: int = 8,
    filters: int = 8,
    longest: int = 3,
    epochs: int = 8,
    fewest_steps: int = 1500,
    seed: int = 0,
) -> ToxicityModel:
    """Train on up to ``most_rows`` labelled documents of ``docs`` (``doc_id``, ``text``, ``lang``).

    The bound keeps the sample's texts within the driver's memory. A fifth of the
    sample isn't trained on: it calibrates the probabilities and, for each
    language, the threshold with the best F1. Without documents of both labels
    every score is 0.
    """
    rows = labelled_sample(docs.select("doc_id", "text", "lang"), labels, label, most_rows)
    rows = rows.withColumn("order", F.xxhash64("doc_id", F.lit(seed))).toArrow().sort_by("order")
    target = np.asarray(rows["label"]).astype(np.float32)
    draw = np.random.default_rng(seed)
    model = ToxicityModel(
        draw.normal(0, 0.1, (size, width)).astype(np.float32),
        [draw.normal(0, 0.5, (n, width, filters)).astype(np.float32) for n in range(1, longest + 1)],
        draw.normal(0, 0.3, longest * filters).astype(np.float32),
        0.0,
    )
    if not 0 < target.sum() < len(target):
        model.scale = (0.0, -30.0)
        return model
    words = split_words(rows["text"].combine_chunks(), _LETTERS, _LOWER)
    slots, bounds = model.slots(words), words.bounds
    held = np.arange(len(target)) % 5 == 4
    model.bias = float(np.log(target.mean() / (1 - target.mean())))
    epochs = max(epochs, fewest_steps * _BATCH // max(1, int((~held).sum())))
    _fit(model, slots, bounds, target, np.flatnonzero(~held), epochs, draw)
    logits = np.concatenate([model.logits(slots[bounds[i] : bounds[i + 1]], bounds[i : i + 2] - bounds[i]) for i in np.flatnonzero(held)])
    model.scale = _calibrate(logits, target[held])
    scores = _logistic(model.scale[0] * logits + model.scale[1])
    langs = np.array(rows["lang"].to_pylist(), object)[held]
    for lang in [None, *{x for x in langs if x is not None}]:
        own = slice(None) if lang is None else langs == lang
        model.thresholds[lang] = _best_threshold(scores[own], target[held][own])
    return model


def _fit(model, slots, bounds, target, rows, epochs, draw, rate: float = 0.05) -> None:
    """Adagrad over mini-batches. Max pooling sends a text's gradient to one run of words a filter."""
    kept = [model.embeddings, *model.filters, model.weights]
    squares = [np.full(x.shape, 1e-3, np.float32) for x in kept]
    bias_square = 1e-3
    for _ in range(epochs):
        order = draw.permutation(rows)
        for at in range(0, len(rows), _BATCH):
            some = order[at : at + _BATCH]
            some = some[bounds[some + 1] > bounds[some]]
            if not len(some):
                continue
            part = np.concatenate([slots[bounds[i] : bounds[i + 1]] for i in some])
            own = np.concatenate([[0], np.cumsum(bounds[some + 1] - bounds[some])])
            responses = model.responses(part, own)
            best = [np.stack([own[i] + x[own[i] : own[i + 1]].argmax(0) for i in range(len(some))]) for x in responses]
            pooled = np.concatenate([np.take_along_axis(x, b, 0) for x, b in zip(responses, best)], 1)
            active = np.maximum(pooled, 0)
            error = (_logistic(active @ model.weights + model.bias) - target[some]) / len(some)
            back = error[:, None] * model.weights * (pooled > 0)
            grads = [np.zeros_like(f) for f in model.filters]
            touched, pushed = [], []
            at_filter = 0
            for f, (filters, places) in enumerate(zip(model.filters, best)):
                own_back = back[:, at_filter : at_filter + filters.shape[2]]
                at_filter += filters.shape[2]
                for j in range(len(filters)):
                    inside = (places + j < own[1:, None]) & (own_back != 0)
                    text, which = np.nonzero(inside)
                    place, push = places[text, which] + j, own_back[text, which]
                    words = model.embeddings[part[place]].sum(1)
                    np.add.at(grads[f][j].T, which, words * push[:, None])
                    touched.append(part[place])
                    pushed.append(push[:, None] * filters[j].T[which])
            touched, pushed = np.concatenate(touched), np.concatenate(pushed)
            unique, inverse = np.unique(touched, return_inverse=True)
            sums = np.zeros((len(unique), pushed.shape[1]), np.float32)
            np.add.at(sums, inverse.reshape(touched.shape), pushed[:, None, :])
            squares[0][unique] += sums**2
            model.embeddings[unique] -= rate * sums / np.sqrt(squares[0][unique])
            for value, square, grad in zip(kept[1:], squares[1:], [*grads, error @ active]):
                square += grad**2
                value -= rate * grad / np.sqrt(square)
            bias_square += error.sum() ** 2
            model.bias -= float(rate * error.sum() / np.sqrt(bias_square))


def _calibrate(logits: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """Slope and offset that make the scores probabilities, by Newton's method with a weak prior."""
    fit = np.array([1.0, 0.0])
    design = np.stack([logits, np.ones(len(logits))], 1).astype(float)
    for _ in range(25):
        p = _logistic(design @ fit)
        slope = design.T @ (p - target) + 0.1 * (fit - [1, 0])
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        fit = fit - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(fit[0], 1e-3)), float(fit[1])


def _best_threshold(scores: np.ndarray, target: np.ndarray) -> float:
    """The threshold with the best F1, or 0.5 without a positive."""
    if not target.any():
        return 0.5
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(target[order])
    best = int(np.argmax(2 * right / (np.arange(1, len(order) + 1) + target.sum())))
    below = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + below) / 2)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts. Only the text enters a score; ``lang`` chooses the threshold.

    Returns ``doc_id``, ``score`` (0 to 1) and ``toxic``, whether the score reaches
    its language's threshold (for an unknown or null language, the common one).
    Null and empty texts get the score of a text without any word.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to in text_slices(batch.column(1), _SLICE_BYTES):
                scores = model.score(batch.column(1).slice(at, to - at)).astype(float)
                langs = batch.column(2).slice(at, to - at)
                least = np.array([model.thresholds.get(x, model.thresholds.get(None, 0.5)) for x in langs.to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(scores), pa.array(scores >= least)], ["doc_id", "score", "toxic"]
                )

    key = docs.select("doc_id").schema[0].dataType.simpleString()
    return docs.select("doc_id", "text", "lang").mapInArrow(score, f"doc_id {key}, score double, toxic boolean")

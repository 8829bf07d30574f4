"""Quality classifier: a linear support vector machine on Naive Bayes features.

A text is described by which byte n-grams it contains.  Each n-gram's indicator
is scaled by the log ratio of its share in good and in bad texts, and a linear
hinge-loss model is fitted to the scaled indicators by dual coordinate descent.
Margins become probabilities by a logistic curve fitted on rows set aside.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.batches import add_columns, store, utf8

TABLE_BITS = 18
#: Long texts are described in pieces of this many bytes, so memory stays bounded.
PIECE = 1 << 20


def features(text: bytes, sizes: tuple[int, ...] = (2, 4)) -> np.ndarray:
    """The sorted table entries of the n-grams in ``text``.

    Besides the n-grams of bytes, one entry tells how large a share of the words
    repeats the word before, as n-grams don't show how often they occur.
    """
    found = np.zeros(1 << TABLE_BITS, bool)
    for at in range(0, len(text), PIECE):
        data = np.frombuffer(text[at : at + PIECE + max(sizes) - 1], np.uint8).astype(np.uint32)
        for size in sizes:
            code = np.full(max(0, len(data) - size + 1), size, np.uint32)
            for i in range(size):
                code = (code + data[i : i + len(code)]) * np.uint32(0x9E3779B1)
                code ^= code >> np.uint32(15)
            found[code >> np.uint32(32 - TABLE_BITS)] = True
    words = text.split()
    found[-(-10 * sum(map(eq, words, words[1:])) // max(1, len(words)))] = True
    return np.flatnonzero(found)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the n-grams, and the line that turns a margin into log odds."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margin(self, entries: np.ndarray) -> float:
        return float(self.weights[entries].sum() / np.sqrt(max(1, len(entries)))) + self.bias

    def score(self, text: bytes) -> float:
        """The probability that ``text`` is good, from 0 to 1."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -500, 500))))


def fit(rows: list[np.ndarray], good: np.ndarray, rounds: int = 20, cost: float = 1.0) -> QualityModel:
    """Fit the model to texts given by their features."""
    size = 1 << TABLE_BITS
    share = []
    for label in (True, False):
        count = np.bincount(np.concatenate([np.zeros(0, int), *(r for r, g in zip(rows, good) if g == label)]), minlength=size) + 1.0
        share.append(count / count.sum())
    ratio = np.log(share[0] / share[1])
    scaled = [ratio[r] / np.sqrt(max(1, len(r))) for r in rows]
    norm = [float(x @ x) + 1.0 for x in scaled]
    sign = np.where(good, 1.0, -1.0)
    limit = cost * len(rows) / 2 / np.where(good, max(1, good.sum()), max(1, (~good).sum()))  # both classes weigh the same
    dual, weights, bias = np.zeros(len(rows)), np.zeros(size), 0.0
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = 1 - sign[i] * (weights[rows[i]] @ scaled[i] + bias)
            new = min(max(dual[i] + slack / norm[i], 0.0), limit[i])
            step = (new - dual[i]) * sign[i]
            if step:
                weights[rows[i]] += step * scaled[i]
                bias += step
                dual[i], moved = new, max(moved, abs(step))
        if moved < 1e-3:
            break
    return QualityModel(weights * ratio, bias)


def calibrated(model: QualityModel, rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """The model with log odds fitted to labelled rows that it did not learn from."""
    x = np.stack([[model.margin(r) for r in rows], np.ones(len(rows))], axis=1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    line = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (target - p) - 1e-6 * line)
        line = line + np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return QualityModel(model.weights, model.bias, *line.tolist())


def train(docs: DataFrame, labels: DataFrame, most: int = 6000, most_features: int = 40_000_000) -> QualityModel:
    """Fit to the texts of ``docs`` that ``labels`` (``doc_id, good``) marks as good or not.

    At most ``most`` labels are used, picked by a hash of ``doc_id``; a fifth of
    them calibrates the probabilities.  Their texts may have ``most_features``
    distinct n-grams between them, which is what the fit holds in memory (four
    bytes each); the last labels are left out beyond that.  Null labels don't count.  With labels of
    one kind only, or none, every text gets the same score.
    """
    chosen = labels.where("doc_id is not null and good is not null").select("doc_id", "good")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    described = add_columns(
        sample, lambda batch: [[features(t).astype(np.int32) for t in utf8(batch, "text")]], "entries array<int>", "text"
    )
    described = store(described.select("doc_id", "good", "entries"), "labelled-features")
    in_order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")
    total = F.sum(F.size("entries").cast("long")).over(in_order)
    fitting = described.select("doc_id", total.alias("total")).where(F.col("total") <= most_features)
    table = described.join(F.broadcast(fitting.select("doc_id").distinct()), "doc_id", "left_semi")
    table = table.toArrow().sort_by("doc_id")
    good = np.array(table.column("good").to_pylist(), bool)
    rows = [np.asarray(x.values.to_numpy(), np.int64) for x in table.column("entries")]
    if good.all() or not good.any():
        odds = np.log((good.sum() + 1) / ((~good).sum() + 1))
        return QualityModel(np.zeros(1 << TABLE_BITS), 0.0, 1.0, float(odds))
    aside = np.arange(len(rows)) % 5 == 0
    if len(set(good[aside])) < 2 or len(set(good[~aside])) < 2:
        aside = np.zeros(len(rows), bool)
    pick = lambda mask: [r for r, m in zip(rows, mask) if m]
    model = fit(pick(~aside), good[~aside])
    test = aside if aside.any() else ~aside
    return calibrated(model, pick(test), good[test])


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` plus ``score``, from the whole text alone; null scores as an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(
        docs, lambda batch: [[shared.value.score(t) for t in utf8(batch, "text")]], "score double", "text"
    )

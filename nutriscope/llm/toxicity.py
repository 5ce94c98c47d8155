"""Toxicity scores by non-negative positive-unlabelled learning.

The classifier learns from confirmed toxic texts and from texts without any label. The risk
of the unseen clean texts is estimated as that of the unlabelled ones less the toxic share
(the class prior) of them, and is not allowed to fall below zero, which is what keeps the
model from fitting the unlabelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriscope.llm.texts import chunks, texts_of

Features = tuple[np.ndarray, np.ndarray]  # feature ids in ascending order, and their values

_MARKS = ".,;:!?\"'()[]{}*#%&$|<>-_/\\"


class Learning(NamedTuple):
    """Bounds of the training sample and settings of the fit."""

    positives: int = 3000
    unlabelled: int = 9000
    features: int = 4096
    steps: int = 300
    rate: float = 0.1
    decay: float = 1e-4


class Classifier(NamedTuple):
    """Weights of word features; a text's logit is the sum over its distinct words, per ``scale`` of them."""

    weights: dict[int, float]
    bias: float

    def weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))

    def logit(self, words: set[str]) -> float:
        return self.bias + sum(map(self.weight, words)) * scale(len(words))


def scale(words: int) -> float:
    """Telling words weigh less in a longer text, where more of them occur by chance."""
    return (100 / (100 + words)) ** 0.5


def word_features(word: str) -> list[int]:
    """Hashes of the word in lower case without outer punctuation, and of its beginnings of 3 to 8 letters."""
    word = word.lower().strip(_MARKS)
    parts = [f"{word}$", *(word[:n] for n in range(3, min(8, len(word)) + 1))] if word else []
    return [crc32(part.encode()) for part in parts]


def text_features(text: str) -> Features:
    """For each feature, the number of distinct words that have it, scaled by the text's length."""
    words = set(text.split())
    ids = np.array([f for word in words for f in word_features(word)], dtype=np.uint32)
    ids, counts = np.unique(ids, return_counts=True)
    return ids, (counts * scale(len(words))).astype(np.float32)


def _surprise(found: np.ndarray, size: int, rate: np.ndarray) -> np.ndarray:
    """Log-likelihood of ``found`` of ``size`` texts at their own rate less that at ``rate``."""
    rest = size - found
    return found * np.log(np.maximum(found, 1) / (size * rate)) + rest * np.log(np.maximum(rest, 1) / np.maximum(size * (1 - rate), 1e-9))


def toxic_share(positives: list[Features], unlabelled: list[Features]) -> float:
    """The share of toxic texts among the unlabelled ones, as seen by the words that tell most.

    Texts are ranked by the features they have that toxic ones have far more often. High up there
    are only toxic texts, so if these are s times as common there among the known toxic texts, the
    unlabelled hold 1/s of them. The median over several ranks counts. Every second toxic text
    chooses the features, and the others are ranked. 1 if nothing tells.
    """
    names, contrast = _telling(positives[::2], unlabelled)
    if not len(names) or len(positives) < 2:
        return 1.0

    def ranks(rows: list[Features]) -> np.ndarray:
        return np.array([contrast[np.searchsorted(names, ids[np.isin(ids, names)])].sum() for ids, _ in rows])

    toxic, others = ranks(positives[1::2]), ranks(unlabelled)
    limits = np.quantile(toxic, np.linspace(0.1, 0.8, 15))
    return float(np.median([min(1.0, (others >= limit).mean() / (toxic >= limit).mean()) for limit in limits]))


def _telling(positives: list[Features], unlabelled: list[Features]) -> tuple[np.ndarray, np.ndarray]:
    """Features that toxic texts have more often, by far more than chance, and by how much.

    The measure is the signed root of the likelihood ratio, which also finds the few words of a
    language with few examples.
    """
    n, m = max(1, len(positives)), max(1, len(unlabelled))
    none = np.zeros(0, dtype=np.uint32)
    seen, p = np.unique(np.concatenate([none, *(ids for ids, _ in positives)]), return_counts=True)
    seen, p = seen[p > 2], p[p > 2]
    others = np.sort(np.concatenate([none, *(ids for ids, _ in unlabelled)]))
    u = np.searchsorted(others, seen, side="right") - np.searchsorted(others, seen)
    contrast = np.sign(p / n - u / m) * np.sqrt(2 * (_surprise(p, n, (p + u) / (n + m)) + _surprise(u, m, (p + u) / (n + m))).clip(min=0))
    return seen[contrast > 4], contrast[contrast > 4]


def fit(positives: list[Features], unlabelled: list[Features], prior: float, settings: Learning = Learning()) -> Classifier:
    """Train on the features of toxic and of unlabelled texts; ``prior`` is the toxic share of all texts."""
    n, m = max(1, len(positives)), max(1, len(unlabelled))
    names, contrast = _telling(positives, unlabelled)
    names = np.sort(names[np.argsort(-contrast, kind="stable")[: settings.features]])
    if not len(names):
        return Classifier({}, float(np.log(prior / (1 - prior))))

    def entries(rows: list[Features]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, feature number and value wherever a text has a chosen feature."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
        for i, (ids, values) in enumerate(rows):
            at = np.searchsorted(names, ids).clip(max=len(names) - 1)
            own = names[at] == ids
            found.append((np.full(own.sum(), i), at[own], values[own]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def logits(x: tuple, size: int) -> np.ndarray:
        return np.bincount(x[0], x[2] * w[x[1]], size) + bias

    def slopes(x: tuple, d: np.ndarray) -> np.ndarray:
        return np.bincount(x[1], x[2] * d[x[0]], len(names))

    xp, xu = entries(positives), entries(unlabelled)
    w, bias = np.zeros(len(names), dtype=np.float32), np.float32(np.log(prior / (1 - prior)))
    moments = [np.zeros(len(names) + 1), np.zeros(len(names) + 1)]
    for step in range(1, settings.steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(x, -30, 30))) for x in (logits(xp, n), logits(xu, m)))
        # Logistic risks: toxic texts called clean, and clean texts called toxic.
        clean_risk = prior * np.log1p(-sp.clip(max=1 - 1e-6)).mean() - np.log1p(-su.clip(max=1 - 1e-6)).mean()
        gu, gp = su / len(su), sp / len(sp)
        if clean_risk >= 0:
            dp, du = prior * (sp - 1) / len(sp) - prior * gp, gu
        else:  # the estimate is below zero: only undo that
            dp, du = prior * gp, -gu
        gradient = np.append(slopes(xp, dp) + slopes(xu, du) + settings.decay * w, dp.sum() + du.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.999 * moments[1] + 0.001 * gradient**2
        move = settings.rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        w, bias = (w - move[:-1]).astype(np.float32), np.float32(bias - move[-1])
    return Classifier(dict(zip(names.tolist(), w.tolist(), strict=True)), float(bias))


def learn(
    documents: DataFrame, labels: DataFrame, settings: Learning = Learning(), prior: float | None = None
) -> Classifier:
    """Train from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Used are at most ``positives`` toxic documents and ``unlabelled`` others, chosen by a hash of
    the id. The class prior is ``prior`` where given, else the toxic share of all labelled ones. Where
    only toxic texts are labelled, it comes from the unlabelled texts (see ``toxic_share``). No label of
    a clean text is used besides. Without a toxic example every text scores
    the prior, or 0.
    """
    toxic = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    count, positive = toxic.agg(F.count("*"), F.sum("toxic")).first()
    order = F.xxhash64("doc_id")
    texts = texts_of(documents)

    def sample(ids: DataFrame, size: int) -> list[Features]:
        chosen = ids.select("doc_id").distinct().orderBy(order, "doc_id").limit(size)
        rows = texts.join(F.broadcast(chosen), "doc_id").mapInArrow(_features, "ids array<int>, counts array<float>")
        found = rows.toArrow()  # bounded by the size of the sample
        return [
            (np.asarray(ids.values).view(np.uint32), np.asarray(values.values))
            for ids, values in zip(found.column(0), found.column(1), strict=True)
        ]

    positives = sample(toxic.where("toxic = 1"), settings.positives)
    unlabelled = sample(documents.where("doc_id IS NOT NULL"), settings.unlabelled)
    if prior is None:
        prior = (positive or 0) / max(1, count)
        prior = toxic_share(positives, unlabelled) if prior == 1 else prior
    return fit(positives, unlabelled, min(0.5, max(1e-4, prior)), settings)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, texts in chunks(batches):
        ids, counts = zip(*(text_features(text.decode()) for text in texts), strict=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array([i.view(np.int32) for i in ids], pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))],
            names=["ids", "counts"],
        )


def _logits(texts: list[bytes], model: Classifier, known: dict[bytes, float]) -> list[float]:
    """Each text's logit; ``known`` remembers the weights of words."""
    if len(known) > 1_000_000:
        known.clear()
    out = []
    for text in texts:
        words = set(text.split())
        for word in words:
            if word not in known:
                known[word] = model.weight(word.decode())
        out.append(model.bias + sum(map(known.__getitem__, words)) * scale(len(words)))
    return out


def is_toxic(classifier: Classifier) -> Callable[[Column], Column]:
    """A column function: whether a text's score is 0.5 or more. NULL counts as empty."""

    @F.pandas_udf("boolean")
    def toxic(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[bytes, float] = {}
        for texts in parts:
            yield pd.Series([x >= 0 for x in _logits([(t or "").encode() for t in texts], classifier, known)], dtype=bool)

    return toxic


def score(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """(doc_id, score, predicted) for every whole text: the likelihood of toxicity, and whether it is 0.5 or more.

    NULL and empty texts get the score of a text without any telling word. Other columns are
    ignored; rows come back as often as they are there.
    """
    shared = documents.sparkSession.sparkContext.broadcast(classifier)

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for ids, texts in chunks(batches):
            logits = np.array(_logits(texts, shared.value, known), dtype=np.float64)
            scores = 1 / (1 + np.exp(-logits.clip(-30, 30)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["doc_id", "score", "predicted"]
            )

    return texts_of(documents).mapInArrow(apply, "doc_id long, score double, predicted int")

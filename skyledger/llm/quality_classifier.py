"""Quality scores from supervised subword embeddings.

Words and their character n-grams share one table of hashed vectors. A document
is the mean of its word vectors, followed by a softmax layer; both are trained
by stochastic gradient descent. As the network is linear in the word vectors, a
trained word reduces to one number, which workers remember.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from math import fsum
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.llm.frames import append_columns

# Labelled documents used for training.
MAX_ROWS = 6_000
BUCKETS = 1 << 16
DIMENSIONS = 12
EPOCHS = 8
RATE = 0.5
# Words, and character n-grams, that a Python worker remembers; longer words are computed each time.
CACHE_SIZE = 400_000
LONGEST_CACHED = 64
# Words whose buckets are remembered in training.
TRAINING_CACHE = 150_000
# Stands for a word that repeats the one before it.
REPEAT = "\x00repeat"


def subwords(word: str) -> tuple[str, set[str]]:
    """The word with its ends marked, and its other character n-grams of 2 to 4."""
    closed = f"<{word}>"
    grams = {closed[i : i + n] for n in (2, 3, 4) for i in range(len(closed) - n + 1)}
    grams.discard(closed)
    return closed, grams


def bucket(gram: str) -> int:
    return zlib.crc32(gram.encode("utf-8", "surrogatepass")) % BUCKETS


def _buckets(word: str) -> np.ndarray:
    closed, grams = subwords(word)
    return np.array([bucket(g) for g in (closed, *sorted(grams))], np.uint16)


class _Remembered(dict):
    """Values computed when first asked for; all are forgotten once there are ``size``."""

    def __init__(self, compute: Callable[[str], Any], size: int = CACHE_SIZE):
        super().__init__()
        self.compute, self.size = compute, size

    def __missing__(self, key: str) -> Any:
        value = self.compute(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= self.size:
                self.clear()
            self[key] = value
        return value


def _words(text: str | None) -> list[str]:
    words = (text or "").split()
    return words + [REPEAT] * sum(map(str.__eq__, words, words[1:]))


class QualityModel:
    """``weights`` gives the logit of label 1 for each subword bucket; ``bias`` is added once."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self.by_bucket: list[float] = weights.tolist()
        self.grams = _Remembered(lambda gram: self.by_bucket[bucket(gram)])
        self.words = _Remembered(self._word_logit)

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], seed: int = 7) -> QualityModel:
        """Train on texts with labels 0 and 1. Without both labels the score is near their mean."""
        if len(set(labels)) < 2:
            share = min(max(float(np.mean(labels)) if labels else 0.5, 0.01), 0.99)
            return cls(np.zeros(BUCKETS, np.float32), float(np.log(share / (1 - share))))
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
        output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
        seen = _Remembered(_buckets, TRAINING_CACHE)
        rows = []
        for text in texts:
            words = _words(text)
            buckets = [seen[w] for w in words] or [np.empty(0, np.uint16)]
            sizes = np.array([len(b) for b in buckets])
            ids, where = np.unique(np.concatenate(buckets), return_inverse=True)
            shares = np.repeat(1 / (np.maximum(sizes, 1) * max(len(words), 1)), sizes)
            rows.append((ids, np.bincount(where, shares, len(ids)).astype(np.float32)))
        steps, total = 0, EPOCHS * len(rows)
        for _ in range(EPOCHS):
            for i in rng.permutation(len(rows)):
                rate = RATE * (1 - steps / total)
                steps += 1
                ids, shares = rows[i]
                hidden = shares @ vectors[ids]
                scores = output @ hidden + bias
                wrong = np.exp(scores - scores.max())
                wrong /= wrong.sum()
                wrong[labels[i]] -= 1
                # The shares of a long text are tiny; scaled by their norm, every text moves its vectors alike.
                step = (rate / max(float(shares @ shares), 1e-3)) ** 0.5 * shares
                back = wrong @ output
                output -= rate * np.outer(wrong, hidden)
                bias -= rate * 0.1 * wrong
                vectors[ids] -= np.outer(step, back)
        return cls(vectors @ (output[1] - output[0]), float(bias[1] - bias[0]))

    def _word_logit(self, word: str) -> float:
        closed, grams = subwords(word)
        # An exact sum, as a set has no fixed order.
        return (self.by_bucket[bucket(closed)] + fsum(map(self.grams.__getitem__, grams))) / (1 + len(grams))

    def score(self, text: str | None) -> float:
        words = _words(text)
        total = sum(map(self.words.__getitem__, words))
        logit = self.bias + total / max(len(words), 1)
        return float(1 / (1 + np.exp(-np.clip(logit, -50, 50))))


_LOADED: dict[int, QualityModel] = {}


def fit_quality(rows: DataFrame) -> QualityModel:
    """A model trained on the driver from ``rows`` (text, label), which must be a bounded sample."""
    sample = rows.select("doc_id", "text", "label").orderBy("doc_id").collect()
    return QualityModel.fit([r["text"] for r in sample], [int(r["label"]) for r in sample])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance of label 1; an empty or null text gets the base chance."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))
    key = hash((model.weights.tobytes(), model.bias))

    def compute(texts: pa.Array) -> list:
        if key not in _LOADED:
            _LOADED.clear()
            _LOADED[key] = QualityModel(*shared.value)
        return [[_LOADED[key].score(t.as_py()) for t in texts]]

    return append_columns(docs, text, "score double", compute)

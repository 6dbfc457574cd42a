"""A text quality classifier on random-indexing word vectors.

Every word has a fixed sparse random vector.  A word's context vector sums the
random vectors of the words seen around it, so words used alike get vectors
alike; both together are its word vector.  A document pools the vectors of its
words, and a two-layer network turns the pool into a probability, which a
temperature fitted on texts outside the training set makes honest.

Words are told apart by a hash into :data:`BUCKETS` rows, so the model has a
fixed size whatever the vocabulary.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.session import ship_package

BUCKETS = 1 << 15
SIZE = 64
#: Words on either side that count as context.
CONTEXT = 2
#: The model is fitted on at most this many labelled texts of at most this many characters each.
TRAINING_TEXTS = 6_000
TRAINING_CHARS = 100_000

#: Texts that score lower are of quality 0.
KEEP_SCORE = 0.3

#: Runs of letters and digits, and runs of other marks.
_PIECES = re.compile(rb"[0-9A-Za-z\x80-\xFF]+|[^\s0-9A-Za-z\x80-\xFF]+")


def word_rows(text: str | None) -> np.ndarray:
    """The row of each word of a text, in order."""
    pieces = _PIECES.findall((text or "").encode("utf-8", "surrogatepass").lower())
    return np.fromiter(map(crc32, pieces), np.int64, len(pieces)) % BUCKETS


def random_vectors(seed: int = 0) -> np.ndarray:
    """A sparse vector of -1, 0 and 1 for each row, with an eighth of its places set."""
    chance = np.random.default_rng(seed).random((BUCKETS, SIZE))
    return (chance < 1 / 16).astype(np.float32) - (chance > 15 / 16)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-6)


def word_vectors(texts: list[np.ndarray], seed: int = 0) -> np.ndarray:
    """Each row's random vector plus the direction of its contexts in ``texts``, none longer than one."""
    index = random_vectors(seed)
    context = np.zeros((BUCKETS, SIZE))
    words = np.concatenate([*texts, [0]])
    text_of = np.repeat(np.arange(len(texts) + 1), [*map(len, texts), 1])
    for step in range(1, CONTEXT + 1):
        for i in range(0, len(words) - step, 1 << 20):
            here, there = slice(i, min(i + (1 << 20), len(words) - step)), slice(i + step, min(i + (1 << 20), len(words) - step) + step)
            same = text_of[here] == text_of[there]
            a, b = words[here][same], words[there][same]
            for d in range(SIZE):
                context[:, d] += np.bincount(a, index[b, d], BUCKETS) + np.bincount(b, index[a, d], BUCKETS)
    return ((_unit(index) + _unit(context)) / 2).astype(np.float32)


def pool(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's features: the mean word vector, its length, the share of distinct words, and the text's length."""
    n = max(1, len(rows))
    words, counts = np.unique(rows, return_counts=True)
    mean = counts @ vectors[words] / n
    return np.concatenate((mean, [np.linalg.norm(mean), len(words) / n, np.log1p(len(rows))]))


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, the two layers' weights, and the temperature that divides the network's output."""

    vectors: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probabilities of label 1 for rows of pooled features."""
        return 1 / (1 + np.exp(-_forward(features, self.layers)[1] / self.temperature))


def _forward(x: np.ndarray, layers: tuple) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.maximum(x @ w1 + b1, 0)
    return hidden, np.clip(hidden @ w2 + b2, -30, 30)


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 80, rate: float = 0.003, seed: int = 0) -> tuple:
    """The two layers that best separate ``y`` by ``x``, by stochastic gradient descent with Adam's step sizes."""
    random, mean, spread = np.random.default_rng(seed), x.mean(axis=0), x.std(axis=0) + 1e-6
    x = (x - mean) / spread
    layers = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, step = [0 * w for w in layers], [0 * w for w in layers], 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for i in range(0, len(x), 128):
            part, step = order[i : i + 128], step + 1
            inner, out = _forward(x[part], layers)
            error = (1 / (1 + np.exp(-out)) - y[part]) / len(part)
            back = np.outer(error, layers[2]) * (inner > 0)
            slopes = [x[part].T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                slope = slope + 1e-4 * layers[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                layers[k] = layers[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    w1, b1, w2, b2 = layers
    return w1 / spread[:, None], b1 - (mean / spread) @ w1, w2, b2  # so that features need no scaling


def _temperature(out: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the network's output under which the labels ``y`` are likeliest."""
    loss = lambda t: np.logaddexp(0, np.where(y > 0, -out, out) / t).mean()
    return float(min(np.geomspace(0.5, 8, 57), key=loss)) if len(y) else 1.0


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS, seed: int = 0) -> QualityModel:
    """Fit the classifier on texts whose ``quality`` in ``labels`` is 0 or 1.

    ``labels`` has ``doc_id`` and ``quality``; other labels, nulls and documents
    without text are left out, and of labels that disagree the lower counts.
    At most ``most`` texts are used, chosen by a hash of their ids; a fifth of
    them only set the temperature.  At least one text of each label is needed.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most)
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, TRAINING_CHARS))
    rows = sorted(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text").collect())
    order = np.random.default_rng(seed).permutation(len(rows))
    y = np.array([rows[i].quality for i in order], np.float64)
    if len({*y}) < 2:
        raise ValueError("fitting needs labelled texts of both qualities")
    words = [word_rows(rows[i].text) for i in order]
    vectors = word_vectors(words, seed)
    x = np.array([pool(w, vectors) for w in words])
    held = len(y) // 5 if len({*y[len(y) // 5 :]}) == 2 else 0
    layers = _train(x[held:], y[held:], seed=seed)
    return QualityModel(vectors, layers, _temperature(_forward(x[:held], layers)[1], y[:held]))


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The probability that a text of ``docs`` is of quality 1; null and empty texts get the score of no words."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        fitted = sent.value
        return pd.Series(fitted.scores(np.array([pool(word_rows(t), fitted.vectors) for t in texts]).reshape(len(texts), -1)))

    return score(text)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of fitting, to measure the classifier on: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark, folder: str) -> DataFrame:
    """A quality score for each stored document, from a classifier fitted on the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out()))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))

"""A text quality score from random-indexing word vectors and a small neural network.

Random indexing gives each token a fixed sparse random vector; a token's word vector gathers those
of its neighbours.  A document is the mean of its word vectors, and a two-layer network turns it
into a probability, whose sharpness is calibrated on rows the network was not fitted to.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.common import labelled_sample

_TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")
DIMENSIONS = 32
_SHAPES = 5  # tokens outside the vocabulary share a vector by their looks


def _shape(token: str) -> int:
    if token[0].isdigit():
        return 0
    if not token[0].isalpha():
        return 1
    return 2 if token.isupper() and len(token) > 1 else 3 if token[0].isupper() else 4


class _Rows(dict):
    """Token to row of the vector table; unknown tokens get their shape's row, and are remembered."""

    def __init__(self, vocabulary: list[str]):
        super().__init__((token, k + _SHAPES) for k, token in enumerate(vocabulary))

    def __missing__(self, token: str) -> int:
        return _shape(token)


@dataclass
class QualityModel:
    vocabulary: list[str]
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def _index_vectors(n: int, rng: np.random.Generator) -> np.ndarray:
    """Sparse vectors of four entries, two of them 1/2 and two -1/2."""
    out = np.zeros((n, DIMENSIONS), dtype=np.float32)
    places = np.argsort(rng.random((n, DIMENSIONS)), axis=1)[:, :4]
    np.put_along_axis(out, places, np.array([0.5, 0.5, -0.5, -0.5], dtype=np.float32), axis=1)
    return out


def _word_vectors(texts: list[np.ndarray], n: int, seed: int) -> np.ndarray:
    own = _index_vectors(n, np.random.default_rng(seed))
    context = np.zeros((n, DIMENSIONS))
    for rows in texts:
        if len(rows) < 2:
            continue
        vectors, around = own[rows], np.zeros((len(rows), DIMENSIONS), dtype=np.float32)
        for gap in (1, 2):
            around[gap:] += vectors[:-gap]
            around[:-gap] += vectors[gap:]
        order = np.argsort(rows, kind="stable")
        starts = np.flatnonzero(np.concatenate(([True], np.diff(rows[order]) > 0)))
        context[rows[order][starts]] += np.add.reduceat(around[order], starts, axis=0)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    return (own + context - context.mean(axis=0)).astype(np.float32)


def _pooled(tokens: list[str], rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector, and how often a token or the one after next repeats at once."""
    out = np.zeros(DIMENSIONS + 1)
    if len(rows):
        counts = np.bincount(rows, minlength=len(vectors)) if len(rows) > len(vectors) else None
        out[:-1] = (counts @ vectors if counts is not None else vectors[rows].sum(axis=0)) / len(rows)
        out[-1] = sum(map(str.__eq__, tokens, tokens[1:])) / len(rows)
    return out


def _forward(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean, spread, w1, b1, w2, b2 = layers
    hidden = np.tanh((x - mean) / spread @ w1 + b1)
    return hidden, hidden @ w2 + b2


def _train(x: np.ndarray, y: np.ndarray, hidden: int, seed: int, rounds: int = 500) -> tuple[np.ndarray, ...]:
    rng = np.random.default_rng(seed)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = (x - mean) / spread
    parts = [rng.standard_normal((x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden),
             rng.standard_normal(hidden) / np.sqrt(hidden), np.zeros(1)]
    momentum, scale = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, rounds + 1):
        inner, logit = _forward((0.0, 1.0, *parts), z)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) / len(y)
        back = np.outer(error, parts[2]) * (1 - inner ** 2)
        slopes = [z.T @ back + 1e-4 * parts[0], back.sum(axis=0), inner.T @ error + 1e-4 * parts[2], error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            momentum[k] = 0.9 * momentum[k] + 0.1 * slope
            scale[k] = 0.99 * scale[k] + 0.01 * slope ** 2
            parts[k] = parts[k] - 0.02 * (momentum[k] / (1 - 0.9 ** step)) / (np.sqrt(scale[k] / (1 - 0.99 ** step)) + 1e-8)
    return (mean, spread, *parts)


def train_quality(documents: DataFrame, labels: DataFrame, bound: int = 5000,
                  vocabulary: int = 30_000, hidden: int = 16, seed: int = 11) -> QualityModel | None:
    """Fit word vectors and network to ``labels.quality`` on a sample of ``bound`` labelled texts.

    The sample (see ``labelled_sample``) leaves out the held-out fifth of ids.  A fifth of it sets the temperature.  None if a label is missing from the sample.
    """
    sample = sorted((r.text, r.label) for r in labelled_sample(documents, labels, "quality", bound)
                    .toLocalIterator())
    y = np.array([label for _, label in sample], dtype=float)
    if not len(y) or y.min() == y.max():
        return None
    tokens = [_TOKEN.findall(text) for text, _ in sample]
    counts = Counter(token for found in tokens for token in found)
    known = sorted((t for t, n in counts.items() if n > 2), key=lambda t: (-counts[t], t))[:vocabulary]
    of = _Rows(known)
    rows = [np.fromiter(map(of.__getitem__, found), np.int64, len(found)) for found in tokens]
    vectors = _word_vectors(rows, len(known) + _SHAPES, seed)
    x = np.stack([_pooled(t, r, vectors) for t, r in zip(tokens, rows)])
    order = np.random.default_rng(seed).permutation(len(y))
    aside, fitted = order[:len(y) // 5], order[len(y) // 5:]
    layers = _train(x[fitted], y[fitted], hidden, seed)
    _, logit = _forward(layers, x[aside])
    choices = np.exp(np.linspace(-1.5, 2.5, 41))
    loss = [np.logaddexp(0, np.where(y[aside] > 0, -logit, logit) / t).mean() if len(aside) else 0 for t in choices]
    return QualityModel(known, vectors, layers, float(choices[int(np.argmin(loss))]))


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``documents`` with a column ``score``: the probability of good quality, 0 to 1.

    Null texts count as empty; an empty text gets the score of a document without a token.  Without
    a model every score is 0.5.
    """
    if model is None:
        return documents.withColumn("score", F.lit(0.5))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        of = _Rows(model.vocabulary)
        pooled = np.zeros((len(texts), DIMENSIONS + 1))
        for k, text in enumerate(texts):
            tokens = _TOKEN.findall(text or "")
            pooled[k] = _pooled(tokens, np.fromiter(map(of.__getitem__, tokens), np.int64, len(tokens)), model.vectors)
        _, logit = _forward(model.layers, pooled)
        return pd.Series(1 / (1 + np.exp(-np.clip(logit / model.temperature, -30, 30))))

    return documents.withColumn("score", score("text"))

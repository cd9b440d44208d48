"""Toxicity of documents and of their sentences, learned from document labels alone.

Multiple-instance learning: each sentence gets a probability, and a document is toxic if any of its
sentences is (noisy-or).  Sentences that are most likely clean do not add up, or every text would be toxic once
it is long enough.  The fit only needs document labels, yet it ends with sentence scores, so
offending sentences can be pointed out.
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

_SENTENCE = re.compile(r"[^.!?\n]*[^.!?\s][^.!?\n]*[.!?]*")
_WORD = re.compile(r"[^\W\d_]+")
_PREFIXES = (4, 5)
FLOOR = 0.1  # sentences with a smaller chance to be toxic count through the highest one alone
MANY = 1000

SCHEMA = "score double, n_sentences int, n_toxic int, worst_start int, worst_end int, worst_score double"


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float


def _features(word: str) -> list[str]:
    """A word, and its beginnings: insults are inflected."""
    return [word, *(f"{word[:n]}-" for n in _PREFIXES if len(word) >= n)]


class _WordWeights(dict):
    """Summed feature weights by word, worked out once per word."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        value = sum(self.weights.get(f, 0.0) for f in _features(word))
        if len(self) < 500_000:
            self[word] = value
        return value


def _words(sentence: str) -> list[str]:
    """The words of a sentence, each once."""
    return sorted(set(_WORD.findall(sentence.lower())))


def any_toxic(logits: np.ndarray) -> float:
    """The chance that a text whose sentences have these log-odds is toxic.

    Beyond ``MANY`` sentences the odds of each fall in proportion: the more there are, the more look bad by chance.
    """
    chances = 1 / (1 + np.exp(np.log(max(1.0, len(logits) / MANY)) - logits))
    counted = chances[chances >= FLOOR]
    return float(-np.expm1(np.log1p(-counted).sum())) if len(counted) else float(chances.max())


def train_toxicity(documents: DataFrame, labels: DataFrame, bound: int = 6000,
                   features: int = 2000, rounds: int = 250) -> ToxicityModel | None:
    """Fit to ``labels.toxic`` on a sample of ``bound`` labelled texts (see ``labelled_sample``).

    The held-out fifth of ids is left out.  The model keeps the ``features`` words and word
    beginnings that tell the labels apart best.  None if a label is missing from the sample.
    """
    sample = sorted((r.text, r.label) for r in labelled_sample(documents, labels, "toxic", bound)
                    .toLocalIterator())
    y = np.array([label for _, label in sample], dtype=float)
    if not len(y) or y.min() == y.max():
        return None
    split = [[_words(m.group()) for m in _SENTENCE.finditer(text)] for text, _ in sample]
    parts = {word: _features(word) for word in {w for sentences in split for words in sentences for w in words}}
    counts = (Counter(), Counter())
    for sentences, label in zip(split, y):
        counts[int(label)].update({f for word in set().union(*sentences) for f in parts[word]})
    positives, negatives = y.sum(), len(y) - y.sum()

    def distance(f: str) -> float:
        a, b = (counts[1][f] + 0.5) / (positives + 1), (counts[0][f] + 0.5) / (negatives + 1)
        return (a - b) / np.sqrt((a + b) * (1 / positives + 1 / negatives))

    chosen = sorted((f for f, n in counts[1].items() if n + counts[0][f] > 2), key=lambda f: (-abs(distance(f)), f))[:features]
    of = {f: k for k, f in enumerate(chosen)}
    numbers = {word: [of[f] for f in found if f in of] for word, found in parts.items()}
    entries, sentence, document = [], [], []
    for k, sentences in enumerate(split):
        for words in sentences or [[]]:
            found = [k for word in words for k in numbers[word]]
            entries.extend(found)
            sentence.extend([len(document)] * len(found))
            document.append(k)
    entries, sentence, document = (np.array(x, dtype=np.int64) for x in (entries, sentence, document))

    values = np.zeros(len(chosen) + 1)
    values[-1] = -4.0
    momentum, scale = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        logit = np.clip(np.bincount(sentence, values[entries], len(document)) + values[-1], -30, 30)
        chance = 1 / (1 + np.exp(-logit))
        clean = np.bincount(document, -np.logaddexp(0, logit), len(y))  # log of the chance that no sentence is toxic
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        # Slope of the log-likelihood by the logit of each sentence.
        slope = chance * np.where(y > 0, np.exp(clean) / toxic, -1.0)[document] / len(y)
        slope = np.append(np.bincount(entries, slope[sentence], len(chosen)), slope.sum()) - 1e-4 * np.append(values[:-1], 0)
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        values += 0.05 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(dict(zip(chosen, values[:-1].tolist())), float(values[-1]))


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``documents`` with one more column, the struct ``toxicity`` (``SCHEMA``).

    ``score`` is the probability that any sentence is toxic (:func:`any_toxic`), ``n_toxic`` the number of sentences
    with a probability of at least one half, and ``worst_start`` and ``worst_end`` (characters, end
    exclusive) the sentence with the highest, the first of equal ones.  A text without a sentence,
    null included, scores 0 and has no worst sentence.  Without a model every score is 0.
    """
    @F.pandas_udf(SCHEMA)
    def toxicity(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        weights, rows = _WordWeights(model.weights if model else {}), []
        for text in texts:
            places, sums = [], []
            for m in _SENTENCE.finditer(text or ""):
                places.append(m.span())
                sums.append(sum(map(weights.__getitem__, _words(m.group()))))
            if not sums or model is None:
                rows.append((0.0, len(sums), 0, None, None, None))
                continue
            logit = np.clip(np.array(sums) + model.bias, -30, 30)
            worst = int(np.argmax(logit))
            rows.append((any_toxic(logit), len(sums), int((logit >= 0).sum()), *places[worst], float(1 / (1 + np.exp(-logit[worst])))))
        return pd.DataFrame(rows, columns=names).astype({"worst_start": "Int32", "worst_end": "Int32"})

    return documents.withColumn("toxicity", toxicity("text"))

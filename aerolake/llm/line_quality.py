"""Quality rules for documents: fixed base rules, then a labelling of lines as content or boilerplate.

Lines are labelled jointly by a linear-chain conditional random field, decoded with Viterbi, so a
line is judged by its own looks and by its neighbours.  A document is kept when enough of its text
lies in content lines.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.common import labelled_sample
from aerolake.llm.rolling import shingles, word_hashes

_SPACE = bytes([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_LOWER = bytes(range(ord("a"), ord("z") + 1))
_DIGITS = b"0123456789"
_CALLS = b"!?"

MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5
CONTENT_SHARE = 0.5

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, content_share double, kept boolean")


@dataclass
class LineModel:
    """``weights`` score a line as boilerplate against content; ``moves[i, j]`` the step from label i to j."""

    weights: np.ndarray
    moves: np.ndarray


def _count(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def line_features(lines: list[bytes]) -> tuple[np.ndarray, int]:
    """One row of features per line, and the number of lines that repeat an earlier one."""
    seen, rows, repeats = set(), [], 0
    for line in lines:
        words = line.split()
        again = line in seen
        seen.add(line)
        repeats += again
        n, upper, lower = len(line), _count(line, _UPPER), _count(line, _LOWER)
        rows.append((1.0, upper / (upper + lower + 1), 5 * _count(line, _SYMBOLS) / n, 5 * _count(line, _DIGITS) / n,
                     5 * _count(line, _CALLS) / n, 1 - len(set(words)) / len(words), float(again),
                     math.log1p(len(words)) / 4, float(words[-1][-1:] in b".!?:;")))
    return np.array(rows).reshape(len(rows), 9), repeats


def viterbi(model: LineModel, features: np.ndarray) -> np.ndarray:
    """The likeliest labels of a sequence of lines; True marks boilerplate."""
    (cc, cb), (bc, bb) = model.moves.tolist()
    content = boiler = 0.0
    back = []
    for k, score in enumerate((features @ model.weights).tolist()):
        if k:
            stay, turn = content + cc >= boiler + bc, boiler + bb >= content + cb
            back.append((0 if stay else 1, 1 if turn else 0))
            content, boiler = (content + cc if stay else boiler + bc), (boiler + bb if turn else content + cb)
        boiler += score
    label = int(boiler > content)
    labels = [label]
    for step in reversed(back):
        label = step[label]
        labels.append(label)
    return np.array(labels[::-1], dtype=bool)


def _fit(features: np.ndarray, mask: np.ndarray, labels: np.ndarray, weight: np.ndarray, chain: bool,
         rounds: int = 120) -> LineModel:
    """Maximum likelihood of padded label sequences, by gradient ascent on forward-backward sums."""
    n, steps, size = features.shape
    w, moves = np.zeros(size), np.zeros((2, 2))
    momentum, scale = np.zeros(size + 4), np.zeros(size + 4)
    total = (mask * weight[:, None]).sum()
    pairs = mask[:, 1:] & mask[:, :-1]
    seen = np.stack([[((labels[:, :-1] == i) & (labels[:, 1:] == j) & pairs) @ np.ones(steps - 1) @ weight
                      for j in (0, 1)] for i in (0, 1)]) if steps > 1 else np.zeros((2, 2))
    for step in range(1, rounds + 1):
        emit = np.zeros((n, steps, 2))
        emit[..., 1] = np.where(mask, features @ w, 0)
        ahead, after = emit.copy(), np.zeros((n, steps, 2))
        for t in range(1, steps):
            into = np.logaddexp(ahead[:, t - 1, :1] + moves[0], ahead[:, t - 1, 1:] + moves[1])
            ahead[:, t] = np.where(mask[:, t, None], emit[:, t] + into, ahead[:, t - 1])
        for t in range(steps - 2, -1, -1):
            later = emit[:, t + 1] + after[:, t + 1]
            out = np.logaddexp(moves[:, 0] + later[:, :1], moves[:, 1] + later[:, 1:])
            after[:, t] = np.where(mask[:, t + 1, None], out, 0)
        norm = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        expected = np.exp(ahead[..., 1] + after[..., 1] - norm[:, None])
        slope = np.einsum("nt,ntf->f", (labels - expected) * mask * weight[:, None], features) / total - 1e-3 * w
        turns = np.zeros((2, 2))
        if chain and steps > 1:
            joint = np.exp(ahead[:, :-1, :, None] + moves + (emit + after)[:, 1:, None, :] - norm[:, None, None, None])
            turns = (seen - np.einsum("nt,ntij,n->ij", pairs, joint, weight)) / total - 1e-2 * moves
        slope = np.concatenate((slope, turns.ravel()))
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope ** 2
        move = 0.1 * (momentum / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
        w, moves = w + move[:size], moves + move[size:].reshape(2, 2)
    return LineModel(w, moves if chain else np.zeros((2, 2)))


def _lines(data: bytes) -> list[bytes]:
    return [line for line in data.split(b"\n") if line.strip(_SPACE)]


def train_line_model(documents: DataFrame, labels: DataFrame, bound: int = 2000,
                     stretch: int = 40) -> LineModel | None:
    """Fit the line labels from documents labelled good (1) or bad (0) in ``labels.quality``.

    The fit sees all lines of ``bound`` labelled documents (see ``labelled_sample``), in stretches of ``stretch``
    lines that are labelled together.  Lines inherit their document's label; since bad documents hold good
    lines too, a first fit without neighbours relabels those that look like content.  With fewer than five
    documents of either label there is no model (None).
    """
    rows = [(r.label, _lines(r.text.encode()))
            for r in labelled_sample(documents, labels, "quality", bound, max_total=8_000_000).toLocalIterator()]
    rows = sorted((r for r in rows if r[1]), key=lambda r: r[1])
    bad = np.array([label == 0 for label, _ in rows], dtype=bool)
    if bad.sum() < 5 or (~bad).sum() < 5:
        return None
    parts = [(k, found[at:at + stretch]) for k, (_, lines) in enumerate(rows)
             for found in [line_features(lines)[0]] for at in range(0, len(lines), stretch)]
    features = np.zeros((len(parts), max(len(found) for _, found in parts), 9))
    mask = np.zeros(features.shape[:2], dtype=bool)
    for k, (_, found) in enumerate(parts):
        features[k, :len(found)] = found
        mask[k, :len(found)] = True
    # Each label weighs the same, and each document as much as any other of its label.
    of = np.array([k for k, _ in parts])
    weight = (np.where(bad, 0.5 / bad.mean(), 0.5 / (1 - bad.mean())) * np.minimum(1, stretch / np.array([len(x) for _, x in rows])))[of]
    guess = np.repeat(bad[of][:, None], mask.shape[1], axis=1)
    first = _fit(features, mask, guess.astype(float), weight, chain=False)
    return _fit(features, mask, (guess & (features @ first.weights > 0)).astype(float), np.ones(len(parts)), chain=True)


def judge(text: str | None, model: LineModel | None) -> tuple:
    """The values of ``SCHEMA`` for one text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = word_hashes(np.frombuffer(data, dtype=np.uint8))
    n, repeated = len(words), 0
    if n >= 3:
        _, place, times = np.unique(shingles(words, 3), return_inverse=True, return_counts=True)
        if len(times) < n - 2:
            again = times[place] > 1
            covered = np.zeros(n, dtype=bool)
            for k in range(3):
                covered[k:n - 2 + k] |= again
            repeated = int(covered.sum())
    lines = _lines(data)
    features, repeats = line_features(lines)
    failed = n < MIN_WORDS or repeated > MAX_REPEATED_SHARE * n
    share = 0.0
    if lines:
        sizes = np.array([len(x) for x in lines])
        boiler = viterbi(model, features) if model is not None else np.zeros(len(lines), dtype=bool)
        share = float(sizes[~boiler].sum() / sizes.sum())
    return (n, len(data.translate(None, _SPACE + _CONTINUATION)), _count(data, _SYMBOLS), repeats, repeated,
            failed, share, not failed and share >= CONTENT_SHARE)


def judge_quality(documents: DataFrame, model: LineModel | None) -> DataFrame:
    """``documents`` with one more column, the struct ``quality`` (``SCHEMA``).

    Words are runs of characters other than ASCII white space.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` words inside a three-word window that occurs
    again.  ``base_failed``: under 50 words, or more than half of them repeated.  ``content_share``
    is the part of the text in lines labelled content; below one half the document is not kept.
    Without a model every line is content.  A null text counts as empty, and fails.
    """
    @F.pandas_udf(SCHEMA)
    def quality(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        return pd.DataFrame([judge(text, model) for text in texts], columns=names)

    return documents.withColumn("quality", quality("text"))

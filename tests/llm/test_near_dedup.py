"""Near duplicates against the comparison of every pair."""

import random

import numpy as np
from pyspark.sql import functions as F

from aerolake.llm.common import stored
from aerolake.llm.near_dedup import SHINGLE_WORDS, _rare_pairs, aligned_similarity, near_duplicate_classes
from aerolake.llm.rolling import shingles, word_hashes


def _edited(r, words, edits):
    words = list(words)
    for _ in range(edits):
        at = r.randrange(len(words))
        kind = r.random()
        if kind < 0.6:
            words[at] = f"w{r.randrange(10**6)}"
        elif kind < 0.8:
            del words[at]
        else:
            words.insert(at, f"w{r.randrange(10**6)}")
    return words


def _texts():
    """Groups of copies with ever more edits, texts around one common passage, and unrelated ones."""
    r = random.Random(8)
    fresh = lambda n: [f"w{r.randrange(10**6)}" for _ in range(n)]
    made = []
    for length in (40, 150, 400):
        original = fresh(length)
        made += [_edited(r, original, r.randrange(0, length // 12 + 3)) for _ in range(50)]
    passage = fresh(100)
    made += [fresh(r.randrange(5, 60)) + passage + fresh(r.randrange(5, 60)) for _ in range(80)]
    made += [(fresh(3) * 60)[:r.randrange(20, 180)] for _ in range(10)] + [fresh(r.randrange(1, 50)) for _ in range(30)]
    return [" ".join(w) for w in made]


def _pairs(texts):
    sequences = [shingles(word_hashes(np.frombuffer(t.encode(), np.uint8)), SHINGLE_WORDS) for t in texts]
    return {(i, j) for i in range(len(texts)) for j in range(i) if aligned_similarity(sequences[i], sequences[j]) > 0}


def _classes(n, pairs):
    root = list(range(n))
    for a, b in sorted(pairs):
        low, high = sorted((root[a], root[b]))
        root = [low if x == high else x for x in root]
    return root


def test_every_near_pair_is_in_one_class(spark):
    texts = _texts()
    want = _classes(len(texts), _pairs(texts))
    assert 60 < len(set(want)) < 240  # both kinds occur
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    assert got == dict(enumerate(want))


def test_rare_shingles_find_every_near_pair_on_their_own(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "text_id long, root long, text string")
    found = {(r.b, r.a) for r in _rare_pairs(df).collect()}
    near = _pairs(texts)
    assert near <= found
    # Texts around a common passage hardly meet.
    assert sum(150 <= b < a < 230 for a, b in found) < 0.02 * 80 * 79 / 2


def test_texts_of_a_settled_class_make_no_pairs(spark):
    r = random.Random(9)
    original = [f"w{r.randrange(10**6)}" for _ in range(200)]
    rows = [(i, 0 if i < 300 else i, " ".join(_edited(r, original, 1 if i < 300 else 40))) for i in range(320)]
    df = spark.createDataFrame(rows, "text_id long, root long, text string")
    assert stored(_rare_pairs(df), "test").where(F.col("a") < 300).count() < 300

"""Clashing columns in mixing, and packing against a plain search of every sequence."""

import random
import time

from aerolake.llm.mixing import mix_sources
from aerolake.llm.packing import best_fit, pack_documents


def test_mixing_with_clashing_columns(spark):
    made = [(i, f"s{i % 3}", -i, f"p{i}", i, "a.b") for i in range(200)]
    df = spark.createDataFrame(made, "doc_id long, source string, rows long, position string, splits long, `a.b` string")
    rows = mix_sources(df).collect()
    plain = {r.doc_id: r.position for r in mix_sources(df.select("doc_id", "source")).collect()}
    assert {r.doc_id: r.position for r in rows} == plain and len(set(plain.values())) == 200
    assert all(r["rows"] == -r.doc_id and r.splits == r.doc_id and r["a.b"] == "a.b" for r in rows)


def _plain_fit(pieces, capacity):
    """Look at every open sequence for the tightest compatible one."""
    found, left = [], []
    for k in sorted(range(len(pieces)), key=lambda k: (-pieces[k][0], k)):
        length, *keys = pieces[k]
        fits = [(room, i) for i, room in enumerate(left) if room >= length and room > 0 and not any(
            key is not None and key == pieces[m][place] for m in found[i] for place, key in enumerate(keys, 1))]
        if not fits:
            found.append([])
            left.append(capacity)
        at = min(fits)[1] if fits else len(found) - 1
        found[at].append(k)
        left[at] -= length
    return found


def test_best_fit_equals_a_plain_search():
    r = random.Random(6)
    for _ in range(150):
        sources = [None, *"aaaabbc", *range(r.randint(0, 30))]
        pieces = [(r.randint(1, 40), r.choice(sources), r.choice([None, 1, 1, *range(r.randint(1, 90))])) for _ in range(r.randint(0, 120))]
        assert best_fit(pieces, 40) == _plain_fit(pieces, 40)


def test_one_source_packs_fast():
    r = random.Random(7)
    for share in (1.0, 0.97):
        pieces = [(r.randint(1, 8192), "hot" if r.random() < share else f"s{i % 50}", i) for i in range(8192)]
        begin = time.time()
        best_fit(pieces, 8192)
        assert time.time() - begin < 2


def test_texts_of_one_cluster_never_share_a_sequence(spark):
    df = spark.createDataFrame([(i, f"text {i}", f"s{i}", i // 4) for i in range(80)], "doc_id long, text string, source string, class_id long")
    packed = pack_documents(df, capacity=200, cluster="class_id").collect()
    for r in packed:
        classes = [p.doc_id // 4 for p in r.pieces]
        assert len(set(classes)) == len(classes)
    assert sum(len(r.pieces) for r in packed) == 80

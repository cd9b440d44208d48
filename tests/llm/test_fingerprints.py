"""Fingerprints against a plain version of the same method, and rows beside their successors."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from aerolake.llm.fingerprints import PARTS, PIECE_CHARS, TUPLE, WINDOW, fingerprint, likeness
from aerolake.llm.successors import with_next_row

ABOVE = (1 << 64) - (1 << 24)


def _hash(values) -> int:
    """Spark's 64-bit hash of several values: each one's hash is the next one's seed."""
    seed = 42
    for v in values:
        data = v.encode() if isinstance(v, str) else v[0].to_bytes(v[1], "little")
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed


def plain_fingerprint(text: str) -> str:
    pieces = re.findall(r"[^ \t-\r]{1,%d}" % PIECE_CHARS, text or "")
    if not pieces:
        return ""
    seen, parts = {}, {}
    for at in range(max(len(pieces) - WINDOW + 1, 1)):
        kmer = _hash(pieces[at:at + WINDOW]) & ABOVE
        number = seen[kmer] = seen.get(kmer, -1) + 1
        # The second occurrence is the first of the repeats.
        value = kmer if not number else _hash([(kmer, 8), (number - 1, 4)]) & ABOVE
        parts.setdefault(value * PARTS >> 64, []).append(((value + (1 << 63)) % (1 << 64), at, value))
    out = ""
    for part, members in sorted(parts.items(), key=lambda x: (x[0] + PARTS // 2) % PARTS):
        chosen = sorted(sorted(members)[:TUPLE], key=lambda m: m[1])
        out += f"{part:02x}{_hash([(value, 8) for _, _, value in chosen]) & 0xFFFF:04x}"
    return out


def test_fingerprints_equal_a_plain_version(spark):
    r = random.Random(3)
    words = ["dawn", "é", "river", "a", "the", "internationalisation", "漢字", "x" * 50]
    texts = [" ".join(r.choice(words[:r.randint(1, 8)]) for _ in range(r.randint(0, 300))) for _ in range(60)]
    texts += ["", " \n\t", "one", "same " * 5000, "y" * 20000, None, "a b  c\x0bd"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", fingerprint(F.col("text")).alias("f"))
    assert {r.id: r.f for r in rows.collect()} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_likeness_follows_edits_and_order(spark):
    r = random.Random(4)
    words = ["".join(r.choice("abcdefghijkl") for _ in range(7)) for _ in range(2000)]
    text = " ".join(words)
    moved = " ".join(w for i in range(1990, -1, -10) for w in words[i:i + 10])  # the same passages, backwards
    small = " ".join(w if i % 200 else "changed" for i, w in enumerate(words))
    pairs = [(0, text, text), (1, text, small), (2, text, moved), (3, text, " ".join(reversed(words))),
             (4, None, ""), (5, "", text), (6, "ab", "ab"), (7, "ab", "cd")]
    got = {r.id: r.x for r in spark.createDataFrame(pairs, "id int, a string, b string").select(
        "id", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("x")).collect()}
    assert got[0] == got[4] == got[6] == 1 and got[5] == got[7] == 0
    assert got[1] > 0.85 and got[3] < 0.05
    assert got[2] < got[1] - 0.2  # an unordered sketch would hardly tell these apart


def test_next_rows_at_the_edges_of_ranges(spark):
    r = random.Random(5)
    for keys in ([], [7], [2, 1], r.sample(range(-10**12, 10**12), 500), list(range(300)) + [2**62, None]):
        # Column names that the helper uses itself must not clash.
        rows = spark.createDataFrame([(k, f"t{k}", i) for i, k in enumerate(keys)], "id long, place string, bucket int")
        got = {r.id: r.next.id for r in with_next_row(rows, "id", "place").collect()}
        order = sorted(keys, key=lambda k: (k is None, k))
        assert got == {k: order[(i + 1) % len(order)] for i, k in enumerate(order)}


def test_next_rows_with_equal_keys_follow_the_tie(spark):
    rows = spark.createDataFrame([(i // 3, f"t{i:03}") for i in range(90)], "id long, text string")
    got = {r.text: r.next.text for r in with_next_row(rows, "id", "text").collect()}
    assert got == {f"t{i:03}": f"t{(i + 1) % 90:03}" for i in range(90)}

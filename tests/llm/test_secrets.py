"""Secrets: fixed patterns against Python's own, and random keys among ordinary identifiers."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from aerolake.llm.queries import secret_spans
from aerolake.llm.secrets import KINDS, find_secrets, redact_secrets, train_secret_model
from tests.conftest import data_dir

HEX, LETTERS = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz"
ALNUM = "0123456789" + LETTERS + LETTERS.upper()


def _python_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 24]
    return sorted(found)


def test_fixed_patterns_equal_those_of_python(spark):
    r = random.Random(1)
    parts = ["password", "PassWd", "token", "api_key", "apikey", "Secret", "=", ":", " ", " ", "'", '"', "\n", "é", "😀", "AKIA", "AKIA" + "X" * 16,
             "a" * 24, "0f" * 11, "0f" * 12, "value1", "ab", "x.y=z-", "\t"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 60))) for _ in range(400)] + [None, ""]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _spans string")
    rows = find_secrets(df.drop("_spans"), train_secret_model(df)).collect()
    for row in rows:
        assert [(s.start, s.kind, s.end) for s in row.secrets if s.kind < 3] == _python_spans(texts[row.doc_id])
        random_ones = [(s.start, s.end) for s in row.secrets if KINDS[s.kind] == "random"]
        others = [(s.start, s.end) for s in row.secrets if KINDS[s.kind] != "random"]
        assert not any(a < d and c < b for a, b in random_ones for c, d in others)


def test_each_kind_is_counted_on_its_own(spark, scratch):
    # Credentials made up for the test.
    assign, access, hexes = "token=abcdef", "AKIA" + "X" * 16, "0f" * 12
    texts = [assign, access, hexes, f"{hexes} {access} {hexes} {assign} {assign} {assign}", "plain", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in secret_spans(spark, scratch).collect()}
    for i, text in enumerate(texts):
        spans = _python_spans(text)
        listed = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(s[1] == kind for s in spans) for kind in range(3)]
        assert rows[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_random_keys_are_found_and_identifiers_are_not(spark, scale):
    documents = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    model = train_secret_model(documents)
    r = random.Random(2)
    # Keys invented for the test, in texts without any hint at a secret.
    kinds = {(name, n): ["".join(r.choice(letters) for _ in range(n)) for _ in range(200)]
             for name, letters in (("hex", HEX[:16]), ("alnum", ALNUM), ("upper", ALNUM[:10] + LETTERS.upper())) for n in (20, 22, 40)}
    rows = [(f"{name} {n}", f"see {key} there") for (name, n), keys in kinds.items() for key in keys]
    found = find_secrets(spark.createDataFrame(rows, "kind string, text string"), model)
    share = {x.kind: x.share for x in found.groupBy("kind").agg(F.avg((F.size("secrets") > 0).cast("int")).alias("share")).collect()}
    assert all(v >= 0.9 for v in share.values()), share
    names = ["get_user_account_by_id", "InternationalizationHelper", "src/main/resources/config", "org-apache-spark-sql",
             "maximumNumberOfRetries", "test_whole_table_scan_2", "2025-06-14-backup-of-data", "1234567890123456", "1234-5678-9012-3456"]
    words = documents.select(F.explode(F.regexp_extract_all("text", F.lit("(?<![A-Za-z0-9+/_-])[A-Za-z]{16,}"), F.lit(0))).alias("text")).distinct()
    flagged = find_secrets(words, model).agg(F.avg((F.size("secrets") > 0).cast("int"))).first()[0]
    assert flagged < 0.01
    plain = find_secrets(spark.createDataFrame([(n,) for n in names], "text string"), model).where(F.size("secrets") > 0)
    assert [x.text for x in plain.collect() if x.text.startswith("1")] == []


def test_very_many_secrets_in_one_text(spark):
    text = " ".join(f"token=abcdef{i}" for i in range(20_000))
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    model = train_secret_model(df)
    begin = time.time()
    assert find_secrets(df, model).select(F.size("secrets")).first()[0] == 20_000
    assert time.time() - begin < 20
    assert redact_secrets(find_secrets(df, model)).first().text == " ".join(["[SECRET]"] * 20_000)


def test_a_key_does_not_vouch_for_itself(spark):
    r = random.Random(3)
    # Keys invented for the test, which are the only tokens with digits in the texts the model learns from.
    keys = ["5536175575881293648eda"] + ["".join(r.choice(letters) for _ in range(22)) for letters in [HEX, ALNUM] * 20]
    names = ["".join(r.choice("abcde") for _ in range(5)) + "_internationalization" for _ in range(2000)]
    for some in (keys[:1], keys):
        df = spark.createDataFrame([(t,) for t in some + names], "text string")
        found = {x.text for x in find_secrets(df, train_secret_model(df)).where(F.size("secrets") > 0).collect()}
        assert len(found & set(some)) >= 0.9 * len(some) and not found & set(names)

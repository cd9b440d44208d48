"""Secrets in texts: fixed patterns, and random-looking strings told apart by character models.

First-order Markov models of characters score each long token by a log-likelihood ratio: how much more
likely a model of random strings makes it than one of ordinary identifiers.  Keys are written in several
alphabets, so there is one model of random strings for each.  They are trained on generated strings, and the
other one on the identifiers of the corpus.  Everything is built-in functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "random"]
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Runs are taken whole, so a lower bound in the pattern equals a later test of the length.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"

MIN_VALUE = 6
SMOOTHING = 64  # observations that a first character needs to outweigh how common the second one is
MIN_RATIO = 10.0  # nats by which a token must look more like a secret than like an identifier
MARK = "[SECRET]"

_HEX, _LOWER, _UPPER = "0123456789abcdef", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What random keys are written in.
ALPHABETS = [_HEX, _HEX.upper(), "0123456789" + _LOWER, "0123456789" + _UPPER, "0123456789" + _LOWER + _UPPER,
             "0123456789+/" + _LOWER + _UPPER, "0123456789-_" + _LOWER + _UPPER]
GENERATED = 8192  # random strings of 64 characters for each alphabet

_CODES = 128
_TABLE = _CODES * _CODES
_SPANS = "array<struct<kind:int,start:int,end:int>>"


def _value_size(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 2))


def _running(values: Column, combine) -> Column:
    """Each value combined with all before it, in a logarithmic number of passes."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    back = lambda step: F.pow(F.lit(2), step).cast("int")
    return F.aggregate(steps, values, lambda done, step: F.transform(
        done, lambda x, i: F.when(i >= back(step), combine(x, F.get(done, i - back(step)))).otherwise(x)))


def _placed(text: Column, pattern: str, matches: Column, kind: int, keep) -> Column:
    """Character spans of the matches that ``keep`` accepts."""
    gaps = F.slice(F.split(text, pattern, -1), 1, F.size(matches))
    ends = _running(F.zip_with(gaps, matches, lambda gap, m: F.length(gap) + F.length(m)), lambda x, y: x + y)
    spans = F.zip_with(ends, matches, lambda end, m: F.when(keep(m), F.struct(
        F.lit(kind).alias("kind"), (end - F.length(m)).alias("start"), end.alias("end"))))
    return F.when(F.size(matches) == 0, F.array().cast(_SPANS)).otherwise(F.array_compact(spans))


def _by_start(a: Column, b: Column) -> Column:
    return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])


def _without_overlaps(spans: Column) -> Column:
    """Sorted spans without the random ones that overlap others; random ones never overlap each other."""
    random = KINDS.index("random")
    reached = _running(F.transform(spans, lambda s: F.when(s["kind"] != random, s["end"]).otherwise(0)), F.greatest)
    return F.filter(spans, lambda s, i: (s["kind"] != random) | (
        (F.get(reached, i) <= s["start"]) & F.coalesce(F.get(spans, i + 1)["start"] >= s["end"], F.lit(True))))


def _matches(documents: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return (documents.withColumn("_text", text)
            .withColumn("_assign", F.regexp_extract_all("_text", F.lit(ASSIGN), F.lit(0)))
            .withColumn("_tokens", F.regexp_extract_all("_text", F.lit(TOKEN), F.lit(0))))


def _generated(spark) -> DataFrame:
    """Random strings with the number of their alphabet, the same ones on every run."""
    rows = spark.range(GENERATED * len(ALPHABETS)).withColumn("label", (F.col("id") % len(ALPHABETS)).cast("int"))
    letters = F.get(F.array(*map(F.lit, ALPHABETS)), F.col("label"))
    drawn = lambda i: F.substring(letters, F.pmod(F.xxhash64("id", i), F.length(letters)).cast("int") + 1, F.lit(1))
    return rows.select("label", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(64)), drawn), "").alias("token"))


def train_secret_model(documents: DataFrame) -> bytes:
    """Log-likelihood ratios of character pairs, one table for each of ``ALPHABETS``.

    Ordinary identifiers are all long tokens of ``documents`` but those that the fixed patterns find, plain
    numbers, and those that switch between digits, small and capital letters every few characters, as keys
    would vouch for themselves.  Random strings are generated.  A table has one byte per pair of ASCII characters, an eighth of a
    nat each, with 64 for nought, which repeated characters always get.  Rare pairs of identifiers are judged by
    how common their second character is, and an empty table gives a model of no identifiers.
    """
    ordinary = len(ALPHABETS)
    values = F.transform("_assign", lambda m: F.regexp_extract(m, ASSIGN, 2))
    runs = lambda t: F.size(F.regexp_extract_all(t, F.lit("[0-9]+|[a-z]+|[A-Z]+"), F.lit(0)))
    tokens = (_matches(documents.select("text")).withColumn("_values", values)
              .select(F.explode(F.filter("_tokens", lambda t: t.rlike("[A-Za-z]") & ~t.rlike(f"{ACCESS}|{HEX}")
                                         & ~F.array_contains(F.col("_values"), t) & (4 * runs(t) <= F.length(t) + 4))).alias("token")))
    code = lambda at: F.ascii(F.substring("token", at, F.lit(1)))
    pairs = (tokens.select(F.lit(ordinary).alias("label"), "token").unionByName(_generated(documents.sparkSession))
             .select("label", "token", F.explode(F.sequence(F.lit(1), F.length("token") - 1)).alias("at"))
             .groupBy("label", code(F.col("at")).alias("a"), code(F.col("at") + 1).alias("b")).count())
    counts = np.zeros((ordinary + 1, _CODES, _CODES))
    for r in pairs.collect():  # one row per label and pair of characters
        counts[r.label, r.a, r.b] = r["count"]
    second = (counts.sum(axis=1) + 0.5) / (counts.sum(axis=(1, 2)) + 0.5 * _CODES)[:, None]
    chance = (counts + SMOOTHING * second[:, None]) / (counts.sum(axis=2) + SMOOTHING)[:, :, None]
    tables = np.round(8 * np.log(chance[:ordinary] / chance[ordinary])).clip(-63, 63)
    tables[:, np.arange(_CODES), np.arange(_CODES)] = 0  # a repeated character is no sign of randomness
    return (tables + 64).astype(np.uint8).tobytes()


def find_secrets(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` with a column ``secrets``: spans ``kind, start, end`` in the text's characters.

    ``kind`` counts in ``KINDS``; ``end`` is exclusive; spans are sorted by start, then kind.  The
    first three kinds are the leftmost, non-overlapping matches of the fixed patterns, each kind on
    its own.  ``random`` spans are further tokens of 16 characters or more that look like secrets
    by ``model``; they overlap none of the others.  A null text has no spans.
    """
    table = F.lit(bytearray(model))

    def random(token: Column) -> Column:
        code = lambda at: F.ascii(F.substring(token, at, F.lit(1)))
        pairs = F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda at: code(at) * _CODES + code(at + 1) + 1)
        entry = lambda alphabet, pair: F.ascii(F.substring(table, pair + alphabet * _TABLE, F.lit(1)).cast("string")) - 64
        likelier = lambda alphabet: F.aggregate(pairs, F.lit(0), lambda total, pair: total + entry(alphabet, pair)) >= 8 * MIN_RATIO
        return token.rlike("[A-Za-z]") & F.exists(F.array(*map(F.lit, range(len(ALPHABETS)))), likelier)

    every = lambda m: F.lit(True)
    found = (_matches(documents)
             .withColumn("_access", F.regexp_extract_all("_text", F.lit(ACCESS), F.lit(0)))
             .withColumn("_hex", F.regexp_extract_all("_text", F.lit(HEX), F.lit(0)))
             .withColumn("_odd", F.exists("_tokens", random)))
    text = F.col("_text")
    base = F.concat(_placed(text, ASSIGN, F.col("_assign"), 0, lambda m: _value_size(m) >= MIN_VALUE),
                    _placed(text, ACCESS, F.col("_access"), 1, every), _placed(text, HEX, F.col("_hex"), 2, every))
    odd = F.when(F.col("_odd"), _placed(text, TOKEN, F.col("_tokens"), 3, random)).otherwise(
        F.array().cast(_SPANS))
    spans = found.withColumn("_spans", F.array_sort(F.concat(base, odd), _by_start))
    return spans.withColumn("secrets", _without_overlaps(F.col("_spans"))).drop(
        "_text", "_assign", "_tokens", "_access", "_hex", "_odd", "_spans")


def redact_secrets(found: DataFrame) -> DataFrame:
    """Replace each stretch of text that ``secrets`` covers by ``[SECRET]``; drops ``secrets``."""
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when((span["start"] < state["at"]), state["out"])
                        .otherwise(F.concat(state["out"], gap, F.lit(MARK))).alias("out"))

    clean = F.aggregate("secrets", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size("secrets") == 0, text).otherwise(clean)).drop("secrets")

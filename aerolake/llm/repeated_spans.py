"""Removal of every passage of 200 bytes or more that occurs anywhere else in the corpus.

The 200-byte strings of all texts are sorted into buckets, and buckets are refined at later offsets
until the strings in them are equal over their whole length, in the manner of bucket-pointer
refinement for suffix arrays:

* The first bucket of a string is one 64-byte gram inside it: the one with the smallest
  fingerprint.  Equal strings choose the same gram, and neighbouring strings mostly share theirs,
  so a text is a short list of *runs* of string starts that lie in one bucket.
* A run in a bucket of its own is unique; it leaves.  Most text leaves here, without being moved.
* Runs that share a bucket are refined: bucket identifiers taken over more bytes either prove all
  strings of a run repeated, or unique, or the run is split into shorter ones that go round again.

Buckets are counted with partial aggregation, and of many equal runs only one is split further, so
a passage in a third of all texts costs little more than a rare one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.common import stored
from aerolake.llm.rolling import gram_hashes, prefix_sums, substring_hashes, text_bytes

SPAN_BYTES = 200
GRAM_BYTES = 64
# How many neighbouring strings a run holds at most in each round of refinement.
RUN_LENGTHS = (SPAN_BYTES - GRAM_BYTES + 1, 17, 1)

_STEP = 1 << 19
_PLACE = np.uint64((1 << 20) - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """``bucket, gram, start, length`` of the runs of 200-byte strings of a text.

    The strings that start at ``start`` and the ``length - 1`` places after it all lie in
    ``bucket``, the fingerprint of the gram at ``gram``.
    """
    found = [[], [], [], []]
    for at in range(0, len(data) - SPAN_BYTES + 1, _STEP):
        grams = gram_hashes(prefix_sums(data[at:at + _STEP + SPAN_BYTES - 1]), GRAM_BYTES)
        placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)  # the first of equal ones wins
        least = _sliding_min(placed, RUN_LENGTHS[0])
        start = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        gram = (least[start] & _PLACE).astype(np.int64)
        for column, x in zip(found, (grams[gram], gram + at, start + at, np.diff(np.append(start, len(least))))):
            column.append(x)
    return tuple(np.concatenate(x) if x else np.zeros(0, dtype=np.int64) for x in found)


def _packed(gram: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """A run as one number: it starts up to 136 bytes before its gram and has up to 137 strings."""
    return gram.astype(np.int64) << 16 | (gram - start).astype(np.int64) << 8 | length.astype(np.int64)


def _unpacked(run: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    gram = run >> 16
    return gram, gram - (run >> 8 & 255), run & 255


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for key, text in zip(batch.column(0).to_numpy(), batch.column(1)):
            bucket, *places = runs(text_bytes(text))
            if len(bucket):
                parts.append((bucket.view(np.int64), np.full(len(bucket), key), _packed(*places)))
        if parts:
            yield _batch(dict(zip(("bucket", "key", "run"), map(np.concatenate, zip(*parts)))))


def _split(longest: int):
    """Cut runs to ``longest`` strings, at places counted from their gram, and give each piece two
    bucket identifiers: over the bytes that all its strings share, and over all their bytes."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for key, text, listed in zip(batch.column(0).to_numpy(), batch.column(1), batch.column(2)):
                gram, start, length = _unpacked(listed.values.to_numpy())
                sums = prefix_sums(text_bytes(text))
                # Distance of the first string from its gram, and the grid cell it lies in.
                first, last = gram - start, gram - start - length + 1
                cells = first // longest - last // longest + 1
                of = np.repeat(np.arange(len(gram)), cells)
                cell = first[of] // longest - (np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells))
                far = np.minimum(first[of], cell * longest + longest - 1)
                near = np.maximum(last[of], cell * longest)
                begin, end = gram[of] - far, gram[of] - near
                core_begin = gram[of] - cell * longest
                core = substring_hashes(sums, core_begin, core_begin - longest + 1 + SPAN_BYTES)\
                    if longest < RUN_LENGTHS[0] else substring_hashes(sums, gram[of], gram[of] + GRAM_BYTES)
                whole = substring_hashes(sums, begin, end + SPAN_BYTES) + far.astype(np.uint64)
                parts.append((core.view(np.int64) + cell, whole.view(np.int64), np.full(len(of), key),
                              _packed(gram[of], begin, end - begin + 1)))
            if parts:
                yield _batch(dict(zip(("bucket", "whole", "key", "run"), map(np.concatenate, zip(*parts)))))
    return apply


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the bytes that repeated strings cover; ``key, n_removed, n_spans, kept, kept_sha256``."""
    for batch in batches:
        rows = []
        for text, listed in zip(batch.column(1), batch.column(2)):
            data = text_bytes(text)
            covered = np.zeros(len(data) + 1, dtype=np.int32)
            if listed.is_valid:
                _, start, length = _unpacked(listed.values.to_numpy())
                np.add.at(covered, start, 1)
                np.add.at(covered, start + length - 1 + SPAN_BYTES, -1)
            gone = np.cumsum(covered)[:-1] > 0
            kept = data[~gone].tobytes()
            rows.append((int(gone.sum()), int((np.diff(np.concatenate(([0], gone.view(np.int8)))) == 1).sum()),
                         kept, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
             pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.string())],
            ["doc_id", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeated_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept, kept_sha256`` for every row of ``documents``.

    A byte is removed if a 200-byte string that covers it also starts anywhere else, in any text or
    at another place of the same one.  Strings are judged on the input and never cross documents.
    ``kept`` (binary; a cut may fall inside a character) is what is left, and ``n_spans`` counts the
    removed stretches.  A null text is empty; texts under 200 bytes stay whole.  Rows that repeat a
    ``doc_id`` are documents of their own.  ``kept`` is null where nothing was removed: the text
    itself stands.
    """
    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text"))
    first = keyed.where(F.octet_length("text") >= SPAN_BYTES).select("key", "text").mapInArrow(
        _runs_of, "bucket long, key long, run long")
    # Stored, so that the join deals both sides anew and can split a bucket that very many texts share.
    shared = stored(first.groupBy("bucket").count().where("count > 1").select("bucket"), "buckets")
    listed = (first.join(shared.hint("merge"), "bucket").groupBy("key")
              .agg(F.collect_set("run").alias("runs")))

    # Texts without a shared gram are settled in this one pass; only the others are kept at hand.
    settled = stored(keyed.join(listed, "key", "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.when(F.col("runs").isNull(), F.sha2("text", 256)).alias("kept_sha256"),
        F.when(F.col("runs").isNotNull(), F.col("key")).alias("key"),
        F.when(F.col("runs").isNotNull(), F.col("text")).alias("text"), "runs"), "spans")
    texts = settled.where("key is not null").select("key", "text")

    open_runs, repeated = settled.where("key is not null").select("key", "text", "runs"), []
    for longest in RUN_LENGTHS:
        pieces = stored(open_runs.mapInArrow(_split(longest), "bucket long, whole long, key long, run long"), "runs")
        kinds = pieces.groupBy("bucket", "whole").agg(F.count("*").alias("n"), F.min("key").alias("one"))
        # Buckets that hold different runs are refined; one text of each kind stands for the others.
        mixed = kinds.groupBy("bucket").agg((F.count("*") > 1).alias("mixed"))
        kinds = kinds.join(mixed, "bucket").where("n > 1 or mixed")
        judged = stored(pieces.join(kinds, ["bucket", "whole"]).where("n > 1 or key = one").select(
            "key", "run", (F.col("n") > 1).alias("repeated"), (F.col("mixed") & (F.col("key") == F.col("one"))).alias("open")),
            "runs")
        repeated.append(judged.where("repeated").select("key", "run"))
        left = judged.where("open").groupBy("key").agg(F.collect_set("run").alias("runs"))
        open_runs = texts.join(left, "key")
    found = repeated[0].union(repeated[1]).union(repeated[2]).groupBy("key").agg(F.collect_set("run").alias("found"))

    cut = (settled.where("key is not null").select("doc_id", "key", "text").join(found, "key", "left")
           .select("doc_id", "text", "found")
           .mapInArrow(_cut, "doc_id long, n_removed long, n_spans long, kept binary, kept_sha256 string"))
    whole = settled.where("key is null").select(
        "doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.lit(None).cast("binary").alias("kept"), "kept_sha256")
    return whole.unionByName(cut.select("doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
                                        "n_removed", "n_spans", "kept", "kept_sha256"))

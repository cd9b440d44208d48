"""Near-duplicate documents by order-sensitive MinHash, checked by banded alignment.

Each text is a sequence of five-word shingles, each labelled with how often it occurred before.  A
sketch holds the few labelled shingles with the smallest hash values *in the order they have in
the text*, so texts agree on it when they share shingles in the same order, which tracks edit
similarity; plain MinHash ignores order.  Texts that agree on any sketch are candidates.  They are
accepted when a banded alignment of their shingle sequences matches at least 0.8 of all shingles.

Identical texts are one node throughout, so a text copied to a third of the corpus costs no more
than a single one.  Texts that share a sketch form a bucket, which is settled in two steps:

* All are compared with its most central text, the one that meets most others in all of its buckets.  In a
  group of edited copies that is the original or close to it, so most of the group becomes one class.
* Where classes are left, texts are compared that share one of their rarest shingles.  Two texts with 0.8 of
  their shingles in common must do so, however the rest is chosen, so no link is lost.  Texts that share
  only a common passage, or were edited too much, do not meet, and no pairs are made of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.common import stored
from aerolake.llm.components import connected_components
from aerolake.llm.rolling import mix, shingles, text_bytes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 24
SKETCH_SHINGLES = 5
GROUP = 1000  # texts that meet one centre in a task
BAND = 1.02  # lengths within this ratio are of one band

_SEEDS = np.random.default_rng(5).integers(1, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def numbered(sequence: np.ndarray) -> np.ndarray:
    """Shingles told apart by how often each occurred before."""
    n = len(sequence)
    order = np.argsort(sequence, kind="stable")
    ranked = sequence[order]
    starts = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    if len(starts) == n:
        return sequence
    occurrence = np.empty(n, dtype=np.uint64)
    occurrence[order] = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
    return np.where(occurrence > 0, mix(sequence + occurrence), sequence)


def order_sketches(sequence: np.ndarray) -> np.ndarray:
    """The sketches of a shingle sequence, each folded to one number."""
    n = len(sequence)
    if not n:
        return np.zeros(0, dtype=np.uint64)
    sequence = numbered(sequence)
    take = min(SKETCH_SHINGLES, n)
    out = np.zeros(SKETCHES, dtype=np.uint64)
    step = max(1, (1 << 18) // n)  # sketches worked out at once, to bound memory
    sequence = sequence ^ (sequence >> np.uint64(32))
    for at in range(0, SKETCHES, step):
        seeds = _SEEDS[at:at + step]
        value = sequence * seeds[:, None]  # an odd product permutes 64-bit integers
        value ^= value >> np.uint64(29)
        chosen = np.sort(np.argpartition(value, take - 1, axis=1)[:, :take], axis=1)
        folded = seeds.copy()
        for k in range(take):
            folded = mix(folded + sequence[chosen[:, k]])
        out[at:at + step] = folded
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Matched share of two shingle sequences, or 0 where it is below ``least``.

    The longest common subsequence, over all shingles of both.  Sequences that reach ``least``
    differ by a bounded number of insertions, so positions further apart than that cannot match:
    only this band is aligned.  Each step handles the whole band as the bits of one integer.
    """
    if len(a) > len(b):
        a, b = b, a
    total = len(a) + len(b)
    if not total or len(a) < least * len(b):
        return 0.0
    needed = least * total / (1 + least)
    if np.isin(a, b).sum() < needed - 1e-9:
        return 0.0
    same = np.flatnonzero(a != b[:len(a)])
    head = int(same[0]) if len(same) else len(a)
    a, b = a[head:], b[head:]
    same = np.flatnonzero(a[::-1] != b[len(b) - len(a):][::-1])
    tail = int(same[0]) if len(same) else len(a)
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    matched = head + tail
    if len(a) and len(b):
        band = int(total * (1 - least) / (1 + least)) + 1
        at: dict[int, list[int]] = {}
        for j, x in enumerate(b.tolist()):
            at.setdefault(x, []).append(j)
        width = 2 * band + 1
        full = (1 << width) - 1
        row, low = full, -band  # bit k: column low + k; a zero bit adds one to the match
        for i, x in enumerate(a.tolist()):
            if i - band > low:
                matched += 1 - (row & 1)
                row, low = (row >> 1) | (1 << (width - 1)), low + 1
            hits = 0
            for j in at.get(x, ()):
                if low <= j < low + width:
                    hits |= 1 << (j - low)
            if hits:
                both = row & hits
                row = ((row + both) | (row - both)) & full
        matched += width - row.bit_count()
    similarity = matched / (total - matched)
    return similarity if similarity >= least - 1e-12 else 0.0


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sketches, sizes = [], [], []
        for text_id, text in zip(batch.column(0).to_numpy(), batch.column(1)):
            sequence = shingles(word_hashes(text_bytes(text)), SHINGLE_WORDS)
            found = order_sketches(sequence)
            sizes.append(np.full(len(found), len(sequence), dtype=np.int32))
            ids.append(np.full(len(found), text_id, dtype=np.int64))
            sketches.append(found)
        if ids:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ids)), pa.array(np.concatenate(sketches).view(np.int64)), pa.array(np.concatenate(sizes))],
                ["text_id", "sketch", "size"])


def _text_id() -> Column:
    """The same number for identical texts; null for texts without a word."""
    return F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.xxhash64("text"))


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near copies of each centre among the texts that follow it; a centre has no ``text_id``."""
    centre = None
    for batch in batches:
        found = []
        for centre_id, text_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            sequence = shingles(word_hashes(text_bytes(text)), SHINGLE_WORDS)
            if text_id is None:
                centre = sequence
            elif aligned_similarity(sequence, centre) > 0:
                found.append((text_id, centre_id))
        yield pa.RecordBatch.from_pydict({c: pa.array([pair[k] for pair in found], pa.int64()) for k, c in enumerate("ab")})


def _compared(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are near copies.

    The text of ``b`` is sent once to each group of up to about ``GROUP`` texts that it is compared with.
    """
    groups = pairs.groupBy("b").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("groups"))
    # The ids grow with the corpus, so they are never broadcast, however few they are at first.
    centres = (groups.select(F.col("b").alias("text_id"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
               .join(texts.hint("merge"), "text_id").select(F.col("text_id").alias("b"), "part", F.lit(None).cast("long").alias("a"), "text"))
    others = (pairs.join(groups.hint("merge"), "b").select("b", F.pmod(F.xxhash64("a"), F.col("groups")).cast("int").alias("part"), F.col("a").alias("text_id"))
              .join(texts.hint("merge"), "text_id").select("b", "part", F.col("text_id").alias("a"), "text"))
    return (centres.union(others).repartition("b", "part").sortWithinPartitions("b", "part", F.col("a").asc_nulls_first())
            .select("b", "a", "text").mapInArrow(_links, "a long, b long"))


def _central_pairs(members: DataFrame) -> DataFrame:
    """Each text with the most central one of every bucket it is in, where their lengths allow a near copy."""
    sizes = members.groupBy("sketch").count()
    met = members.join(sizes, "sketch").groupBy("text_id").agg(F.sum("count").alias("met"))
    central = (members.join(met, "text_id").groupBy("sketch").agg(F.max(F.struct("met", "text_id", "size")).alias("centre")))
    near = F.least("size", "centre.size") >= F.lit(SIMILARITY) * F.greatest("size", "centre.size")
    return (members.join(central, "sketch").where(near & (F.col("text_id") != F.col("centre.text_id")))
            .select(F.col("text_id").alias("a"), F.col("centre.text_id").alias("b")).distinct())


def _shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_id, root, text in zip(batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)):
            found = numbered(shingles(word_hashes(text_bytes(text)), SHINGLE_WORDS))
            columns = [np.full(len(found), text_id), np.full(len(found), root), np.full(len(found), len(found), dtype=np.int32), found.view(np.int64)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["text_id", "root", "size", "shingle"])


def _rare_pairs(texts: DataFrame) -> DataFrame:
    """Pairs of different classes that can be near copies, by their rarest shingles.

    Of two texts with n and m shingles, o must be in both.  Put all shingles in one order: then the first
    n - o + 1 of one text and the first m - o + 1 of the other have a member in common.  With rare ones first that
    member says much.  o depends on both lengths, so texts meet by bands of lengths.
    """
    rows = stored(texts.mapInArrow(_shingle_batches, "text_id long, root long, size int, shingle long"), "shingles")
    common = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    by_text = Window.partitionBy("text_id")
    # Shingles of one text only come first, and need no row.
    place = F.col("size") - F.count("*").over(by_text) + F.row_number().over(by_text.orderBy("n", "shingle"))
    size = F.col("size")
    least = lambda m: F.ceil(F.lit(SIMILARITY / (1 + SIMILARITY)) * (size + m) - 1e-6)
    first = rows.join(common.hint("merge"), "shingle").withColumn("place", place).where(
        F.col("place") <= size - least(SIMILARITY * size) + 1)
    band = lambda n: F.floor(F.log(n) / F.lit(math.log(BAND)) + 1e-9).cast("int")
    wanted = F.explode(F.sequence(band(F.greatest(SIMILARITY * size, F.lit(1.0))), band(size / SIMILARITY)))
    shortest = F.greatest(F.pow(F.lit(BAND), F.col("other")) * (1 - 1e-6), SIMILARITY * size)
    key = ["shingle", "low", "high"]
    placed = stored(first.withColumn("own", band(size)).withColumn("other", wanted).where(F.col("place") <= size - least(shortest) + 1)
                    .select("shingle", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                            "own", "other", "text_id", "root"), "rare")
    # Texts of the largest class need not look for others: the others look for them.
    classes = (placed.groupBy(*key, "root").agg(F.count("*").alias("n")).groupBy(*key)
               .agg(F.count("*").alias("classes"), F.max(F.struct("n", "root"))["root"].alias("largest")).where("classes > 1"))
    looking = placed.join(classes, key).where("root != largest").select(
        *key, F.col("own").alias("other"), F.col("other").alias("own"), F.col("text_id").alias("seeker"), F.col("root").alias("seeker_root"))
    return (looking.join(placed, [*key, "own", "other"]).where("root != seeker_root")
            .select(F.least("text_id", "seeker").alias("a"), F.greatest("text_id", "seeker").alias("b")).distinct())


def _linked_texts(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """``node, root`` for every text with a near copy among those that share a sketch with it."""
    shared = sketches.groupBy("sketch").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high")).where("low < high")
    members = stored(sketches.join(shared.select("sketch").hint("merge"), "sketch").distinct(), "sketches")
    wanted = members.select("text_id").distinct()
    texts = stored(texts.join(wanted.hint("merge"), "text_id", "left_semi").groupBy("text_id")
                   .agg(F.first("text").alias("text")), "texts")
    links = stored(_compared(texts, stored(_central_pairs(members), "pairs")), "links")
    roots = stored(connected_components(links), "classes")

    classed = members.join(roots.withColumnRenamed("node", "text_id").hint("merge"), "text_id", "left").withColumn(
        "root", F.coalesce("root", "text_id"))
    mixed = classed.groupBy("sketch").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("sketch")
    unsettled = classed.join(mixed.hint("merge"), "sketch").select("text_id", "root").distinct()
    rest = texts.join(unsettled.hint("merge"), "text_id").select("text_id", "root", "text")
    more = stored(_compared(texts, stored(_rare_pairs(rest), "pairs")), "links")
    return roots if more.isEmpty() else connected_components(more.union(links))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, class_id, text_id``.

    ``class_id`` is the smallest ``doc_id`` among the documents linked to this one, directly or
    through others; a document without near copies is its own class.  ``text_id`` tells identical
    texts apart from edited ones.  Documents link when their texts are identical, or when at least
    0.8 of their five-word shingles align.  A text of fewer than five words is one shingle.  Null
    and blank texts are near copies of nothing: each such row is its own class.  Rows with a null
    ``doc_id`` are compared like others; a class of such rows only has a null id.
    """
    ids = documents.select("doc_id", "text").withColumn("text_id", _text_id())
    texts = ids.select("text_id", "text").where(F.col("text_id").isNotNull())

    sketches = stored(texts.mapInArrow(_sketch_batches, "text_id long, sketch long, size int"), "sketches")
    roots = _linked_texts(texts, sketches)
    classed = (ids.select("doc_id", "text_id")
               .join(roots.select(F.col("node").alias("text_id"), "root"), "text_id", "left")
               .withColumn("root", F.coalesce("root", "text_id")))
    least = classed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return classed.join(least, "root", "left").select(
        "doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), "text_id")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one document of each class of near duplicates: the one with the smallest ``doc_id``.

    Of rows that repeat this id with the same text one stays.  Blank and null texts stay.
    """
    row = F.xxhash64("doc_id", "text_id").alias("_row")
    kept = near_duplicate_classes(documents).where("doc_id <=> class_id and text_id is not null").select(row).distinct()
    keyed = documents.withColumn("text_id", _text_id()).select(*documents.columns, "text_id", row)
    rest = keyed.where("text_id is null").select(*documents.columns)
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*documents.columns).unionByName(rest)

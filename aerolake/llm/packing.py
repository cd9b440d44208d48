"""Packing documents into training sequences of one length, by best fit with conflicts.

Open sequences are kept in order of the room they have left.  A piece goes to the tightest one that
holds neither its source nor its group of duplicates yet: the search starts at the first sequence
with enough room and moves on to its successors until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
WINDOW_ROWS = 8192
COMMON = 0.1  # a source or cluster with a larger share of the pieces is common

SCHEMA = ("sequence_id long, n_chars int, text string, "
          "pieces array<struct<doc_id:long,piece:int,start:int,length:int,at:int>>")
_PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int32()),
                              ("length", pa.int32()), ("at", pa.int32())]))


def best_fit(pieces: list[tuple[int, object, object]], capacity: int) -> list[list[int]]:
    """Pack ``(length, source, cluster)`` pieces, longest first; lists of their positions.

    No list holds two pieces of one source or of one cluster; None conflicts with nothing.  Sequences are
    kept apart by which of the common sources and clusters they hold, so that a piece of a common source
    never walks past all those that have it already.
    """
    bits: dict[tuple[str, object], int] = {}
    for kind, place in (("source", 1), ("cluster", 2)):  # the common ones come first
        counts = Counter(piece[place] for piece in pieces if piece[place] is not None)
        for key, n in counts.items():
            if n > COMMON * len(pieces):
                bits[kind, key] = len(bits)
    common = (1 << len(bits)) - 1
    rooms: dict[int, list[tuple[int, int]]] = {}  # by common keys held: (room left, sequence), smallest room first
    members: list[list[int]] = []
    taken: list[int] = []  # one bitmap per sequence: sources and clusters it holds
    for k in sorted(range(len(pieces)), key=lambda k: (-pieces[k][0], k)):
        length, source, cluster = pieces[k]
        mask = 0
        for key in (("source", source), ("cluster", cluster)):
            if key[1] is not None:
                mask |= 1 << bits.setdefault(key, len(bits))
        best = None
        for held, room in rooms.items():
            if held & mask:
                continue
            at = bisect_left(room, (length, -1))
            while at < len(room) and (best is None or room[at] < best[0]) and taken[room[at][1]] & mask:
                at += 1
            if at < len(room) and (best is None or room[at] < best[0]):
                best = room[at], held, at
        if best:
            (left, sequence), held, at = best
            rooms[held].pop(at)
        else:
            left, sequence = capacity, len(members)
            members.append([])
            taken.append(0)
        members[sequence].append(k)
        taken[sequence] |= mask
        if left > length:
            insort(rooms.setdefault(taken[sequence] & common, []), (left - length, sequence))
    return members


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, distinct_sources: bool = True,
                   order: Column | None = None, cluster: str | None = None) -> DataFrame:
    """Sequences of up to ``capacity`` characters: ``sequence_id, n_chars, text, pieces``.

    ``documents`` has ``doc_id``, ``text`` and ``source``.  Texts over ``capacity`` are cut into
    pieces.  ``pieces`` lists what a sequence holds, in order: characters ``start`` to ``start +
    length`` of ``doc_id`` stand at ``at`` in its ``text``.  No sequence holds two pieces of one
    source (unless ``distinct_sources`` is off) or of identical texts; with ``cluster``, the column of an
    id such as the class of near duplicates, of texts with one id (null: of none).  Null and empty texts have no
    piece; every other character is placed exactly once, repeated rows included.

    Rows are packed in windows of up to ``WINDOW_ROWS`` consecutive rows in the order of ``order``, and
    sequences are numbered in the order of their longest pieces, so a mixture of sources laid out in
    that order holds for the sequences too.  Without ``order`` rows follow the hash of their id.
    Windows bound the memory, and a common source or text is spread over all tasks.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            nonlocal number
            cut = [(doc_id, k, start, min(capacity, len(text) - start), text, source, cluster)
                   for doc_id, text, source, cluster in rows
                   for k, start in enumerate(range(0, len(text), capacity))]
            sequences = []
            packed = best_fit([(c[3], c[5] if distinct_sources else None, c[6]) for c in cut], capacity)
            for members in sorted(packed):  # by their first members, which are the longest
                at, pieces, texts = 0, [], []
                for doc_id, k, start, length, text, _, _ in (cut[m] for m in members):
                    pieces.append({"doc_id": doc_id, "piece": k, "start": start, "length": length, "at": at})
                    texts.append(text[start:start + length])
                    at += length
                sequences.append((number, at, "".join(texts), pieces))
                number += 1
            ids, sizes, texts, pieces = zip(*sequences)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(texts, pa.string()), pa.array(pieces, _PIECES)],
                ["sequence_id", "n_chars", "text", "pieces"])

        size = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                rows.append(row)
                size += len(row[1])
                if len(rows) >= WINDOW_ROWS or size >= WINDOW_ROWS * capacity:
                    yield flush()
                    size = 0
        if rows:
            yield flush()

    text = documents.where(F.length("text") > 0).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("source").cast("string").alias("source"),
        (F.xxhash64("text") if cluster is None else F.when(F.col(cluster).isNotNull(), F.xxhash64(cluster))).alias("cluster"),
        (F.xxhash64("doc_id", F.lit("pack")) if order is None else order).alias("_order"))
    dealt = text.repartition("_order") if order is None else text.repartitionByRange("_order")
    # Sorted, so that a task that runs again after a loss packs the same sequences.
    return (dealt.sortWithinPartitions("_order", "doc_id", "cluster")
            .select("doc_id", "text", "source", "cluster").mapInArrow(pack, SCHEMA))

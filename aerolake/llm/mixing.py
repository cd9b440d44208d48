"""Mixing sources to target weights, by the scheduling of periodic tasks with fair deadlines.

Each source is cut into blocks of rows.  Sources are split into two groups of about equal weight, and
these again, down to single sources.  Two groups share the slots of their parent fairly: the block
``j`` of a group with the share ``r`` stands where ``r * slots`` passes ``j + 1/2``, so neither is ever
more than half a block off.  A source inherits from each split above only its own part of that
half, so it stays less than two blocks away from its share, however many sources and slots there are.
Each slot follows from the number of the block alone: nothing is simulated, and no error adds up.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.common import stored

BLOCK_ROWS = 20
SHARD_ROWS = 2000
PLACES = ["block", "slot", "position"]
UNITS = 1 << 40  # weights are whole numbers of about this sum

_SPLITS = pa.list_(pa.struct([("first", pa.int64()), ("own", pa.int64()), ("whole", pa.int64())]))


def source_splits(weights: list[float]) -> list[list[dict[str, int]]]:
    """For each source the splits from its own up to that of all sources.

    ``own`` is the weight of the group it is in, ``whole`` that of both groups, and ``first`` is 1
    in the group that goes first.
    """
    scale = UNITS / sum(weights) if weights else 0
    units = [max(1, round(w * scale)) for w in weights]
    order = sorted(range(len(units)), key=lambda i: (-units[i], i))
    ends = [0, *accumulate(units[i] for i in order)]
    found: list[list[dict[str, int]]] = [[] for _ in units]
    open_ = [(0, len(order), [])] if order else []
    while open_:
        low, high, path = open_.pop()
        if high - low == 1:
            found[order[low]] = path
            continue
        half = (ends[low] + ends[high]) / 2
        cut = min(max(bisect_left(ends, half, low, high), low + 1), high - 1)
        if cut > low + 1 and half - ends[cut - 1] < ends[cut] - half:
            cut -= 1
        whole = ends[high] - ends[low]
        for first, start, end in ((1, low, cut), (0, cut, high)):
            open_.append((start, end, [{"first": first, "own": ends[end] - ends[start], "whole": whole}, *path]))
    return found


def block_slot(block: Column, splits: Column) -> Column:
    """The slot of a source's block; no two blocks of any sources share one."""
    def wide(value: Column) -> Column:
        return value.cast("decimal(18,0)")

    return F.aggregate(splits, block.cast("long"), lambda k, s: F.call_function(
        "div", wide(2 * k + 1) * wide(s["whole"]) - s["first"], wide(2 * s["own"])))


def mix_sources(documents: DataFrame, weights: dict[str, float] | None = None, power: float = 0.5,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``documents`` with ``block``, ``slot`` and ``position``; read in order of ``position`` it is mixed.

    ``weights`` gives target weights by source; sources it leaves out, or all without it, weigh as
    their number of rows to the ``power``.  Every row is placed once.  When a source runs out, its
    slots stay empty and the others go on in their proportions.  Null is a source of its own.
    ``position`` is unique and has gaps; rows of a source follow the hash of ``doc_id``.  Columns of
    ``documents`` that have the name of a new one are replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in PLACES]
    source = F.struct(F.col("source").cast("string").alias("source"))
    # One column holds the row, so no name of it can clash with those below.
    rows = documents.select(F.struct(*kept).alias("_row"), F.col("doc_id"), source.alias("_source"))
    sizes = rows.groupBy("_source").agg(F.count("*").alias("rows"))
    weight = F.pow("rows", F.lit(power))
    for name, value in (weights or {}).items():
        weight = F.when(F.col("_source.source") == name, F.lit(float(value))).otherwise(weight)
    # All sources meet here: their number, not that of documents, sets the size.
    listed = sizes.select("_source.source", "rows", weight.alias("weight")).orderBy("source").toArrow()
    splits = pa.array(source_splits(listed["weight"].to_pylist()), _SPLITS)
    plan = documents.sparkSession.createDataFrame(listed.drop(["weight"]).append_column("splits", splits))
    # Written first, so that its size is known when the join below is planned.
    plan = stored(plan.select(source.alias("_source"), "rows", "splits"), "sources")

    shards = F.ceil(F.col("rows") / SHARD_ROWS)
    order = F.xxhash64("doc_id", F.lit("order"))
    dealt = (rows.join(plan, "_source")
             .withColumn("_shard", F.pmod(F.xxhash64("doc_id"), shards)))
    # Ranks within a source: places within a shard, after the rows of the shards before it.
    before = Window.partitionBy("_source").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("_source", "_shard").agg(F.count("*").alias("n"))
               .select("_source", "_shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_offset")))
    within = Window.partitionBy("_source", "_shard").orderBy(order, "doc_id")
    rank = F.col("_offset") + F.row_number().over(within) - 1
    return (dealt.join(offsets, ["_source", "_shard"]).withColumn("_rank", rank)
            .withColumn("_block", F.floor(F.col("_rank") / block_rows))
            .withColumn("_slot", block_slot(F.col("_block"), F.col("splits")))
            .select("_row.*", F.col("_block").alias("block"), F.col("_slot").alias("slot"),
                    (F.col("_slot") * block_rows + F.col("_rank") % block_rows).alias("position")))


def in_mixed_order(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with rows laid out in order of ``position``."""
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select(*columns)

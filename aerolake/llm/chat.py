"""Reply trees as training conversations: the best branches of each tree, formatted with a loss mask.

Paths from leaf to root are found by joining the table of parents with itself; each round doubles
the reach, so a thread of a thousand replies takes ten rounds.

A turn is written ``<|role|>`` role ``<|text|>`` text ``<|end|>``.  Any ``<|`` inside a role or text
gets a tilde (``<~|``, and one more tilde where some stand already), so a control string never comes
from the data, and reading back restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.common import stored

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)\|", "<$1~|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(~*)~\|", "<$1|")


def _same(a: DataFrame, b: DataFrame, node: str) -> Column:
    return a["tree_id"].eqNullSafe(b["_tree"]) & (a[node] == b["_node"])


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree_id, leaf_id, node_id, height``: the nodes on the chosen root-to-leaf paths.

    Branches rank by the mean ``score`` of their nodes, then by the smaller leaf.  ``height`` counts
    from the leaf.  A node whose parent is missing is a root.  Nodes in or below a cycle of parents
    have no root and are left out.
    """
    nodes = messages.select("tree_id", "node_id", "parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
    known = nodes.select(F.col("tree_id").alias("_tree"), F.col("node_id").alias("_node"), F.lit(True).alias("_known")).distinct()
    # up: the ancestor 2**k steps above, null beyond the root; total and steps: of the nodes below it.
    jumps = stored(nodes.join(known, _same(nodes, known, "parent_id"), "left").select(
        "tree_id", "node_id", F.when(F.col("_known"), F.col("parent_id")).alias("up"), "total", F.lit(1).cast("long").alias("steps")), "paths")
    levels, most = [], jumps.count()
    while jumps.where("up is not null").limit(1).count() and 2 ** len(levels) <= most:
        levels.append(jumps.where("up is not null").select(
            F.col("tree_id").alias("_tree"), F.col("node_id").alias("_node"), F.col("up").alias("_up")))
        above = jumps.select(F.col("tree_id").alias("_tree"), F.col("node_id").alias("_node"), F.col("up").alias("_up"),
                             F.col("total").alias("_total"), F.col("steps").alias("_steps"))
        # Nodes that have reached their root are done and stay out of the join.
        climbing = jumps.where("up is not null")
        jumps = stored(jumps.where("up is null").unionByName(climbing.join(above, _same(climbing, above, "up"), "left").select(
            "tree_id", "node_id", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"))), "paths")

    parents = nodes.select(F.col("tree_id").alias("_tree"), F.col("parent_id").alias("_node")).distinct()
    leaves = jumps.where("up is null").join(parents, _same(jumps, parents, "node_id"), "left_anti")
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), "node_id")
    paths = (leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= branches)
             .select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).cast("long").alias("height")))
    for k, level in enumerate(levels):
        paths = stored(paths.unionByName(paths.join(level, _same(paths, level, "node_id")).select(
            "tree_id", "leaf_id", F.col("_up").alias("node_id"), (F.col("height") + 2 ** k).alias("height"))), "paths")
    return paths


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen branch: ``tree_id, leaf_id, formatted, loss_spans``.

    ``messages`` has ``tree_id``, ``node_id`` (unique in its tree), ``parent_id``, ``role``, ``text``
    and ``score``.  ``loss_spans`` lists, in order, the ``start`` and ``end`` (exclusive) of the
    assistant's texts within ``formatted``, in characters: what a model is trained to write.  Null
    roles and texts count as empty.
    """
    said = messages.select(
        F.col("tree_id").alias("_tree"), F.col("node_id").alias("_node"),
        F.concat(F.lit(ROLE), escape(F.coalesce("role", F.lit(""))), F.lit(TEXT)).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"), F.col("role").eqNullSafe("assistant").alias("loss"))
    paths = best_branches(messages, branches)
    turns = paths.join(said, _same(paths, said, "node_id"))
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    turns = turns.withColumn("start", start).withColumn("turn", F.struct(
        "start", F.length("body").alias("size"), "loss", F.concat("head", "body", F.lit(END)).alias("written")))
    listed = turns.groupBy("tree_id", "leaf_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return listed.select(
        "tree_id", "leaf_id", F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: F.struct(
            t["start"].alias("start"), (t["start"] + t["size"]).alias("end"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text``."""
    parts = F.split(formatted, r"<\|end\|>", -1)

    def turn(part: Column) -> Column:
        halves = F.split(F.substring(part, F.lit(len(ROLE) + 1), F.length(part)), r"<\|text\|>", 2)
        return F.struct(unescape(halves[0]).alias("role"), unescape(halves[1]).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def loss_text(formatted: Column, spans: Column) -> Column:
    """What the loss mask covers, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")


def conversations_as_trees(conversations: DataFrame) -> DataFrame:
    """Rows ``conv_id, turn, role, text`` as reply trees in which each turn answers the one before.

    Turns with equal numbers follow each other by role, then text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.withColumn("node_id", F.row_number().over(order).cast("long")).select(
        F.col("conv_id").alias("tree_id"), "node_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))

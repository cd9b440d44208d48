"""Nearest neighbours by a forest of hash-prefix trees.

Every vector gets, for each tree, a long string of sign bits (one random hyperplane per bit).  A
tree is the sorted array of those strings.  A query descends to its longest matching prefix in each
tree, then all trees ascend together, one bit at a time, until enough candidates share a prefix
with it.  Candidates are ranked by their exact cosine.

Vectors are dealt into blocks of bounded size, and each task builds the forest of its blocks.  Queries are sent to
all tasks, a bounded group at a time, and each block returns only its best few per query.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.common import finite_vector, stored

BITS = 32
LEAST_ROWS = 100  # the ascent never ends with fewer different candidates, if there are more
QUERY_NUMBERS = 1 << 22  # components of all queries that are sent to the tasks at once


class PrefixForest:
    """Sorted arrays of hash strings over the rows of a matrix of unit vectors."""

    def __init__(self, unit: np.ndarray, trees: int, seed: int):
        rng = np.random.default_rng(seed)
        self.planes = rng.standard_normal((unit.shape[1], trees * BITS))
        codes = self._codes(unit)
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(codes, self.order, axis=0)

    def _codes(self, unit: np.ndarray) -> np.ndarray:
        bits = (unit @ self.planes > 0).reshape(len(unit), -1, BITS)
        weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return (bits * weights).sum(axis=2, dtype=np.uint64)

    def candidates(self, queries: np.ndarray, own: np.ndarray, wanted: int, least: int):
        """Each query's number with the rows that share the longest prefixes, but its ``own`` row (or -1).

        They fill at least ``wanted`` entries over all trees and are at least ``least`` different
        rows, or else all rows; every row of the level reached is among them.
        """
        codes = self._codes(queries)
        trees = codes.shape[1]
        own_entries = np.where(own >= 0, trees, 0)
        open_ = np.ones(len(queries), dtype=bool)
        for level in range(BITS, 0, -1):
            # Ascend until enough rows share the first `level` bits.
            rest = np.uint64(BITS - level)
            first = (codes[open_] >> rest) << rest
            last = first | ((np.uint64(1) << rest) - np.uint64(1))
            lo = np.stack([np.searchsorted(self.sorted[:, t], first[:, t], "left") for t in range(trees)], 1)
            hi = np.stack([np.searchsorted(self.sorted[:, t], last[:, t], "right") for t in range(trees)], 1)
            enough = (hi - lo).sum(axis=1) - own_entries[open_] >= wanted
            for k, from_, to in zip(np.flatnonzero(open_)[enough], lo[enough], hi[enough]):
                seen = np.zeros(len(self.sorted), dtype=bool)
                for t in range(trees):
                    seen[self.order[from_[t]:to[t], t]] = True
                if own[k] >= 0:
                    seen[own[k]] = False
                if seen.sum() >= least:
                    open_[k] = False
                    yield k, np.flatnonzero(seen)
            if not open_.any():
                break
        for k in np.flatnonzero(open_):
            yield k, np.flatnonzero(np.arange(len(self.sorted)) != own[k])


def _norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 96,
                       wanted: float = 0.6, block_rows: int = 8192, query_numbers: int = QUERY_NUMBERS,
                       seed: int = 17) -> DataFrame:
    """The ``k`` most similar vectors found for each query: ``query_id, rank, vec_id, score``.

    Both inputs hold ``vec_id`` and ``embedding``; other columns are ignored.  ``score`` is the
    cosine in double precision; ties go to the smaller ``vec_id``, and a query never finds its own
    id.  Vectors that are null, empty, zero, or hold a null or non-finite number take no part, and
    vectors are compared with those of their own length only.  A null id takes no part.  An id that
    occurs twice counts once, with its smallest vector.  An empty table gives an empty result.

    ``wanted`` is the number of tree entries that ends the ascent, as a multiple of the rows in the
    block; the rows behind them are fewer, since one row turns up in several trees.  The ascent goes on
    until there are ``LEAST_ROWS`` or ``k`` rows besides the query, so few vectors are all compared.
    """
    def usable(df: DataFrame) -> DataFrame:
        e = F.col("embedding")
        return (df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                .where(F.col("vec_id").isNotNull() & finite_vector(e) & F.exists(e, lambda x: x != 0))
                .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))

    spark = vectors.sparkSession
    asked = stored(usable(queries).withColumn("dims", F.size("embedding")), "queries")
    numbers, most = asked.agg(F.count("*"), F.max("dims")).first()
    blocks = -(-max(vectors.agg(F.count("vec_id")).first()[0], 1) // block_rows)
    groups = max(1, -(-numbers * (most or 1) // query_numbers))
    rows = usable(vectors).withColumns({"dims": F.size("embedding"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks))})
    schema = "query_id long, vec_id long, score double"

    def nearest_to(group: int) -> DataFrame:
        some = asked.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)) == group).toPandas()  # about `query_numbers`
        sent = spark.sparkContext.broadcast(
            {dims: (part.vec_id.to_numpy(), np.stack(part.embedding.to_numpy())) for dims, part in some.groupby("dims")})

        def search(data: pd.DataFrame) -> pd.DataFrame:
            found = {"query_id": [], "vec_id": [], "score": []}
            if int(data.dims.iloc[0]) in sent.value:
                asked_ids, asked_matrix = sent.value[int(data.dims.iloc[0])]
                data = data.sort_values("vec_id")
                ids, matrix = data.vec_id.to_numpy(), np.stack(data.embedding.to_numpy())
                norms, asked_norms = _norms(matrix), _norms(asked_matrix)
                own = np.minimum(np.searchsorted(ids, asked_ids), len(ids) - 1)
                own = np.where(ids[own] == asked_ids, own, -1)
                for q, near in PrefixForest(matrix / norms[:, None], trees, seed).candidates(
                        asked_matrix / asked_norms[:, None], own, int(wanted * len(data)) + k + 1, max(k, LEAST_ROWS)):
                    # Row by row, so that equal vectors get equal scores wherever they stand.
                    score = (matrix[near] * asked_matrix[q]).sum(axis=1) / norms[near] / asked_norms[q]
                    best = np.lexsort((ids[near], -score))[:k]
                    found["query_id"].append(np.full(len(best), asked_ids[q]))
                    found["vec_id"].append(ids[near[best]])
                    found["score"].append(score[best])
            return pd.DataFrame({c: np.concatenate(v) if v else np.zeros(0) for c, v in found.items()}).astype(
                {"query_id": "int64", "vec_id": "int64", "score": "float64"})

        return rows.groupBy("block", "dims").applyInPandas(search, schema)

    # Each group of queries is settled before the next one is sent.
    pairs = nearest_to(0) if groups == 1 else reduce(
        DataFrame.unionByName, [stored(nearest_to(group), "neighbours") for group in range(groups)])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

"""Nearest vectors against the comparison of all pairs."""

import numpy as np
import pytest

from aerolake.llm.nearest import nearest_neighbours
from aerolake.llm.queries import nearest_vectors
from tests.conftest import data_dir

VECTORS = "vec_id long, embedding array<double>"


def _true(ids, matrix, own, k=5):
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosine = unit @ unit[own]
    cosine[own] = -2
    return set(ids[np.argsort(-cosine, kind="stable")[:k]].tolist())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_of_the_query_itself(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").orderBy("vec_id").collect()
    ids, matrix = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    got = {}
    for r in nearest_vectors(spark, data_dir(scale)).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    asked = [i for i, v in enumerate(ids) if v % 50 == 0]
    assert set(got) == {int(ids[i]) for i in asked}
    assert np.mean([len(got[ids[i]] & _true(ids, matrix, i)) / 5 for i in asked]) >= 0.95


def test_equal_vectors_come_in_id_order_wherever_they_stand(spark):
    for seed in range(6):
        rng = np.random.default_rng(seed)
        n, dims = int(rng.integers(8, 300)), int(rng.integers(3, 70))
        matrix = rng.standard_normal((n, dims))
        same = rng.choice(n, 7, replace=False)
        matrix[same] = matrix[same[0]]
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], VECTORS)
        found = nearest_neighbours(df, df.where(df.vec_id == int(same[0])), block_rows=50).orderBy("rank").collect()
        assert [r.vec_id for r in found] == sorted(int(i) for i in same[1:])[:5]
        assert len({r.score for r in found}) == 1


def test_queries_sent_in_groups_find_the_same(spark):
    matrix = np.random.default_rng(9).standard_normal((400, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(matrix)], VECTORS)
    rows = lambda found: sorted(map(tuple, found.collect()))
    assert rows(nearest_neighbours(df, df)) == rows(nearest_neighbours(df, df, query_numbers=16 * 90))

"""Whitening against a plain computation in whole numbers, and the refinement of eigenvectors."""

import math

import numpy as np

from aerolake.llm.whitening import exact_products, refined_eigenvectors, whiten_vectors

VECTORS = "vec_id long, embedding array<double>, n string"


def test_refinement_reaches_double_precision():
    rng = np.random.default_rng(1)
    base = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    spread = np.sort(rng.uniform(1, 100, 40))[::-1]
    near = np.array([5, 5, 5, 3 + 1e-9, 3, *np.linspace(1, 0.1, 35)])  # equal and nearly equal eigenvalues
    for values in (spread, near, np.ones(40), np.array([1.0] + [0] * 39)):
        a = base * values @ base.T
        a = (a + a.T) / 2
        got, x = refined_eigenvectors(a)
        single = np.linalg.eigh(a.astype(np.float32))[1].astype(float)
        size = np.abs(values).max()
        assert np.abs(got - values).max() < 1e-14 * 40 * size
        assert np.abs(x.T @ x - np.eye(40)).max() < 1e-15 * 4
        assert np.abs(a @ x - x * got).max() < 4e-15 * size
        if values is spread:  # the single-precision start is a million times worse
            before = np.abs(a @ single - single * (single * (a @ single)).sum(axis=0)).max()
            assert before > 1e6 * np.abs(a @ x - x * got).max()
    assert (refined_eigenvectors(np.zeros((3, 3)))[0] == 0).all()


def test_products_are_exact():
    z = np.random.default_rng(2).integers(-2**24, 2**24, (50, 4))
    assert (exact_products(z) == z.T @ z).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    made = rng.standard_normal((500, 12)) * np.arange(1, 13) * 0.1 + 0.3
    odd = [(900, None), (901, [1.0] * 11), (902, [None] * 12), (903, [float("inf")] * 12), (904, []), (905, [1e300] * 12)]
    df = spark.createDataFrame([(*r, "x") for r in [(i, v.tolist()) for i, v in enumerate(made)] + odd], VECTORS)
    rows = whiten_vectors(df).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, k) for i in range(500) for k in range(1, 9)]
    x = np.floor(made * 1024).astype(np.int64) + 100000
    want = ((500 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(int(r.deviation) == want[r.vec_id] and r.n == 500 for r in rows)
    covariance = np.cov(x.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    whitened = np.zeros((500, 8))
    for r in rows:
        whitened[r.vec_id, r.component - 1] = r.whitened
        assert math.isclose(r.explained, values[-r.component] / np.trace(covariance), rel_tol=1e-9) and r.identity_error < 1e-10
    plain = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.abs(np.abs(whitened) - np.abs(plain)).max() < 1e-9
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(8)).max() < 1e-10


def test_without_variance_or_rows(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], ""), (1, [1.0, 2.0], ""), (None, [1.0, 2.0], "")], VECTORS)
    rows = whiten_vectors(df).collect()
    assert len(rows) == 6 and {(r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in rows} == {(None, None, None, 0)}
    line = spark.createDataFrame([(i, [float(i), 2.0], "") for i in range(4)], VECTORS)
    rows = whiten_vectors(line).collect()
    assert [r.whitened is None for r in sorted(rows, key=lambda r: r.component)] == [False] * 4 + [True] * 4
    assert whiten_vectors(df.where("vec_id = 7")).count() == 0


def test_deviation_beyond_64_bits(spark):
    df = spark.createDataFrame([(i, [8000.0 * (-1) ** i] * 64, "") for i in range(200)], VECTORS)
    x = 8192000
    assert {int(r.deviation) for r in whiten_vectors(df).collect()} == {64 * (200 * x) ** 2}

"""Whitening against a plain eigen-decomposition with exact integer sums."""

import numpy as np
import pytest

from retentio.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, component string, n string"


def plain(vectors, components=32):
    """vec_id -> (deviation, whitened row), up to signs, and the explained shares."""
    usable = {k: v for k, v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    x = np.array([[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in usable.values()], object)
    distance = len(x) * x - x.sum(axis=0)
    centred = distance.astype(float) / len(x)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    values, basis = values[::-1][:components], basis[:, ::-1][:, :components]
    return (list(usable), (distance**2).sum(axis=1), centred @ basis / np.sqrt(values), values / np.trace(centred.T @ centred / len(x)))


def test_equals_plain_decomposition(spark):
    random = np.random.default_rng(3)
    mixed = random.standard_normal((400, 40)) @ random.standard_normal((40, 40)) * 3 + 100
    vectors = [(i, v.tolist()) for i, v in enumerate(mixed)]
    vectors += [(900, None), (901, [float("nan")] + [1.0] * 39), (902, [None] * 40), (903, [float("inf")] * 40)]
    table = spark.createDataFrame([(k, v, "clash", "clash") for k, v in vectors], SCHEMA).repartition(7)
    got = whitening.whitened_vectors(table).toPandas().sort_values(["vec_id", "component"])
    ids, deviation, whitened, explained = plain(vectors)
    assert got.vec_id.tolist() == np.repeat(ids, 32).tolist() and set(got.n) == {400}
    assert got.deviation.tolist() == [d for d in deviation for _ in range(32)]
    values = got.whitened.to_numpy().reshape(-1, 32)
    assert np.allclose(values * np.sign(values[0]), whitened * np.sign(whitened[0]), atol=1e-8)
    assert np.allclose(got.explained[:32], explained[:32], rtol=1e-9) and got.identity_error.max() < 1e-9


@pytest.mark.parametrize("vectors, rows", [
    ([], 0), ([(1, None)], 0), ([(1, [1.0, 2.0])], 0), ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], 0), ([(1, [])], 0),
    ([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 2.0])], 3),  # one direction
    ([(1, [1.0]), (2, [1.0, 2.0]), (3, [0.0, 1.0])], 6),  # a shorter vector
    ([(1, [1e30, 1.0]), (2, [1.0, 2.0]), (3, [0.0, 2.0])], 2),  # too large for a whole number
])
def test_odd_tables(spark, vectors, rows):
    got = whitening.whitened_vectors(spark.createDataFrame([(k, v, "", "") for k, v in vectors], SCHEMA)).collect()
    assert len(got) == rows and all(abs(r.whitened) < 2 and r.identity_error < 1e-9 for r in got)


def test_factor_and_rotations():
    random = np.random.default_rng(4)
    low = random.standard_normal((30, 9)) * 10.0 ** -np.arange(9)
    factor = whitening.pivoted_cholesky(low @ low.T)
    assert np.allclose(factor @ factor.T, low @ low.T, atol=1e-12 * (low @ low.T).max())
    values, basis = whitening.jacobi(factor)
    assert np.allclose(basis.T @ basis, np.eye(len(values)), atol=1e-12)
    assert np.allclose(values, np.linalg.svd(low, compute_uv=False)[:len(values)] ** 2, rtol=1e-6)

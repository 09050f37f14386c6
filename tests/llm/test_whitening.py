"""Whitened embeddings and their components against plain linear algebra."""

import numpy as np
import pytest

from epiframe.llm import whitening

ROW = "vec_id long, embedding array<float>, grid string"


def covariance(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (q * np.asarray(values, float)) @ q.T


@pytest.mark.parametrize("values", [
    [3.0], [2, 1], [1, 1, 1], [5, 5, 1, 1, 1], [0, 0, 0], [1, 0, 0, 0], np.arange(1, 65), 2.0 ** -np.arange(0, 60, 2), [1, 1 + 1e-9, 1 - 1e-9, 2], [1e12, 1e6, 1, 1e-3],
    [4, 4, 4, 0, 0, 0, -4, -4], np.r_[np.ones(30), np.full(30, 2.0), 1.5]])
def test_components_of_many_spectra(values):
    matrix = covariance(values)
    matrix = (matrix + matrix.T) / 2
    got, vectors = whitening.spectral_components(matrix)
    scale = max(np.abs(values).max(), 1e-300)
    assert np.abs(got - np.sort(values)[::-1]).max() <= 1e-13 * len(values) * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13 * len(values)
    assert np.abs(matrix @ vectors - vectors * got).max() <= 1e-13 * len(values) * scale


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    matrix = covariance([3, 1e-8, -1e-8, -5])
    factor = whitening.polar_factor(matrix)
    values, vectors = np.linalg.eigh(matrix)
    assert np.abs(factor - (vectors * np.sign(values)) @ vectors.T).max() < 1e-6
    assert np.abs(factor @ factor - np.eye(4)).max() < 1e-14


def test_whitened_vectors(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0]).astype(np.float32).tolist()
    vectors += vectors[:50] * 3
    odd = [None, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0], []]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], ROW).repartition(4)
    found, model, error = whitening.whiten_embeddings(table)
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    rows = {r.vec_id: r for r in found.collect()}
    assert sorted(rows) == list(range(len(vectors))) and model.n == len(fit) and error < 1e-10
    assert np.allclose(model.values, values, atol=1e-8) and np.allclose(model.explained, values / values.sum())
    for i, own in enumerate(x):
        want = (own - fit.mean(axis=0)) @ axes[:, :5] / np.sqrt(values[:5])
        assert np.allclose(np.abs(rows[i].whitened[:5]), np.abs(want), atol=1e-9) and rows[i].whitened[5] is None
        assert rows[i].deviation == int(((len(fit) * own - fit.sum(axis=0)) ** 2).sum())


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_nothing_to_fit(spark, vectors):
    found, model, error = whitening.whiten_embeddings(spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], ROW))
    rows = found.collect()
    assert len(rows) == (len(vectors) if vectors and vectors[0] else 0)
    assert all(r.whitened == [None, None] and r.deviation == 0 for r in rows) and error != error


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(1 << 30, np.array([0]), np.array([1.0]), np.eye(1))
    assert whitening._deviations(np.array([[1], [4]]), model).to_pylist() == [1 << 60, None]


def test_components_of_the_corpus(spark, data_root):
    found = whitening.embedding_components(spark, f"{data_root}/odd").toPandas()
    assert set(found.component) == {1, 2, 3, 4} and found.identity_error.max() < 1e-9 and found.explained.between(0, 1).all()

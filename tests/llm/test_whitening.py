"""Exact principal components against numpy's."""

import numpy as np
import pytest

from orderlens.llm import whitening


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, key string")


def test_components_whiten_and_equal_numpy(spark):
    random_ = np.random.default_rng(2)
    vectors = (random_.normal(size=(300, 9)) * np.arange(1, 10)).astype(np.float32)
    model = whitening.fit(table(spark, vectors), components=5)
    found = whitening.whiten(table(spark, vectors), model)
    rows = sorted(found.collect())
    fixed = np.floor(64 * vectors.astype(np.float64))
    values, directions = np.linalg.eigh(np.cov(fixed.T, bias=True))
    assert np.allclose(model.explained, values[::-1][:5] / values.sum(), rtol=1e-12)
    expected = ((fixed - fixed.mean(axis=0)) @ directions / np.sqrt(values))[:, ::-1][:, :5]
    got = np.array([r.whitened for r in rows])
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert [r.deviation for r in rows] == [int(((300 * x - fixed.sum(axis=0)) ** 2).sum()) for x in fixed]
    assert 0 <= whitening.identity_error(found, model) < 1e-12


def test_odd_vectors_take_no_part_and_flat_directions_have_no_component(spark):
    vectors = [[1, 2, 2], [3, 2, 4], [1, 2, 2], [5, 2, 0], None, [], [1, None, 2], [float("nan"), 1, 1], [float("inf"), 0, 0], [1, 2]]
    model = whitening.fit(table(spark, vectors))
    found = whitening.whiten(table(spark, vectors), model)
    assert model.n == 4 and len(model.roots) == 2 and model.explained.sum() == pytest.approx(1)
    rows = {r.vec_id: r for r in found.collect()}
    assert set(rows) == {0, 1, 2, 3} and rows[0].whitened == rows[2].whitened


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2]] * 3])
def test_nothing_to_whiten(spark, vectors):
    model = whitening.fit(table(spark, vectors))
    found = whitening.whiten(table(spark, vectors), model)
    assert model is None and found.collect() == [] and whitening.identity_error(found, model) == 0


def test_entries_too_large_for_a_long(spark):
    with pytest.raises(Exception, match="too large for a long"):
        whitening.fit(table(spark, [[1e30, 1], [0, 1]]))


def test_characteristic_polynomial_and_repeated_roots():
    matrix = [[3 if i == k else 1 for k in range(6)] for i in range(6)]
    polynomial = whitening.characteristic_polynomial(matrix)
    assert polynomial == [256, -672, 720, -400, 120, -18, 1]
    roots = whitening.real_roots(polynomial)
    assert np.allclose(np.array(roots, dtype=float), [8, 2, 2, 2, 2, 2], atol=1e-15)
    vectors = whitening.eigenvectors(matrix, roots)
    assert np.allclose(vectors @ vectors.T, np.eye(6), atol=1e-15)
    assert np.allclose(vectors @ np.array(matrix), vectors * np.array(roots, dtype=float)[:, None], atol=1e-14)


def test_sums_of_products_are_exact():
    rows = np.array([[2 ** 61, -2 ** 61], [3, -2 ** 40], [-1, 7]])
    assert (whitening._products(rows) == rows.astype(object).T @ rows.astype(object)).all()

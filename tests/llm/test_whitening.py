from __future__ import annotations

import numpy as np
import pytest

from sensorlake.llm.whitening import jacobi, pivoted_cholesky, whiten

SCHEMA = "id long, vector array<long>"


def whitened(spark, vectors):
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), "vector").toPandas()
    return found.sort_values(["id", "component"])


def test_factor_and_rotation_give_the_eigenvectors():
    rng = np.random.default_rng(1)
    for size, rank in ((1, 1), (7, 7), (20, 6), (33, 33)):
        matrix = rng.normal(size=(size, rank)) * 10.0 ** rng.integers(-3, 3, rank)
        matrix = matrix @ matrix.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (size, rank)
        np.testing.assert_allclose(factor @ factor.T, matrix, atol=1e-12 * matrix.max())
        values = (jacobi(factor) ** 2).sum(0)
        expected = np.linalg.eigvalsh(matrix)[::-1][:rank]
        np.testing.assert_allclose(values, expected, rtol=1e-9, atol=1e-13 * matrix.max())


def test_far_from_zero_equals_direct_computation(spark):
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20)) * 9).astype(np.int64) + 1_000_000
    vectors = np.concatenate([vectors, vectors[:1].repeat(100, 0)])
    found = whitened(spark, vectors)
    distinct = np.unique(vectors, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    centred = (n * distinct - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    expected = (n * vectors - sums) / n @ axes / np.sqrt(values)
    got = found["whitened"].to_numpy().reshape(len(vectors), 16)
    np.testing.assert_allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-10)
    assert (found["n"] == n).all() and found["identity_error"].max() < 1e-12
    assert (found["deviation"].to_numpy()[::16] == ((n * vectors - sums) ** 2).sum(1)).all()
    np.testing.assert_allclose(found["explained"][:16], values / (centred**2).sum() * n, rtol=1e-12)


def test_dimensions_without_variance_give_no_component(spark):
    found = whitened(spark, [[5, 1, 7], [5, 2, 7], [5, 3, 7]])
    assert list(found["component"]) == [1, 1, 1]
    assert np.allclose(np.abs(found["whitened"]), [np.sqrt(1.5), 0, np.sqrt(1.5)])
    assert len(whitened(spark, [[5, 1], [5, 1]])) == 0


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [1, None]), (None, [1, 2]), (5, [3, 1]), (5, [3, 1])]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "7 as N", "8 as found")
    found = whiten(df, "vector")
    assert found.columns == ["id", "found", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert sorted(str(r.id) for r in found.collect()) == ["5", "5", "None"]
    assert whiten(df.limit(0), "vector").count() == 0
    with pytest.raises(ValueError, match="one length"):
        whiten(spark.createDataFrame([(1, [1]), (2, [1, 2])], SCHEMA), "vector")

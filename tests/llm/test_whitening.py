"""Exact eigenvectors, and whitening against numpy."""

import numpy as np

from meridian.llm import polynomial
from meridian.llm.whitening import whiten


def eigen(matrix, count):
    values = range(polynomial.primes_needed(matrix))
    coefficients = polynomial.joined({p: polynomial.polynomial_modulo(matrix, p) for p in polynomial.primes(len(values))})
    for number in range(1, count + 1):
        root, above = polynomial.root(coefficients, number)
        vectors = polynomial.null_vectors(matrix, root)
        yield root / 2**polynomial.FRACTION, [next(vectors) for _ in range(number - above)][-1]


def test_equal_and_very_close_eigenvalues_keep_their_own_vectors():
    # Turned by exact quarters, with eigenvalues 4 * (10**15, 10**15 - 1, 7, 7) and 0.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], dtype=object)
    matrix = np.zeros((5, 5), object)
    matrix[:4, :4] = turn @ np.diag([10**15, 10**15 - 1, 7, 7]).astype(object) @ turn.T
    found = list(eigen(matrix, 4))
    assert [value for value, _ in found] == [4e15, 4e15 - 4, 28, 28]
    for place in (0, 1):
        assert abs(abs(found[place][1][:4] @ turn[:, place].astype(float)) - 2) < 1e-15
    vectors = np.array([vector for _, vector in found])
    assert np.abs(vectors @ vectors.T - np.eye(4)).max() < 1e-15


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(80, 6)) * [4, 1, 2, 0.5, 3, 0]
    vectors[:5] = vectors[5]
    odd = [(90, None), (91, [float("inf")] * 6), (92, [None] * 6), (93, []), (94, [1.0] * 5), (95, [1e300] * 6)]
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)] + odd
    frame = spark.createDataFrame([(*row, 1, "x") for row in rows], "vec_id long, embedding array<double>, n int, x string")
    found = whiten(spark, frame, components=4).toPandas()
    whole = np.floor(vectors * 64).astype(np.int64)
    variances, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    largest = np.argsort(-variances)[:4]
    expected = (whole - whole.mean(axis=0)) @ directions[:, largest] / np.sqrt(variances[largest])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9 and np.abs(got.T @ got / 80 - np.eye(4)).max() < 1e-9
    assert found["identity_error"].max() < 1e-9 and set(found["n"]) == {80}
    deviations = ((80 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(x) for x in found[found["component"] == 1].sort_values("vec_id")["deviation"]] == deviations.tolist()
    assert np.allclose(found.groupby("component")["explained"].first(), variances[largest] / variances.sum())


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<double>"
    assert whiten(spark, spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark, spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    # One direction has variance, so there is one component.
    assert whiten(spark, spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], schema)).count() == 2

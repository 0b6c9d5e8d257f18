"""Whitened vectors agree with exact sums and with a numerical library's components."""

from fractions import Fraction

import numpy as np
import pytest

from hazeflow.llm.whitening import (characteristic_polynomial, largest_roots, polynomial_modulo, primes_below, products,
                                    roots_above, whiten, whitened_embeddings)

SCHEMA = "vec_id bigint, embedding array<float>, id string, vector int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "own", 1) for i, v in enumerate(vectors)], SCHEMA)


def by_id(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["id"], []).append(r)
    return {k: sorted(v, key=lambda r: r["component"]) for k, v in out.items()}


@pytest.mark.parametrize("largest", [5, 1 << 30, 1 << 61])
def test_products_are_exact(largest):
    x = np.random.default_rng(1).integers(-largest, largest, (50, 4))
    assert (products(x) == x.astype(object).T @ x.astype(object)).all()


def test_primes():
    assert primes_below(1 << 31, 1) == [2147483647]
    assert primes_below(1000, 3) == [997, 991, 983]


def test_polynomial_of_a_known_matrix(spark):
    roots = [9, 9, 4, 1, 0]
    turn = np.array([[1, 1, 0, 0, 0], [-1, 1, 0, 0, 0], [0, 0, 1, 0, 0], [0, 0, 0, 1, 0], [0, 0, 0, 0, 1]], object)
    matrix = turn @ np.diag(np.array(roots, object)) @ turn.T  # roots 18, 18, 4, 1, 0
    polynomial = characteristic_polynomial(spark, matrix)
    expected = np.poly([18, 18, 4, 1, 0]).round().astype(int)[::-1].tolist()
    assert polynomial == expected
    assert polynomial_modulo(matrix, 101).tolist() == [c % 101 for c in expected]
    assert [roots_above(polynomial, k) for k in (-1, 0, 1, 3, 4, 17, 18)] == [5, 4, 3, 3, 2, 2, 0]
    assert largest_roots(polynomial, 8) == [Fraction(18), Fraction(18), Fraction(4), Fraction(1)]


def test_whitening_matches_a_library(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(400, 12)) * np.linspace(0.5, 0.01, 12)) @ rng.normal(size=(12, 12))
    data = data.astype(np.float32)
    data[7] = data[8]  # a repeated vector
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12]
    found = by_id(whiten(table(spark, [*data.tolist(), *odd])))
    assert found.keys() == set(range(400))

    x = np.floor(1024 * data.astype(float)).astype(int) + 100_000
    sums = x.sum(0)
    exact = ((400 * x.astype(object) - sums) ** 2).sum(1)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / 400) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.array([[r["whitened"] for r in found[i]] for i in range(400)])
    signs = np.sign((got * expected).sum(0))
    np.testing.assert_allclose(got * signs, expected, atol=1e-9)
    np.testing.assert_allclose(np.cov(got.T, bias=True), np.eye(8), atol=1e-9)
    for i in range(400):
        assert [r["component"] for r in found[i]] == list(range(1, 9))
        assert {(r["n"], int(r["deviation"])) for r in found[i]} == {(400, exact[i])}
        np.testing.assert_allclose([r["explained"] for r in found[i]], values[::-1][:8] / values.sum(), rtol=1e-9)
        assert 0 <= found[i][0]["identity_error"] < 1e-9


def test_equal_variances_lengths_and_rows_without_variance(spark):
    square = [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0]]
    found = by_id(whiten(table(spark, [*square, [5.0], [7.0], [1.0, 2.0]])))
    assert {k: len(v) for k, v in found.items()} == {0: 2, 1: 2, 2: 2, 3: 2, 4: 1, 5: 1}
    white = np.array([[r["whitened"] for r in found[i]] for i in range(4)])
    np.testing.assert_allclose(white.T @ white / 4, np.eye(2), atol=1e-12)
    assert [abs(found[i][0]["whitened"]) for i in (4, 5)] == [1.0, 1.0]
    assert all(r["identity_error"] < 1e-12 for rows in found.values() for r in rows)


def test_empty_tables(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [None])).count() == 0


def test_columns_of_a_folder(spark, tmp):
    table(spark, [[0.5, 1.0], [0.25, -1.0], [-2.0, 0.0]]).write.parquet(f"{tmp}/embeddings.parquet")
    white = whitened_embeddings(spark, tmp)
    assert white.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
                            ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    assert white.count() == 6

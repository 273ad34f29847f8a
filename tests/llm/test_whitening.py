"""Whitening against numpy's own decomposition, on vectors made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import whitening


def checked(rows, count):
    """Compare the result with a plain one; rows: id and vector of those that stay."""
    def check(found):
        x = np.array([v for _, v in rows], dtype=np.int64)
        fit = np.unique(x, axis=0)
        n, mean = len(fit), fit.mean(axis=0)
        values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
        values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
        wanted = (x - mean) @ vectors / np.sqrt(values)
        assert len(found) == len(rows) * count
        signs = {}
        for (vec_id, _), whole, out in zip(rows, x.tolist(), wanted):
            own = sorted((row for row in found if row.vec_id == vec_id), key=lambda row: row.component)
            assert [row.component for row in own] == list(range(1, count + 1))
            for row, value, share in zip(own, out, values / np.cov(fit.T, bias=True).trace()):
                if abs(value) > 1e-6:
                    signs.setdefault(row.component, np.sign(value * row.whitened))
                assert row.whitened * signs.get(row.component, 1) == pytest.approx(value, abs=1e-7)
                assert row.n == n and row.explained == pytest.approx(share, rel=1e-9) and row.identity_error < 1e-9
                assert row.deviation == sum((n * c - s) ** 2 for c, s in zip(whole, fit.sum(axis=0).tolist()))
    return check


def test_components_match_a_plain_decomposition(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(300, 12)) @ draw.normal(size=(12, 12))
    x[200:250] = x[0]
    vectors = [[float(c) for c in row] for row in x.astype(np.float32)]
    odd = [None, [], [1.0, None] * 6, [math.nan] * 12, [math.inf] * 12, [1.0] * 5]
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n string, component int").repartition(5)
    found = whitening.whitened_components(
        frame.withColumn("vector", whitening.quantised("embedding", offset=1_000_000)), 5).collect()
    checked([(i, [math.floor(64 * c) + 1_000_000 for c in v]) for i, v in enumerate(vectors)], 5)(found)


def test_tables_without_variance_have_no_components(spark):
    frame = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (3, None)], "vec_id bigint, vector array<bigint>")
    assert whitening.whitened_components(frame).count() == 0
    assert whitening.whitened_components(frame.where("false")).columns[:2] == ["vec_id", "component"]
    # Two different vectors vary in one direction, in which both are one deviation away from the mean.
    found = whitening.whitened_components(frame.union(spark.createDataFrame([(4, [7, 1])], frame.schema))).collect()
    assert {round(abs(row.whitened), 9) for row in found} == {1.0} and {row.component for row in found} == {1}


def test_a_deviation_beyond_64_bits_is_null(spark):
    frame = spark.createDataFrame([(i, [i * 10**9, 5]) for i in range(5)], "vec_id bigint, vector array<bigint>")
    found = {row.vec_id: row.deviation for row in whitening.whitened_components(frame).collect()}
    assert found[2] == 0 and found[0] is None and found[4] is None


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 2, 1, 0, 0], [9, 9 - 1e-9, 3, 3, 3, 3], [1], [4, 4], [1e9, 1, 1e-3]])
def test_close_and_equal_eigenvalues(values):
    q, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    matrix = q @ np.diag(values) @ q.T
    matrix = (matrix + matrix.T) / 2
    for m in (matrix, np.diag(np.array(values, dtype=float))):
        found, vectors = whitening.leading_eigenpairs(m, 6)
        wanted = sorted((v for v in values if v), reverse=True)[:6]
        assert np.allclose(found, wanted, rtol=1e-9, atol=1e-6)
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
        assert np.allclose(m @ vectors, vectors * found, atol=1e-12 * max(values) * len(values))


def test_quantised_rounds_down(spark):
    row = spark.range(1).select(whitening.quantised(F.array(F.lit(-0.01), F.lit(0.5)), offset=10).alias("v")).first()
    assert row.v == [9, 42]

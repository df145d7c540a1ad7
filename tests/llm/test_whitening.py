"""Whitening against plain covariances of distinct vectors; the vectors are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from slaframe.llm import whitening


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8)) + 5
    rows = [(i, vector.tolist(), "clash") for i, vector in enumerate([*vectors, *vectors[:1].repeat(200, axis=0)])]  # one vector is very common
    odd = [(900, None, None), (901, [1.0, None] * 4, None), (902, [float("nan")] * 8, None), (903, [float("inf")] * 8, None), (904, [1.0, 2.0], None), (None, vectors[1].tolist(), None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n string")
    found = whitening.whiten(table.withColumn("vector", whitening.fixed_point(F.col("embedding"), 64, 1_000_000)), 5).collect()

    whole = np.floor(vectors * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(whole, axis=0)
    n = len(distinct)
    assert len(found) == (500 + 1) * 5 and {row.n for row in found} == {n}
    apart = n * whole - distinct.sum(axis=0)
    assert {row.vec_id: int(row.deviation) for row in found if row.vec_id is not None and row.vec_id < 300} == dict(enumerate((apart**2).sum(axis=1).tolist()))
    variances, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for component in range(1, 6):
        own = [row for row in found if row.component == component and row.vec_id is not None and row.vec_id < 300]
        got = np.array([row.whitened for row in sorted(own, key=lambda row: row.vec_id)])
        want = (whole - distinct.mean(axis=0)) @ axes[:, -component] / np.sqrt(variances[-component])
        assert min(abs(got - want).max(), abs(got + want).max()) < 1e-8
        assert own[0].explained == pytest.approx(variances[-component] / variances.sum())
    assert found[0].identity_error < 1e-9


@pytest.mark.parametrize("scale", [1, 2**33])  # the larger one needs more than 64 bits
def test_covariance_is_exact_far_from_zero(spark, scale):
    rng = random.Random(1)
    vectors = [[rng.randrange(-9, 9) * scale + 2**51 for _ in range(3)] for _ in range(50)]
    found = whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")).collect()
    distinct = {tuple(vector) for vector in vectors}
    means = [sum(column) for column in zip(*distinct, strict=True)]
    want = {i: sum((len(distinct) * x - s) ** 2 for x, s in zip(vector, means, strict=True)) for i, vector in enumerate(vectors)}
    assert {row.vec_id: int(row.deviation) for row in found} == want
    assert found[0].identity_error < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert whitening.whiten(table).count() == whitening.whiten(table.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [3, 4]), (2, [5, 4]), (3, [9, 4])], "vec_id long, vector array<long>")
    assert {row.component for row in whitening.whiten(line).collect()} == {1}

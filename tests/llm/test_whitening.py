"""Whitening against a library's eigenvalues, and its exact parts against plain sums."""

from __future__ import annotations

import math

import numpy as np

from correspond.llm import whitening


def test_exact_polynomial_and_roots():
    rng = np.random.default_rng(3)
    base = rng.integers(-9, 9, (7, 4))
    matrix = (base @ base.T).astype(object)  # rank 4: three roots are exactly 0
    polynomial = whitening.characteristic_polynomial(matrix)
    assert polynomial[:3] == [0, 0, 0] and polynomial[3] != 0 and polynomial[7] == 1
    assert polynomial[6] == -int(np.trace(matrix))
    values = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    assert whitening.largest_roots(polynomial, 7) == [math.ceil(v) for v in values[:4]]
    double = whitening.characteristic_polynomial(np.diag(np.array([5, 5, 2, 0], object)))
    assert whitening.largest_roots(double, 3) == [5, 5, 2]


def plain_whitening(points, scale, count):
    x = np.floor(points * scale)
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:count]
    deviations = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(axis=0))) for row in x]
    return centred @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum(), deviations


def check(spark, points, count=32):
    df = spark.createDataFrame([(i, p.tolist(), 1) for i, p in enumerate(points)] +
                               [(-1, None, 1), (-2, [], 1), (-3, [float("nan")] * len(points[0]), 1), (-4, [None], 1),
                                (-5, [1e300], 1), (-6, [2.0] * 99, 1)], "vec_id long, embedding array<double>, n int")
    rows = whitening.whiten_vectors(df.repartition(3), 64, count).orderBy("vec_id", "component").collect()
    want, explained, deviations = plain_whitening(points, 64, count)
    assert [(r.vec_id, r.component) for r in rows] == [(i, c + 1) for i in range(len(points)) for c in range(want.shape[1])]
    got = np.array([r.whitened for r in rows]).reshape(want.shape)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose([r.explained for r in rows[:want.shape[1]]], explained, rtol=1e-10)
    assert [r.deviation for r in rows[::want.shape[1]]] == deviations
    assert {r.n for r in rows} == {len(points)} and rows[0].identity_error < 1e-9


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    check(spark, rng.normal(size=(500, 40)) @ rng.normal(size=(40, 40)) * 0.1 + 3)
    check(spark, rng.normal(size=(200, 3)) * 50_000)  # products beyond double precision


def test_vectors_without_variance(spark):
    df = spark.createDataFrame([(i, [1.0, 2.0, float(i % 3)]) for i in range(9)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten_vectors(df).collect()} == {1}
    assert whitening.whiten_vectors(df.filter("vec_id % 3 = 0")).collect() == []
    assert whitening.whiten_vectors(df.limit(0)).collect() == []
    square = spark.createDataFrame([(i, [float(i & 1), float(i >> 1)]) for i in range(4)], "vec_id long, embedding array<float>")
    rows = whitening.whiten_vectors(square).collect()  # two equal variances
    assert len(rows) == 8 and rows[0].identity_error < 1e-9

"""Whitening against a direct computation with exact fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from netpulse.llm import eigen, whitening


def symmetric(values, seed: int = 0) -> np.ndarray:
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    matrix = (turn * np.asarray(values, float)) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 100, 40),
        [*(5 + np.arange(8) * 1e-9), *np.linspace(10, 20, 12)],
        [*(5 + np.arange(8) * 1e-6), 5.1, 7],
        [1.0] * 12,
        [0.0] * 9 + [3.0],
        10.0 ** np.arange(-12, 4),
        [2.0],
    ],
)
def test_eigenvectors_are_exact_to_double_precision(values):
    matrix = symmetric(values)
    found, vectors = eigen.eigenvectors(matrix)
    scale = max(values)
    assert np.allclose(found, sorted(values, reverse=True), rtol=0, atol=1e-14 * scale)
    assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() < 1e-14
    left = matrix.astype(eigen.WIDE) @ vectors.astype(eigen.WIDE) - vectors.astype(eigen.WIDE) * found
    assert np.abs(left).max() < 1e-15 * scale


def made_up_vectors() -> list[list[float]]:
    rnd = np.random.default_rng(3)
    mix = rnd.normal(size=(6, 6))
    return (rnd.normal(size=(150, 6)) @ mix + 40).astype(np.float32).tolist()


def test_whitened_vectors_equal_the_definition(spark):
    vectors = made_up_vectors()
    rows = [(i, v, "own") for i, v in enumerate([*vectors, *vectors[:40], vectors[0]])]
    odd = [None, [], [1.0] * 5, [None, *[1.0] * 5], [math.nan, *[1.0] * 5], [math.inf, *[1.0] * 5]]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(4)
    found = {(r["vec_id"], r["component"]): r for r in whitening.whiten(table, components=4).collect()}
    assert found.keys() == {(i, c) for i in range(191) for c in range(1, 5)}

    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    fit = [list(v) for v in {tuple(v) for v in x}]
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    centred = [[Fraction(n * c - s, n) for c, s in zip(v, sums)] for v in fit]
    covariance = np.array([[float(sum(v[i] * v[j] for v in centred) / n) for j in range(6)] for i in range(6)])
    variances, directions = np.linalg.eigh(covariance)
    for component in range(1, 5):
        variance, direction = variances[-component], directions[:, -component]
        signs = set()
        for i, v in enumerate(x):
            row = found[i, component]
            assert (row["n"], row["deviation"]) == (n, sum((n * c - s) ** 2 for c, s in zip(v, sums)))
            expected = sum(float(Fraction(n * c - s, n)) * d for c, s, d in zip(v, sums, direction)) / math.sqrt(variance)
            assert abs(row["whitened"]) == pytest.approx(abs(expected), abs=1e-9)
            if abs(expected) > 1e-6:
                signs.add(row["whitened"] * expected > 0)
            assert row["explained"] == pytest.approx(variance / covariance.trace(), rel=1e-10)
            assert row["identity_error"] < 1e-10
        assert len(signs) == 1


def test_vectors_without_variance_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None), (2, [])], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], schema)).collect()
    assert [(r["component"], r["n"], r["deviation"]) for r in same] == [(1, 1, 0), (2, 1, 0)] * 2
    assert all(r["whitened"] is None and r["explained"] is None and r["identity_error"] is None for r in same)
    line = whitening.whiten(spark.createDataFrame([(k, [1.0 * k, 5.0]) for k in range(3)], schema)).collect()
    assert [r["whitened"] is None for r in line] == [False, True] * 3
    far = whitening.whiten(spark.createDataFrame([(1, [1e14]), (2, [-1e14])], schema)).collect()
    assert [r["deviation"] for r in far] == [None, None] and abs(far[0]["whitened"]) == 1

"""Whitening against covariances computed directly from the distinct vectors."""

import math
import random

import numpy as np
import pytest

from duet.llm import whitening


@pytest.mark.parametrize("reach", [3, 1 << 12, 1 << 40, (1 << 63) - 1])
def test_scatter_is_exact(reach):
    pick = random.Random(reach)
    rows = [[pick.randint(-reach, reach) for _ in range(3)] for _ in range(130)]
    got = whitening.scatter(np.array(rows, np.int64))
    ones = [[1, *row] for row in rows]
    assert got.tolist() == [[sum(r[a] * r[b] for r in ones) for b in range(4)] for a in range(4)]


def test_equals_direct_computation(spark):
    """Made-up vectors with copies and rows that cannot be used."""
    pick = np.random.default_rng(3)
    vectors = (pick.normal(size=(400, 5)) @ pick.normal(size=(5, 5))).tolist()
    vectors += vectors[:150]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, deviation string").repartition(5)
    model = whitening.fit_whitening(table)
    whole = np.floor(np.array(vectors) * 256).astype(int)
    fit = np.unique(whole, axis=0)
    assert model.count == len(fit) and model.sums == fit.sum(0).tolist()
    covariance = np.cov(fit.T, bias=True)
    assert np.allclose(model.axes @ covariance @ model.axes.T, np.diag(model.variances), atol=1e-6)
    assert model.identity_error < 1e-9 and math.isclose(model.explained.sum(), 1)
    got = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    assert set(got) == set(range(len(vectors)))
    for i, x in enumerate(whole):
        centred = len(fit) * x - fit.sum(0)
        assert got[i].deviation == (centred ** 2).sum()
        assert np.allclose(got[i].whitened, (model.axes[:4] @ (centred / len(fit))) / np.sqrt(model.variances[:4]))


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.fit_whitening(spark.createDataFrame([(1, None)], schema)) is None
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    model = whitening.fit_whitening(same)
    assert model.count == 1 and model.identity_error is None
    assert [(r.deviation, r.whitened) for r in whitening.whiten(same, model).collect()] == [(0, [None, None])] * 2


def test_huge_entries(spark):
    table = spark.createDataFrame([(1, [1e300]), (2, [-1e300]), (3, [0.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in whitening.whiten(table, whitening.fit_whitening(table)).collect()}
    assert got[1].deviation is None and got[3].deviation == 1 and abs(got[1].whitened[0]) > 1

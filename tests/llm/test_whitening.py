"""Whitening against a full eigendecomposition, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pumpline.llm.whitening import leading_eigenvectors, whiten


@pytest.mark.parametrize("width, count", [(5, 9), (12, 5), (200, 6), (300, 1)])
def test_eigenvectors_from_products_alone(width, count):
    rng = np.random.default_rng(width)
    turn = np.linalg.qr(rng.normal(size=(width, width)))[0]
    matrix = turn * np.sort(rng.exponential(size=width))[::-1] ** 2 @ turn.T
    values, vectors = leading_eigenvectors(lambda u: matrix @ u, width, count)
    want = np.linalg.eigvalsh(matrix)[::-1][:count]
    np.testing.assert_allclose(values, want, rtol=1e-11)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-11 * want[0])
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitening_matches_a_full_decomposition(spark):
    rng = np.random.default_rng(1)
    rows = [(k, row.tolist()) for k, row in enumerate(rng.normal(size=(500, 7)) @ rng.normal(size=(7, 7)))]
    rows += [(None, [1.0] * 7), rows[3], (600, [2.0, -1.0]), (601, [])]
    odd = [(700, None), (701, [1.0, None]), (702, [float("nan")] * 7), (703, [float("-inf")] * 7)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<double>, x int")
    whole = np.array([np.floor(64 * np.array(v + [0.0] * (7 - len(v)))) + 1_000_000 for _, v in rows])
    n, off = len(rows), whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(off.T @ off / n)
    values, axes = values[::-1], axes[:, ::-1]
    exact = ((n * whole.astype(int) - whole.astype(int).sum(axis=0)) ** 2).sum(axis=1)
    found = {}
    for r in whiten(table, components=4).collect():
        assert r.n == n and 0 <= r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        found.setdefault(r.component, []).append((str(r.vec_id), r.deviation, r.whitened))
    assert sorted(found) == [1, 2, 3, 4]
    for component, got in found.items():
        want = off @ axes[:, component - 1] / np.sqrt(values[component - 1])
        sign = np.sign(want[0] * next(w for i, _, w in got if i == "0"))
        want = sorted((str(i), int(d), w) for (i, _), d, w in zip(rows, exact, want, strict=True))
        got = sorted((i, d, sign * w) for i, d, w in got)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        np.testing.assert_allclose([g[2] for g in got], [w[2] for w in want], atol=1e-8)


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whiten(table).collect() == [] and whiten(table.limit(0)).collect() == []
    one_way = spark.createDataFrame([(1, [1.0, 2.0]), (2, [2.0, 3.0]), (3, [1e13, 1e13])], "vec_id long, embedding array<double>")
    assert {r.component for r in whiten(one_way).collect()} <= {1, 2}

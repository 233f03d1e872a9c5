"""Whitening against a dense eigendecomposition and exact arithmetic."""

from fractions import Fraction

import numpy as np

from obslayers.llm.whitening import fit_whitening, to_grid, whiten

SCHEMA = "vec_id long, embedding array<double>"


def _check(spark, rows, components=4):
    points = to_grid(spark.createDataFrame(rows, SCHEMA))
    model = fit_whitening(points, components)
    found = {r["key"]: r for r in whiten(points, model).collect()}
    usable = {k: v for k, v in rows if v is not None and all(c is not None and np.isfinite(c) for c in v)}
    dims = max(map(len, usable.values()))
    grid = {k: [int(np.floor(256 * c)) for c in v] + [0] * (dims - len(v)) for k, v in usable.items()}
    assert found.keys() == grid.keys()
    fit = sorted(set(map(tuple, grid.values())))
    sums = [sum(column) for column in zip(*fit)]
    assert (model.n, model.sums) == (len(fit), sums)
    for key, x in grid.items():
        assert found[key]["deviation"] == sum((len(fit) * c - s) ** 2 for c, s in zip(x, sums))
    centred = np.array([[float(c - Fraction(s, len(fit))) for c, s in zip(x, sums)] for x in fit])
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = len(model.variances)
    np.testing.assert_allclose(model.variances, values[:kept], rtol=1e-9)
    np.testing.assert_allclose(model.explained, values[:kept] / values.sum(), rtol=1e-9)
    np.testing.assert_allclose(np.abs((model.components * vectors[:, :kept]).sum(axis=0)), 1, atol=1e-9)
    assert model.identity_error < 1e-9
    for key, x in grid.items():
        centre = np.array([float(c - Fraction(s, len(fit))) for c, s in zip(x, sums)])
        np.testing.assert_allclose(found[key]["whitened"], centre @ model.components / np.sqrt(model.variances))
    return model


def test_whitening_of_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * [9, 5, 3, 2, 1, .5]).tolist()) for i in range(300)]
    rows += [(300 + i, rows[0][1]) for i in range(150)]
    rows += [(500, None), (501, [1.0, None] * 3), (502, [float("nan")] * 6), (503, [float("-inf")] * 6), (504, [-0.0] * 6),
             (505, [1.0, 2.0])]
    assert _check(spark, rows).components.shape == (6, 4)


def test_dependent_constant_and_huge_dimensions(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(200):
        a, b = rng.integers(-50, 50, 2).tolist()
        rows.append((i, [float(a), float(b), float(a), 7.0, float(a + b)]))
    assert len(_check(spark, rows).variances) == 2
    assert len(_check(spark, [(1, [1e14, 2.0]), (2, [-3e14, 2.0]), (3, [5e13, 2.0])]).variances) == 1


def test_too_little_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        points = to_grid(spark.createDataFrame(rows, SCHEMA))
        model = fit_whitening(points)
        assert len(model.variances) == 0
        assert all(r["whitened"] == [] for r in whiten(points, model).collect())

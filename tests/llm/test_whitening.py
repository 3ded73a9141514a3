"""Whitened embeddings against plain numpy."""

import numpy as np
import pytest

from billflow.llm.whitening import fit_whitening, plane_products, whiten


@pytest.mark.parametrize("largest, rows, columns", [(1, 1, 1), (100, 130, 5), (1 << 40, 70, 3)])
def test_products_of_bit_planes_are_exact(largest, rows, columns):
    values = np.random.default_rng(1).integers(0, largest + 1, (rows, columns))
    assert (plane_products(values) == values.T.astype(object) @ values.astype(object)).all()


def frame_of(spark, vectors, odd=()):
    rows = [(i, v, "x", 1.0) for i, v in [*enumerate(v.tolist() for v in vectors), *odd]]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, values string, total double")


def test_components_equal_those_of_the_covariance_matrix(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) - 3
    vectors[250:] = vectors[0]  # copies, which count once
    odd = [(900, None), (901, []), (902, [float("nan")] * 6), (903, [None] + [1.0] * 5), (904, [float("inf")] * 6),
           (905, [1.0, 2.0]), (906, [1e300] * 6)]
    frame = frame_of(spark, vectors, odd)
    model = fit_whitening(frame, components=4)
    x = np.floor(64 * vectors).astype(np.int64)
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    assert (model.n, model.sums) == (len(distinct), distinct.sum(0).tolist()) and model.identity_error < 1e-9
    rows = {r.vec_id: r for r in whiten(frame, model).collect()}
    assert set(rows) == set(range(300))
    assert [rows[i].deviation for i in range(300)] == ((model.n * x - distinct.sum(0)) ** 2).sum(1).tolist()
    want = (x - distinct.mean(0)) @ axes / np.sqrt(values)
    got = np.array([rows[i].whitened for i in range(300)])
    assert np.allclose(np.abs(got), np.abs(want)) and np.allclose(model.explained, values / np.trace(np.cov(distinct.T, bias=True)))


def test_dimensions_without_variance_and_tables_without_vectors(spark):
    same = frame_of(spark, np.ones((3, 2)))
    model = fit_whitening(same)
    assert [tuple(r) for r in whiten(same, model).select("deviation", "whitened").collect()] == [(0, [0.0, 0.0])] * 3
    assert model.explained == [0.0, 0.0] and model.identity_error == 1
    nothing = same.where("false")
    assert whiten(same, fit_whitening(nothing)).count() == whiten(nothing, model).count() == 0

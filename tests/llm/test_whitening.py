"""Whitening against numpy's covariances in floating point, and exact sums against Python integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from orderlens.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, id int, vector string"


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    for rows, high in ((1, 3), (64, 1000), (200, 1 << 40)):
        vectors = rng.integers(-high, high, (rows, 5))
        sums, products = whitening.cross_products(vectors)
        exact = vectors.astype(object)
        assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(2)
    mixed = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 5).astype("f4")
    rows = [(n, x, 1, "clash") for n, x in enumerate([*mixed.tolist(), *[mixed[0].tolist()] * 100])]
    odd = [(-1, None, 1, "clash"), (-2, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, "clash"), (-3, [float("nan")] * 6, 1, "clash"),
           (-4, [float("inf")] + [0.0] * 5, 1, "clash"), (None, mixed[1].tolist(), None, None)]
    table = spark.createDataFrame(rows + odd, COLUMNS)
    fitted = whitening.learn(table, components=4)
    found = {row["vec_id"]: row for row in whitening.with_whitened(table, fitted).collect()}
    assert set(found) == {None, *range(400)}

    whole = np.floor(64 * mixed.astype("f8"))
    distinct = np.unique(whole, axis=0)
    variances, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (whole - distinct.mean(axis=0)) @ directions[:, :1:-1] / np.sqrt(variances[:1:-1])
    got = np.array([found[n]["whitened"] for n in range(300)])
    assert fitted.n == len(distinct) and fitted.identity_error < 1e-9
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-7)
    assert np.allclose(fitted.explained, variances[:1:-1] / variances.sum())
    n, sums = len(distinct), distinct.sum(axis=0).astype(int).tolist()
    assert [int(found[5]["deviation"])] == [sum((n * int(x) - s) ** 2 for x, s in zip(whole[5], sums))]
    assert found[None]["whitened"] == found[1]["whitened"] and found[399]["whitened"] == found[0]["whitened"]


def test_too_few_vectors(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert whitening.with_whitened(nothing, whitening.learn(nothing)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (2, [1.0, 2.0], 1, "")], COLUMNS)
    assert [row["whitened"] for row in whitening.with_whitened(same, whitening.learn(same)).collect()] == [[], []]


def test_shorter_vectors_go_on_with_zeros():
    batch = pa.RecordBatch.from_pydict({"x": pa.array([[0.5, 0.0], [0.5], [], [-1.0]], pa.list_(pa.float32()))})
    at, vectors = whitening.integer_vectors(batch, "x", 64)
    assert at.tolist() == [0, 1, 2, 3] and vectors[0] == vectors[1]
    assert whitening.matrix(vectors, 2).tolist() == [[32, 0], [32, 0], [0, 0], [-64, 0]]

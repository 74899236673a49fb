"""Whitened components agree with numpy's eigenvectors, and odd vectors are handled."""

from __future__ import annotations

import numpy as np
import pytest

from lexitally.llm.whitening import pivoted_cholesky, right_angled, whitened, whitened_embeddings
from lexitally.llm.workspace import Workspace

NAN, INF = float("nan"), float("inf")


def check(rows, vectors, components=4):
    """Compare result ``rows`` with eigenvectors of all different ``vectors`` (by id)."""
    x = {i: np.floor(256 * np.float64(np.float32(v))).astype(np.int64) for i, v in vectors.items()}
    fit = np.unique(np.stack(list(x.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    centred = fit - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in x for c in range(1, components + 1)}
    sign = {}
    for r in rows:
        c = r.component - 1
        assert (r.n, r.deviation) == (n, sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[r.vec_id], total)))
        assert r.explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert 0 <= r.identity_error < 1e-9
        expected = (x[r.vec_id] - total / n) @ axes[:, c] / np.sqrt(values[c])
        if abs(expected) > 1e-3:
            sign.setdefault(c, np.sign(expected * r.whitened))
        assert r.whitened == pytest.approx(sign.get(c, 1) * expected, abs=1e-7)


def test_factor_and_rotation():
    pick = np.random.default_rng(3)
    for size, rank in ((1, 1), (7, 7), (8, 3), (33, 20)):
        a = pick.normal(size=(size, rank)) * 10.0 ** pick.integers(-3, 3, rank)
        factor = pivoted_cholesky(a @ a.T)
        assert np.allclose(factor @ factor.T, a @ a.T, rtol=1e-12, atol=1e-9)
        turned = right_angled(factor)
        lengths = (turned ** 2).sum(0)
        assert np.allclose(lengths, np.linalg.eigvalsh(a @ a.T)[::-1][:len(lengths)], rtol=1e-9, atol=1e-9)
        assert np.allclose(turned @ turned.T, a @ a.T, rtol=1e-12, atol=1e-9)
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


def test_copies_and_unusable_vectors(spark):
    pick = np.random.default_rng(4)
    vectors = {i: pick.normal(size=6).round(3).tolist() for i in range(60)}
    vectors |= {100 + i: vectors[1] for i in range(40)}  # copies count once
    odd = [(200, None), (201, []), (202, [None] + [1.0] * 5), (203, [NAN] * 6), (204, [1.0] * 5 + [-INF])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>").repartition(5)
    check(whitened(table, Workspace(spark, "test")).collect(), vectors)


def test_fewer_components_than_wanted(spark):
    def run(vectors):
        table = spark.createDataFrame(vectors, "vec_id bigint, embedding array<float>")
        return whitened(table, Workspace(spark, "test")).collect()

    line = run([(1, [0.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [0.5, 1.0])])
    assert sorted((r.vec_id, r.component, round(r.whitened ** 2, 9)) for r in line) == [
        (1, 1, 1.5), (2, 1, 1.5), (2, 1, 1.5), (3, 1, 0)]
    assert run([]) == run([(1, [1.0, 2.0])]) == run([(1, [3.0]), (2, [3.0])]) == run([(1, None)]) == []
    with pytest.raises(ValueError, match="equally long"):
        run([(1, [1.0]), (2, [1.0, 2.0])])
    far = run([(1, [3e9, 0.0]), (2, [-3e9, 1.0]), (3, [0.0, 0.0])])
    assert {r.deviation is None for r in far if r.vec_id != 3} == {True}


def test_embeddings(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    vectors = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    check(whitened_embeddings(spark, folder).collect(), vectors)

"""Whitening of embeddings against a dense solver and exact integers."""

from __future__ import annotations

import numpy as np
import pytest

from shopframe.llm.whitening import eigenvectors, whitened

SCHEMA = "embedding array<double>, label string, vec_id long, x int"


def symmetric(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))
    return q * np.array(values, float) @ q.T


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 1], [5, 5, 5, 2, 2, 1], [4, 4 + 1e-9, 4 - 1e-9, 1, 0, 0], [3], [2, 1], [0, 0, 0], [1e12, 1, 1e-6, 0],
    list(range(40, 0, -1)), [1] * 12])
@pytest.mark.parametrize("shape", ["dense", "diagonal"])
def test_eigenvectors(values, shape):
    a = symmetric(values) if shape == "dense" else np.diag(np.array(values, float))
    count = min(6, len(a))
    found, vectors = eigenvectors(a, count)
    scale = max(values) or 1
    assert np.allclose(found, sorted(values, reverse=True)[:count], atol=1e-13 * scale * len(a))
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12
    assert np.abs(a @ vectors - vectors * found).max() < 1e-12 * scale * len(a)


def test_whitening_matches_a_dense_solver(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).round(3).tolist()
    vectors += [vectors[0]] * 200                       # copies weigh nothing
    rows = [(v, "x", i, i) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [1e300] * 6]
    rows += [(v, None, 1000 + i, None) for i, v in enumerate(odd)] + [(vectors[5], None, 5, None), (vectors[5], None, None, None)]
    found = whitened(spark.createDataFrame(rows, SCHEMA), 4).toPandas()

    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 4 * 502 and set(found.n) == {n} and found.identity_error.max() < 1e-9
    assert found.vec_id.isna().sum() == 4 and (found.vec_id == 5).sum() == 8
    for k in range(4):
        part = found[(found.component == k + 1) & found.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id")
        want = (x - sums / n) @ directions[:, k] / np.sqrt(values[k])
        sign = np.sign(want[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened * sign, want, atol=1e-8)
        assert np.allclose(part.explained, values[k] / values.sum())
        assert part.deviation.tolist() == [int(sum((n * int(c) - int(s))**2 for c, s in zip(row, sums))) for row in x]


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    result = whitened(spark.createDataFrame([(v, None, 1, None) for v in vectors], SCHEMA))
    assert result.columns[0] == "vec_id" and result.count() == 0


def test_components_without_variance_are_left_out(spark):
    result = whitened(spark.createDataFrame([([float(i), 1.0, 2.0 * i], None, i, None) for i in range(5)], SCHEMA)).toPandas()
    assert set(result.component) == {1} and np.allclose(result.explained, 1)

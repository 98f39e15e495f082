import math

import numpy as np
import pytest

from murmur.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def found(spark, rows, count=32):
    out = {}
    for r in whitening.whitened(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA), count).collect():
        out.setdefault(r.vec_id, []).append(tuple(r)[1:])
    return {vec_id: sorted(parts, key=lambda p: p[0]) for vec_id, parts in out.items()}


def check(result, rows, count=32):
    ids = [vec_id for vec_id, _ in rows]
    x = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = (x - total / n).astype(np.longdouble)
    covariance = (centred.T @ centred / n).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
    assert sorted(result) == sorted(ids)
    z = np.array([[part[3] for part in result[i]] for i in ids])
    assert [part[0] for part in result[ids[0]]] == list(range(1, z.shape[1] + 1))
    assert np.abs(z.T @ z / n - np.eye(z.shape[1])).max() < 1e-9
    for i, row in zip(ids, x):
        for component, size, deviation, _, explained, error in result[i]:
            assert (size, deviation) == (n, sum((n * int(a) - int(b)) ** 2 for a, b in zip(row, total)))
            assert explained == pytest.approx(values[component - 1] / np.trace(covariance), rel=1e-9)
            assert error < 1e-9
    return z, (centred.astype(float) @ vectors) / np.sqrt(np.maximum(values, 1e-300))


def test_components_match_a_direct_solve(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((500, 40)) * np.linspace(3, 0.2, 40) + 50
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    z, want = check(found(spark, rows, 12), rows, 12)
    signs = np.sign((z * want).sum(axis=0))
    assert np.abs(z * signs - want).max() < 1e-6


def test_odd_vectors_take_no_part(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((30, 4)))] + [(30, [0.0] * 4)]
    odd = [(90, None), (91, []), (92, [1.0, None, 2.0, 3.0]), (93, [math.nan] * 4), (94, [math.inf, 0.0, 0.0, 0.0]), (95, [1.0, 2.0]), (96, [1e30] * 4)]
    check(found(spark, rows + odd), rows)


def test_no_variance(spark):
    assert found(spark, []) == {} and found(spark, [(1, None)]) == {}
    assert found(spark, [(1, [1.0, 2.0])]) == {} and found(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == {}
    rows = [(1, [1.0, 2.0, 0.0]), (2, [2.0, 2.0, 0.0]), (3, [5.0, 2.0, 0.0])]
    assert [len(parts) for parts in found(spark, rows).values()] == [1, 1, 1]


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 2, 1], [3, 3 + 1e-13, 3 - 1e-9, 1e-3, 1e-3, 0], [1] * 6, [1e6, 1, 1e-3, 1e-4, 0, 0]])
def test_equal_and_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(3).standard_normal((6, 6)))[0]
    matrix = (turn * np.array(values, float)) @ turn.T
    spectrum = whitening.leading_spectrum((matrix + matrix.T) / 2, 5)
    positive = sorted((v for v in values if v > 0), reverse=True)[:5]
    assert spectrum.values == pytest.approx(positive, abs=1e-14 * max(values) * 10)
    assert np.abs(spectrum.vectors.T @ spectrum.vectors - np.eye(len(positive))).max() < 1e-12
    assert np.abs(matrix @ spectrum.vectors - spectrum.vectors * spectrum.values).max() < 1e-13 * max(values) * 10

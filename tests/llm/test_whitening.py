import numpy as np
import pytest

from quadframe.llm.symmetric_eigen import leading_eigenvectors
from quadframe.llm.whitening import fit_whitening, whiten


def matrices():
    random = np.random.default_rng(3)
    a = random.normal(size=(40, 40))
    yield a @ a.T
    yield np.eye(7)
    yield np.diag([3.0, 3.0, 3.0, 0.0, 5.0])
    yield np.kron(np.eye(4), np.array([[2.0, 1.0], [1.0, 2.0]]))
    yield np.ones((6, 6)) * 1e-9
    yield np.zeros((3, 3))
    yield np.array([[4.0]])
    yield np.array([[1.0, 2.0], [2.0, -5.0]])
    q = np.linalg.qr(random.normal(size=(20, 20)))[0]
    yield q * np.r_[np.full(10, 1.0), np.full(5, 1 + 1e-13), np.geomspace(1e-12, 1e-1, 5)] @ q.T


@pytest.mark.parametrize("matrix", list(matrices()))
def test_leading_vectors_are_eigenvectors(matrix):
    for n in (1, 3, len(matrix)):
        values, vectors = leading_eigenvectors(matrix, n)
        size = np.abs(matrix).max() or 1
        n = min(n, len(matrix))
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:n], atol=1e-13 * size, rtol=1e-12)
        assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * size * len(matrix)


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id LONG, embedding ARRAY<FLOAT>, deviation STRING")


def test_every_usable_row_is_whitened(spark):
    random = np.random.default_rng(8)
    spread = random.normal(size=(6, 6))
    rows = [(i, (random.normal(size=6) @ spread + 3).tolist()) for i in range(400)]
    rows += [rows[0], (None, rows[1][1]), (900, None), (901, []), (902, [1.0] * 5), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0]),
             (904, [float("nan")] * 6), (905, [float("inf")] + [0.0] * 5)]
    table = vectors(spark, rows).repartition(3)
    fit = fit_whitening(table, 4)
    found = whiten(table, fit).collect()
    x = np.floor(64 * np.array([v for _, v in rows[:402]], np.float32).astype(float)).astype(int) + 1_000_000
    n, sums, away = len(x), x.sum(0), x - x.mean(0)
    values, columns = np.linalg.eigh(away.T @ away / n)
    assert fit.n == n == len(found) and fit.identity_error < 1e-9
    assert np.allclose(fit.explained, values[::-1][:4] / values.sum())
    by_id = {r["vec_id"]: r for r in found}
    whitened = np.array([by_id[i]["whitened"] for i in range(400)])
    wanted = (away @ columns[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))[:400]
    assert np.allclose(np.abs(whitened), np.abs(wanted), atol=1e-8)
    assert np.allclose((whitened * np.sign(whitened[0])), wanted * np.sign(wanted[0]), atol=1e-8)
    for i in range(400):
        assert by_id[i]["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))


def test_tables_without_any_spread(spark):
    empty = vectors(spark, [])
    assert fit_whitening(empty) is None and whiten(empty, None).collect() == []
    same = vectors(spark, [(1, [2.0, 3.0]), (2, [2.0, 3.0])])
    fit = fit_whitening(same)
    assert fit.explained == [] and [r["whitened"] for r in whiten(same, fit).collect()] == [[], []]


def test_a_deviation_over_64_bits_is_null(spark):
    far = vectors(spark, [(1, [1e12, 0.0]), (2, [-1e12, 0.0]), (3, [0.0, 1.0])])
    found = {r["vec_id"]: r["deviation"] for r in whiten(far, fit_whitening(far)).collect()}
    assert found[1] is None and found[3] is not None

"""The leading eigenvalues and eigenvectors of a symmetric matrix that fits in memory.

Householder reflections make the matrix tridiagonal. Sturm counts say how many
eigenvalues lie below a number, so bisection closes in on each leading one.
Inverse iteration gives the vectors; those of close eigenvalues are made
orthogonal again after every step, for they would all lean towards one another.
"""

from __future__ import annotations

import numpy as np

_CLOSE = 1e-3  # eigenvalues nearer than this share of the largest are a cluster


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections."""
    a, mirrors = np.array(matrix, float), []
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        end = -np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror[0] -= end
        mirror /= np.linalg.norm(mirror) or 1
        rest = a[k + 1:, k + 1:]
        image = rest @ mirror
        image -= (mirror @ image) * mirror
        rest -= 2 * (np.outer(mirror, image) + np.outer(image, mirror))
        a[k + 1, k] = end
        mirrors.append(mirror)
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy(), mirrors


def _below(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie below each number: the negative terms of the Sturm sequence."""
    least = np.finfo(float).tiny * max(1, (beside ** 2).max(initial=0))
    negative, term = np.zeros(len(at), int), np.ones(len(at))
    for d, b in zip(diagonal, np.r_[0, beside]):
        term = d - at - b * b / term
        term[np.abs(term) < least] = -least
        negative += term < 0
    return negative


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` largest, falling, each to the last bits of the largest."""
    reach = np.abs(np.r_[beside, 0]) + np.abs(np.r_[0, beside])
    low, high = np.full(n, (diagonal - reach).min()), np.full(n, (diagonal + reach).max())
    high += np.spacing(np.abs(high)) * 4
    wanted = len(diagonal) - np.arange(n)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low < np.finfo(float).eps * np.abs(high).max() / 4)).all():
            return middle
        beyond = _below(diagonal, beside, middle) >= wanted
        low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)


def _solve(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves (T - shift) x = right for each shift and its column, by elimination with row exchanges.
    The entries of T are of size 1."""
    n, least = len(diagonal), np.finfo(float).eps
    upper, x = np.zeros((n, 3, len(shifts))), right.copy()
    row = np.stack([diagonal[0] - shifts, np.full(len(shifts), beside[0] if n > 1 else 0.0), np.zeros(len(shifts))])
    for i in range(n - 1):
        below = np.stack([np.full(len(shifts), beside[i]), diagonal[i + 1] - shifts,
                          np.full(len(shifts), beside[i + 1] if i + 2 < n else 0.0)])
        swap = np.abs(below[0]) > np.abs(row[0])
        row, below = np.where(swap, below, row), np.where(swap, row, below)
        x[i], x[i + 1] = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        row[0] = np.where(np.abs(row[0]) < least, least, row[0])
        factor = below[0] / row[0]
        upper[i] = row
        x[i + 1] -= factor * x[i]
        row = np.stack([below[1] - factor * row[1], below[2] - factor * row[2], np.zeros(len(shifts))])
    upper[-1] = row
    upper[-1, 0] = np.where(np.abs(row[0]) < least, least, row[0])
    for i in reversed(range(n)):
        for k in (1, 2):
            if i + k < n:
                x[i] -= upper[i, k] * x[i + k]
        x[i] /= upper[i, 0]
    return x


def leading_eigenvectors(matrix: np.ndarray, n: int, steps: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    scale = np.abs(matrix).max(initial=0) or 1.0
    diagonal, beside, mirrors = tridiagonal(matrix / scale)
    n = min(n, len(diagonal))
    if not n:
        return np.empty(0), np.empty((len(diagonal), 0))
    values = leading_eigenvalues(diagonal, beside, n)
    clusters = np.split(np.arange(n), np.flatnonzero(-np.diff(values) > _CLOSE * np.abs(values).max()) + 1)
    vectors = np.random.default_rng(1).uniform(-1, 1, (len(diagonal), n))
    for _ in range(steps):
        vectors = _solve(diagonal, beside, values, vectors)
        vectors /= np.linalg.norm(vectors, axis=0)
        for cluster in clusters:
            for place, i in enumerate(cluster):
                for _ in range(2):  # once more for what the first time left over
                    earlier = vectors[:, cluster[:place]]
                    vectors[:, i] -= earlier @ (earlier.T @ vectors[:, i])
                    vectors[:, i] /= np.linalg.norm(vectors[:, i])
    for k, mirror in reversed(list(enumerate(mirrors))):
        vectors[k + 1:] -= 2 * np.outer(mirror, mirror @ vectors[k + 1:])
    return values * scale, vectors

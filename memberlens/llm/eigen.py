"""The leading eigenvectors of a symmetric matrix by contour integration.

Counts of eigenvalues above a shift (inertia) bound the wanted ones in intervals with clear gaps
around them. For each interval, solves with complex shifts on a circle around it project random
vectors onto its eigenvectors, and a small eigenproblem in that subspace (Rayleigh-Ritz) extracts
them. An interval is done only if it has given as many as the inertia count says.
"""

from __future__ import annotations

import numpy as np

NODES = 12
GROUP = 8  # eigenvalues in one interval, unless they are too close to part


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the inertia of ``a`` at every shift."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not (size := np.linalg.norm(v)):
            continue
        v /= size
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy()


def count_above(bands: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues are greater than ``shift``: the positive pivots of the shifted matrix."""
    diagonal, off = bands
    positive, pivot = 0, np.inf
    for d, e in zip(diagonal.tolist(), [0.0, *off.tolist()]):
        pivot = d - shift - e * e / pivot
        pivot = pivot or -1e-300
        positive += pivot > 0
    return positive


def locate(bands: tuple[np.ndarray, np.ndarray], number: int, low: float, high: float) -> float:
    """The eigenvalue that has ``number`` - 1 greater ones, by halving."""
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if count_above(bands, middle) >= number else (low, middle)
    return (low + high) / 2


def intervals(values: list[float], k: int, close: float) -> list[tuple[float, float]]:
    """Intervals around the first ``k`` falling ``values``, with ends midway in the widest gaps.

    Values nearer than ``close`` are never parted, so the last interval may hold a few more than asked for.
    """
    while k < len(values) and values[k - 1] - values[k] <= close:
        k += 1
    floor = values[k] if k < len(values) else values[k - 1] - values[0] - close

    def part(first: int, end: int) -> list[tuple[int, int]]:
        gaps = [(values[i - 1] - values[i], i) for i in range(first + 1, end)]
        if end - first <= GROUP or max(gaps)[0] <= close:
            return [(first, end)]
        cut = max(gaps)[1]
        return part(first, cut) + part(cut, end)

    around = [2 * values[0] - floor, *values[:k], floor]
    return [((around[end] + around[end + 1]) / 2, (around[first] + around[first + 1]) / 2) for first, end in part(0, k)]


def interval_vectors(a: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Orthonormal eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``."""
    centre, radius, size = (low + high) / 2, (high - low) / 2, min(len(a), 2 * count + 4)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = radius * np.exp(0.5j * np.pi * (points + 1))
    vectors = np.random.default_rng(0).standard_normal((len(a), size))
    best, error = vectors, np.inf
    for _ in range(100):
        projected = sum(
            w / 2 * (turn * np.linalg.solve((centre + turn) * np.eye(len(a)) - a, vectors)).real for turn, w in zip(turns, weights)
        )
        basis = np.linalg.qr(projected)[0]
        values, inner = np.linalg.eigh(basis.T @ a @ basis)
        vectors = basis @ inner
        errors = np.linalg.norm(a @ vectors - vectors * values, axis=0)
        inside = np.flatnonzero((values > low) & (values < high))
        inside = inside[np.argsort(errors[inside])][:count]  # random directions may have a value there too
        if len(inside) == count:
            now = errors[inside].max(initial=0)
            if now >= error / 2 and error < 1e-11:  # no longer gets better
                return best
            best, error = vectors[:, inside], now
    raise RuntimeError(f"no {count} eigenvectors found between {low} and {high}")


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues, falling, and their unit eigenvectors as columns.

    ``a`` is symmetric and has no negative eigenvalues. Those that are zero but for rounding are left out.
    """
    scale = float(np.trace(a)) if len(a) else 0.0
    if scale <= 0:
        return np.empty(0), np.empty((len(a), 0))
    a = a / scale
    noise = 4 * len(a) * np.finfo(float).eps
    bands = tridiagonal(a)
    k = min(k, count_above(bands, noise))
    values = [locate(bands, i + 1, -noise, 1 + noise) for i in range(len(a) if len(a) <= k + GROUP else k + GROUP)]
    parts = [interval_vectors(a, low, high, count_above(bands, low) - count_above(bands, high)) for low, high in intervals(values, k, 1e-9)]
    basis = np.linalg.qr(np.hstack(parts))[0]
    found, inner = np.linalg.eigh(basis.T @ a @ basis)
    order = np.argsort(-found)[:k]
    return found[order] * scale, basis @ inner[:, order]

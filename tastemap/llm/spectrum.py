"""Eigenvalues and eigenvectors that follow a growing set of vectors by rank-one updates.

Adding ``weight * v v'`` to a matrix with known eigenpairs moves each eigenvalue up to a root of one
secular equation between its old place and the next.  Directions that the update hardly touches, and
all but one of equal eigenvalues, keep their pairs (deflation).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EPS = np.finfo(float).eps
# Far more than the steps that any root takes; bisection guards each of them.
MAX_STEPS = 80


class Spectrum(NamedTuple):
    """Count, exact sums, and eigenpairs (rising) of the centred scatter of some integer vectors."""

    n: int
    sums: tuple[int, ...]
    values: np.ndarray
    vectors: np.ndarray

    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def _roots(d: np.ndarray, s: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(s / (d - x)), and the exact differences d[j] - root[i].

    Each root is held as its distance from the nearer pole, so that close ones stay apart.
    """
    k = len(d)
    row = np.arange(k)
    gap = np.append(np.diff(d), s.sum())
    apart = d[None, :] - d[:, None]
    left = 1 + (s / (apart - gap[:, None] / 2)).sum(1) >= 0
    left[-1] = True
    origin = np.where(left, row, np.minimum(row + 1, k - 1))
    poles = d[None, :] - d[origin][:, None]
    near, far = poles[row, row], np.append(poles[row[:-1], row[:-1] + 1], gap[-1])
    low = np.where(left, 0.0, -gap / 2)
    high = np.where(left, gap / 2, 0.0)
    high[-1] = gap[-1]
    at = (low + high) / 2
    before = row[None, :] <= row[:, None]
    for _ in range(MAX_STEPS):
        t = poles - at[:, None]
        part = s / t
        f = 1 + part.sum(1)
        low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
        slopes = part / t
        psi = np.where(before, slopes, 0).sum(1)
        phi = slopes.sum(1) - psi
        # The curve with the two nearest poles that has the same value and slopes here.
        a, b = near - at, far - at
        c = f - a * psi - b * phi
        p = (a + b) * f - a * b * (psi + phi)
        q = a * b * f
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            moved = at + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        moved = np.where((moved >= low) & (moved <= high), moved, (low + high) / 2)
        done = np.abs(moved - at) <= 16 * EPS * np.abs(moved)
        at = moved
        if done.all():
            break
    return d[origin] + at, poles - at[:, None]


def add(values: np.ndarray, vectors: np.ndarray, weight: float, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs, rising, of ``vectors diag(values) vectors' + weight v v'``."""
    length = np.linalg.norm(v)
    if weight * length == 0:
        return values, vectors
    z = vectors.T @ v
    rest = v - vectors @ z
    rest -= vectors @ (vectors.T @ rest)
    outside = np.linalg.norm(rest)
    if outside > 1e-12 * length and len(values) < len(v):
        values, z = np.append(0.0, values), np.append(outside, z)
        vectors = np.column_stack([rest / outside, vectors])
    least = 8 * EPS * max(values[-1], weight * (z @ z))
    close = np.flatnonzero(np.diff(values) <= least)
    if len(close):
        vectors = vectors.copy()
    for i in close:
        if size := np.hypot(z[i], z[i + 1]):
            c, s = z[i + 1] / size, z[i] / size
            vectors[:, i], vectors[:, i + 1] = c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]
            z[i], z[i + 1] = 0.0, size
    live = weight * np.abs(z) * np.linalg.norm(z) > least
    if not live.any():
        return values, vectors
    d, w = values[live], z[live]
    moved, t = _roots(d, weight * w * w)
    # The update for which these roots are exact; its eigenvectors are orthogonal to rounding.
    ratio = -t / (d[:, None] - d[None, :] + np.eye(len(d)))
    w = np.copysign(np.sqrt(np.abs(ratio.prod(0))), w)
    turn = (w / t).T
    turn /= np.linalg.norm(turn, axis=0)
    values, vectors = values.copy(), vectors.copy()
    values[live], vectors[:, live] = moved, vectors[:, live] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def merge(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of both sets: b's eigenpairs and the way between the means, added one by one."""
    values, vectors = a.values, a.vectors
    for value, direction in zip(b.values, b.vectors.T):
        values, vectors = add(values, vectors, max(value, 0.0), direction)
    values, vectors = add(values, vectors, a.n * b.n / (a.n + b.n), b.mean() - a.mean())
    return Spectrum(a.n + b.n, tuple(x + y for x, y in zip(a.sums, b.sums)), values, vectors)


def exact_sums(x: np.ndarray) -> tuple[int, ...]:
    """Column sums of 64-bit integers that can't overflow."""
    high, low = (x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0)
    return tuple((int(h) << 32) + int(l) for h, l in zip(high, low))


def spectrum_of(x: np.ndarray) -> Spectrum:
    """Spectrum of the rows of ``x``.

    The rows of a triangular factor have the same scatter as the centred rows themselves, so a block
    of any height costs at most one update for each dimension.
    """
    n, d = x.shape
    found = Spectrum(n, exact_sums(x), np.zeros(0), np.zeros((d, 0)))
    values, vectors = found.values, found.vectors
    for row in np.linalg.qr(x - found.mean(), mode="r"):
        values, vectors = add(values, vectors, 1.0, row)
    return found._replace(values=values, vectors=vectors)

"""Eigendecompositions kept up to date by rank-one updates, many matrices at a time.

The eigenvalues of `D + z zᵀ`, with `D` diagonal, are the roots of the secular equation `1 + sum(z² / (D - x)) = 0`, one
between any two entries of `D`. Entries with a vanishing part of `z` are deflated: they stay as they are. So are all but one
of equal entries, after their directions have been turned so that one of them takes the whole update.
"""

from __future__ import annotations

import numpy as np

#: Part of a matrix's size below which differences are rounding errors.
TINY = 1e-14
#: Steps to a root at most. Most are exact after five; bisection takes over where a step leaves the interval.
MOST_STEPS = 80
#: Value of the secular function, against the size of its terms, from which one more step is exact.
NEAR = 1e-7


def _turned(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, tiny: np.ndarray) -> None:
    """Turn the directions of equal eigenvalues so that `z` touches only the last of them; changes `vectors` and `z`."""
    for k in np.flatnonzero(((np.diff(values) <= tiny) & (z[:, :-1] != 0)).any(0)).tolist():
        at = np.flatnonzero((values[:, k + 1] - values[:, k] <= tiny[:, 0]) & (z[:, k] != 0))
        a, b = z[at, k], z[at, k + 1]
        size = np.hypot(a, b)
        left, right = vectors[at, :, k], vectors[at, :, k + 1]
        vectors[at, :, k] = (b / size)[:, None] * left - (a / size)[:, None] * right
        vectors[at, :, k + 1] = (a / size)[:, None] * left + (b / size)[:, None] * right
        z[at, k], z[at, k + 1] = 0.0, size


def _roots(values: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry with a square above 0, the old eigenvalue next to its root and the distance from there."""
    matrices, d = values.shape
    live = squares > 0
    beyond = np.full((matrices, d + 1), np.inf)  # the next entry that takes part
    for k in range(d - 1, -1, -1):
        beyond[:, k] = np.where(live[:, k], values[:, k], beyond[:, k + 1])
    where, entry = np.nonzero(live)
    start, end = values[where, entry], beyond[where, entry + 1]
    last = np.isinf(end)
    gap = np.where(last, squares.sum(1)[where], end - start)
    upto = np.tri(d)[entry]

    def sums(rows: np.ndarray, origin: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, ...]:
        """Value of the secular function, slopes of its parts from entries up to the root's own and beyond, and size of its terms."""
        away = values[where[rows]]
        away -= origin[:, None]
        away -= shift[:, None]
        away[away == 0] = np.inf
        terms = squares[where[rows]] / away
        before, total = np.einsum("ij,ij->i", terms, upto[rows]), terms.sum(1)
        terms /= away
        below = np.einsum("ij,ij->i", terms, upto[rows])
        return 1 + total, below, terms.sum(1) - below, 1 + total - 2 * before

    # Distances are kept from the end of the interval that is nearer to the root, where they have no rounding error.
    rows = np.arange(len(where))
    left = last | (sums(rows, start, gap / 2)[0] >= 0)
    origin = np.where(left, start, end)
    low, high = np.where(left, 0.0, -gap / 2), np.where(left & ~last, gap / 2, np.where(last, gap, 0.0))
    near, far = start - origin, np.where(last, 1.0, end - origin)
    shift = (low + high) / 2
    for _ in range(MOST_STEPS):
        at, edge = shift[rows], last[rows]
        total, below, above, size = sums(rows, origin[rows], at)
        high[rows], low[rows] = np.where(total > 0, at, high[rows]), np.where(total > 0, low[rows], at)
        # Each part is replaced by one fraction with the same value and slope; the root of their sum is the next guess.
        a, b = near[rows] - at, np.where(edge, 1.0, far[rows] - at)
        with np.errstate(all="ignore"):
            flat = total - below * a - np.where(edge, 0.0, above * b)
            middle = (a + b) * total - a * b * (below + above)
            spread = np.sqrt(np.maximum(middle * middle - 4 * a * b * total * flat, 0))
            step = np.where(middle <= 0, (middle - spread) / (2 * flat), 2 * a * b * total / (middle + spread))
            guess = at + np.where(edge, a + below * a * a / flat, step)
        fits = (guess > low[rows]) & (guess < high[rows])
        close = np.abs(total) <= NEAR * size
        shift[rows] = np.where(fits, guess, np.where(close, at, (low[rows] + high[rows]) / 2))
        # A step squares the error, so it is the last one once the function is this close to 0.
        rows = rows[~close & (high[rows] - low[rows] > 4 * np.finfo(float).eps * np.abs(at))]
        if not len(rows):
            break
    origins, shifts = values.copy(), np.zeros_like(values)
    origins[where, entry], shifts[where, entry] = origin, shift
    return origins, shifts


def updated(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors of many symmetric matrices after adding `change changeᵀ` to each.

    `values` has a row for each matrix, `vectors` a matrix with one direction per column, `change` a vector.
    """
    lanes, d = values.shape
    vectors = vectors.copy()
    z = (change[:, None, :] @ vectors)[:, 0]
    size = np.maximum(values[:, -1:], (z * z).sum(1, keepdims=True))
    z[z * z <= TINY * TINY * size] = 0.0
    _turned(values, vectors, z, TINY * size)
    live = z != 0
    origin, shift = _roots(values, z * z)
    # away[m, i, k]: old eigenvalue i less new eigenvalue k.
    away = (values[:, :, None] - origin[:, None, :]) - shift[:, None, :]
    away[away == 0] = np.inf
    mixed = np.where(live[:, None, :], z[:, :, None] / away, np.eye(d))
    mixed /= np.sqrt((mixed * mixed).sum(1, keepdims=True))
    fresh = np.where(live, origin + shift, values)
    order = np.argsort(fresh, axis=1, kind="stable")
    return np.take_along_axis(fresh, order, 1), vectors @ np.take_along_axis(mixed, order[:, None, :], 2)

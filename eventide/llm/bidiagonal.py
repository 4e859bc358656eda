"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix bidiagonal, the differential
quotient-difference algorithm with shifts (dqds) finds every singular value to
high relative accuracy, and twisted factorisations of the shifted tridiagonal
product give the vectors.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vector v and value a for which (I - 2vv')x is (a, 0, ..., 0)."""
    size = np.abs(x).max(initial=0.0)
    if size == 0 or not np.abs(x[1:]).any():
        return np.zeros_like(x), x[0]
    v = x / size
    head = -np.copysign(np.sqrt(v @ v), v[0])
    v[0] -= head
    return v / np.sqrt(v @ v), head * size


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of r = U B V'."""
    r, n = r.copy(), len(r)
    right = np.eye(n)
    above = np.zeros(max(n - 1, 0))
    for i in range(n):
        v, r[i, i] = reflector(r[i:, i])
        r[i:, i + 1:] -= 2 * np.outer(v, v @ r[i:, i + 1:])
        if i < n - 1:
            v, above[i] = reflector(r[i, i + 1:])
            r[i + 1:, i + 1:] -= 2 * np.outer(r[i + 1:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(r).copy(), above, right


def dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """The next squares, all values less by ``shift``; None if it was far too large.

    If only the last square is negative, the shift was too large by about that.
    """
    new_q, new_e, d = [], [], q[0] - shift
    for e_i, next_q in zip(e, q[1:], strict=True):
        if d < 0:
            return None
        new_q.append(d + e_i)
        ratio = next_q / new_q[-1]
        new_e.append(e_i * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first."""
    todo, found = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)], []
    while todo:
        q, e, moved = todo.pop()
        while e:
            # An upper entry this small no longer changes any value.
            split = next((i for i in reversed(range(len(e))) if e[i] <= (8 * _EPS) ** 2 * (q[i] + moved)), None)
            if split is not None:
                todo.append((q[:split + 1], e[:split], moved))
                q, e = q[split + 1:], e[split + 1:]
                continue
            # The last two rows alone have a value just above the smallest of all.
            half = (q[-2] + e[-1] + q[-1]) / 2
            shift = q[-2] * q[-1] / (half + np.sqrt(max(half * half - q[-2] * q[-1], 0.0)))
            while (stepped := dqds_step(q, e, shift)) is None or stepped[0][-1] < 0:
                close = shift + stepped[0][-1] * (1 + 4 * _EPS) if stepped else shift / 4
                shift = close if close > _EPS * shift else 0.0
            (q, e), moved = stepped, moved + shift
        found.append(q[0] + moved)
    return np.sort(found)[::-1]


def twisted_vector(diagonal: np.ndarray, above: np.ndarray, value: float) -> np.ndarray:
    """The unit vector that B'B multiplies by ``value``.

    B'B - value I is factored from the top and from the bottom. The two meet in
    any row; where the least is left over, the factors give the vector.
    """
    q, e, beside = diagonal ** 2, above ** 2, diagonal[:-1] * above
    n, tiny = len(q), 4 * _EPS * value
    safe = lambda pivot: pivot if abs(pivot) > tiny else tiny
    lower, upper = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.full(n, q[-1] - value)
    for i in range(n - 1):
        pivot = safe(s[i] + q[i])
        lower[i], s[i + 1] = beside[i] / pivot, s[i] * (e[i] / pivot) - value
    for i in reversed(range(n - 1)):
        pivot = safe(p[i + 1] + e[i])
        upper[i], p[i] = beside[i] / pivot, p[i + 1] * (q[i] / pivot) - value
    at, z = int(np.argmin(np.abs(s + p + value))), np.zeros(n)
    z[at] = 1
    for i in reversed(range(at)):
        z[i] = -lower[i] * z[i + 1]
    for i in range(at, n - 1):
        z[i + 1] = -upper[i] * z[i]
    z /= np.abs(z).max()
    return z / np.sqrt(z @ z)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, for the first of the squared singular values.

    Where values are so close that one vector serves several, the later ones
    are found by inverse iteration at right angles to the earlier ones.
    """
    found, draws = np.zeros((len(diagonal), 0)), np.random.default_rng(0)

    def new_part(x: np.ndarray) -> np.ndarray:
        x = x - found @ (found.T @ x)
        return x - found @ (found.T @ x)
    for value in squares:
        x = new_part(twisted_vector(diagonal, above, value))
        if x @ x < 1 - 1e-12:
            b = np.diag(diagonal) + np.diag(above, 1)
            # Moved by some rounding errors, the matrix is never quite singular.
            near = b.T @ b - np.diag(value * (1 + _EPS * draws.uniform(8, 32, len(b))))
            x = draws.standard_normal(len(b))
            for _ in range(4):
                x = new_part(x)
                x = new_part(np.linalg.solve(near, x / np.sqrt(x @ x)))
        found = np.column_stack([found, x / np.sqrt(x @ x)])
    return found


def principal_directions(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest squared singular values of ``r`` that exceed rounding, and their right vectors."""
    diagonal, above, right = bidiagonalise(r)
    squares = squared_singular_values(diagonal, above)
    squares = squares[:most][squares[:most] > (64 * len(r) * _EPS) ** 2 * squares[0]]
    return squares, right @ right_vectors(diagonal, above, squares)

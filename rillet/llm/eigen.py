"""Leading eigenpairs of a symmetric matrix by contour integration (FEAST,
Polizzi 2009), one interval of eigenvalues at a time.

A circle around an interval is integrated numerically: at each node the shifted
matrix is solved against a block of vectors, and the sum of the solutions is
the projection of the block onto the eigenvectors inside. Rayleigh-Ritz takes
the eigenpairs out of the projected block. The inertia of the matrix, shifted
by the ends of the interval, says how many eigenvalues lie inside, so none can
be missed. The work is that of a few dense solves, on a matrix that has as many
rows as vectors have components.
"""

from __future__ import annotations

import numpy as np

#: Quadrature nodes on the upper half of a contour.
NODES = 12
MOST_ROUNDS = 60
#: An interval holds more eigenvalues than this only if they can't be told apart.
PER_INTERVAL = 32
PIVOT = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of `matrix` are greater than `shift`: the positive
    pivots of its symmetric elimination, with pivots of one or two rows."""
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        diagonal = np.abs(np.diag(left))
        i = int(diagonal.argmax())
        rest = np.abs(left - np.diag(np.diag(left)))
        p, q = np.unravel_index(int(rest.argmax()), rest.shape)
        if diagonal[i] == rest[p, q] == 0:
            return above
        rows = [i] if diagonal[i] >= PIVOT * rest[p, q] else [p, q]
        pivot = left[np.ix_(rows, rows)]
        above += int(pivot[0, 0] > 0) if len(rows) == 1 else 1
        others = np.delete(np.arange(len(left)), rows)
        side = left[np.ix_(others, rows)]
        left = left[np.ix_(others, others)] - side @ np.linalg.solve(pivot, side.T)
    return above


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` eigenvalues in (low, high], falling, and their unit
    eigenvectors as columns."""
    size = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (points + 1))
    solvers = [np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix) for turn in turns]
    block = np.random.default_rng(size).standard_normal((size, min(size, count + count // 2 + 4)))
    scale = np.abs(matrix).sum(axis=1).max()
    before = np.inf
    for _ in range(MOST_ROUNDS):
        projected = sum(w * (radius * turn * (solver @ block)).real for w, turn, solver in zip(weights, turns, solvers, strict=True))
        basis = np.linalg.qr(projected)[0]
        values, inside = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ inside
        found = np.argsort(np.abs(values - centre))[:count]
        error = np.linalg.norm(matrix @ block[:, found] - block[:, found] * values[found], axis=0).max(initial=0)
        if error <= 1e-15 * scale or (error <= 1e-12 * scale and error >= before / 2):
            order = found[np.argsort(-values[found])]
            return values[order], block[:, order]
        before = error
    raise ArithmeticError(f"the eigenvectors between {low} and {high} do not settle")


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a positive semidefinite matrix,
    falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding can't tell from zero are left out, so there may
    be fewer than `count`, and none for a matrix of zeros.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-9)
    zero = top * len(matrix) * 1e-14
    values, vectors = [np.zeros(0)], [np.zeros((len(matrix), 0))]
    wanted = min(count, eigenvalues_above(matrix, zero)) if top > 0 else 0
    done, high = 0, top
    while done < wanted:
        least = min(wanted, done + PER_INTERVAL)
        low, above, under = zero, eigenvalues_above(matrix, zero), high
        while above - done > PER_INTERVAL and under - low > 1e-10 * top:
            middle = (low + under) / 2
            inside = eigenvalues_above(matrix, middle)
            low, above, under = (middle, inside, under) if inside >= least else (low, above, middle)
        pairs = eigenpairs_between(matrix, low, high, above - done)
        if not ((pairs[0] > low) & (pairs[0] <= high)).all():
            raise ArithmeticError(f"{above - done} eigenvalues lie between {low} and {high}, others were found")
        values.append(pairs[0])
        vectors.append(pairs[1])
        done, high = above, low
    return np.concatenate(values)[:wanted], np.concatenate(vectors, axis=1)[:, :wanted]

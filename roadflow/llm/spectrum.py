"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The pivots of an LDL^T factorisation of A - sI have the signs of its
eigenvalues, so counting positive pivots tells how many eigenvalues of A lie
above s.  Halving intervals by such counts isolates each eigenvalue; Rayleigh
quotient iteration, which converges cubically, then finds it with its vector;
and two counts beside the result certify its number.
"""

from __future__ import annotations

import numpy as np

#: A diagonal entry serves as pivot if it is at least this part of the largest entry; this bounds the growth of the factors.
PIVOT_PART = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`.

    Pivots are the largest diagonal entries.  Where all of them are small beside
    an entry off the diagonal, a two by two block is taken out instead, which has
    one positive and one negative eigenvalue.
    """
    a, above = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        size = np.abs(a)
        top = int(np.argmax(size.diagonal()))
        p, q = divmod(int(np.argmax(size)), len(a))
        if size[p, q] == 0:
            break
        taken = [top] if size[top, top] >= PIVOT_PART * size[p, q] else [p, q]
        above += int(a[top, top] > 0) if len(taken) == 1 else 1
        rest = np.delete(np.arange(len(a)), taken)
        side = a[np.ix_(rest, taken)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(taken, taken)], side.T)
    return above


def _refined(matrix: np.ndarray, shift: float, found: list[np.ndarray], scale: float) -> tuple[float, np.ndarray]:
    """An eigenpair near `shift`, at right angles to the vectors found before."""
    one, others = np.eye(len(matrix)), np.array(found).reshape(len(found), len(matrix))
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    value, least = shift, np.inf
    for step in range(40):
        try:
            vector = np.linalg.solve(matrix - value * one, vector)
        except np.linalg.LinAlgError:  # `value` is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * one, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - others.T @ (others @ vector)
        vector = vector / np.linalg.norm(vector)
        if step < 2:  # first turn towards the eigenvalue nearest to the given shift
            continue
        value = float(vector @ matrix @ vector)
        left = float(np.linalg.norm(matrix @ vector - value * vector))
        if left >= least / 2:
            break
        least = left
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance in falling order, `most` of them at most, and their unit vectors as columns.

    Eigenvalues that are zero but for rounding are left out.  Of equal ones, any
    vectors at right angles are given.
    """
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    nothing = scale * len(matrix) * np.finfo(float).eps
    known = {-scale - nothing: len(matrix), scale + nothing: 0}
    values: list[float] = []
    vectors: list[np.ndarray] = []

    def count(shift: float) -> int:
        if shift not in known:
            known[shift] = count_above(matrix, shift)
        return known[shift]

    for k in range(1, min(most, count(nothing) if scale else 0) + 1):
        while True:
            low, high = max(s for s, n in known.items() if n >= k), min(s for s, n in known.items() if n < k)
            middle = (low + high) / 2
            narrow = high - low <= 4 * nothing
            if narrow or known[low] == k and known[high] == k - 1:
                value, vector = _refined(matrix, middle, vectors, scale)
                if narrow or low <= value <= high and count(value + 2 * nothing) < k <= count(value - 2 * nothing):
                    break
            count(middle)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(vectors), len(matrix)).T

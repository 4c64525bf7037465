"""Leading eigenpairs of a symmetric matrix by slicing its spectrum.

The factorisation ``A - s I = L D L'`` has as many negative pivots as ``A`` has
eigenvalues below ``s``.  Such counts bracket each leading eigenvalue, Rayleigh quotient
iteration then converges to it cubically, and the counts beside the result prove which
eigenvalue was found.
"""

from __future__ import annotations

import numpy as np

# Growth bound of Bunch and Kaufman's pivoting.
_ALPHA = (1 + 17**0.5) / 8


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` lie below ``shift``."""
    a = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(float(np.abs(a).max(initial=0.0)), np.finfo(float).tiny)
    negative = 0
    while len(a):
        column = np.abs(a[1:, 0])
        r = int(column.argmax()) + 1 if len(column) else 0
        largest = float(column[r - 1]) if r else 0.0
        two = False
        if r and abs(a[0, 0]) < _ALPHA * largest:
            other = float(np.abs(np.delete(a[r], r)).max())
            if abs(a[0, 0]) * other < _ALPHA * largest**2:
                two = abs(a[r, r]) < _ALPHA * other
                to = 1 if two else 0
                a[[to, r]] = a[[r, to]]
                a[:, [to, r]] = a[:, [r, to]]
        if two:
            # A pivot of two rows has one negative and one positive eigenvalue.
            negative += 1
            rows = a[2:, :2]
            a = a[2:, 2:] - rows @ np.linalg.solve(a[:2, :2], rows.T)
        else:
            pivot = a[0, 0] if abs(a[0, 0]) > tiny else tiny
            negative += pivot < 0
            rows = a[1:, 0]
            a = a[1:, 1:] - np.outer(rows, rows / pivot)
    return negative


def _refine(
    matrix: np.ndarray, shift: float, found: np.ndarray, scale: float, follow: bool = True
) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the vectors ``found``.

    Without ``follow`` the shift stays, which gives an eigenvector of a tight cluster.
    """
    eye = np.eye(len(matrix))

    def solve(shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            vector = np.linalg.solve(matrix - shift * eye, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + 4 * np.finfo(float).eps * scale) * eye, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found @ (found.T @ vector)
        return vector / np.linalg.norm(vector)

    vector = np.random.default_rng(0).standard_normal(len(matrix))
    for _ in range(3):
        vector = solve(shift, vector)
    best, least = vector, np.inf
    for _ in range(20):
        value = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - value * vector))
        if residual < least:
            best, least = vector, residual
        elif least <= 1e-12 * scale:
            break
        vector = solve(value if follow else shift, vector)
    return float(best @ matrix @ best), best


def leading_eigenpairs(matrix: np.ndarray, k: int, tolerance: float = 1e-10) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Only eigenvalues above ``tolerance`` times the trace count, so a matrix of low rank
    has fewer.  Equal eigenvalues get vectors at right angles to each other.  The
    matrix must have no negative eigenvalue but by rounding.
    """
    n, scale = len(matrix), float(np.trace(matrix)) if len(matrix) else 0.0
    if not scale > 0:
        return np.zeros(0), np.zeros((n, 0))
    values: list[float] = []
    vectors = np.zeros((n, 0))
    # Rounding moves eigenvalues by about this much: closer ones can't be told apart.
    blur = max(1e-12, 8 * n * np.finfo(float).eps) * scale
    known = {0.0: 0, scale * (1 + 1e-9): n}
    for number in range(1, min(k, n - count_below(matrix, tolerance * scale)) + 1):
        # The eigenvalue with ``number - 1`` larger ones lies between ``low`` and ``high``.
        low = max(s for s, below in known.items() if n - below >= number)
        high = min(s for s, below in known.items() if n - below < number)
        while True:
            tight = high - low <= blur
            if tight or known[high] - known[low] == 1:
                value, vector = _refine(matrix, (low + high) / 2, vectors, scale, follow=not tight)
                if tight or low <= value <= high:
                    break
            middle = (low + high) / 2
            known[middle] = count_below(matrix, middle)
            low, high = (middle, high) if n - known[middle] >= number else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    order = np.argsort(values)[::-1]
    return np.array(values)[order], vectors[:, order]

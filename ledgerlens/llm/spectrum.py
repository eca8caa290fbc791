"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The pivots of an LDLᵀ factorisation of ``A - sI`` have the signs of its eigenvalues, so they count the
eigenvalues above ``s``. Bisection with these counts isolates the wanted eigenvalue, Rayleigh
quotient iteration then converges cubically, and two more counts certify its number.
"""

from __future__ import annotations

import numpy as np

#: Bunch and Parlett's bound, below which a pair of rows is a better pivot than the largest diagonal.
PAIR_BOUND = (1 + 17 ** 0.5) / 8
MOST_STEPS = 50


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of ``matrix - shift * I``."""
    rest = np.array(matrix, float)
    rest[np.diag_indices_from(rest)] -= shift
    above = 0
    while len(rest):
        size = np.abs(rest)
        best = int(size.diagonal().argmax())
        i, j = divmod(int(size.argmax()), len(rest))
        if size[i, j] == 0:
            break
        if size[best, best] >= PAIR_BOUND * size[i, j]:
            pivot = [best]
            above += int(rest[best, best] > 0)
        else:  # such a pair has one positive and one negative eigenvalue
            pivot = [i, j]
            above += 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return above


def _polish(matrix: np.ndarray, shift: float, known: np.ndarray, error: float,
            seed: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, orthogonal to the ``known`` eigenvectors."""
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    value = shift
    for step in range(MOST_STEPS):
        try:
            vector = np.linalg.solve(matrix - value * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            value += error
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - known.T @ (known @ vector)
        vector = vector / np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - quotient * vector) <= error:
            return quotient, vector
        if step >= 2:  # the first steps keep the shift and so turn towards the isolated eigenvalue
            value = quotient
    return quotient, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Of an eigenvalue that occurs several times, orthogonal eigenvectors are returned. Each vector's
    largest entry is positive.
    """
    size, count = len(matrix), min(count, len(matrix))
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0.0)) or 1.0
    error = 4 * np.finfo(float).eps * bound * max(1, size) ** 0.5
    counts = {-2 * bound: size, 2 * bound: 0}
    values, vectors = np.zeros(count), np.zeros((count, size))

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = eigenvalues_above(matrix, shift)
        return counts[shift]

    for number in range(1, count + 1):
        while True:
            low = max(shift for shift, more in counts.items() if more >= number)
            high = min(shift for shift, more in counts.items() if more < number)
            middle = (low + high) / 2
            narrow = high - low <= 2 * error
            if narrow or counts[low] - counts[high] == 1:
                value, vector = _polish(matrix, middle, vectors[:number - 1], error, number)
                if low - error <= value <= high + error and (
                        above(value + 4 * error) < number <= above(value - 4 * error)):
                    break
                if narrow:
                    raise ArithmeticError(f"eigenvalue {number} did not converge")
            above(middle)
        values[number - 1] = value
        vectors[number - 1] = vector * np.sign(vector[np.abs(vector).argmax()])
    return values, vectors

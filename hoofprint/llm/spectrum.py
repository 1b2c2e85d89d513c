"""Leading eigenpairs of a covariance matrix by spectrum slicing (Parlett, The Symmetric Eigenvalue Problem).

By Sylvester's law of inertia, the D in V - shift * I = L D L^T has one positive entry for each eigenvalue above the
shift. Bisection on that count isolates the k-th eigenvalue, Rayleigh quotient iteration converges to it cubically,
and two more counts certify that it is the k-th. The matrix is first reduced to tridiagonal form by an orthogonal
similarity transform. This preserves its inertia at every shift and makes each factorisation stable and linear-time.
"""

from typing import NamedTuple

import numpy as np

EPSILON = np.finfo(float).eps
# Each iteration also bisects the interval, so this is enough to reach double precision by bisection alone.
MAX_ITERATIONS = 120


class Eigenpair(NamedTuple):
    value: float
    vector: np.ndarray
    steps: int


class Tridiagonal:
    """Householder tridiagonalisation of a symmetric matrix as `basis @ T @ basis.T`.

    T is stored as its main diagonal (`diagonal`) and off-diagonal (`side`).
    """

    def __init__(self, matrix: np.ndarray):
        matrix, self.basis = matrix.copy(), np.eye(len(matrix))
        for k in range(1, len(matrix) - 1):
            reflector = matrix[k:, k - 1].copy()
            if np.linalg.norm(reflector[1:]) > EPSILON**2:
                reflector[0] += np.copysign(np.linalg.norm(reflector), reflector[0])
                reflector /= np.linalg.norm(reflector)
                for block in (
                    matrix[k:, k - 1 :].T,
                    matrix[k - 1 :, k:],
                    self.basis[:, k:],
                ):
                    block -= np.outer(block @ reflector, 2 * reflector)
        self.diagonal = matrix.diagonal().copy()
        self.side = matrix.diagonal(-1).copy()

    def count_above(self, shift: float) -> int:
        """Count the positive LDL^T pivots of T - shift * I. A zero pivot is treated as slightly negative."""
        count, pivot = 0, 1.0
        for diag, off_diag in zip(self.diagonal.tolist(), [0.0, *self.side.tolist()]):
            pivot = diag - shift - off_diag * off_diag / pivot or -(EPSILON**2)
            count += pivot > 0
        return count

    def times(self, vector: np.ndarray) -> np.ndarray:
        product = self.diagonal * vector
        product[1:] += self.side * vector[:-1]
        product[:-1] += self.side * vector[1:]
        return product

    def solve(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve (T - shift * I) x = rhs with partial pivoting, since a good shift makes the matrix nearly singular."""
        diag = (self.diagonal - shift).tolist()
        off_diag = [*self.side.tolist(), 0.0]
        rhs = rhs.tolist()
        pivot_rows = []
        row = (diag[0], off_diag[0], 0.0, rhs[0])
        for next_row in zip(off_diag, diag[1:], off_diag[1:], rhs[1:]):
            upper, lower = (
                (row, next_row) if abs(row[0]) >= abs(next_row[0]) else (next_row, row)
            )
            factor = lower[0] / upper[0] if lower[0] else 0.0
            pivot_rows.append(upper)
            row = (
                lower[1] - factor * upper[1],
                lower[2] - factor * upper[2],
                0.0,
                lower[3] - factor * upper[3],
            )
        solution = [0.0, 0.0]
        for pivot, superdiag1, superdiag2, value in reversed([*pivot_rows, row]):
            safe_pivot = pivot if abs(pivot) > EPSILON**2 else EPSILON**2
            solution.append(
                (value - superdiag1 * solution[-1] - superdiag2 * solution[-2])
                / safe_pivot
            )
        return np.array(solution[:1:-1])


def _orthonormalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise `vector` against the rows of `basis`. A second Gram-Schmidt pass corrects rounding error."""
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
        vector = vector / np.linalg.norm(vector)
    return vector


def _find_next_eigenpair(
    matrix: Tridiagonal, eigenvectors: np.ndarray, tolerance: float
) -> Eigenpair:
    """Find the next eigenpair given the `eigenvectors` computed so far. Eigenvalues must lie between 0 and 1.

    Eigenvalues too close to separate by bisection are distinguished by keeping their eigenvectors orthogonal.
    """
    k, low, high = len(eigenvectors) + 1, 0.0, 1 + tolerance

    def bisect_interval() -> tuple[float, float]:
        middle = (low + high) / 2
        return (middle, high) if matrix.count_above(middle) >= k else (low, middle)

    while (
        matrix.count_above(low) - matrix.count_above(high) > 1
        and high - low > tolerance
    ):
        low, high = bisect_interval()

    vector = _orthonormalise(
        np.random.default_rng(k).normal(size=eigenvectors.shape[1]), eigenvectors
    )
    shift, was_converged = (low + high) / 2, False
    for iteration in range(1, MAX_ITERATIONS + 1):
        # Perturb the shift: exactly at a repeated eigenvalue, one eigenvector could dominate the others.
        vector = _orthonormalise(
            matrix.solve(shift + 2 * EPSILON * high, vector), eigenvectors
        )
        product = matrix.times(vector)
        quotient = float(vector @ product)
        is_converged = np.linalg.norm(product - quotient * vector) <= tolerance
        is_certified = (
            matrix.count_above(quotient + tolerance)
            < k
            <= matrix.count_above(quotient - tolerance)
        )
        if is_converged and was_converged and is_certified:
            return Eigenpair(quotient, vector, iteration)
        low, high = bisect_interval()
        shift = quotient if low <= quotient <= high else (low + high) / 2
        was_converged = is_converged
    raise ArithmeticError(f"Eigenvalue {k} could not be certified.")


def leading_eigenpairs(
    covariance: np.ndarray, max_pairs: int, min_variance_ratio: float
) -> list[Eigenpair]:
    """Return up to `max_pairs` eigenpairs whose eigenvalues exceed `min_variance_ratio` of the trace, largest first.

    The eigenvectors are orthonormal, and the largest-magnitude entry of each is positive.
    """
    trace = float(np.trace(covariance))
    if not 0 < trace < np.inf:
        return []
    matrix = Tridiagonal(covariance / trace)
    tolerance = 8 * (len(covariance) + 8) * EPSILON
    pairs = []
    tridiag_vectors = np.empty((0, len(covariance)))
    for _ in range(min(max_pairs, matrix.count_above(min_variance_ratio))):
        variance_ratio, tridiag_vector, iterations = _find_next_eigenpair(
            matrix, tridiag_vectors, tolerance
        )
        tridiag_vectors = np.vstack([tridiag_vectors, tridiag_vector])
        vector = matrix.basis @ tridiag_vector
        pairs.append(
            Eigenpair(
                variance_ratio * trace,
                vector * np.sign(vector[np.abs(vector).argmax()]),
                iterations,
            )
        )
    return pairs

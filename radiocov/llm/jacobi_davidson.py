"""Matrix-free solver for the largest eigenpairs of a symmetric matrix.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). A matrix product
costs one table scan regardless of the number of vectors, so all unconverged eigenpairs are updated
together and share each product. Memory use is independent of the table size and is not quadratic
in the dimension.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]
"""Multiplies the matrix by a block of column vectors."""

# Extra pairs separate the last requested eigenvalue from the rest of the spectrum.
_SPARE_PAIRS = 8
_MAX_BLOCKS, _RESTART_BLOCKS = 6, 3
_MAX_EXPANSIONS = 500
_INNER_STEPS, _INNER_REDUCTION = 10, 0.1


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, unit eigenvectors as columns, and a bound on their residuals."""

    values: np.ndarray
    vectors: np.ndarray
    tolerance: float


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Divide, returning 0 for zero denominators, which occur when a column has converged exactly."""
    return numerators / np.where(denominators == 0, np.inf, denominators)


def minres(
    matmul: MatrixProduct, targets: np.ndarray, steps: int, reduction: float
) -> np.ndarray:
    """Solve one symmetric, possibly indefinite system per column (Paige and Saunders, 1975).

    Stops after ``steps`` matrix products, or once all relative residuals are at most ``reduction``.
    """
    residual = initial_residual = beta = np.linalg.norm(targets, axis=0)
    solution = prev_v = direction = prev_direction = np.zeros_like(targets)
    v = _safe_divide(targets, beta)
    cos, sin, prev_cos, prev_sin = 1.0, 0.0, 1.0, 0.0
    for _ in range(steps):
        w = matmul(v)
        alpha = (v * w).sum(axis=0)
        w = w - alpha * v - beta * prev_v
        next_beta = np.linalg.norm(w, axis=0)

        # Givens rotations keep the Lanczos matrix triangular, so only two search directions are stored.
        diag = cos * alpha - prev_cos * sin * beta
        superdiag = sin * alpha + prev_cos * cos * beta
        superdiag2 = prev_sin * beta
        pivot = np.hypot(diag, next_beta)
        prev_cos, prev_sin = cos, sin
        cos = _safe_divide(diag, pivot)
        sin = _safe_divide(next_beta, pivot)
        prev_direction, direction = direction, _safe_divide(
            v - superdiag * direction - superdiag2 * prev_direction, pivot
        )
        solution = solution + cos * residual * direction
        residual = -sin * residual
        if (abs(residual) <= reduction * initial_residual).all():
            break
        prev_v = v
        v = _safe_divide(w, next_beta)
        beta = next_beta
    return solution


def _project_out(known: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Project ``block`` onto the orthogonal complement of the orthonormal columns of ``known``."""
    return block - known @ (known.T @ block)


def _extension(known: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return orthonormal columns that extend ``known`` by ``directions``, up to the full dimension."""
    return np.linalg.qr(np.hstack((known, directions))).Q[:, known.shape[1] :]


def _solve_correction_equation(
    matmul: MatrixProduct, known: np.ndarray, shifts: np.ndarray, residuals: np.ndarray
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -residual``, where ``P`` projects out ``known``."""

    def projected_matmul(block: np.ndarray) -> np.ndarray:
        projected = _project_out(known, block)
        return _project_out(known, matmul(projected) - shifts * projected)

    return minres(
        projected_matmul,
        -_project_out(known, residuals),
        _INNER_STEPS,
        _INNER_REDUCTION,
    )


def largest_eigenpairs(matmul: MatrixProduct, dimension: int, count: int) -> Eigenpairs:
    """Compute the ``count`` largest eigenpairs of a positive semidefinite matrix to double precision.

    A pair is locked once its residual reaches the rounding error of a matrix product. Signs are
    chosen so that each vector's largest-magnitude entry is positive.
    """
    count, block_size = min(count, dimension), min(count + _SPARE_PAIRS, dimension)
    values = np.empty(0)
    locked = np.empty((dimension, 0))
    basis = products = locked
    directions = np.random.default_rng(0).standard_normal((dimension, block_size))
    for _ in range(_MAX_EXPANSIONS):
        new_vectors = _extension(np.hstack((locked, basis)), directions)
        basis = np.hstack((basis, new_vectors))
        products = np.hstack((products, matmul(new_vectors)))

        projection = basis.T @ products
        ritz, rotation = np.linalg.eigh((projection + projection.T) / 2)
        ritz = ritz[::-1]
        basis = basis @ rotation[:, ::-1]
        products = products @ rotation[:, ::-1]
        residuals = _project_out(locked, products - ritz * basis)
        residual_norms = np.linalg.norm(residuals, axis=0)
        tolerance = (
            16 * np.finfo(float).eps * np.sqrt(dimension) * max((*values, *abs(ritz)))
        )

        n_converged = np.logical_and.accumulate(residual_norms <= tolerance).sum()
        active = slice(n_converged, block_size - len(values))
        known = np.hstack((locked, basis[:, : active.stop]))
        values = np.append(values, ritz[:n_converged])
        locked = np.hstack((locked, basis[:, :n_converged]))
        if len(values) >= count:
            order = np.argsort(-values, kind="stable")[:count]
            signs = np.sign(locked[abs(locked).argmax(axis=0), np.arange(len(values))])
            return Eigenpairs(values[order], (locked * signs)[:, order], tolerance)

        # Shifting each Ritz value up by its residual norm biases the search towards the largest eigenvalues.
        shifts = (ritz + residual_norms)[active]
        directions = _solve_correction_equation(
            matmul, known, shifts, residuals[:, active]
        )
        needs_restart = len(ritz) - n_converged >= _MAX_BLOCKS * block_size
        retained = slice(
            n_converged,
            n_converged + _RESTART_BLOCKS * block_size if needs_restart else None,
        )
        basis = basis[:, retained]
        products = products[:, retained]
    raise ArithmeticError(f"only {len(values)} of {count} eigenpairs have converged")

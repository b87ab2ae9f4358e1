"""Eigendecomposition of a scatter matrix via its Cholesky factor (Veselić and Hari, 1989).

If A = L L', then rotating pairs of L's columns leaves that product unchanged. Once all columns are orthogonal, their
squared norms are A's eigenvalues and their directions are its eigenvectors. Working on the factor keeps the small
eigenvalues accurate even when the dimensions differ in scale by many orders of magnitude.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

MAX_SWEEPS = 60


def pivoted_cholesky(
    matrix: np.ndarray, noise_floor: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Factor a positive semi-definite matrix as L L', returning L and the pivot row indices.

    Each column eliminates the dimension with the largest residual variance, so L is triangular in pivot order.
    A dimension is dropped once its residual is at or below its ``noise_floor``, so the number of columns in L
    equals the numerical rank of the matrix.
    """
    residual = matrix.diagonal().copy()
    columns = np.zeros_like(matrix)
    pivots = []
    is_active = residual > noise_floor
    while is_active.any():
        pivot = int(np.where(is_active, residual, 0).argmax())
        prev_columns = columns[: len(pivots)]
        column = np.where(
            is_active, matrix[pivot] - prev_columns[:, pivot] @ prev_columns, 0
        ) / np.sqrt(residual[pivot])
        columns[len(pivots)] = column
        pivots.append(pivot)
        residual -= column**2
        residual[pivot] = 0
        is_active &= residual > noise_floor
    return columns[: len(pivots)].T, pivots


def _round_robin_pairs(n: int) -> Iterator[np.ndarray]:
    """Yield all pairs of n indices in round-robin order, so that the pairs within each round are disjoint."""
    indices = np.arange(n + n % 2)
    for _ in range(len(indices) - 1):
        pairs = np.stack([indices, indices[::-1]])[:, : len(indices) // 2]
        yield pairs[:, pairs.max(axis=0) < n]
        indices[1:] = np.roll(indices[1:], 1)


def _rotate(columns: np.ndarray, pairs: np.ndarray, tolerance: float) -> int:
    """Orthogonalise disjoint column pairs in place with Jacobi rotations, and return the number of pairs rotated."""
    left, right = columns[pairs]
    left_sq_norm = np.vecdot(left, left)
    right_sq_norm = np.vecdot(right, right)
    dot_product = np.vecdot(left, right)
    needs_rotation = np.abs(dot_product) > tolerance * np.sqrt(left_sq_norm) * np.sqrt(
        right_sq_norm
    )
    cotangent = (
        (right_sq_norm - left_sq_norm)[needs_rotation]
        / (2 * dot_product[needs_rotation])
    )[:, None]
    tangent = np.copysign(1 / (np.abs(cotangent) + np.hypot(1, cotangent)), cotangent)
    cosine = 1 / np.hypot(1, tangent)
    columns[pairs[0, needs_rotation]] = cosine * (
        left[needs_rotation] - tangent * right[needs_rotation]
    )
    columns[pairs[1, needs_rotation]] = cosine * (
        right[needs_rotation] + tangent * left[needs_rotation]
    )
    return len(tangent)


def one_sided_jacobi(factor: np.ndarray) -> np.ndarray:
    """Return the factor with its columns rotated pairwise until they are orthogonal to double precision."""
    columns = factor.T.copy()
    tolerance = (4 + np.sqrt(len(factor))) * np.finfo(np.float64).eps
    for _ in range(MAX_SWEEPS):
        if not sum(
            _rotate(columns, pairs, tolerance)
            for pairs in _round_robin_pairs(len(columns))
        ):
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {MAX_SWEEPS} sweeps")


def principal_axes(
    scatter: np.ndarray, noise_floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and the corresponding unit eigenvectors as columns.

    Signs are chosen so that each eigenvector's largest-magnitude entry is positive.
    """
    rotated = one_sided_jacobi(pivoted_cholesky(scatter, noise_floor)[0])
    eigenvalues = np.square(rotated).sum(axis=0)
    order = np.argsort(-eigenvalues, kind="stable")
    signs = np.where(
        rotated.max(axis=0, initial=0) >= -rotated.min(axis=0, initial=0), 1, -1
    )
    return eigenvalues[order], (signs * rotated / np.sqrt(eigenvalues))[:, order]

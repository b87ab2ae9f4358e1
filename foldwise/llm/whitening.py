"""PCA whitening: project embeddings onto their principal axes and scale each component to unit variance.

The first pass over the table computes the mean, and the second aggregates the scatter matrix of the centred vectors.
Only that square matrix is collected; :mod:`foldwise.llm.jacobi` decomposes it. Applying the transform needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldwise.arrays import to_list_array
from foldwise.llm.batches import group_by_width, sliced_udf
from foldwise.llm.jacobi import principal_axes
from foldwise.llm.sums import Sums, aggregate_sums
from foldwise.session import small_frame

# Caps the collected scatter matrix and the broadcast axes at 512 MB each.
MAX_WIDTH = 8192
# A dimension is treated as linearly dependent if the others leave less than this fraction of its variance unexplained.
RANK_TOLERANCE = 1e-11

_PERSISTED_FIELDS = ("origin", "shift", "variances", "axes")


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, per-dimension sums and scatter matrix of a set of vectors.

    ``totals`` are exact for integer vectors. The mean is ``origin + shift``, where ``shift`` compensates for rounding
    error in ``origin``, so centring stays accurate even for vectors far from zero.
    """

    n_rows: int
    totals: tuple[float, ...]
    origin: np.ndarray
    shift: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix (normalized by the row count)."""
        return self.scatter / max(self.n_rows, 1)

    @property
    def identity_error(self) -> float:
        """The whitening error: the maximum absolute difference between the covariance and identity matrices."""
        return float(np.abs(self.covariance - np.eye(len(self.scatter))).max(initial=0))


def _group_finite_by_width(
    vectors: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, matrix) for each vector length, keeping only non-empty vectors with all-finite values."""
    has_null = np.zeros(len(vectors), bool)
    has_null[vectors.value_parent_indices().filter(vectors.flatten().is_null())] = True
    # Drop vectors containing nulls first, since a null would upcast integers to doubles.
    non_null_indices = np.flatnonzero(~has_null)
    for width, (row_indices, matrix) in group_by_width(
        vectors.take(non_null_indices)
    ).items():
        is_finite = np.isfinite(matrix).all(axis=1)
        if width and is_finite.any():
            yield non_null_indices[row_indices[is_finite]], matrix[is_finite]


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    if matrix.dtype.kind == "f":
        return matrix.sum(axis=0, dtype=np.float64).astype(object)
    high, low = np.divmod(matrix.astype(np.int64), 1 << 32)
    return (high.sum(axis=0).astype(object) << 32) + low.sum(axis=0).astype(object)


def _counts_and_totals(batch: pa.RecordBatch) -> Sums:
    matrices = (matrix for _, matrix in _group_finite_by_width(batch[0]))
    return {
        matrix.shape[1]: np.insert(_column_sums(matrix), 0, len(matrix))
        for matrix in matrices
    }


def _centred_sums(origin: np.ndarray, batch: pa.RecordBatch) -> Sums:
    for _, matrix in _group_finite_by_width(batch[0]):
        if matrix.shape[1] == len(origin):
            centred = matrix - origin
            return {"first": centred.sum(axis=0), "second": centred.T @ centred}
    return {}


def compute_vector_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of a vector column in two passes, without deduplicating rows.

    Vectors are skipped if they are null or empty, contain a null or non-finite value, or differ from the most common
    length (ties go to the longer length). If no vectors remain, the moments have zero dimensions.
    """
    df = df.select(column)
    sums_by_width = aggregate_sums(df, _counts_and_totals)
    if not sums_by_width:
        return Moments(0, (), np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    n_rows, *totals = max(
        sums_by_width.values(), key=lambda sums: (sums[0], len(sums))
    ).tolist()
    if len(totals) > MAX_WIDTH:
        raise ValueError(
            f"the scatter matrix of vectors with more than {MAX_WIDTH} dimensions is too large"
        )
    origin = np.array([total / n_rows for total in totals])
    sums = aggregate_sums(df, partial(_centred_sums, origin))
    if not np.isfinite(sums["second"]).all():
        raise OverflowError(
            "the squares of these vectors exceed double precision; scale them down"
        )
    shift = sums["first"] / n_rows
    return Moments(
        n_rows,
        tuple(totals),
        origin,
        shift,
        sums["second"] - n_rows * np.outer(shift, shift),
    )


@dataclass(frozen=True, eq=False)
class Whitening:
    """A fitted whitening transform. ``axes`` has one unit column per component, sorted by descending ``variances``."""

    origin: np.ndarray
    shift: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @classmethod
    def of(cls, moments: Moments, n_components: int | None = None) -> Whitening:
        """Build the transform from the top ``n_components`` principal axes, or all of them by default.

        Zero-variance directions cannot be whitened and are dropped, so identical vectors, a single vector or empty
        input produce no components. Components with equal variance are ordered deterministically.
        """
        if n_components is not None and n_components < 1:
            raise ValueError("n_components must be positive")
        noise_floor = RANK_TOLERANCE * (
            moments.scatter.diagonal() + moments.n_rows * moments.shift**2
        )
        eigvals, axes = principal_axes(moments.scatter, noise_floor)
        variances = eigvals[:n_components] / max(moments.n_rows, 1)
        total = float(moments.covariance.trace())
        return cls(
            moments.origin,
            moments.shift,
            variances,
            axes[:, :n_components].copy(),
            total,
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: pa.Array) -> pa.Array:
        """Whiten each vector, returning null for invalid ones."""
        take_indices = np.full(len(vectors), -1)
        whitened = np.zeros((0, len(self.variances)))
        for row_indices, matrix in _group_finite_by_width(vectors):
            if matrix.shape[1] == len(self.origin):
                take_indices[row_indices] = np.arange(len(row_indices))
                whitened = (
                    (matrix - self.origin - self.shift)
                    @ self.axes
                    / np.sqrt(self.variances)
                )
        return to_list_array(whitened).take(
            pa.array(take_indices, mask=take_indices < 0)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the transform to a single-row DataFrame, so it can be saved and applied to other tables."""
        row = (
            *(getattr(self, name).ravel() for name in _PERSISTED_FIELDS),
            self.total_variance,
        )
        schema = (
            "".join(f"{name} array<double>, " for name in _PERSISTED_FIELDS)
            + "total_variance double"
        )
        return small_frame(spark, [row], schema)

    @classmethod
    def from_table(cls, df: DataFrame) -> Whitening:
        """Load a transform serialized by :meth:`as_table`."""
        row = df.first()
        origin, shift, variances, axes = (
            np.array(row[name], np.float64) for name in _PERSISTED_FIELDS
        )
        return cls(
            origin,
            shift,
            variances,
            axes.reshape(len(origin), len(variances)),
            row.total_variance,
        )


def fit_whitening(df: DataFrame, n_components: int | None = None) -> Whitening:
    """Fit on the ``embedding`` column. See :func:`compute_vector_moments` and :meth:`Whitening.of` for edge cases."""
    return Whitening.of(compute_vector_moments(df), n_components)


def whiten(df: DataFrame, whitening: Whitening) -> DataFrame:
    """Add or replace the ``whitened`` column, an array with one double per component.

    All rows and other columns are preserved. ``whitened`` is null where ``embedding`` is null or empty, contains a null
    or non-finite value, or differs in length from the fitted vectors. Empty input produces empty output.
    """
    model_bc = df.sparkSession.sparkContext.broadcast(whitening)
    whiten_udf = sliced_udf(
        df.sparkSession,
        lambda batches: map(model_bc.value.apply, batches),
        "array<double>",
    )
    return df.withColumn("whitened", whiten_udf("embedding"))

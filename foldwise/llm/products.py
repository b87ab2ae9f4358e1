"""Exact inner products of integer vectors with arbitrarily large components.

Products use the cheapest dtype that represents every partial sum exactly, falling back to Python integers. A score
that does not fit in 64 bits saturates to plus or minus ``OVERFLOW``. It still ranks above or below all others, and
raises an error only if it would be returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from foldwise.llm.batches import group_by_width
from foldwise.llm.vectors import is_finite_vector, deduplicate_by_id

OVERFLOW = int(np.iinfo(np.int64).max)

# Each dtype and the product of norms below which it is exact, with headroom for adding two scores.
_EXACT_DTYPE_LIMITS = (
    (np.float32, 2.0**22),
    (np.float64, 2.0**51),
    (np.int64, 2.0**61),
)
# Large-norm vectors are multiplied separately, so a few outliers do not force a slower dtype on the rest.
_LARGE_NORM_THRESHOLD = 2.0**25

_as_python_integers = np.frompyfunc(int, 1, 1)


def quantise(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Results stay doubles, which represent them exactly at any magnitude."""

    def safe_floor(x: Column) -> Column:
        return F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x)

    return F.transform(vector, lambda x: safe_floor(x.cast("double") * scale))


def prepare_integer_vectors(vectors: DataFrame, scale: int | None) -> DataFrame:
    """Keep one finite ``embedding`` per ``vec_id``, quantised by ``scale``. Without a scale, it must be integral."""
    vector = F.col("embedding")
    if scale is None and not isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    ):
        raise TypeError("embedding must hold integers, unless a scale is given")
    deduplicated = deduplicate_by_id(vectors.filter(is_finite_vector(vector)))
    return deduplicated.withColumn(
        "embedding",
        vector.cast("array<long>") if scale is None else quantise(vector, scale),
    )


def checked_score(score: Column) -> Column:
    """Return the score, or raise an error if it overflowed 64 bits."""
    overflow_error = F.raise_error(
        "a score that is to be returned does not fit in 64 bits; use a smaller scale"
    )
    return F.when(F.abs(score) < OVERFLOW, score).otherwise(overflow_error)


def lengths_of(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, inflated slightly to cover rounding error."""
    with np.errstate(over="ignore"):
        return np.linalg.vector_norm(matrix.astype(np.float64, copy=False), axis=1) * (
            1 + 1e-9
        )


class VectorGroup(NamedTuple):
    """Vectors of equal dimension: their row indices in the source column, their matrix, and a bound on their norms."""

    rows: np.ndarray
    matrix: np.ndarray
    longest: float

    @property
    def width(self) -> int:
        return self.matrix.shape[1]

    def portions(self, size: int) -> Iterator[VectorGroup]:
        for start in range(0, len(self.rows), size):
            yield VectorGroup(
                self.rows[start : start + size],
                self.matrix[start : start + size],
                self.longest,
            )


def iter_vector_groups(column: pa.Array | pa.ChunkedArray) -> Iterator[VectorGroup]:
    """Yield a column's vectors grouped by dimension and by small or large norm, preserving order within each group."""
    for row_indices, matrix in group_by_width(column).values():
        norms = lengths_of(matrix)
        for mask in (norms < _LARGE_NORM_THRESHOLD, norms >= _LARGE_NORM_THRESHOLD):
            if mask.any():
                yield VectorGroup(
                    row_indices[mask], matrix[mask], float(norms[mask].max())
                )


def select_exact_dtype(left: VectorGroup, right: VectorGroup) -> type:
    """Return the fastest dtype in which all inner products between two groups are exact."""
    bound = (1 + left.longest) * (1 + right.longest)
    return next(
        (dtype for dtype, limit in _EXACT_DTYPE_LIMITS if bound < limit), object
    )


def cast_exact(values: np.ndarray, dtype: type) -> np.ndarray:
    """Cast integer values to a dtype returned by :func:`select_exact_dtype`."""
    return (
        _as_python_integers(values)
        if dtype is object
        else values.astype(dtype, copy=False)
    )


def to_int64_scores(products: np.ndarray) -> np.ndarray:
    """Cast exact products to int64, saturating at plus or minus ``OVERFLOW``."""
    return (
        np.clip(products, -OVERFLOW, OVERFLOW) if products.dtype == object else products
    ).astype(np.int64)


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each group's top k scores, and of each group's k-th score. Smaller ids win ties."""
    order = np.lexsort((ids, -scores, groups))
    ranks = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return order[ranks < k], order[ranks == k - 1]

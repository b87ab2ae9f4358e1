"""Hilbert curve sort keys for any number of dimensions (Skilling, 2004).

The curve visits every grid cell and always steps to an adjacent one, so a contiguous range has a small bounding box.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import group_by_width, sliced_udf

# Approximate key size in bits, split across the dimensions. The bits per dimension are clamped to AXIS_BITS.
KEY_BITS = 128
AXIS_BITS = (2, 16)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Encode each row of grid coordinates below ``2 ** bits`` as a row of bytes that sorts in Hilbert order."""
    axes = cells.T.astype(np.uint16, order="C")
    for level in reversed(range(1, bits)):
        low_mask = np.uint16((1 << level) - 1)
        for axis in axes:
            is_set = ((axis >> level) & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    gray_code = np.hstack(
        [((axes.T >> level) & 1).astype(np.uint8) for level in reversed(range(bits))]
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)


@dataclass(frozen=True)
class HilbertCurve:
    """A Hilbert curve over the hypercube from ``low`` to ``high``. Out-of-range vectors are clipped to its bounds."""

    low: float
    high: float

    @classmethod
    def through(cls, vectors: DataFrame) -> HilbertCurve:
        """Fit the curve's bounds to ``embedding`` using percentiles, so that outliers cannot stretch the grid."""
        row_min, row_max = (
            func("embedding").cast("double") for func in (F.array_min, F.array_max)
        )
        low, high = vectors.agg(
            F.percentile_approx(row_min, 0.01), F.percentile_approx(row_max, 0.99)
        ).first()
        return cls(low or 0.0, high or 0.0)

    def keys(self, vectors: pa.Array) -> pa.Array:
        """Return the Hilbert key of each vector."""
        keys = np.empty(len(vectors), object)
        for width, (rows, matrix) in group_by_width(vectors).items():
            bits = int(np.clip(KEY_BITS // max(width, 1), *AXIS_BITS))
            with np.errstate(all="ignore"):
                cells = np.nan_to_num(
                    (matrix - self.low) / (self.high - self.low) * 2**bits
                )
            keys[rows] = [
                key.tobytes()
                for key in hilbert_keys(np.clip(cells, 0, 2**bits - 1), bits)
            ]
        return pa.array(keys, pa.binary())


def with_hilbert_positions(vectors: DataFrame) -> DataFrame:
    """Add ``position``, a binary sort key that orders the rows along a Hilbert curve over their embeddings."""
    keys_udf = sliced_udf(
        vectors.sparkSession, partial(map, HilbertCurve.through(vectors).keys), "binary"
    )
    return vectors.withColumn("position", keys_udf("embedding"))

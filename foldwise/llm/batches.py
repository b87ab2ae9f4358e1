"""Helpers for processing Arrow batches of text and vectors in size-bounded slices within Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.arrays import to_vector
from foldwise.workers import settle_worker, ship_package

# Target slice size in text bytes or list elements. Intermediate arrays use tens of times as much memory.
SLICE_SIZE = 1 << 21

Batches = Iterator[pa.RecordBatch]


def get_sizes(values: pa.Array) -> np.ndarray:
    """Return each string's byte length or each list's length, with 0 for nulls. Structs use their first field."""
    if pa.types.is_struct(values.type):
        return get_sizes(pc.struct_field(values, [0]))
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return to_vector(length_func(values).fill_null(0)).astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Split a column into slices of roughly ``size`` bytes or list elements, always at row boundaries."""
    slice_ids = sizes_to_offsets(get_sizes(values))[:-1] // size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_by_width(
    vectors: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length, returning the row indices and stacked matrix for each length."""
    widths, groups = get_sizes(vectors), {}
    for width in np.unique(widths).tolist():
        indices = np.flatnonzero(widths == width)
        groups[width] = indices, to_vector(
            pc.list_flatten(vectors.take(indices))
        ).reshape(len(indices), width)
    return groups


def sliced_udf(
    spark: SparkSession,
    func: Callable[[Iterator[pa.Array]], Iterable[pa.Array]],
    return_type: str,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF. ``func`` receives a task's values in size-bounded slices and yields one array per slice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settle_worker()
        yield from func(
            batch[row_slice] for batch in batches for row_slice in iter_slices(batch)
        )

    ship_package(spark)
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package so executors do not need it installed."""

    def apply(batches: Batches) -> Batches:
        settle_worker()
        yield from func(batch for batch in batches if len(batch))

    ship_package(df.sparkSession)
    return df.mapInArrow(apply, schema)

"""Convert between Arrow columns and NumPy matrices inside tasks, without creating a Python object per value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_vector(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a numeric column to a NumPy array. Null doubles become NaN."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of lists, each of length ``width``, to a matrix. Null lists are skipped."""
    return to_vector(pc.list_flatten(lists)).reshape(-1, width)


def to_ragged_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray
) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], sizes.cumsum()]).astype(np.int32), values
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_ragged_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_blobs(matrix: np.ndarray, where: np.ndarray | None = None) -> pa.BinaryArray:
    """Encode each row of a matrix of doubles as a binary value. Rows excluded by the ``where`` mask are left empty."""
    mask = np.ones(len(matrix), bool) if where is None else where
    offsets = np.concatenate([[0], mask.cumsum() * 8 * matrix.shape[1]]).astype(
        np.int32
    )
    values = np.ascontiguousarray(
        matrix if mask.all() else matrix[mask], np.float64
    ).ravel()
    return pa.Array.from_buffers(
        pa.binary(), len(matrix), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def from_blobs(blobs: pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode the output of :func:`to_blobs` into a matrix."""
    if not len(blobs):
        return np.empty((0, width))
    combined = blobs.chunk(0) if blobs.num_chunks == 1 else blobs.combine_chunks()
    _, offsets, values = combined.buffers()
    start = np.frombuffer(offsets, np.int32, combined.offset + 1)[-1]
    return np.frombuffer(values, np.float64, len(combined) * width, start).reshape(
        -1, width
    )


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table as compressed Arrow IPC. Deserializing it is cheaper than transferring individual rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: pa.Buffer) -> pa.Table:
    """Deserialize a table written by :func:`serialize_table`."""
    return pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()

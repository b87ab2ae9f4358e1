"""Block storage format for high-dimensional vectors in the exact nearest-neighbour join.

A block is searched many times, so query-independent data is precomputed when it is packed. Rows within a cell vary
along far fewer axes than the full table, so a short sketch on the block's own axes prunes as many pairs as a much
longer sketch on the global axes. Low-cardinality blocks, such as greyscale pixel data, are dictionary-encoded. This is
lossless and uses at most a quarter of the memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldwise.arrays import from_blobs, to_list_array, to_matrix, to_vector
from foldwise.operators.cells import MIN_SKETCHED_WIDTH
from foldwise.operators.distances import BlockSearch, apply_in_chunks, sketched

MAX_AXES = 62
MAX_CODES = 1 << 16

# For smaller blocks, the cost of storing the axes outweighs the speedup.
_MIN_ROWS = 256
_AXIS_ROWS = 2048
_POWER_STEPS = 4
# Sketches are stored as float32, and their squares must not overflow.
_MAX_VALUE = 1e12
_COMPARISON_BATCH_ROWS = 1024


def assign_duplicate_group_ids(vectors: np.ndarray) -> np.ndarray:
    """Assign each row an ID shared only by its duplicates. Hash matches are compared in full to rule out collisions."""
    weights = np.random.default_rng(0).integers(
        1 << 63, size=2 * vectors.shape[1], dtype=np.uint64
    )
    hashes = apply_in_chunks(
        lambda chunk: np.einsum("ij,j->i", chunk.view(np.uint32), weights), vectors
    )
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    group_ids = first_indices[inverse]
    candidate_indices = np.flatnonzero(group_ids != np.arange(len(group_ids)))
    for chunk in np.array_split(
        candidate_indices, len(candidate_indices) // _COMPARISON_BATCH_ROWS + 1
    ):
        group_ids[chunk] = np.where(
            (vectors[chunk] == vectors[group_ids[chunk]]).all(axis=1),
            group_ids[chunk],
            chunk,
        )
    return group_ids


@dataclass(frozen=True, eq=False)
class DictionaryEncodedMatrix:
    """A matrix stored as indices into ``values``. Rows are decoded on access."""

    values: np.ndarray
    codes: np.ndarray

    @property
    def shape(self) -> tuple[int, ...]:
        return self.codes.shape

    def __len__(self) -> int:
        return len(self.codes)

    def __getitem__(self, indices: slice | np.ndarray) -> np.ndarray:
        return self.values.take(self.codes[indices], mode="clip")

    def take(self, indices: np.ndarray, axis: int) -> np.ndarray:
        return self.values.take(self.codes.take(indices, axis), mode="clip")


def dictionary_encode_rows(vectors: np.ndarray) -> DictionaryEncodedMatrix | None:
    """Losslessly dictionary-encode a matrix, or return ``None`` if it has more than ``MAX_CODES`` distinct values."""
    bits, values = vectors.view(np.int64), pa.array([], pa.int64())
    for chunk in np.array_split(bits.ravel(), bits.size // (4 * MAX_CODES) + 1):
        if (
            len(values := pc.unique(pa.chunked_array([values, pa.array(chunk)])))
            > MAX_CODES
        ):
            return None
    code_type = np.min_scalar_type(len(values) - 1)
    codes = apply_in_chunks(
        lambda chunk: to_vector(pc.index_in(chunk.ravel(), values)).astype(code_type),
        bits,
    )
    return DictionaryEncodedMatrix(
        to_vector(values).view(np.float64), codes.reshape(vectors.shape)
    )


def _estimate_principal_axes(centred: np.ndarray, n_axes: int) -> np.ndarray:
    """Estimate the top principal axes as orthonormal rows by power iteration. Accuracy affects only search speed."""
    basis = np.random.default_rng(0).normal(size=(centred.shape[1], n_axes))
    for _ in range(_POWER_STEPS):
        basis = np.linalg.qr(centred.T @ (centred @ basis)).Q
    return basis.T


def prepare_block(block: pa.Table) -> pa.Table:
    """Add ``sketch`` and ``same_vector`` columns and replace ``vector`` with ``codes``, where the block benefits."""
    width = block["vector"][0].as_buffer().size // 8
    vectors = from_blobs(block["vector"], width)
    if (
        width < MIN_SKETCHED_WIDTH
        or len(block) < _MIN_ROWS
        or not max(vectors.max(), -vectors.min()) < _MAX_VALUE
    ):
        return block
    sample = vectors[:: len(vectors) // _AXIS_ROWS + 1]
    centre = sample.mean(axis=0)
    axes = _estimate_principal_axes(sample - centre, min(width // 8 - 2, MAX_AXES))
    sketches = apply_in_chunks(partial(sketched, centre, axes), vectors).astype(
        np.float32
    )
    block = block.append_column("sketch", to_list_array(sketches)).append_column(
        "same_vector", [assign_duplicate_group_ids(vectors)]
    )
    metadata = {"centre": centre, "axes": axes}
    if encoded := dictionary_encode_rows(vectors):
        block = block.drop_columns("vector").append_column(
            "codes", to_list_array(encoded.codes)
        )
        metadata["values"] = encoded.values
    return block.replace_schema_metadata(
        {name: values.tobytes() for name, values in metadata.items()}
    )


def is_prepared(block: pa.Table) -> bool:
    return "sketch" in block.column_names


def prepared_search(queries: np.ndarray, block: pa.Table, k: int) -> BlockSearch:
    """Create a search that uses the block's precomputed sketches."""
    metadata = {
        name: np.frombuffer(values) for name, values in block.schema.metadata.items()
    }
    width = queries.shape[1]
    if b"values" in metadata:
        candidates = DictionaryEncodedMatrix(
            metadata[b"values"], to_matrix(block["codes"], width)
        )
    else:
        candidates = from_blobs(block["vector"], width)
    axes = metadata[b"axes"].reshape(-1, width)
    sketches = to_matrix(block["sketch"], len(axes) + 1)
    return BlockSearch(
        queries, candidates, k, partial(sketched, metadata[b"centre"], axes), sketches
    )

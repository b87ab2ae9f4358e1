"""Stream VByte: byte-aligned variable-length integers with separate control bytes (Lemire, Kurz and Rupp, 2018).

Each value takes one to four little-endian data bytes. A control byte stores the lengths, minus one, of four values
in two bits each, with the first value in the lowest bits. Every list is zero-padded to a multiple of four, so
encoded lists can be concatenated and split without decoding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from foldwise.llm.batches import unflatten_bytes, sizes_to_offsets

_SHIFTS = np.array([0, 2, 4, 6], np.uint8)
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
# Lookup tables indexed by control byte: which of its four values' 16 bytes are stored, and how many.
_STORED_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)
_N_STORED_BYTES = _LENGTHS.sum(axis=1)


def n_control_bytes(sizes: np.ndarray) -> np.ndarray:
    """Return the number of control bytes for each list size."""
    return (sizes + 3) // 4


def _non_padding_mask(sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the non-padding positions in the padded lists."""
    return np.repeat(
        np.tile([True, False], len(sizes)), np.column_stack([sizes, -sizes % 4]).ravel()
    )


def pack(values: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode the lists concatenated in ``values``, returning the control bytes and data bytes of each."""
    group_offsets = sizes_to_offsets(n_control_bytes(sizes))
    padded = np.zeros(4 * group_offsets[-1], "<u4")
    padded[_non_padding_mask(sizes)] = values
    length_codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(length_codes[i::4] << shift for i, shift in enumerate(_SHIFTS))
    data = np.compress(
        _STORED_BYTE_MASKS.take(control, axis=0).ravel(), padded.view(np.uint8)
    )
    return unflatten_bytes(control, group_offsets), unflatten_bytes(
        data, sizes_to_offsets(_N_STORED_BYTES[control])[group_offsets]
    )


def unpack(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Decode lists of the given sizes into a flat array, using a lookup table to position each data byte."""
    padded = np.zeros(16 * len(control), np.uint8)
    padded[np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))] = data
    return padded.view("<u4")[_non_padding_mask(sizes)]

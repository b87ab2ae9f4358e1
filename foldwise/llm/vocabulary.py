"""Byte-level BPE vocabularies and cached text encoding.

A byte-level tokenizer never merges a non-whitespace character with the whitespace that follows it. Texts can therefore
be split at those boundaries into roughly word-sized pieces and encoded independently with the same result. Most pieces
in a corpus are duplicates, so each task encodes a distinct piece once and caches its token IDs.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from foldwise.arrays import to_ragged_list_array, to_vector
from foldwise.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    get_sizes,
)

DEFAULT_FILE = "byte_bpe_50k.json"
REMEMBERED_BYTES = 1 << 23
_PIECES_PER_TEXT = 64

_ASCII_SPACES = " \t\n\v\f\r"
# Non-ASCII characters with the Unicode White_Space property.
_WIDE_SPACES = list(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Lookup table of whether a character may be whitespace, indexed by its last two bytes.
_MAY_BE_SPACE = np.zeros((256, 256), bool)
_MAY_BE_SPACE[:, list(_ASCII_SPACES.encode())] = True
_MAY_BE_SPACE[*zip(*(space.encode()[-2:] for space in _WIDE_SPACES))] = True


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by ID, token IDs by byte, merges (left, right, result) by rank and added tokens."""

    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    merges: np.ndarray
    added: dict[str, int]


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of tokenizer files. Unprintable bytes use code points from 256 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    unprintable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or spec.get("normalizer")
            or any(map(model.get, options))
        )
        and all(
            token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in spec["added_tokens"]
        )
    )


@lru_cache(maxsize=2)
def parse_vocabulary(content: str) -> Vocabulary:
    """Parse a tokenizer file's JSON. Raises ``ValueError`` unless the tokenizer is plain byte-level BPE."""
    spec = json.loads(content)
    if not _is_supported(spec):
        raise ValueError(
            "only byte-level BPE without a normalizer, prefix space or stripping tokens is supported"
        )
    ids = spec["model"]["vocab"]
    alphabet = _byte_alphabet()
    added = {token["content"]: token["id"] for token in spec["added_tokens"]}
    bytes_by_id = {
        token_id: bytes(map(alphabet.get, token))
        for token, token_id in ids.items()
        if token not in added
    }
    bytes_by_id |= {token_id: token.encode() for token, token_id in added.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    return Vocabulary(
        pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.large_binary(),
        ),
        np.array(
            [ids[character] for character in sorted(alphabet, key=alphabet.get)],
            np.int32,
        ),
        np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        ).reshape(-1, 3),
        added,
    )


def broadcast_tokenizer(spark: SparkSession, path: str | None) -> Broadcast[str]:
    """Validate a tokenizer file and broadcast its content, so executors do not need access to the file.

    The path defaults to ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    content = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
        encoding="utf-8"
    )
    parse_vocabulary(content)
    return spark.sparkContext.broadcast(content)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where ASCII whitespace follows a non-whitespace character."""
    space_offsets = np.flatnonzero(
        (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    )
    space_offsets = space_offsets[np.searchsorted(space_offsets, 2) :]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[space_offsets] = ~_MAY_BE_SPACE[
        data[space_offsets - 2], data[space_offsets - 1]
    ]
    return is_split


class PieceEncoder:
    """Per-task text encoder that caches token IDs for up to ``REMEMBERED_BYTES`` of pieces.

    ``encode`` performs the tokenization: it takes a list of texts and returns their concatenated token IDs.
    """

    def __init__(
        self, vocabulary: Vocabulary, encode: Callable[[list[str]], np.ndarray]
    ):
        self._encode = encode
        self._token_sizes = get_sizes(vocabulary.tokens)
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text, treating nulls as empty strings."""
        data, offsets = flatten_bytes(texts)
        is_split = _find_safe_split_points(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        n_cached = len(self._pieces)
        dict_array = pa.concat_arrays(
            [self._pieces, unflatten_bytes(data, splits)]
        ).dictionary_encode()
        pieces = dict_array.dictionary
        ids = pa.concat_arrays([self._ids, self._encode_pieces(pieces[n_cached:])])
        # Frequent pieces tend to appear early, so retain the older half when the cache is full.
        n_retained = len(pieces) if pieces.nbytes <= REMEMBERED_BYTES else n_cached // 2
        self._pieces, self._ids = pieces[:n_retained], ids[:n_retained]
        by_piece = ids.take(dict_array.indices[n_cached:])
        return pa.ListArray.from_arrays(
            to_vector(by_piece.offsets)[np.searchsorted(splits, offsets)],
            by_piece.values,
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Concatenate pieces at safe split points, encode them, and regroup the IDs by piece using token lengths."""
        data, offsets = flatten_bytes(pieces)
        is_boundary = ~_find_safe_split_points(data)[offsets]
        is_boundary[::_PIECES_PER_TEXT] = True
        buffer = data.tobytes()
        ids = self._encode(
            [
                buffer[start:end].decode()
                for start, end in pairwise(offsets[is_boundary].tolist())
            ]
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_sizes[ids]), offsets
        )
        return to_ragged_list_array(ids.astype(np.int32), np.diff(token_offsets))

"""Byte-level BPE encoding and decoding, with merge rounds vectorized across words.

The symbols of all unseen words in a batch are stored in one flat array. Each round merges every occurrence of each
word's lowest-ranked pair. Ranks are found by binary search over the sorted merge table keys, and only pairs
adjacent to a merge are looked up again. Fully merged words are removed from the array. Words are pre-split between
bytes that no merge can join, which does not affect the output and saves thousands of rounds on very long words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from foldwise.arrays import to_vector
from foldwise.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    get_sizes,
    sliced_udf,
)
from foldwise.llm.frames import with_struct_fields
from foldwise.llm.vocabulary import (
    PieceEncoder,
    Vocabulary,
    parse_vocabulary,
    broadcast_tokenizer,
)

# Byte-level pre-tokenization pattern. Merges apply only within the words it matches.
_WORD = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@cache
def _newer_unicode_alphanumerics() -> frozenset[str]:
    """Return Unicode letters and digits too new for the tokenizers library, which treats them as punctuation."""
    alphanumerics = "".join(
        regex.findall(r"[\p{L}\p{N}]+", "".join(map(chr, range(0x40000))))
    )
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return frozenset(
        char
        for char in alphanumerics
        if unicodedata.category(char) == "Cn" and len(split(f"!{char}")) == 1
    )


def _pretokenize(text: str) -> list[str]:
    unsupported_chars = _newer_unicode_alphanumerics()
    if text.isascii() or unsupported_chars.isdisjoint(text):
        return _WORD.findall(text)
    masked_text = "".join("!" if char in unsupported_chars else char for char in text)
    return [text[slice(*word.span())] for word in _WORD.finditer(masked_text)]


class MergeTable:
    """A vocabulary's BPE merge rules, indexed for vectorized pair lookups."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._word_end = len(vocabulary.tokens)
        self._no_rank = len(vocabulary.merges)
        left_ids, right_ids, _ = vocabulary.merges.T
        keys = self._key(left_ids, right_ids)
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, self._no_rank).astype(np.int32)
        token_bytes, offsets = flatten_bytes(vocabulary.tokens)
        self._may_join = np.zeros((256, 256), bool)
        self._may_join[
            token_bytes[offsets[left_ids + 1] - 1], token_bytes[offsets[right_ids]]
        ] = True
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def encode(self, texts: list[str]) -> np.ndarray:
        """Encode the texts and return their concatenated token IDs."""
        words = []
        for text in texts:
            for i, segment in enumerate(self._added.split(text)):
                words += [segment] if i % 2 else _pretokenize(segment)
        return self._merge(self._symbols(pa.array(words, pa.large_string())))

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Return the initial symbols: one ID per byte or added token, with an unmergeable sentinel after each word."""
        data, offsets = flatten_bytes(words)
        added_tokens = self._vocabulary.added
        symbols = self._vocabulary.byte_ids[data]
        for word_idx in np.flatnonzero(
            to_vector(pc.is_in(words, pa.array(list(added_tokens), words.type)))
        ):
            symbols[offsets[word_idx] : offsets[word_idx + 1]] = self._word_end
            symbols[offsets[word_idx]] = added_tokens[words[word_idx].as_py()]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[data[:-1], data[1:]]
        is_boundary[offsets[1:]] = True
        return np.insert(symbols, np.flatnonzero(is_boundary), self._word_end)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        token_ids = np.full(len(symbols), self._word_end, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        ranks = self._rank(symbols, np.roll(symbols, -1))
        while len(symbols):
            ends = np.flatnonzero(symbols == self._word_end) + 1
            sizes = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - sizes), sizes)
            is_active = min_ranks != self._no_rank
            finished_idx = np.flatnonzero(~is_active)
            token_ids[positions[finished_idx]] = symbols[finished_idx]

            pair_idx = np.flatnonzero((ranks == min_ranks) & is_active)
            # Pairs overlap in a run such as "aaaa", so merge only every other pair.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(pair_idx, prepend=-2) > 1, pair_idx, 0)
            )
            pair_idx = pair_idx[(pair_idx - run_starts) & 1 == 0]
            symbols[pair_idx] = self._vocabulary.merges[ranks[pair_idx], 2]
            ranks[pair_idx] = -1
            is_active[pair_idx + 1] = False

            active_idx = np.flatnonzero(is_active)
            symbols = symbols[active_idx]
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            merged_idx = np.flatnonzero(ranks < 0)
            ranks[merged_idx] = self._rank(symbols[merged_idx], symbols[merged_idx + 1])
            ranks[merged_idx - 1] = self._rank(
                symbols[merged_idx - 1], symbols[merged_idx]
            )
        return token_ids[token_ids != self._word_end]

    def _key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._word_end + 1) + right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._ranks[indices], np.int32(self._no_rank)
        )


def _encode_slices(
    tokenizer_json: str, slices: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    vocabulary = parse_vocabulary(tokenizer_json)
    return map(PieceEncoder(vocabulary, MergeTable(vocabulary).encode), slices)


def _decode_token_ids(tokenizer_json: str, id_lists: pa.Array) -> pa.StringArray:
    tokens = parse_vocabulary(tokenizer_json).tokens
    ids = to_vector(pc.list_flatten(id_lists).fill_null(-1))
    data, offsets = flatten_bytes(
        tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    )
    texts = unflatten_bytes(data, offsets[sizes_to_offsets(get_sizes(id_lists))])
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def encode(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace ``token_ids`` with the encoding of each full ``text``, matching the tokenizers library.

    No special tokens are inserted, but any that appear in the text are mapped to their IDs. Null and empty texts
    produce no IDs. Rows are encoded independently without a shuffle, so document IDs, duplicates and other columns
    have no effect. Empty input returns an empty DataFrame.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    encode_udf = sliced_udf(
        docs.sparkSession,
        lambda slices: _encode_slices(tokenizer_bc.value, slices),
        "array<int>",
    )
    return docs.withColumn("token_ids", encode_udf(F.make_valid_utf8(F.col("text"))))


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``token_ids``, including special tokens.

    A null array decodes to an empty string. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    tokenizer_bc = broadcast_tokenizer(df.sparkSession, tokenizer_path)
    decode_udf = sliced_udf(
        df.sparkSession,
        lambda slices: (_decode_token_ids(tokenizer_bc.value, ids) for ids in slices),
        "string",
    )
    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF to avoid serializing the token IDs back to Python."""
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_and_decode(slices: Iterator[pa.Array]) -> Iterator[pa.StructArray]:
        for ids in _encode_slices(tokenizer_bc.value, slices):
            yield pa.StructArray.from_arrays(
                [ids, _decode_token_ids(tokenizer_bc.value, ids)],
                ["token_ids", "decoded"],
            )

    round_trip_udf = sliced_udf(
        docs.sparkSession, encode_and_decode, "token_ids array<int>, decoded string"
    )
    return with_struct_fields(docs, round_trip_udf(F.make_valid_utf8(F.col("text"))))

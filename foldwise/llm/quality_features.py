"""Feature extraction for the quality classifier: hashed words, text statistics and metadata."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from foldwise.arrays import to_vector
from foldwise.functions.numeric import quoted
from foldwise.llm.batches import flatten_bytes
from foldwise.llm.factorisation import SparseRows

# Each statistic is in [0, 1] and is linearly interpolated between its two adjacent knots. Each knot is a feature.
KNOTS = np.array([0, 0.03, 0.1, 0.25, 0.5, 0.75, 1])
STATISTICS = (
    "length word_length line_length capitals digits symbols stops beyond_ascii white_space wordless_tokens "
    "vocabulary top_word doubled_words repeated_triples repeated_lines"
).split()

_LOWER, _UPPER, _DIGIT, _BEYOND_ASCII, _STOP, _SYMBOL, _SPACE, _BREAK = _KINDS = range(
    8
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A word's hash is the sum, over its bytes, of a random value for the byte times a random value for its position.
_BYTE_HASHES, _PLACE_DRAWS = np.random.PCG64(1).random_raw(512).reshape(
    2, 256
) | np.uint64(1)
_BYTE_HASHES = _BYTE_HASHES[list(bytes(range(256)).lower())]


def _classify_byte(byte: bytes) -> int:
    checks = (
        byte.islower(),
        byte.isupper(),
        byte.isdigit(),
        not byte.isascii(),
        byte in b".,;:'\"",
    )
    whitespace_class = _BREAK if byte == b"\n" else _SPACE
    return (
        checks.index(True)
        if any(checks)
        else whitespace_class if byte.isspace() else _SYMBOL
    )


_BYTE_CLASSES = np.array(
    [_classify_byte(bytes([value])) for value in range(256)], np.uint8
)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


def _run_starts(mask: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Mark the first byte of each run of true values in ``mask``. Runs never cross text boundaries."""
    prev_mask = np.append(False, mask)
    prev_mask[text_starts] = False
    return mask & ~prev_mask[:-1]


def _count_hashes(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the occurrences of each hash per text. Returns text indices, upper 32 hash bits and counts."""
    keys, counts = np.unique(
        text_indices << 32 | (hashes >> np.uint64(32)).astype(np.int64),
        return_counts=True,
    )
    return keys >> 32, keys & 0xFFFFFFFF, counts


class _TokenizedTexts:
    """A batch of texts tokenised into words: runs of letters and digits, with ASCII case folding."""

    def __init__(self, texts: pa.Array):
        data, self._offsets = flatten_bytes(texts)
        self._kinds = _BYTE_CLASSES[data]
        is_word_byte = self._kinds <= _BEYOND_ASCII
        is_word_start = _run_starts(is_word_byte, self._offsets)
        self._word_at = np.flatnonzero(is_word_start)
        word_offsets = np.flatnonzero(is_word_start[is_word_byte])
        self.n_words = np.diff(np.searchsorted(self._word_at, self._offsets))
        self._owners = np.repeat(np.arange(len(texts)), self.n_words)

        word_bytes = data[is_word_byte]
        word_starts = np.repeat(
            word_offsets.astype(np.uint8), np.diff(word_offsets, append=len(word_bytes))
        )
        positions = (
            np.arange(len(word_bytes), dtype=np.uint32).astype(np.uint8) - word_starts
        )
        self._hashes = _mix_hashes(
            np.add.reduceat(
                _BYTE_HASHES[word_bytes] * _PLACE_DRAWS[positions], word_offsets
            )
        )
        self.vocabulary = _count_hashes(self._owners, self._hashes)

    def statistics(self) -> np.ndarray:
        """Return a matrix with one row per text and one column per entry in ``STATISTICS``."""
        n_bytes, n_words, (text_indices, _, counts) = (
            np.diff(self._offsets),
            self.n_words,
            self.vocabulary,
        )
        bins = np.repeat(np.arange(len(n_bytes)) * len(_KINDS), n_bytes) + self._kinds
        class_counts = (
            np.bincount(bins, minlength=len(n_bytes) * len(_KINDS))
            .reshape(-1, len(_KINDS))
            .T
        )
        top_word_count = np.ones(len(n_bytes), np.int64)
        np.maximum.at(top_word_count, text_indices, counts)
        lines, trigrams = self._lines(), self._triples()
        n_tokens, n_nonword = self._tokens()
        repeats_previous = (self._hashes[1:] == self._hashes[:-1]) & (
            self._owners[1:] == self._owners[:-1]
        )

        def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        values = {
            "length": np.log2(1 + n_words) / 16,
            "word_length": safe_divide(
                class_counts[: _BEYOND_ASCII + 1].sum(axis=0), n_words
            )
            / 16,
            "line_length": np.log2(1 + safe_divide(n_words, self._count(lines[0])))
            / 12,
            "capitals": safe_divide(
                class_counts[_UPPER], class_counts[_UPPER] + class_counts[_LOWER]
            ),
            "digits": safe_divide(class_counts[_DIGIT], n_bytes),
            "symbols": safe_divide(class_counts[_SYMBOL], n_bytes),
            "stops": safe_divide(class_counts[_STOP], n_bytes),
            "beyond_ascii": safe_divide(class_counts[_BEYOND_ASCII], n_bytes),
            "white_space": safe_divide(
                class_counts[_SPACE] + class_counts[_BREAK], n_bytes
            ),
            "wordless_tokens": safe_divide(n_nonword, n_tokens),
            "vocabulary": safe_divide(
                np.log2(1 + self._count(text_indices)), np.log2(1 + n_words)
            ),
            "top_word": safe_divide(top_word_count - 1, n_words),
            "doubled_words": safe_divide(
                self._count(self._owners[1:][repeats_previous]), n_words
            ),
            "repeated_triples": safe_divide(self._count_repeats(*trigrams), n_words),
            "repeated_lines": safe_divide(
                self._count_repeats(*lines), self._count(lines[0])
            ),
        }
        return np.column_stack([values[name] for name in STATISTICS]).clip(0, 1)

    def _count(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(self.n_words))

    def _count_repeats(
        self, text_indices: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        return self._count(text_indices) - self._count(
            _count_hashes(text_indices, hashes)[0]
        )

    def _triples(self) -> tuple[np.ndarray, np.ndarray]:
        hashes = (
            _mix_hashes(_mix_hashes(self._hashes[:-2]) + self._hashes[1:-1])
            + self._hashes[2:]
        )
        in_same_text = self._owners[:-2] == self._owners[2:]
        return self._owners[2:][in_same_text], hashes[in_same_text]

    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each line that contains a word."""
        line_offsets = np.append(self._offsets, np.flatnonzero(self._kinds == _BREAK))
        first_word_indices = np.unique(np.searchsorted(self._word_at, line_offsets))[
            :-1
        ]
        return self._owners[first_word_indices], np.add.reduceat(
            self._hashes, first_word_indices
        )

    def _tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Count the whitespace-delimited tokens in each text, and those that contain no word."""
        token_starts = np.flatnonzero(_run_starts(self._kinds < _SPACE, self._offsets))
        is_nonword = np.minimum.reduceat(self._kinds, token_starts) > _BEYOND_ASCII
        return tuple(
            np.diff(np.searchsorted(starts, self._offsets))
            for starts in (token_starts, token_starts[is_nonword])
        )


@dataclass(frozen=True)
class FeatureSpace:
    """The feature vector layout, in order: a bias term, each statistic's knots, metadata buckets and word buckets.

    ``metadata`` lists column names. Numeric values are binned on a log scale, in half powers of two. All other values,
    including null, are categorical.
    """

    metadata: tuple[str, ...] = ()
    word_buckets: int = 1 << 15
    metadata_buckets: int = 1 << 10

    def __post_init__(self) -> None:
        if min(self.word_buckets, self.metadata_buckets) < 1:
            raise ValueError("word_buckets and metadata_buckets must be positive")

    @property
    def size(self) -> int:
        return (
            1 + len(STATISTICS) * len(KNOTS) + self.metadata_buckets + self.word_buckets
        )

    def inputs(self, docs: DataFrame) -> Column:
        """Build the input struct for :meth:`rows`: the document's text and the hash bucket of each metadata value."""

        def hash_to_bucket(name: str) -> Column:
            value = F.col(quoted(name))
            if isinstance(docs.schema[name].dataType, NumericType):
                value = F.signum(value) * F.rint(
                    2 * F.log2(1 + F.abs(value.cast("double")))
                )
            return F.pmod(F.xxhash64(F.lit(name), value), F.lit(self.metadata_buckets))

        buckets = F.array(*map(hash_to_bucket, self.metadata)).cast("array<long>")
        return F.struct(
            F.col("text").cast("binary").alias("text"), buckets.alias("metadata")
        )

    def rows(self, inputs: pa.StructArray) -> SparseRows:
        """Build sparse feature rows. Word features are sqrt(relative frequency), so they have unit L2 norm per text."""
        n = len(inputs)
        texts = _TokenizedTexts(inputs.field("text"))
        first_word_col = self.size - self.word_buckets
        positions = np.interp(texts.statistics(), KNOTS, np.arange(len(KNOTS)))
        lower = np.minimum(positions.astype(np.int64), len(KNOTS) - 2)
        knot_cols = 1 + np.arange(len(STATISTICS)) * len(KNOTS) + lower
        buckets = to_vector(inputs.field("metadata").flatten()).reshape(
            n, len(self.metadata)
        )
        fixed_columns = np.hstack(
            [
                np.zeros((n, 1), int),
                knot_cols,
                knot_cols + 1,
                first_word_col - 1 - buckets,
            ]
        )
        fixed_values = np.hstack(
            [
                np.ones((n, 1)),
                1 + lower - positions,
                positions - lower,
                np.ones(buckets.shape),
            ]
        )

        text_indices, hashes, counts = texts.vocabulary
        word_offsets = np.searchsorted(text_indices, np.arange(n + 1))
        insert_indices = np.repeat(word_offsets[:-1], fixed_columns.shape[1])
        columns = np.insert(
            first_word_col + hashes % self.word_buckets,
            insert_indices,
            fixed_columns.ravel(),
        )
        values = np.insert(
            np.sqrt(counts / texts.n_words[text_indices]),
            insert_indices,
            fixed_values.ravel(),
        )
        offsets = word_offsets + np.arange(n + 1) * fixed_columns.shape[1]
        return SparseRows(offsets, columns.astype(np.int32), values.astype(np.float32))

"""Remove duplicate passages using a sliding window of sentences.

Each span of consecutive sentences is hashed, and spans are grouped by hash across the corpus. The first
occurrence of a span is kept. Sentences covered by any later occurrence are removed from their document.

A passage that starts and ends inside long sentences may not contain a complete span. It gets a fallback span at
a content-defined position, as in winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from foldwise.llm.batches import (
    Batches,
    flatten_bytes,
    map_batches,
    sizes_to_offsets,
    iter_slices,
)
from foldwise.llm.frames import bind, unique_column_name, materialize

SPAN_BATCH_SIZE = 1 << 20

# A sentence ends at a newline, a full-width terminator, or terminators and closing marks followed by whitespace.
# Matches include trailing whitespace (and leading, for the first), so concatenating them reproduces the text.
_SENTENCE = re.compile(
    r"""(?!\Z)\s*+(?:[^.!?。！？\n]++|[.!?]++["')\]”’»]*+(?=\S))*+[.!?。！？]*+["')\]”’»]*+\s*+""",
)
_MAX_ID = np.iinfo(np.int64).max
_POSITION_FIELDS = ("owner", "version", "start")
_SPAN_DTYPE = np.dtype(
    [
        ("hash", "i8"),
        ("check", "i4"),
        ("owner", "i8"),
        ("version", "i4"),
        ("start", "i4"),
        ("end", "i4"),
    ]
)
_SPAN_SCHEMA = "hash long, check int, owner long, version int, start int, end int"
# Odd multiplier that spreads small sums across the 32-bit range.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Start and exclusive end indices of runs of sentences or words.
Runs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for treating a repeated run of sentences as a duplicate.

    A run needs ``sentences`` sentences and ``min_words`` words, which preserves common phrases. A run of
    ``long_words`` words qualifies regardless of sentence count. A verbatim passage of ``passage_words`` words is
    always detected, regardless of punctuation or sentence boundaries. Set it to 0 to remove only whole sentences.
    """

    sentences: int = 3
    min_words: int = 16
    long_words: int = 24
    passage_words: int = 50

    def __post_init__(self) -> None:
        if (
            min(self.sentences, self.min_words, self.long_words, self.passage_words + 1)
            < 1
        ):
            raise ValueError(
                "sentences, min_words and long_words must be positive, and passage_words not negative"
            )

    def spans(self, n_words: np.ndarray) -> Runs:
        """Return the bounds of the shortest qualifying runs that start or end at each sentence.

        These cover every longer run, so hashing them finds the same duplicates as hashing all runs.
        """
        n = len(n_words)
        ends = self._shortest(n_words)
        starts = n - self._shortest(n_words[::-1])[::-1]
        forward = np.flatnonzero(ends <= n)
        backward = np.flatnonzero(starts >= 0)
        backward = backward[ends[starts[backward]] != backward + 1]
        return np.concatenate([forward, starts[backward]]), np.concatenate(
            [ends[forward], backward + 1]
        )

    def stand_ins(
        self, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Runs:
        """Return a fallback run of words for each passage that does not strictly contain any of the given runs.

        The run is just over half the passage length and starts at the word with the minimum hash, so all copies
        of a passage select the same run, and overlapping passages usually share one.
        """
        n = len(word_hashes)
        size = self.passage_words // 2 + 1
        earliest = np.clip(ends - self.passage_words + 1, 0, starts)
        n_contained = np.cumsum(
            np.bincount(earliest, minlength=n + 1)
            - np.bincount(starts, minlength=n + 1)
        )
        uncovered = np.flatnonzero(n_contained[: -self.passage_words] == 0)
        keys = word_hashes.astype(np.int64) << 32 | np.arange(n)
        min_keys = reduce(
            np.minimum,
            (keys[uncovered + shift] for shift in range(self.passage_words - size + 1)),
        )
        fallback_starts = np.unique(min_keys & 0xFFFFFFFF)
        return fallback_starts, fallback_starts + size

    def _shortest(self, n_words: np.ndarray) -> np.ndarray:
        offsets = sizes_to_offsets(n_words)
        min_ends, long_ends = (
            np.searchsorted(offsets, offsets[:-1] + count)
            for count in (self.min_words, self.long_words)
        )
        return np.minimum(
            np.maximum(np.arange(len(n_words)) + self.sentences, min_ends), long_ends
        )


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, preserving trailing whitespace."""
    return _SENTENCE.findall(text)


@dataclass(frozen=True)
class _WordIndex:
    """Index of the words in a batch of texts, numbered across the batch. Offset arrays include a final end offset.

    ``plain`` holds each word followed by one space, at offsets ``plain_at``. ``raw_at`` and ``text_at`` are the
    offsets of words and texts in the original bytes. ``by_sentence`` and ``by_text`` are offsets counted in words.
    """

    plain: bytes
    plain_at: np.ndarray
    raw_at: np.ndarray
    text_at: np.ndarray
    by_sentence: np.ndarray
    by_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _WordIndex:
        data, text_offsets = flatten_bytes(texts)
        sizes = (
            len(sentence.encode())
            for text in texts.to_pylist()
            for sentence in split_sentences(text)
        )
        sentence_offsets = sizes_to_offsets(np.fromiter(sizes, np.int64))
        is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        is_boundary = np.append(True, is_space)
        is_boundary[sentence_offsets] = True
        is_word_start = is_boundary[:-1] & ~is_space
        raw_offsets = np.flatnonzero(np.append(is_word_start, True))
        packed_offsets = np.flatnonzero(np.append(is_word_start[~is_space], True))
        normalized = np.insert(data[~is_space], packed_offsets[1:], ord(" ")).tobytes()
        by_sentence = np.searchsorted(raw_offsets, sentence_offsets)
        by_text = np.searchsorted(raw_offsets, text_offsets)
        return cls(
            normalized,
            packed_offsets + np.arange(len(packed_offsets)),
            raw_offsets,
            text_offsets,
            by_sentence,
            by_text,
        )

    def draws(self) -> np.ndarray:
        """Return a pseudorandom hash of each word that depends only on its bytes."""
        return (
            np.add.reduceat(
                np.frombuffer(self.plain, np.uint8), self.plain_at[:-1], dtype=np.uint32
            )
            * _HASH_MULTIPLIER
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.by_text, word_indices, side="right") - 1

    def runs(self, rule: SpanRule) -> Runs:
        """Return the word ranges to hash."""
        starts, ends = (
            self.by_sentence[sentences]
            for sentences in rule.spans(np.diff(self.by_sentence))
        )
        in_same_text = self.text_of(starts) == self.text_of(ends - 1)
        starts, ends = starts[in_same_text], ends[in_same_text]
        if not rule.passage_words:
            return starts, ends
        # Passages must not cross text boundaries, so pass the boundaries in as empty runs.
        extra_starts, extra_ends = rule.stand_ins(
            self.draws(),
            *(np.append(bounds, self.by_text) for bounds in (starts, ends)),
        )
        return np.append(starts, extra_starts), np.append(ends, extra_ends)


def _hash_spans(rule: SpanRule, docs: pa.RecordBatch) -> np.ndarray:
    """Return the spans in a batch of documents, each with a 96-bit hash and its byte range."""
    index = _WordIndex.of(docs["text"])
    starts, ends = index.runs(rule)
    byte_ranges = zip(index.plain_at[starts].tolist(), index.plain_at[ends].tolist())
    digests = b"".join(
        [xxh3_128_digest(index.plain[start:end]) for start, end in byte_ranges]
    )
    doc_indices = index.text_of(starts)
    spans = np.empty(len(starts), _SPAN_DTYPE)
    doc_offsets = index.text_at[doc_indices]
    spans["hash"], spans["check"] = (
        np.frombuffer(digests, "<i8")[::2],
        np.frombuffer(digests, "<i4")[2::4],
    )
    spans["owner"], spans["version"] = (
        docs["owner"].to_numpy()[doc_indices],
        docs["version"].to_numpy()[doc_indices],
    )
    spans["start"] = np.where(
        starts == index.by_text[doc_indices], 0, index.raw_at[starts] - doc_offsets
    )
    spans["end"] = (
        np.minimum(index.raw_at[ends], index.text_at[doc_indices + 1]) - doc_offsets
    )
    return spans


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document."""
    by_start, by_end = (
        np.lexsort([spans[name], spans["version"], spans["owner"]])
        for name in ("start", "end")
    )
    spans, ends = spans[by_start], spans["end"][by_end]
    doc_keys = spans[["owner", "version"]]
    is_range_start = np.ones(len(spans), bool)
    is_range_start[1:] = (doc_keys[1:] != doc_keys[:-1]) | (
        spans["start"][1:] > ends[:-1]
    )
    merged = spans[is_range_start]
    merged["end"] = ends[np.roll(is_range_start, -1)]
    return merged


def _deduplicate_locally(buffer: list[np.ndarray]) -> Batches:
    """Deduplicate spans map-side. First occurrences go on to global ranking; duplicates get a null ``check``.

    As with partial aggregation, a passage reaches its reducer once per task, however frequent it is in the corpus.
    """
    spans = np.concatenate(buffer)
    buffer.clear()
    spans = spans[
        np.lexsort(
            [spans[name] for name in (*reversed(_POSITION_FIELDS), "check", "hash")]
        )
    ]
    spans = np.delete(spans, np.flatnonzero(spans[1:] == spans[:-1]))
    matches_previous = np.zeros(len(spans), bool)
    matches_previous[1:] = (spans["hash"][1:] == spans["hash"][:-1]) & (
        spans["check"][1:] == spans["check"][:-1]
    )
    duplicates = _merge_spans(spans[matches_previous])
    duplicates["hash"] = duplicates["owner"] ^ duplicates["version"]
    spans = np.concatenate([duplicates, spans[~matches_previous]])
    is_duplicate = np.arange(len(spans)) < len(duplicates)
    columns = [
        pa.array(spans[name], mask=is_duplicate if name == "check" else None)
        for name in _SPAN_DTYPE.names
    ]
    yield from pa.table(columns, _SPAN_DTYPE.names).to_batches(1 << 16)


def _extract_spans(rule: SpanRule, batches: Batches) -> Batches:
    buffer = []
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            buffer.append(_hash_spans(rule, batch[row_slice]))
            if sum(map(len, buffer)) >= SPAN_BATCH_SIZE:
                yield from _deduplicate_locally(buffer)
    if buffer:
        yield from _deduplicate_locally(buffer)


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges. Sorting starts and ends independently preserves their union."""

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    starts = F.sort_array(ranges["start"])
    ends = F.sort_array(ranges["end"])
    return bind(F.struct(starts.alias("starts"), ends.alias("ends")), merge)


def _remove_ranges(data: Column, ranges: Column) -> Column:
    starts = F.array_prepend(ranges["end"], 0)
    ends = F.array_append(ranges["start"], F.length(data))
    return F.array_join(
        F.zip_with(
            starts, ends, lambda a, b: F.substring(data, a + 1, b - a).cast("string")
        ),
        "",
    )


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentences from ``text`` that belong to a previously seen span long enough to satisfy ``rule``.

    Occurrences are ordered by ``doc_id``, then by position in the text. Spans are compared word by word, ignoring
    whitespace. All rows and columns are returned, and a ``removed`` column is added or replaced with the UTF-8
    byte ranges removed from the original text. The remaining text is preserved byte for byte. Only duplicated
    words are removed, so a sentence that partially overlaps a long passage keeps its other words.

    Null and empty texts are unchanged, and a full duplicate becomes empty. Null ids sort last. Rows with the same
    id and text count as one document, not as duplicates of each other; different texts with the same id are
    ordered by hash. Empty input returns no rows.
    """
    text = F.make_valid_utf8(F.col("text"))
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    text_hash = F.hash("text")
    texts = docs.filter(F.col("text") != "").select(
        doc_id.alias("owner"), text_hash.alias("version"), text.alias("text")
    )
    occurrence = F.rank().over(
        Window.partitionBy("hash", "check").orderBy(*_POSITION_FIELDS)
    )
    spans = map_batches(texts, partial(_extract_spans, rule), _SPAN_SCHEMA).withColumn(
        "occurrence", occurrence
    )
    duplicates = spans.filter(F.col("check").isNull() | (F.col("occurrence") > 1))
    ranges = duplicates.groupBy("owner", "version").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )

    id_col, hash_col, ranges_col = (
        unique_column_name(docs, name) for name in ("cut_owner", "cut_version", "cut")
    )
    removals = ranges.select("owner", "version", _merge_ranges(F.col("ranges"))).toDF(
        id_col, hash_col, ranges_col
    )
    # Avoid a broadcast join: the ranges grow with the corpus and expand to many times their stored size.
    removals = materialize(removals).hint("merge")
    joined = docs.join(
        removals, (doc_id == F.col(id_col)) & (text_hash == F.col(hash_col)), "left"
    )
    deduplicated_text = bind(
        text.cast("binary"), lambda data: _remove_ranges(data, F.col(ranges_col))
    )
    output_columns = {
        "text": F.when(F.col(ranges_col).isNull(), F.col("text")).otherwise(
            deduplicated_text
        ),
        "removed": F.coalesce(ranges_col, F.array()),
    }
    return joined.withColumns(output_columns).drop(id_col, hash_col, ranges_col)

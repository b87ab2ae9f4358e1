"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's training sample, using a suffix
automaton that takes one step per byte. A phrase costs log2(n) bits for its offset in an n-byte sample, plus a few bits
for its length, so bits per byte estimates the cross-entropy. The language with the lowest estimate is predicted.

Even text in an unknown language has a best match. To detect this, each language's expected bits per byte is calibrated
on held-out excerpts. Text that needs significantly more bits is treated as out of distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import flatten_bytes, sliced_udf
from foldwise.llm.cross_parsing import (
    count_phrases,
    has_letter,
    normalize_texts,
    build_suffix_automaton,
    split_into_windows,
)
from foldwise.llm.frames import unique_column_name, materialize, with_struct_fields
from foldwise.llm.language_samples import sample_excerpts
from foldwise.workers import broadcast

UNDETERMINED = "und"
# Automata are broadcast in groups of at most this size. Each additional group requires another pass over the texts.
GROUP_BYTES = 64 << 20
# An n-byte sample produces at most 3n edges of 12 bytes each, so this limit ensures every automaton fits in a group.
MAX_SAMPLE_BYTES = 1 << 20
# Bits to encode a phrase's length. Without this cost, scoring would favor the short, cheap phrases of small samples.
LENGTH_BITS = 6
# Hold out every fifth excerpt to calibrate the language's expected bits per byte.
HELD_OUT_EVERY = 5
# In-language text is expected to be at most this many deviations above the median bits per byte.
USUAL_DEVIATIONS = 4

MODEL = "lang string, n_bytes long, median_bits double, deviation double, edges binary, sample binary"
_NUMBERS = ("score", "phrase_length", "bits_per_byte", "usual_bits_per_byte", "bits")
_PREDICTION = ", ".join(["lang_pred string", *(f"{name} double" for name in _NUMBERS)])
_DEVIATIONS_PER_MEDIAN_ERROR = 1.4826


def bits_per_phrase(sample_bytes: int) -> float:
    return math.log2(max(sample_bytes, 256)) + LENGTH_BITS


@dataclass(frozen=True)
class LanguageProfile:
    """Fitted model for one language. Expects ``median_bits +/- deviation / sqrt(b)`` bits per byte for b-byte texts."""

    name: str
    n_bytes: int
    median_bits: float
    deviation: float
    edges: np.ndarray


def _fit_language(sample_bytes: int, group: pa.Table) -> pa.Table:
    excerpts = group.sort_by("place")["excerpt"].combine_chunks()
    is_held_out = np.arange(1, len(excerpts) + 1) % HELD_OUT_EVERY == 0
    sample = flatten_bytes(excerpts.filter(~is_held_out))[0][:sample_bytes].tobytes()
    edges = build_suffix_automaton(sample)
    phrase_cost = bits_per_phrase(len(sample))
    # Without held-out data for calibration, only require that phrases are longer than a single byte.
    median, deviation = phrase_cost / 2, 0.0
    if is_held_out.any():
        data, offsets = flatten_bytes(excerpts.filter(is_held_out))
        (windows, text_indices), sizes = split_into_windows(data, offsets), np.diff(
            offsets
        )
        bits_per_byte = (
            phrase_cost
            * np.bincount(text_indices, count_phrases(edges, windows))
            / sizes
        )
        median = np.median(bits_per_byte)
        deviation = _DEVIATIONS_PER_MEDIAN_ERROR * np.median(
            np.abs(bits_per_byte - median) * np.sqrt(sizes)
        )
    stats = {"n_bytes": len(sample), "median_bits": median, "deviation": deviation}
    model_row = {
        "lang": group["lang"][0].as_py(),
        **stats,
        "edges": edges.tobytes(),
        "sample": sample,
    }
    return pa.Table.from_pylist([model_row])


def fit_languages(
    labeled_docs: DataFrame, sample_bytes: int = 1 << 16, excerpt_bytes: int = 200
) -> DataFrame:
    """Return a model table with one suffix automaton per ``lang``, built from at most ``sample_bytes`` of its ``text``.

    Supports any number of languages. Each sample consists of distinct ``excerpt_bytes``-sized excerpts drawn from as
    many texts as possible, so long or heavily duplicated texts cannot dominate it. Duplicate rows, rows with a null
    ``lang`` and rows with no letters do not affect any sample.
    """
    if not 0 < excerpt_bytes <= sample_bytes <= MAX_SAMPLE_BYTES:
        raise ValueError(
            f"need 0 < excerpt_bytes <= sample_bytes <= {MAX_SAMPLE_BYTES}"
        )
    # Held-out excerpts may be longer than average, so reserve twice their expected share of the capacity.
    excerpts = sample_excerpts(
        labeled_docs,
        sample_bytes * (HELD_OUT_EVERY + 1) // (HELD_OUT_EVERY - 1),
        excerpt_bytes,
    )
    return materialize(
        excerpts.groupBy("lang").applyInArrow(
            lambda group: _fit_language(sample_bytes, group), MODEL
        )
    )


def _predict(languages: Sequence[LanguageProfile], texts: pa.Array) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    metrics = np.zeros((len(_NUMBERS), len(texts)))
    valid_rows = np.flatnonzero(has_letter(texts))
    if languages and len(valid_rows):
        data, offsets = normalize_texts(texts.take(valid_rows))
        (windows, text_indices), sizes = split_into_windows(data, offsets), np.diff(
            offsets
        )
        min_bits = np.full(len(valid_rows), np.inf)
        normalizer = np.zeros(len(valid_rows))
        for language in languages:
            n_phrases = np.bincount(
                text_indices, count_phrases(language.edges, windows)
            )
            bits = n_phrases * bits_per_phrase(language.n_bytes)
            is_best = bits < min_bits
            new_min = np.minimum(bits, min_bits)
            min_bits, normalizer = new_min, normalizer * np.exp2(
                new_min - min_bits
            ) + np.exp2(new_min - bits)
            upper_bound = (
                language.median_bits
                + USUAL_DEVIATIONS * language.deviation / np.sqrt(sizes)
            )
            labels[valid_rows[is_best]] = language.name
            metrics[1:, valid_rows[is_best]] = np.stack(
                [sizes / n_phrases, bits / sizes, upper_bound, bits]
            )[:, is_best]
        metrics[0, valid_rows] = 1 / normalizer
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), *metrics], ["lang_pred", *_NUMBERS]
    )


def _group_ranges(model: DataFrame) -> Iterator[Column]:
    """Yield range predicates that split the languages alphabetically into groups of at most ``GROUP_BYTES``."""
    lower_bound, group_size = F.lit(True), 0
    for lang, n_bytes in (
        model.select("lang", F.length("edges")).sort("lang").toLocalIterator()
    ):
        if group_size and group_size + n_bytes > GROUP_BYTES:
            yield lower_bound & (F.col("lang") < lang)
            lower_bound, group_size = F.col("lang") >= lang, 0
        group_size += n_bytes
    yield lower_bound


def _load_language_profiles(group: DataFrame) -> list[LanguageProfile]:
    rows = sorted(
        group.select("lang", "n_bytes", "median_bits", "deviation", "edges").collect()
    )
    return [
        LanguageProfile(
            *row[:-1],
            np.asfortranarray(np.frombuffer(row.edges, np.int32).reshape(-1, 3)),
        )
        for row in rows
    ]


def _merge_predictions(left: Column, right: Column) -> Column:
    """Pick the better prediction from two language groups and renormalize its score across both."""

    def renormalize(best: Column, other: Column) -> Column:
        normalizer = (
            1 / best["score"] + F.pow(2, best["bits"] - other["bits"]) / other["score"]
        )
        return best.withField("score", 1 / normalizer)

    merged = F.when(right["score"] == 0, left).when(
        right["bits"] < left["bits"], renormalize(right, left)
    )
    return merged.otherwise(renormalize(left, right))


def _with_prediction(docs: DataFrame, model: DataFrame, name: str) -> DataFrame:
    def score_group(
        df: DataFrame, profiles: Broadcast[list[LanguageProfile]]
    ) -> DataFrame:
        predict = sliced_udf(
            df.sparkSession,
            lambda slices: map(partial(_predict, profiles.value), slices),
            _PREDICTION,
        )
        prediction = predict(F.make_valid_utf8(F.col("text")))
        tmp_col = unique_column_name(df, name)
        if tmp_col == name:
            return df.withColumn(name, prediction)
        return (
            df.withColumn(tmp_col, prediction)
            .withColumn(name, _merge_predictions(F.col(name), F.col(tmp_col)))
            .drop(tmp_col)
        )

    *leading_groups, last_group = (
        model.filter(predicate) for predicate in _group_ranges(model)
    )
    for group in leading_groups:
        with broadcast(docs.sparkSession, _load_language_profiles(group)) as profiles:
            docs = materialize(score_group(docs, profiles))
    return score_group(
        docs,
        docs.sparkSession.sparkContext.broadcast(_load_language_profiles(last_group)),
    )


def identify_languages(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Predict the language of each full ``text`` using a model from :func:`fit_languages`. Requires no shuffle.

    Adds or replaces ``lang_pred``, ``score`` (the predicted language's probability, derived from code lengths and
    normalized over all languages in the model), ``phrase_length`` (mean match length in bytes), ``bits_per_byte``
    (encoding cost) and ``usual_bits_per_byte`` (the expected upper bound for in-language text of this length).
    Predictions depend only on the text, so duplicate rows get identical results.

    Ties are broken alphabetically. If the text is null or has no letters, or the model is empty, the prediction is
    ``und`` with all metrics set to 0. Empty input produces empty output.
    """
    name = unique_column_name(docs, "prediction")
    return with_struct_fields(
        _with_prediction(docs, model, name), F.col(name).dropFields("bits")
    ).drop(name)


def filter_known_languages(
    docs: DataFrame,
    model: DataFrame,
    min_score: float = 0.6,
    min_phrase_length: float = 2.0,
    tolerance: float = 0.4,
) -> DataFrame:
    """Keep rows whose text confidently matches one of the model's languages; see :func:`identify_languages`.

    A row is dropped if its text has no letters, is ambiguous between languages, or matches none: its phrases are too
    short, or it needs more than 1 + ``tolerance`` times the best language's ``usual_bits_per_byte``. An empty model
    drops all rows. Retained rows are unchanged.
    """
    name = unique_column_name(docs, "prediction")
    pred = F.col(name)
    is_confident = (
        (pred["score"] > 0)
        & (pred["score"] >= min_score)
        & (pred["phrase_length"] >= min_phrase_length)
    )
    is_in_distribution = (
        pred["bits_per_byte"] <= (1 + tolerance) * pred["usual_bits_per_byte"]
    )
    return (
        _with_prediction(docs, model, name)
        .filter(is_confident & is_in_distribution)
        .drop(name)
    )

"""Tests for cross-parsing language identification: parity with substring search, and held-out accuracy."""

import math
import random
import re
import zlib
from string import ascii_lowercase

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldwise.llm import jobs, language
from foldwise.llm.batches import flatten_bytes
from foldwise.llm.cross_parsing import (
    WINDOW_BYTES,
    count_phrases,
    build_suffix_automaton,
    split_into_windows,
)
from foldwise.llm.language import (
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from foldwise.llm.tables import read_documents
from tests.helpers import get_executed_plan, collect_sorted_tuples
from tests.llm.helpers import FOREIGN_TEXTS, documents, prose, with_clashing_columns

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ten"),
    "bb": ("zu", "ber", "ö", "kal"),
    "cc": ("да", "ли", "ст", "ов"),
}


@pytest.fixture(scope="module")
def model(spark):
    langs = list(SYLLABLES) * 30
    texts = [prose(n, 60, SYLLABLES[lang]) for n, lang in enumerate(langs)]
    edge_cases = {"unlabelled words": None, None: "dd", "": "dd", "123 ...": "dd"}
    return fit_languages(
        with_clashing_columns(
            documents(
                spark, [*texts, *edge_cases], langs=[*langs, *edge_cases.values()]
            )
        ),
        2000,
    )


def count_greedy_phrases(sample, text):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.text("abcd", min_size=1, max_size=60),
    st.integers(1, 20),
)
def test_suffix_automaton_finds_longest_matches(sample, text, repeats):
    text *= repeats
    windows, _ = split_into_windows(*flatten_bytes(pa.array([text])))
    expected = [
        count_greedy_phrases(sample, text[offset : offset + WINDOW_BYTES])
        for offset in range(0, len(text), WINDOW_BYTES)
    ]
    assert (
        count_phrases(build_suffix_automaton(sample.encode()), windows).tolist()
        == expected
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    docs = read_documents(spark, small_dir)
    result = jobs.document_languages(spark, small_dir)
    rows = result.join(docs, "doc_id").toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.98
    assert rows.score.between(0, 1).all()
    assert "Exchange" not in get_executed_plan(result)

    masked_lang = F.when(
        F.col("doc_id").isin(rows.doc_id[rows.held_out].tolist()), "xx"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", masked_lang).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_tuples(
        jobs.document_languages(spark, str(tmp_path))
    ) == collect_sorted_tuples(result)


def test_samples_are_size_limited_and_require_letters(spark, model):
    assert collect_sorted_tuples(model, "lang", "n_bytes") == [
        (lang, 2000) for lang in SYLLABLES
    ]
    with pytest.raises(ValueError, match="sample_bytes"):
        fit_languages(documents(spark, ["text"]), language.MAX_SAMPLE_BYTES + 1)


@pytest.mark.parametrize("group_bytes", [1, language.GROUP_BYTES])
def test_predictions_match_substring_search_regardless_of_group_size(
    spark, model, monkeypatch, group_bytes
):
    monkeypatch.setattr(language, "GROUP_BYTES", group_bytes)
    rng = random.Random(0)
    samples = dict(collect_sorted_tuples(model, "lang", "sample"))
    mixtures = [rng.sample(sum(SYLLABLES.values(), ("X", "7")), 4) for _ in range(60)]
    texts = [
        prose(n, rng.choice([1, 2, 5, 150]), syllables) + "k"
        for n, syllables in enumerate(mixtures)
    ]

    def reference_predict(text):
        normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()).lstrip()
        windows = [
            normalized[offset : offset + WINDOW_BYTES]
            for offset in range(0, len(normalized), WINDOW_BYTES)
        ]
        phrase_counts = {
            lang: sum(count_greedy_phrases(sample, window) for window in windows)
            for lang, sample in samples.items()
        }
        best_lang = min(phrase_counts, key=phrase_counts.get)
        bits_per_phrase = math.log2(2000) + language.LENGTH_BITS
        score = 1 / sum(
            2 ** (bits_per_phrase * (phrase_counts[best_lang] - count))
            for count in phrase_counts.values()
        )
        return best_lang, *map(
            pytest.approx,
            (
                score,
                len(normalized) / phrase_counts[best_lang],
                bits_per_phrase * phrase_counts[best_lang] / len(normalized),
            ),
        )

    predictions = identify_languages(documents(spark, [*texts, None]), model)
    rows = [
        row[1:]
        for row in collect_sorted_tuples(
            predictions,
            "doc_id",
            "lang_pred",
            "score",
            "phrase_length",
            "bits_per_byte",
        )
    ]
    assert rows == [*map(reference_predict, texts), ("und", 0, 0, 0)]


def test_fits_and_distinguishes_many_languages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language, "GROUP_BYTES", 4 << 20)
    rng = random.Random(0)
    langs = [f"l{n:03d}" for n in range(176)] * 10
    syllables = {
        lang: ["".join(rng.choices(ascii_lowercase, k=3)) for _ in range(6)]
        for lang in langs
    }
    docs = documents(
        spark,
        [prose(n, 40, syllables[lang]) for n, lang in enumerate(langs)],
        langs=langs,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(
        jobs.document_languages(spark, str(tmp_path)), "doc_id", "lang_pred"
    ) == list(enumerate(langs))


def test_duplicate_and_empty_rows_do_not_change_samples(spark, tiny_dir):
    docs = read_documents(spark, tiny_dir).select("lang", "text")
    first_doc = docs.first()
    filler_text = F.elt(
        (F.col("id") % 3 + 1).cast("int"),
        F.lit(""),
        F.lit(first_doc.text),
        F.col("id").cast("string"),
    )
    padded_docs = docs.union(
        spark.range(150_000).select(F.lit(first_doc.lang), filler_text)
    )
    assert collect_sorted_tuples(
        fit_languages(padded_docs, 8000)
    ) == collect_sorted_tuples(fit_languages(docs, 8000))


def test_filter_drops_unknown_languages_and_keeps_known_languages(spark, small_dir):
    docs = read_documents(spark, small_dir)
    fitted_model = fit_languages(docs)
    assert filter_known_languages(docs, fitted_model).count() >= 0.99 * docs.count()
    assert (
        filter_known_languages(documents(spark, FOREIGN_TEXTS), fitted_model).collect()
        == []
    )


def test_single_long_document_fills_language_sample(spark):
    texts = [
        prose(0, 5000, SYLLABLES["bb"]),
        *(prose(n, 60, SYLLABLES["aa"]) for n in range(200)),
    ]
    model = fit_languages(documents(spark, texts, langs=["bb", *["aa"] * 200]), 4000)
    assert collect_sorted_tuples(model, "lang", "n_bytes") == [
        ("aa", 4000),
        ("bb", 4000),
    ]


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = prose(0, 20_000, SYLLABLES["aa"]) + prose(
        0, 300_000, SYLLABLES["bb"]
    )
    uppercase_text = prose(99, 12, SYLLABLES["cc"]).upper()
    texts = [
        None,
        "",
        "12 — 34 🙂",
        mixed_language_text,
        uppercase_text,
        uppercase_text,
        "qqq",
        "汉字汉字汉字",
    ]
    docs = with_clashing_columns(documents(spark, texts, langs=[None] * 8))
    predictions = collect_sorted_tuples(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1:] for row in predictions[:7]] == [
        *[("und", 0)] * 3,
        ("bb", 1),
        ("cc", 1),
        ("cc", 1),
        ("aa", 1 / 3),
    ]
    filtered_docs = filter_known_languages(docs, model)
    assert filtered_docs.columns == docs.columns
    assert collect_sorted_tuples(filtered_docs, "doc_id", "score") == [
        (3, "mine"),
        (4, "mine"),
        (5, "mine"),
    ]

    assert identify_languages(docs.limit(0), model).collect() == []
    assert set(
        collect_sorted_tuples(
            identify_languages(docs, fit_languages(docs)), "lang_pred", "score"
        )
    ) == {("und", 0)}

"""Tests for the factorisation machine: parity with its pairwise definition, and held-out accuracy. Spam texts are synthetic."""

import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldwise.llm import jobs, quality
from foldwise.llm.factorisation import SparseRows, gradient, logits
from foldwise.llm.quality import (
    QualityModel,
    TrainingConfig,
    score_quality,
    train_quality_model,
)
from foldwise.llm.quality_features import KNOTS, STATISTICS, FeatureSpace
from foldwise.llm.tables import read_documents, read_labels
from foldwise.session import small_frame
from tests.helpers import get_executed_plan, read_job_output, collect_sorted_tuples
from tests.llm.helpers import documents, prose, with_clashing_columns

RNG = np.random.default_rng(0)
WEIGHTS = RNG.normal(0, 0.5, (4, 10))
ROWS = SparseRows(
    np.array([0, 1, 5, 12]), RNG.integers(10, size=12), RNG.normal(size=12)
)
LABELS_SCHEMA = "doc_id long, label int"


def extract_features(texts):
    metadata = pa.array([[]] * len(texts), pa.list_(pa.int64()))
    return FeatureSpace().rows(
        pa.StructArray.from_arrays([pa.array(texts), metadata], ["text", "metadata"])
    )


def test_logits_match_pairwise_definition():
    for row_idx, logit in enumerate(logits(WEIGHTS, ROWS)):
        _, columns, values = ROWS.take(np.array([row_idx]))
        pairs = combinations(zip(columns, values), 2)
        interactions = sum(
            WEIGHTS[1:, i] @ WEIGHTS[1:, j] * x * y for (i, x), (j, y) in pairs
        )
        assert logit == pytest.approx(WEIGHTS[0, columns] @ values + interactions)


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])
    feature_ids, grads = gradient(WEIGHTS, ROWS, labels)

    def log_loss(weights):
        return np.logaddexp(0, (1 - 2 * labels) * logits(weights, ROWS)).mean()

    for (factor_idx, feature_idx), grad in np.ndenumerate(grads):
        perturbation = np.zeros_like(WEIGHTS)
        perturbation[factor_idx, feature_ids[feature_idx]] = 1e-6
        assert grad == pytest.approx(
            (log_loss(WEIGHTS + perturbation) - log_loss(WEIGHTS - perturbation))
            / 2e-6,
            abs=1e-7,
        )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aAb1é .#\n", max_size=40), min_size=1, max_size=5))
def test_features_match_reference_counts_regardless_of_batching(texts):
    batch_features = extract_features(texts)
    for row_idx, text in enumerate(texts):
        _, columns, values = batch_features.take(np.array([row_idx]))
        single_features = extract_features([text])
        assert (
            columns.tolist() == single_features.columns.tolist()
            and values.tolist() == single_features.values.tolist()
        )

        knot_weights = np.bincount(columns, values, FeatureSpace().size)[
            1 : 1 + len(STATISTICS) * len(KNOTS)
        ]
        actual = dict(zip(STATISTICS, knot_weights.reshape(-1, len(KNOTS)) @ KNOTS))
        words, tokens = re.findall(r"\w+", text.lower()), text.split()
        trigrams = list(zip(words, words[1:], words[2:]))
        lines = [
            line
            for line in (
                sorted(re.findall(r"\w+", line)) for line in text.lower().split("\n")
            )
            if line
        ]
        expected = {
            "symbols": (text.count("#"), len(text.encode())),
            "wordless_tokens": (
                sum(not re.search(r"\w", token) for token in tokens),
                len(tokens),
            ),
            "doubled_words": (
                sum(first == second for first, second in zip(words, words[1:])),
                len(words),
            ),
            "repeated_triples": (len(trigrams) - len(set(trigrams)), len(words)),
            "repeated_lines": (len(lines) - len(set(map(tuple, lines))), len(lines)),
        }
        for name, (numerator, denominator) in expected.items():
            assert actual[name] == pytest.approx(
                numerator / max(denominator, 1), abs=1e-6
            ), name
        term_frequencies = sorted(
            count / len(words) for count in Counter(words).values()
        )
        assert sorted(values[1 + 2 * len(STATISTICS) :] ** 2) == pytest.approx(
            term_frequencies
        )


def test_interactions_learn_xor_but_linear_model_does_not(spark):
    topics = ["sun " * 5, "rain " * 5] * 200
    langs = ["en", "en", "de", "de"] * 100
    docs = documents(
        spark, [topic + prose(n, 6) for n, topic in enumerate(topics)], langs=langs
    )
    is_positive = np.arange(400) % 4 % 3 == 0
    labels = small_frame(spark, enumerate(is_positive[:300].astype(int)), LABELS_SCHEMA)

    def held_out_accuracy(rank):
        model = train_quality_model(
            docs, labels, FeatureSpace(("lang",)), TrainingConfig(rank=rank)
        )
        scores = np.array(
            collect_sorted_tuples(score_quality(docs, model), "doc_id", "score")
        )[:, 1]
        return ((scores > 0.5) == is_positive)[300:].mean()

    assert held_out_accuracy(0) < 0.75 and held_out_accuracy(8) > 0.95


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    result = jobs.document_quality(spark, small_dir, str(tmp_path))
    docs = read_documents(spark, small_dir)
    labels = read_labels(spark, small_dir)
    rows = result.join(labels, "doc_id", "left").toPandas()
    assert len(rows) == docs.count() and rows.score.between(0, 1).all()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    assert (rows.predicted == (rows.score >= 0.7)).all()
    assert (rows.predicted == rows.quality)[rows.held_out].groupby(
        rows.quality
    ).mean().min() > 0.9
    assert "Exchange" not in get_executed_plan(result)

    model = QualityModel.from_table(
        read_job_output(spark, tmp_path, "document_quality", "model")
    )
    assert collect_sorted_tuples(
        score_quality(docs, model), "doc_id", "score"
    ) == collect_sorted_tuples(result, "doc_id", "score")
    flipped_label = F.when(
        F.col("doc_id").isin(rows.doc_id[rows.held_out].tolist()), 1 - F.col("quality")
    )
    labels.withColumn(
        "quality", flipped_label.otherwise(F.col("quality"))
    ).write.parquet(str(tmp_path / "labels.parquet"))
    masked_docs = docs.withColumns({"lang": F.lit("xx"), "source": F.lit("xx")})
    masked_docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(
        jobs.document_quality(spark, str(tmp_path))
    ) == collect_sorted_tuples(result)


def test_sample_size_is_capped_and_model_is_independent_of_partitioning(
    spark, small_dir, monkeypatch
):
    docs = read_documents(spark, small_dir)
    labels = read_labels(spark, small_dir).selectExpr("doc_id", "quality label")
    unmatched_labels = spark.range(10**6, 10**6 + 5000).selectExpr("id", "1")
    assert (
        quality._sample_labels(docs, labels.union(unmatched_labels), 150)
        .join(docs, "doc_id")
        .count()
        == 150
    )
    config = TrainingConfig(max_examples=150, passes=2, steps=20, shard_rows=40)
    model = train_quality_model(docs, labels, training=config)
    monkeypatch.setattr(quality, "MAX_BROADCAST_IDS", 0)
    retrained_model = train_quality_model(
        docs.union(docs).repartition(7),
        labels.union(labels).union(unmatched_labels),
        training=config,
    )
    assert np.array_equal(model.weights, retrained_model.weights)


def test_handles_edge_case_rows(spark):
    texts = [
        prose(n, 20 * n + 20) if n % 3 else "BUY NOW $$$ " * (5 + 3 * n)
        for n in range(60)
    ]
    edge_cases = [
        None,
        "",
        "",
        " \n",
        prose(0, 20_000),
        prose(0, 2000) + "BUY NOW $$$ " * 200_000,
        "a" * 300_000,
    ]
    docs = with_clashing_columns(
        documents(spark, texts + edge_cases, ids=[*range(61), 61, 61, *[None] * 4])
    )
    label_rows = [
        *((n, int(n % 3 > 0)) for n in range(62)),
        (0, None),
        (None, 1),
        (3, 7),
        (61, 0),
        (999, 1),
    ]
    labels = with_clashing_columns(small_frame(spark, label_rows, LABELS_SCHEMA))
    feature_space = FeatureSpace(("source",))
    model = train_quality_model(docs, labels, feature_space)
    result = score_quality(docs, model)
    assert result.columns == docs.columns
    (
        null_score,
        empty_score,
        duplicate_empty_score,
        whitespace_score,
        long_prose_score,
        trailing_spam_score,
        single_word_score,
    ) = [row.score for row in result.collect()[60:]]
    assert (
        0 <= null_score == empty_score == duplicate_empty_score <= 1
        and 0 <= whitespace_score <= 1
        and 0 <= single_word_score <= 1
    )
    assert trailing_spam_score < 0.3 and long_prose_score > 0.7
    assert score_quality(docs.limit(0), model).collect() == []
    assert set(
        collect_sorted_tuples(
            score_quality(docs, train_quality_model(docs.limit(0), labels)), "score"
        )
    ) == {(0.5,)}

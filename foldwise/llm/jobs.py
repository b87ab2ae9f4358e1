"""Table-level jobs that run each corpus operator with its default settings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import constant_array
from foldwise.llm import bpe
from foldwise.llm.embedding_dedup import StableHashing, group_similar_embeddings
from foldwise.llm.frames import materialize
from foldwise.llm.hard_negatives import MiningConfig, mine_hard_negatives
from foldwise.llm.language import fit_languages, identify_languages
from foldwise.llm.licenses import scan_licenses
from foldwise.llm.mixing import mix_sources
from foldwise.llm.quality import TrainingConfig, score_quality, train_quality_model
from foldwise.llm.quality_features import FeatureSpace
from foldwise.llm.secret_findings import generate_synthetic_findings
from foldwise.llm.secret_scan import scan_secrets, train_secret_classifier
from foldwise.llm.simhash import simhash_groups
from foldwise.llm.spans import SpanRule, remove_repeated_spans
from foldwise.llm.tables import (
    DOCUMENTS_SCHEMA,
    read_documents,
    read_embeddings,
    read_labels,
)
from foldwise.llm.token_files import read_token_files, write_token_files
from foldwise.llm.top_k import top_k
from foldwise.llm.vectors import is_finite_vector
from foldwise.llm.whitening import (
    Moments,
    Whitening,
    fit_whitening,
    compute_vector_moments,
    whiten,
)
from foldwise.sources.store import Outputs
from foldwise.sources.tables import table_path

__all__ = [
    "mixed_sources",
    "top_inner_products",
    "repeated_passages",
    "embedding_near_copies",
    "bpe_round_trip",
    "document_licenses",
    "file_licenses",
    "text_near_copies",
    "masked_secrets",
    "document_languages",
    "language_model",
    "token_shards",
    "hard_negatives",
    "hard_negatives_under_label_noise",
    "document_quality",
    "whitened_embeddings",
    "whitening_report",
]


def _is_held_out(n_folds: int, held_out_fold: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(held_out_fold)


def mixed_sources(
    spark: SparkSession,
    data_dir: str,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 1,
) -> DataFrame:
    """Resample and shuffle documents, weighting each source by its size raised to ``exponent``."""
    return mix_sources(
        read_documents(spark, data_dir), exponent=exponent, epochs=epochs, seed=seed
    )


def top_inner_products(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Run exact top-k inner product search over quantized embeddings, using every ``query_every``-th ID as a query."""
    vectors = read_embeddings(spark, data_dir)
    return top_k(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k, scale=scale
    )


def repeated_passages(
    spark: SparkSession,
    data_dir: str,
    sentences: int = 3,
    min_words: int = 16,
    long_words: int = 24,
    passage_words: int = 50,
) -> DataFrame:
    """Deduplicate passages and return each document's remaining text and removed byte ranges.

    The first occurrence is kept. If ``passage_words`` is 0, only whole sentences are removed.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    n_removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    cleaned = remove_repeated_spans(
        docs, SpanRule(sentences, min_words, long_words, passage_words)
    )
    return cleaned.withColumn("n_removed_bytes", n_removed_bytes)


def embedding_near_copies(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.93,
    miss_rate: float = 1e-3,
    hashes_per_table: int | None = None,
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, linking pairs with cosine similarity >= ``threshold``.

    By default, ``hashes_per_table`` is derived from the largest label's row count. The miss rate does not depend on it.
    """
    vectors = read_embeddings(spark, data_dir)
    max_label_rows = (
        vectors.groupBy("label")
        .agg(F.count("label").alias("n_rows"))
        .agg(F.max("n_rows"))
        .first()[0]
    )
    hashing = StableHashing.for_rows(max_label_rows or 0, threshold, miss_rate)
    hashing = replace(
        hashing, hashes_per_table=hashes_per_table or hashing.hashes_per_table
    )
    return group_similar_embeddings(vectors, hashing, within="label")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of its token IDs and decoded text."""
    return bpe.round_trip(read_documents(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.7
) -> DataFrame:
    """Detect each document's declared or inherited license.

    The file path is built as ``<source>/<path>``, falling back to ``<source>/<doc_id>`` if ``path`` is missing.
    """
    docs = spark.read.schema(f"{DOCUMENTS_SCHEMA}, path string").parquet(
        table_path(data_dir, "documents")
    )
    path = F.concat_ws(
        "/",
        F.coalesce("source", F.lit("unknown")),
        F.coalesce("path", F.col("doc_id").cast("string")),
    )
    return scan_licenses(docs.withColumn("path", path), min_cosine=min_cosine)


def file_licenses(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.7
) -> DataFrame:
    """Detect the declared or inherited license of each row in the ``files`` table (``doc_id``, ``path``, ``text``)."""
    return scan_licenses(
        spark.read.parquet(table_path(data_dir, "files")), min_cosine=min_cosine
    )


def text_near_copies(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = simhash_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def masked_secrets(
    spark: SparkSession,
    data_dir: str,
    findings_path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Mask credentials in each document and report the location and score of each candidate.

    The classifier is trained on the reviewed findings in the Parquet table at ``findings_path``, or on synthetic
    findings if no path is given.
    """
    classifier = train_secret_classifier(
        spark.read.parquet(findings_path)
        if findings_path
        else generate_synthetic_findings(spark)
    )
    scanned = scan_secrets(
        read_documents(spark, data_dir), classifier, "source", min_score
    )
    return scanned.select("doc_id", "text", "n_secrets", "findings")


def document_languages(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 4,
    held_out_fold: int = 2,
    sample_bytes: int = 1 << 16,
) -> DataFrame:
    """Predict each document's language, holding one fold out of training so accuracy can be evaluated."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", _is_held_out(n_folds, held_out_fold)
    )
    model = fit_languages(docs.filter(~F.col("held_out")), sample_bytes)
    predictions = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "phrase_length", "bits_per_byte"
    )


def language_model(
    spark: SparkSession, data_dir: str, sample_bytes: int = 1 << 16
) -> DataFrame:
    """Fit a language ID model on all labeled documents. Once saved, it lets the pipeline filter unlabeled corpora."""
    return fit_languages(read_documents(spark, data_dir), sample_bytes)


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write token IDs to a new directory of binary shards, then read back each document's offset and checksum."""
    shard_dir = Outputs.of_job(spark, "token_shards", output_dir).new_path("tokens")
    write_token_files(
        read_documents(spark, data_dir), shard_dir, tokenizer_path, end_id
    )
    tokens = read_token_files(spark, shard_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_bytes").alias("ids_crc32")
    )


def hard_negatives(
    spark: SparkSession,
    data_dir: str,
    n_positives: int = MiningConfig.n_positives,
    n_negatives: int = MiningConfig.n_negatives,
    least_percent: int = MiningConfig.least_percent,
    most_percent: int = MiningConfig.most_percent,
    anchor_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets, using every ``anchor_every``-th ID as an anchor."""
    config = MiningConfig(n_positives, n_negatives, least_percent, most_percent)
    return mine_hard_negatives(
        read_embeddings(spark, data_dir),
        F.col("vec_id") % anchor_every == 0,
        config,
        scale,
    )


def hard_negatives_under_label_noise(
    spark: SparkSession,
    data_dir: str,
    relabel_every: int = 7,
    n_labels: int = 10,
    anchor_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Mine triplets after relabeling every ``relabel_every``-th ID as ``(label + 1) % n_labels``.

    Compare the output with ``hard_negatives`` to measure how much training data a known label noise rate corrupts.
    """
    vec_id = F.col("vec_id")
    label = F.col("label").cast("long")
    noisy_label = F.when(vec_id % relabel_every == 0, (label + 1) % n_labels).otherwise(
        label
    )
    vectors = read_embeddings(spark, data_dir).withColumn("label", noisy_label)
    return mine_hard_negatives(
        vectors, vec_id % anchor_every == 0, MiningConfig(), scale
    )


def document_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_score: float = 0.7,
    n_folds: int = 4,
    held_out_fold: int = 2,
    max_examples: int = TrainingConfig.max_examples,
    rank: int = TrainingConfig.rank,
    passes: int = TrainingConfig.passes,
) -> DataFrame:
    """Score document quality with a model trained on at most ``max_examples`` rows of ``labels``.

    The only metadata feature is ``n_chars``, to avoid bias toward a language or source. One fold is held out of
    training so accuracy can be evaluated. Writes the ``model`` table.
    """
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(n_folds, held_out_fold)
    labels = (
        read_labels(spark, data_dir)
        .filter(~held_out)
        .withColumnRenamed("quality", "label")
    )
    model = train_quality_model(
        docs,
        labels,
        FeatureSpace(("n_chars",)),
        TrainingConfig(max_examples, rank, passes),
    )
    Outputs.of_job(spark, "document_quality", output_dir).report(
        {"model": model.as_table(spark)}
    )
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_components: int = 32,
) -> DataFrame:
    """Whiten each embedding and keep its first ``n_components`` components. Writes the ``model`` table."""
    vectors = read_embeddings(spark, data_dir)
    model = fit_whitening(vectors, n_components)
    Outputs.of_job(spark, "whitened_embeddings", output_dir).report(
        {"model": model.as_table(spark)}
    )
    return whiten(vectors, model).select(
        "vec_id", F.col("whitened").alias("embedding"), "label"
    )


def _scaled_squared_distance(vector: str, moments: Moments) -> Column:
    """Return an integer vector's squared distance from the mean times ``n_rows ** 2``, or null on 64-bit overflow."""
    n_rows = F.lit(moments.n_rows).cast("long")
    totals = constant_array(moments.totals or [0], "bigint")
    diffs = F.zip_with(
        vector,
        totals,
        lambda x, total: F.try_subtract(F.try_multiply(n_rows, x), total),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )


def whitening_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_components: int = 32,
    scale: int = 64,
    zero_point: int = 1_000_000,
) -> DataFrame:
    """Whiten embeddings quantized as ``floor(scale * x) + zero_point``, returning one row per vector and component.

    Each row has the ``whitened`` value, the vector count ``n``, the vector's exact scaled squared distance from the
    mean (``deviation``), the component's ``explained`` variance ratio, and the overall ``identity_error``.
    Writes the ``model`` table.
    """
    vector = F.col("embedding")
    quantized = F.transform(
        vector, lambda x: F.floor(x.cast("double") * scale) + zero_point
    )
    vectors = (
        read_embeddings(spark, data_dir)
        .filter(is_finite_vector(vector))
        .withColumn("embedding", quantized)
    )
    moments = compute_vector_moments(vectors)
    model = Whitening.of(moments, n_components)
    Outputs.of_job(spark, "whitening_report", output_dir).report(
        {"model": model.as_table(spark)}
    )

    deviation = _scaled_squared_distance("embedding", moments).alias("deviation")
    whitened_df = materialize(
        whiten(vectors, model).select("vec_id", deviation, "whitened")
    )
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(moments.n_rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(
            F.lit(model.explained.tolist()).cast("array<double>"), F.col("place")
        ).alias("explained"),
        F.lit(compute_vector_moments(whitened_df, "whitened").identity_error).alias(
            "identity_error"
        ),
    )

"""Structured Streaming jobs.

Each job streams one input table, ``files_per_batch`` files per micro-batch, and returns its stored result
once all available files are processed. A rerun with the same ``output_dir`` reads only new files. If
``interval`` is set, the job runs indefinitely.

No job sets a watermark, because late records must not be dropped. Jobs that deduplicate therefore keep
every key in state, which is why ``build_session`` uses the on-disk RocksDB state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import is_vector
from foldwise.operators import curves
from foldwise.operators.predictions import with_labels
from foldwise.operators.scaling import compute_feature_moments
from foldwise.operators.selection import last_row_per_key
from foldwise.plans.ingest import to_mail_rows
from foldwise.plans.logs import filter_valid_records
from foldwise.plans.prepare import to_labelled_mail_rows
from foldwise.plans.stored_models import load_classifier
from foldwise.session import cached
from foldwise.sources import lines
from foldwise.sources.catalog import CLASSIFICATION_SOURCES, SOURCES, load_labels
from foldwise.sources.store import Outputs
from foldwise.sources.tables import DIGIT_PIXELS, SCHEMAS, stream_table
from foldwise.streaming.runner import run_stream

__all__ = [
    "stream_feature_moments",
    "stream_hourly_accuracy",
    "stream_ingest_mail",
    "stream_score_digits",
    "stream_training_progress",
]

FILES_PER_BATCH = 1000

FILE_TALLY = (
    "file_id bigint, n_good bigint, n_bad bigint, n_blank bigint, n_spam bigint"
)
MOMENTS = "feature_no int, n_values bigint, mean double, deviation double"
PREDICTIONS = "row_id bigint, score double, prediction int, is_correct boolean"
HOURLY_COUNTS = "hour_start timestamp, data_set string, algorithm string, n_test bigint, n_correct bigint"
FIT_PROGRESS = (
    "candidate_id bigint, inner_fold int, n_epochs int, last_epoch int, last_loss double, best_epoch int, "
    "best_loss double, epochs_since_best int, batch bigint"
)


def _make_sum_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    def merge(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in counts.columns if name not in keys]
        )

    return merge


def stream_ingest_mail(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate and ingest mail file lines as they arrive, and return line counts per file.

    Writes the ``rows``, ``quarantine`` and ``tally`` tables.
    """
    outputs = Outputs.of_job(spark, "stream_ingest_mail", output_dir)
    line_counts = outputs.merged_table("tally", _make_sum_merger("file_id"))
    raw_lines = stream_table(spark, data_dir, "file_lines", files_per_batch)

    def count_lines(parsed: DataFrame) -> DataFrame:
        reason = F.col("reason")
        return parsed.groupBy("file_id").agg(
            F.count_if(reason.isNull()).alias("n_good"),
            F.count_if(reason != lines.BLANK).alias("n_bad"),
            F.count_if(reason == lines.BLANK).alias("n_blank"),
            F.count_if(reason.isNull() & (F.col("label") == 1)).alias("n_spam"),
        )

    sinks = [
        lambda parsed, batch_id: outputs.table("rows").append(
            to_mail_rows(parsed), batch_id
        ),
        lambda parsed, batch_id: outputs.table("quarantine").append(
            lines.filter_invalid_lines(parsed), batch_id
        ),
        lambda parsed, batch_id: line_counts.upsert(count_lines(parsed), batch_id),
    ]
    run_stream(
        lines.parse_labelled_lines(raw_lines, "mail"), outputs, sinks, interval=interval
    )
    return line_counts.read(FILE_TALLY)


def stream_feature_moments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the running mean and sample standard deviation of each mail feature's finite values, for scaling.

    The streaming state is one row per feature. Writes the ``moments`` table.
    """
    outputs = Outputs.of_job(spark, "stream_feature_moments", output_dir)
    moments = outputs.table("moments")
    n = F.col("n_values")
    stddev = F.when(
        F.col("least") < F.col("greatest"), F.sqrt(F.col("variance") * n / (n - 1))
    ).otherwise(0.0)
    stats = compute_feature_moments(
        to_labelled_mail_rows(
            stream_table(spark, data_dir, "mail_features", files_per_batch)
        )
    ).select("feature_no", "n_values", "mean", F.when(n > 1, stddev).alias("deviation"))
    run_stream(
        stats,
        outputs,
        [lambda batch_df, _: moments.replace(batch_df.coalesce(1))],
        "complete",
        interval,
    )
    return moments.read(MOMENTS)


def stream_score_digits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    model_dir: str | None = None,
    model_name: str = "digit_dense",
) -> DataFrame:
    """Classify scans with a stored network as they arrive. ``score`` is the maximum logit.

    ``model_layers`` is read from ``model_dir`` if given. Writes results to ``predictions`` and malformed
    scans to ``quarantine``.
    """
    outputs = Outputs.of_job(spark, "stream_score_digits", output_dir)
    predictions = outputs.table("predictions")
    pixels = F.col("pixels")
    reason = F.col("reason")
    model = load_classifier(spark, model_dir or data_dir, model_name, DIGIT_PIXELS)
    scans = stream_table(spark, data_dir, "digit_scans", files_per_batch)
    is_malformed = ~is_vector(pixels, DIGIT_PIXELS)
    rejection_reason = F.when(
        F.array_size(pixels) == DIGIT_PIXELS, "bad_feature"
    ).otherwise("bad_length")
    scored = model.transform(scans.withColumn("features", pixels)).select(
        "row_id",
        F.array_max("logits").alias("score"),
        "prediction",
        F.when(
            SOURCES["digits"].task.has_valid_label(),
            F.col("prediction") == F.col("digit"),
        ).alias("is_correct"),
        "digit",
        F.when(is_malformed, pixels).alias("pixels"),
        F.when(is_malformed, rejection_reason).alias("reason"),
    )

    def write_predictions(df: DataFrame, batch_id: int) -> None:
        predictions.append(
            df.filter(reason.isNull()).select(
                "row_id", "score", "prediction", "is_correct"
            ),
            batch_id,
        )

    def write_quarantine(df: DataFrame, batch_id: int) -> None:
        outputs.table("quarantine").append(
            df.filter(reason.isNotNull()).select(*scans.columns, reason), batch_id
        )

    run_stream(
        scored, outputs, [write_predictions, write_quarantine], interval=interval
    )
    return predictions.read(PREDICTIONS)


def stream_hourly_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
    label_dir: str | None = None,
) -> DataFrame:
    """Track each logged classifier's accuracy by UTC hour. Late records count once, in their event-time hour.

    The labelled tables are read from ``label_dir`` if given. They are read once, then partitioned, sorted
    and cached for the join in every batch. Writes the ``hourly_counts`` table.
    """
    outputs = Outputs.of_job(spark, "stream_hourly_accuracy", output_dir)
    keys = ["hour_start", "data_set", "algorithm"]
    hourly = outputs.merged_table("hourly_counts", _make_sum_merger(*keys))
    labels = load_labels(spark, label_dir or data_dir, CLASSIFICATION_SOURCES)
    labels = labels.repartition("data_set", "row_id").sortWithinPartitions(
        "data_set", "row_id"
    )
    unix_seconds = F.unix_seconds("logged_at")
    records = (
        filter_valid_records(
            stream_table(spark, data_dir, "prediction_log", files_per_batch),
            CLASSIFICATION_SOURCES,
        )
        .withColumn(
            "hour_start",
            F.timestamp_seconds(unix_seconds - F.pmod(unix_seconds, F.lit(3600))),
        )
        .select("log_id", "row_id", "prediction", *keys)
        .dropDuplicates(["log_id"])
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate so a frequently scored row_id contributes only a few rows per hour to the join.
        counts = with_labels(
            batch_df.groupBy(*keys, "row_id", "prediction").count(), labels
        )
        n_correct = F.when(
            F.col("prediction") == F.col("label"), F.col("count")
        ).otherwise(0)
        hourly.upsert(
            counts.select(
                *keys, F.col("count").alias("n_test"), n_correct.alias("n_correct")
            ),
            batch_id,
        )

    with cached(labels):
        run_stream(records, outputs, [upsert_counts], interval=interval)
    return hourly.read(HOURLY_COUNTS).withColumn(
        "accuracy", F.col("n_correct") / F.col("n_test")
    )


def stream_training_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Track the validation loss of running fits: latest epoch, best epoch, and epochs since the best.

    A restarted fit can overwrite its best loss, so a running minimum would be incorrect. Instead, ``losses``
    holds the latest loss per epoch, and ``progress`` is recomputed for the fits affected by each batch.
    """
    outputs = Outputs.of_job(spark, "stream_training_progress", output_dir)
    losses = outputs.merged_table("losses", curves.latest_losses)
    progress = outputs.merged_table(
        "progress", lambda df: last_row_per_key(df, curves.FIT, ["batch"])
    )

    def update_progress(batch_df: DataFrame, batch_id: int) -> None:
        losses.upsert(batch_df, batch_id)
        # Candidate IDs are assigned in start order, so this range filter lets the scan skip finished searches.
        min_id, max_id = batch_df.agg(
            F.min("candidate_id"), F.max("candidate_id")
        ).first()
        in_range = F.col("candidate_id").between(F.lit(min_id), F.lit(max_id))
        fits = batch_df.select(curves.FIT).distinct()
        affected = losses.read(
            SCHEMAS["loss_log"],
            lambda df: df.filter(in_range).join(fits, curves.FIT, "semi"),
        )
        progress.upsert(
            curves.summarize_fit_progress(affected).withColumn(
                "batch", F.lit(batch_id).cast("bigint")
            ),
            batch_id,
        )

    validation_losses = stream_table(
        spark, data_dir, "loss_log", files_per_batch
    ).filter(curves.is_validation())
    run_stream(validation_losses, outputs, [update_progress], interval=interval)
    return progress.read(FIT_PROGRESS).drop("batch")

"""Jobs that profile, validate and prepare the source tables for training."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import constant_array, double_array
from foldwise.operators.folds import Shuffled
from foldwise.operators.profiling import count_labels, profile
from foldwise.operators.ranking import key_order, with_rank
from foldwise.operators.reshape import explode_pixels, union_with_tag
from foldwise.operators.scaling import fit_fold_scalings, fit_scaling, scale_by_fold
from foldwise.session import checkpoint, run_concurrently
from foldwise.sources.catalog import (
    CLASSIFICATION_SOURCES,
    DIGIT_PAIRS,
    SOURCES,
    load_data_set,
    load_regression_sets,
)
from foldwise.sources.store import Outputs
from foldwise.sources.tables import MAIL_FEATURES, read_table, table_path

__all__ = [
    "digit_gallery",
    "image_to_pixels",
    "label_counts",
    "prepare_class_catalog",
    "prepare_regression_catalog",
    "profile_tables",
    "standardize_by_fold",
    "standardize_features",
    "validate_data_sets",
]

PROFILED_TABLES = (
    "digit_scans",
    "mail_features",
    "fire_records",
    "airfoil_tests",
    "country_years",
)


def profile_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Profile each column of the raw source tables: data type, row count and non-missing count."""

    def profile_table(name: str) -> DataFrame:
        return profile(spark.read.parquet(table_path(data_dir, name)))

    return union_with_tag(
        dict(
            zip(
                tables,
                run_concurrently(
                    spark, [partial(profile_table, name) for name in tables]
                ),
            )
        ),
        "table_name",
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class label, including invalid ones, and rank the labels by frequency."""
    label_dfs = {}
    for name in CLASSIFICATION_SOURCES:
        table, task = SOURCES[name]
        label_dfs[name] = read_table(spark, data_dir, table).select(
            F.col(task.label_column).alias("label")
        )
    return count_labels(union_with_tag(label_dfs, "data_set"))


def _load_with_validation_errors(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    table, task = SOURCES[name]
    df = read_table(spark, data_dir, table)
    return df.withColumn("reason", task.fault(df))


def row_accounts(
    spark: SparkSession, data_dir: str, data_sets: Iterable[str]
) -> DataFrame:
    """Count each data set's source rows by status: 'accepted' or the reason for exclusion.

    For a digit pair, valid scans of all other digits are excluded as 'other_class'.
    """
    reason_dfs = {}
    for name in data_sets:
        status = F.lit("accepted")
        if name in DIGIT_PAIRS:
            status = F.when(F.col("digit").isin(*DIGIT_PAIRS[name]), status).otherwise(
                "other_class"
            )
        df = _load_with_validation_errors(
            spark, data_dir, "digits" if name in DIGIT_PAIRS else name
        )
        reason_dfs[name] = df.select(F.coalesce("reason", status).alias("reason"))
    return (
        union_with_tag(reason_dfs, "data_set")
        .groupBy("data_set", "reason")
        .agg(F.count("*").alias("n_rows"))
    )


def validate_data_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every row that is invalid for training, with its first validation error.

    Writes each source's full rows under ``accepted`` and ``quarantine``, plus a ``counts`` report.
    """
    outputs = Outputs.of_job(spark, "validate_data_sets", output_dir)
    reason = F.col("reason")

    def validate_and_write(name: str) -> DataFrame:
        df = _load_with_validation_errors(spark, data_dir, name)
        writes = [
            partial(
                outputs.table(f"accepted/{name}").replace,
                df.filter(reason.isNull()).drop("reason"),
            ),
            partial(
                outputs.table(f"quarantine/{name}").replace,
                df.filter(reason.isNotNull()),
            ),
        ]
        accepted_df, rejected_df = run_concurrently(spark, writes)
        return rejected_df.select("row_id", "reason").union(
            accepted_df.select("row_id", F.lit("accepted"))
        )

    status_df = union_with_tag(
        dict(
            zip(
                SOURCES,
                run_concurrently(
                    spark, [partial(validate_and_write, name) for name in SOURCES]
                ),
            )
        ),
        "data_set",
    )
    outputs.report(
        {
            "counts": status_df.groupBy("data_set", "reason").agg(
                F.count("*").alias("n_rows")
            )
        }
    )
    return status_df.filter(reason != "accepted")


def prepare_class_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the classification data sets (all digits, two digit pairs and mail) into one labelled table.

    Writes ``catalog``, partitioned by data set, and ``row_accounts``.
    """
    outputs = Outputs.of_job(spark, "prepare_class_catalog", output_dir)
    names = (*CLASSIFICATION_SOURCES, *DIGIT_PAIRS)
    catalog_df = union_with_tag(
        {name: load_data_set(spark, data_dir, name).rows for name in names}, "data_set"
    )
    writes = [
        partial(outputs.table("catalog").replace, catalog_df, ["data_set"]),
        lambda: outputs.report({"row_accounts": row_accounts(spark, data_dir, names)}),
    ]
    return run_concurrently(spark, writes)[0]


def prepare_regression_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the regression data sets into one table with standardized numeric features and targets.

    Burnt area is long-tailed, so it is log-transformed before standardization. Writes ``catalog``,
    partitioned by data set.
    """
    catalog_df = union_with_tag(
        {
            data_set.name: data_set.rows
            for data_set in load_regression_sets(spark, data_dir)
        },
        "data_set",
    )
    outputs = Outputs.of_job(spark, "prepare_regression_catalog", output_dir)
    return outputs.table("catalog").replace(catalog_df, ["data_set"])


def to_labelled_mail_rows(mail_features: DataFrame) -> DataFrame:
    """Convert the wide mail table to ``row_id``, ``features`` and ``label``, keeping invalid rows."""
    return mail_features.select(
        "row_id",
        double_array(MAIL_FEATURES).alias("features"),
        F.col("spam").alias("label"),
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score the mail features using each column's finite values. Missing values are kept as nulls."""
    mail_df = to_labelled_mail_rows(read_table(spark, data_dir, "mail_features"))
    return mail_df.withColumn(
        "features",
        fit_scaling(mail_df, len(MAIL_FEATURES)).of_column(F.col("features")),
    )


def standardize_by_fold(
    spark: SparkSession, data_dir: str, n_folds: int = 3
) -> DataFrame:
    """Standardize the valid mail rows per fold, fitting on training rows only to avoid data leakage."""
    mail = load_data_set(spark, data_dir, "mail")
    folds_df = Shuffled(n_folds).assign(mail)
    scalings = fit_fold_scalings(mail.with_rows(folds_df), range(n_folds))
    exploded_df = folds_df.withColumnRenamed("fold", "own").withColumn(
        "fold", F.explode(constant_array(scalings, "int"))
    )
    set_name = F.when(F.col("own") == F.col("fold"), "test").otherwise("train")
    return exploded_df.select(
        "fold",
        "row_id",
        set_name.alias("set_name"),
        scale_by_fold(scalings).alias("features"),
    )


def image_to_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every square scan, regardless of size or label, into one row per pixel with plot coordinates."""
    scans_df = read_table(spark, data_dir, "digit_scans").withColumnRenamed(
        "digit", "label"
    )
    return explode_pixels(scans_df).select(
        "row_id", "pixel_row", "pixel_column", "label", "intensity"
    )


def digit_gallery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gallery: Sequence[int] = tuple(range(9)),
    single: int = 500,
) -> DataFrame:
    """Return pixel rows of selected valid scans for plotting a gallery view and a single-scan view.

    Scans are selected by ``observation``, their zero-based index in file order. Writes ``pixels``.
    """
    scans_df = load_data_set(spark, data_dir, "digits").rows
    ids_df = checkpoint(scans_df.select("row_id"))
    observation = F.col("observation")
    selected_df = with_rank(ids_df, key_order(ids_df), "observation").filter(
        observation.isin(*gallery, single)
    )
    views_df = selected_df.withColumn(
        "view_name", F.when(observation == single, "single").otherwise("gallery")
    )

    # Safe to broadcast: one row per requested observation.
    pixels_df = explode_pixels(
        scans_df.join(F.broadcast(views_df), "row_id"), "features"
    ).select(
        "observation",
        "pixel_row",
        "pixel_column",
        "view_name",
        "row_id",
        "label",
        "intensity",
    )
    return (
        Outputs.of_job(spark, "digit_gallery", output_dir)
        .table("pixels")
        .replace(pixels_df)
    )

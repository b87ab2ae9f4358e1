"""Schemas and readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DIGIT_PIXELS = 256
MAIL_FEATURES = tuple(f"f{index:02d}" for index in range(57))

SCHEMAS = {
    "digit_scans": "row_id bigint, digit int, pixels array<double>",
    "mail_features": f"row_id bigint, {', '.join(f'{name} double' for name in MAIL_FEATURES)}, spam int",
    "fire_records": (
        "row_id bigint, grid_x int, grid_y int, month_name string, day_name string, ffmc double, dmc double, "
        "dc double, isi double, temperature double, humidity int, wind double, rain double, area double"
    ),
    "airfoil_tests": (
        "row_id bigint, frequency int, angle double, chord double, velocity double, thickness double, "
        "sound_level double"
    ),
    "image_files": "file_id bigint, shard_id bigint, kind string, payload binary",
    "country_years": (
        "record_id bigint, country string, region_name string, obs_year int, life_expectancy double, "
        "fertility_rate double, population bigint, published_at timestamp"
    ),
    "file_lines": "file_id bigint, line_no bigint, data_set string, line_text string, received_at timestamp",
    "prediction_log": (
        "log_id bigint, run_id bigint, data_set string, fold int, algorithm string, row_id bigint, "
        "scores array<double>, logged_at timestamp"
    ),
    "search_candidates": (
        "candidate_id bigint, search_id bigint, data_set string, fold int, layers array<int>, "
        "optimizer struct<opt_name: string, momentum: double, beta1: double, beta2: double>"
    ),
    "loss_log": (
        "log_id bigint, candidate_id bigint, inner_fold int, epoch int, set_name string, loss double, "
        "logged_at timestamp"
    ),
    "curve_bundles": (
        "bundle_id bigint, data_set string, opt_name string, opt_params string, set_names array<string>, "
        "epochs array<int>, losses array<double>"
    ),
    "model_layers": (
        "model_name string, layer_no int, kind string, n_in int, n_out int, weights array<double>, "
        "bias array<double>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream that picks up new files in its folder."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(table_path(data_dir, name))

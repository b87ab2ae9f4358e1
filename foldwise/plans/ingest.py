"""Ingest raw files into typed tables and export tables as files.

Invalid input never fails a load: it is written to a ``quarantine`` table with the rejection reason. Loads are
incremental, so a rerun appends only new records.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.dataset import DataSet
from foldwise.functions.numeric import double_array, finite_or_null, quoted
from foldwise.operators.panels import PUBLISHED_NAMES
from foldwise.operators.ranking import key_order, with_rank
from foldwise.operators.reshape import union_with_tag
from foldwise.session import cached, run_concurrently, spread
from foldwise.sources import delimited, lines
from foldwise.sources.catalog import REGRESSION_SOURCES, load_data_set
from foldwise.sources.idx import (
    IMAGE_SIDE,
    IMAGES_PER_CHUNK,
    decode_images,
    unknown_labels,
    unpack_shards,
)
from foldwise.sources.lines import FORMATS, LINE_KEY
from foldwise.sources.store import Outputs
from foldwise.sources.tables import read_table

__all__ = [
    "digit_file_round_trip",
    "infer_file_schemas",
    "ingest_digit_files",
    "ingest_image_files",
    "ingest_mail_files",
    "ingest_panel_files",
    "ingest_regression_files",
    "panel_file_round_trip",
]

log = logging.getLogger(__name__)

PANEL_SEPARATORS = {"csv": ",", "tsv": "\t"}


def _read_new_lines(outputs: Outputs, data_dir: str) -> DataFrame:
    """Return the input lines that no previous run has loaded or quarantined."""
    pending_df = outputs.table("rows").without_stored(
        read_table(outputs.spark, data_dir, "file_lines"), LINE_KEY
    )
    return outputs.table("quarantine").without_stored(pending_df, LINE_KEY)


def _store_lines(
    outputs: Outputs, good: DataFrame, bad: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append valid rows to ``rows`` and invalid lines to ``quarantine``, then return the full ``rows`` table."""
    rows_table = outputs.table("rows")
    quarantine_table = outputs.table("quarantine")
    writes = [
        partial(rows_table.append, good, partition_by=partition_by),
        partial(quarantine_table.append, bad),
    ]
    run_concurrently(outputs.spark, writes)
    return rows_table.read(good.schema)


def ingest_digit_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest headerless digit files with a label from 0 to 9 and 256 pixels per line.

    Writes ``rows``, ``quarantine`` and ``shape`` (the dimensions of the loaded table).
    """
    outputs = Outputs.of_job(spark, "ingest_digit_files", output_dir)
    with cached(
        lines.parse_labelled_lines(_read_new_lines(outputs, data_dir), "digits")
    ) as parsed:
        valid_df = lines.filter_valid_lines(parsed).selectExpr(
            *LINE_KEY, "label AS digit", "features AS pixels"
        )
        loaded = _store_lines(outputs, valid_df, lines.filter_invalid_lines(parsed))
    shape = loaded.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(loaded.columns)).alias("n_columns"),
        F.lit(len(FORMATS["digits"].fields)).alias("n_values_per_row"),
    )
    outputs.report({"shape": shape})
    return loaded


def to_mail_rows(parsed_df: DataFrame) -> DataFrame:
    """Select the valid mail lines and project them to the output schema."""
    return lines.filter_valid_lines(parsed_df).select(
        *LINE_KEY, "features", F.col("label").alias("spam")
    )


def ingest_mail_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest headerless mail files with 57 features and a 0/1 label per line.

    Writes ``rows`` and ``quarantine``.
    """
    outputs = Outputs.of_job(spark, "ingest_mail_files", output_dir)
    with cached(
        lines.parse_labelled_lines(_read_new_lines(outputs, data_dir), "mail")
    ) as parsed:
        return _store_lines(
            outputs, to_mail_rows(parsed), lines.filter_invalid_lines(parsed)
        )


def ingest_regression_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the fire and airfoil files, dropping string columns and using the last column as the target.

    Writes ``rows``, partitioned by data set, and ``quarantine``.
    """
    outputs = Outputs.of_job(spark, "ingest_regression_files", output_dir)
    new_lines = _read_new_lines(outputs, data_dir)
    by_data_set = {
        name: lines.parse_labelled_lines(new_lines, name).drop("data_set")
        for name in REGRESSION_SOURCES
    }
    with cached(union_with_tag(by_data_set, "data_set")) as parsed:
        valid_df = lines.filter_valid_lines(parsed).selectExpr(
            *LINE_KEY, "data_set", "features", "label AS target"
        )
        return _store_lines(
            outputs,
            valid_df,
            lines.filter_invalid_lines(parsed),
            partition_by=["data_set"],
        )


def ingest_panel_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest country files, resolving columns by header name and ignoring column order and extra columns.

    Writes ``rows``, ``quarantine`` and ``rejected_files`` (files missing their header or a required column).
    If the header arrives late, a subsequent run loads the file's lines.
    """
    outputs = Outputs.of_job(spark, "ingest_panel_files", output_dir)
    file_error = F.col("file_fault")
    with cached(lines.parse_panel_lines(_read_new_lines(outputs, data_dir))) as parsed:
        rejected = parsed.filter(file_error.isNotNull()).groupBy(
            "file_id", file_error.alias("reason")
        )
        valid_df = lines.filter_valid_lines(parsed).select(*LINE_KEY, *PUBLISHED_NAMES)
        writes = [
            partial(
                _store_lines,
                outputs,
                valid_df,
                lines.filter_invalid_lines(parsed.filter(file_error.isNull())),
            ),
            partial(
                outputs.table("rejected_files").replace,
                rejected.agg(F.count("*").alias("n_lines")),
            ),
        ]
        return run_concurrently(spark, writes)[0]


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each regression file and flag the columns usable as features."""
    separators = {name: FORMATS[name].separator for name in REGRESSION_SOURCES}
    return lines.infer_column_types(
        read_table(spark, data_dir, "file_lines"), separators
    )


def _load_images(outputs: Outputs, files: DataFrame, incremental: bool) -> DataFrame:
    images = outputs.table("images")
    skipped = outputs.table("skipped_images")
    with cached(
        unpack_shards(
            images.without_stored(files, ["shard_id"]) if incremental else files
        )
    ) as chunks:
        decoded_df = decode_images(chunks)
        unreadable = chunks.filter(F.col("reason").isNotNull()).select(
            "shard_id", "reason"
        )
        write_skipped = (
            partial(skipped.append_new, keys=["shard_id", "image_no"])
            if incremental
            else skipped.replace
        )
        writes = [
            partial(outputs.table("quarantine").replace, unreadable),
            partial(write_skipped, unknown_labels(chunks)),
        ]
        run_concurrently(outputs.spark, writes)
        (images.append if incremental else images.replace)(decoded_df)
    return images.read(decoded_df.schema)


def ingest_image_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode pairs of binary image and label files into one labelled row per image.

    Writes decoded rows to ``images``, unreadable shards to ``quarantine``, and images whose label is not a digit
    to ``skipped_images``. Previously loaded shards are not decoded again; quarantined shards are retried
    because a missing file may have arrived since.
    """
    outputs = Outputs.of_job(spark, "ingest_image_files", output_dir)
    return _load_images(
        outputs, read_table(spark, data_dir, "image_files"), incremental=True
    )


def load_image_set(data_dir: str, outputs: Outputs) -> DataSet:
    """Load the binary image files into a job's outputs, overwriting any previous load, and return a data set.

    ``row_id`` is ordered by shard, then by position within the shard. ``row_key`` identifies the image.
    """
    images = _load_images(
        outputs, read_table(outputs.spark, data_dir, "image_files"), incremental=False
    )
    chunk = F.floor(F.col("image_no") / IMAGES_PER_CHUNK)
    offset = F.col("image_no") % IMAGES_PER_CHUNK
    chunked = images.withColumn("chunk", chunk)

    # Rank chunks rather than images to avoid shuffling pixel data and to reduce skew from large shards.
    chunks = chunked.select("shard_id", "chunk").distinct()
    ranked = with_rank(chunks, key_order(chunks, "shard_id", "chunk"), "chunk_rank")
    rows = chunked.join(ranked, ["shard_id", "chunk"]).select(
        (F.col("chunk_rank") * IMAGES_PER_CHUNK + offset).alias("row_id"),
        F.concat_ws(":", "shard_id", "image_no").alias("row_key"),
        "shard_id",
        "image_no",
        F.col("pixels").alias("features"),
        "label",
    )
    return DataSet("images", rows, IMAGE_SIDE**2, n_classes=10)


def summarize_image_load(outputs: Outputs) -> DataFrame:
    """Count the images that :func:`load_image_set` accepted and those it skipped as 'bad_label'.

    The image count of an unreadable shard is unknown, so reasons prefixed with 'shard_' count shards instead.
    """
    reasons = [
        outputs.table("images").read().select(F.lit("accepted").alias("reason")),
        outputs.table("skipped_images").read().select(F.lit("bad_label")),
        outputs.table("quarantine").read().select(F.concat(F.lit("shard_"), "reason")),
    ]
    rows = reduce(DataFrame.union, reasons).select(
        F.lit("images").alias("data_set"), "reason"
    )
    return rows.groupBy("data_set", "reason").agg(F.count("*").alias("n_rows"))


def digit_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the valid scans as headerless files, about half of them gzipped, and read them back.

    A result equal to the input shows that the export is lossless and that mixed-compression directories are readable.
    """
    path = Outputs.of_job(spark, "digit_file_round_trip", output_dir).new_path("files")
    scans = spread(load_data_set(spark, data_dir, "digits").rows)
    is_compressed = F.xxhash64("row_id") < 0
    with cached(scans):
        for codec, condition in (("gzip", is_compressed), ("none", ~is_compressed)):
            delimited.write_headerless(
                scans.filter(condition).select("label", "features"),
                path,
                compression=codec,
            )
    log.info("exported the scans to %s", path)

    file_format = FORMATS["digits"]
    exported_df = delimited.read_headerless(
        spark, path, file_format.schema, file_format.separator
    )
    return exported_df.select(
        F.col("digit").cast("int"),
        double_array(file_format.feature_fields).alias("pixels"),
    )


def panel_file_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the country panel as CSV and TSV files and read both back.

    Non-empty strings are preserved exactly. Empty strings, NaN and infinities have no representation in the files
    and are read back as null.
    """
    outputs = Outputs.of_job(spark, "panel_file_round_trip", output_dir)
    indicators = {
        name: finite_or_null(F.col(name))
        for name in ("life_expectancy", "fertility_rate")
    }
    records = (
        read_table(spark, data_dir, "country_years")
        .withColumns(indicators)
        .select("record_id", *PUBLISHED_NAMES)
    )
    columns = [
        F.col(quoted(PUBLISHED_NAMES.get(name, name))).cast(dtype).alias(name)
        for name, dtype in records.dtypes
    ]

    def export_and_read(file_format: str) -> DataFrame:
        path = outputs.new_path(file_format)
        separator = PANEL_SEPARATORS[file_format]
        delimited.write_with_header(
            records.withColumnsRenamed(PUBLISHED_NAMES), path, separator
        )
        log.info("exported the panel to %s", path)
        exported_df = delimited.read_with_header(
            spark, path, separator, ("country", "region"), multi_line=True
        )
        return exported_df.select(*columns)

    dfs = run_concurrently(
        spark,
        [partial(export_and_read, file_format) for file_format in PANEL_SEPARATORS],
    )
    return union_with_tag(dict(zip(PANEL_SEPARATORS, dfs)), "file_format")

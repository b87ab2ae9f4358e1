"""Import raw files into the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.numeric import double_array, quoted
from foldwise.operators.panels import PUBLISHED_NAMES
from foldwise.sources.catalog import SOURCES
from foldwise.sources.delimited import with_row_ids, read_headerless, read_with_header
from foldwise.sources.idx import read_idx_files
from foldwise.sources.lines import FORMATS
from foldwise.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["import_files"]


def _whole_number_or_null(value: Column) -> Column:
    return F.when(value == F.rint(value), value)


def _read_labelled_rows(spark: SparkSession, path: str, data_set: str) -> DataFrame:
    file_format = FORMATS[data_set]
    task = SOURCES[data_set].task
    if file_format.has_header:
        df = with_row_ids(read_with_header(spark, path, file_format.separator)).toDF(
            "row_id", *file_format.fields
        )
    else:
        df = with_row_ids(
            read_headerless(spark, path, file_format.schema, file_format.separator)
        )
    if file_format.n_classes:
        df = df.withColumn(
            file_format.label, _whole_number_or_null(F.col(file_format.label))
        )
    return (
        df.withColumn(task.packed, double_array(file_format.feature_fields))
        if task.packed
        else df
    )


def _read_panel_rows(spark: SparkSession, path: str) -> DataFrame:
    df = with_row_ids(read_with_header(spark, path, text_columns=("country", "region")))
    return df.select(
        F.col("row_id").alias("record_id"),
        *[
            F.col(quoted(source_name)).alias(name)
            for name, source_name in PUBLISHED_NAMES.items()
        ],
        "population" if "population" in df.columns else F.lit(None).alias("population"),
        F.current_timestamp().alias("published_at"),
    )


def import_files(
    spark: SparkSession, data_dir: str, output_dir: str, data_set: str = "digits"
) -> DataFrame:
    """Import a file or directory of files, uncompressed or gzipped, as an input table for the other jobs.

    ``data_set`` is digits, mail, fires, airfoil, countries or images. Rows are numbered in file order, and
    unparseable values become null. The table is written to ``output_dir`` and must not already exist.
    """
    if data_set == "images":
        table_name, df = "image_files", read_idx_files(spark, data_dir)
    elif data_set == "countries":
        table_name, df = "country_years", _read_panel_rows(spark, data_dir)
    elif data_set in FORMATS:
        table_name, df = SOURCES[data_set].table, _read_labelled_rows(
            spark, data_dir, data_set
        )
    else:
        raise ValueError(f"there is no file format for '{data_set}'")
    typed_cols = [
        F.col(field.name).try_cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[table_name])
    ]
    df.select(typed_cols).write.parquet(table_path(output_dir, table_name))
    return read_table(spark, output_dir, table_name)

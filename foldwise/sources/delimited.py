"""Readers and writers for delimited text files, plain or gzip, with or without a header."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from foldwise.functions.numeric import quoted
from foldwise.session import checkpoint

# Use RFC 4180 quoting and disable whitespace trimming so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_headerless(
    df: DataFrame, path: str, separator: str = " ", compression: str = "none"
) -> None:
    """Append headerless files of unquoted numbers to a directory. Arrays are flattened to one field per element."""
    string_columns = [
        F.col(quoted(field.name)).cast(
            "array<string>" if isinstance(field.dataType, ArrayType) else "string"
        )
        for field in df.schema
    ]
    df.select(F.concat_ws(separator, *string_columns)).write.mode("append").text(
        path, compression=compression
    )


def read_headerless(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    separator: str = " ",
) -> DataFrame:
    """Read columns by position. Without a schema, they are named ``_c0``, ``_c1`` etc. and types are inferred."""
    return spark.read.csv(
        path, schema=schema, sep=separator, inferSchema=schema is None
    )


def write_with_header(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write CSV files, each with a header row, to a new directory."""
    df.write.options(**_CSV_OPTIONS).csv(path, sep=separator, lineSep="\n")


def read_with_header(
    spark: SparkSession,
    path: str,
    separator: str = ",",
    text_columns: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header row, inferring the schema.

    ``text_columns`` are read as strings even if they look numeric. ``multi_line`` allows line breaks in quoted
    fields; each file is then read by a single task, and its records must end in LF rather than CRLF.
    """
    line_options = {"multiLine": True, "lineSep": "\n"} if multi_line else {}

    def read_csv(**options: object) -> DataFrame:
        return spark.read.options(**_CSV_OPTIONS, **line_options).csv(
            path, sep=separator, **options
        )

    inferred_schema = read_csv(inferSchema=True).schema
    fields = [
        StructField(field.name, StringType()) if field.name in text_columns else field
        for field in inferred_schema
    ]
    return read_csv(schema=StructType(fields), enforceSchema=False)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a sequential, zero-based ``row_id`` to a DataFrame read directly from files, in file path order.

    Only the list of file splits is sorted, never the rows.
    """
    split_keys = ["_file", "_start"]
    indexed_df = checkpoint(
        df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    split_stats_df = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    n_preceding_rows = F.sum("_size").over(Window.orderBy(*split_keys)) - F.col("_size")
    offsets_df = split_stats_df.select(
        *split_keys, (n_preceding_rows - F.col("_first")).alias("_shift")
    )
    row_id = (F.col("_serial") + F.col("_shift")).alias("row_id")
    return indexed_df.join(offsets_df, split_keys).select(
        row_id, *map(quoted, df.columns)
    )

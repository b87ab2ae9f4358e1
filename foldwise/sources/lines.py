"""Parse ingested text files stored as a table with one row per line.

Lines are parsed in parallel without reassembling files, so one large file scales as well as many
small ones. Each parsed line has a rejection ``reason``, which is null if the line is valid.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions import text
from foldwise.functions.numeric import all_finite
from foldwise.operators.panels import PUBLISHED_NAMES
from foldwise.sources.tables import DIGIT_PIXELS, MAIL_FEATURES

LINE_KEY = ["file_id", "line_no"]

# Reason code for blank lines, which are neither loaded nor quarantined.
BLANK = "blank"

# Lines per salt bucket. The header is replicated per bucket to spread a large file's join across many tasks.
LINES_PER_HEADER_COPY = 4096


@dataclass(frozen=True)
class LineFormat:
    """The declared schema of an unquoted file: a label, numeric features, and text fields to drop."""

    separator: str
    fields: tuple[str, ...]
    label: str
    n_classes: int | None = None
    text_fields: tuple[str, ...] = ()
    has_header: bool = False

    @property
    def numeric_fields(self) -> list[str]:
        return [name for name in self.fields if name not in self.text_fields]

    @property
    def feature_fields(self) -> list[str]:
        return [name for name in self.numeric_fields if name != self.label]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {'string' if name in self.text_fields else 'double'}"
            for name in self.fields
        )


FORMATS = {
    "digits": LineFormat(
        " ",
        ("digit", *(f"pixel_{index}" for index in range(DIGIT_PIXELS))),
        "digit",
        n_classes=10,
    ),
    "mail": LineFormat(" ", (*MAIL_FEATURES, "spam"), "spam", n_classes=2),
    "fires": LineFormat(
        ",",
        tuple(
            "grid_x grid_y month_name day_name ffmc dmc dc isi temperature humidity wind rain area".split()
        ),
        "area",
        text_fields=("month_name", "day_name"),
        has_header=True,
    ),
    "airfoil": LineFormat(
        "\t",
        ("frequency", "angle", "chord", "velocity", "thickness", "sound_level"),
        "sound_level",
        has_header=True,
    ),
}


def select_distinct_lines(file_lines: DataFrame, *data_sets: str) -> DataFrame:
    """Select lines of the given data sets, deduplicated by data set, file and line number. Supports streaming."""
    filtered = file_lines.filter(F.col("data_set").isin(*data_sets))
    return filtered.select(*LINE_KEY, "data_set", "line_text").dropDuplicates(
        [*LINE_KEY, "data_set"]
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).drop("reason", "line_text")


def filter_invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason") != BLANK).select(
        *LINE_KEY, "data_set", "reason", "line_text"
    )


def _invalid_line_text() -> Column:
    return F.when(F.col("reason").isNotNull(), F.col("line_text")).alias("line_text")


def parse_labelled_lines(file_lines: DataFrame, data_set: str) -> DataFrame:
    """Validate each line against its data set's format and parse it into ``features`` and ``label``."""
    lines = select_distinct_lines(file_lines, data_set)
    line_format = FORMATS[data_set]
    line = F.col("_line")
    fields = F.col("_fields")
    numbers = F.col("_numbers")
    text_indices = [line_format.fields.index(name) for name in line_format.text_fields]
    numeric_fields = (
        F.filter(fields, lambda _, index: ~index.isin(text_indices))
        if text_indices
        else fields
    )
    label_index = line_format.numeric_fields.index(line_format.label)
    n_numeric = len(line_format.numeric_fields)
    label = F.get(numbers, label_index)
    features = F.concat(
        F.slice(numbers, 1, label_index), F.slice(numbers, label_index + 2, n_numeric)
    )

    reason = (
        F.when(line.isNull() | (line == ""), BLANK)
        .when(F.array_size(fields) != len(line_format.fields), "wrong_field_count")
        .when(~all_finite(numbers), "not_a_number")
    )
    if line_format.n_classes is not None:
        reason = reason.when(~label.isin(*range(line_format.n_classes)), "bad_label")
        label = label.try_cast("int")

    return (
        (lines.filter("line_no > 0") if line_format.has_header else lines)
        .withColumn("_line", text.strip_end(F.col("line_text")))
        .withColumn("_fields", text.split_fields(line, line_format.separator))
        .withColumn("_numbers", text.to_numbers(numeric_fields))
        .withColumn("reason", reason)
        .select(
            *LINE_KEY,
            "data_set",
            features.alias("features"),
            label.alias("label"),
            "reason",
            _invalid_line_text(),
        )
    )


def _with_headers(
    lines: DataFrame, headers: DataFrame, file_key: Sequence[str], how: str
) -> DataFrame:
    """Join lines to their file's header, salting the join key by line range to avoid skew."""
    salted = lines.withColumn(
        "_stretch",
        F.call_function("div", F.col("line_no"), F.lit(LINES_PER_HEADER_COPY)),
    )
    replicated_headers = (
        salted.select(*file_key, "_stretch").distinct().join(headers, list(file_key))
    )
    return salted.join(replicated_headers, [*file_key, "_stretch"], how).drop(
        "_stretch"
    )


def _split_panel_fields(line: Column) -> Column:
    return F.transform(text.split_quoted(text.strip_end(line, "\r")), text.unquote)


def parse_panel_lines(file_lines: DataFrame, data_set: str = "countries") -> DataFrame:
    """Parse quoted country CSV files, taking the column order from each file's header.

    Returns one row per line, including headers. ``file_fault`` holds the reason an entire file is rejected.
    """
    names, fields = F.col("_names"), F.col("_fields")
    appears_once_checks = [
        F.array_size(F.array_remove(names, source_name)) == F.array_size(names) - 1
        for source_name in PUBLISHED_NAMES.values()
    ]
    headers = (
        select_distinct_lines(file_lines.filter("line_no = 0"), data_set)
        .withColumn(
            "_names",
            _split_panel_fields(text.strip_byte_order_mark(F.col("line_text"))),
        )
        .select(
            "file_id",
            F.coalesce(reduce(operator.and_, appears_once_checks), F.lit(False)).alias(
                "_is_usable"
            ),
            F.array_size(names).alias("_n_fields"),
            *[
                (F.array_position(names, source_name) - 1)
                .cast("int")
                .alias(f"_{column}_place")
                for column, source_name in PUBLISHED_NAMES.items()
            ],
        )
    )

    def extract_field(column: str) -> Column:
        value = F.get(fields, F.col(f"_{column}_place"))
        return F.when(~value.isin("", "NA"), value)

    year = F.col("obs_year")
    typed_columns = {
        "obs_year": F.when(year.rlike(r"\A[0-9]{1,4}\z"), year.try_cast("int")),
        "life_expectancy": text.to_number(F.col("life_expectancy")),
        "fertility_rate": text.to_number(F.col("fertility_rate")),
    }
    file_fault = F.when(F.col("_is_usable").isNull(), "missing_header").when(
        ~F.col("_is_usable"), "bad_header"
    )
    is_blank = (
        F.coalesce(F.trim(text.strip_end(F.col("line_text"), "\r")), F.lit("")) == ""
    )
    reason = (
        F.when(is_blank | (F.col("line_no") <= 0), BLANK)
        .when(file_fault.isNotNull(), file_fault)
        .when(fields.isNull(), "bad_quoting")
        .when(F.array_size(fields) != F.col("_n_fields"), "wrong_field_count")
    )
    for column, value in typed_columns.items():
        reason = reason.when(
            F.col(column).isNotNull() & value.isNull(), f"bad_{column}"
        )

    return (
        _with_headers(
            select_distinct_lines(file_lines, data_set), headers, ["file_id"], "left"
        )
        .withColumn("_fields", _split_panel_fields(F.col("line_text")))
        .withColumns({column: extract_field(column) for column in PUBLISHED_NAMES})
        .withColumns({**typed_columns, "reason": reason, "file_fault": file_fault})
        .select(
            *LINE_KEY,
            "data_set",
            *PUBLISHED_NAMES,
            "file_fault",
            "reason",
            _invalid_line_text(),
        )
    )


def infer_column_types(
    file_lines: DataFrame, separators: Mapping[str, str]
) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in unquoted files with a header.

    ``separators`` maps each data set to read to its delimiter. The last column is the target, never a feature.
    """
    file_key = ["data_set", "file_id"]
    column_key = ["data_set", "file_id", "column_no"]
    line = text.strip_end(F.col("line_text"))
    header = text.strip_byte_order_mark(line)

    def split_line(content: Column) -> Column:
        cases = [
            F.when(F.col("data_set") == name, text.split_fields(content, sep))
            for name, sep in separators.items()
        ]
        return F.coalesce(*cases)

    headers = (
        select_distinct_lines(file_lines.filter("line_no = 0"), *separators)
        .filter(header != "")
        .select(*file_key, split_line(header).alias("names"))
        .withColumn("n_fields", F.array_size("names"))
    )
    records = (
        select_distinct_lines(file_lines.filter("line_no > 0"), *separators)
        .select(*file_key, split_line(line).alias("fields"))
        .withColumn("n_fields", F.array_size("fields"))
    )

    # Pre-aggregate by column and field count so the join handles a few rows per file instead of every line.
    value = F.col("value")
    types = ["bigint", "double", "string"]
    type_index = (
        F.when(text.is_integer(value), 0)
        .when(text.to_number(value).isNotNull(), 1)
        .otherwise(2)
    )
    column_stats = (
        records.select(
            *file_key, "n_fields", F.posexplode("fields").alias("column_no", "value")
        )
        .filter(~value.isin("", "NA", "NaN"))
        .groupBy(*column_key, "n_fields")
        .agg(F.max(type_index).alias("type_no"), F.count("*").alias("n_values"))
    )
    columns = headers.select(
        *file_key, "n_fields", F.posexplode("names").alias("column_no", "column_name")
    )
    column_type = F.coalesce(F.get(F.lit(types), F.col("type_no")), F.lit("double"))
    return columns.join(column_stats, [*column_key, "n_fields"], "left").select(
        *column_key,
        "column_name",
        column_type.alias("column_type"),
        F.coalesce("n_values", F.lit(0)).alias("n_values"),
        (
            (column_type != "string") & (F.col("column_no") < F.col("n_fields") - 1)
        ).alias("is_feature"),
    )

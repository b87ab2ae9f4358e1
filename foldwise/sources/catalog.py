"""Catalog of named data sets and their source tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from foldwise.dataset import DataSet
from foldwise.operators.reshape import union_with_tag
from foldwise.operators.scaling import standardized
from foldwise.operators.validation import Task
from foldwise.session import run_concurrently
from foldwise.sources.tables import DIGIT_PIXELS, read_table


class Source(NamedTuple):
    table: str
    task: Task


SOURCES = {
    "digits": Source(
        "digit_scans",
        Task("digit", n_classes=10, packed="pixels", packed_width=DIGIT_PIXELS),
    ),
    "mail": Source("mail_features", Task("spam", n_classes=2)),
    "fires": Source("fire_records", Task("area", log_target=True)),
    "airfoil": Source("airfoil_tests", Task("sound_level")),
}

# Binary classification tasks on the digit scans, as (digit labelled 0, digit labelled 1).
DIGIT_PAIRS = {"digits01": (0, 1), "digits71": (7, 1)}

CLASSIFICATION_SOURCES = ("digits", "mail")
REGRESSION_SOURCES = ("fires", "airfoil")


def load_data_set(spark: SparkSession, data_dir: str, name: str) -> DataSet:
    """Load the valid rows of a named data set, without scaling."""
    if name in DIGIT_PAIRS:
        return load_data_set(spark, data_dir, "digits").binary_task(
            name, *DIGIT_PAIRS[name]
        )
    table, task = SOURCES[name]
    return task.data_set(name, read_table(spark, data_dir, table))


def load_regression_set(spark: SparkSession, data_dir: str, name: str) -> DataSet:
    """Load a regression data set and standardize its features and target."""
    return standardized(load_data_set(spark, data_dir, name), with_label=True)


def load_regression_sets(spark: SparkSession, data_dir: str) -> list[DataSet]:
    """Load and standardize all regression data sets concurrently."""
    return run_concurrently(
        spark,
        [
            partial(load_regression_set, spark, data_dir, name)
            for name in REGRESSION_SOURCES
        ],
    )


def load_labels(spark: SparkSession, data_dir: str, names: Iterable[str]) -> DataFrame:
    """Load ``data_set``, ``row_id`` and ``label`` for every row with a valid label. Features are not read."""
    label_dfs = {}
    for name in names:
        table, task = SOURCES[name]
        labelled_df = read_table(spark, data_dir, table).filter(task.has_valid_label())
        label_dfs[name] = labelled_df.select(
            "row_id", task.label().cast("double").alias("label")
        )
    return union_with_tag(label_dfs, "data_set")

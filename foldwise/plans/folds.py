"""Jobs that assign the valid rows of a named data set to cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.dataset import DataSet
from foldwise.operators.folds import (
    INNER_FOLDS,
    OUTER_FOLDS,
    TEST,
    Contiguous,
    Holdout,
    Shuffled,
    Stratified,
    explode_inner_splits,
    explode_outer_folds,
    with_inner_folds,
)
from foldwise.operators.ranking import key_order, with_rank
from foldwise.session import checkpoint
from foldwise.sources.catalog import load_data_set

__all__ = [
    "expand_splits",
    "folds_contiguous",
    "folds_nested",
    "folds_round_robin",
    "folds_shuffled",
    "folds_stratified",
    "holdout_split",
]


def load_keys(spark: SparkSession, data_dir: str, name: str) -> DataSet:
    """Load only the ids and labels of a data set, so that features are validated but never shuffled."""
    data = load_data_set(spark, data_dir, name)
    return data.with_rows(data.rows.select("row_id", "label"))


def _materialize_keys(spark: SparkSession, data_dir: str, name: str) -> DataSet:
    """Load and checkpoint the keys. Ordering by id reads them twice, which would otherwise repeat feature validation."""
    keys = load_keys(spark, data_dir, name)
    return keys.with_rows(checkpoint(keys.rows))


def folds_shuffled(
    spark: SparkSession,
    data_dir: str,
    data_set: str = "mail",
    k: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Assign rows to random, balanced folds that are reproducible across runs."""
    return (
        Shuffled(k, seed)
        .assign(load_keys(spark, data_dir, data_set))
        .select("row_id", "fold")
    )


def folds_round_robin(
    spark: SparkSession, data_dir: str, data_set: str = "mail", k: int = 5
) -> DataFrame:
    """Assign rows to folds round-robin in file order. ``row_no`` is consecutive even if the ids have gaps."""
    df = _materialize_keys(spark, data_dir, data_set).rows
    numbered = with_rank(df, key_order(df), "row_no")
    return numbered.select(
        "row_id", "row_no", (F.col("row_no") % k).cast("int").alias("fold")
    )


def folds_stratified(
    spark: SparkSession, data_dir: str, data_set: str = "digits", k: int = 5
) -> DataFrame:
    """Assign rows to unshuffled, stratified folds that preserve the class proportions."""
    return Stratified(k).assign(_materialize_keys(spark, data_dir, data_set))


def folds_contiguous(
    spark: SparkSession, data_dir: str, data_set: str = "airfoil", k: int = 5
) -> DataFrame:
    """Split rows into contiguous folds in file order."""
    return (
        Contiguous(k)
        .assign(_materialize_keys(spark, data_dir, data_set))
        .select("row_id", "fold")
    )


def holdout_split(
    spark: SparkSession, data_dir: str, data_set: str = "mail", seed: int = 1
) -> DataFrame:
    """Split rows randomly but reproducibly into equal subtrain and validation sets."""
    splitter = Holdout(seed=seed)
    df = splitter.assign(load_keys(spark, data_dir, data_set))
    return df.select(
        "row_id", "label", splitter.set_name(F.col("fold")).alias("set_name")
    )


def _build_nested_folds(keys: DataSet) -> DataFrame:
    folds = OUTER_FOLDS.validation_folds
    return explode_outer_folds(
        with_inner_folds(OUTER_FOLDS.folded(keys), folds, INNER_FOLDS), folds
    )


def folds_nested(
    spark: SparkSession, data_dir: str, data_set: str = "digits"
) -> DataFrame:
    """Assign balanced random inner folds within the training rows of each of three outer folds."""
    nested = _build_nested_folds(load_keys(spark, data_dir, data_set))
    return nested.filter(F.col("inner_fold") != TEST).select(
        "fold", "row_id", "inner_fold"
    )


def expand_splits(
    spark: SparkSession, data_dir: str, data_set: str = "airfoil"
) -> DataFrame:
    """Assign every row to the test, validation or subtrain set in each of the nine nested cross-validation splits."""
    splits = explode_inner_splits(
        _build_nested_folds(load_keys(spark, data_dir, data_set)), INNER_FOLDS
    )
    return splits.select("fold", "inner_fold", "row_id", "set_name")

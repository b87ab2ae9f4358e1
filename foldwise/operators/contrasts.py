"""Model evaluation diagnostics: confusion matrices and paired significance tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.numeric import finite_or_null

# Critical z-value for a two-sided test at the 5% significance level.
STANDARD_ERRORS = 1.96


def compute_confusion_matrix(
    df: DataFrame, keys: Sequence[str], n_classes: Column
) -> DataFrame:
    """Count ``n_records`` per key for every (``label``, ``prediction``) pair of its ``n_classes``, including zeros.

    ``share_of_label`` and ``share_of_prediction`` are normalized by the matrix's row and column totals, so on the
    diagonal they are recall and precision. They are null where the total is 0.
    """
    class_cols = [
        F.col(name).cast("int").alias(name) for name in ("label", "prediction")
    ]
    counts_df = df.groupBy(*keys, *class_cols).count()
    index = F.col("label") * n_classes + F.col("prediction")
    maps_df = counts_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(index, "count"))).alias("counts")
    )
    class_ids = F.explode(F.sequence(F.lit(0), n_classes - 1))
    n_records = F.coalesce(F.try_element_at("counts", index), F.lit(0))
    dense_df = maps_df.withColumn("label", class_ids).withColumn(
        "prediction", class_ids
    )
    share_cols = {
        f"share_of_{name}": F.try_divide(
            "n_records", F.sum("n_records").over(Window.partitionBy(*keys, name))
        )
        for name in ("label", "prediction")
    }
    return dense_df.select(
        *keys, "label", "prediction", n_records.alias("n_records")
    ).withColumns(share_cols)


def run_paired_tests(
    df: DataFrame,
    group_keys: Sequence[str],
    row_keys: Sequence[str],
    z_critical: float = STANDARD_ERRORS,
) -> DataFrame:
    """Run a paired z-test on ``error`` for each pair of ``algorithm`` values in an experiment, using their shared rows.

    ``group_keys`` identify the experiment, within which ``row_keys`` must be unique per algorithm. Returns
    ``algorithm_a`` and ``algorithm_b`` in sorted order, ``n_pairs``, both mean errors, the ``std_error`` of their
    difference, and the ``better`` algorithm if the difference exceeds ``z_critical`` standard errors.
    Non-finite values become null. Pairs are generated within a row and aggregated immediately to avoid shuffling them.
    """
    entries = F.col("entries")
    error_a = F.col("error_a")
    error_b = F.col("error_b")
    grouped_df = df.groupBy(*group_keys, *row_keys).agg(
        F.collect_list(F.struct("algorithm", "error")).alias("entries")
    )
    pairs_df = grouped_df.withColumn("a", F.explode(entries)).withColumn(
        "b", F.explode(entries)
    )
    algorithm_cols = [
        F.col(f"{side}.algorithm").alias(f"algorithm_{side}") for side in "ab"
    ]
    stats_df = (
        pairs_df.filter("a.algorithm < b.algorithm")
        .groupBy(*group_keys, *algorithm_cols)
        .agg(
            F.count("*").alias("n_pairs"),
            *(
                finite_or_null(F.avg(f"{side}.error")).alias(f"error_{side}")
                for side in "ab"
            ),
            finite_or_null(
                F.stddev_samp(F.col("a.error") - F.col("b.error"))
                / F.sqrt(F.count("*"))
            ).alias("std_error"),
        )
    )
    winner = F.when(error_a < error_b, F.col("algorithm_a")).otherwise(
        F.col("algorithm_b")
    )
    return stats_df.withColumn(
        "better",
        F.when(F.abs(error_a - error_b) > z_critical * F.col("std_error"), winner),
    )

"""Per-feature drift detection between training rows and newly delivered rows.

The two-sample Kolmogorov-Smirnov distance is computed exactly, using every value of both samples. Values are
pre-aggregated before the shuffle, and the distinct values are range-partitioned. Cumulative sums are computed within
each partition, and only one row per feature and partition is summed across them, so no single task has to process
a whole feature.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.reshape import union_with_tag
from foldwise.session import checkpoint, partition_count

# Critical value of the two-sample Kolmogorov-Smirnov test at a significance level of 0.001.
CRITICAL_VALUE = 1.95

_SIDES = ("train", "delivered")


def _count_feature_values(train: DataFrame, delivered: DataFrame) -> DataFrame:
    """Count each feature ``value`` per side, and add the ID of its range partition as ``range``."""
    rows = union_with_tag(
        {side: df.select("features") for side, df in zip(_SIDES, (train, delivered))},
        "side",
    )
    exploded = rows.select(
        "side", F.posexplode("features").alias("feature_no", "value")
    )
    # Adding zero normalizes -0.0 to 0.0.
    by_value = exploded.groupBy("feature_no", (F.col("value") + 0.0).alias("value"))
    value_counts = by_value.agg(
        *(F.count_if(F.col("side") == side).alias(side) for side in _SIDES)
    )
    partitioned = value_counts.repartitionByRange(
        partition_count(rows), "feature_no", "value"
    )
    return checkpoint(partitioned.withColumn("range", F.spark_partition_id()))


def _with_running_counts(value_counts: DataFrame) -> DataFrame:
    """Add each side's total row count, ``n_<side>``, and its count at or below this value, ``up_to_<side>``."""
    feature_window = Window.partitionBy("feature_no")
    ranges = value_counts.groupBy("feature_no", "range").agg(
        *(F.sum(side).alias(side) for side in _SIDES)
    )
    for side in _SIDES:
        offset = F.sum(side).over(feature_window.orderBy("range")) - F.col(side)
        ranges = ranges.withColumns(
            {f"before_{side}": offset, f"n_{side}": F.sum(side).over(feature_window)}
        )
    range_window = (
        Window.partitionBy("feature_no", "range")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = {
        f"up_to_{side}": F.col(f"before_{side}") + F.sum(side).over(range_window)
        for side in _SIDES
    }
    return value_counts.join(ranges.drop(*_SIDES), ["feature_no", "range"]).withColumns(
        cumulative
    )


def compute_feature_drift(
    train: DataFrame,
    delivered: DataFrame,
    width: int,
    critical_value: float = CRITICAL_VALUE,
) -> DataFrame:
    """Return drift statistics per ``feature_no`` for two tables whose ``features`` hold ``width`` finite values.

    Each row has both sides' count and mean; ``n_outside``, the number of delivered values outside the training range;
    ``distance``, the maximum difference between the two empirical CDFs; and ``drifted``, whether that distance is
    significant. The last three are null if either side is empty, and depend only on the ordering of the values.
    """

    def fraction_of_rows(count_col: str, side: str) -> Column:
        return F.try_divide(count_col, f"n_{side}")

    is_outside = (F.col("train") == 0) & F.col("up_to_train").isin(
        F.lit(0), F.col("n_train")
    )
    stats = (
        _with_running_counts(_count_feature_values(train, delivered))
        .groupBy("feature_no")
        .agg(
            *(F.sum(side).alias(f"n_{side}") for side in _SIDES),
            *(
                F.sum(F.col("value") * fraction_of_rows(side, side)).alias(
                    f"{side}_mean"
                )
                for side in _SIDES
            ),
            F.sum(F.when(is_outside, F.col("delivered")).otherwise(0)).alias(
                "n_outside"
            ),
            F.max(
                F.abs(
                    fraction_of_rows("up_to_train", "train")
                    - fraction_of_rows("up_to_delivered", "delivered")
                )
            ).alias("distance"),
        )
    )
    features = train.sparkSession.range(width, numPartitions=1).selectExpr(
        "int(id) AS feature_no"
    )
    scale = F.sqrt(
        F.try_divide(F.lit(1), "n_train") + F.try_divide(F.lit(1), "n_delivered")
    )
    drift_cols = {
        "n_outside": F.when(F.isnotnull("distance"), F.col("n_outside")),
        "drifted": F.col("distance") > critical_value * scale,
    }
    return (
        features.join(stats, "feature_no", "left")
        .fillna(0, ["n_train", "n_delivered"])
        .withColumns(drift_cols)
    )

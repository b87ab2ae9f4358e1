"""Z-score standardization of feature arrays, fitted on a whole table or on each fold's training rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.dataset import DataSet
from foldwise.functions.numeric import constant_array, finite_or_null

# Delta degrees of freedom (ddof) for the population and sample standard deviation.
POPULATION, SAMPLE = 0, 1

_MOMENTS = ("n_values", "mean", "variance", "least", "greatest")


@dataclass(frozen=True, eq=False)
class Scaling:
    """Per-feature mean and standard deviation. Constant features have a deviation of 0 and scale to 0."""

    mean: np.ndarray
    deviation: np.ndarray

    @property
    def _divisor(self) -> np.ndarray:
        return np.where(self.deviation > 0, self.deviation, np.inf)

    def of_matrix(self, features: np.ndarray) -> np.ndarray:
        centred = features - self.mean
        return np.divide(
            centred, self._divisor, out=centred if centred.dtype == np.float64 else None
        )

    def for_raw_features(
        self, weights: np.ndarray, bias: float
    ) -> tuple[np.ndarray, float]:
        """Convert a linear model on scaled features to the equivalent weights and bias for unscaled features."""
        return weights / self._divisor, bias - (weights / self._divisor) @ self.mean

    def of_column(self, features: Column) -> Column:
        """Standardize an array column. Non-finite elements become null."""
        means = constant_array(self.mean)
        divisors = constant_array(self._divisor)

        def z_score(value: Column, index: Column) -> Column:
            zero_if_finite = value - value
            return F.nanvl(
                (value - F.get(means, index)) / F.get(divisors, index) + zero_if_finite,
                F.lit(None),
            )

        return F.transform(features, z_score)


def compute_feature_moments(df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the count, mean, population variance, min and max of each feature's finite values. Supports streaming."""
    exploded = df.select(
        *group_cols, F.posexplode("features").alias("feature_no", "value")
    )
    return (
        exploded.withColumn("value", finite_or_null(F.col("value")))
        .groupBy(*group_cols, "feature_no")
        .agg(
            F.count("value").alias("n_values"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )


def _collect_moments_by_fold(df: DataFrame, n_features: int) -> dict[int, np.ndarray]:
    """Return the feature moments of each fold. Collects one row per fold and feature to the driver."""
    moments: dict[int, np.ndarray] = {}
    for row in compute_feature_moments(df, "fold").filter("n_values > 0").collect():
        fold_moments = moments.setdefault(
            row.fold, np.zeros((len(_MOMENTS), n_features))
        )
        fold_moments[:, row.feature_no] = [row[name] for name in _MOMENTS]
    return dict(sorted(moments.items()))


def _pool_moments(moments: Sequence[np.ndarray], n_features: int, kind: int) -> Scaling:
    """Combine the moments of disjoint sets of rows."""
    if not moments:
        return Scaling(np.zeros(n_features), np.zeros(n_features))
    counts, means, variances, minima, maxima = np.stack(moments, axis=1)
    total = counts.sum(axis=0)
    mean = (counts / np.maximum(total, 1) * means).sum(axis=0)
    sum_of_squares = (counts * (variances + (means - mean) ** 2)).sum(axis=0)
    has_variance = minima.min(0, where=counts > 0, initial=np.inf) < maxima.max(
        0, where=counts > 0, initial=-np.inf
    )
    return Scaling(
        mean,
        np.where(
            has_variance, np.sqrt(sum_of_squares / np.maximum(total - kind, 1)), 0.0
        ),
    )


def fit_scaling(df: DataFrame, n_features: int, kind: int = SAMPLE) -> Scaling:
    """Fit a scaling on all rows of a DataFrame."""
    return _pool_moments(
        list(
            _collect_moments_by_fold(
                df.withColumn("fold", F.lit(0)), n_features
            ).values()
        ),
        n_features,
        kind,
    )


def fit_fold_scalings(
    data: DataSet, folds: Sequence[int], kind: int | None = POPULATION
) -> dict[int, Scaling | None]:
    """Fit each fold's scaling on the rows outside that fold, in a single pass. ``kind=None`` disables scaling."""
    if kind is None:
        return dict.fromkeys(folds)
    moments = data.once(
        "moments", lambda: _collect_moments_by_fold(data.rows, data.width)
    )
    return {
        fold: _pool_moments(
            [stats for other_fold, stats in moments.items() if other_fold != fold],
            data.width,
            kind,
        )
        for fold in folds
    }


def scale_by_fold(scalings: Mapping[int, Scaling | None]) -> Column:
    """Return ``features`` standardized with the scaling for each row's ``fold``."""
    features = scaled = F.col("features")
    for fold, scaling in scalings.items():
        if scaling is not None:
            scaled = F.when(
                F.col("fold") == fold, scaling.of_column(features)
            ).otherwise(scaled)
    return scaled


def _append_label_to_features(data: DataSet) -> DataFrame:
    return data.rows.withColumn("features", F.array_append("features", F.col("label")))


def fit_joint_scaling(data: DataSet) -> Scaling:
    """Fit a scaling on the whole data set's sample statistics, with the target appended as the last feature."""
    return data.once(
        "joint scaling",
        lambda: fit_scaling(_append_label_to_features(data), data.width + 1),
    )


def standardized(data: DataSet, with_label: bool = False) -> DataSet:
    """Standardize the features, and optionally the target, using the sample statistics of the whole data set."""
    if not with_label:
        scaling = fit_scaling(data.rows, data.width)
        return data.derived(
            data.rows.withColumn("features", scaling.of_column(F.col("features"))),
            "standardized",
        )
    scaled = _append_label_to_features(data).withColumn(
        "features", fit_joint_scaling(data).of_column(F.col("features"))
    )
    split_cols = {
        "label": F.get("features", data.width),
        "features": F.slice("features", 1, data.width),
    }
    return data.derived(scaled.withColumns(split_cols), "standardized with label")

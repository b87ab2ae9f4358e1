"""Validate the rows of a raw table and extract features and a label for training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from foldwise.dataset import DataSet
from foldwise.functions.numeric import (
    INFINITY,
    all_finite,
    columns_finite,
    double_array,
    quoted,
)


def numeric_columns(df: DataFrame, *exclude: str) -> list[str]:
    """Return the names of the numeric and boolean columns not in ``exclude``, in schema order."""
    feature_types = (NumericType, BooleanType)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, feature_types) and field.name not in exclude
    ]


@dataclass(frozen=True)
class Task:
    """A supervised learning task on a table with a ``row_id`` column.

    Features come from the array column ``packed`` if set, which must have ``packed_width`` elements, and otherwise
    from all numeric columns except the id and the label. Without ``n_classes`` the task is a regression;
    ``log_target`` then transforms a non-negative, long-tailed target y to ln(1 + y).
    """

    label_column: str
    n_classes: int | None = None
    log_target: bool = False
    packed: str | None = None
    packed_width: int | None = None

    def has_valid_label(self) -> Column:
        raw_label = F.col(quoted(self.label_column))
        if self.n_classes is not None:
            return raw_label.isin(*range(self.n_classes))
        is_finite = F.abs(raw_label.cast("double")) < INFINITY
        return is_finite & (raw_label >= 0) if self.log_target else is_finite

    def label(self) -> Column:
        """Return the label cast or transformed for training. Only meaningful for rows with a valid label."""
        raw_label = F.col(quoted(self.label_column))
        if self.n_classes is not None:
            return raw_label.try_cast("int")
        return F.log1p(raw_label) if self.log_target else raw_label.cast("double")

    def fault(self, df: DataFrame) -> Column:
        """Return each row's first validation error, or null if the row is valid."""
        raw_label = F.col(quoted(self.label_column))
        reason = F.when(raw_label.isNull() | F.isnan(raw_label), "missing_label").when(
            ~self.has_valid_label(), "bad_label"
        )
        for name, is_valid in self._feature_checks(df).items():
            reason = reason.when(~is_valid, name)
        return reason

    def data_set(self, name: str, df: DataFrame) -> DataSet:
        """Build a data set from the rows that pass validation."""
        valid_df = df.filter(self.has_valid_label())
        for is_valid in self._feature_checks(df).values():
            valid_df = valid_df.filter(is_valid)
        if self.packed:
            features = F.col(quoted(self.packed))
            n_features = self.packed_width
        else:
            feature_cols = self._feature_columns(df)
            features = double_array(feature_cols)
            n_features = len(feature_cols)
        rows = valid_df.select(
            "row_id", features.alias("features"), self.label().alias("label")
        )
        return DataSet(name, rows, n_features, self.n_classes)

    def _feature_columns(self, df: DataFrame) -> list[str]:
        return numeric_columns(df, "row_id", self.label_column)

    def _feature_checks(self, df: DataFrame) -> dict[str, Column]:
        if not self.packed:
            return {"bad_feature": columns_finite(self._feature_columns(df))}
        features = F.col(quoted(self.packed))
        return {
            "bad_length": F.array_size(features).eqNullSafe(self.packed_width),
            "bad_feature": all_finite(features),
        }

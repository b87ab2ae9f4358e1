"""The labelled dataset used as input by all learners."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable, Hashable
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import all_finite, is_finite
from foldwise.session import checkpoint

T = TypeVar("T")

# Models and bucket tables grow with the number of classes, so label columns above this limit are rejected.
MAX_CLASSES = 1000


def config_digest(*values: object) -> str:
    """Return a short hash of config values that is safe to use as a directory name."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def get_features_column(df: DataFrame) -> Column:
    """Return ``features`` as an array of doubles, whether it holds numeric arrays or MLlib vectors."""
    if isinstance(df.schema["features"].dataType, VectorUDT):
        return vector_to_array(F.col("features"))
    return F.col("features").cast("array<double>")


@dataclass(frozen=True, eq=False)
class DataSet:
    """A validated dataset, ready for training.

    ``rows`` has a unique ``row_id`` (bigint), ``features`` (exactly ``width`` finite doubles) and ``label``:
    an int from 0 to ``n_classes`` - 1, or a finite double if ``n_classes`` is None. ``origin`` is set by
    :meth:`derived`.
    """

    name: str
    rows: DataFrame
    width: int
    n_classes: int | None = None
    origin: tuple[DataSet, object] | None = None
    _results: dict = field(default_factory=dict, init=False, repr=False)

    @classmethod
    def checked(cls, name: str, df: DataFrame, regression: bool = False) -> DataSet:
        """Build a dataset from a DataFrame with ``row_id``, ``features`` and ``label``. Raise if any row is invalid."""
        label = F.col("label").cast("double")
        features = get_features_column(df)
        is_valid_label = is_finite(label)
        if not regression:
            is_valid_label &= label.between(0, MAX_CLASSES - 1) & (
                label == F.rint(label)
            )
        stats = df.agg(
            F.count("*").alias("rows"),
            F.count_distinct("row_id").alias("ids"),
            F.count_if(~is_valid_label).alias("bad_labels"),
            F.count_if(~all_finite(features)).alias("bad_features"),
            F.min(F.array_size(features)).alias("narrowest"),
            F.max(F.array_size(features)).alias("widest"),
            F.max(label).alias("top_label"),
        ).first()
        violations = {
            "it has no rows or no features": not stats.widest,
            "row_id is null or repeated": stats.ids != stats.rows,
            f"{stats.bad_labels} labels are invalid": stats.bad_labels,
            f"{stats.bad_features} rows have features that are not finite": stats.bad_features,
            "rows differ in their number of features": stats.narrowest != stats.widest,
        }
        if any(violations.values()):
            raise ValueError(
                f"cannot learn from '{name}': "
                + "; ".join(msg for msg, failed in violations.items() if failed)
            )
        columns = {"row_id": F.col("row_id").cast("bigint"), "features": features}
        rows = df.withColumns(
            {**columns, "label": label if regression else label.cast("int")}
        )
        return cls(
            name,
            rows,
            stats.widest,
            None if regression else max(int(stats.top_label) + 1, 2),
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def keys(self) -> DataFrame:
        """The rows without features, checkpointed once. Includes a ``content`` row hash unless the dataset is derived."""
        key_cols = [
            name
            for name in ("row_id", "row_key", "label", "fold")
            if name in self.rows.columns
        ]
        hash_cols = (
            [] if self.origin else [F.xxhash64(*key_cols, "features").alias("content")]
        )
        return self.once(
            "keys", lambda: checkpoint(self.rows.select(*key_cols, *hash_cols))
        )

    @property
    def n_rows(self) -> int:
        return self.origin[0].n_rows if self.origin else self._totals()[0]

    @property
    def fingerprint(self) -> str:
        """A content hash that is stable across clusters. Modifying or moving any value changes it."""
        if self.origin:
            return config_digest(self.origin[0].fingerprint, self.origin[1])
        return config_digest(*self._totals(), self.n_classes)

    def _totals(self) -> tuple[int, int | None]:
        return self.once(
            "totals",
            lambda: tuple(self.keys.agg(F.count("*"), F.bit_xor("content")).first()),
        )

    def once(self, cache_key: Hashable, compute: Callable[[], T]) -> T:
        """Memoize ``compute`` under ``cache_key``. It runs only once, even if learners request it concurrently."""
        lock, result = self._results.setdefault(cache_key, (threading.Lock(), []))
        with lock:
            if not result:
                result.append(compute())
        return result[0]

    def with_rows(self, rows: DataFrame) -> DataSet:
        return DataSet(self.name, rows, self.width, self.n_classes)

    def derived(self, rows: DataFrame, step: object) -> DataSet:
        """Return a dataset holding the same rows after a deterministic ``step``, such as scaling.

        Its fingerprint is based on the source values, so rounding differences between clusters do not affect it.
        """
        return DataSet(self.name, rows, self.width, self.n_classes, (self, step))

    def binary_task(self, name: str, negative: int, positive: int) -> DataSet:
        """Filter to two classes and relabel them 0 and 1."""
        label = F.col("label")
        rows = self.rows.filter(label.isin(negative, positive)).withColumn(
            "label", (label == positive).cast("int")
        )
        return DataSet(name, rows, self.width, 2)

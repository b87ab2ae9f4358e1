"""Input validation and deduplication for the embedding operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers. The result is never null."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Drop rows with a null ``vec_id`` and keep one row per id: the maximum when ordered by the other columns."""
    payload = F.struct(*(name for name in vectors.columns if name != "vec_id"))
    grouped = vectors.filter(F.col("vec_id").isNotNull()).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return grouped.agg(F.max(payload).alias("rest")).select("vec_id", "rest.*")

"""Global ranking without a global sort.

Rows are range-partitioned into ordered buckets and ranked within each bucket. Each rank is then offset by
the total size of the preceding buckets. Only the bucket sizes are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.numeric import constant_array
from foldwise.session import checkpoint, partition_count

BUCKETS_PER_PARTITION = 8
MAX_BUCKET_BITS = 16
MAX_CLASS_BUCKET_BITS = 20


@dataclass(frozen=True, eq=False)
class BucketedOrder:
    """A total ordering of rows. ``bucket`` is in ``range(n_buckets)`` and is non-decreasing in ``keys``."""

    bucket: Column
    n_buckets: int
    keys: tuple[Column | str, ...]


def _bucket_bits(df: DataFrame) -> int:
    target_buckets = BUCKETS_PER_PARTITION * partition_count(df)
    return min((target_buckets - 1).bit_length(), MAX_BUCKET_BITS)


def shuffled_order(df: DataFrame, seed: int) -> BucketedOrder:
    """Return a pseudorandom ordering by the MD5 of ``seed:row_id``, reproducible on any engine.

    If present, ``row_key`` is hashed instead of ``row_id``. Hashes are uniformly distributed, so their leading bits
    give balanced buckets.
    """
    hash_key = F.col("row_key" if "row_key" in df.columns else "row_id")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), hash_key.cast("string")))
    bits = _bucket_bits(df)
    prefix = F.conv(F.substring(digest, 1, MAX_BUCKET_BITS // 4), 16, 10).cast("int")
    return BucketedOrder(
        F.shiftright(prefix, MAX_BUCKET_BITS - bits), 1 << bits, (digest, "row_id")
    )


def key_order(
    df: DataFrame,
    key: str = "row_id",
    *tiebreakers: str,
    max_bits: int = MAX_BUCKET_BITS,
) -> BucketedOrder:
    """Return an ascending ordering by an integer key. Quantile buckets avoid skew from sparse or clustered keys."""
    bits = min(_bucket_bits(df), max_bits)
    probabilities = constant_array(np.arange(1, 1 << bits) / (1 << bits))
    bounds = df.agg(F.percentile_approx(key, probabilities, 16 << bits)).first()[0]
    if not bounds:
        return BucketedOrder(F.lit(0), 1, (key, *tiebreakers))
    sorted_bounds = constant_array(bounds, "bigint")

    def binary_search(index: Column, step: Column) -> Column:
        return F.when(
            F.element_at(sorted_bounds, index + step) <= F.col(key), index + step
        ).otherwise(index)

    steps = constant_array([1 << bit for bit in reversed(range(bits))], "int")
    return BucketedOrder(
        F.aggregate(steps, F.lit(0), binary_search), 1 << bits, (key, *tiebreakers)
    )


def class_order(df: DataFrame, n_classes: int) -> BucketedOrder:
    """Return an ordering by ``label``, then ``row_id``. Each class spans many buckets, regardless of its size."""
    id_order = key_order(df, max_bits=MAX_CLASS_BUCKET_BITS - n_classes.bit_length())
    bucket = F.col("label").cast("int") * id_order.n_buckets + id_order.bucket
    return BucketedOrder(bucket, n_classes * id_order.n_buckets, id_order.keys)


def with_ranks(
    df: DataFrame, order: BucketedOrder, conditions: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Rank several subsets of the rows in one shuffle.

    For each name in ``conditions``, adds a column with the row's 0-based rank among the rows matching that
    condition, or null if it does not match. Also returns the size of each subset. The input is read once and
    checkpointed, so the result is cheap to reuse.
    """
    window = (
        Window.partitionBy("_bucket")
        .orderBy(*order.keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_ranks = {
        name: F.when(cond, F.sum(cond.cast("int")).over(window) - 1)
        for name, cond in conditions.items()
    }
    bucketed = df.withColumn("_bucket", order.bucket).repartitionById(
        partition_count(df), "_bucket"
    )
    ranked = checkpoint(bucketed.withColumns(local_ranks))

    sizes = np.zeros((order.n_buckets, len(conditions)), np.int64)
    for bucket, *counts in (
        ranked.groupBy("_bucket").agg(*map(F.count, conditions)).collect()
    ):
        sizes[bucket] = counts
    global_ranks = {
        name: F.col(name) + F.get(constant_array(offsets, "bigint"), F.col("_bucket"))
        for name, offsets in zip(conditions, (sizes.cumsum(axis=0) - sizes).T)
    }
    return ranked.withColumns(global_ranks).drop("_bucket"), dict(
        zip(conditions, sizes.sum(axis=0).tolist())
    )


def with_rank(df: DataFrame, order: BucketedOrder, name: str) -> DataFrame:
    """Add each row's 0-based global rank as column ``name``."""
    return with_ranks(df, order, {name: F.lit(True)})[0]

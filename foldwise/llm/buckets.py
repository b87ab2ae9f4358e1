"""Pairwise comparison within hash buckets, without shuffling candidate pairs.

Each bucket is split into size-bounded blocks, and each pair of its blocks forms a tile. Tiles are distributed across
the cluster, so a heavily skewed bucket is spread as evenly as many small ones. No candidate pairs are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import to_vector
from foldwise.llm.batches import Batches, map_batches
from foldwise.llm.frames import salted_join, materialize

PAIR_BATCH_SIZE = 1 << 18
_TILE_KEY = ("bucket", "low_block", "high_block")

Pairs = tuple[np.ndarray, np.ndarray]


def drop_singleton_buckets(members: DataFrame, distinct: bool = False) -> DataFrame:
    """Keep rows whose bucket has more than one member, and add the bucket size as ``count``.

    ``members`` is scanned twice and must have ``node``, hash ``table`` and ``bucket`` columns, with bucket IDs unique
    across tables. If all tables use the same comparison, set ``distinct`` to deduplicate buckets with identical
    members, keeping the one from the first table.
    """
    agg_exprs = [
        F.count("*").alias("count"),
        F.min("node").alias("least"),
        F.bit_xor(F.xxhash64("node")).alias("digest"),
    ]
    bucket_stats = (
        members.groupBy("table", "bucket").agg(*agg_exprs).filter(F.col("count") > 1)
    )
    if distinct:
        bucket_stats = bucket_stats.groupBy("count", "least", "digest").agg(
            F.min_by("bucket", "table").alias("bucket")
        )
    bucket_counts = materialize(bucket_stats.select("bucket", "count"))
    return salted_join(members, bucket_counts, "bucket", counts=bucket_counts)


def compare_in_tiles(
    members: DataFrame,
    compare: Callable[[pa.RecordBatch], Batches],
    returns: str,
    block_rows: int,
) -> DataFrame:
    """Partition the output of :func:`drop_singleton_buckets` into tiles and run ``compare`` on batches of whole tiles.

    Bucket members already known to match each other can be flagged with ``is_settled`` and counted in ``n_settled``.
    They are assigned to separate blocks, which are compared only against blocks of unsettled members.
    """
    if "is_settled" not in members.columns:
        members = members.withColumns(
            {"is_settled": F.lit(False), "n_settled": F.lit(0)}
        )
    n_unsettled_blocks, n_settled_blocks = (
        F.ceil(n / block_rows)
        for n in (F.col("count") - F.col("n_settled"), F.col("n_settled"))
    )
    is_settled = F.col("is_settled")
    member_hash = F.xxhash64("node", "bucket")
    partner = F.col("partner")
    block = F.when(
        is_settled, n_unsettled_blocks + F.pmod(member_hash, n_settled_blocks)
    ).otherwise(F.pmod(member_hash, n_unsettled_blocks))
    n_partners = F.when(is_settled, n_unsettled_blocks).otherwise(
        n_unsettled_blocks + n_settled_blocks
    )
    tiles = (
        members.filter(n_unsettled_blocks > 0)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {
                "low_block": F.least(block, partner),
                "high_block": F.greatest(block, partner),
                "is_high": block > partner,
            }
        )
        .drop("count", "is_settled", "n_settled", "partner")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "is_high")
    )
    return map_batches(
        tiles,
        lambda batches: chain.from_iterable(
            map(compare, rebatch_by_group(batches, _TILE_KEY))
        ),
        returns,
    )


def matching_pairs(
    tiles: pa.RecordBatch, match: Callable[[slice, slice], Pairs]
) -> Iterator[Pairs]:
    """Yield the row indices of matching pairs in size-bounded batches, emitting each pair once per bucket.

    ``match`` takes two row slices and returns the indices of the matching pairs relative to those slices.
    """
    starts = group_starts(tiles, _TILE_KEY)
    ends = np.append(starts[1:], len(tiles))
    splits = ends - np.add.reduceat(
        to_vector(tiles["is_high"]).astype(np.int64), starts
    )
    diagonal_mask = (to_vector(tiles["low_block"]) == to_vector(tiles["high_block"]))[
        starts
    ]
    buffer, n_buffered = [], 0
    for start, split, end, is_diagonal in zip(
        starts.tolist(), splits.tolist(), ends.tolist(), diagonal_mask.tolist()
    ):
        right_start = start if is_diagonal else split
        left, right = match(slice(start, split), slice(right_start, end))
        if is_diagonal:
            upper_triangle = left < right
            left = left[upper_triangle]
            right = right[upper_triangle]
        if len(left):
            buffer.append((left + start, right + right_start))
            n_buffered += len(left)
        if buffer and (n_buffered >= PAIR_BATCH_SIZE or end == len(tiles)):
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0


def group_starts(batch: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of rows with equal values in ``key_cols``."""
    keys = np.stack([to_vector(batch[name]) for name in key_cols])
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def rebatch_by_group(batches: Batches, key_cols: Sequence[str]) -> Batches:
    """Rebatch sorted input so that no group spans a batch boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(group_starts(combined, key_cols)[-1])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending

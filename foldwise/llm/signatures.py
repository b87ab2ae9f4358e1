"""Filter candidate pairs within hash buckets by comparing compact signatures instead of full vectors.

Each signature bit records which side of a random hyperplane a vector lies on. For two vectors at angle theta, a bit
differs with probability theta/pi (Charikar, STOC 2002), so the Hamming distance follows a known binomial distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import to_vector
from foldwise.llm.batches import Batches, map_batches
from foldwise.llm.buckets import PAIR_BATCH_SIZE, Pairs, group_starts, rebatch_by_group
from foldwise.llm.components import contract_to_stars
from foldwise.llm.frames import salted_join

# Vectors and hyperplane normals are quantized to this grid before hashing. Their dot products are then exact in any
# summation order, so a vector gets the same keys in every batch and on every machine.
GRID = 2.0**18

# Buckets up to this size are filtered together. Each larger bucket uses its own pairwise distance matrix.
_SMALL_BUCKET_SIZE = 32
_GROUP_KEY = ("bucket", "single")


@dataclass(frozen=True)
class SignatureFilter:
    """A filter on signatures of ``n_words`` * 64 bits, with false negative rate ``miss_rate`` at the threshold."""

    threshold: float
    miss_rate: float
    n_words: int
    seed: int

    @property
    def columns(self) -> list[str]:
        return [f"signature_{word}" for word in range(self.n_words)]

    @property
    def max_differences(self) -> int:
        """The maximum Hamming distance between the signatures of a candidate pair."""
        distance_pmf = np.ones(1)
        mismatch_prob = math.acos(self.threshold) / math.pi
        for _ in range(64 * self.n_words):
            distance_pmf = np.convolve(distance_pmf, [1 - mismatch_prob, mismatch_prob])
        return int(np.count_nonzero(distance_pmf[::-1].cumsum() > self.miss_rate)) - 1

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the signature of each unit vector, packed into 64-bit words."""
        hyperplanes = np.random.default_rng([self.seed, 1]).standard_normal(
            (unit_vectors.shape[1], 64 * self.n_words)
        )
        return np.packbits(
            np.rint(unit_vectors * GRID) @ np.rint(hyperplanes * GRID) > 0, axis=1
        ).view(np.int64)


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=0, dtype=np.uint16)


def _candidate_pairs(
    signatures: np.ndarray, bucket_starts: np.ndarray, max_distance: int
) -> Iterator[Pairs]:
    """Yield bounded batches of same-bucket row pairs whose signatures differ in at most ``max_distance`` bits."""
    sizes = np.diff(bucket_starts, append=signatures.shape[1])
    rows = np.flatnonzero(np.repeat(sizes <= _SMALL_BUCKET_SIZE, sizes))
    bucket_ends = np.repeat(bucket_starts + sizes, sizes)
    for offset in range(1, _SMALL_BUCKET_SIZE):
        rows = rows[rows + offset < bucket_ends[rows]]
        matched_rows = rows[
            _hamming_distances(signatures[:, rows], signatures[:, rows + offset])
            <= max_distance
        ]
        yield matched_rows, matched_rows + offset
    for bucket_start in bucket_starts[sizes > _SMALL_BUCKET_SIZE].tolist():
        block_rows = max(
            PAIR_BATCH_SIZE // (bucket_ends[bucket_start] - bucket_start), 1
        )
        for block_start in range(bucket_start, bucket_ends[bucket_start], block_rows):
            remaining = signatures[:, block_start : bucket_ends[bucket_start]]
            left, right = np.nonzero(
                _hamming_distances(
                    remaining[:, :block_rows, None], remaining[:, None, :]
                )
                <= max_distance
            )
            yield block_start + left, block_start + right


def _split_partition_buckets(screen: SignatureFilter, batches: Batches) -> Batches:
    max_distance = screen.max_differences
    for members in rebatch_by_group(batches, _GROUP_KEY):
        signatures = np.stack(
            [to_vector(members[name]) for name in screen.columns]
        ).view(np.uint64)
        labels = np.arange(len(members))
        for left, right in _candidate_pairs(
            signatures, group_starts(members, _GROUP_KEY), max_distance
        ):
            if (needs_merge := labels[left] != labels[right]).any():
                merged, roots = contract_to_stars(
                    labels[left[needs_merge]], labels[right[needs_merge]]
                )
                labels[merged] = roots
                labels = labels[labels]
        nodes = to_vector(members["node"])
        in_hot_bucket = to_vector(members["in_crowd"])
        buckets = to_vector(members["bucket"]) + np.where(
            in_hot_bucket, 0, nodes[labels]
        )
        split_batch = pa.record_batch(
            [nodes, members["table"], buckets], ["node", "table", "bucket"]
        )
        yield split_batch.filter(in_hot_bucket | (np.bincount(labels)[labels] > 1))


def split_buckets(
    members: DataFrame, screen: SignatureFilter, hot_buckets: DataFrame
) -> DataFrame:
    """Split each bucket into the connected components of its candidate pairs, and drop singletons.

    ``members`` has ``node``, ``table``, ``bucket`` and ``screen.columns``. The result has the first three, with one
    bucket per component. Buckets in ``hot_buckets`` are not split, and their members are distributed across all tasks.
    """
    if hot_buckets.isEmpty():
        members = members.withColumn("in_crowd", F.lit(False))
    else:
        with_counts = salted_join(members, hot_buckets, "bucket", "left", hot_buckets)
        members = with_counts.withColumn("in_crowd", F.col("count").isNotNull()).drop(
            "count"
        )
    members = members.withColumn(
        "single", F.when(F.col("in_crowd"), F.col("node")).otherwise(0)
    )
    sorted_members = members.repartition(*_GROUP_KEY).sortWithinPartitions(
        *_GROUP_KEY, "node"
    )
    return map_batches(
        sorted_members,
        partial(_split_partition_buckets, screen),
        "node long, table int, bucket long",
    )

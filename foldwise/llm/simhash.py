"""Near-duplicate text detection using SimHash with pigeonring filtering (Qin and Xiao, VLDB 2018).

Split the 64 bits of a fingerprint into a ring of m segments. If two fingerprints differ in at most d bits,
there is a starting segment from which every chain of l consecutive segments has at most l * d / m differing bits.
Chains whose threshold rounds down to zero must match exactly, so they serve as bucket keys. Longer chains
then prune the candidate pairs in each bucket, and only the remaining pairs get the full Hamming distance check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from foldwise.arrays import to_vector
from foldwise.llm.batches import Batches, sliced_udf
from foldwise.llm.buckets import (
    Pairs,
    compare_in_tiles,
    matching_pairs,
    drop_singleton_buckets,
)
from foldwise.llm.components import STAR_SCHEMA, connected_components, contract_to_stars
from foldwise.llm.frames import salted_join, unique_column_name, materialize

BITS = 64
SHINGLE_SEED = 42


@dataclass(frozen=True)
class Ring:
    """Pigeonring segment layout and chain thresholds for a given maximum Hamming distance."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < BITS // 2:
            raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")

    @property
    def n_segments(self) -> int:
        """The segment count, chosen so two-segment chains have threshold 0 and give longer keys than pigeonholing."""
        return 2 * self.max_distance + 1

    def chains(self, start: int) -> dict[int, np.uint64]:
        """Map each threshold, from 0 up, to the bitmask of its longest chain from ``start``. The last has all bits set."""
        masks, mask = {}, 0
        for length in range(1, self.n_segments + 1):
            segment = (start + length - 1) % self.n_segments
            mask |= (1 << BITS * (segment + 1) // self.n_segments) - (
                1 << BITS * segment // self.n_segments
            )
            masks[length * self.max_distance // self.n_segments] = np.uint64(mask)
        return masks

    def keys(self, fingerprint: Column) -> Column:
        """Return a fingerprint's bucket keys, one per starting segment."""
        masks = (
            int(self.chains(start)[0].view(np.int64))
            for start in range(self.n_segments)
        )
        return F.array(
            *(
                F.xxhash64(F.lit(start), fingerprint.bitwiseAND(mask))
                for start, mask in enumerate(masks)
            )
        )


def _simhash_texts(texts: pa.Array, shingle_words: int) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        if words := (text or b"").lower().split():
            shingles = map(
                b" ".join,
                zip(
                    *(
                        words[offset:]
                        for offset in range(min(shingle_words, len(words)))
                    )
                ),
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
            )
            bit_counts = (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, BITS)
                .sum(axis=0, dtype=np.uint32)
            )
            fingerprint_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with the 64-bit SimHash ``fingerprint`` of its full ``text``.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in the XXH64 hash of over
    half the shingles. A text shorter than a shingle counts as one shingle, and null or blank text has fingerprint 0.
    Rows with a null id are dropped. Duplicate ids are resolved by keeping the text with the smallest hash.
    """
    hash_texts = partial(_simhash_texts, shingle_words=shingle_words)
    fingerprint_udf = sliced_udf(docs.sparkSession, partial(map, hash_texts), "long")
    fingerprints = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        fingerprint_udf("text").alias("fingerprint"),
        F.xxhash64("text").alias("version"),
    )
    return fingerprints.groupBy("doc_id").agg(
        F.min_by("fingerprint", "version").alias("fingerprint")
    )


def _link_similar_fingerprints(ring: Ring, tiles: pa.RecordBatch) -> Batches:
    nodes = to_vector(tiles["node"])
    start_segments = to_vector(tiles["table"])
    fingerprints = to_vector(tiles["fingerprint"]).view(np.uint64)
    chain_masks = [ring.chains(start) for start in range(ring.n_segments)]
    first_threshold = min(1, ring.max_distance)

    def find_matches(left_rows: slice, right_rows: slice) -> Pairs:
        masks = chain_masks[start_segments[left_rows.start]]
        diff_bits = fingerprints[left_rows, None] ^ fingerprints[right_rows]
        left, right = np.nonzero(
            np.bitwise_count(diff_bits & masks[first_threshold]) <= first_threshold
        )
        for threshold in range(first_threshold + 1, ring.max_distance + 1):
            within_threshold = (
                np.bitwise_count(diff_bits[left, right] & masks[threshold]) <= threshold
            )
            left = left[within_threshold]
            right = right[within_threshold]
        return left, right

    for left, right in matching_pairs(tiles, find_matches):
        yield pa.record_batch(
            list(contract_to_stars(nodes[left], nodes[right])), ["node", "root"]
        )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, block_rows: int = 1024
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each document's connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    search, so exact duplicates add no comparisons.
    """
    ring = Ring(max_distance)
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("count")
        )
    )
    bucket_keys = F.posexplode(ring.keys(F.col("fingerprint"))).alias("table", "bucket")
    members = drop_singleton_buckets(
        distinct_fingerprints.select("node", "fingerprint", bucket_keys)
    )
    edges = materialize(
        compare_in_tiles(
            members, partial(_link_similar_fingerprints, ring), STAR_SCHEMA, block_rows
        )
    )
    components = distinct_fingerprints.join(
        connected_components(edges), "node", "left"
    ).select("fingerprint", F.coalesce("component_id", "node").alias("component_id"))
    return salted_join(
        fingerprints, components, "fingerprint", counts=distinct_fingerprints
    ).select("doc_id", "fingerprint", "component_id")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint`` and its near-duplicate group's ``component_id``.

    See :func:`compute_fingerprints` for null and duplicate ids. Null and blank texts are treated as duplicates and
    form one group. Other columns are ignored, and empty input produces no rows.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per :func:`simhash_groups` group, choosing the smallest id and preserving all columns."""
    representative_ids = (
        simhash_groups(docs, shingle_words, max_distance)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    row_number_col = unique_column_name(docs, "place")
    dedup_window = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    representatives = docs.join(
        representative_ids, docs["doc_id"] == representative_ids["doc_id"], "left_semi"
    )
    return (
        representatives.withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )

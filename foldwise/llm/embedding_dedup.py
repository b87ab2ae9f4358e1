"""Near-duplicate embedding detection with Euclidean p-stable LSH (Datar, Immorlica, Indyk and Mirrokni, 2004).

For unit vectors, cosine similarity determines Euclidean distance. Each hash projects a unit vector onto a Gaussian
direction, adds a random offset and rounds down to a cell. Several hashes form the key of one table, and enough tables
are used to find a pair at the threshold with the configured probability. Candidates are then verified exactly.

Most bucket collisions are false positives. A short signature is shuffled with each key to filter them out, so a
vector is joined in only for the buckets in which it has a likely match.

Vectors within half the threshold angle of a common centroid are all pairwise similar. This rule resolves a large
cluster of near-duplicates as a clique, with one cosine per member, so its cost is linear in its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import to_list_array, to_vector
from foldwise.llm.batches import Batches, group_by_width, sliced_udf
from foldwise.llm.buckets import (
    Pairs,
    compare_in_tiles,
    matching_pairs,
    drop_singleton_buckets,
)
from foldwise.llm.components import STAR_SCHEMA, connected_components, contract_to_stars
from foldwise.llm.frames import salted_join, materialize
from foldwise.llm.signatures import GRID, SignatureFilter, split_buckets
from foldwise.llm.vectors import is_finite_vector, deduplicate_by_id

# Signatures can filter this many random collisions in a bucket in about the time it takes to shuffle one row.
CHANCE_MEMBERS = 128
MIN_HASHES_PER_TABLE = 10
# A bucket larger than this many blocks is assumed to hold near-duplicates, which signatures would not filter out.
CROWD_BLOCKS = 4

_MARGIN = 1e-9
_ROWS_AT_ONCE = 1024


@dataclass(frozen=True)
class StableHashing:
    """LSH table configuration for a cosine similarity threshold.

    A pair exactly at the threshold is missed with probability ``miss_rate``; closer pairs far less often. A tenth of
    that rate is budgeted for the signature filter. ``cell_distances`` is the cell width as a multiple of that pair's
    distance. Raising ``hashes_per_table`` keeps buckets small on larger datasets at the cost of more hash tables, and
    raising ``signature_words`` (64 bits each) reduces false positives. Neither changes the miss rate.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-3
    hashes_per_table: int = 14
    cell_distances: float = 5.0
    seed: int = 1
    signature_words: int = 4

    def __post_init__(self) -> None:
        if not (-1 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError(
                "threshold must lie strictly between -1 and 1, and miss_rate between 0 and 1"
            )

    @classmethod
    def for_rows(
        cls, n_rows: int, threshold: float = 0.93, miss_rate: float = 1e-3
    ) -> StableHashing:
        """Return a configuration tuned for a self-join of ``n_rows`` mostly unrelated vectors.

        A threshold of 0.93 gives 10 hashes per table up to 200,000 rows, 14 for four million and 22 for a billion.
        Vectors biased towards a common direction collide more often and benefit from a few more hashes.
        """
        collision_prob = cls(threshold, miss_rate).same_cell(0)
        size = max(n_rows, CHANCE_MEMBERS)
        n_hashes = max(
            math.ceil(math.log(CHANCE_MEMBERS / size, collision_prob)),
            MIN_HASHES_PER_TABLE,
        )
        # Each additional signature word reduces false positives by a factor of about 100.
        return cls(
            threshold,
            miss_rate,
            n_hashes,
            signature_words=max(math.ceil(math.log(size, 100)), 3),
        )

    def same_cell(self, cosine: float) -> float:
        """Return the probability that two unit vectors with this cosine similarity collide on a single hash."""
        ratio = self.cell_distances * math.sqrt((1 - self.threshold) / (1 - cosine))
        return (
            math.erf(ratio / math.sqrt(2))
            - math.sqrt(2 / math.pi) * (1 - math.exp(-(ratio**2) / 2)) / ratio
        )

    @property
    def n_tables(self) -> int:
        collision_prob = self.same_cell(self.threshold) ** self.hashes_per_table
        return math.ceil(math.log(0.9 * self.miss_rate) / math.log1p(-collision_prob))

    @property
    def screen(self) -> SignatureFilter:
        return SignatureFilter(
            self.threshold, 0.1 * self.miss_rate, self.signature_words, self.seed
        )

    def keys(self, units: np.ndarray) -> np.ndarray:
        """Return each unit vector's key in every hash table."""
        directions, offsets, multipliers = _sample_hash_params(self, units.shape[1])
        cell_width = self.cell_distances * math.sqrt(2 - 2 * self.threshold) * GRID**2
        keys = np.empty((len(units), self.n_tables), np.int64)
        for start in range(0, len(units), _ROWS_AT_ONCE):
            rows = slice(start, start + _ROWS_AT_ONCE)
            cells = np.floor(
                np.rint(units[rows] * GRID) @ directions / cell_width + offsets
            ).astype(np.int64)
            keys[rows] = (
                cells.reshape(len(cells), -1, self.hashes_per_table) @ multipliers
            )
        return keys


@lru_cache(maxsize=2)
def _sample_hash_params(
    hashing: StableHashing, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(hashing.seed)
    n_hashes = hashing.n_tables * hashing.hashes_per_table
    directions = np.rint(rng.standard_normal((width, n_hashes)) * GRID)
    return (
        directions,
        rng.random(n_hashes),
        rng.integers(1 << 63, size=hashing.hashes_per_table) | 1,
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def _keys(hashing: StableHashing, vectors: pa.Array) -> pa.Array:
    """Return each vector's key in every hash table, followed by its signature words."""
    keys = np.empty(
        (len(vectors), hashing.n_tables + hashing.signature_words), np.int64
    )
    for rows, matrix in group_by_width(vectors).values():
        units = _l2_normalize(matrix)
        keys[rows] = np.hstack([hashing.keys(units), hashing.screen.signatures(units)])
    return to_list_array(keys)


def _filter_first_collisions(
    hashing: StableHashing, units: np.ndarray, table_ids: np.ndarray, pairs: Pairs
) -> Pairs:
    """Keep only pairs that did not collide in an earlier table, so each edge is counted once without a shuffle."""
    rows, endpoints = np.unique(np.concatenate(pairs), return_inverse=True)
    (left, right), table_ids = np.split(endpoints, 2), table_ids[rows]
    for table_id, keys in enumerate(
        hashing.keys(units[rows]).T[: table_ids.max(initial=0)]
    ):
        unseen = (keys[left] != keys[right]) | (table_ids[left] <= table_id)
        left, right = left[unseen], right[unseen]
    return rows[left], rows[right]


def _find_similar_pairs(
    units: np.ndarray, threshold: float, rows: slice, others: slice
) -> Pairs:
    return np.nonzero(units[rows] @ units[others].T >= threshold)


def _link_similar_vectors(hashing: StableHashing, batch: pa.RecordBatch) -> Batches:
    for rows, matrix in group_by_width(batch["embedding"]).values():
        tiles, units = batch.drop_columns("embedding").take(rows), _l2_normalize(matrix)
        nodes, table_ids, n_copies, cliques = (
            to_vector(tiles[name]) for name in ("node", "table", "n_copies", "root")
        )
        for left, right in matching_pairs(
            tiles, partial(_find_similar_pairs, units, hashing.threshold)
        ):
            cross_clique = cliques[left] != cliques[right]
            left, right = _filter_first_collisions(
                hashing, units, table_ids, (left[cross_clique], right[cross_clique])
            )
            linked_nodes, roots = contract_to_stars(nodes[left], nodes[right])
            n_links = np.zeros(len(linked_nodes), np.int64)
            np.add.at(
                n_links, np.searchsorted(linked_nodes, nodes[left]), n_copies[right]
            )
            np.add.at(
                n_links, np.searchsorted(linked_nodes, nodes[right]), n_copies[left]
            )
            yield pa.record_batch(
                [linked_nodes, roots, n_links], ["node", "root", "n_links"]
            )


def _dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _find_cliques(
    hot_members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Find disjoint cliques in hot buckets, returning each ``node`` with its clique's ``root`` and its ``n_links``.

    Each vector is assigned to the largest bucket that contains any member of its own hot buckets. It belongs to the
    resulting cluster's clique if it is close enough to the cluster's mean direction.
    """
    node_max = hot_members.groupBy("node").agg(
        F.max(F.struct("count", "bucket")).alias("largest")
    )
    bucket_max = materialize(
        hot_members.join(node_max, "node")
        .groupBy("bucket")
        .agg(F.max("largest").alias("largest"))
    )
    assigned = (
        salted_join(hot_members, bucket_max, "bucket")
        .groupBy("node")
        .agg(F.max("largest")["bucket"].alias("crowd"))
    )
    assigned = materialize(
        assigned.join(vectors, "node").withColumn(
            "length", F.sqrt(_dot("embedding", "embedding"))
        )
    )
    centroids = (
        assigned.select("crowd", "length", F.posexplode("embedding"))
        .groupBy("crowd", "pos")
        .agg(F.sum(F.try_divide("col", "length")).alias("total"))
        .groupBy("crowd")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "centre"
            )
        )
    )
    cosine = F.try_divide(
        _dot("embedding", "centre"), F.col("length") * F.sqrt(_dot("centre", "centre"))
    )
    is_close = cosine.between(math.sqrt((1 + threshold) / 2) + _MARGIN, 1 + _MARGIN)
    inliers = materialize(
        salted_join(assigned, centroids, "crowd")
        .filter(is_close)
        .select("node", "crowd", "n_copies")
    )
    totals = inliers.groupBy("crowd").agg(
        F.min("node").alias("root"), F.sum("n_copies").alias("n_vectors")
    )
    return materialize(
        salted_join(inliers, totals, "crowd").selectExpr(
            "node", "root", "n_vectors - n_copies AS n_links"
        )
    )


def _with_cliques(members: DataFrame, cliques: DataFrame, block_rows: int) -> DataFrame:
    """Add each member's clique as ``root``, and flag the largest clique in each hot bucket with ``is_settled``."""
    members = members.join(cliques.drop("n_links"), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    sizes = (
        members.filter(F.col("count") > block_rows)
        .groupBy("bucket", "count", "root")
        .agg(F.count("*").alias("n"))
    )
    largest = materialize(
        sizes.groupBy("bucket", "count").agg(
            F.max(F.struct("n", "root")).alias("largest")
        )
    )
    new_cols = {
        "is_settled": F.col("root").eqNullSafe(F.col("largest.root")),
        "n_settled": F.nvl("largest.n", F.lit(0)),
    }
    return (
        salted_join(members, largest.drop("count"), "bucket", "left", largest)
        .withColumns(new_cols)
        .drop("largest")
    )


def _assign_buckets(distinct_df: DataFrame, hashing: StableHashing) -> DataFrame:
    """Return one row per ``node`` and hash ``table``, with the node's ``bucket`` and signature."""
    keys_udf = sliced_udf(
        distinct_df.sparkSession, partial(map, partial(_keys, hashing)), "array<long>"
    )
    signature_cols = [
        F.col("keys")[i].alias(name)
        for i, name in enumerate(hashing.screen.columns, hashing.n_tables)
    ]
    return (
        distinct_df.select(
            "node",
            F.xxhash64("scope", F.size("embedding")).alias("space"),
            keys_udf("embedding").alias("keys"),
        )
        .select(
            "node",
            "space",
            *signature_cols,
            F.slice("keys", 1, hashing.n_tables).alias("keys"),
        )
        .select(
            "node",
            "space",
            *hashing.screen.columns,
            F.posexplode("keys").alias("table", "key"),
        )
        .select(
            "node",
            "table",
            F.xxhash64("space", "table", "key").alias("bucket"),
            *hashing.screen.columns,
        )
    )


def _find_hot_buckets(
    distinct_df: DataFrame, hashing: StableHashing, block_rows: int
) -> DataFrame:
    """Return the hot buckets, each with a ``count`` estimated from a sample. They only affect the execution plan."""
    sample_interval = max(block_rows // 16, 1)
    sampled = _assign_buckets(
        distinct_df.filter(F.xxhash64("node") % sample_interval == 0), hashing
    )
    counts = sampled.groupBy("bucket").agg(
        (sample_interval * F.count("*")).alias("count")
    )
    return materialize(counts.filter(F.col("count") > CROWD_BLOCKS * block_rows))


def _build_similarity_edges(
    distinct_df: DataFrame, hashing: StableHashing, block_rows: int
) -> DataFrame:
    """Build similarity edges. Bucketing shuffles only keys and signatures; vectors are joined to candidates later."""
    candidates = split_buckets(
        _assign_buckets(distinct_df, hashing),
        hashing.screen,
        _find_hot_buckets(distinct_df, hashing, block_rows),
    )
    members = materialize(
        drop_singleton_buckets(materialize(candidates), distinct=True)
    )
    vectors = distinct_df.select("node", "embedding", F.col("count").alias("n_copies"))

    def compare_members(members_df: DataFrame) -> DataFrame:
        schema = f"{STAR_SCHEMA}, n_links long"
        return compare_in_tiles(
            members_df.join(vectors, "node"),
            partial(_link_similar_vectors, hashing),
            schema,
            block_rows,
        )

    hot_members = members.filter(F.col("count") > block_rows)
    if hot_members.isEmpty():
        return compare_members(members.withColumn("root", F.col("node")))
    cliques = _find_cliques(hot_members, vectors, hashing.threshold)
    return compare_members(_with_cliques(members, cliques, block_rows)).unionByName(
        cliques
    )


def group_similar_embeddings(
    vectors: DataFrame,
    hashing: StableHashing = StableHashing(),
    within: str | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Link vectors whose cosine similarity meets the threshold, and flag each component's smallest ``vec_id`` to keep.

    Returns ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id`` and ``kept``. If
    ``within`` is set, only rows with the same non-null value in that column are compared.

    An ``embedding`` that is null, empty or all zeros, or contains a null or non-finite value, is never linked; nor
    are vectors of different dimensions. Exact duplicates are collapsed for the search, but each counts as a link.
    Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored, and empty input
    returns no rows.
    """
    scope, vector = F.col("scope"), F.col("embedding")
    df = deduplicate_by_id(
        vectors.select(
            "vec_id", vector, (F.col(within) if within else F.lit(0)).alias("scope")
        )
    )
    is_valid = (
        scope.isNotNull()
        & is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    content_hash = F.struct(
        F.xxhash64(scope, vector).alias("low"),
        F.xxhash64(F.lit(1), scope, vector).alias("high"),
    )
    df = materialize(df.withColumn("content", F.when(is_valid, content_hash)))
    valid_df = df.filter(F.col("content").isNotNull())
    distinct_df = materialize(
        valid_df.groupBy("content", "scope", "embedding").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("count")
        )
    )

    edges = materialize(_build_similarity_edges(distinct_df, hashing, block_rows))
    components = (
        edges.groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
        .join(connected_components(edges), "node")
    )
    groups = distinct_df.join(components, "node", "left").select(
        "content",
        (F.coalesce("n_links", F.lit(0)) + F.col("count") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    grouped_df = salted_join(
        valid_df.select("vec_id", "content"), groups, "content", counts=distinct_df
    ).drop("content")
    invalid_df = df.filter(F.col("content").isNull()).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return grouped_df.unionByName(invalid_df).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )

"""Tests for the salted join, tiled bucket comparison and connected components."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from foldwise.llm.buckets import (
    compare_in_tiles,
    matching_pairs,
    drop_singleton_buckets,
)
from foldwise.llm.components import STAR_SCHEMA, connected_components, contract_to_stars
from foldwise.llm.frames import salted_join
from foldwise.session import small_frame
from tests.helpers import collect_sorted_tuples
from tests.llm.helpers import reference_connected_components


@pytest.fixture
def as_if_large(spark):
    """Return a session with auto-broadcast joins and AQE disabled and a small Arrow batch size."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    return session


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_spreads_skewed_key_across_partitions(as_if_large, hot_key):
    id_col = F.col("id")
    skewed_df = as_if_large.range(30_000).withColumn(
        "key", F.when(id_col % 3 == 0, hot_key).otherwise(id_col)
    )
    lookup_df = as_if_large.range(20_000).select(
        id_col.alias("key"), (2 * id_col).alias("doubled")
    )
    joined = (
        salted_join(skewed_df, lookup_df, "key", "left")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert sorted(joined.id) == list(range(30_000))
    assert joined.doubled.fillna(-1).equals(
        (2.0 * joined.key).where(joined.key < 20_000, -1)
    )
    assert joined.task.value_counts().max() < 0.15 * len(joined)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), max_size=50))
def test_star_contraction_maps_nodes_to_component_minimum(edges):
    nodes, roots = contract_to_stars(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_connected_components_merges_across_partitions(spark):
    path_nodes = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((n, n - 1) for n in range(101, 160)),
        *((n, -5) for n in range(200, 260)),
    ]
    components = connected_components(
        small_frame(spark, edges, STAR_SCHEMA), links_per_task=50
    )
    assert dict(collect_sorted_tuples(components)) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_tiles_are_bounded_and_compare_each_pair_once_per_bucket(as_if_large):
    buckets = {
        (0, 10): range(60),
        (0, 11): (60, 61),
        (0, 12): (62,),
        (1, 13): (60, 61),
        (1, 14): (0, 1, 62),
    }
    members = [(node, *bucket) for bucket, nodes in buckets.items() for node in nodes]

    def emit_all_pairs(tiles):
        def match_all(left, right):
            assert max(left.stop - left.start, right.stop - right.start) < 25
            return np.nonzero(
                np.ones((left.stop - left.start, right.stop - right.start))
            )

        for pairs in matching_pairs(tiles, match_all):
            yield pa.record_batch(
                list(np.sort(tiles["node"].to_numpy()[np.stack(pairs)], axis=0)),
                ["node", "root"],
            )

    candidates = drop_singleton_buckets(
        small_frame(as_if_large, members, "node long, table int, bucket long"),
        distinct=True,
    )
    pair_counts = Counter(
        collect_sorted_tuples(
            compare_in_tiles(candidates, emit_all_pairs, STAR_SCHEMA, block_rows=10)
        )
    )
    del buckets[1, 13]
    assert pair_counts == Counter(
        pair for nodes in buckets.values() for pair in combinations(nodes, 2)
    )

"""Tests of p-stable LSH deduplication against brute-force cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest

from foldwise.arrays import to_list_array
from foldwise.llm import embedding_dedup
from foldwise.llm.embedding_dedup import StableHashing, group_similar_embeddings
from tests.helpers import INF, NAN, collect_sorted_tuples
from tests.llm.helpers import (
    embeddings,
    reference_connected_components,
    with_clashing_columns,
)

RNG = np.random.default_rng(0)


def normalize_vectors(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def random_vectors_at_cosine(vectors, cosine):
    """Return random unit vectors with the given cosine similarity to ``vectors``."""
    orthogonal = RNG.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("threshold", [0.8, 0.93])
def test_keys_meet_target_recall_at_threshold(threshold):
    hashing = StableHashing(threshold)
    vectors = normalize_vectors(RNG.normal(size=(5000, 64)))
    assert (
        hashing.keys(vectors)
        == hashing.keys(random_vectors_at_cosine(vectors, threshold))
    ).any(axis=1).mean() > 0.997


@pytest.mark.parametrize("n_rows", [1000, 10**7])
def test_keys_with_signature_prefilter_meet_target_recall(n_rows):
    hashing = StableHashing.for_rows(n_rows)
    vectors = normalize_vectors(RNG.normal(size=(20_000, 64)))
    neighbors = random_vectors_at_cosine(vectors, 0.93)
    prefilter = hashing.screen

    def passes_prefilter(candidates):
        differing_bits = (
            prefilter.signatures(vectors) ^ prefilter.signatures(candidates)
        ).view(np.uint64)
        return np.bitwise_count(differing_bits).sum(axis=1) <= prefilter.max_differences

    assert (
        (hashing.keys(vectors) == hashing.keys(neighbors)).any(axis=1)
        & passes_prefilter(neighbors)
    ).mean() > 0.997
    assert not passes_prefilter(np.roll(vectors, 1, axis=0)).any()


def test_unrelated_pairs_rarely_collide_and_keys_are_batch_independent():
    vectors = normalize_vectors(RNG.normal(size=(5000, 64)))
    keys = StableHashing().keys(vectors)
    assert (keys[1:] == keys[:-1]).any(axis=1).mean() < 0.01
    assert (keys[1234:1237] == StableHashing().keys(vectors[1234:1237])).all()


def test_link_counts_and_components_match_brute_force(spark):
    base = normalize_vectors(RNG.normal(size=(60, 32)))
    chain = [base[0]]
    for _ in range(12):
        chain.append(random_vectors_at_cosine(chain[-1], 0.96))
    cluster = random_vectors_at_cosine(np.tile(base[1], (100, 1)), 0.999)
    cluster[70:] = random_vectors_at_cosine(cluster[70:], 0.975)
    near_misses = random_vectors_at_cosine(base[20:40], 0.925)
    vectors = np.vstack(
        [
            base,
            chain,
            cluster,
            cluster[:10],
            3 * base[2:5],
            random_vectors_at_cosine(base[5:20], 0.95),
            near_misses,
        ]
    )
    vectors = RNG.permutation(vectors.astype(np.float32))
    labels = (RNG.random(len(vectors)) < 0.1).astype(int)

    normalized = normalize_vectors(vectors.astype(float))
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    result = group_similar_embeddings(
        embeddings(spark, vectors, labels=labels.tolist()),
        within="label",
        block_rows=30,
    )
    assert collect_sorted_tuples(result) == [
        (i, adjacency[i].sum(), components[i], components[i] == i)
        for i in range(len(vectors))
    ]


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts the vector copies reaching the exact comparison."""
    counter = spark.sparkContext.accumulator(0)
    original_compare_in_tiles = embedding_dedup.compare_in_tiles

    def count_and_compare(members, compare, *args):
        return original_compare_in_tiles(
            members, lambda tiles: (counter.add(len(tiles)), compare(tiles))[1], *args
        )

    monkeypatch.setattr(embedding_dedup, "compare_in_tiles", count_and_compare)
    return counter


@pytest.mark.parametrize("n_rows", [10_000, 160_000])
def test_fetches_only_candidate_vectors_regardless_of_group_size(
    spark, compared, n_rows
):
    vectors = normalize_vectors(RNG.normal(size=(n_rows, 64)))
    n_pairs = n_rows // 20
    vectors[n_pairs : 2 * n_pairs] = random_vectors_at_cosine(vectors[:n_pairs], 0.9301)
    columns = {
        "vec_id": range(n_rows),
        "embedding": to_list_array(vectors.astype(np.float32)),
    }
    df = spark.createDataFrame(pa.table(columns))
    result = group_similar_embeddings(df, StableHashing.for_rows(n_rows)).filter(
        "n_links > 0"
    )
    linked_rows = collect_sorted_tuples(result, "vec_id", "n_links", "component_id")
    assert set(linked_rows) <= {(i, 1, i % n_pairs) for i in range(2 * n_pairs)}
    assert len(linked_rows) > 0.995 * 2 * n_pairs
    assert compared.value < 1.1 * 2 * n_pairs


def test_counts_links_in_near_duplicate_cluster_without_all_pairs_comparison(
    spark, compared
):
    base = normalize_vectors(RNG.normal(size=(200, 64)))
    cluster = random_vectors_at_cosine(np.tile(base[0], (1000, 1)), 0.995)
    result = collect_sorted_tuples(
        group_similar_embeddings(
            embeddings(spark, np.vstack([cluster, base[1:]])), block_rows=20
        )
    )
    assert result == [(n, 999, 0, n == 0) for n in range(1000)] + [
        (n, 0, n, True) for n in range(1000, 1199)
    ]
    # Comparing all pairs of blocks would replicate the cluster 50 times per hash table.
    assert compared.value < 5 * len(cluster)


def test_handles_edge_case_rows(spark):
    singletons = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [NAN, 1],
        [NAN, 1],
        [INF, 1],
        [1, 0, 0],
        [1, 0],
        [1, 0],
    ]
    vectors = [*singletons, [1, 0], [1, 0], [1e-30, 0], [1e30, -0.0], [1, 0]]
    df = embeddings(
        spark,
        vectors,
        [*range(11), 20, 20, 21, 22, None],
        [0] * 9 + [None] * 2 + [0] * 5,
    )
    result = group_similar_embeddings(with_clashing_columns(df), within="label")
    assert collect_sorted_tuples(result) == [
        *((n, 0, n, True) for n in range(11)),
        *((n, 2, 20, n == 20) for n in (20, 21, 22)),
    ]
    assert group_similar_embeddings(df.limit(0)).count() == 0

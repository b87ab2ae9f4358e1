"""Tests for the k-nearest-neighbor join, using brute-force search as the reference."""

import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from foldwise.arrays import serialize_table, to_blobs, deserialize_table
from foldwise.learners import NearestNeighbors
from foldwise.operators import blocks, cells
from foldwise.operators import neighbors as join
from foldwise.operators.distances import BlockSearch, keep_nearest
from foldwise.operators.folds import OUTER_FOLDS
from foldwise.operators.neighbors import nearest_neighbors
from foldwise.operators.scaling import POPULATION
from foldwise.operators.votes import majority_vote, mean_label, predictions_by_k
from foldwise.session import checkpoint, small_frame
from foldwise.sources.models import load_model, save_models
from foldwise.sources.store import Outputs
from tests import brute_force
from tests.helpers import NAN, data_set, get_executed_plan, collect_sorted_tuples

RNG = np.random.default_rng(0)

POINT_CLOUDS = {
    "plane": RNG.normal(size=(900, 2)),
    "wide_and_flat": RNG.normal(size=(300, 5)) @ RNG.normal(size=(5, 130))
    + RNG.normal(size=(300, 130)) / 9,
    "wide_and_round": RNG.normal(size=(300, 130)),
    "tied_grid": RNG.integers(5, size=(600, 3)).astype(float),
    "a_third_copies": np.where(
        RNG.random((900, 1)) < 1 / 3, 0.25, RNG.normal(size=(900, 4))
    ),
    "a_third_near_copies": RNG.normal(size=(900, 4))
    * np.where(RNG.random((900, 1)) < 1 / 3, 1e-5, 1),
    "far_from_zero": 1e9 + RNG.normal(size=(300, 3)),
    "long_tails": RNG.standard_cauchy(size=(300, 3)) ** 3,
    "beyond_single_precision": np.vstack(
        [RNG.normal(size=(200, 2)), [[1e100, 0], [-1e30, 1e25]]]
    ),
    "all_equal": np.ones((200, 2)),
    "fewer_than_k": RNG.normal(size=(5, 2)),
}
HIGH_DIM_POINT_CLOUDS = {
    "flat": POINT_CLOUDS["wide_and_flat"],
    "round": POINT_CLOUDS["wide_and_round"],
    "few_values": POINT_CLOUDS["wide_and_flat"].round(),
    "far_from_zero": 1e9 + POINT_CLOUDS["wide_and_flat"],
    "tiny": 1e-200 * POINT_CLOUDS["wide_and_round"],
    "clusters_far_apart": POINT_CLOUDS["wide_and_flat"] / 100
    + 1e6 * (np.arange(300) % 2)[:, None],
    "tied_grid": np.tile(POINT_CLOUDS["tied_grid"][:300], 44),
    "all_equal": np.ones((300, 130)),
}


def make_points_df(spark, features, parts, labels=None):
    labels = np.zeros(len(parts)) if labels is None else labels
    rows = zip(range(len(parts)), np.asarray(features, float), parts, labels)
    return small_frame(
        spark, rows, "row_id bigint, features array<double>, part int, label double"
    )


def brute_force_neighbors(features, parts, k):
    rows = []
    for row_id, query in enumerate(features):
        other_ids = np.flatnonzero(parts != parts[row_id])
        indices, distances = brute_force.nearest(query, features[other_ids], k)
        rows += [
            (row_id, rank, *neighbor)
            for rank, neighbor in enumerate(zip(other_ids[indices], distances), 1)
        ]
    return rows


@settings(max_examples=200, deadline=None, database=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(2, 60), st.integers(1, 6)),
        elements=st.integers(-(10**6), 10**6),
    ),
    st.sampled_from([2.0**-20, 1.0, 2.0**70]),
    st.integers(1, 4),
    st.booleans(),
)
def test_pruning_preserves_nearest_neighbors(int_points, scale, k, is_sketched):
    queries = int_points[:2] * scale
    candidates = int_points * scale
    diagonal = np.full((1, queries.shape[1]), queries.shape[1] ** -0.5)
    sketch = (
        cells.Cells(0, candidates[-1], diagonal, axes=diagonal).sketch
        if is_sketched
        else None
    )
    search = BlockSearch(queries, candidates, k, sketch)
    query_ids, neighbor_ids, _ = search.nearest(
        np.arange(2), np.arange(len(candidates)), np.full(2, np.inf)
    )
    for query_id in range(2):
        expected, _ = brute_force.nearest(queries[query_id], candidates, k)
        assert neighbor_ids[query_ids == query_id].tolist() == expected.tolist()


@pytest.mark.parametrize("k", [1, 20, 9000])
def test_keep_nearest_uses_lexsort_only_for_ties(monkeypatch, k):
    rng = np.random.default_rng(2)
    sort_sizes = []
    lexsort = np.lexsort
    query_ids = rng.integers(150, size=5000)
    candidate_ids = rng.permutation(5000) - 99
    distances = rng.random(5000)
    distances[:600] = rng.choice([0, 0.125, np.nextafter(0.125, 1), np.inf], 600)
    monkeypatch.setattr(
        np,
        "lexsort",
        lambda columns: sort_sizes.append(len(columns[0])) or lexsort(columns),
    )
    top_k = keep_nearest(
        (query_ids, candidate_ids, distances), k, limits := np.full(150, np.inf)
    )
    for query_id in range(150):
        expected = sorted(
            zip(distances[query_ids == query_id], candidate_ids[query_ids == query_id])
        )[:k]
        assert (
            list(zip(top_k[2][top_k[0] == query_id], top_k[1][top_k[0] == query_id]))
            == expected
        )
        assert limits[query_id] == (expected[-1][0] if len(expected) == k else np.inf)
    assert sum(sort_sizes) <= 600


def test_pruned_pairs_are_skipped_in_groups_of_eight(monkeypatch):
    candidates = np.random.default_rng(4).random((3001, 3))
    scan_sizes = []
    flatnonzero = np.flatnonzero
    monkeypatch.setattr(
        np,
        "flatnonzero",
        lambda mask: scan_sizes.append(mask.size) or flatnonzero(mask),
    )
    search = BlockSearch(candidates[-51:], candidates, 3)
    _, actual, _ = search.nearest(np.arange(51), np.arange(3001), np.full(51, np.inf))
    assert sum(scan_sizes) < 51 * 3001 / 3
    assert actual.tolist() == [
        i
        for query in candidates[-51:]
        for i in brute_force.nearest(query, candidates, 3)[0]
    ]


def test_query_skips_block_beyond_distance_limit(monkeypatch):
    rng = np.random.default_rng(5)
    compared_ids = []
    shortlist = BlockSearch._shortlist
    candidates = rng.normal(size=(500, 20))
    queries = rng.normal(size=(200, 20)) + 5
    min_distances = np.array(
        [brute_force.nearest(query, candidates, 1)[1][0] for query in queries]
    )
    monkeypatch.setattr(
        BlockSearch,
        "_shortlist",
        lambda *args: compared_ids.extend(args[1]) or shortlist(*args),
    )
    limits = min_distances / np.tile([1, 4], 100)
    query_ids, _, distances = BlockSearch(queries, candidates, 1).nearest(
        np.arange(200), np.arange(500), limits
    )
    assert compared_ids == query_ids.tolist() == list(range(0, 200, 2))
    np.testing.assert_array_equal(distances, min_distances[::2])


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_search_includes_neighbors_at_distance_limit(cloud):
    candidates = POINT_CLOUDS[cloud]
    expected_ids, distances = zip(
        *(brute_force.nearest(query, candidates, 4) for query in candidates)
    )
    all_ids = np.arange(len(candidates))
    limits = np.array(distances)[:, -1] * (1 + 1e-15)
    with np.errstate(over="ignore", invalid="ignore"):
        _, neighbor_ids, _ = BlockSearch(candidates, candidates, 4).nearest(
            all_ids, all_ids, limits
        )
    np.testing.assert_array_equal(neighbor_ids, np.concatenate(expected_ids))


@pytest.mark.parametrize("is_sketched", [False, True])
def test_block_search_does_not_copy_block(is_sketched):
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.normal(size=(256, 8))).Q.T
    candidates = rng.normal(size=(20_000, 8)) @ axes
    sketch = (
        cells.Cells(0, np.zeros(256), axes, axes=axes).sketch if is_sketched else None
    )
    tracemalloc.start()
    search = BlockSearch(candidates[:300], candidates, 5, sketch)
    search.nearest(np.arange(300), np.arange(10_000), np.full(300, np.inf))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < candidates.nbytes


def round_trip_block(features):
    return deserialize_table(
        pa.py_buffer(
            serialize_table(
                blocks.prepare_block(pa.table({"vector": to_blobs(features)}))
            )
        )
    )


@pytest.mark.parametrize("cloud", HIGH_DIM_POINT_CLOUDS)
def test_prepared_block_search_matches_brute_force(cloud):
    candidates = HIGH_DIM_POINT_CLOUDS[cloud]
    queries = np.vstack([candidates[:40], candidates[40:60] * 1.01, -candidates[60:80]])
    search = blocks.prepared_search(queries, round_trip_block(candidates), 4)
    _, actual, _ = search.nearest(np.arange(80), np.arange(300), np.full(80, np.inf))
    assert actual.tolist() == [
        i for query in queries for i in brute_force.nearest(query, candidates, 4)[0]
    ]


@pytest.mark.parametrize(
    ("n_values", "share"),
    [(256, 0.2), (257, 0.35), (1 << 16, 0.35), (1 + (1 << 16), 1.1)],
)
def test_low_cardinality_block_is_compressed_losslessly(n_values, share):
    rng = np.random.default_rng(7)
    features = rng.permutation(np.resize(rng.normal(size=n_values), 300 * 256)).reshape(
        300, 256
    )
    search = blocks.prepared_search(
        features[:1], block := round_trip_block(features), 300
    )
    _, *actual = search.nearest(np.arange(1), np.arange(300), np.full(1, np.inf))
    np.testing.assert_allclose(
        actual, brute_force.nearest(features[0], features, 300), rtol=1e-12
    )
    assert block.nbytes < share * features.nbytes


def test_large_high_dim_blocks_are_shuffled_with_sketches(spark, phases):
    rng = np.random.default_rng(6)
    features = (rng.normal(size=(1500, 6)) @ rng.normal(size=(6, 130))).round(1)
    features[:60], features[-1], parts = features[0], 1e13, np.arange(1500) % 3
    neighbors_df = nearest_neighbors(make_points_df(spark, features, parts), 130, 5)
    actual = collect_sorted_tuples(
        neighbors_df, "row_id", "neighbor_rank", "neighbor_id", "distance"
    )
    np.testing.assert_allclose(
        actual[:-5], brute_force_neighbors(features, parts, 5)[:-5], rtol=1e-12
    )
    contents = defaultdict(bytes)
    for block_id, _, content in sorted(
        phases[0][1].select("block", "piece", "content").distinct().collect()
    ):
        contents[block_id] += content
    assert {
        blocks.is_prepared(deserialize_table(pa.py_buffer(content)))
        for content in contents.values()
    } == {True, False}


@pytest.mark.parametrize("outgrows_its_pivots", [False, True])
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_join_matches_brute_force(spark, monkeypatch, cloud, outgrows_its_pivots):
    if outgrows_its_pivots:
        monkeypatch.setattr(cells, "MAX_CELLS", 2)
        monkeypatch.setattr(join, "MAX_BLOCK_ROWS", 250)
        monkeypatch.setattr(join, "BLOCKS_PER_LANE", 3)
    monkeypatch.setattr(cells, "MIN_SKETCHED_ROWS", 0)
    features = POINT_CLOUDS[cloud]
    parts = np.arange(len(features)) % 3
    neighbors_df = nearest_neighbors(
        make_points_df(spark, features, parts), features.shape[1], 7, rows_per_cell=24
    )
    actual = collect_sorted_tuples(
        neighbors_df, "row_id", "neighbor_rank", "neighbor_id", "distance"
    )
    np.testing.assert_allclose(
        actual, brute_force_neighbors(features, parts, 7), rtol=1e-12
    )


def test_join_matches_brute_force_for_spatially_separated_parts(spark):
    features = np.sort(POINT_CLOUDS["plane"][:300], axis=0)
    parts = np.arange(300) // 100
    neighbors_df = nearest_neighbors(
        make_points_df(spark, features, parts), 2, 3, rows_per_cell=24
    )
    actual = collect_sorted_tuples(
        neighbors_df, "row_id", "neighbor_rank", "neighbor_id", "distance"
    )
    np.testing.assert_allclose(actual, brute_force_neighbors(features, parts, 3))


@pytest.fixture
def phases(monkeypatch):
    """Capture the shuffled queries, shuffled blocks and result of each subsequent join phase."""
    captured_phases, run_phase = [], join._meet

    def spy_run_phase(queries_df, blocks_df, *args):
        captured_phases.append(
            (queries_df, blocks_df, checkpoint(run_phase(queries_df, blocks_df, *args)))
        )
        return captured_phases[-1][2]

    monkeypatch.setattr(join, "_meet", spy_run_phase)
    return captured_phases


def total(df, expr):
    return df.selectExpr(f"sum({expr})").first()[0]


@pytest.mark.parametrize("share_of_copies", [0, 1 / 3])
def test_queries_probe_few_blocks(spark, phases, share_of_copies):
    features = np.where(
        RNG.random((6000, 1)) < share_of_copies, 0.5, RNG.random((6000, 2))
    )
    nearest_neighbors(
        make_points_df(spark, features, np.arange(6000) % 3), 2, 3, rows_per_cell=100
    )
    assert total(phases[0][2], "1 + n_visits") < 2.5 * len(features)


def test_shuffle_size_is_bounded_when_high_dim_queries_probe_every_cell(
    spark, phases, monkeypatch
):
    monkeypatch.setattr(cells, "MIN_CELLS", 120)
    monkeypatch.setattr(join, "core_count", lambda spark: 4)
    features = RNG.normal(size=(1500, 256))
    parts = np.arange(1500) % 3
    neighbors_df = nearest_neighbors(
        make_points_df(spark, features, parts), 256, 5, rows_per_cell=12
    )
    actual = collect_sorted_tuples(
        neighbors_df, "row_id", "neighbor_rank", "neighbor_id", "distance"
    )
    np.testing.assert_allclose(
        actual, brute_force_neighbors(features, parts, 5), rtol=1e-12
    )
    assert total(phases[0][2], "n_visits") > 100 * len(features)
    shuffle_bytes = sum(
        total(queries_df, "length(vector)") + total(blocks_df, "length(content)")
        for queries_df, blocks_df, _ in phases
    )
    assert shuffle_bytes < 9 * features.nbytes


def test_task_processes_tile_in_bounded_batches(spark, monkeypatch):
    run_phase = join._meet

    def run_phase_with_size_check(queries_df, blocks_df, shape, search, *args):
        def search_with_size_check(query_batch, block_lookup):
            if len(query_batch) > 20:
                raise MemoryError(f"{len(query_batch)} queries at once")
            return search(query_batch, block_lookup)

        return run_phase(queries_df, blocks_df, shape, search_with_size_check, *args)

    monkeypatch.setattr(join, "_meet", run_phase_with_size_check)
    monkeypatch.setattr(join, "PORTION_BYTES", 9000)
    features = POINT_CLOUDS["a_third_copies"]
    parts = np.arange(900) % 3
    neighbors_df = nearest_neighbors(
        make_points_df(spark, features, parts), 4, 7, rows_per_cell=24
    )
    actual = collect_sorted_tuples(
        neighbors_df, "row_id", "neighbor_rank", "neighbor_id", "distance"
    )
    np.testing.assert_allclose(
        actual, brute_force_neighbors(features, parts, 7), rtol=1e-12
    )


def test_block_bytes_per_task_are_bounded(spark, phases, monkeypatch):
    features = POINT_CLOUDS["wide_and_round"]
    parts = np.arange(300) % 3
    monkeypatch.setattr(join, "MAX_LANE_BYTES", features.nbytes // 2)
    neighbors_df = nearest_neighbors(
        make_points_df(spark, features, parts), 130, 5, rows_per_cell=12
    )
    actual = collect_sorted_tuples(
        neighbors_df, "row_id", "neighbor_rank", "neighbor_id", "distance"
    )
    np.testing.assert_allclose(
        actual, brute_force_neighbors(features, parts, 5), rtol=1e-12
    )
    sizes_df = (
        phases[1][1]
        .selectExpr("tile", "lane", "length(content) AS size")
        .groupBy("tile", "lane")
        .sum("size")
    )
    assert max(row[2] for row in sizes_df.collect()) <= features.nbytes // 2


def test_large_blocks_are_shuffled_in_small_chunks(spark, phases):
    nearest_neighbors(
        make_points_df(spark, POINT_CLOUDS["wide_and_round"], np.arange(300) % 3),
        130,
        5,
    )
    for _, blocks_df, _ in phases:
        assert total(blocks_df, "length(content)") > 200_000
        assert blocks_df.selectExpr("max(length(content))").first()[0] <= 1024


def test_typical_low_dim_block_is_not_split_into_subcells(spark, monkeypatch):
    searchers, find = [], join._find
    monkeypatch.setattr(
        join, "_find", lambda *args: searchers.append(args[3]) or find(*args)
    )
    nearest_neighbors(
        make_points_df(spark, POINT_CLOUDS["plane"][:30], np.arange(30) % 3), 2, 5
    )
    block = np.random.default_rng(3).random((100_000, 2))
    assert cells.fit_subcells(block[:10_000], searchers[0].rows_per_cell) is None
    assert cells.fit_subcells(block, searchers[0].rows_per_cell) is not None


def test_outer_folds_share_one_join_for_unscaled_features(spark, phases):
    features = POINT_CLOUDS["plane"][:150]
    NearestNeighbors().fit_folds(
        OUTER_FOLDS.folded(data_set(spark, features, features[:, 0] > 0, 2)), range(3)
    )
    assert len(phases) == 2
    assert phases[0][0].count() == len(features)


def test_voting_shuffles_neighbor_lists_once(spark):
    neighbors_df = nearest_neighbors(
        make_points_df(spark, POINT_CLOUDS["plane"][:60], np.arange(60) % 3), 2, 5
    )
    plan = get_executed_plan(predictions_by_k(neighbors_df, 5, 2))
    assert re.findall(
        r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan)
    ) == ["row_id"]


def test_row_without_candidates_gets_null_prediction(spark):
    neighbors_df = nearest_neighbors(make_points_df(spark, [[0], [1]], [0, 0]), 1, 3)
    assert collect_sorted_tuples(
        majority_vote(neighbors_df), "row_id", "prediction", "votes"
    ) == [(0, None, None), (1, None, None)]
    assert collect_sorted_tuples(mean_label(neighbors_df), "prediction") == [
        (None,),
        (None,),
    ]
    assert (
        nearest_neighbors(
            make_points_df(spark, [[0]], [0]).filter("row_id < 0"), 1, 3
        ).count()
        == 0
    )


def test_cumulative_votes_yield_prediction_for_every_k(spark):
    points_df = make_points_df(
        spark, [[0], [1], [2], [3], [4]], [0, 1, 1, 1, 1], [0.0, 2.0, 1.0, 2.0, 1.0]
    )
    neighbors_df = nearest_neighbors(points_df, 1, 6).filter("row_id = 0")
    assert [
        row[1]
        for row in collect_sorted_tuples(
            predictions_by_k(neighbors_df, 6, 3), "k", "prediction"
        )
    ] == [2, 1, 2, 1, 1, 1]
    means = [
        row[1]
        for row in collect_sorted_tuples(
            predictions_by_k(neighbors_df, 6, None), "k", "prediction"
        )
    ]
    assert means == pytest.approx([2, 1.5, 5 / 3, 1.5, 1.5, 1.5])


def test_saved_model_scores_new_data(spark, tmp_path):
    features = POINT_CLOUDS["plane"][:120] * [1, 1000]
    labels = (features[:, 0] > 0).astype(int)
    fitted = NearestNeighbors(ks=[9, 3], scale=POPULATION).fit(
        data_set(spark, features, labels, n_classes=2)
    )
    outputs = Outputs(spark, str(tmp_path))
    save_models(outputs, {"plane": fitted.model})

    new_features = POINT_CLOUDS["plane"][120:160] * [1, 1000]
    df = small_frame(
        spark,
        enumerate([*new_features, [NAN, 0.0], None]),
        "row_id bigint, features array<double>",
    )
    predictions_df = (
        load_model(outputs, "plane")
        .transform(df)
        .orderBy("row_id")
        .select("prediction", "score")
    )
    queries = brute_force.standardize(new_features, features, 0)
    candidates = brute_force.standardize(features, features, 0)
    expected = brute_force.neighbor_predictions(
        queries, candidates, labels, [fitted.model.k]
    )[0]
    expected_scores = brute_force.neighbor_predictions(
        queries, candidates, labels, [fitted.model.k], classify=False
    )[0]
    assert predictions_df.collect() == [
        *zip(expected, expected_scores),
        (None, None),
        (None, None),
    ]


def test_rejects_zero_neighbors():
    with pytest.raises(ValueError, match="at least 1"):
        NearestNeighbors(ks=range(20))

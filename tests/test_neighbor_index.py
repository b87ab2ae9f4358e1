"""Tests for the approximate nearest-neighbor join: recall against brute force, and shuffle volume."""

import numpy as np
import pyarrow as pa
import pytest

from foldwise.arrays import serialize_table
from foldwise.learners import NearestNeighbors
from foldwise.learners.models import NeighborModel
from foldwise.operators import cells, neighbor_index, visits
from foldwise.operators import neighbors as join
from foldwise.operators.neighbors import index_neighbors, nearest_neighbors
from foldwise.plans import shared_sql
from foldwise.session import small_frame
from foldwise.sources.models import load_model, save_models
from foldwise.sources.store import Outputs
from foldwise.workers import ship_package
from tests import brute_force
from tests.helpers import NAN, data_set, collect_sorted_tuples
from tests.test_neighbors import POINT_CLOUDS, make_points_df, total


def make_clustered_features(n_rows, n_features=32):
    """Generate overlapping clusters, each near its own low-dimensional subspace, to mimic image classes."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(10, n_features))
    axes = rng.normal(size=(10, 3, n_features))
    cluster_ids = rng.integers(10, size=n_rows)
    offsets = np.einsum("ij,ijk->ik", rng.normal(size=(n_rows, 3)), axes[cluster_ids])
    return centres[cluster_ids] + offsets + rng.normal(size=(n_rows, n_features)) / 10


def compute_recall(neighbors_df, features, folds, k, every=1):
    """Return the fraction of neighbors within the true k-th distance, asserting that results are valid and complete."""
    sample_pdf = (
        neighbors_df.where(f"row_id % {every} = 0")
        .sort("row_id", "neighbor_rank")
        .toPandas()
    )
    assert sample_pdf.row_id.unique().tolist() == [*range(0, len(features), every)]
    hits = []
    for row_id, matches in sample_pdf.groupby("row_id"):
        exact_distances = brute_force.nearest(
            features[row_id], features[folds != folds[row_id]], k
        )[1]
        assert matches.neighbor_id.nunique() == len(matches) == len(exact_distances)
        assert folds[row_id] not in folds[matches.neighbor_id]
        distances = ((features[matches.neighbor_id] - features[row_id]) ** 2).sum(
            axis=1
        )
        np.testing.assert_allclose(matches.distance, distances, rtol=1e-9, atol=1e-6)
        hits += (matches.distance <= exact_distances[-1] * (1 + 1e-9)).tolist()
    return np.mean(hits)


@pytest.fixture
def shuffled(monkeypatch):
    """Capture every DataFrame that subsequent joins distribute to tasks: queries, query batches, blocks and pivots."""
    dfs, original_dealt = [], join.dealt
    for module in (join, visits):
        monkeypatch.setattr(
            module,
            "dealt",
            lambda df, *args: dfs.append(df) or original_dealt(df, *args),
        )
    return dfs


def consume_frame_bytes(dfs):
    payload_columns = {"vector", "parcel", "content"}
    sizes = [
        total(df, f"length({name})")
        for df in dfs
        for name in payload_columns.intersection(df.columns)
    ]
    dfs.clear()
    return sum(filter(None, sizes))


def test_shuffle_volume_is_under_half_of_exact_join_with_many_tiles(
    spark, small_dir, monkeypatch, shuffled
):
    features = brute_force.load(shared_sql.DIGITS, small_dir)[1]
    folds = np.arange(len(features)) % 3
    monkeypatch.setattr(join, "MAX_BLOCK_ROWS", len(features) // 16)
    monkeypatch.setattr(join, "MAX_TILE_BYTES", features.nbytes // 32)
    nearest_neighbors(make_points_df(spark, features, folds), 256, 5)
    assert shuffled[0].select("tile").distinct().count() >= 30
    exact_join_bytes = consume_frame_bytes(shuffled)
    assert (
        compute_recall(
            nearest_neighbors(make_points_df(spark, features, folds), 256, 5, 0.92),
            features,
            folds,
            5,
        )
        >= 0.9
    )
    assert consume_frame_bytes(shuffled) < exact_join_bytes / 2


def test_shuffle_amplification_is_stable_with_10x_cells(spark, monkeypatch, shuffled):
    monkeypatch.setattr(join, "MAX_BLOCK_ROWS", 200)
    shuffle_ratios = []
    for n_cells in (32, 320):
        features = make_clustered_features(100 * n_cells)
        folds = np.arange(100 * n_cells) % 3
        points_df = make_points_df(spark, features, folds)
        index = index_neighbors(points_df, 32, 5)
        assert index.n_blocks >= 0.95 * n_cells
        assert (
            0.9
            <= compute_recall(
                index.search(points_df, 0.92), features, folds, 5, every=n_cells // 16
            )
            < 0.99
        )
        shuffle_ratios.append(consume_frame_bytes(shuffled) / features.nbytes)
    assert max(shuffle_ratios) < 5
    assert shuffle_ratios[1] < 1.5 * shuffle_ratios[0]


def test_two_level_index_limits_block_size_and_probe_count(
    spark, monkeypatch, shuffled
):
    monkeypatch.setattr(cells, "MAX_CELLS", 12)
    monkeypatch.setattr(join, "MAX_BLOCK_ROWS", 120)
    features = make_clustered_features(6000)
    folds = np.arange(6000) % 3
    points_df = make_points_df(spark, features, folds)
    index = index_neighbors(points_df, 32, 5)
    assert len(index.cells[0].pivots) == 12 and index.n_blocks > 80
    assert (
        index.blocks.selectExpr("max(length(content))").first()[0]
        < 1.5 * features[:120].nbytes
    )
    neighbors_df = index.search(points_df, 0.92)
    assert 0.9 <= compute_recall(neighbors_df, features, folds, 5, every=4) < 0.99
    assert total(shuffled[-1], "n_rows") < 3 * len(features)

    monkeypatch.setattr(visits, "MAX_LISTED_HOSTS", 5)
    monkeypatch.setattr(neighbor_index, "VISITORS_PER_ROW", 1)
    assert collect_sorted_tuples(
        nearest_neighbors(points_df.repartition(5), 32, 5, 0.92)
    ) == collect_sorted_tuples(neighbors_df)


def test_recall_target_applies_to_cells_within_a_block(spark, monkeypatch):
    monkeypatch.setattr(cells, "MAX_CELLS", 3)
    features = make_clustered_features(3000)
    folds = np.arange(3000) % 3
    neighbors_df = nearest_neighbors(
        make_points_df(spark, features, folds), 32, 5, 0.92, rows_per_cell=30
    )
    assert 0.9 <= compute_recall(neighbors_df, features, folds, 5, every=2) < 0.99


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_two_level_index_maintains_recall_on_edge_case_point_clouds(
    spark, monkeypatch, side_by_side, cloud
):
    def measure_recall(name):
        features = POINT_CLOUDS[name]
        folds = np.arange(len(POINT_CLOUDS[name])) % 3
        neighbors_df = nearest_neighbors(
            make_points_df(spark, features, folds), features.shape[1], 7, 0.93
        )
        return compute_recall(neighbors_df, features, folds, 7)

    monkeypatch.setattr(cells, "MAX_CELLS", 3)
    monkeypatch.setattr(join, "MAX_BLOCK_ROWS", 80)
    assert side_by_side("cloud", measure_recall) >= 0.9


def test_queries_without_local_candidates_still_find_near_neighbors(spark):
    features = np.sort(POINT_CLOUDS["plane"][:300], axis=0)
    folds = np.arange(300) // 150
    neighbors_df = nearest_neighbors(
        make_points_df(spark, features, folds), 2, 3, 0.2, rows_per_cell=10
    )
    assert compute_recall(neighbors_df, features, folds, 3) > 0.7


def test_spatially_separated_folds_need_few_probes_with_10x_cells(
    spark, monkeypatch, shuffled, tmp_path
):
    monkeypatch.setattr(join, "MAX_BLOCK_ROWS", 100)
    probes_per_query = []
    for n_cells in (30, 300):
        features = np.random.default_rng(0).random((50 * n_cells, 3)) * [3, 1, 1]
        folds = features[:, 0].astype(int)
        outputs = Outputs(spark, str(tmp_path / str(n_cells)))
        points_df = make_points_df(spark, features, folds)
        index_neighbors(points_df, 3, 5).save(outputs)
        shuffled.clear()
        neighbors_df = neighbor_index.NeighborIndex.load(outputs).search(
            points_df, 0.92
        )
        assert (
            compute_recall(neighbors_df, features, folds, 5, every=n_cells // 10) >= 0.9
        )
        probes_per_query.append(
            sum(total(df, "n_rows") or 0 for df in shuffled) / len(features)
        )
    assert max(probes_per_query) < 10
    # The number of near-equidistant cells on a distant planar fold boundary is roughly its distance in cells.
    assert probes_per_query[1] < 10 ** (1 / 3) * probes_per_query[0]


def test_search_expands_incrementally_when_candidates_are_sparse(
    spark, monkeypatch, shuffled
):
    monkeypatch.setattr(join, "MAX_BLOCK_ROWS", 40)
    features = np.random.default_rng(0).random((4000, 2))
    folds = (np.arange(4000) % 20 == 0).astype(int)
    points_df = make_points_df(spark, features, folds)
    index = index_neighbors(points_df, 2, 12)
    shuffled.clear()
    assert (
        compute_recall(index.search(points_df, 0.2), features, folds, 12, every=7)
        >= 0.9
    )
    assert (
        sum(total(df, "n_rows") or 0 for df in shuffled)
        < len(features) * index.n_blocks / 6
    )


def test_each_query_role_is_routed_to_eligible_cells(spark):
    features = np.random.default_rng(0).random((1500, 2)) * [3, 1]
    folds_by_search = np.arange(1500) % 3, features[:, 0].astype(int)
    format_role = "named_struct('search', {}, 'part', {}, 'is_candidate', true)".format
    roles_expr = f"array({format_role(0, 'part')}, {format_role(1, 'int(features[0])')}) AS roles"
    points_df = make_points_df(spark, features, folds_by_search[0]).selectExpr(
        "row_id", "features", roles_expr
    )
    neighbors_df = nearest_neighbors(points_df, 2, 5, 0.93, rows_per_cell=30)
    for search_id, folds in enumerate(folds_by_search):
        assert (
            compute_recall(
                neighbors_df.where(f"search = {search_id}"), features, folds, 5, every=3
            )
            >= 0.9
        )


def test_full_recall_is_exact_and_no_candidates_yield_no_neighbors(spark):
    features = POINT_CLOUDS["wide_and_round"]
    folds = np.arange(300) % 3
    points_df = make_points_df(spark, features, folds)
    assert (
        compute_recall(
            nearest_neighbors(points_df, 130, 4, 1.0, rows_per_cell=30),
            features,
            folds,
            4,
        )
        == 1
    )
    assert nearest_neighbors(points_df.where("row_id < 0"), 130, 4, 0.9).count() == 0
    assert (
        collect_sorted_tuples(
            nearest_neighbors(points_df.where("row_id IN (0, 3)"), 130, 4, 0.9),
            "neighbor_id",
        )
        == [(None,)] * 2
    )


def test_cogroup_splits_skewed_block_across_tasks(spark):
    def count_queries(group_key, block, queries):
        return pa.table(
            {
                "host": pa.array([block and block["name"][0].as_py()], pa.int64()),
                "n_rows": [len(queries)],
            }
        )

    ship_package(spark)
    payloads = (
        serialize_table(pa.table({"name": [block_id]})) for block_id in range(9)
    )
    blocks_df = small_frame(spark, enumerate(payloads), "block long, content binary")
    queries_df = spark.range(3000).selectExpr(
        "id AS row_id", "if(id < 1000, 0, id % 10) AS block", "1 AS n_rows"
    )
    counts_df = visits.cogroup_by_block(
        queries_df, blocks_df, 10, 250, count_queries, "host long, n_rows long"
    )
    assert collect_sorted_tuples(counts_df.groupBy("host").sum("n_rows")) == [
        (None, 200),
        (0, 1200),
        *((block_id, 200) for block_id in range(1, 9)),
    ]
    assert counts_df.groupBy().max("n_rows").first()[0] < 300


def test_saved_model_preserves_recall_target(spark, tmp_path):
    features = POINT_CLOUDS["plane"][:60]
    outputs = Outputs(spark, str(tmp_path))
    fitted = NearestNeighbors([1], recall=0.9).fit(
        data_set(spark, features, [0, 1] * 30, 2)
    )
    save_models(outputs, {"rough": fitted.model})
    assert load_model(outputs, "rough").recall == 0.9


def test_saved_model_reuses_persisted_index_for_new_rows(
    spark, tmp_path, monkeypatch, shuffled
):
    monkeypatch.setattr(cells, "MAX_CELLS", 6)
    monkeypatch.setattr(cells, "MIN_SKETCHED_ROWS", 0)
    monkeypatch.setattr(join, "MAX_BLOCK_ROWS", 100)
    (features, query_features), outputs = np.split(
        make_clustered_features(1700, 128), [1500]
    ), Outputs(spark, str(tmp_path))
    labels = (features[:, 0] > 0).astype(int)
    save_models(
        outputs,
        {"rough": NeighborModel(data_set(spark, features, labels, 2), 5, recall=0.98)},
    )

    monkeypatch.delattr(neighbor_index.NeighborIndex, "build")
    model = load_model(outputs, "rough")
    queries_df = small_frame(
        spark,
        enumerate([*query_features, [NAN] * 128, None]),
        "row_id bigint, features array<double>",
    )
    predictions = [
        prediction
        for _, prediction in collect_sorted_tuples(
            model.transform(queries_df), "row_id", "prediction"
        )
    ]
    assert (
        predictions[:-2]
        == brute_force.neighbor_predictions(query_features, features, labels, [5])[0]
    ).mean() >= 0.97
    assert predictions[-2:] == [None, None]

    shuffled.clear()
    model.transform(queries_df.where("row_id = 0"))
    assert consume_frame_bytes(shuffled) < features.nbytes / 2

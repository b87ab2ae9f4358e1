"""Tests for log and panel jobs on small edge-case inputs."""

import math
from datetime import UTC, datetime

import pytest

from foldwise.operators.metrics import compute_roc_curve
from foldwise.plans import logs, logs_sql, panels, panels_sql, prepare
from foldwise.session import small_frame
from foldwise.sources.store import MergedTable
from tests.helpers import (
    INF,
    NAN,
    add_rows,
    assert_matches_sql,
    read_job_output,
    collect_sorted_tuples,
)

FIRE_LABELS = 0, 0, pytest.approx(math.log(10)), None, None


def at(hour):
    return datetime(2025, 3, 1, hour, tzinfo=UTC)


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("logs")
    add_rows(data_dir, "digit_scans", [(1, 0, None), (2, 12, None)])
    add_rows(
        data_dir,
        "mail_features",
        [(row_id, *[None] * 57, spam) for row_id, spam in enumerate([0, 1, None])],
    )
    add_rows(
        data_dir,
        "airfoil_tests",
        [(row_id, *[None] * 5, level) for row_id, level in enumerate([0.1, 0.1, INF])],
    )
    add_rows(
        data_dir,
        "fire_records",
        [(row_id, *[None] * 12, area) for row_id, area in enumerate([0.0, 9.0, -1.0])],
    )
    predictions = [
        (1, "mail", 0, "featureless", 1, [0.0]),
        (1, "mail", 0, "knn", 1, [2000.0]),
        (1, "mail", 1, "knn", 0, [2000.0]),
        (1, "mail", 1, "linear", 0, [-1.0]),
        (1, "mail", 1, "linear", 1, [-1.0]),
        (1, "mail", 1, "linear", 2, [1.0]),
        (1, "mail", 1, "linear", None, [1.0, 2.0]),
        (1, "Mail", 1, "linear", 1, [1.0]),
        (2, "digits", 0, "deep", 1, [3000.0] * 10),
        (2, "digits", 0, "deep", 2, [NAN] * 10),
        *[
            (3, name, 0, "dense", row_id, [1.0])
            for name in ("airfoil", "fires")
            for row_id in (0, 0, 1, 2, 99)
        ],
    ]
    add_rows(
        data_dir,
        "prediction_log",
        2
        * [
            (log_id, *prediction, at(0))
            for log_id, prediction in enumerate(predictions)
        ],
    )
    losses = [
        (1, 0, 0, "validation", 0.1, at(0)),
        (1, 0, 0, "validation", NAN, at(1)),
        (1, 1, 0, "validation", 0.1, at(0)),
        (1, 0, 1, "validation", 0.9, at(0)),
        (1, 0, 1, "validation", 0.3 + 1e-12, at(0)),
        (1, 0, 2, "validation", 0.3, at(0)),
        (1, 0, 2, "subtrain", INF, at(0)),
        (2, 0, 0, "validation", 0.3, at(0)),
        (9, 0, 0, "validation", 0.0, at(0)),
    ]
    add_rows(
        data_dir,
        "loss_log",
        2 * [(log_id, *loss) for log_id, loss in enumerate(losses)],
    )
    candidates = [(1, 1, None), (2, 1, [4, 2]), (3, 1, [4, 3, 2]), (4, 2, [])]
    add_rows(
        data_dir,
        "search_candidates",
        [(*ids, "mail", 0, layers, None) for *ids, layers in candidates],
    )
    curves = [
        (["validation"] * 3, [0, 1, None], [NAN, 0.5, 0.1]),
        ([], [], []),
        (None, [0], [1.0]),
        (["a"], [], [1.0]),
    ]
    return add_rows(
        data_dir,
        "curve_bundles",
        [
            (bundle_id, "mail", "SGD", None, *arrays)
            for bundle_id, arrays in enumerate(curves)
        ],
    )


@pytest.mark.parametrize("job", logs.__all__)
def test_log_jobs_match_reference_sql(spark, log_dir, job):
    assert_matches_sql(
        getattr(logs, job)(spark, log_dir), getattr(logs_sql, job.upper()), log_dir
    )


def test_tied_algorithms_share_rank_and_folds_won_requires_baseline(spark, log_dir):
    assert collect_sorted_tuples(
        logs.algorithm_ranking(spark, log_dir),
        "algorithm",
        "mean_accuracy",
        "folds_won",
        "place",
    ) == [
        ("deep", 1.0, None, 1),
        ("featureless", 0.0, 0, 3),
        ("knn", 0.5, 1, 1),
        ("linear", 0.5, 0, 1),
    ]


def test_near_ties_resolve_to_first_candidate_and_epoch(spark, log_dir):
    assert collect_sorted_tuples(logs.best_candidate(spark, log_dir)) == [
        (1, 1, 1, 0.3 + 1e-12, None, None, 3)
    ]


def test_align_predictions_returns_label_and_prediction_or_nulls(spark, log_dir):
    aligned = [
        row[1:]
        for row in collect_sorted_tuples(
            logs.align_predictions(spark, log_dir), "log_id", "label", "prediction"
        )
    ]
    assert aligned[:8] == [
        (1, 0),
        (1, 1),
        (0, 1),
        (0, 0),
        (1, 0),
        (None, 1),
        (None, None),
        (None, None),
    ]
    assert aligned[8:] == [
        (0, 0),
        (None, None),
        *((label, 1) for label in (*[0.1] * 3, None, None, *FIRE_LABELS)),
    ]


def test_regression_scores_computes_mse_and_r_squared(spark, log_dir):
    mse = (2 + (math.log(10) - 1) ** 2) / 3
    variance = 2 * math.log(10) ** 2 / 9
    assert collect_sorted_tuples(
        logs.regression_scores(spark, log_dir), "data_set", "n_test", "mse", "r_squared"
    ) == [
        ("airfoil", 3, pytest.approx(0.81), None),
        ("fires", 3, pytest.approx(mse), pytest.approx(1 - mse / variance)),
    ]


def test_learning_curves_use_latest_records_and_require_all_folds(spark, log_dir):
    curves_df = logs.learning_curves(spark, log_dir).filter("set_name = 'validation'")
    assert collect_sorted_tuples(
        curves_df,
        "candidate_id",
        "epoch",
        "data_set",
        "n_folds",
        "mean_loss",
        "is_best",
    ) == [
        (1, 0, "mail", 2, None, False),
        (1, 1, "mail", 1, 0.3 + 1e-12, True),
        (1, 2, "mail", 1, 0.3, False),
        (2, 0, "mail", 1, 0.3, True),
        (9, 0, None, 1, 0.0, True),
    ]


def test_loss_by_depth_excludes_candidates_without_layers_or_losses(spark, log_dir):
    assert collect_sorted_tuples(logs.loss_by_depth(spark, log_dir)) == [
        (2, "validation", 1, "mail", 0, 0, 0.3)
    ]


def test_optimizers_rank_by_mean_minimum_loss(spark, tmp_path):
    curves = [
        ("SGD", [0.5, 0.25, 0.25]),
        ("SGD", [0.75, 1.0, NAN]),
        ("Adam", [1.0, 1.0, 0.5]),
        ("Slow", [2.0] * 3),
    ]
    bundles = [
        (bundle_id, "mail", name, "1", ["validation"] * 3, [0, 1, 2], losses)
        for bundle_id, (name, losses) in enumerate(curves)
    ]
    assert collect_sorted_tuples(
        logs.optimizer_ranking(spark, add_rows(tmp_path, "curve_bundles", bundles))
    ) == [
        ("mail", "Adam1", 1, 0.5, 2.0, 1),
        ("mail", "SGD1", 2, 0.5, 0.5, 1),
        ("mail", "Slow1", 1, 2.0, 0.0, 3),
    ]


def test_labels_rank_by_frequency_and_then_by_value(spark, tmp_path):
    add_rows(
        tmp_path,
        "digit_scans",
        [(row_id, digit, None) for row_id, digit in enumerate([7, 12, 7, 3, None])],
    )
    counts_df = prepare.label_counts(spark, add_rows(tmp_path, "mail_features", []))
    assert collect_sorted_tuples(counts_df) == [
        ("digits", 3, 1, 0.25, 2),
        ("digits", 7, 2, 0.5, 1),
        ("digits", 12, 1, 0.25, 3),
    ]


def test_roc_curve_handles_tied_scores_and_single_class(spark):
    rows = [
        (1, 2.0, 1),
        (1, 1.0, 0),
        (1, 0.0, 1),
        (1, -0.0, 0),
        (1, -3.0, 0),
        (2, 5.0, 1),
    ]
    assert collect_sorted_tuples(
        compute_roc_curve(
            small_frame(spark, rows, "run int, score double, label int"), ["run"]
        )
    ) == [
        (1, 0, 2.0, 0, 0, 2, 3, 0.75),
        (1, 1, 1.0, 1, 0, 2, 3, 0.75),
        (1, 2, 0.0, 1, 1, 2, 3, 0.75),
        (1, 3, -3.0, 2, 2, 2, 3, 0.75),
        (2, 0, 5.0, 0, 0, 1, 0, None),
    ]


def test_bundles_with_null_or_unequal_length_arrays_are_quarantined(
    spark, log_dir, tmp_path
):
    logs.explode_curves(spark, log_dir, str(tmp_path))
    quarantine_df = read_job_output(spark, tmp_path, "explode_curves", "quarantine")
    assert collect_sorted_tuples(quarantine_df, "bundle_id", "reason") == [
        (2, "missing_list"),
        (3, "unequal_lengths"),
    ]


def revision(record_id, country, year, life_expectancy, hour):
    return record_id, country, "North", year, life_expectancy, 2.0, None, at(hour)


REVISIONS = [
    revision(-4, "A", 1970, 50.0, hour=1),
    revision(2, "A", 1972, 51.0, hour=1),
    revision(3, "A ", 1975, 60.0, hour=5),
    revision(4, None, 1975, 60.0, hour=1),
    revision(5, "A", 1975, 52.0, hour=1),
    revision(6, "A", 1975, 53.0, hour=1),
    revision(7, "A", 1972, NAN, hour=2),
    revision(8, "A ", 1975, 61.0, hour=4),
    revision(9, "A", None, 61.0, hour=4),
]


def test_trajectories_skip_years_whose_latest_value_is_nan(spark, tmp_path):
    trajectories_df = panels.panel_trajectories(
        spark, add_rows(tmp_path, "country_years", REVISIONS)
    )
    assert collect_sorted_tuples(
        trajectories_df, "country", "step_no", "life_expectancy", "is_snapshot"
    ) == [
        ("A", 1, 50.0, False),
        ("A", 2, 53.0, True),
        ("A ", 1, 60.0, True),
    ]


@pytest.mark.parametrize("n_batches", [1, 20])
def test_merge_is_independent_of_batch_count(spark, tmp_path, n_batches):
    data_dir = add_rows(tmp_path, "country_years", REVISIONS)
    merged_df = panels.merge_panel_revisions(spark, data_dir, n_batches=n_batches)
    assert_matches_sql(merged_df, panels_sql.MERGE_PANEL_REVISIONS, data_dir)


def test_merge_resumes_after_failure(spark, tmp_path, monkeypatch):
    data_dir = add_rows(tmp_path / "in", "country_years", REVISIONS)
    original_upsert = MergedTable.upsert
    batch_sizes = []

    def fail_on_second_batch(table, changes, batch):
        batch_sizes.append(changes.count())
        if len(batch_sizes) == 2:
            raise RuntimeError("stopped")
        original_upsert(table, changes, batch)

    monkeypatch.setattr(MergedTable, "upsert", fail_on_second_batch)
    with pytest.raises(RuntimeError, match="stopped"):
        panels.merge_panel_revisions(spark, data_dir, str(tmp_path))
    assert (
        read_job_output(spark, tmp_path, "merge_panel_revisions", "current").count()
        == batch_sizes[0]
    )

    for _ in range(2):
        merged_df = panels.merge_panel_revisions(spark, data_dir, str(tmp_path))
        assert_matches_sql(merged_df, panels_sql.MERGE_PANEL_REVISIONS, data_dir)
    assert batch_sizes[0] + sum(batch_sizes[2:]) == len(REVISIONS)
    assert collect_sorted_tuples(
        read_job_output(spark, tmp_path, "merge_panel_revisions", "quarantine"),
        "record_id",
    ) == [(4,), (9,)]

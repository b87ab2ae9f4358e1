"""Tests for drift detection on delivered files and batch inference with the saved best models."""

import numpy as np
import pytest

from foldwise.learners import NearestNeighbors
from foldwise.operators.drift import compute_feature_drift
from foldwise.operators.folds import Contiguous
from foldwise.plans import deliveries, deliveries_sql, ingest_sql, shared_sql
from foldwise.session import small_frame
from tests import brute_force
from tests.helpers import (
    add_rows,
    copy_tables_with_changes,
    assert_matches_sql,
    run_sql,
    read_job_output,
    collect_sorted_tuples,
)

JOB = "predict_delivered_targets"


@pytest.mark.slow
def test_best_regressors_predict_delivered_targets_and_are_not_retrained(
    spark, small_dir, tmp_path, monkeypatch
):
    result = deliveries.predict_delivered_targets(spark, small_dir, str(tmp_path))
    predictions = result.toPandas()
    errors = read_job_output(spark, tmp_path, JOB, "airfoil/errors").toPandas()
    airfoil, fires = (
        predictions[predictions.data_set == name] for name in ("airfoil", "fires")
    )
    mean_mse = errors.groupby("algorithm").mse.mean()
    assert len(mean_mse) == 5
    assert (
        set(airfoil.algorithm)
        == set(errors.algorithm[errors.is_winner])
        == {mean_mse.idxmin()}
    )
    np.testing.assert_allclose(airfoil.cv_mse, mean_mse.min())
    assert (airfoil.prediction - airfoil.target).abs().median() <= 2
    assert fires.prediction.rank().corr(fires.target.rank()) >= 0.2

    monkeypatch.setattr(deliveries, "compare", None)
    assert collect_sorted_tuples(
        deliveries.predict_delivered_targets(spark, small_dir, str(tmp_path))
    ) == collect_sorted_tuples(result)


def test_predictions_use_target_units_and_are_null_without_training_rows(
    spark, tiny_dir, tmp_path, monkeypatch
):
    learners = {"knn": NearestNeighbors([3], Contiguous(5))}
    monkeypatch.setattr(deliveries, "regression_learners", lambda recall: learners)
    tables_dir = copy_tables_with_changes(
        tiny_dir, tmp_path / "tables", airfoil_tests=lambda rows: rows[:0]
    )
    result = (
        deliveries.predict_delivered_targets(spark, tables_dir)
        .sort("file_id", "line_no")
        .toPandas()
    )
    lines = run_sql(
        f"FROM ({ingest_sql.INGEST_REGRESSION_FILES}) ORDER BY file_id, line_no",
        tables_dir,
    ).to_pandas()
    assert result.target.equals(lines.target)
    assert (
        result[result.data_set == "airfoil"][["algorithm", "cv_mse", "prediction"]]
        .isna()
        .all(axis=None)
    )

    _, features, labels = brute_force.load(shared_sql.FIRES, tables_dir)
    delivered = np.stack(lines.features[lines.data_set == "fires"])
    scaled = [
        brute_force.standardize(rows, features, 1) for rows in (delivered, features)
    ]
    (expected,) = brute_force.neighbor_predictions(*scaled, labels, [3], classify=False)
    np.testing.assert_allclose(
        result.prediction[result.data_set == "fires"], np.expm1(expected), atol=1e-9
    )


def test_mail_is_not_ranked_without_training_rows(spark, tiny_dir, tmp_path):
    tables_dir = copy_tables_with_changes(
        tiny_dir, tmp_path / "tables", mail_features=lambda rows: rows[:0]
    )
    assert {
        row[2:]
        for row in collect_sorted_tuples(
            deliveries.rank_delivered_mail(spark, tables_dir)
        )
    } == {(None,) * 4}


def test_delivered_mail_ranking_matches_brute_force(spark, tiny_dir):
    _, features, labels = brute_force.load(shared_sql.MAIL, tiny_dir)
    k = brute_force.tune_k(features, labels, np.arange(len(labels)) % 5)
    lines = run_sql(
        f"FROM ({ingest_sql.INGEST_MAIL_FILES}) ORDER BY file_id, line_no", tiny_dir
    ).to_pandas()
    (scores,) = brute_force.neighbor_predictions(
        np.stack(lines.features), features, labels, [k], classify=False
    )
    expected = [
        (k, score, int(score > 0.5), 1 + (scores > score).sum()) for score in scores
    ]
    assert len(set(scores)) > 1
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            deliveries.rank_delivered_mail(spark, tiny_dir)
        )
    ] == expected


def compute_drift(spark, train, delivered):
    input_dfs = (
        small_frame(spark, zip(rows), "features array<double>")
        for rows in (train, delivered)
    )
    return (
        compute_feature_drift(*input_dfs, train.shape[1]).sort("feature_no").toPandas()
    )


def test_drift_distance_matches_kolmogorov_smirnov_statistic(spark):
    rng = np.random.default_rng(0)
    train, delivered = (rng.normal(size=(n_rows, 5)) for n_rows in (700, 300))
    delivered[:, 1] += 0.5
    for rows, zero in ((train, 0.0), (delivered, -0.0)):
        rows[:, 2], rows[:, 3], rows[:, 4] = (
            rows[:, 2].round(),
            zero,
            rows[:, 4].clip(0) * len(rows),
        )
    drift = compute_drift(spark, train, delivered)
    points = np.vstack([train, delivered])[:, None]
    np.testing.assert_allclose(
        drift.distance,
        abs((train <= points).mean(1) - (delivered <= points).mean(1)).max(0),
    )
    assert (
        drift.n_outside.tolist()
        == ((delivered < train.min(0)) | (delivered > train.max(0))).sum(0).tolist()
    )
    np.testing.assert_allclose(
        [drift.train_mean, drift.delivered_mean],
        [train.mean(0), delivered.mean(0)],
        atol=1e-12,
    )
    assert drift.drifted.tolist() == [False, True, False, False, True]

    invariant_columns = ["n_outside", "distance", "drifted"]
    assert compute_drift(spark, train**3 * 1e290, delivered**3 * 1e290)[
        invariant_columns
    ].equals(drift[invariant_columns])


def test_drift_is_null_when_either_input_is_empty_and_rerun_overwrites_output(
    spark, tiny_dir, tmp_path
):
    tables_dir = copy_tables_with_changes(
        tiny_dir,
        tmp_path / "tables",
        file_lines=None,
        mail_features=lambda rows: rows[:0],
    )
    texts = {1: "9e9\t0\t0.1\t40\t0.01\t120", 2: "cut\toff"}
    lines = [(1, line_no, "airfoil", text, None) for line_no, text in texts.items()]
    add_rows(
        tables_dir,
        "file_lines",
        [*lines, *lines, (2, 0, "mail", "0 " * 57 + "1", None)],
    )
    for _ in range(2):
        result = deliveries.check_delivery_drift(spark, tables_dir, str(tmp_path))
    assert_matches_sql(result, deliveries_sql.CHECK_DELIVERY_DRIFT, tables_dir)
    first_feature_rows = collect_sorted_tuples(
        result.where("feature_no = 0"),
        "data_set",
        "n_delivered",
        "n_outside",
        "distance",
    )
    assert first_feature_rows[0] == ("airfoil", 1, 1, 1)
    assert first_feature_rows[1:] == [
        ("digits", 0, None, None),
        ("fires", 0, None, None),
        ("mail", 1, None, None),
    ]
    quarantine = read_job_output(spark, tmp_path, "check_delivery_drift", "quarantine")
    assert collect_sorted_tuples(quarantine, "file_id", "line_no", "reason") == [
        (1, 2, "wrong_field_count")
    ]

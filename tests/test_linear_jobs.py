"""Compare the linear model jobs with exact single-machine solutions."""

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from foldwise.learners import PenalisedLogistic
from foldwise.operators.folds import Stratified
from foldwise.plans import deliveries, linear, shared_sql
from foldwise.sources.catalog import load_data_set
from foldwise.sources.models import load_model
from foldwise.sources.store import Outputs
from tests import brute_force
from tests.helpers import (
    add_rows,
    copy_tables_with_changes,
    data_set,
    read_job_output,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def mail(small_dir):
    return brute_force.load(shared_sql.MAIL, small_dir)


def test_gradient_descent_returns_all_iterations_and_saves_final_model(
    spark, small_dir, mail, tmp_path
):
    _, features, labels = mail
    scaled = brute_force.standardize(features, features, 1)
    weight_history = brute_force.gradient_descent_path(scaled, labels, 2000)

    iterations, losses, weights = zip(
        *collect_sorted_tuples(linear.logistic_gd(spark, small_dir, str(tmp_path)))
    )
    assert iterations == tuple(range(2000))
    np.testing.assert_allclose(weights, weight_history[:-1], rtol=0, atol=1e-10)
    np.testing.assert_allclose(
        losses,
        brute_force.logistic_losses(weight_history[:-1], scaled, labels),
        rtol=1e-11,
    )

    model = load_model(Outputs.of_job(spark, "logistic_gd", str(tmp_path)), "mail")
    scores = collect_sorted_tuples(
        model.transform(load_data_set(spark, small_dir, "mail").rows), "row_id", "score"
    )
    np.testing.assert_allclose(
        [score for _, score in scores], scaled @ weight_history[-1], atol=1e-8
    )


def test_early_stopping_refits_with_best_iteration_count(
    spark, small_dir, mail, tmp_path
):
    ids, features, labels = mail
    scaled = brute_force.standardize(features, features, 1)
    val_mask = brute_force.shuffled_folds(ids, 2) == 1
    weight_history = brute_force.gradient_descent_path(
        scaled[~val_mask], labels[~val_mask], 1999
    )
    losses = brute_force.logistic_losses(
        weight_history, scaled[val_mask], labels[val_mask]
    )
    best_iter = losses.round(9).argmin()
    refit_weights = brute_force.gradient_descent_path(scaled, labels, best_iter)[-1]

    result = collect_sorted_tuples(
        linear.early_stop_logistic(spark, small_dir, str(tmp_path))
    )
    np.testing.assert_allclose(
        result,
        [
            (*weight, best_iter, losses[best_iter])
            for weight in enumerate(refit_weights)
        ],
        atol=1e-10,
    )
    assert (
        read_job_output(spark, tmp_path, "early_stop_logistic", "loss_curves").count()
        == 2 * 2000
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_logistic_cv_matches_exact_solution(spark, data_root, scale):
    _, features, labels = brute_force.load(shared_sql.MAIL, data_root / scale)
    scaled = brute_force.standardize(features, features, 0)
    folds = brute_force.stratified_folds(labels, 5)
    rows = linear.logistic_cv(spark, str(data_root / scale)).orderBy("c_no").collect()
    assert [row.c for row in rows] == pytest.approx(np.logspace(-4, 4, 10))
    for row in rows:
        accuracies = []
        for val_mask in (folds == fold for fold in range(5)):
            weights = brute_force.fit_penalised_logistic(
                scaled[~val_mask], labels[~val_mask], row.c
            )
            accuracies.append(
                brute_force.score_predictions(
                    scaled[val_mask] @ weights[:-1] + weights[-1] > 0, labels[val_mask]
                )
            )
        assert row.mean_accuracy == pytest.approx(np.mean(accuracies), abs=0.011)

    (best,) = [row for row in rows if row.is_best]
    assert best == max(rows, key=lambda row: row.mean_accuracy)
    assert [
        row for row in rows if row.weights is not None or row.intercept is not None
    ] == [best]
    exact_weights = brute_force.fit_penalised_logistic(scaled, labels, best.c)
    actual_objective, min_objective = (
        brute_force.penalised_objective(weights, scaled, labels, best.c)
        for weights in (np.append(best.weights, best.intercept), exact_weights)
    )
    assert actual_objective == pytest.approx(min_objective, rel=1e-3)


def test_multinomial_cv_and_saved_model_match_exact_solution(
    spark, small_dir, tmp_path
):
    _, features, labels = brute_force.load(shared_sql.DIGITS, small_dir)
    scaled = brute_force.standardize(features, features, 0)
    folds = brute_force.stratified_folds(labels, 2)
    rows = (
        linear.multinomial_logistic_cv(spark, small_dir, str(tmp_path))
        .orderBy("c_no")
        .collect()
    )
    assert [row.c for row in rows] == pytest.approx(np.logspace(-4, 4, 10))

    def predict_classes(weights):
        return (scaled @ weights[:-1] + weights[-1]).argmax(axis=1)

    fold_weights = [np.zeros((257, 10))] * 2
    for row in rows:
        for fold in (0, 1):
            fold_weights[fold] = brute_force.fit_multinomial_logistic(
                scaled[folds != fold], labels[folds != fold], row.c, fold_weights[fold]
            )
        accuracies = [
            (predict_classes(fold_weights[fold]) == labels)[folds == fold].mean()
            for fold in (0, 1)
        ]
        assert row.mean_accuracy == pytest.approx(np.mean(accuracies), abs=0.005)

    (best,) = [row for row in rows if row.is_best]
    assert best == max(rows, key=lambda row: row.mean_accuracy)
    model = load_model(
        Outputs.of_job(spark, "multinomial_logistic_cv", str(tmp_path)), "digits"
    )
    scored_pdf = (
        model.transform(load_data_set(spark, small_dir, "digits").rows)
        .orderBy("row_id")
        .toPandas()
    )
    exact_weights = brute_force.fit_multinomial_logistic(
        scaled, labels, best.c, np.zeros((257, 10))
    )
    assert (scored_pdf.prediction == predict_classes(exact_weights)).mean() > 0.997


def test_multinomial_fit_matches_mllib(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 3)) @ rng.normal(size=(3, 5))
    labels = (features[:, :3] + rng.normal(size=(300, 3))).argmax(axis=1)
    data = data_set(
        spark, brute_force.standardize(features, features, 0), labels, n_classes=3
    )

    ((weights, intercepts),) = (
        PenalisedLogistic(Stratified(2), cs=[0.1]).fit(data).model.layers
    )
    mllib_estimator = LogisticRegression(
        regParam=1 / (0.1 * 300), standardization=False
    )
    expected = mllib_estimator.fit(
        data.rows.withColumn("features", array_to_vector("features"))
    )
    np.testing.assert_allclose(
        weights, expected.coefficientMatrix.toArray().ravel(), atol=0.01
    )
    np.testing.assert_allclose(intercepts, expected.interceptVector, atol=0.01)


def reference_lasso(features, labels, alpha):
    """Fit a lasso model by proximal gradient descent and return its intercept and weights."""
    centred = features - features.mean(axis=0)
    gram = centred.T @ centred / len(labels)
    label_covariance = centred.T @ labels / len(labels)
    weights = np.zeros(features.shape[1])
    step_size = 1 / np.linalg.norm(gram, 2)
    for _ in range(3000):
        unthresholded = weights - step_size * (gram @ weights - label_covariance)
        weights = np.sign(unthresholded) * np.maximum(
            np.abs(unthresholded) - step_size * alpha, 0
        )
    return labels.mean() - features.mean(axis=0) @ weights, weights


def test_lasso_path_matches_reference_fit(spark, small_dir):
    result = linear.lasso_cv(spark, small_dir).orderBy("alpha_no").collect()
    for name, statement in (
        ("fires", shared_sql.FIRES),
        ("airfoil", shared_sql.AIRFOIL),
    ):
        _, features, labels = brute_force.load(
            shared_sql.standardized(statement, with_label=True), small_dir
        )
        rows, folds = [
            row for row in result if row.data_set == name
        ], brute_force.contiguous_folds(len(labels), 2)
        alpha_max = np.abs(labels @ features).max() / len(labels)
        assert [row.alpha for row in rows] == pytest.approx(
            np.geomspace(alpha_max, alpha_max / 1000, 100)
        )
        for row in rows[::33]:
            fold_mses = []
            for val_mask in (folds == 0, folds == 1):
                intercept, weights = reference_lasso(
                    features[~val_mask], labels[~val_mask], row.alpha
                )
                fold_mses.append(
                    np.mean(
                        (features[val_mask] @ weights + intercept - labels[val_mask])
                        ** 2
                    )
                )
            assert row.mean_mse == pytest.approx(np.mean(fold_mses))

        (best,) = [row for row in rows if row.is_best]
        assert best == min(rows, key=lambda row: row.mean_mse)
        expected = np.append(*reference_lasso(features, labels, best.alpha))
        np.testing.assert_allclose([best.intercept, *best.weights], expected, atol=1e-7)


def test_classify_delivered_mail_reuses_fitted_model(spark, small_dir, tmp_path):
    first_run, second_run = (
        collect_sorted_tuples(
            deliveries.classify_delivered_mail(spark, small_dir, str(tmp_path))
        )
        for _ in range(2)
    )
    assert first_run == second_run
    assert (
        np.mean([label == prediction for _, _, label, _, prediction in first_run])
        > 0.85
    )
    assert (
        len(
            Outputs.of_job(spark, "classify_delivered_mail", str(tmp_path))
            .table("models")
            .commits()
        )
        == 1
    )


def test_classify_delivered_mail_retrains_when_training_table_changes(
    spark, tiny_dir, tmp_path
):
    def flip_labels(mail_table):
        return mail_table.drop_columns("spam").append_column(
            "spam", pc.subtract(1, mail_table["spam"]).cast("int32")
        )

    flipped_dir = copy_tables_with_changes(
        tiny_dir, tmp_path / "flipped", mail_features=flip_labels
    )
    before, after = (
        collect_sorted_tuples(
            deliveries.classify_delivered_mail(spark, data_dir, str(tmp_path))
        )
        for data_dir in (tiny_dir, flipped_dir)
    )
    assert (
        np.mean([old[-1] != new[-1] for old, new in zip(before, after, strict=True)])
        > 0.9
    )


def test_logistic_gradient_matches_hand_computed_values(spark, tmp_path):
    padding = [0.0] * 55
    mail_rows = [
        (1, 1.0, 2.0, *padding, 1),
        (2, 0.0, 4.0, *padding, 0),
        (3, 9.0, 9.0, *padding, None),
    ]
    add_rows(
        tmp_path,
        "model_layers",
        [("mail_linear", 0, "dense", 57, 1, [np.log(3), 0.0, *padding], [0.0])],
    )
    gradient = collect_sorted_tuples(
        linear.logistic_gradient(spark, add_rows(tmp_path, "mail_features", mail_rows))
    )
    # The predicted spam probabilities are 3/4 and 1/2, so the errors are -1/4 and 1/2.
    np.testing.assert_allclose(gradient[:3], [(0, -0.25, 2), (1, 1.5, 2), (2, 0, 2)])

"""Single-machine reference implementations to test the library against."""

import hashlib

import numpy as np

from tests.helpers import run_sql


def load(statement, data_dir):
    """Run a SQL query and return its IDs, features and labels, ordered by row ID."""
    rows = run_sql(f"FROM ({statement}) ORDER BY row_id", data_dir).to_pydict()
    return np.array(rows["row_id"]), np.array(rows["features"]), np.array(rows["label"])


def shuffled_folds(ids, k=3, seed=1):
    return (
        np.argsort(
            np.argsort(
                [hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest() for row_id in ids]
            )
        )
        % k
    )


def stratified_folds(labels, k):
    return np.argsort(np.argsort(labels, kind="stable")) % k


def contiguous_folds(n_rows, k):
    return np.repeat(
        range(k), [len(block) for block in np.array_split(range(n_rows), k)]
    )


def standardize(features, train_features, ddof):
    std = np.where(
        np.ptp(train_features, axis=0) > 0,
        train_features.std(axis=0, ddof=ddof),
        np.inf,
    )
    return (features - train_features.mean(axis=0)) / std


def nearest(query, candidates, k):
    """Return the indices and squared distances of the query's k nearest neighbors."""
    distances = ((candidates - query) ** 2).sum(axis=1).round(6)
    indices = np.argsort(distances, kind="stable")[:k]
    return indices, distances[indices]


def neighbor_predictions(queries, candidates, labels, ks, classify=True):
    """Return one row of k-NN predictions for each k."""
    knn_labels = [labels[nearest(query, candidates, max(ks))[0]] for query in queries]
    return np.array(
        [
            [
                np.bincount(row[:k]).argmax() if classify else row[:k].mean()
                for row in knn_labels
            ]
            for k in ks
        ]
    )


def score_predictions(predictions, labels, classify=True):
    if classify:
        return (predictions == labels).mean(axis=-1)
    return 1 - ((predictions - labels) ** 2).mean(axis=-1) / labels.var()


def tune_k(features, labels, folds, classify=True):
    ks, scores = range(1, 21), []
    for fold in np.unique(folds):
        is_val = folds == fold
        predictions = neighbor_predictions(
            features[is_val], features[~is_val], labels[~is_val], ks, classify
        )
        scores.append(score_predictions(predictions, labels[is_val], classify))
    return ks[np.mean(scores, axis=0).round(9).argmax()]


def gradient_descent_path(features, labels, n_steps, step_size=None):
    signed_features = features * (2 * labels[:, None] - 1)
    path = [np.zeros(features.shape[1])]
    step_size = step_size or min(0.0001, 0.5 / len(labels))
    for _ in range(n_steps):
        path.append(
            path[-1]
            + step_size
            * np.exp(-np.logaddexp(0, signed_features @ path[-1]))
            @ signed_features
        )
    return np.array(path)


def logistic_losses(path, features, labels):
    return np.logaddexp(0, (path @ features.T) * (1 - 2 * labels)).mean(axis=1)


def penalised_objective(weights, features, labels, c):
    """Return the L2-penalised logistic loss. The last weight is the intercept."""
    logits = features @ weights[:-1] + weights[-1]
    return (
        c * np.logaddexp(0, (1 - 2 * labels) * logits).sum()
        + weights[:-1] @ weights[:-1] / 2
    )


def fit_penalised_logistic(features, labels, c):
    """Fit L2-penalised logistic regression using Newton's method with step halving."""
    design, weights = np.column_stack([features, np.ones(len(labels))]), np.zeros(
        features.shape[1] + 1
    )
    penalty = np.append(np.ones(features.shape[1]), 1e-12)
    for _ in range(60):
        probs = np.exp(-np.logaddexp(0, -design @ weights))
        hessian = c * (design.T * probs * (1 - probs)) @ design + np.diag(penalty)
        step = np.linalg.solve(
            hessian, c * (probs - labels) @ design + penalty * weights
        )
        candidates = [weights - step / 2**halvings for halvings in range(8)]
        weights = min(
            candidates, key=lambda w: penalised_objective(w, features, labels, c)
        )
        if np.abs(step).max() < 1e-8:
            break
    return weights


def fit_multinomial_logistic(features, labels, c, initial_weights):
    """Fit multinomial logistic regression using Newton-CG. Weights are (n_features + 1, n_classes), intercept last."""
    design, weights = np.column_stack([features, np.ones(len(labels))]), initial_weights
    targets = np.eye(initial_weights.shape[1])[labels]
    penalty = np.append(np.ones(features.shape[1]), 1e-9)[:, None]

    def predict_log_probs(w):
        return design @ w - np.logaddexp.reduce(design @ w, axis=1, keepdims=True)

    for _ in range(100):
        probs = np.exp(predict_log_probs(weights))
        gradient = c * design.T @ (probs - targets) + penalty * weights
        if np.abs(gradient).max() < 1e-5:
            return weights
        step, residual, direction = 0 * weights, gradient, gradient
        while np.vdot(residual, residual) > 1e-3 * np.vdot(gradient, gradient):
            weighted_delta = probs * (design @ direction)
            hessian_product = (
                c
                * design.T
                @ (weighted_delta - probs * weighted_delta.sum(axis=1, keepdims=True))
                + penalty * direction
            )
            alpha = np.vdot(residual, residual) / np.vdot(direction, hessian_product)
            step, next_residual = (
                step + alpha * direction,
                residual - alpha * hessian_product,
            )
            residual, direction = (
                next_residual,
                next_residual
                + np.vdot(next_residual, next_residual)
                / np.vdot(residual, residual)
                * direction,
            )
        candidates = [weights - step / 2**halvings for halvings in range(8)]
        weights = min(
            candidates,
            key=lambda w: np.vdot(w, penalty * w) / 2
            - c * np.vdot(targets, predict_log_probs(w)),
        )
    raise ArithmeticError("Newton's method did not converge")

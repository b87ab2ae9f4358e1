"""Brute-force DuckDB SQL reference queries for the k-NN and baseline jobs."""

from __future__ import annotations

from foldwise.plans.shared_sql import (
    AIRFOIL,
    DIGITS,
    DIGITS01,
    FIRES,
    MAIL,
    dealt,
    contiguous_folds,
    standardized,
    union_data_sets,
)


def _neighbors_sql(folds_query: str, k: int) -> str:
    return f"""
        WITH points AS MATERIALIZED ({folds_query})
        SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbor_id)::INT AS neighbor_rank
        FROM (SELECT q.row_id, q.fold, q.label, c.row_id AS neighbor_id, c.label AS neighbor_label,
                     round(list_distance(q.features, c.features) ** 2, 6) AS distance
              FROM points q JOIN points c ON q.fold <> c.fold)
        QUALIFY neighbor_rank <= {k}"""


def _neighbors_by_k_sql(folds_query: str, min_k: int, max_k: int) -> str:
    k_range = f"range(greatest(neighbor_rank, {min_k}), {max_k} + 1)"
    return f"SELECT *, unnest({k_range})::INT AS k FROM ({_neighbors_sql(folds_query, max_k)})"


def _votes(folds_query: str, min_k: int, max_k: int) -> str:
    return f"""
        SELECT k, row_id, fold, label, neighbor_label AS prediction, count(*)::INT AS votes
        FROM ({_neighbors_by_k_sql(folds_query, min_k, max_k)}) GROUP BY k, row_id, fold, label, neighbor_label
        QUALIFY row_number() OVER (PARTITION BY k, row_id ORDER BY votes DESC, neighbor_label) = 1"""


def _mean_label_sql(folds_query: str, min_k: int, max_k: int) -> str:
    return f"""
        SELECT k, row_id, fold, label, avg(neighbor_label) AS mean
        FROM ({_neighbors_by_k_sql(folds_query, min_k, max_k)}) GROUP BY ALL"""


def _majority_class_sql(folds_query: str) -> str:
    return f"""
        WITH points AS MATERIALIZED ({folds_query})
        SELECT row_id, fold, label,
               (SELECT label FROM points t WHERE t.fold <> p.fold GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)
                   AS prediction
        FROM points p"""


def _knn_and_baseline_sql(query: str) -> str:
    return f"""
        SELECT fold, 'featureless' AS algorithm, label, prediction FROM ({_majority_class_sql(dealt(query))})
        UNION ALL SELECT fold, 'knn', label, prediction FROM ({_votes(dealt(query), 5, 5)})"""


def _is_best_sql(score_expr: str) -> str:
    return f"dense_rank() OVER (ORDER BY round({score_expr}, 9) DESC, k) = 1 AS is_best"


def _accuracy_by_fold_sql(folds_query: str) -> str:
    return f"SELECT k, fold, avg((prediction = label)::INT) AS accuracy FROM ({_votes(folds_query, 1, 20)}) GROUP BY ALL"


def _r_squared_by_k_sql(query: str) -> str:
    return f"""
        SELECT k, avg(score) AS mean_r_squared, {_is_best_sql("avg(score)")}
        FROM (SELECT k, if(min(label) < max(label), 1 - avg((label - mean) ** 2) / var_pop(label), NULL) AS score
              FROM ({_mean_label_sql(contiguous_folds(standardized(query, with_label=True), 5), 1, 20)}) GROUP BY k, fold)
        GROUP BY k"""


FEATURELESS_CLASSIFIER = _majority_class_sql(dealt(DIGITS))

FEATURELESS_REGRESSOR = f"""
    WITH points AS MATERIALIZED ({dealt(AIRFOIL)})
    SELECT row_id, fold, label, (SELECT avg(label) FROM points t WHERE t.fold <> p.fold) AS prediction FROM points p"""

KNN_JOIN = f"SELECT row_id, neighbor_rank, fold, neighbor_id, distance FROM ({_neighbors_sql(dealt(DIGITS), 20)})"

KNN_BINARY = f"""
    SELECT row_id, fold, label, mean AS score, (mean > 0.5)::INT AS prediction FROM ({_mean_label_sql(dealt(MAIL), 5, 5)})"""

KNN_CLASSIFIER = f"SELECT row_id, fold, label, prediction, votes FROM ({_votes(dealt(DIGITS), 5, 5)})"

KNN_REGRESSOR = f"SELECT row_id, fold, label, mean AS prediction FROM ({_mean_label_sql(dealt(standardized(AIRFOIL)), 5, 5)})"

KNN_VS_BASELINE = f"""
    SELECT data_set, fold, algorithm, count(*) AS n_test, count(*) FILTER (prediction = label) AS n_correct,
           n_correct / n_test AS accuracy
    FROM ({union_data_sets(digits01=_knn_and_baseline_sql(DIGITS01), mail=_knn_and_baseline_sql(MAIL))})
    GROUP BY data_set, fold, algorithm"""

TUNE_KNN_CLASSIFIER = f"""
    SELECT k, avg(accuracy) AS mean_accuracy, {_is_best_sql("avg(accuracy)")}
    FROM ({_accuracy_by_fold_sql(dealt(DIGITS, "label, row_id", 5))}) GROUP BY k"""

TUNE_KNN_REGRESSOR = union_data_sets(
    fires=_r_squared_by_k_sql(FIRES), airfoil=_r_squared_by_k_sql(AIRFOIL)
)

GRID_SEARCH_KNN = f"""
    SELECT *, {_is_best_sql("mean_accuracy")}
    FROM (SELECT k, fold AS validation_fold, accuracy, avg(accuracy) OVER (PARTITION BY k) AS mean_accuracy
          FROM ({_accuracy_by_fold_sql(dealt(MAIL, "row_id", 5))}))"""

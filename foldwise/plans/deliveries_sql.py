"""Brute-force DuckDB reference queries for drift detection and k-NN predictions on delivered files."""

from __future__ import annotations

from foldwise.plans.ingest_sql import (
    INGEST_DIGIT_FILES,
    INGEST_MAIL_FILES,
    INGEST_REGRESSION_FILES,
)
from foldwise.plans.neighbors_sql import GRID_SEARCH_KNN
from foldwise.plans.shared_sql import (
    AIRFOIL,
    DIGITS,
    FIRES,
    MAIL,
    cells,
    union_data_sets,
)

_BOTH_SIDES = f"""
    SELECT data_set, features, true AS is_known FROM ({union_data_sets(digits=DIGITS, mail=MAIL, fires=FIRES, airfoil=AIRFOIL)})
    UNION ALL SELECT 'digits', pixels, false FROM ({INGEST_DIGIT_FILES})
    UNION ALL SELECT 'mail', features, false FROM ({INGEST_MAIL_FILES})
    UNION ALL SELECT data_set, features, false FROM ({INGEST_REGRESSION_FILES})"""

_FEATURES = union_data_sets(
    digits="FROM range(256)",
    mail="FROM range(57)",
    fires="FROM range(10)",
    airfoil="FROM range(5)",
)

CHECK_DELIVERY_DRIFT = f"""
    WITH entries AS (
        SELECT *, value < min(value) FILTER (is_known) OVER whole OR value > max(value) FILTER (is_known) OVER whole
                      AS is_outside,
               count(*) FILTER (is_known) OVER up_to / nullif(count(*) FILTER (is_known) OVER whole, 0)
                   - count(*) FILTER (NOT is_known) OVER up_to / nullif(count(*) FILTER (NOT is_known) OVER whole, 0)
                   AS gap
        FROM ({cells(_BOTH_SIDES)})
        WINDOW whole AS (PARTITION BY data_set, place), up_to AS (PARTITION BY data_set, place ORDER BY value))
    SELECT data_set, place::INT AS feature_no, count(*) FILTER (is_known) AS n_train,
           count(*) FILTER (NOT is_known) AS n_delivered, avg(value) FILTER (is_known) AS train_mean,
           avg(value) FILTER (NOT is_known) AS delivered_mean,
           if(count(gap) > 0, count(*) FILTER (is_outside), NULL) AS n_outside, max(abs(gap)) AS distance,
           distance > 1.95 * sqrt(1 / n_train + 1 / n_delivered) AS drifted
    FROM ({_FEATURES}) features(data_set, place) LEFT JOIN entries USING (data_set, place) GROUP BY data_set, place"""

CLASSIFY_DELIVERED_DIGITS = f"""
    WITH delivered AS MATERIALIZED ({INGEST_DIGIT_FILES}),
    pairs AS (
        SELECT file_id, line_no, digit, row_id, label, round(list_distance(pixels, features) ** 2, 6) AS distance
        FROM delivered, ({DIGITS})),
    votes AS (
        SELECT file_id, line_no, digit, label AS prediction FROM pairs
        QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY distance, row_id) <= 5)
    SELECT file_id, line_no, digit AS label, prediction FROM votes GROUP BY file_id, line_no, digit, prediction
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no ORDER BY count(*) DESC, prediction) = 1"""

RANK_DELIVERED_MAIL = f"""
    WITH delivered AS MATERIALIZED ({INGEST_MAIL_FILES}),
    best AS MATERIALIZED (SELECT min(k) AS k FROM ({GRID_SEARCH_KNN}) WHERE is_best),
    votes AS (
        SELECT file_id, line_no, k, label FROM delivered, best, ({MAIL}) known
        QUALIFY row_number() OVER (
            PARTITION BY file_id, line_no
            ORDER BY round(list_distance(delivered.features, known.features) ** 2, 6), row_id) <= k)
    SELECT file_id, line_no, k, avg(label) AS score, (score > 0.5)::INT AS prediction,
           rank() OVER (ORDER BY avg(label) DESC) AS place
    FROM votes GROUP BY file_id, line_no, k"""

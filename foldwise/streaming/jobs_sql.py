"""DuckDB reference queries for the output of each streaming job after it has processed all input."""

from __future__ import annotations

from foldwise.plans.ingest_sql import all_numbers, split_lines
from foldwise.plans.logs_sql import ACCURACY_COLUMNS, LATEST_LOSSES, SCORED_RECORDS
from foldwise.plans.shared_sql import ALL_MAIL, cells, finite_or_null
from foldwise.plans.stored_models_sql import DIGIT_LOGITS

STREAM_INGEST_MAIL = f"""
    SELECT file_id, count(*) FILTER (is_good) AS n_good, count(*) FILTER (NOT is_good AND NOT is_blank) AS n_bad,
           count(*) FILTER (is_blank) AS n_blank, count(*) FILTER (is_good AND spam = 1) AS n_spam
    FROM (SELECT file_id, coalesce(line, '') = '' AS is_blank, try_cast(fields[58] AS DOUBLE) AS spam,
                 coalesce({all_numbers("fields", 58)} AND spam IN (0, 1), false) AS is_good
          FROM ({split_lines("mail", " ")}))
    GROUP BY file_id"""

STREAM_FEATURE_MOMENTS = f"""
    SELECT place AS feature_no, count(finite) AS n_values, avg(finite) AS mean, stddev_samp(finite) AS deviation
    FROM (SELECT place, {finite_or_null("value")} AS finite FROM ({cells(ALL_MAIL)})) GROUP BY place"""

STREAM_SCORE_DIGITS = f"""
    SELECT row_id, list_max(outputs) AS score, list_position(outputs, score)::INT - 1 AS prediction,
           if(digit BETWEEN 0 AND 9, prediction = digit, NULL) AS is_correct
    FROM digit_scans JOIN ({DIGIT_LOGITS}) USING (row_id)"""

STREAM_HOURLY_ACCURACY = f"""
    SELECT to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start, data_set, algorithm, {ACCURACY_COLUMNS}
    FROM ({SCORED_RECORDS}) WHERE data_set IN ('digits', 'mail') GROUP BY hour_start, data_set, algorithm"""

STREAM_TRAINING_PROGRESS = f"""
    SELECT candidate_id, inner_fold, count(*)::INT AS n_epochs, max(epoch) AS last_epoch,
           first(loss ORDER BY epoch DESC) AS last_loss,
           first(epoch ORDER BY loss, epoch) FILTER (loss IS NOT NULL) AS best_epoch, min(loss) AS best_loss,
           last_epoch - best_epoch AS epochs_since_best
    FROM ({LATEST_LOSSES}) WHERE set_name = 'validation' GROUP BY candidate_id, inner_fold"""

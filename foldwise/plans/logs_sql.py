"""DuckDB SQL reference queries for the experiment log jobs."""

from __future__ import annotations

from foldwise.plans.shared_sql import finite_or_null, is_vector, union_data_sets

_LABELS = union_data_sets(
    digits="SELECT row_id, digit::DOUBLE AS label FROM digit_scans WHERE digit BETWEEN 0 AND 9",
    mail="SELECT row_id, spam FROM mail_features WHERE spam IN (0, 1)",
    fires="SELECT row_id, ln(1 + abs(area)) FROM fire_records WHERE isfinite(area) AND area >= 0",
    airfoil="SELECT row_id, sound_level FROM airfoil_tests WHERE isfinite(sound_level)",
)

_ALIGNED = f"""
    SELECT *,
           CASE WHEN data_set = 'digits' AND {is_vector("scores", 10)} THEN list_position(scores, list_max(scores)) - 1
                WHEN data_set = 'mail' AND {is_vector("scores", 1)} THEN (scores[1] > 0)::INT
                WHEN data_set IN ('fires', 'airfoil') AND {is_vector("scores", 1)} THEN scores[1] END AS prediction
    FROM (SELECT DISTINCT ON (log_id) * FROM prediction_log) LEFT JOIN ({_LABELS}) USING (data_set, row_id)"""

SCORED_RECORDS = f"FROM ({_ALIGNED}) WHERE label IS NOT NULL AND prediction IS NOT NULL"

ACCURACY_COLUMNS = """
    count(*) AS n_test, count(*) FILTER (prediction = label) AS n_correct, n_correct / n_test AS accuracy"""

LATEST_LOSSES = f"""
    SELECT candidate_id, inner_fold, epoch, set_name, {finite_or_null("loss")} AS loss FROM loss_log
    QUALIFY row_number() OVER (
        PARTITION BY candidate_id, inner_fold, epoch, set_name ORDER BY logged_at DESC, log_id DESC) = 1"""

_CURVES = f"""
    SELECT candidate_id, set_name, epoch, count(*)::INT AS n_folds,
           if(count(loss) = count(*), avg(loss), NULL) AS mean_loss
    FROM ({LATEST_LOSSES}) GROUP BY ALL"""

ALIGN_PREDICTIONS = (
    f"SELECT log_id, run_id, data_set, row_id, label, prediction FROM ({_ALIGNED})"
)

PREDICTION_ACCURACY = f"""
    SELECT run_id, data_set, fold, algorithm, {ACCURACY_COLUMNS}
    FROM ({SCORED_RECORDS}) WHERE data_set IN ('digits', 'mail') GROUP BY run_id, data_set, fold, algorithm"""

REGRESSION_SCORES = f"""
    SELECT run_id, data_set, fold, algorithm, count(*) AS n_test, avg((label - prediction) ** 2) AS mse,
           if(min(label) < max(label), 1 - mse / var_pop(label), NULL) AS r_squared
    FROM ({SCORED_RECORDS}) WHERE data_set IN ('fires', 'airfoil') GROUP BY run_id, data_set, fold, algorithm"""

LOGISTIC_LOSS = f"""
    SELECT run_id, fold, algorithm, count(*) AS n_test,
           avg(greatest((1 - 2 * label) * scores[1], 0) + ln(1 + exp(-abs(scores[1])))) AS loss
    FROM ({SCORED_RECORDS}) WHERE data_set = 'mail' GROUP BY ALL"""

CROSS_ENTROPY = f"""
    SELECT run_id, fold, algorithm, count(*) AS n_test,
           avg(ln(list_sum(list_transform(scores, lambda s: exp(s - top)))) + top - scores[label::INT + 1]) AS loss
    FROM (SELECT *, list_max(scores) AS top FROM ({SCORED_RECORDS})) WHERE data_set = 'digits' GROUP BY ALL"""

ALGORITHM_RANKING = f"""
    WITH scores AS MATERIALIZED ({PREDICTION_ACCURACY}),
    baseline AS (SELECT run_id, data_set, fold, accuracy AS to_beat FROM scores WHERE algorithm = 'featureless')
    SELECT run_id, data_set, algorithm, count(*)::INT AS n_folds, avg(accuracy) AS mean_accuracy,
           min(accuracy) AS min_accuracy, max(accuracy) AS max_accuracy,
           if(bool_or(algorithm = 'featureless') OVER (PARTITION BY run_id, data_set),
              count(*) FILTER (accuracy > to_beat), NULL)::INT AS folds_won,
           rank() OVER (PARTITION BY run_id, data_set ORDER BY round(mean_accuracy, 9) DESC)::INT AS place
    FROM scores LEFT JOIN baseline USING (run_id, data_set, fold) GROUP BY run_id, data_set, algorithm"""

CONFUSION_MATRICES = f"""
    WITH records AS MATERIALIZED (FROM ({SCORED_RECORDS}) WHERE data_set IN ('digits', 'mail')),
    cells AS (
        SELECT DISTINCT run_id, data_set, algorithm, a.range::INT AS label, b.range::INT AS prediction
        FROM records, range(10) a, range(10) b WHERE data_set = 'digits' OR greatest(a.range, b.range) < 2)
    SELECT cells.*, count(log_id) AS n_records,
           n_records / nullif(sum(n_records) OVER (PARTITION BY run_id, data_set, algorithm, cells.label), 0)
               AS share_of_label,
           n_records / nullif(sum(n_records) OVER (PARTITION BY run_id, data_set, algorithm, cells.prediction), 0)
               AS share_of_prediction
    FROM cells LEFT JOIN records USING (run_id, data_set, algorithm, label, prediction)
    GROUP BY run_id, data_set, algorithm, cells.label, cells.prediction"""

PAIRED_ALGORITHM_TESTS = f"""
    WITH errors AS MATERIALIZED (
        SELECT *, if(data_set IN ('digits', 'mail'), (label <> prediction)::INT, (label - prediction) ** 2) AS miss
        FROM ({SCORED_RECORDS})
        QUALIFY row_number() OVER (
            PARTITION BY run_id, data_set, fold, algorithm, row_id ORDER BY logged_at DESC, log_id DESC) = 1)
    SELECT run_id, data_set, a.algorithm AS algorithm_a, b.algorithm AS algorithm_b, count(*) AS n_pairs,
           avg(a.miss) AS error_a, avg(b.miss) AS error_b, stddev_samp(a.miss - b.miss) / sqrt(n_pairs) AS std_error,
           CASE WHEN error_b - error_a > 1.96 * std_error THEN a.algorithm
                WHEN error_a - error_b > 1.96 * std_error THEN b.algorithm END AS better
    FROM errors a JOIN errors b USING (run_id, data_set, fold, row_id) WHERE a.algorithm < b.algorithm
    GROUP BY run_id, data_set, a.algorithm, b.algorithm"""

LEARNING_CURVES = f"""
    SELECT candidate_id, set_name, epoch, data_set, fold, n_folds, mean_loss,
           set_name = 'validation' AND mean_loss IS NOT NULL AND row_number() OVER (
               PARTITION BY candidate_id, set_name ORDER BY round(mean_loss, 9) NULLS LAST, epoch) = 1 AS is_best
    FROM ({_CURVES}) LEFT JOIN search_candidates USING (candidate_id)"""

BEST_EPOCH = f"""
    WITH losses AS MATERIALIZED ({LATEST_LOSSES})
    SELECT candidate_id, inner_fold, epoch AS best_epoch, epoch + 1 AS refit_epochs, v.loss AS validation_loss,
           s.loss AS subtrain_loss
    FROM (FROM losses WHERE set_name = 'validation' AND loss IS NOT NULL) v
    LEFT JOIN (FROM losses WHERE set_name = 'subtrain') s USING (candidate_id, inner_fold, epoch)
    QUALIFY row_number() OVER (PARTITION BY candidate_id, inner_fold ORDER BY v.loss, epoch) = 1"""

BEST_CANDIDATE = f"""
    SELECT search_id, candidate_id, epoch AS best_epoch, mean_loss AS validation_loss, layers, optimizer.opt_name,
           n_candidates
    FROM ({_CURVES})
    JOIN (SELECT *, count(*) OVER (PARTITION BY search_id)::INT AS n_candidates FROM search_candidates)
        USING (candidate_id)
    WHERE set_name = 'validation' AND mean_loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY round(mean_loss, 9), candidate_id, epoch) = 1"""

LOSS_BY_DEPTH = f"""
    SELECT candidate_id, set_name, search_id, data_set, fold, len(layers)::INT - 2 AS hidden_layers,
           min(mean_loss) AS loss
    FROM ({_CURVES}) JOIN search_candidates USING (candidate_id)
    WHERE len(layers) >= 2 AND mean_loss IS NOT NULL GROUP BY ALL"""

EXPLODE_CURVES = f"""
    SELECT bundle_id, generate_subscripts(losses, 1)::INT - 1 AS entry_no, data_set,
           concat(opt_name, opt_params) AS opt_facet, unnest(set_names) AS set_name, unnest(epochs) AS epoch,
           unnest(list_transform(losses, lambda v: {finite_or_null("v")})) AS loss
    FROM curve_bundles WHERE len(set_names) = len(epochs) AND len(epochs) = len(losses)"""

OPTIMIZER_RANKING = f"""
    SELECT data_set, opt_facet, count(*) AS n_curves, avg(loss) AS mean_best_loss, avg(epoch) AS mean_best_epoch,
           rank() OVER (PARTITION BY data_set ORDER BY round(mean_best_loss, 9))::INT AS place
    FROM (FROM ({EXPLODE_CURVES}) WHERE set_name = 'validation' AND loss IS NOT NULL AND epoch IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY bundle_id ORDER BY loss, epoch) = 1)
    GROUP BY data_set, opt_facet"""

ROC_CURVES = f"""
    SELECT run_id, fold, algorithm, point_no, threshold, true_positives, false_positives,
           (sum(ones) OVER curve)::BIGINT AS n_positive, (sum(zeros) OVER curve)::BIGINT AS n_negative,
           sum(zeros * (true_positives + ones / 2)) OVER curve / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT *, row_number() OVER falling - 1 AS point_no,
                 (sum(ones) OVER falling - ones)::BIGINT AS true_positives,
                 (sum(zeros) OVER falling - zeros)::BIGINT AS false_positives
          FROM (SELECT run_id, fold, algorithm, scores[1] + 0 AS threshold,
                       count(*) FILTER (label = 1) AS ones, count(*) FILTER (label = 0) AS zeros
                FROM ({SCORED_RECORDS}) WHERE data_set = 'mail' GROUP BY ALL)
          WINDOW falling AS (PARTITION BY run_id, fold, algorithm ORDER BY threshold DESC))
    WINDOW curve AS (PARTITION BY run_id, fold, algorithm)"""

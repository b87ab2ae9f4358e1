"""Tests for confusion matrices and paired comparisons, using logs small enough to verify by hand."""

import math

import pytest

from foldwise.plans import logs
from tests.helpers import NAN, add_rows, collect_sorted_tuples
from tests.test_logs_and_panels import at


def make_tables_with_prediction_log(tables_dir, records):
    """Write tables where mail row n has label n % 2. Each record is (data set, fold, algorithm, row ID, score, hour)."""
    add_rows(tables_dir, "digit_scans", [(0, 3, None)])
    add_rows(
        tables_dir,
        "mail_features",
        [(row_id, *[None] * 57, row_id % 2) for row_id in range(10)],
    )
    add_rows(tables_dir, "fire_records", [])
    add_rows(
        tables_dir,
        "airfoil_tests",
        [(row_id, *[None] * 5, 100.0) for row_id in range(3)],
    )
    rows = [
        (n, 1, *record[:4], record[4], at(record[5]))
        for n, record in enumerate(records)
    ]
    return add_rows(tables_dir, "prediction_log", rows + rows[:1])


def test_confusion_matrix_includes_all_class_pairs_and_deduplicates_records(
    spark, tmp_path
):
    mail_records = [
        ("mail", fold, "knn", row_id, [1.0], 0)
        for fold, row_id in [(0, 1), (1, 1), (0, 3), (0, 0), (0, 77)]
    ]
    other_records = [
        ("mail", 0, "knn", 2, [NAN], 0),
        ("digits", 0, "knn", 0, [0.0] * 10, 0),
        ("airfoil", 0, "a", 0, [1.0], 0),
    ]
    result = logs.confusion_matrices(
        spark, make_tables_with_prediction_log(tmp_path, mail_records + other_records)
    )
    assert [
        row[3:] for row in collect_sorted_tuples(result.filter("data_set = 'mail'"))
    ] == [
        (0, 0, 0, 0, None),
        (0, 1, 1, 1, 0.25),
        (1, 0, 0, 0, None),
        (1, 1, 3, 1, 0.75),
    ]
    assert result.count() == 104
    assert collect_sorted_tuples(
        result.filter("data_set = 'digits' AND n_records > 0"), "label", "prediction"
    ) == [(3, 0)]


def test_compares_algorithms_on_latest_predictions_for_shared_rows(spark, tmp_path):
    correct = [
        ("mail", 0, "knn", row_id, [row_id % 2 - 0.5], 5) for row_id in range(10)
    ]
    mostly_wrong = [
        ("mail", 0, "Zero", row_id, [(row_id % 2 - 0.5) * (row_id - 7.5)], 5)
        for row_id in range(10)
    ]
    ignored = [
        ("mail", 0, "knn", 0, [9.0], 4),
        ("mail", 0, "knn", 1, [NAN], 6),
        ("mail", 1, "deep", 0, [9.0], 5),
    ]
    revised = [("mail", 0, "deep", 2, [-9.0], 5), ("mail", 0, "deep", 2, [9.0], 5)]
    scores_by_algorithm = {
        "a": (101.0, 99.0, 102.0),
        "b": (99.0, 101.0, 98.0),
        "c": (100.0, 100.0, 1e200),
    }
    airfoil_records = [
        ("airfoil", n, name, n, [score], 0)
        for name, scores in scores_by_algorithm.items()
        for n, score in enumerate(scores)
    ]
    result = logs.paired_algorithm_tests(
        spark,
        make_tables_with_prediction_log(
            tmp_path, correct + mostly_wrong + ignored + revised + airfoil_records
        ),
    )
    assert [row[2:] for row in collect_sorted_tuples(result)] == [
        ("a", "b", 3, 2, 2, 0, None),
        ("a", "c", 3, 2, None, None, None),
        ("b", "c", 3, 2, None, None, None),
        ("Zero", "deep", 1, 1, 1, None, None),
        ("Zero", "knn", 10, 0.8, 0, pytest.approx(math.sqrt(0.8 * 0.2 / 9)), "knn"),
        ("deep", "knn", 1, 1, 0, None, None),
    ]

"""Tests for data validation, feature scaling and reshaping."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.dataset import DataSet
from foldwise.operators.profiling import profile
from foldwise.operators.reshape import explode_pixels
from foldwise.operators.scaling import (
    POPULATION,
    SAMPLE,
    fit_fold_scalings,
    fit_scaling,
)
from foldwise.operators.validation import Task
from foldwise.plans import prepare
from foldwise.session import small_frame
from foldwise.sources.catalog import SOURCES
from foldwise.sources.tables import read_table
from tests.helpers import (
    INF,
    NAN,
    add_rows,
    data_set,
    read_job_output,
    collect_sorted_tuples,
)


def test_rejection_reason_is_first_failed_check(spark):
    rows = [
        (1, "text", 1, 0.5, 3.0),
        (2, None, 1, NAN, None),
        (3, "text", 1, 0.5, NAN),
        (4, "text", None, 0.5, -1.0),
        (5, "text", 1, 0.5, INF),
        (6, "text", None, 0.5, 0.0),
        (7, "text", 1, -INF, 0.0),
    ]
    df = small_frame(
        spark, rows, "row_id bigint, note string, `a.b` int, c double, area double"
    )
    task = Task("area", log_target=True)
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(df.select("row_id", task.fault(df)))
    ]
    assert reasons == [
        None,
        "missing_label",
        "missing_label",
        "bad_label",
        "bad_label",
        "bad_feature",
        "bad_feature",
    ]
    assert collect_sorted_tuples(task.data_set("made_up", df).rows) == [
        (1, [1.0, 0.5], pytest.approx(np.log(4)))
    ]


@pytest.mark.parametrize(
    ("second_row", "complaint"),
    [
        ((1, [2.0], 1.0), "repeated"),
        ((2, [2.0], 0.5), "labels are invalid"),
        ((2, [2.0], None), "labels are invalid"),
        ((2, [NAN], 1.0), "not finite"),
        ((2, [1.0, 2.0], 1.0), "number of features"),
    ],
)
def test_rejects_invalid_dataframes(spark, second_row, complaint):
    df = small_frame(
        spark,
        [(1, [1.0], 0.0), second_row],
        "row_id int, features array<double>, label double",
    )
    with pytest.raises(ValueError, match=complaint):
        DataSet.checked("made_up", df)


def test_accepted_and_rejected_counts_reconcile_with_source(spark, tiny_dir, tmp_path):
    rejected_df = prepare.validate_data_sets(spark, tiny_dir, str(tmp_path))
    counts = collect_sorted_tuples(
        read_job_output(spark, tmp_path, "validate_data_sets", "counts")
    )
    for name, source in SOURCES.items():
        source_df = read_table(spark, tiny_dir, source.table)
        quarantine_df = read_job_output(
            spark, tmp_path, "validate_data_sets", f"quarantine/{name}"
        )
        accepted_df = read_job_output(
            spark, tmp_path, "validate_data_sets", f"accepted/{name}"
        )
        assert quarantine_df.columns == [*source_df.columns, "reason"]
        assert (
            accepted_df.count() + quarantine_df.count()
            == source_df.count()
            == sum(row[2] for row in counts if row[0] == name)
        )
    assert rejected_df.count() == sum(
        n_rows for _, reason, n_rows in counts if reason != "accepted"
    )
    assert (
        collect_sorted_tuples(prepare.row_accounts(spark, tiny_dir, SOURCES)) == counts
    )


def test_scaling_ignores_null_and_non_finite_values_and_zeroes_constant_features(spark):
    vectors = [
        [1.0, 0.1, None, 5.0],
        [2.0, 0.1, None, NAN],
        [3.0, 0.1, NAN, INF],
        [INF, 0.1, None, None],
    ]
    df = small_frame(spark, enumerate(vectors), "row_id int, features array<double>")
    scaled_df = df.select("row_id", fit_scaling(df, 4).of_column(F.col("features")))
    expected = [
        [-1, 0, None, 0],
        [0, 0, None, None],
        [1, 0, None, None],
        [None, 0, None, None],
    ]
    assert [features for _, features in collect_sorted_tuples(scaled_df)] == expected


@pytest.mark.parametrize("kind", [POPULATION, SAMPLE])
def test_fold_scalings_are_fit_on_training_rows_only(spark, kind):
    features = np.random.default_rng(0).normal(size=(30, 3)) + [0, 1e9, 0]
    features[:, 2] = np.where(np.arange(30) % 3 == 1, features[:, 2], 0.3)
    data = data_set(spark, features, np.zeros(30))
    data_with_folds = data.with_rows(data.rows.withColumn("fold", F.col("row_id") % 3))
    for fold, scaling in fit_fold_scalings(data_with_folds, range(3), kind).items():
        train_features = features[np.arange(30) % 3 != fold]
        np.testing.assert_allclose(scaling.mean, train_features.mean(axis=0))
        np.testing.assert_allclose(
            scaling.deviation,
            train_features.std(axis=0, ddof=kind),
            rtol=1e-6,
            atol=1e-12,
        )
        assert (scaling.deviation[2] == 0) == (fold == 1)


def test_explode_pixels_places_first_pixel_at_top_left(spark):
    pixel_arrays = [[0.1, 0.2, NAN, 0.4], [9.0], [1.0, 2.0], [], None]
    images_df = small_frame(
        spark, enumerate(pixel_arrays), "row_id int, pixels array<double>"
    )
    expected = [
        (0, 0, 0, None),
        (0, 0, 1, 0.4),
        (0, 1, 0, 0.1),
        (0, 1, 1, 0.2),
        (1, 0, 0, 9.0),
    ]
    assert collect_sorted_tuples(explode_pixels(images_df)) == expected


def test_gallery_indexes_only_valid_scans(spark, tmp_path):
    scans = [
        (10, 3, [0.0] * 256),
        (20, 11, [0.0] * 256),
        (30, 4, [0.0]),
        (40, 5, [0.5] * 256),
        (50, 6, [1.0] * 256),
    ]
    gallery_df = prepare.digit_gallery(
        spark, add_rows(tmp_path, "digit_scans", scans), gallery=[1, 7], single=2
    )
    pixel_counts_df = gallery_df.groupBy("observation", "view_name", "row_id").count()
    assert collect_sorted_tuples(pixel_counts_df) == [
        (1, "gallery", 40, 256),
        (2, "single", 50, 256),
    ]


def test_profile_treats_only_null_and_nan_as_missing(spark):
    rows = [(NAN, "", [None]), (INF, None, None), (None, "a", [])]
    df = small_frame(spark, rows, "`a.b` double, text string, items array<double>")
    assert collect_sorted_tuples(profile(df)) == [
        ("a.b", 0, "double", 3, 1),
        ("items", 2, "array<double>", 3, 2),
        ("text", 1, "string", 3, 2),
    ]

"""Tests for ranking and fold assignment against an in-memory sort."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.operators.folds import (
    INNER_FOLDS,
    OUTER_FOLDS,
    TEST,
    Contiguous,
    RoundRobin,
    Shuffled,
    Stratified,
    explode_outer_folds,
    with_inner_folds,
)
from foldwise.operators.ranking import class_order
from tests.helpers import data_set, collect_sorted_tuples

# Extreme, negative and tightly clustered IDs, with labels skewed toward one class.
IDS = [-(2**63), -7, 0, *range(10**12, 10**12 + 400), 2**63 - 2, 2**63 - 1]
LABELS = [0 if index % 10 else 1 + index % 3 for index in range(len(IDS))]


def digest(seed, row_id):
    return hashlib.md5(f"{seed}:{row_id}".encode()).hexdigest()


def make_labelled_data_set(spark, ids, labels=None):
    return data_set(
        spark, np.zeros((len(ids), 1)), labels or [0] * len(ids), n_classes=4, ids=ids
    )


def dealt(ordered_ids, k):
    return {row_id: rank % k for rank, row_id in enumerate(ordered_ids)}


@pytest.mark.parametrize(
    ("scheme", "order"),
    [
        (Shuffled(3), sorted(IDS, key=lambda row_id: digest(1, row_id))),
        (Shuffled(4, seed=9), sorted(IDS, key=lambda row_id: digest(9, row_id))),
        (RoundRobin(5), IDS),
        (Stratified(5), [row_id for _, row_id in sorted(zip(LABELS, IDS))]),
    ],
)
def test_folds_follow_sort_order_regardless_of_partitioning(spark, scheme, order):
    data = make_labelled_data_set(spark, IDS, LABELS)
    for df in (data.rows.coalesce(1), data.rows.repartition(13, "label")):
        assert dict(
            collect_sorted_tuples(scheme.assign(data.with_rows(df)), "row_id", "fold")
        ) == dealt(order, scheme.k)


@pytest.mark.parametrize(
    ("k", "expected"),
    [(5, [0, 0, 1, 1, 2, 3, 4]), (3, [0, 0, 0, 1, 1, 2, 2]), (5, [0, 1])],
)
def test_contiguous_assigns_remainder_rows_to_first_folds(spark, k, expected):
    folds_df = Contiguous(k).assign(
        make_labelled_data_set(spark, [3**power for power in range(len(expected))])
    )
    assert [
        fold for _, fold in collect_sorted_tuples(folds_df, "row_id", "fold")
    ] == expected


@pytest.mark.parametrize("scheme", [Shuffled(3), Stratified(2), Contiguous(2)])
def test_empty_table_produces_empty_folds(spark, scheme):
    data = make_labelled_data_set(spark, [1])
    assert scheme.assign(data.with_rows(data.rows.filter("row_id < 0"))).count() == 0


def test_inner_folds_split_only_training_rows(spark):
    data_with_folds = OUTER_FOLDS.folded(make_labelled_data_set(spark, IDS))
    outer_fold_by_id = dict(
        collect_sorted_tuples(data_with_folds.rows, "row_id", "fold")
    )
    exploded_df = explode_outer_folds(
        with_inner_folds(data_with_folds, [0, 2], INNER_FOLDS), [0, 2]
    )
    assignments = collect_sorted_tuples(exploded_df, "fold", "row_id", "inner_fold")
    for outer_fold in (0, 2):
        train_ids = sorted(
            (row_id for row_id in IDS if outer_fold_by_id[row_id] != outer_fold),
            key=lambda row_id: digest(2, row_id),
        )
        inner_fold_by_id = {
            row_id: inner_fold
            for fold, row_id, inner_fold in assignments
            if fold == outer_fold
        }
        assert inner_fold_by_id == dict.fromkeys(IDS, TEST) | dealt(train_ids, 3)


def test_majority_class_is_spread_across_buckets(spark):
    df = make_labelled_data_set(spark, IDS, LABELS).rows
    bucket_sizes = Counter(
        row[0] for row in df.select(class_order(df, 4).bucket).collect()
    )
    assert max(bucket_sizes.values()) < len(IDS) / 20


def test_hashes_row_key_instead_of_row_id_when_present(spark):
    data = make_labelled_data_set(spark, range(30))
    keyed_data = data.with_rows(
        data.rows.withColumn("row_key", F.concat(F.lit("5:"), "row_id"))
    )
    expected = dealt(sorted(range(30), key=lambda row_id: digest(1, f"5:{row_id}")), 3)
    assert (
        dict(collect_sorted_tuples(OUTER_FOLDS.assign(keyed_data), "row_id", "fold"))
        == expected
    )


def test_rejects_invalid_fold_schemes(spark):
    with pytest.raises(ValueError, match="two folds"):
        RoundRobin(1)
    with pytest.raises(ValueError, match="no classes"):
        Stratified(2).assign(data_set(spark, [[0.0]], [0.5]))

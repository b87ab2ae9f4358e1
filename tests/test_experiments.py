"""Tests for nested cross-validation: exact results, restarts, and external learners."""

from dataclasses import dataclass, field

import numpy as np
import pytest
from foldwise.learners import (
    Featureless,
)
from foldwise.operators import scaling
from foldwise.plans import ingest, prepare
from foldwise.sources.catalog import DIGIT_PAIRS, load_data_set
from foldwise.sources.store import Outputs
from foldwise.sources.tables import read_table
from foldwise.training.shards import ShardedTable
from tests import brute_force
from tests.helpers import data_set, collect_sorted_tuples

FEATURES = np.random.default_rng(0).uniform(-1, 1, size=(240, 2))
QUADRANT_LABELS = (FEATURES > 0).all(axis=1).astype(int)


@dataclass(frozen=True)
class SpyLearner(Featureless):
    """Records which data sets it is asked to fit, and fails on those in ``failing``."""

    calls: list = field(default_factory=list, repr=False)
    failing: set = field(default_factory=set, repr=False)

    def fit_folds(self, data, folds, progress=None):
        self.calls.append(data.name)
        if data.name in self.failing:
            raise RuntimeError("stopped")
        return super().fit_folds(data, folds)


def reference_nested_knn_cv(
    ids, features, labels, assign_inner_folds, scale=False, classify=True
):
    """Return the test score and tuned k for each outer fold."""
    outer_folds = brute_force.shuffled_folds(ids)
    results = []
    for test_mask in (outer_folds == fold for fold in range(3)):
        rows = (
            brute_force.standardize(features, features[~test_mask], 0)
            if scale
            else features
        )
        k = brute_force.tune_k(
            rows[~test_mask],
            labels[~test_mask],
            assign_inner_folds(labels[~test_mask]),
            classify,
        )
        (predictions,) = brute_force.neighbor_predictions(
            rows[test_mask], rows[~test_mask], labels[~test_mask], [k], classify
        )
        results.append(
            (brute_force.score_predictions(predictions, labels[test_mask], classify), k)
        )
    return np.array(results)


def of(result, data_set_name, algorithm):
    return result[
        (result.data_set == data_set_name) & (result.algorithm == algorithm)
    ].sort_values("fold")


def test_row_counts_reconcile_per_data_set(spark, small_dir, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    expected_counts = {
        name: load_data_set(spark, small_dir, name).n_rows for name in DIGIT_PAIRS
    }
    expected_counts["images"] = ingest.load_image_set(small_dir, outputs).n_rows
    row_counts = (
        prepare.row_accounts(spark, small_dir, DIGIT_PAIRS)
        .union(ingest.summarize_image_load(outputs))
        .toPandas()
    )
    assert (
        row_counts[row_counts.reason == "accepted"]
        .set_index("data_set")
        .n_rows.to_dict()
        == expected_counts
    )
    assert (
        row_counts[row_counts.data_set == "digits71"].n_rows.sum()
        == read_table(spark, small_dir, "digit_scans").count()
    )
    assert (
        row_counts[row_counts.reason.str.startswith("shard_")].n_rows.sum()
        == outputs.table("quarantine").read().count()
    )

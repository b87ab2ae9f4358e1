"""Tests for permutation feature importance."""

import numpy as np
import pytest
from foldwise.learners.models import NetworkModel
from foldwise.operators.folds import OUTER_FOLDS
from foldwise.studies.importance import permutation_importance
from tests.helpers import data_set, collect_sorted_tuples


def test_permutation_importance_supports_regressors(spark):
    features = np.random.default_rng(0).normal(size=(900, 2))
    data_with_folds = OUTER_FOLDS.folded(data_set(spark, features, 3 * features[:, 0]))
    models = dict.fromkeys(
        range(3), NetworkModel.linear(np.array([[3.0, 0]]), np.zeros(1), None, None)
    )
    used_feature, unused_feature = (
        row[2:]
        for row in collect_sorted_tuples(
            permutation_importance(data_with_folds, {"true": models}, 3)
        )
    )
    assert (used_feature, unused_feature) == (
        (0, None, pytest.approx(2 * 3**2, rel=0.15), None),
        (0, None, 0, None),
    )

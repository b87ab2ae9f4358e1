"""Learners that tune and fit a model for each outer fold of a dataset, sharing computation across folds."""

from foldwise.learners.base import Fitted, Learner
from foldwise.learners.baseline import Featureless
from foldwise.learners.linear import (
    FixedDescent,
    Lasso,
    LogisticDescent,
    PenalisedLogistic,
)
from foldwise.learners.neighbors import NearestNeighbors
from foldwise.learners.networks import EarlyStoppedNetwork, PlainNetwork

__all__ = [
    "EarlyStoppedNetwork",
    "Featureless",
    "Fitted",
    "FixedDescent",
    "Lasso",
    "Learner",
    "LogisticDescent",
    "NearestNeighbors",
    "PenalisedLogistic",
    "PlainNetwork",
]

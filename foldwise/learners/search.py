"""Model selection from inner-fold results, and the corresponding report tables.

The results hold only a few values per candidate, inner fold and epoch, regardless of dataset size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.numeric import SCORE_DECIMALS
from foldwise.session import small_frame

SET_NAMES = ("subtrain", "validation")

INNER_SCORES_SCHEMA = "fold int, candidate_no int, setting double, inner_fold int, score double, mean_score double, is_best boolean"
LOSS_CURVES_SCHEMA = (
    "fold int, candidate_no int, inner_fold int, epoch int, set_name string, n_rows bigint, loss double, "
    "mean_loss double, is_best boolean"
)


def finite_or_none(value: float) -> float | None:
    return float(value) if np.isfinite(value) else None


def finite_argmin(values: np.ndarray, decimals: int | None = None) -> int:
    """Return the index of the smallest finite value (the first on ties), or 0 if none is finite."""
    masked = np.where(np.isfinite(values), values, np.inf)
    return int(np.argmin(masked if decimals is None else masked.round(decimals)))


@dataclass(frozen=True, eq=False)
class InnerFoldScores:
    """Validation scores. ``table`` has one row per setting and one column per inner fold; missing scores are NaN."""

    settings: Sequence[float]
    table: np.ndarray
    higher_is_better: bool = True
    decimals: int | None = SCORE_DECIMALS

    @cached_property
    def means(self) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            return np.nansum(self.table, axis=1) / np.count_nonzero(
                ~np.isnan(self.table), axis=1
            )

    @cached_property
    def best(self) -> int:
        return finite_argmin(
            -self.means if self.higher_is_better else self.means, self.decimals
        )


def inner_scores(
    spark: SparkSession, scores_by_fold: Mapping[int, InnerFoldScores]
) -> DataFrame:
    """Build a report with one row per outer fold, setting and inner fold. ``is_best`` flags the selected setting."""
    rows = [
        (
            fold,
            i,
            float(setting),
            inner_fold,
            finite_or_none(score),
            finite_or_none(mean),
            i == scores.best,
        )
        for fold, scores in scores_by_fold.items()
        for i, (setting, mean) in enumerate(zip(scores.settings, scores.means))
        for inner_fold, score in enumerate(scores.table[i])
    ]
    return small_frame(spark, rows, INNER_SCORES_SCHEMA)


@dataclass(frozen=True, eq=False)
class LossCurves:
    """One candidate's loss arrays (epochs by sets) and subtrain/validation set sizes, keyed by inner fold."""

    losses: Mapping[int, np.ndarray]
    sizes: Mapping[int, tuple[int, int]]
    decimals: int | None = None

    @cached_property
    def means(self) -> np.ndarray:
        """The unweighted mean loss over inner folds; NaN from the first epoch at which any fold diverged."""
        padded = np.full(
            (len(self.losses), max(map(len, self.losses.values())), len(SET_NAMES)),
            np.nan,
        )
        for padded_fold, losses in zip(padded, self.losses.values()):
            padded_fold[: len(losses)] = losses
        return padded.mean(axis=0)

    @cached_property
    def best_epoch(self) -> int:
        return finite_argmin(self.means[:, 1], self.decimals)

    @property
    def validation_loss(self) -> float:
        return float(self.means[self.best_epoch, 1])


def loss_curves(
    spark: SparkSession, curves_by_fold: Mapping[int, Sequence[LossCurves]]
) -> DataFrame:
    """Build a report with one row per fit, epoch and set. ``is_best`` flags each candidate's best validation epoch."""
    rows = []
    for fold, candidates in curves_by_fold.items():
        for candidate_idx, curves in enumerate(candidates):
            for inner_fold, losses in curves.losses.items():
                for (epoch, set_idx), loss in np.ndenumerate(losses):
                    mean = finite_or_none(curves.means[epoch, set_idx])
                    is_best = (
                        SET_NAMES[set_idx] == "validation"
                        and epoch == curves.best_epoch
                        and mean is not None
                    )
                    point = (
                        epoch,
                        SET_NAMES[set_idx],
                        curves.sizes[inner_fold][set_idx],
                        finite_or_none(loss),
                    )
                    rows.append(
                        (fold, candidate_idx, inner_fold, *point, mean, is_best)
                    )
    return small_frame(spark, rows, LOSS_CURVES_SCHEMA)

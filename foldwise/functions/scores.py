"""Convert model outputs to predicted classes and losses. The losses stay finite for scores of any magnitude."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.functions.numeric import quoted, build_sum_sql


def signed_label(label: Column) -> Column:
    """Return +1 for class 1 and -1 otherwise."""
    return F.when(label == 1, 1).otherwise(-1)


def threshold_class(score: Column, threshold: float = 0.0) -> Column:
    """Predict class 1 for scores strictly above the threshold. Use 0 for logits and 0.5 for vote fractions."""
    return (score > threshold).cast("int")


def argmax_class(logits: Column) -> Column:
    """Return the zero-based index of the largest logit, taking the first on ties."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def linear_score(
    features_col: str, weights: Iterable[float], bias: float = 0.0
) -> Column:
    """Compute the dot product of an array column and the weights, plus the bias.

    The sum is unrolled because Spark generates code for it, whereas higher-order array functions are interpreted.
    """
    terms = [
        f"get({quoted(features_col)}, {index}) * double('{weight}')"
        for index, weight in enumerate(weights)
    ]
    return F.expr(build_sum_sql(terms)) + float(bias)


def logistic_loss(score: Column, label: Column) -> Column:
    """Compute ln(1 + exp(-margin)), where the margin is the score times the signed label."""
    return F.greatest(-signed_label(label) * score, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(score))
    )


def logistic_slope(score: Column, label: Column) -> Column:
    """Compute the derivative of :func:`logistic_loss` with respect to the score."""
    sign = signed_label(label)
    return -sign / (1 + F.exp(sign * score))


def cross_entropy(logits: Column, label: Column) -> Column:
    """Compute the log-sum-exp of the logits minus the logit of the true class."""
    max_logit = F.array_max(logits)
    shifted_sum = F.aggregate(
        logits, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return F.log(shifted_sum) + (max_logit - F.get(logits, label.cast("int")))

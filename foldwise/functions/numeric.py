"""Finiteness checks and array literals. "Finite" always means not null, NaN or infinite."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import batched

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# Floating-point means vary slightly between runs, so scores are compared at this many decimal places.
SCORE_DECIMALS = 9


def quoted(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column) -> Column:
    """Check whether a number is finite. Never returns null."""
    return F.coalesce(F.abs(value.cast("double")) < INFINITY, F.lit(False))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value.cast("double")) < INFINITY, value)


def all_finite(values: Column) -> Column:
    """Check whether an array of doubles is non-null and contains only finite values. Never returns null."""
    # array_contains returns null, not false, for an array with null elements.
    has_no_missing = ~F.array_contains(values, float("nan"))
    return F.coalesce(
        has_no_missing
        & ~F.array_contains(values, INFINITY)
        & ~F.array_contains(values, -INFINITY),
        F.lit(False),
    )


def is_vector(values: Column, width: int) -> Column:
    """Check whether an array has exactly ``width`` elements, all finite. Never returns null."""
    return F.array_size(values).eqNullSafe(width) & all_finite(values)


def build_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum, grouping the terms to keep the expression tree shallow however many there are."""
    while len(terms) > 1:
        terms = [f"({' + '.join(group)})" for group in batched(terms, 8)]
    return terms[0]


def columns_finite(columns: Sequence[str]) -> Column:
    """Check whether all the given columns are finite. Never returns null.

    Zero times a value is zero only if the value is finite. A single sum generates far less code than a
    check per column, which matters for wide tables.
    """
    return F.expr(
        build_sum_sql([f"double({quoted(name)}) * 0D" for name in columns])
    ).eqNullSafe(0.0)


def double_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def constant_array(values: Iterable[float], element_type: str = "double") -> Column:
    """Build a constant array from a single literal so that long arrays do not slow down query planning."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )

"""Select one row per key.

These functions use aggregations rather than windows, so hot keys are partially aggregated on the map side
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    selected = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("_row")
    )
    return selected.select(*keys, "_row.*")


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, F.min_by)


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _select_row_per_key(df, keys, order_by, F.max_by)

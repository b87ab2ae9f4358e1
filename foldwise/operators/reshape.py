"""Union DataFrames and explode array columns into long format."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions.numeric import finite_or_null


def union_with_tag(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by name, prepending each one's key as ``tag_col``. Missing columns are filled with null."""
    tagged = [df.select(F.lit(key).alias(tag_col), "*") for key, df in dfs.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def explode_pixels(images: DataFrame, pixels_col: str = "pixels") -> DataFrame:
    """Explode square images into one row per pixel, keeping the other columns.

    Images are stored top row first but plotted with the y axis pointing up, so the top row gets the
    highest ``pixel_row``. Arrays whose length is not a perfect square produce no rows.
    """
    other_cols = [name for name in images.columns if name != pixels_col]
    size = F.array_size(pixels_col)
    side = F.col("_side")
    position = F.col("_place")
    square_images = images.withColumn("_side", F.sqrt(size).cast("int")).filter(
        side * side == size
    )
    return square_images.select(
        *other_cols, side, F.posexplode(pixels_col).alias("_place", "_value")
    ).select(
        *other_cols,
        (side - 1 - (position / side).cast("int")).alias("pixel_row"),
        (position % side).alias("pixel_column"),
        finite_or_null(F.col("_value")).alias("intensity"),
    )


def parallel_arrays_error(*array_cols: str) -> Column:
    """Return an error code if any array is null or their lengths differ, and null otherwise."""
    sizes = [F.array_size(name) for name in array_cols]
    any_null = reduce(operator.or_, [size.isNull() for size in sizes])
    return F.when(any_null, "missing_list").when(
        F.least(*sizes) != F.greatest(*sizes), "unequal_lengths"
    )


def explode_parallel_arrays(
    df: DataFrame, entries: Mapping[str, str], pos_col: str
) -> DataFrame:
    """Explode equal-length arrays into one row per position. ``entries`` maps array columns to output columns."""
    other_cols = [name for name in df.columns if name not in entries]
    zipped = df.select(
        *other_cols, F.posexplode(F.arrays_zip(*entries)).alias(pos_col, "_entry")
    )
    return zipped.select(
        *other_cols,
        pos_col,
        *[F.col("_entry")[name].alias(alias) for name, alias in entries.items()],
    )

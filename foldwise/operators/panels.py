"""Views of a country-year panel whose records may be revised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.functions.numeric import columns_finite, finite_or_null
from foldwise.operators.reshape import union_with_tag
from foldwise.operators.selection import last_row_per_key

# Maps internal column names to those used in panel files and charts.
PUBLISHED_NAMES = {
    "country": "country",
    "region_name": "region",
    "obs_year": "year",
    "life_expectancy": "life.expectancy",
    "fertility_rate": "fertility.rate",
}


def has_key() -> Column:
    return F.col("country").isNotNull() & F.col("obs_year").isNotNull()


def snapshot(panel: DataFrame, year: int) -> DataFrame:
    """Return the records for a single year."""
    return panel.filter(F.col("obs_year") == year)


def filter_year_range(panel: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Return the records from ``first_year`` to ``last_year``, inclusive."""
    return panel.filter(F.col("obs_year").between(first_year, last_year))


def current_records(panel: DataFrame) -> DataFrame:
    """Return the latest published record for each country and year, breaking ties by highest ``record_id``."""
    return last_row_per_key(
        panel.filter(has_key()), ["country", "obs_year"], ["published_at", "record_id"]
    )


def build_chart_layers(
    panel: DataFrame, trail_start: int, snapshot_year: int
) -> DataFrame:
    """Union the layers for fertility over time and against life expectancy, so both charts share one y axis."""

    def build_layer(df: DataFrame, x_col: str) -> DataFrame:
        return df.select(
            "record_id",
            "country",
            "region_name",
            "obs_year",
            F.lit(PUBLISHED_NAMES[x_col]).alias("x_var"),
            finite_or_null(F.col(x_col).cast("double")).alias("x"),
            finite_or_null(F.col("fertility_rate")).alias("fertility_rate"),
        )

    layers = {
        "series": build_layer(panel, "obs_year"),
        "trail": build_layer(
            filter_year_range(panel, trail_start, snapshot_year), "life_expectancy"
        ),
        "snapshot": build_layer(snapshot(panel, snapshot_year), "life_expectancy"),
    }
    return union_with_tag(layers, "layer")


def build_trajectories(
    panel: DataFrame, trail_start: int, snapshot_year: int
) -> DataFrame:
    """Build each country's life expectancy and fertility trajectory from its latest records, numbered in year order.

    Revisions are deduplicated first, so each window partition has at most one row per year in the range.
    """
    indicators = ["life_expectancy", "fertility_rate"]
    latest_records = current_records(
        filter_year_range(panel.drop("population"), trail_start, snapshot_year)
    )
    return latest_records.filter(columns_finite(indicators)).select(
        "country",
        "obs_year",
        "region_name",
        *indicators,
        F.row_number()
        .over(Window.partitionBy("country").orderBy("obs_year"))
        .alias("step_no"),
        (F.col("obs_year") == snapshot_year).alias("is_snapshot"),
    )

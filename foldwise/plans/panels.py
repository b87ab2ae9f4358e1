"""Jobs on the country-year panel."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.panels import (
    build_chart_layers,
    current_records,
    has_key,
    snapshot,
    build_trajectories,
)
from foldwise.operators.profiling import profile
from foldwise.session import run_concurrently
from foldwise.sources.store import Outputs
from foldwise.sources.tables import read_table

__all__ = ["country_panel_report", "merge_panel_revisions", "panel_trajectories"]

TRAIL_START = 1970
SNAPSHOT_YEAR = 1975


def country_panel_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    snapshot_year: int = SNAPSHOT_YEAR,
    trail_start: int = TRAIL_START,
) -> DataFrame:
    """Union the full series, a trailing window of years and its final snapshot, for charts sharing a fertility axis.

    Writes ``layers``, partitioned by layer, and ``snapshot_profile``.
    """
    outputs = Outputs.of_job(spark, "country_panel_report", output_dir)
    panel = read_table(spark, data_dir, "country_years")
    writes = [
        partial(
            outputs.table("layers").replace,
            build_chart_layers(panel, trail_start, snapshot_year),
            ["layer"],
        ),
        lambda: outputs.report(
            {"snapshot_profile": profile(snapshot(panel, snapshot_year))}
        ),
    ]
    return run_concurrently(spark, writes)[0]


def panel_trajectories(
    spark: SparkSession,
    data_dir: str,
    snapshot_year: int = SNAPSHOT_YEAR,
    trail_start: int = TRAIL_START,
) -> DataFrame:
    """Return each country's life expectancy and fertility trajectory up to the snapshot year, as last published."""
    return build_trajectories(
        read_table(spark, data_dir, "country_years"), trail_start, snapshot_year
    )


def merge_panel_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert revisions into the table of current records, batched in arrival order.

    Each batch is committed with its maximum ``record_id`` as the high-water mark, so a later or restarted run
    resumes from the first unapplied record. Writes ``current``; records missing a country
    or year go to ``quarantine``.
    """
    outputs = Outputs.of_job(spark, "merge_panel_revisions", output_dir)
    current = outputs.merged_table("current", current_records)
    quarantine = outputs.table("quarantine")
    records = read_table(spark, data_dir, "country_years")
    record_id = F.col("record_id")

    def read_after(high_water_mark: int | None) -> DataFrame:
        return (
            records
            if high_water_mark is None
            else records.filter(record_id > high_water_mark)
        )

    quantiles = [batch / n_batches for batch in range(1, n_batches + 1)]
    bounds, max_id = (
        read_after(current.last_batch())
        .agg(F.percentile_approx(record_id, quantiles), F.max(record_id))
        .first()
    )
    for end in sorted({*bounds, max_id}) if bounds else ():
        batch_df = read_after(current.last_batch()).filter(record_id <= end)
        invalid_df = read_after(quarantine.last_batch()).filter(
            (record_id <= end) & ~has_key()
        )
        run_concurrently(
            spark,
            [
                partial(quarantine.append, invalid_df, end),
                partial(current.upsert, batch_df, end),
            ],
        )
    return current.read(records.schema)

"""Tests for physical plan properties that affect job scalability."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from foldwise import session
from foldwise.operators.predictions import deduplicate_records, with_labels
from foldwise.plans import logs, panels, prepare, stored_models
from foldwise.sources.catalog import load_data_set
from tests.helpers import get_executed_plan


@pytest.fixture
def as_if_large(spark):
    """Return a session that treats small tables as too large to broadcast or fit in one partition."""
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    test_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000
    )
    test_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    test_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    test_session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    test_session.conf.set("spark.sql.shuffle.partitions", 40)
    return test_session


@pytest.mark.parametrize(
    "job",
    [
        stored_models.score_linear_model,
        stored_models.score_dense_network,
        stored_models.score_conv_network,
        prepare.image_to_pixels,
        prepare.standardize_features,
        logs.explode_curves,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, tiny_dir, job):
    assert "Exchange" not in get_executed_plan(job(spark, tiny_dir))


def test_network_scoring_uses_one_udf_and_linear_scoring_uses_none(spark, tiny_dir):
    assert (
        get_executed_plan(stored_models.score_dense_network(spark, tiny_dir)).count(
            "network_outputs("
        )
        == 1
    )
    assert "Python" not in get_executed_plan(
        stored_models.score_linear_model(spark, tiny_dir)
    )


def test_label_scans_prune_feature_columns(spark, tiny_dir):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(logs.prediction_accuracy(spark, tiny_dir)),
    )
    assert {"row_id:bigint,digit:int", "row_id:bigint,spam:int"} <= set(schemas)


def test_filters_are_pushed_down_to_scan(spark, tiny_dir):
    assert "GreaterThanOrEqual(obs_year,1970)" in get_executed_plan(
        panels.panel_trajectories(spark, tiny_dir)
    )
    assert "EqualTo(set_name,validation)" in get_executed_plan(
        logs.best_candidate(spark, tiny_dir)
    )
    assert "In(digit, [1,7])" in get_executed_plan(
        load_data_set(spark, tiny_dir, "digits71").rows
    )


def test_label_join_splits_skewed_partition(as_if_large):
    id_col = F.col("id")
    data_set = F.lit("mail").alias("data_set")
    row_id = F.when(id_col % 3 == 0, 7).otherwise(id_col).alias("row_id")
    log_df = as_if_large.range(60_000).select(id_col.alias("log_id"), data_set, row_id)
    labels_df = as_if_large.range(60_000).select(
        data_set, id_col.alias("row_id"), (id_col % 2).alias("label")
    )
    joined_df = with_labels(deduplicate_records(log_df), labels_df, "left")
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_null_join_keys_are_spread_across_partitions(as_if_large):
    as_if_large.conf.set("spark.sql.adaptive.enabled", False)
    mail_df = as_if_large.range(9000).withColumn("data_set", F.lit("mail"))
    log_df = mail_df.selectExpr(
        "id AS log_id", "data_set", "if(id % 3 = 0, NULL, id) AS row_id"
    )
    joined_df = with_labels(
        log_df, mail_df.selectExpr("data_set", "id AS row_id", "1 AS label"), "left"
    )
    assert joined_df.filter("label IS NULL").count() == 3000
    assert (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 500
    )


def test_partition_count_scales_with_input_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 1000)
    scans_df = load_data_set(spark, small_dir, "digits").rows
    assert (
        session.partition_count(scans_df)
        == Path(small_dir, "digit_scans.parquet").stat().st_size // 1000
    )
    small_count, large_count = (
        session.partition_count(session.checkpoint(spark.range(n)))
        for n in (2000, 20_000)
    )
    assert large_count > 5 * small_count

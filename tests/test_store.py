"""Tests that stored tables remain readable and correct across reruns and failed writes."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from foldwise.session import get_checkpoint_dir
from foldwise.sources import store
from foldwise.sources.store import Outputs
from tests.helpers import collect_sorted_tuples


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs.of_job(spark, "job", str(tmp_path / "with space"))


def summed(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_replace_overwrites_existing_rows(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(3))
    table.append(spark.range(3, 4))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,), (3,)]
    assert collect_sorted_tuples(table.replace(spark.range(7, 8))) == [(7,)]
    assert outputs.table_names() == {"numbers"}


def test_failed_write_leaves_table_unchanged(spark, outputs):
    table = outputs.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]
    assert collect_sorted_tuples(table.replace(spark.range(1))) == [(0,)]


def test_append_new_skips_existing_keys(spark, outputs):
    table = outputs.table("numbers")
    table.append_new(spark.range(2).withColumn("kind", F.lit("old")), ["id"])
    table.append_new(spark.range(3).withColumn("kind", F.lit("new")), ["id"])
    assert collect_sorted_tuples(table.read()) == [(0, "old"), (1, "old"), (2, "new")]


def test_empty_tables(spark, outputs):
    table = outputs.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read("id bigint").count() == 0
    assert table.replace(
        spark.range(0).withColumn("kind", F.lit("a")), ["kind"]
    ).columns == ["id", "kind"]


def test_upsert_is_idempotent_across_compactions(spark, outputs, monkeypatch):
    monkeypatch.setattr(store, "COMPACT_AFTER", 2)
    table = outputs.merged_table("counts", summed)
    for batch_id in (-5, -5, 0, 1, 1, 0, 2):
        table.upsert(spark.range(2).withColumn("n", F.lit(1).cast("bigint")), batch_id)
    assert collect_sorted_tuples(table.read()) == [(0, 4), (1, 4)]
    assert [commit.is_whole for commit in table.commits()] == [
        False,
        False,
        True,
        False,
    ]


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark):
    first_path, second_path = (
        Outputs.of_job(spark, "job", None).path for _ in range(2)
    )
    assert first_path != second_path
    assert first_path.startswith(get_checkpoint_dir(spark))


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))

"""Tests that Python worker memory does not grow with the number of rows per task, using synthetic data."""

import weakref
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from foldwise.arrays import to_blobs
from foldwise.dataset import DataSet
from foldwise.operators import neighbors as join
from foldwise.operators.folds import NO_FOLD, without_folds
from foldwise.session import checkpoint
from foldwise.training import shards

WIDTH = 256
N_ROWS = 4000
MAX_ROWS_PER_BATCH = 1100


@pytest.fixture(scope="module")
def wide_rows(spark):
    features = F.transform(
        F.sequence(F.lit(1), F.lit(WIDTH)), lambda index: F.sin(F.col("id") / index)
    )
    df = spark.range(N_ROWS, numPartitions=1).withColumn("features", features)
    return checkpoint(
        df.selectExpr(
            "id AS row_id", "features", "int(id % 2) AS label", "int(id % 3) AS fold"
        )
    )


def get_max_batch_size(df):
    sizes_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n bigint",
    )
    return sizes_df.agg(F.max("n")).first()[0]


def test_knn_join_limits_batch_size_for_wide_rows_without_affecting_later_jobs(
    wide_rows, monkeypatch
):
    original_find, batch_sizes = join._find, []
    monkeypatch.setattr(
        join,
        "_find",
        lambda *args: batch_sizes.append(get_max_batch_size(args[0]))
        or original_find(*args),
    )
    assert (
        join.nearest_neighbors(
            wide_rows.withColumnRenamed("fold", "part"), WIDTH, 2
        ).count()
        == 2 * N_ROWS
    )
    assert max(batch_sizes) <= MAX_ROWS_PER_BATCH
    assert get_max_batch_size(wide_rows) == N_ROWS


def test_task_releases_results_before_searching_next_chunk(monkeypatch):
    result_refs, live_counts = [], []

    def fake_search(queries, blocks):
        live_counts.append(sum(ref() is not None for ref in result_refs))
        vectors = np.ones((len(queries), 4))
        result_refs.append(weakref.ref(vectors))
        return pa.table({"row_id": queries["row_id"], "vector": to_blobs(vectors)})

    monkeypatch.setattr(join, "settle_worker", lambda: None)
    rows = pa.table(
        {
            "task": [0] * 5000,
            "block": pa.nulls(5000, pa.int64()),
            "row_id": np.arange(5000),
        }
    )
    results = pa.Table.from_batches(
        list(join._search_partition(fake_search, 2000, iter(rows.to_batches(700))))
    )
    assert results["row_id"].equals(rows["row_id"])
    assert live_counts == [0, 0, 0]


def test_to_blobs_is_zero_copy_when_all_vectors_are_selected():
    vectors = np.ones((5, 4))
    assert (
        to_blobs(vectors, where=np.ones(5, bool)).buffers()[2].address
        == vectors.ctypes.data
    )


def test_training_pass_reads_shards_in_small_batches(wide_rows, monkeypatch):
    monkeypatch.setattr(shards, "core_count", lambda spark: 1)
    data = without_folds(DataSet("made_up", wide_rows.drop("fold"), WIDTH, 2))
    with shards.ShardedTable(data, [NO_FOLD], shard_rows=100) as table:
        original_add = shards._add_partials
        shards_df = table._shards.rows
        batch_sizes = []
        monkeypatch.setattr(
            shards,
            "_add_partials",
            lambda sums: batch_sizes.append(get_max_batch_size(shards_df))
            or original_add(sums),
        )
        (counts,) = table.sum(partial(shards._count_fold_rows, 1))
    assert counts.sum() == N_ROWS and max(batch_sizes) <= table.n_shards // 3

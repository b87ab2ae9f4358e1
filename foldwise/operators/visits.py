"""Cogroup request rows with the large serialized block they target, instead of copying the block onto every row.

Each block is shuffled once, regardless of its request count. Only hot blocks with too many requests for one task are
replicated, and their requests are salted across the replicas. Requests are streamed, so a task holds one block and
one batch of requests at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import to_vector, deserialize_table
from foldwise.operators.points import dealt
from foldwise.operators.tiles import QUERY_BATCH_SIZE
from foldwise.session import core_count, small_frame
from foldwise.workers import settle_worker

# Collect request counts for only this many of the hottest blocks. The rest have too few requests to cause stragglers.
MAX_LISTED_HOSTS = 1 << 16

_MIN_ROWS_PER_TASK = 4096

# Called with a block id, the block (None if missing) and a batch of its requests.
BlockHandler = Callable[[int, pa.Table | None, pa.Table], pa.Table]


def _split_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        block_ids = to_vector(batch["block"])
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(batch)]
        ):
            yield int(block_ids[start]), batch[start:end]


def _batch_requests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table | None, list[pa.RecordBatch]]]:
    """Yield (block, requests) pairs for one block id, each representing about ``QUERY_BATCH_SIZE`` rows."""
    block, pending, n_pending = None, [], 0
    for batch in batches:
        if n_blocks := len(batch) - batch["content"].null_count:
            block = deserialize_table(batch["content"][0].as_buffer())
            batch = batch[n_blocks:]
        while len(batch):
            cumulative_rows = n_pending + to_vector(batch["n_rows"]).cumsum()
            split_idx = min(
                int(np.searchsorted(cumulative_rows, QUERY_BATCH_SIZE)) + 1, len(batch)
            )
            pending = [*pending, batch[:split_idx]]
            n_pending = cumulative_rows[split_idx - 1]
            batch = batch[split_idx:]
            if n_pending >= QUERY_BATCH_SIZE:
                yield block, pending
                pending, n_pending = [], 0
    if pending:
        yield block, pending


def _process_partition(
    reception: BlockHandler, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    settle_worker()
    for block_id, group in groupby(_split_by_block(batches), itemgetter(0)):
        for block, requests in _batch_requests(batch for _, batch in group):
            with np.errstate(over="ignore", invalid="ignore"):
                results = reception(
                    block_id, block, pa.Table.from_batches(requests).combine_chunks()
                )
            yield from results.to_batches(4096)


def cogroup_by_block(
    requests: DataFrame,
    blocks: DataFrame,
    n_blocks: int,
    max_rows_per_task: int,
    reception: BlockHandler,
    output_schema: str,
) -> DataFrame:
    """Apply the ``reception`` handler to the requests for each ``block`` and that block's deserialized ``content``.

    Each request has a ``row_id`` and represents ``n_rows`` rows; a task gets at most about ``max_rows_per_task`` such
    rows. ``requests`` is read twice, so it should be materialized. Blocks without requests are not shuffled.
    """
    spark = requests.sparkSession
    block_loads = requests.groupBy("block").agg(F.sum("n_rows").alias("load"))
    hottest_blocks = (
        block_loads.sort(F.desc("load"), "block").limit(MAX_LISTED_HOSTS).collect()
    )
    block_ids, n_rows = np.array(hottest_blocks, np.int64).reshape(-1, 2).T
    n_replicas = -(
        -n_rows
        // min(
            max(int(n_rows.sum()) // core_count(spark), _MIN_ROWS_PER_TASK),
            max_rows_per_task,
        )
    )
    assignments = zip(block_ids, n_replicas.cumsum() - n_replicas, n_replicas)
    assignments_df = F.broadcast(
        small_frame(
            spark, assignments, "block bigint, first_task bigint, n_copies bigint"
        )
    )

    n_assigned_tasks = int(n_replicas.sum())
    all_assigned = len(hottest_blocks) < MAX_LISTED_HOSTS
    first_task = F.coalesce("first_task", F.col("block") + n_assigned_tasks)
    task_count = F.coalesce("n_copies", F.lit(1))
    salted_requests = requests.join(assignments_df, "block", "left").withColumn(
        "task", first_task + F.pmod(F.xxhash64("row_id"), task_count)
    )
    replicas = blocks.select("block", "content").join(
        assignments_df, "block", "inner" if all_assigned else "left"
    )
    replicas = replicas.withColumn(
        "task", F.explode(F.sequence(first_task, first_task + task_count - 1))
    )
    combined = salted_requests.unionByName(replicas, allowMissingColumns=True).drop(
        "first_task", "n_copies"
    )
    partitioned = dealt(
        combined, F.col("task"), n_assigned_tasks + (0 if all_assigned else n_blocks)
    )
    return partitioned.sortWithinPartitions("block", F.isnull("content")).mapInArrow(
        partial(_process_partition, reception), output_schema
    )

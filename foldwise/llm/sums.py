"""Sum arrays over a DataFrame by computing per-partition sums and merging them with tree aggregation."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Hashable, Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.batches import Batches, map_batches
from foldwise.session import partition_count

FAN_IN = 32

Sums = dict[Hashable, np.ndarray]


def _merge_sums(partials: Iterable[Sums]) -> Sums:
    total: Sums = {}
    for sums in partials:
        for key, values in sums.items():
            total[key] = total[key] + values if key in total else values
    return total


def _merge_serialized_sums(partials: pa.RecordBatch | pa.Table) -> Sums:
    return _merge_sums(
        pickle.loads(serialized.as_buffer()) for serialized in partials["sums"]
    )


def _sum_partition(
    summarise: Callable[[pa.RecordBatch], Sums], batches: Batches
) -> Batches:
    if total := _merge_sums(map(summarise, batches)):
        yield pa.record_batch({"sums": [pickle.dumps(total, pickle.HIGHEST_PROTOCOL)]})


def aggregate_sums(df: DataFrame, summarise: Callable[[pa.RecordBatch], Sums]) -> Sums:
    """Apply ``summarise`` to each batch and sum the results by key in one pass. Only the final total is collected."""
    partials = map_batches(df, partial(_sum_partition, summarise), "sums binary")
    n_partitions = max(partition_count(df), 2)
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        shuffled = partials.withColumn("task", F.spark_partition_id()).repartitionById(
            n_partitions, "task"
        )
        partials = map_batches(
            shuffled.sortWithinPartitions("task"),
            partial(_sum_partition, _merge_serialized_sums),
            "sums binary",
        )
    return _merge_serialized_sums(partials.toArrow())

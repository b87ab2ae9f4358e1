"""Training data, hash-partitioned into shards of dense matrices that stay on the executors.

Training is a sequence of passes. Each pass applies a function of the current weights to every shard and
sums the results in Spark. Only weights and these sums ever leave the executors.

A table has one shard per ``shard_rows`` rows, and sums are reduced pairwise by shard number. Cluster size
only affects the number of shards per task, so results are bitwise identical on any cluster.
"""

from __future__ import annotations

import math
import pickle
import threading
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from foldwise.arrays import (
    serialize_table,
    to_list_array,
    to_matrix,
    to_vector,
    deserialize_table,
)
from foldwise.dataset import DataSet
from foldwise.operators.blocks import DictionaryEncodedMatrix, dictionary_encode_rows
from foldwise.operators.folds import (
    TEST,
    FoldScheme,
    NestedDataSet,
    assign_nested_folds,
)
from foldwise.operators.scaling import Scaling, fit_fold_scalings
from foldwise.session import checkpoint, run_concurrently, core_count
from foldwise.workers import broadcast, settle_worker, ship_package, small_batches

SHARD_ROWS = 1024
MAX_TASK_BYTES = 512 << 20

# Maximum number of partial sums merged per task, or collected when they are large. Must be a power of two.
FAN_IN = 16

# Partial sums known to fit within this total size are collected directly. Each counts as at least _MIN_PARTIAL_BYTES.
MAX_COLLECTED_BYTES = 64 << 20
_MIN_PARTIAL_BYTES = 64 << 10

# Shards per task is rounded up to this many significant bits, so a task's range splits into few complete subtrees.
_RUN_DIGITS = 4

# Features are dictionary-encoded if each distinct value in a shard occurs at least this often on average.
_MIN_USES_OF_A_CODE = 8

Sums = list[np.ndarray]

_PACKED = "shard bigint, content binary"
_PARTIAL = StructType().add("number", LongType()).add("sums", BinaryType())


class Split(NamedTuple):
    """The training rows of one fit: all rows outside outer fold ``fold`` and, if set, inner ``validation_fold``."""

    fold: int
    validation_fold: int | None = None


@dataclass(frozen=True, eq=False)
class Shard:
    """The rows of one shard, deserialized within a task."""

    number: int
    raw_features: np.ndarray
    labels: np.ndarray
    inner_folds: Mapping[int, np.ndarray]
    scalings: Mapping[int, Scaling | None]

    def features(self, fold: int) -> np.ndarray:
        """Return the features of all rows, with the outer fold's scaling applied if it has one."""
        scaling = self.scalings[fold]
        return (
            self.raw_features
            if scaling is None
            else scaling.of_matrix(self.raw_features)
        )

    def rows(self, split: Split) -> tuple[np.ndarray, np.ndarray]:
        """Return the training and validation row indices for a split."""
        fold_ids = self.inner_folds[split.fold]
        is_val = (
            np.zeros(len(fold_ids), bool)
            if split.validation_fold is None
            else fold_ids == split.validation_fold
        )
        return np.flatnonzero((fold_ids != TEST) & ~is_val), np.flatnonzero(is_val)


class MultiShardAggregator(partial):
    """An aggregator that takes an iterator of shards, so it can process several at once. Yields sums per shard."""


def with_size_hint(summarize: partial, n_bytes: int) -> partial:
    """Annotate an aggregator with its output size per shard. Small outputs skip the intermediate merge stages."""
    summarize.n_bytes = n_bytes
    return summarize


def _dictionary_encode(rows: pa.Table) -> pa.Table:
    """Losslessly encode low-cardinality features, such as greyscale pixels, to speed up unpacking on every pass."""
    encoded = dictionary_encode_rows(
        to_matrix(rows["features"], len(rows["features"][0]))
    )
    if (
        encoded is None
        or _MIN_USES_OF_A_CODE * len(encoded.values) > encoded.codes.size
    ):
        return rows
    rows = rows.set_column(0, "features", to_list_array(encoded.codes))
    return rows.replace_schema_metadata({"values": encoded.values.tobytes()})


def _pack_shard(rows: pa.Table) -> pa.Table:
    content = serialize_table(
        _dictionary_encode(
            rows.sort_by("row_id").select(["features", "label", "nesting"])
        )
    )
    return pa.table({"shard": rows["shard"][:1], "content": [content]})


def _unpack(
    batch: pa.RecordBatch, entries: slice, scalings: Mapping[int, Scaling | None]
) -> Iterator[Shard]:
    for shard_id, content in zip(*batch.columns):
        rows = deserialize_table(content.as_buffer())
        features, nesting = (
            to_matrix(rows[name], len(rows[name][0]))
            for name in ("features", "nesting")
        )
        if values := (rows.schema.metadata or {}).get(b"values"):
            features = DictionaryEncodedMatrix(np.frombuffer(values), features)[:]
        labels = to_vector(rows["label"]).astype(np.float64)
        yield Shard(
            shard_id.as_py(),
            features,
            labels,
            dict(zip(scalings, nesting.T[entries])),
            scalings,
        )


def _tree_sum(partials: Iterable[tuple[int, Sums]]) -> list[tuple[int, Sums]]:
    """Reduce partial sums, sorted by shard number, to ``[(first shard number, total)]``, or ``[]`` if there are none.

    They are summed as the leaves of a binary tree, so any subtree can be pre-aggregated elsewhere.
    """
    stack: list[tuple[int, Sums]] = []

    def merge_last_two() -> None:
        (_, right), (shard_id, left) = stack.pop(), stack.pop()
        stack.append((shard_id, [a + b for a, b in zip(left, right)]))

    with np.errstate(all="ignore"):
        for shard_id, sums in partials:
            while (
                len(stack) > 1 and stack[-2][0] ^ stack[-1][0] < stack[-1][0] ^ shard_id
            ):
                merge_last_two()
            stack.append((shard_id, sums))
        while len(stack) > 1:
            merge_last_two()
    return stack


def _serialize_partial(number: int, sums: Sums) -> pa.RecordBatch:
    return pa.record_batch(
        {"number": [number], "sums": [pickle.dumps(sums, pickle.HIGHEST_PROTOCOL)]}
    )


def _add_partials(partials: pa.Table) -> tuple[int, Sums]:
    rows = sorted(
        zip(partials["number"].to_pylist(), partials["sums"]), key=itemgetter(0)
    )
    return _tree_sum(
        (shard_id, pickle.loads(blob.as_buffer())) for shard_id, blob in rows
    )[0]


def _iter_shard_sums(
    summarize: Callable[[Shard], Sums] | MultiShardAggregator, shards: Iterator[Shard]
) -> Iterator[tuple[int, Sums]]:
    pending_ids = deque()

    def track_shards() -> Iterator[Shard]:
        for shard in shards:
            pending_ids.append(shard.number)
            yield shard

    for sums in (
        summarize(track_shards())
        if isinstance(summarize, MultiShardAggregator)
        else map(summarize, track_shards())
    ):
        yield pending_ids.popleft(), sums


def _shards_per_task(n_shards: int, n_cores: int, max_per_task: int) -> int:
    """Choose the shards per task so that all cores get equally many tasks. One extra task would double the pass time.

    Small counts are rounded up to a power of two, so each task emits one sum and small tables skip a merge stage.
    """
    per_task = math.ceil(
        n_shards / (n_cores * math.ceil(n_shards / (n_cores * max(max_per_task, 1))))
    )
    n_bits = (per_task - 1).bit_length()
    alignment = 1 << (n_bits if n_bits <= _RUN_DIGITS else n_bits - _RUN_DIGITS)
    return math.ceil(per_task / alignment) * alignment


def _find_subtree_start(per_task: int, number: int) -> int:
    """Return the first leaf of the largest subtree that contains the shard and fits within its task's shard range."""
    task_start = number - number % per_task
    size = 1 << per_task.bit_length()
    while not task_start <= number - number % size <= task_start + per_task - size:
        size //= 2
    return number - number % size


def _sum_shards(
    summarize: Callable[[Shard], Sums] | MultiShardAggregator,
    unpack: Callable,
    per_task: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    settle_worker()
    shard_sums = _iter_shard_sums(
        summarize, (shard for batch in batches for shard in unpack(batch))
    )
    for _, leaves in groupby(
        shard_sums, lambda leaf: _find_subtree_start(per_task, leaf[0])
    ):
        yield _serialize_partial(*_tree_sum(leaves)[0])


def _merge_partial_group(partials: pa.Table) -> pa.Table:
    return pa.Table.from_batches([_serialize_partial(*_add_partials(partials))])


def _count_fold_rows(n_inner_folds: int, shard: Shard) -> Sums:
    return [
        np.bincount(fold_ids - TEST, minlength=n_inner_folds + 1)
        for fold_ids in shard.inner_folds.values()
    ]


class _StoredShards:
    """The serialized shards of a dataset, shared by all its learners and cached while any of them holds a reference.

    Rows are hash-partitioned by ID to avoid skew. Each task processes a contiguous range of shards and emits one
    sum per complete subtree. Shards are checkpointed, so losing an executor only requires a re-read.
    """

    def __init__(self, data: NestedDataSet, shard_rows: int):
        self.n_shards = math.ceil(data.n_rows / shard_rows)
        max_per_task = MAX_TASK_BYTES // (8 * data.width * shard_rows)
        self.per_task = _shards_per_task(
            self.n_shards, core_count(data.spark), max_per_task
        )
        self._users, self._lock = 0, threading.Lock()

        ship_package(data.spark)
        shard_id = F.pmod(F.xxhash64("row_id"), F.lit(self.n_shards))
        task_id = F.call_function("div", shard_id, F.lit(self.per_task)).cast("int")
        df = data.rows.select(
            "row_id",
            "features",
            "label",
            "nesting",
            shard_id.alias("shard"),
            task_id.alias("task"),
        )
        by_shard = df.repartitionById(
            math.ceil(self.n_shards / self.per_task), "task"
        ).groupBy("task", "shard")
        self.rows = checkpoint(by_shard.applyInArrow(_pack_shard, _PACKED))

    def hold(self) -> None:
        with self._lock:
            self._users += 1
            if self._users == 1:
                self.rows.persist()

    def release(self) -> None:
        with self._lock:
            self._users -= 1
            if not self._users:
                self.rows.unpersist()


class ShardedTable:
    """A dataset with a ``fold`` column, sharded and cached for the duration of a ``with`` block.

    All fits share one copy of the rows. Each of ``folds`` gets its own ``inner`` folds and, if ``scale``
    selects a type of standard deviation, its own feature scaling.
    """

    def __init__(
        self,
        data: DataSet,
        folds: Sequence[int],
        inner: FoldScheme | None = None,
        scale: int | None = None,
        shard_rows: int = SHARD_ROWS,
    ):
        if not data.n_rows:
            raise ValueError(f"'{data.name}' has no rows to learn from")
        self.data = data = assign_nested_folds(data, folds, [inner])
        self.spark = data.spark
        self.width = data.width
        self.n_classes = data.n_classes
        setup_jobs = [
            partial(fit_fold_scalings, data, folds, scale),
            partial(
                data.once,
                ("shards", shard_rows),
                partial(_StoredShards, data, shard_rows),
            ),
        ]
        self.scalings, self._shards = run_concurrently(self.spark, setup_jobs)
        self._unpack = partial(
            _unpack, entries=data.entries(inner), scalings=self.scalings
        )
        self.n_shards = self._shards.n_shards
        self.fingerprint = (data.fingerprint, inner, scale)
        self._sizes = dict(
            zip(folds, self.sum(partial(_count_fold_rows, inner.k if inner else 1)))
        )

    def __enter__(self) -> ShardedTable:
        self._shards.hold()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._shards.release()

    def sizes(self, split: Split) -> tuple[int, int]:
        """Return the training and validation row counts for a split."""
        n_test, *inner_counts = self._sizes[split.fold].tolist()
        if split.validation_fold in (None, TEST):
            return sum(inner_counts), n_test if split.validation_fold == TEST else 0
        return (
            sum(inner_counts) - inner_counts[split.validation_fold],
            inner_counts[split.validation_fold],
        )

    def sum(self, summarize: Callable[[Shard], Sums] | MultiShardAggregator) -> Sums:
        """Run one pass: apply ``summarize`` to each shard and sum the results element-wise by tree aggregation."""
        per_task = self._shards.per_task
        max_partials = 2 * _RUN_DIGITS * math.ceil(self.n_shards / per_task)
        max_bytes = max_partials * max(
            getattr(summarize, "n_bytes", math.inf), _MIN_PARTIAL_BYTES
        )
        task_fn = partial(_sum_shards, summarize, self._unpack, per_task)
        with broadcast(self.spark, task_fn) as broadcast_fn, small_batches(self.spark):
            partials = self._shards.rows.mapInArrow(
                lambda batches: broadcast_fn.value(batches), _PARTIAL
            )
            group_size = per_task & -per_task
            while (
                max_bytes > MAX_COLLECTED_BYTES and self.n_shards > group_size * FAN_IN
            ):
                group_size *= FAN_IN
                group = F.call_function("div", F.col("number"), F.lit(group_size)).cast(
                    "int"
                )
                repartitioned = partials.withColumn("group", group).repartitionById(
                    math.ceil(self.n_shards / group_size), "group"
                )
                partials = repartitioned.groupBy("group").applyInArrow(
                    _merge_partial_group, _PARTIAL
                )
            return _add_partials(partials.toArrow())[1]

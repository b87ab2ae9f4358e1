"""Utilities for shipping code and broadcasting values to Python workers, and for limiting their memory use."""

from __future__ import annotations

import gc
import io
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

from foldwise.session import hadoop_path, get_checkpoint_dir

T = TypeVar("T")

BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors, once per application, so it need not be installed there.

    If the package was imported from an archive, it has already been distributed through ``--py-files``.
    """
    package_dir = Path(__file__).parent
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        fs, path = hadoop_path(
            spark,
            f"{get_checkpoint_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip",
        )
        stream = fs.create(path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(fs.makeQualified(path).toUri().toString())
        _shipped_contexts.add(spark.sparkContext)


@contextmanager
def broadcast(spark: SparkSession, value: T) -> Iterator[Broadcast[T]]:
    """Broadcast a value of bounded size, and destroy the broadcast variable on exit."""
    ship_package(spark)
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``BATCH_BYTES`` for jobs submitted from this thread.

    A worker holds two batches at once, and Spark's default limit is 64 MB. A session-level setting takes precedence.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES_CONFIG_KEY)
    sc.setLocalProperty(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    try:
        yield
    finally:
        sc.setLocalProperty(_BATCH_BYTES_CONFIG_KEY, previous_limit)


def release_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy use separate pools, so a worker would retain both peaks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def settle_worker() -> None:
    """Exempt a worker's imported modules from garbage collection. Subsequent calls are no-ops.

    Spark runs a full collection after every task. Traversing NumPy, Arrow and pandas objects each time takes
    longer than a whole training pass over a small shard.
    """
    gc.freeze()

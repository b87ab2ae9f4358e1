"""SparkSession setup and cluster utilities shared by all jobs."""

from __future__ import annotations

import ctypes
import socket
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from numpy.linalg import lapack_lite
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BYTES_PER_PARTITION = 64 << 20

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Over TCP every Python task waits about 40 ms for an ACK, which is half the duration of a small training pass.
# Clusters can also enable this if their container directory paths fit the Unix socket path length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(hasattr(socket, "AF_UNIX")).lower()
}


def build_session(
    app_name: str = "foldwise",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended config. The library also works with any other session."""
    use_one_blas_thread()
    defaults = DEFAULT_SETTINGS | (
        LOCAL_SETTINGS if (master or "").startswith("local") else {}
    )
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="foldwise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently (its default parallelism)."""
    return spark.sparkContext.defaultParallelism


def _stored_bytes(spark: SparkSession, source: JavaObject) -> int:
    """Return a plan leaf's input size in bytes. Checkpoints are measured on disk, as their stats are inherited estimates."""
    if source.nodeName() != "LogicalRDD":
        return int(str(source.stats().sizeInBytes()))
    checkpoint_file = source.rdd().getCheckpointFile()
    if checkpoint_file.isEmpty():
        return 0
    fs, path = hadoop_path(spark, checkpoint_file.get())
    return fs.getContentSummary(path).getLength()


def partition_count(frame: DataFrame, expansion_factor: int = 1) -> int:
    """Return the number of shuffle partitions to use ahead of a compute-heavy stage.

    The count scales with input size to keep the data per task bounded. There is at least one partition per core,
    since adaptive query execution would leave cores idle on a small table. ``expansion_factor`` is the ratio of
    the data's size during that stage to its stored size.
    """
    spark = frame.sparkSession
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(_stored_bytes(spark, leaves.apply(i)) for i in range(leaves.size()))
    return max(expansion_factor * n_bytes // BYTES_PER_PARTITION, core_count(spark))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition by ``row_id`` to balance rows across the cluster, even if the input files are few or skewed."""
    return rows.repartition(partition_count(rows), "row_id")


def use_one_blas_thread() -> None:
    """Limit OpenBLAS to one thread in this process. Call once at startup; a no-op with any other BLAS.

    Training loops multiply small matrices between passes. OpenBLAS threads busy-wait after each multiplication,
    and with several concurrent loops this uses more CPU time than the training itself.
    """
    getattr(
        ctypes.CDLL(lapack_lite.__file__),
        "scipy_openblas_set_num_threads64_",
        lambda n_threads: None,
    )(1)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]], at_once: int = 8
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def small_frame(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    """Create a DataFrame from driver-side settings, scores or weights, whose size is independent of the input data."""
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)
    column_values = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(column_values, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), schema
    )

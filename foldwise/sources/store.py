"""Storage for job output tables.

Every write is a plain Parquet write to a new ``commit=...`` folder of its table, and becomes visible only
once Spark adds the ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a table stays readable
if a job is interrupted. Each table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.session import run_concurrently, hadoop_path, get_checkpoint_dir

# Compact an upserted table once a read must merge this many commits and the incremental commits together are
# at least as large as the base commit. A row is therefore rewritten only when the table doubles in size.
COMPACT_AFTER = 16


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths in a folder that match a glob, on any file system Spark supports."""
    escaped_folder = "".join(
        f"\\{character}" if character in "*?[]{}\\" else character
        for character in folder
    )
    fs, glob = hadoop_path(spark, f"{escaped_folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob) or ()]


@dataclass(frozen=True, order=True)
class Commit:
    """A single write: either a full snapshot or an increment that is read together with earlier commits."""

    number: int
    is_whole: bool
    batch: int | None = None

    @property
    def folder(self) -> str:
        suffix = "" if self.batch is None else f"_{self.batch}"
        return (
            f"commit={self.number:06d}_{'whole' if self.is_whole else 'part'}{suffix}"
        )

    @classmethod
    def from_path(cls, path: str) -> Commit:
        number, kind, *batch_suffix = (
            path.rpartition("/commit=")[2].partition("/")[0].split("_")
        )
        return cls(
            int(number), kind == "whole", int(batch_suffix[0]) if batch_suffix else None
        )


class StoredTable:
    """A Parquet table with atomic replace and append operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def commits(self) -> list[Commit]:
        """Return the successful commits, oldest first."""
        return sorted(
            map(
                Commit.from_path, list_paths(self.spark, self.path, "commit=*/_SUCCESS")
            )
        )

    def exists(self) -> bool:
        return bool(self.commits())

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, if any."""
        return max(
            (commit.batch for commit in self.commits() if commit.batch is not None),
            default=None,
        )

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows. If a schema is given, a table with no commits reads as empty."""
        folders = [f"{self.path}/{commit.folder}" for commit in self._current()]
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", self.path)
        df = (
            (reader if schema is None else reader.schema(schema))
            .parquet(*folders)
            .drop("commit")
        )
        return df.select(schema.names) if isinstance(schema, StructType) else df

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        self._write(df, True, None, partition_by)
        return self.read(df.schema)

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows. Batch IDs increase monotonically, so a batch replayed after a restart is skipped."""
        if not self._holds(batch_id):
            self._write(df, False, batch_id, partition_by)

    def without_stored(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in the table."""
        if not self.exists():
            return df
        existing_keys = self.read(df.select(*keys).schema).distinct()
        return df.join(existing_keys, list(keys), "left_anti").select(df.columns)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose keys are not yet in the table."""
        self.append(self.without_stored(df, keys))

    def _holds(self, batch_id: int | None) -> bool:
        last_batch_id = None if batch_id is None else self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def _current(self) -> list[Commit]:
        commits = self.commits()
        return commits[
            max(
                (index for index, commit in enumerate(commits) if commit.is_whole),
                default=0,
            ) :
        ]

    def _write(
        self,
        df: DataFrame,
        is_snapshot: bool,
        batch_id: int | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        started_commits = map(
            Commit.from_path, list_paths(self.spark, self.path, "commit=*")
        )
        commit = Commit(
            max((previous.number for previous in started_commits), default=-1) + 1,
            is_snapshot,
            batch_id,
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            f"{self.path}/{commit.folder}", partitionBy=list(partition_by) or None
        )


class MergedTable(StoredTable):
    """A keyed merge-on-read table whose upsert cost is proportional to the size of the change.

    Changes are appended as they arrive, and ``merge`` reduces them to one row per key at read time.
    ``merge`` must preserve the schema and must not depend on how rows are grouped into batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self.merge = merge

    def read(
        self,
        schema: StructType | str | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read and merge the current rows. If given, ``key_filter`` restricts the keys before merging."""
        df = super().read(schema)
        return self.merge(key_filter(df) if key_filter else df)

    def upsert(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a batch of changes, skipping it if it is already committed."""
        if self._holds(batch_id):
            return
        commits = self._current()
        if len(commits) < COMPACT_AFTER or sum(
            map(self._size, commits[1:])
        ) < self._size(commits[0]):
            self._write(self.merge(changes), False, batch_id)
        else:
            self._write(
                self.merge(super().read(changes.schema).unionByName(changes)),
                True,
                batch_id,
            )

    def _size(self, commit: Commit) -> int:
        fs, path = hadoop_path(self.spark, f"{self.path}/{commit.folder}")
        return fs.getContentSummary(path).getLength()


class Outputs:
    """A folder of stored tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @classmethod
    def of_job(cls, spark: SparkSession, job: str, output_dir: str | None) -> Outputs:
        """Return the job's folder under ``output_dir``, which defaults to a new path in the checkpoint directory."""
        return cls(
            spark,
            output_dir or f"{get_checkpoint_dir(spark)}/foldwise-{uuid.uuid4().hex}",
        ).within(job)

    def within(self, name: str) -> Outputs:
        return Outputs(self.spark, f"{self.path}/{name}")

    def new_path(self, name: str) -> str:
        """Return a unique path for files that are not tables."""
        return f"{self.path}/{name}-{uuid.uuid4().hex}"

    def table_names(self) -> set[str]:
        """Return the names of the tables in this folder that have a successful commit."""
        return {
            path.split("/")[-3]
            for path in list_paths(self.spark, self.path, "*/commit=*/_SUCCESS")
        }

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}")

    def merged_table(
        self, name: str, merge: Callable[[DataFrame], DataFrame]
    ) -> MergedTable:
        return MergedTable(self.spark, f"{self.path}/{name}", merge)

    def report(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several small tables, such as scores and weights, writing each as a single file."""
        writes = [
            partial(self.table(name).replace, df.coalesce(1))
            for name, df in tables.items()
        ]
        run_concurrently(self.spark, writes)

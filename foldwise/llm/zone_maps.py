"""Labelled vectors stored in Parquet as sorted blocks, each with a zone map of min/max statistics.

Each block is one table row, so zone maps can be scanned without reading any vectors. Interval arithmetic on a zone map
bounds the inner product with any vector in the block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import serialize_table, to_vector, deserialize_table
from foldwise.functions.numeric import constant_array
from foldwise.llm.batches import Batches, map_batches, sizes_to_offsets
from foldwise.llm.frames import materialize
from foldwise.llm.products import OVERFLOW, iter_vector_groups
from foldwise.session import partition_count

ZONE_MAP_COLUMNS = ["low", "high", "least_label", "greatest_label"]
BLOCK_KEY = ["file", "first_row"]

_BLOCK_SCHEMA = (
    "file int, first_row long, n_rows long, low array<double>, high array<double>, least_label long, "
    "greatest_label long, content binary"
)
_ROUNDING_TOLERANCE = 1e-9


class ZoneMap(NamedTuple):
    """The bounding box of a block's vectors and the range of its labels."""

    low: np.ndarray
    high: np.ndarray
    least_label: int
    greatest_label: int

    def score_bounds(
        self, vectors: np.ndarray, abs_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's lower and upper score bounds over the box. ``abs_vectors`` is ``abs(vectors)``."""
        with np.errstate(over="ignore", invalid="ignore"):
            mid = (self.high + self.low) / 2
            half_span = (self.high - self.low) / 2
            centre = vectors @ mid
            radius = abs_vectors @ (
                half_span + _ROUNDING_TOLERANCE * (half_span + np.abs(mid))
            )
            lower = np.fmax(centre - radius, -OVERFLOW)
            upper = np.fmin(centre + radius, OVERFLOW)
        return np.minimum(lower, OVERFLOW), np.maximum(upper, -OVERFLOW)


def iter_zone_maps(blocks: pa.Table) -> Iterator[ZoneMap]:
    """Yield the zone map of each block."""
    for low, high, min_label, max_label in zip(
        *blocks.select(ZONE_MAP_COLUMNS).columns
    ):
        yield ZoneMap(
            to_vector(low.values),
            to_vector(high.values),
            min_label.as_py(),
            max_label.as_py(),
        )


def iter_block_rows(blocks: pa.Table) -> Iterator[pa.Table]:
    """Yield the deserialized rows of each block as an Arrow table."""
    return (deserialize_table(content.as_buffer()) for content in blocks["content"])


def _rebatch(batches: Batches, batch_size: int) -> Batches:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        remainder_start = len(rows) // batch_size * batch_size
        yield from (
            rows[start : start + batch_size]
            for start in range(0, remainder_start, batch_size)
        )
        pending = [rows[remainder_start:]]
    yield from filter(len, pending)


def _pack_blocks(block_rows: int, batches: Batches) -> Batches:
    first_row = 0
    for batch in _rebatch(batches, block_rows):
        for group in iter_vector_groups(batch["embedding"]):
            rows = pa.table(batch.take(group.rows))
            labels = to_vector(rows["label"])
            matrix = group.matrix.astype(np.float64)
            zone_map = ZoneMap(
                matrix.min(axis=0), matrix.max(axis=0), labels.min(), labels.max()
            )
            metadata = {
                "first_row": first_row,
                "n_rows": len(rows),
                **zone_map._asdict(),
            }
            content = serialize_table(rows.drop_columns("file"))
            yield pa.RecordBatch.from_pylist(
                [{"file": batch["file"][0], **metadata, "content": content}]
            )
            first_row += len(rows)


@dataclass(frozen=True, eq=False)
class BlockTable:
    """Stored blocks, keyed by ``file`` and ``first_row`` within it. ``offsets`` holds each file's global row offset."""

    blocks: DataFrame
    offsets: np.ndarray
    widest: int

    @classmethod
    def write(
        cls, df: DataFrame, sort_cols: Sequence[str], block_rows: int
    ) -> BlockTable:
        """Sort rows with ``vec_id``, a long ``label``, ``embedding`` and ``position``, and write them as blocks.

        ``vec_id`` breaks ties, so a large group of rows with equal sort keys is spread across files to avoid skew.
        """
        sort_keys = [F.size("embedding"), *sort_cols, "vec_id"]
        sorted_df = df.repartitionByRange(
            partition_count(df), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        with_file_df = sorted_df.drop("position").withColumn(
            "file", F.spark_partition_id()
        )
        blocks_df = materialize(
            map_batches(with_file_df, partial(_pack_blocks, block_rows), _BLOCK_SCHEMA)
        )
        file_stats = (
            blocks_df.groupBy("file")
            .agg(F.sum("n_rows"), F.max(F.size("low")))
            .collect()
        )
        file_ids, row_counts, widths = np.array(file_stats, np.int64).reshape(-1, 3).T
        offsets = sizes_to_offsets(np.bincount(file_ids, row_counts).astype(np.int64))
        return cls(blocks_df, offsets, int(widths.max(initial=1)))

    @property
    def n_rows(self) -> int:
        return int(self.offsets[-1])

    def stretches(self, size: int) -> tuple[Column, int]:
        """Bucket sorted blocks into ranges of about ``size`` rows. Return the range ID column and the range count."""
        row_offset = F.get(
            constant_array(self.offsets, "bigint"), F.col("file")
        ) + F.col("first_row")
        return F.call_function("div", row_offset, F.lit(size)).cast("int"), max(
            math.ceil(self.n_rows / size), 1
        )

    def read(self, block_keys_df: DataFrame) -> DataFrame:
        """Join materialized block keys to their blocks. Files without a match are pruned using Parquet statistics."""
        file_ids = ", ".join(
            str(row.file) for row in block_keys_df.select("file").distinct().collect()
        )
        return block_keys_df.join(
            self.blocks.filter(f"file IN ({file_ids or -1})"), BLOCK_KEY
        )

"""Schemas and transformations for neighbour joins, from normalizing input points to ranking matches.

These steps are shared by the exact and approximate joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.arrays import from_blobs, serialize_table, to_blobs, to_matrix, to_vector
from foldwise.functions.numeric import constant_array
from foldwise.operators.cells import Cells
from foldwise.session import checkpoint, core_count, partition_count
from foldwise.workers import settle_worker

# Query columns in the result, and the subset that the result is partitioned by.
QUERY_COLUMNS = ["search", "row_id", "part", "label"]
QUERY_KEY = ["row_id", "search", "part"]

POINT_SCHEMA = "row_id bigint, label double, roles array<struct<search: int, part: int, is_candidate: boolean>>"
MATCHES_FIELD = "found array<struct<role: int, distance: double, neighbor_id: bigint, neighbor_label: double>>"
POINT_MATCHES_SCHEMA = f"{POINT_SCHEMA}, {MATCHES_FIELD}"
BLOCK_SCHEMA = "block bigint, cell int, content binary"

_ASSIGNED_POINT_SCHEMA = f"{POINT_SCHEMA}, space int, is_query boolean, is_candidate boolean, cell int, vector binary"
_MAX_PARTITIONS = 1 << 18
_VALUES_PER_BATCH = 1 << 19
# Approximate ratio of a match's memory use during a sort to its size in a stored array.
_SORT_GROWTH = 4


def with_roles(points: DataFrame) -> DataFrame:
    """Normalize points to a common schema. Rows are compared only within their ``space``, which has its own cells."""
    defaults = {
        "search": F.lit(0),
        "is_query": F.lit(True),
        "is_candidate": F.lit(True),
        "label": F.lit(None),
    }
    points = points.withColumns(
        {name: value for name, value in defaults.items() if name not in points.columns}
    )
    if "roles" not in points.columns:
        role = "struct(int(search) AS search, int(part) AS part, is_candidate)"
        points = points.withColumn("roles", F.array(F.expr(role)))
    is_candidate = "array_contains(roles.is_candidate, true) AS is_candidate"
    return points.selectExpr(
        "bigint(row_id)",
        "double(label)",
        "roles",
        "int(search) AS space",
        "is_query",
        is_candidate,
        "features",
    )


def place(
    points: DataFrame, width: int, cells: Broadcast[dict[int, Cells]]
) -> DataFrame:
    """Assign each point to a cell, and serialize its features so they are shuffled as a single binary value."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        batch_size = max(_VALUES_PER_BATCH // width, 1)
        for batch in (
            rows[start : start + batch_size]
            for rows in batches
            for start in range(0, len(rows), batch_size)
        ):
            spaces = to_vector(batch["space"])
            vectors = to_matrix(batch["features"], width)
            cell_ids = np.empty(len(batch), np.int32)
            for space in np.unique(spaces):
                cell_ids[spaces == space] = cells.value[space].home(
                    vectors[spaces == space]
                )
            assigned = batch.drop_columns("features").append_column(
                "cell", pa.array(cell_ids)
            )
            yield assigned.append_column("vector", to_blobs(vectors))

    return checkpoint(points.mapInArrow(assign_cells, _ASSIGNED_POINT_SCHEMA))


def count_rows_per_cell(rows: DataFrame, n_cells: int, *conditions: str) -> np.ndarray:
    """For each condition, count the matching rows in each cell."""
    cell_counts = np.zeros((n_cells, len(conditions)), np.int64)
    for cell, *counts in (
        rows.groupBy("cell")
        .agg(*[F.count_if(F.expr(expr)) for expr in conditions])
        .collect()
    ):
        cell_counts[cell] = counts
    return cell_counts.T


def of_cell(values: np.ndarray) -> Column:
    """Look up each row's ``cell`` in an integer array indexed by cell id."""
    return F.get(constant_array(values, "bigint"), F.col("cell"))


def drop_excess_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the k lowest ids among rows with the same vector and roles, since the rest can never be selected.

    Spark applies this limit within each task before the shuffle, so large groups of duplicates do not cause skew.
    """
    window = Window.partitionBy(
        F.xxhash64("vector"), "cell", "roles", "vector"
    ).orderBy("row_id")
    return (
        candidates.withColumn("_copy", F.row_number().over(window))
        .filter(F.col("_copy") <= k)
        .drop("_copy")
    )


def dealt(rows: DataFrame, number: Column, count: int) -> DataFrame:
    """Partition expensive work units round-robin by ``number``. Hash partitioning would distribute them unevenly."""
    n_partitions = min(
        max(count, 1),
        max(4 * core_count(rows.sparkSession), count // 8),
        _MAX_PARTITIONS,
    )
    return rows.withColumn("slot", (number % n_partitions).cast("int")).repartitionById(
        n_partitions, "slot"
    )


def sort_by_id(rows: pa.Table) -> pa.Table:
    """Sort by ``row_id``. Vectors are written directly to their sorted positions, as Arrow would copy them twice."""
    order = np.argsort(to_vector(rows["row_id"]), kind="stable")
    positions = np.argsort(order)
    vectors = np.empty((len(rows), rows["vector"][0].as_buffer().size // 8))
    for batch in rows.select(["vector"]).to_batches():
        vectors[positions[: len(batch)]] = from_blobs(
            pa.chunked_array(batch.columns), vectors.shape[1]
        )
        positions = positions[len(batch) :]
    return (
        rows.select(["row_id", "label", "roles"])
        .take(order)
        .append_column("vector", to_blobs(vectors))
    )


def _pack_block(rows: pa.Table) -> pa.Table:
    return pa.table(
        {
            "block": rows["block"][:1],
            "cell": rows["cell"][:1],
            "content": [serialize_table(sort_by_id(rows))],
        }
    )


def pack_blocks(
    candidates: DataFrame,
    n_blocks: int,
    pack: Callable = _pack_block,
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``pack`` to each ``block`` and checkpoint the result.

    By default each block becomes one row, whose ``content`` holds the serialized candidates sorted by ``row_id``.
    """
    grouped = dealt(candidates, F.col("block"), n_blocks).groupBy("slot", "block")
    return checkpoint(grouped.applyInArrow(pack, schema))


def ranked(matches: DataFrame, k: int) -> DataFrame:
    """Return the top k matches for each query and role. A query with no matches still produces one row.

    Matches are shuffled before their arrays are exploded, into partitions small enough to sort in memory.
    """
    partitioned = matches.repartition(partition_count(matches, _SORT_GROWTH), "row_id")
    by_role = partitioned.select(
        "row_id", "label", "found", F.posexplode("roles").alias("place", "own")
    )
    role_matches = F.filter("found", lambda match: match["role"] == F.col("place"))
    window = Window.partitionBy(*QUERY_KEY).orderBy(
        F.asc_nulls_last("distance"), "neighbor_id"
    )
    rank = F.col("neighbor_rank")
    return (
        by_role.select(
            "own.search", "row_id", "own.part", "label", F.inline_outer(role_matches)
        )
        .drop("role")
        .withColumn("neighbor_rank", F.row_number().over(window))
        .filter((rank <= k) & (F.col("neighbor_id").isNotNull() | (rank == 1)))
    )

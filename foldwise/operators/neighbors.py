"""Exact k-nearest-neighbour join. See :mod:`foldwise.operators.neighbor_index` for the approximate join.

Candidates are partitioned by feature-space cell and packed into compressed blocks, and queries are grouped into
large tiles. Each query first searches its home cell, which gives an upper bound on the distance to its k-th neighbour
(following Lu, Shen, Chen and Ooi, VLDB 2012). A tile then receives only the blocks within those bounds. Blocks are
grouped into lanes, so a query is shuffled once per lane rather than once per cell searched. Each task spills its
blocks to disk and processes its queries in batches. It holds at most one query batch and one block in memory, and emits
at most k matches per query, regardless of data size or skew.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import serialize_table, to_vector, deserialize_table
from foldwise.dataset import DataSet
from foldwise.operators.blocks import prepare_block
from foldwise.operators.cells import OVERGROWN, Cells, plan_cells
from foldwise.operators.neighbor_index import NeighborIndex
from foldwise.operators.points import (
    MATCHES_FIELD,
    POINT_MATCHES_SCHEMA,
    POINT_SCHEMA,
    count_rows_per_cell,
    dealt,
    sort_by_id,
    of_cell,
    pack_blocks,
    place,
    ranked,
    with_roles,
    drop_excess_duplicates,
)
from foldwise.operators.tiles import QUERY_BATCH_SIZE, Searcher
from foldwise.session import checkpoint, core_count
from foldwise.workers import broadcast, release_memory, settle_worker, small_batches

MAX_BLOCK_BYTES = 96 << 20
MAX_BLOCK_ROWS = 1 << 20
# Blocks are replicated once per tile, so larger tiles reduce shuffle volume.
MAX_TILE_BYTES = 256 << 20
# A task reads one tile and at most one lane of packed blocks.
MAX_LANE_BYTES = 512 << 20
BLOCKS_PER_LANE = 512
ROWS_PER_CELL = 1024

# Approximate memory budget for one batch of queries and its matches.
PORTION_BYTES = 24 << 20

# Spark passes thousands of rows to a task at a time, so each block is split into many small rows.
PIECE_BYTES = 1024

# The exact join deserializes a block for each query batch that searches it, so it uses smaller blocks than an index.
_EXACT_BLOCK_BYTES = 32 << 20
_EXACT_CELL_ROWS = 8192

_MIN_QUERIES_PER_TILE = 256
_MAX_QUERIES_PER_TILE = 1 << 18
_BYTES_PER_FIND = 64
_ANSWERS_PER_BATCH = 1024

_FOUND_AT_HOME = (
    f"{POINT_SCHEMA}, space int, cell int, tile bigint, {MATCHES_FIELD}, vector binary, limits array<double>, n_visits bigint, "
    "lanes array<bigint>, wanted array<bigint>"
)
_PIECES = "block bigint, cell int, piece int, content binary"
_ASKING = ["row_id", "label", "roles", "space", "cell", "vector"]


@dataclass(frozen=True, eq=False)
class _Tiling:
    """Assigns queries, ordered by cell, to tiles of ``size`` rows. Large cells are hash-partitioned across tiles."""

    firsts: np.ndarray
    n_queries: np.ndarray
    size: int

    @classmethod
    def of(
        cls, cells_by_space: dict[int, Cells], n_queries: np.ndarray, size: int
    ) -> _Tiling:
        offsets, start = np.zeros_like(n_queries), 0
        for cells in cells_by_space.values():
            cell_range = slice(cells.first, cells.first + len(cells.pivots))
            offsets[cell_range] = (
                start + n_queries[cell_range].cumsum() - n_queries[cell_range]
            )
            start += -(-n_queries[cell_range].sum() // size) * size
        return cls(offsets, n_queries, size)

    @property
    def n_tiles(self) -> int:
        return max(int(-(-(self.firsts[-1] + self.n_queries[-1]) // self.size)), 1)

    def of_query(self) -> Column:
        position = of_cell(self.firsts) + F.pmod(
            F.xxhash64("row_id"), of_cell(self.n_queries)
        )
        return F.call_function("div", position, F.lit(self.size))

    def of_cell(self) -> Column:
        first_tile = self.firsts // self.size
        last_tile = (self.firsts + self.n_queries - 1) // self.size
        return F.when(
            of_cell(self.n_queries) > 0,
            F.sequence(of_cell(first_tile), of_cell(last_tile)),
        )


def _pack_block(rows: pa.Table) -> pa.Table:
    content = serialize_table(prepare_block(sort_by_id(rows)))
    release_memory()
    chunks = [
        content[start : start + PIECE_BYTES]
        for start in range(0, len(content), PIECE_BYTES)
    ]
    keys = {name: pa.repeat(rows[name][0], len(chunks)) for name in ("block", "cell")}
    return pa.table(
        {**keys, "piece": np.arange(len(chunks), dtype=np.int32), "content": chunks}
    )


def _build_blocks(
    placed: DataFrame, n_candidates: np.ndarray, max_rows: int, k: int
) -> tuple[DataFrame, np.ndarray]:
    """Pack candidates into blocks of at most about ``max_rows``. Return the blocks and each cell's first block id."""
    candidates = placed.filter("is_candidate").select(
        "row_id", "label", "roles", "cell", "vector"
    )
    if n_candidates.max() > max_rows:
        is_oversized = of_cell(n_candidates) > max_rows
        deduplicated = checkpoint(
            drop_excess_duplicates(candidates.filter(is_oversized), k)
        )
        candidates = candidates.filter(~is_oversized).unionByName(deduplicated)
        (n_candidates,) = count_rows_per_cell(candidates, len(n_candidates), "true")
    blocks_per_cell = -(-n_candidates // max_rows)
    offsets = np.append(0, blocks_per_cell.cumsum())
    block_id = of_cell(offsets) + F.pmod(
        F.xxhash64("row_id"), of_cell(np.maximum(blocks_per_cell, 1))
    )
    return (
        pack_blocks(
            candidates.withColumn("block", block_id),
            int(offsets[-1]),
            _pack_block,
            _PIECES,
        ),
        offsets,
    )


def _blocks_per_lane(blocks: DataFrame, n_blocks: int) -> int:
    """Return a block count that gives balanced lanes within ``MAX_LANE_BYTES``, whatever the compression ratio."""
    max_bytes = (
        blocks.groupBy("block")
        .agg(F.sum(F.length("content")).alias("size"))
        .agg(F.max("size"))
        .first()[0]
        or 1
    )
    n_lanes = -(-n_blocks // max(min(MAX_LANE_BYTES // max_bytes, BLOCKS_PER_LANE), 1))
    return max(-(-n_blocks // max(n_lanes, 1)), 1)


def _split_by_task_and_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Split sorted batches at each task or block boundary. Query rows get block id -1."""
    for batch in batches:
        keys = np.stack(
            [to_vector(batch["task"]), to_vector(batch["block"].fill_null(-1))]
        )
        starts = np.flatnonzero(np.diff(keys, prepend=-2).any(axis=0)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield *keys[:, start].tolist(), batch[start:end]


def _drain_batches(buffer: list[pa.RecordBatch]) -> pa.Table:
    """Combine buffered batches into one table and clear the buffer, so the rows are not held in memory twice."""
    table = pa.Table.from_batches(buffer).combine_chunks(pa.system_memory_pool())
    buffer.clear()
    return table


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, n_buffered = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch[: size - n_buffered])
            batch = batch[len(buffer[-1]) :]
            n_buffered = n_buffered + len(buffer[-1])
            if n_buffered == size:
                yield _drain_batches(buffer)
                n_buffered = 0
    if buffer:
        yield _drain_batches(buffer)


class _BlockSpillFile:
    """On-disk store for one task's serialized blocks, indexed by block id."""

    def __init__(self, file: BinaryIO):
        self._file, self._places = file, {}

    def keep_blocks(
        self, segments: Iterable[tuple[int, int, pa.RecordBatch]]
    ) -> Iterator[pa.RecordBatch]:
        """Spill block chunks to disk and yield the query batches. The chunks must precede the queries."""
        for _, block_id, batch in segments:
            if block_id < 0:
                yield batch
            else:
                offset, length = self._places.get(block_id, (self._file.tell(), 0))
                self._places[block_id] = offset, length + self._file.write(
                    b"".join(batch["content"].to_pylist())
                )

    def block(self, number: int) -> pa.Table | None:
        if number not in self._places:
            return None
        offset, length = self._places[number]
        self._file.seek(offset)
        return deserialize_table(pa.py_buffer(self._file.read(length)))


def _search_partition(
    search: Callable, portion_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    settle_worker()
    for _, segments in groupby(_split_by_task_and_block(batches), itemgetter(0)):
        with tempfile.TemporaryFile() as file:
            spill_file = _BlockSpillFile(file)
            for queries in _rebatch(spill_file.keep_blocks(segments), portion_rows):
                with np.errstate(over="ignore", invalid="ignore"):
                    results = search(queries, spill_file.block)
                del queries
                # Spark retains the last output batch during the next search. A slice would keep all results in memory.
                yield from (
                    pa.concat_batches([batch])
                    for batch in results.to_batches(_ANSWERS_PER_BATCH)
                )
                del results
                release_memory()


def _meet(
    queries: DataFrame,
    blocks: DataFrame,
    shape: tuple[int, int],
    search: Callable,
    portion_rows: int,
    schema: str,
) -> DataFrame:
    """Co-partition queries and blocks by ``tile`` and ``lane``. Call ``search`` per query batch with a block loader."""
    n_tiles, n_lanes = shape
    # Spark takes quadratic time to write consecutive null arrays to Arrow, so block chunks use empty arrays instead.
    empty_arrays = (
        F.array().cast(queries.schema[name].dataType).alias(name)
        for name in ("roles", "limits")
    )
    chunks = blocks.select("tile", "lane", "block", "piece", "content", *empty_arrays)
    combined = queries.unionByName(chunks, allowMissingColumns=True)
    tasks = dealt(
        combined.withColumn("task", F.col("lane") * n_tiles + F.col("tile")),
        F.col("task"),
        n_tiles * n_lanes,
    )
    sorted_tasks = tasks.sortWithinPartitions(
        "task", F.asc_nulls_last("block"), "piece", "cell"
    )
    return sorted_tasks.mapInArrow(
        partial(_search_partition, search, portion_rows), schema
    )


def _find(
    placed: DataFrame,
    blocks: DataFrame,
    tiling: _Tiling,
    searcher: Searcher,
    portion_rows: int,
) -> DataFrame:
    """Run both search passes and return match arrays whose union contains every query's nearest neighbours."""
    infinite_limits = F.array_repeat(F.lit(np.inf), F.size("roles")).alias("limits")
    lane = F.lit(0).alias("lane")
    queries = placed.filter("is_query").select(
        *_ASKING, infinite_limits, tiling.of_query().alias("tile"), lane
    )
    home_blocks = blocks.filter(F.col("block") == of_cell(searcher.first_blocks))
    home_blocks = home_blocks.select(
        "*", F.explode(tiling.of_cell()).alias("tile"), lane
    )
    home_results = checkpoint(
        _meet(
            queries,
            home_blocks,
            (tiling.n_tiles, 1),
            searcher.at_home,
            portion_rows,
            _FOUND_AT_HOME,
        )
    )

    remote_queries = home_results.select(
        *_ASKING, "limits", "tile", F.explode("lanes").alias("lane")
    )
    # Force a sort-merge join: the planner underestimates block sizes and might broadcast all blocks.
    remote_blocks = (
        home_results.select("tile", F.explode("wanted").alias("block"))
        .distinct()
        .join(blocks.hint("merge"), "block")
    )
    remote_blocks = remote_blocks.withColumn(
        "lane", F.call_function("div", F.col("block"), F.lit(searcher.blocks_per_lane))
    )
    shape = tiling.n_tiles, -(
        -int(searcher.first_blocks[-1]) // searcher.blocks_per_lane
    )
    remote_results = _meet(
        remote_queries,
        remote_blocks,
        shape,
        searcher.away,
        portion_rows,
        POINT_MATCHES_SCHEMA,
    )
    return home_results.select(remote_results.columns).union(checkpoint(remote_results))


def _max_rows_per_block(width: int) -> int:
    return max(min(MAX_BLOCK_BYTES // (8 * width), MAX_BLOCK_ROWS), 2)


def index_neighbors(
    points: DataFrame, width: int, k: int, rows_per_cell: int | None = None
) -> NeighborIndex:
    """Build a reusable approximate search index over the candidates in ``points``; see :func:`nearest_neighbors`."""
    rows_per_cell = rows_per_cell or min(ROWS_PER_CELL, _max_rows_per_block(width) // 2)
    return NeighborIndex.build(
        points, width, k, rows_per_cell, _max_rows_per_block(width)
    )


def nearest_neighbors(
    points: DataFrame,
    width: int,
    k: int,
    recall: float | None = None,
    rows_per_cell: int | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates from other parts of the same search, or all if there are fewer.

    ``points`` must have ``row_id``, ``features``, ``label`` and an integer ``part``, such as a fold. It may also
    have ``search``, to run a few independent searches at once, and the flags ``is_query`` and
    ``is_candidate``, which default to true. Searches over identical features can share one row per point
    through ``roles``, an array of the point's ``search``, ``part`` and ``is_candidate`` in each search.
    Neighbours are ordered by squared Euclidean distance rounded to six decimals, with ties broken by lowest ``row_id``.

    The result has ``QUERY_COLUMNS``, a 1-based ``neighbor_rank``, ``neighbor_id``, ``neighbor_label`` and
    ``distance``. A query with no candidates produces one row in which the last three are null.

    If ``recall`` is set, each query searches only enough blocks to find that fraction of the true neighbours.
    Distances are still exact, every query still gets ``k`` neighbours, and results are the same on any cluster.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if recall is not None:
        return index_neighbors(points, width, k, rows_per_cell).search(points, recall)
    spark = points.sparkSession
    points = with_roles(points)

    # Exact search prunes few cells in high dimensions, so wide vectors get large cells, which are cheaper to search.
    max_block_rows = min(
        _max_rows_per_block(width), max(_EXACT_BLOCK_BYTES // (8 * width), 2)
    )
    max_cell_rows = min(max_block_rows // 2, _EXACT_CELL_ROWS)
    # The call overhead of splitting a block outweighs the compute saved, unless the block is many times a cell's size.
    rows_per_subcell = rows_per_cell or max_cell_rows
    if rows_per_cell is None:
        rows_per_cell = min(max(64 * width, ROWS_PER_CELL), max_cell_rows)
    space_stats = sorted(
        points.groupBy("space")
        .agg(F.count_if("is_candidate"), F.max(F.size("roles")))
        .collect()
    )
    if not space_stats:
        return ranked(spark.createDataFrame([], POINT_MATCHES_SCHEMA), k)
    cells_by_space = plan_cells(
        points,
        {row[0]: row[1] for row in space_stats},
        width,
        rows_per_cell,
        max_cell_rows,
    )
    n_cells = sum(len(space_cells.pivots) for space_cells in cells_by_space.values())
    max_tile_rows = min(
        max(MAX_TILE_BYTES // (8 * width + _BYTES_PER_FIND * space_stats[0][2]), 1),
        _MAX_QUERIES_PER_TILE,
    )
    batch_size = min(
        PORTION_BYTES // (8 * width + _BYTES_PER_FIND * k * space_stats[0][2]) + 1,
        QUERY_BATCH_SIZE,
    )

    with broadcast(spark, cells_by_space) as cells, small_batches(spark):
        assigned_points = place(points, width, cells)
        n_queries, n_candidates = count_rows_per_cell(
            assigned_points, n_cells, "is_query", "is_candidate"
        )
        block_rows = min(
            OVERGROWN * max(rows_per_cell, int(n_candidates.mean())), max_block_rows
        )
        blocks, first_blocks = _build_blocks(
            assigned_points, n_candidates, block_rows, k
        )
        tile_rows = min(
            max(-(-int(n_queries.sum()) // core_count(spark)), _MIN_QUERIES_PER_TILE),
            max_tile_rows,
        )
        searcher = Searcher(
            cells,
            first_blocks,
            _blocks_per_lane(blocks, int(first_blocks[-1])),
            k,
            rows_per_subcell,
        )
        return ranked(
            _find(
                assigned_points,
                blocks,
                _Tiling.of(cells_by_space, n_queries, tile_rows),
                searcher,
                batch_size,
            ),
            k,
        )


def neighbors_in_other_folds(
    data: DataSet, k: int, recall: float | None = None
) -> DataFrame:
    """Run :func:`nearest_neighbors` on every row of a data set, using its ``fold`` column as ``part``."""
    return nearest_neighbors(
        data.rows.withColumnRenamed("fold", "part"), data.width, k, recall
    )

"""Approximate nearest-neighbour join that indexes candidates in blocks and routes each query to a few of them.

Candidates are grouped into blocks by feature-space cell. The first-level pivots are broadcast, so their number is
bounded. A cell that exceeds the block size is split by second-level pivots, which are fitted on the executors and kept
in a table, so blocks stay bounded in size and spatially compact at any scale.

A query searches its own block first, then the blocks that may hold a nearer candidate and whose pivot's detour (extra
distance) is within a tolerance, the slack. The slack is calibrated for every search: a bounded sample of queries is
compared with all candidates, and the smallest slack that reaches the target recall is used. Each block is therefore
shuffled twice regardless of the number of queries, and each query once per block that it searches.

Cells that contain only a query's own part are ignored, both as search targets and as the baseline for detours. A query
that still has too few neighbours is retried with a progressively wider search, which limits unnecessary work.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators import routing
from foldwise.operators.cells import (
    OVERGROWN,
    Cells,
    plan_cells,
    compute_sample_sizes,
    uniform_draw,
)
from foldwise.operators.census import CellPartSummary
from foldwise.operators.points import (
    BLOCK_SCHEMA,
    count_rows_per_cell,
    of_cell,
    pack_blocks,
    place,
    ranked,
    with_roles,
    drop_excess_duplicates,
)
from foldwise.operators.routing import Router
from foldwise.operators.visits import BlockHandler, cogroup_by_block
from foldwise.session import checkpoint, run_concurrently, small_frame
from foldwise.sources.store import Outputs
from foldwise.workers import broadcast

log = logging.getLogger(__name__)

# Approximate number of queries per space that are compared with all candidates to calibrate the slack.
PROBE_QUERIES = 512
# A block is replicated to another task when the rows routed to it reach this multiple of a full block's row count.
VISITORS_PER_ROW = 8
# Factor by which the number of searched cells grows when a query with too few neighbours is retried.
WIDENING = 4

_SLACK_STEPS = 4096
_QUERY_ID = ["row_id", "roles"]
_SPLITS = "cell int, block bigint, content binary"
_LAYOUT = (
    "space int, first int, centre array<double>, pivots array<double>, axes array<double>, k int, rows_per_cell int, "
    "block_rows int, first_blocks array<bigint>, sole_parts array<bigint>"
)


def _fit_splits(
    candidates: DataFrame, n_candidates: np.ndarray, block_rows: int, width: int
) -> DataFrame:
    """Fit second-level pivots for each cell that exceeds the block size, using a bounded sample of its rows."""
    target_subcells = np.where(
        n_candidates > block_rows, -(-2 * n_candidates // block_rows), 0
    )
    n_subcells, n_sampled = compute_sample_sizes(target_subcells, 8 * width)
    columns = {
        "n_candidates": of_cell(n_candidates),
        "n_subcells": of_cell(n_subcells),
        "draw": uniform_draw("split"),
    }
    sampled = candidates.withColumns(columns).filter(
        F.col("draw") * F.col("n_candidates") < of_cell(n_sampled)
    )
    by_cell = sampled.select("cell", "vector", *columns).groupBy("cell")
    return checkpoint(
        by_cell.applyInArrow(
            lambda sample: routing.fit_split(block_rows, sample), routing.SPLIT_SCHEMA
        )
    )


def _calibrate_slack(counts: np.ndarray, n_probes: int, recall: float) -> float:
    """Derive the slack from a histogram of true-neighbour detours, targeting ``recall`` plus one standard error."""
    target_recall = recall + math.sqrt(recall * (1 - recall) / n_probes)
    bucket = int(np.searchsorted(counts.cumsum(), target_recall * counts.sum()))
    return (
        bucket / (_SLACK_STEPS - bucket)
        if target_recall < 1 and bucket < _SLACK_STEPS
        else math.inf
    )


def _find_incomplete_queries(results: DataFrame, k: int) -> DataFrame:
    """Return the queries with fewer than k neighbours in at least one role, summed over all searched blocks."""
    roles = F.col("found.role")
    by_role = results.filter("is_short").select(
        *_QUERY_ID, "found", F.posexplode("roles").alias("place", "own")
    )
    n_matches = F.sum(
        F.size(roles) - F.size(F.array_remove(roles, F.col("place")))
    ).alias("n_finds")
    return (
        by_role.groupBy(*_QUERY_ID, "place")
        .agg(n_matches)
        .filter(F.col("n_finds") < k)
        .select(_QUERY_ID)
        .distinct()
    )


@dataclass(frozen=True, eq=False)
class NeighborIndex:
    """An index of candidates for ``k``-nearest-neighbour search. Only cell-level metadata is collected to the driver.

    Cell c owns the blocks from ``first_blocks[c]`` up to, but excluding, ``first_blocks[c + 1]``. If it has several,
    ``splits`` stores its pivots under the ID of its first block.
    """

    k: int
    rows_per_cell: int
    block_rows: int
    first_blocks: np.ndarray
    census: CellPartSummary
    cells: dict[int, Cells]
    splits: DataFrame
    blocks: DataFrame

    @classmethod
    def build(
        cls,
        points: DataFrame,
        width: int,
        k: int,
        rows_per_cell: int,
        max_block_rows: int,
    ) -> NeighborIndex:
        """Index every candidate in ``points``. Pivots are fitted on bounded samples and are the same on any cluster."""
        spark = points.sparkSession
        points = with_roles(points)
        sizes = dict(
            sorted(points.groupBy("space").agg(F.count_if("is_candidate")).collect())
        ) or {0: 0}
        cells_by_space = plan_cells(
            points, sizes, width, rows_per_cell, max_block_rows // 2
        )
        with broadcast(spark, cells_by_space) as cells:
            candidates = place(points.filter("is_candidate"), width, cells)
        part_summary, n_candidates = CellPartSummary.take(
            candidates,
            sum(len(space_cells.pivots) for space_cells in cells_by_space.values()),
        )
        block_rows = min(
            OVERGROWN * max(rows_per_cell, int(n_candidates.mean())), max_block_rows
        )

        splits = small_frame(spark, [], routing.SPLIT_SCHEMA)
        n_blocks = np.ones_like(n_candidates)
        if n_candidates.max() > block_rows:
            is_oversized = of_cell(n_candidates) > block_rows
            deduplicated = drop_excess_duplicates(candidates.filter(is_oversized), k)
            candidates = checkpoint(
                candidates.filter(~is_oversized).unionByName(deduplicated)
            )
            splits = _fit_splits(
                candidates,
                *count_rows_per_cell(candidates, len(n_blocks), "true"),
                block_rows,
                width,
            )
            for cell, count in splits.select("cell", "n_blocks").collect():
                n_blocks[cell] = count
        first_blocks = np.append(0, n_blocks.cumsum())
        splits = splits.select("cell", of_cell(first_blocks).alias("block"), "content")
        index = cls(
            k,
            rows_per_cell,
            block_rows,
            first_blocks,
            part_summary,
            cells_by_space,
            splits,
            small_frame(spark, [], BLOCK_SCHEMA),
        )
        return replace(
            index, blocks=pack_blocks(index._settled(candidates), index.n_blocks)
        )

    @property
    def n_blocks(self) -> int:
        return int(self.first_blocks[-1])

    def search(self, points: DataFrame, recall: float) -> DataFrame:
        """Find the neighbours of the queries in ``points`` at about the target ``recall`` or better.

        Distances are exact, and a result as near as the true k-th neighbour counts towards recall. Every query gets k
        neighbours, or all if fewer exist: those with too few are retried over more cells, and finally by exact search.
        """
        if not 0 < recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
        width = len(next(iter(self.cells.values())).centre)
        with broadcast(points.sparkSession, self.cells) as cells:
            exact_router = Router(
                cells, self.first_blocks, self.census, self.k, self.rows_per_cell
            )
            queries = self._settled(
                place(with_roles(points).filter("is_query"), width, cells)
            )
            results = self._find_enough(
                queries,
                replace(
                    exact_router,
                    slacks=self._measure_slacks(queries, exact_router, recall),
                ),
            )
        return ranked(results, self.k)

    def save(self, outputs: Outputs) -> None:
        """Write the index as three tables. ``layout`` is written last and serves as the completion marker."""
        tables = {"splits": self.splits, "blocks": self.blocks}
        run_concurrently(
            outputs.spark,
            [
                partial(outputs.table(name).replace, rows)
                for name, rows in tables.items()
            ],
        )
        metadata = (
            self.k,
            self.rows_per_cell,
            self.block_rows,
            self.first_blocks,
            self.census.sole_parts.ravel(),
        )
        rows = []
        for space, cells in self.cells.items():
            axes = None if cells.axes is None else cells.axes.ravel()
            rows.append(
                (
                    space,
                    cells.first,
                    cells.centre,
                    cells.pivots.ravel(),
                    axes,
                    *metadata,
                )
            )
        outputs.report({"layout": small_frame(outputs.spark, rows, _LAYOUT)})

    @classmethod
    def load(cls, outputs: Outputs) -> NeighborIndex:
        """Load an index written by :meth:`save`."""
        layout = outputs.table("layout").read().collect()
        cells = {}
        for row in layout:
            pivots, axes = (
                values and np.reshape(values, (-1, len(row.centre)))
                for values in (row.pivots, row.axes)
            )
            cells[row.space] = Cells(row.first, np.array(row.centre), pivots, axes=axes)
        *sizes, first_blocks, sole_parts = layout[0][-5:]
        part_summary = CellPartSummary(
            np.reshape(sole_parts, (-1, len(first_blocks) - 1))
        )
        splits = outputs.table("splits").read(_SPLITS)
        blocks = outputs.table("blocks").read(BLOCK_SCHEMA)
        return cls(*sizes, np.array(first_blocks), part_summary, cells, splits, blocks)

    @property
    def _has_splits(self) -> bool:
        return self.n_blocks >= len(self.first_blocks)

    def _is_split(self) -> Column:
        return of_cell(np.diff(self.first_blocks)) > 1

    def _visit(
        self,
        rows: DataFrame,
        blocks: DataFrame,
        handler: BlockHandler,
        output_schema: str,
    ) -> DataFrame:
        rows_per_task = VISITORS_PER_ROW * self.block_rows
        return checkpoint(
            cogroup_by_block(
                rows, blocks, self.n_blocks, rows_per_task, handler, output_schema
            )
        )

    def _settled(self, points_with_cell: DataFrame) -> DataFrame:
        """Assign each row to its ``block``. Only rows in split cells require a shuffle."""
        rows = points_with_cell.drop("is_query", "is_candidate").withColumn(
            "block", of_cell(self.first_blocks)
        )
        if not self._has_splits:
            return rows
        split_rows = rows.filter(self._is_split()).withColumns(
            {"draw": F.xxhash64("vector"), "n_rows": F.lit(1)}
        )
        routed = self._visit(
            split_rows, self.splits, routing.settle, routing.ROUTED_POINT_SCHEMA
        )
        return rows.filter(~self._is_split()).unionByName(routed)

    def _find(self, queries: DataFrame, router: Router) -> DataFrame:
        """Return neighbour lists from each query's own block and from other blocks that yield nearer candidates."""
        local_queries = queries.withColumn("n_rows", F.lit(1))
        local_output = self._visit(
            local_queries,
            self.blocks,
            router.at_home,
            routing.RESULT_OR_QUERY_BATCH_SCHEMA,
        )
        batches = local_output.filter(F.isnotnull("parcel")).select(
            "row_id", "block", "cell", "n_rows", "parcel"
        )
        if self._has_splits:
            forwarded = self._visit(
                batches.filter(self._is_split()),
                self.splits,
                router.forward,
                routing.QUERY_BATCH_SCHEMA,
            )
            batches = batches.filter(~self._is_split()).union(forwarded)
        remote_results = self._visit(
            batches, self.blocks, router.away, routing.RESULT_SCHEMA
        )
        return (
            local_output.filter(F.isnull("parcel"))
            .select(remote_results.columns)
            .union(remote_results)
        )

    def _find_enough(self, queries: DataFrame, router: Router) -> DataFrame:
        """Run :meth:`_find`, then retry the queries that have too few neighbours with a wider search."""
        results = self._find(queries, router)
        if (
            not router.slacks
            or (incomplete := _find_incomplete_queries(results, self.k)).isEmpty()
        ):
            return results
        n_nearby = WIDENING * router.n_nearby
        wider_router = replace(
            router,
            n_nearby=n_nearby,
            slacks=router.slacks if n_nearby < self.n_blocks else {},
        )
        retry_results = self._find_enough(
            checkpoint(queries.join(incomplete, _QUERY_ID, "left_semi")), wider_router
        )
        return checkpoint(
            results.join(incomplete, _QUERY_ID, "left_anti").unionByName(retry_results)
        )

    def _measure_slacks(
        self, queries: DataFrame, exact_router: Router, recall: float
    ) -> dict[int, float]:
        """Return the smallest slack per space that reaches the target recall on a sample of queries."""
        fraction = F.lit(0.0)
        random_value = uniform_draw("probe")
        for space, n_queries in queries.groupBy("space").count().collect():
            fraction = F.when(
                F.col("space") == space, PROBE_QUERIES / n_queries
            ).otherwise(fraction)
        sample = (
            queries.filter(random_value < fraction)
            .sort(random_value, "space")
            .limit(2 * PROBE_QUERIES * len(self.cells))
            .toArrow()
        )
        blocks = self.blocks.withColumn("split", F.lit(None).cast("binary"))
        if self._has_splits:
            blocks = self.blocks.join(
                self.splits.selectExpr("cell", "content AS split").hint("merge"),
                "cell",
                "left",
            )

        rank = F.row_number().over(
            Window.partitionBy("space", "probe", "role").orderBy("distance", "detour")
        )
        bucket_col = F.ceil((1 - 1 / (1 + F.col("detour"))) * _SLACK_STEPS)
        counts = {space: np.zeros(_SLACK_STEPS + 1) for space in self.cells}
        with broadcast(queries.sparkSession, sample) as probes:
            matches = blocks.select("block", "content", "split").mapInArrow(
                partial(exact_router.probe, probes), routing.PROBE_RESULT_SCHEMA
            )
            nearest = matches.withColumn("rank", rank).filter(F.col("rank") <= self.k)
            for space, bucket, count in (
                nearest.groupBy("space", bucket_col).count().collect()
            ):
                counts[space][bucket] = count
        n_probes = Counter(sample["space"].to_pylist())
        slacks = {
            space: _calibrate_slack(counts[space], size, recall)
            for space, size in n_probes.items()
        }
        log.info(
            "slacks by space for a recall of %s, as measured on %d queries: %s",
            recall,
            len(sample),
            slacks,
        )
        return slacks

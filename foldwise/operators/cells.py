"""Partition feature space into Voronoi cells, so a nearest-neighbour search can prune most of a table.

Each row is assigned to the cell of its nearest pivot, its home cell. Pivots are fitted on a bounded sample and affect
only performance: an exact search returns the same result for any pivots.

Pivots are broadcast, so the cell count is kept low as long as each cell fits in a task. Each task then partitions its
block into smaller subcells. Cells depend only on the data, not on the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import to_matrix, to_vector
from foldwise.operators.distances import (
    ROUNDING_MARGIN,
    BlockSearch,
    Pairs,
    Sketch,
    concat_pairs,
    keep_nearest,
    sketched,
    squared_norms,
)

MIN_CELLS = 4
USUAL_CELLS = 32
MAX_CELLS = 1 << 15
MAX_PIVOT_BYTES = 32 << 20
MAX_SAMPLE_BYTES = 64 << 20
MAX_SAMPLE_ROWS = 1 << 17
SAMPLE_ROWS_PER_CELL = 128

# Cell sizes vary. A cell is considered oversized at this multiple of its target row count.
OVERGROWN = 4

# Number of nearest pivots used to estimate the pivot spacing around a point.
NEARBY_CELLS = 4

# Slack multiplier within a block, where probing another cell requires no shuffle.
INNER_SLACK = 2

# High-dimensional rows in large tables are sketched on their top principal axes, estimated from a small sample.
MIN_SKETCHED_WIDTH = 128
MIN_SKETCHED_ROWS = 4096
MAX_SKETCH_AXES = 127

_REFINEMENTS = 4
_AXIS_ROWS = 512
_SAMPLE_ROWS_PER_SUBCELL = 16
_PAIRS_PER_CHUNK = 1 << 18
_RELATIVE_ERROR = 1e-10


def _kth_smallest_per_row(matrix: np.ndarray, k: int = NEARBY_CELLS) -> np.ndarray:
    """Return each row's k-th smallest value as a column vector. ``k`` is capped at the row length."""
    kth_index = min(k, matrix.shape[1]) - 1
    return np.partition(matrix, kth_index)[:, [kth_index]]


def to_relative_distances(
    sq_dists: np.ndarray, min_sq_dists: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Normalize squared pivot distances using the per-point minimum and scale from :meth:`Cells.yardsticks`."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.fmax((sq_dists - min_sq_dists) / scale, 0)


@dataclass(frozen=True, eq=False)
class Cells:
    """The Voronoi cells of one feature space, with IDs starting at ``first``. Pivots are stored relative to ``centre``.

    A query probes a cell whose boundary is within its search radius, unless the relative distance to the pivot exceeds
    ``slack``. Infinite slack is exact; a small slack trades a little recall for far fewer probes (after Chen et al.,
    2021). A query with too few neighbours probes at least the ``n_nearby`` nearest cells. Only cells marked in
    ``is_open`` are probed.
    """

    first: int
    centre: np.ndarray
    pivots: np.ndarray
    slack: float = math.inf
    axes: np.ndarray | None = None
    n_nearby: int = NEARBY_CELLS
    is_open: np.ndarray | bool = True

    def sketch(self, points: np.ndarray) -> np.ndarray:
        return sketched(self.centre, self.axes, points)

    def chunks(self, points: np.ndarray) -> list[slice]:
        chunk_size = max(_PAIRS_PER_CHUNK // max(self.pivots.shape), 1)
        return [
            slice(start, start + chunk_size)
            for start in range(0, max(len(points), 1), chunk_size)
        ]

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        nearest = [
            self._to_pivots(points[chunk] - self.centre).argmin(axis=1)
            for chunk in self.chunks(points)
        ]
        return self.first + np.concatenate(nearest)

    def gaps(self, points: np.ndarray, home_cell: int) -> np.ndarray:
        """Return a lower bound on the distance from each point in ``home_cell`` to any row in each cell.

        All rows of another cell lie beyond the hyperplane that bisects its pivot and the home cell's pivot.
        """
        points = points - self.centre
        home_index = home_cell - self.first
        to_pivots = self._to_pivots(points)
        pivot_norms = squared_norms(self.pivots)
        error_bound = _RELATIVE_ERROR * (
            squared_norms(points)[:, None] + pivot_norms + pivot_norms[home_index]
        )
        pivot_spacing = np.sqrt(squared_norms(self.pivots - self.pivots[home_index]))
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.fmax(
                (to_pivots - to_pivots[:, [home_index]] - error_bound)
                / (2 * pivot_spacing),
                0,
            )

    def squares(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each pivot."""
        centred = points - self.centre
        return np.maximum(self._to_pivots(centred) + squared_norms(centred)[:, None], 0)

    def yardsticks(self, sq_dists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's squared distance to its nearest open pivot and its distance scale, as column vectors.

        The scale is the distance to the k-th nearest pivot times the distance to the k-th nearest open pivot, with
        k = ``NEARBY_CELLS``. The first factor estimates pivot spacing, and the second the growth rate of the squared
        distance at that range. One cell width is thus about the same relative distance, however far the open cells are.
        """
        to_open = np.where(self.is_open, sq_dists, np.inf)
        return to_open.min(axis=1, keepdims=True), np.sqrt(
            _kth_smallest_per_row(sq_dists)
        ) * np.sqrt(_kth_smallest_per_row(to_open))

    def detours(self, points: np.ndarray) -> np.ndarray:
        """Return each point's distance to each pivot relative to its nearest open one, or infinity for closed cells."""
        sq_dists = self.squares(points)
        return np.where(
            self.is_open,
            to_relative_distances(sq_dists, *self.yardsticks(sq_dists)),
            np.inf,
        )

    def visits(
        self,
        points: np.ndarray,
        home_cell: int,
        limit: np.ndarray,
        used_slack: np.ndarray | float = 0,
    ) -> Pairs:
        """Return (point index, cell ID, relative distance) for cells that may have rows within ``limit``.

        ``limit`` is a squared distance, and ``used_slack`` is the slack each point has already consumed. A point with
        an infinite limit has too few neighbours so far, and probes at least the ``n_nearby`` nearest cells.
        """
        radius = self.radius(limit)[:, None]
        budget = np.broadcast_to(self.slack - used_slack, len(points))
        probes = []
        for chunk in self.chunks(points):
            should_probe = (
                self.gaps(points[chunk], home_cell) <= radius[chunk]
            ) & self.is_open
            relative_dists = np.broadcast_to(0.0, should_probe.shape)
            if self.slack < math.inf:
                relative_dists = self.detours(points[chunk])
                is_nearby = relative_dists <= _kth_smallest_per_row(
                    relative_dists, self.n_nearby
                )
                should_probe &= (relative_dists <= budget[chunk, None]) | np.isinf(
                    radius[chunk]
                ) & is_nearby
            point_indices, cell_indices = np.nonzero(should_probe)
            probes.append(
                (
                    chunk.start + point_indices,
                    self.first + cell_indices,
                    relative_dists[should_probe],
                )
            )
        return concat_pairs(probes)

    def gaps_to(
        self, pivot_indices: np.ndarray, points: np.ndarray, home_cells: np.ndarray
    ) -> np.ndarray:
        """Return :meth:`gaps` by selected pivot and point, for any home cells, rounded down to save memory."""
        bounds = np.empty((len(pivot_indices), len(points)), np.float32)
        float_max = float(np.finfo(np.float32).max)
        for cell, point_indices in group_by_key(
            np.arange(len(points)), home_cells
        ).items():
            for batch in (point_indices[chunk] for chunk in self.chunks(point_indices)):
                bounds[:, batch] = np.minimum(
                    self.gaps(points[batch], cell)[:, pivot_indices].T, float_max
                ) * (1 - 1e-6)
        return bounds

    def radius(self, limit: np.ndarray) -> np.ndarray:
        """Convert a squared distance limit to a search radius, allowing for rounding error."""
        return np.sqrt(limit * (1 + 1e-6) + ROUNDING_MARGIN)

    def _to_pivots(self, centred: np.ndarray) -> np.ndarray:
        """Return squared distances to the pivots, minus each point's squared norm."""
        return squared_norms(self.pivots) - 2 * centred @ self.pivots.T


def fit_cells(sample: np.ndarray, n_cells: int) -> Cells:
    """Fit pivots with a few k-means iterations. Initializing from random rows puts more cells in dense regions."""
    if not len(sample):
        return Cells(0, np.zeros(sample.shape[1]), np.zeros((1, sample.shape[1])))
    centre = np.median(sample, axis=0)
    cells = Cells(0, centre, sample[:n_cells] - centre)
    for _ in range(_REFINEMENTS):
        rows_by_cell = group_by_key(sample - centre, cells.home(sample))
        cells = replace(
            cells,
            pivots=np.array([rows.mean(axis=0) for rows in rows_by_cell.values()]),
        )
    return cells


def group_by_key(values: np.ndarray, keys: np.ndarray) -> dict[int, np.ndarray]:
    """Group values by key, preserving their order within each group."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return dict(zip(unique_keys, np.split(values[order], starts[1:])))


class _SubdividedSearch(BlockSearch):
    """Searches a large block with the same strategy as the join: probe the home cell, then other cells in range."""

    def __init__(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        k: int,
        sketch: Sketch | None,
        cells: Cells,
    ):
        super().__init__(queries, candidates, k, sketch)
        self._cells = cells
        self._query_homes = cells.home(queries)
        self._candidate_homes = cells.home(candidates)

    def nearest(
        self, query_indices: np.ndarray, allowed: np.ndarray, limit: np.ndarray
    ) -> Pairs:
        candidates_by_cell = group_by_key(allowed, self._candidate_homes[allowed])
        matches = []
        probes = []
        for home_cell, home_queries in group_by_key(
            query_indices, self._query_homes[query_indices]
        ).items():
            matches.append(
                super().nearest(
                    home_queries, candidates_by_cell.get(home_cell, allowed[:0]), limit
                )
            )
            position, cell, _ = self._cells.visits(
                self._queries[home_queries], home_cell, limit[home_queries]
            )
            probes.append(
                np.stack([home_queries[position], cell])[:, cell != home_cell]
            )
        for cell, probe_queries in group_by_key(*np.hstack(probes)).items():
            matches.append(
                super().nearest(
                    probe_queries, candidates_by_cell.get(cell, allowed[:0]), limit
                )
            )
        return keep_nearest(concat_pairs(matches), self._k, limit)


def fit_subcells(candidates: np.ndarray, rows_per_cell: int) -> Cells | None:
    """Fit the subcells that partition a block within a task, or return ``None`` for a small block."""
    if len(candidates) <= OVERGROWN * rows_per_cell:
        return None
    n_subcells = len(candidates) // rows_per_cell
    return fit_cells(
        np.random.default_rng(0).choice(
            candidates, _SAMPLE_ROWS_PER_SUBCELL * n_subcells
        ),
        n_subcells,
    )


def create_block_search(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    cells: Cells,
    rows_per_cell: int,
) -> BlockSearch:
    """Create a search over a block of candidates from one of ``cells``, using subcells if the block is large."""
    sketch = None if cells.axes is None else cells.sketch
    if subcells := fit_subcells(candidates, rows_per_cell):
        subcells = replace(
            subcells, slack=INNER_SLACK * cells.slack, n_nearby=cells.n_nearby
        )
        return _SubdividedSearch(queries, candidates, k, sketch, subcells)
    return BlockSearch(queries, candidates, k, sketch)


def uniform_draw(*salts: str) -> Column:
    """Hash ``row_id`` to a deterministic uniform value from 0 to 1. Different salts give independent values."""
    return F.xxhash64("row_id", *map(F.lit, salts)) / 2.0**64 + 0.5


def compute_sample_sizes(
    n_requested: np.ndarray, row_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the requested cell counts, capped for fitting on one machine, and the number of rows to sample."""
    n_cells = np.minimum(
        n_requested, max(min(MAX_CELLS, MAX_PIVOT_BYTES // row_bytes), 1)
    )
    max_rows = max(min(MAX_SAMPLE_ROWS, MAX_SAMPLE_BYTES // row_bytes), 1)
    return n_cells, np.minimum(SAMPLE_ROWS_PER_CELL * n_cells, max_rows)


def distinct_rows(rows: np.ndarray) -> np.ndarray:
    """Deduplicate rows so that duplicates do not bias pivot placement."""
    return rows[sorted({row.tobytes(): i for i, row in enumerate(rows)}.values())]


def plan_cells(
    points: DataFrame,
    sizes: Mapping[int, int],
    width: int,
    min_rows: int,
    max_rows: int,
) -> dict[int, Cells]:
    """Fit cells for each ``space``, keeping the mean cell size between ``min_rows`` and ``max_rows`` where possible.

    ``sizes`` maps each space to its candidate count. The total size of the pivots is capped at ``MAX_PIVOT_BYTES``.
    """
    rows_per_cell = np.clip(sum(sizes.values()) / USUAL_CELLS, min_rows, max_rows)
    n_requested = np.array(
        [max(math.ceil(n / rows_per_cell), MIN_CELLS) for n in sizes.values()]
    )
    n_cells, n_sampled = (
        dict(zip(sizes, counts.tolist()))
        for counts in compute_sample_sizes(n_requested, 8 * width * len(sizes))
    )

    draw, rate = uniform_draw(), F.lit(0.0)
    for space, n in sizes.items():
        rate = F.when(F.col("space") == space, n_sampled[space] / max(n, 1)).otherwise(
            rate
        )
    sample_df = points.filter(F.col("is_candidate") & (draw <= rate)).select(
        "space", "features", draw.alias("draw")
    )
    table = (
        sample_df.orderBy("draw", "space").limit(2 * sum(n_sampled.values())).toArrow()
    )
    spaces = to_vector(table["space"])
    vectors = to_matrix(table["features"], width)

    cells_by_space, first_cell_id = {}, 0
    for space in sizes:
        sample = distinct_rows(vectors[spaces == space])
        with np.errstate(over="ignore", invalid="ignore"):
            cells = fit_cells(sample, n_cells[space])
        axes = None
        if width >= MIN_SKETCHED_WIDTH and sizes[space] >= MIN_SKETCHED_ROWS:
            components = np.linalg.svd(
                sample[:_AXIS_ROWS] - cells.centre, full_matrices=False
            ).Vh
            axes = components[: min(width // 4 - 1, MAX_SKETCH_AXES)]
        # Cells with nearby IDs share tiles and lanes, so sort the pivots for spatial locality.
        pivots = cells.pivots[
            cells.pivots[:, np.ptp(cells.pivots, axis=0).argmax()].argsort()
        ]
        cells_by_space[space] = Cells(first_cell_id, cells.centre, pivots, axes=axes)
        first_cell_id += len(pivots)
    return cells_by_space

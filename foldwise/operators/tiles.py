"""Per-task logic of the nearest-neighbour join: hold a tile of queries in memory and search blocks sequentially."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from foldwise.arrays import (
    from_blobs,
    to_blobs,
    to_list_array,
    to_matrix,
    to_ragged_list_array,
    to_vector,
)
from foldwise.operators.blocks import (
    assign_duplicate_group_ids,
    is_prepared,
    prepared_search,
)
from foldwise.operators.cells import Cells, create_block_search
from foldwise.operators.distances import BlockSearch, keep_nearest

QUERY_BATCH_SIZE = 16384

_MATCH_FIELDS = ("role", "distance", "neighbor_id", "neighbor_label")

# Loads a block by id, or returns None if the block is empty.
BlockLoader = Callable[[int], pa.Table | None]


def _get_role_field(table: pa.Table, field: str) -> np.ndarray:
    """Extract one field of ``roles`` as an array of shape (n_roles, n_rows)."""
    return (
        to_vector(pc.struct_field(pc.list_flatten(table["roles"]), field))
        .reshape(len(table), -1)
        .T
    )


def _find_excess_duplicates(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of all but the first k occurrences of each value."""
    order = np.argsort(values, kind="stable")
    return order[k:][values[order[k:]] == values[order[:-k]]]


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges [start, end) into one array."""
    sizes = ends - starts
    return np.repeat(ends - sizes.cumsum(), sizes) + np.arange(sizes.sum())


class Tile:
    """A batch of queries in one feature space, with each query's best matches so far and distance bound per role."""

    def __init__(self, queries: pa.Table, cells: Cells, k: int, rows_per_cell: int):
        self.cells = cells
        self._k = k
        self._rows_per_cell = rows_per_cell
        self.vectors = from_blobs(queries["vector"], len(cells.centre))
        self.homes = to_vector(queries["cell"])
        self.parts = _get_role_field(queries, "part")
        self.limits = to_matrix(queries["limits"], len(self.parts)).T.copy()
        empty_matches = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0),
            np.empty(0),
        )
        self._finds = [[empty_matches] for _ in self.parts]

    def search(self, query_indices: np.ndarray, block: pa.Table) -> None:
        """Search a block for neighbours of the queries at ``query_indices``. The block must be sorted by row id."""
        ids = to_vector(block["row_id"])
        labels = to_vector(block["label"])
        duplicate_group_ids, create_search = self._opened(block)
        has_excess_duplicates = (
            np.bincount(duplicate_group_ids)[duplicate_group_ids] > self._k
        )
        by_role = list(
            zip(
                self.parts,
                self.limits,
                self._finds,
                _get_role_field(block, "part"),
                _get_role_field(block, "is_candidate"),
            )
        )
        for start in range(0, len(query_indices), QUERY_BATCH_SIZE):
            batch = query_indices[start : start + QUERY_BATCH_SIZE]
            search = create_search(self.vectors[batch])
            for query_parts, limits, matches, block_parts, is_candidate in by_role:
                batch_limits = limits[batch]
                for part in np.unique(query_parts[batch]):
                    is_eligible = is_candidate & (block_parts != part)
                    duplicate_idx = np.flatnonzero(is_eligible & has_excess_duplicates)
                    is_eligible[
                        duplicate_idx[
                            _find_excess_duplicates(
                                duplicate_group_ids[duplicate_idx], self._k
                            )
                        ]
                    ] = False
                    eligible_idx = np.flatnonzero(is_eligible)
                    query_idx, neighbor_idx, distances = search.nearest(
                        np.flatnonzero(query_parts[batch] == part),
                        eligible_idx,
                        batch_limits,
                    )
                    matches.append(
                        (
                            batch[query_idx],
                            ids[neighbor_idx],
                            distances,
                            labels[neighbor_idx],
                        )
                    )
                limits[batch] = batch_limits
        if (
            sum(len(chunk[0]) for matches in self._finds for chunk in matches)
            > 2 * self._k * self.limits.size
        ):
            self._keep_best()

    def found(self) -> pa.ListArray:
        """Return each query's nearest matches for all of its roles."""
        self._keep_best()
        roles = np.repeat(
            np.arange(len(self._finds), dtype=np.int32),
            [len(top_k[0]) for (top_k,) in self._finds],
        )
        query_idx, ids, distances, labels = map(
            np.concatenate, zip(*(top_k for (top_k,) in self._finds))
        )
        order = np.argsort(query_idx, kind="stable")
        matches = pa.StructArray.from_arrays(
            [column[order] for column in (roles, distances, ids, labels)], _MATCH_FIELDS
        )
        return to_ragged_list_array(
            matches, np.bincount(query_idx, minlength=len(self.vectors))
        )

    def _opened(
        self, block: pa.Table
    ) -> tuple[np.ndarray, Callable[[np.ndarray], BlockSearch]]:
        """Return each row's duplicate group id and a factory that builds a ``BlockSearch`` from query vectors."""
        if is_prepared(block):
            return to_vector(block["same_vector"]), partial(
                prepared_search, block=block, k=self._k
            )
        vectors = from_blobs(block["vector"], self.vectors.shape[1])
        return assign_duplicate_group_ids(vectors), lambda queries: create_block_search(
            queries, vectors, self._k, self.cells, self._rows_per_cell
        )

    def _keep_best(self) -> None:
        for matches, limits in zip(self._finds, self.limits):
            matches[:] = [
                keep_nearest(tuple(map(np.concatenate, zip(*matches))), self._k, limits)
            ]


@dataclass(frozen=True, eq=False)
class Searcher:
    """Runs both phases of the exact join. Cell c owns the blocks in ``range(first_blocks[c], first_blocks[c + 1])``."""

    cells: Broadcast[dict[int, Cells]]
    first_blocks: np.ndarray
    blocks_per_lane: int
    k: int
    rows_per_cell: int

    def at_home(self, queries: pa.Table, load_block: BlockLoader) -> pa.Table:
        """Phase 1: search the first block of each query's own cell and determine which blocks remain to be searched.

        Each query lists only the ``lanes`` it must be routed to. In the first row, ``wanted`` lists the blocks
        required by any query.
        """
        tile = self._tile(queries)
        for home_cell in np.unique(tile.homes):
            start, end = self.first_blocks[home_cell : home_cell + 2]
            if start < end and (block := load_block(start)):
                tile.search(np.flatnonzero(tile.homes == home_cell), block)
        matches = tile.found()
        n_lanes = self.first_blocks[-1] // self.blocks_per_lane + 1
        n_pending_blocks = np.zeros(len(queries), np.int64)
        query_lane_keys = []
        required_starts = self.first_blocks[1:].copy()
        for query_idx, cell_ids, starts, ends in self._unseen_blocks(tile):
            np.add.at(n_pending_blocks, query_idx, ends - starts)
            np.minimum.at(required_starts, cell_ids, starts)
            lane_starts = starts // self.blocks_per_lane
            lane_ends = (ends - 1) // self.blocks_per_lane + 1
            query_lane_keys.append(
                np.unique(
                    np.repeat(query_idx, lane_ends - lane_starts) * n_lanes
                    + ranges(lane_starts, lane_ends)
                )
            )
        routed_query_idx, lane_ids = np.divmod(
            np.sort(np.concatenate(query_lane_keys)), n_lanes
        )
        block_ids = ranges(required_starts, self.first_blocks[1:])
        routing_cols = {
            "vector": to_blobs(tile.vectors, where=n_pending_blocks > 0),
            "limits": to_list_array(tile.limits.T),
            "n_visits": n_pending_blocks,
            "lanes": to_ragged_list_array(
                lane_ids, np.bincount(routed_query_idx, minlength=len(queries))
            ),
            "wanted": to_ragged_list_array(
                block_ids, len(block_ids) * (np.arange(len(queries)) == 0)
            ),
        }
        passthrough_cols = {
            name: queries[name]
            for name in ("row_id", "label", "roles", "space", "cell", "tile")
        }
        return pa.table({**passthrough_cols, "found": matches, **routing_cols})

    def away(self, queries: pa.Table, load_block: BlockLoader) -> pa.Table:
        """Phase 2: search one lane's blocks within each query's search radius, and return the queries with matches.

        The nearest cells are searched first, because their matches tighten the bounds used to prune other cells.
        """
        tile = self._tile(queries)
        lane_start = queries["lane"][0].as_py() * self.blocks_per_lane
        cell_offsets = self.first_blocks[
            tile.cells.first : tile.cells.first + len(tile.cells.pivots) + 1
        ]
        clipped_offsets = np.clip(
            cell_offsets, lane_start, lane_start + self.blocks_per_lane
        )
        cell_indices = np.flatnonzero(np.diff(clipped_offsets))
        lower_bounds = tile.cells.gaps_to(cell_indices, tile.vectors, tile.homes)
        for i in np.argsort(lower_bounds.mean(axis=1)):
            cell_idx = cell_indices[i]
            for block_id in range(
                clipped_offsets[cell_idx], clipped_offsets[cell_idx + 1]
            ):
                is_unsearched = (tile.homes != tile.cells.first + cell_idx) | (
                    block_id != cell_offsets[cell_idx]
                )
                query_indices = np.flatnonzero(
                    is_unsearched
                    & (lower_bounds[i] <= tile.cells.radius(tile.limits.max(axis=0)))
                )
                if len(query_indices) and (block := load_block(block_id)):
                    tile.search(query_indices, block)
        matches = tile.found()
        results = queries.select(["row_id", "label", "roles"]).append_column(
            "found", matches
        )
        return results.filter(to_vector(matches.value_lengths()) > 0)

    def _tile(self, queries: pa.Table) -> Tile:
        return Tile(
            queries,
            self.cells.value[queries["space"][0].as_py()],
            self.k,
            self.rows_per_cell,
        )

    def _unseen_blocks(self, tile: Tile) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of query indices, the cells within their search radius, and the unsearched block ranges."""
        max_limits = tile.limits.max(axis=0)
        for home_cell in np.unique(tile.homes):
            query_indices = np.flatnonzero(tile.homes == home_cell)
            for batch in (
                query_indices[chunk] for chunk in tile.cells.chunks(query_indices)
            ):
                query_idx, cell_ids, _ = tile.cells.visits(
                    tile.vectors[batch], home_cell, max_limits[batch]
                )
                starts, ends = (
                    self.first_blocks[cell_ids] + (cell_ids == home_cell),
                    self.first_blocks[cell_ids + 1],
                )
                yield tuple(
                    column[starts < ends]
                    for column in (batch[query_idx], cell_ids, starts, ends)
                )

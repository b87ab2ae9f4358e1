"""Executor-side steps of the approximate neighbour join: search a block and route query batches to other blocks.

:meth:`Cells.visits` selects a query's targets at the first and second pivot levels and within a block.
Detours (relative distances to a cell) are summed over the first two levels, since each level requires a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from foldwise.arrays import (
    from_blobs,
    serialize_table,
    to_blobs,
    to_list_array,
    to_vector,
    deserialize_table,
)
from foldwise.operators.cells import (
    INNER_SLACK,
    NEARBY_CELLS,
    Cells,
    to_relative_distances,
    fit_cells,
    distinct_rows,
    group_by_key,
    fit_subcells,
)
from foldwise.operators.census import CellPartSummary
from foldwise.operators.distances import Pairs, concat_pairs
from foldwise.operators.points import POINT_MATCHES_SCHEMA, POINT_SCHEMA
from foldwise.operators.tiles import Tile, ranges
from foldwise.workers import settle_worker

ROUTED_POINT_SCHEMA = (
    f"{POINT_SCHEMA}, space int, cell int, vector binary, block bigint"
)
RESULT_SCHEMA = f"{POINT_MATCHES_SCHEMA}, is_short boolean"
QUERY_BATCH_SCHEMA = (
    "row_id bigint, block bigint, cell int, n_rows bigint, parcel binary"
)
RESULT_OR_QUERY_BATCH_SCHEMA = RESULT_SCHEMA + QUERY_BATCH_SCHEMA.removeprefix(
    "row_id bigint"
)
SPLIT_SCHEMA = "cell int, n_blocks bigint, content binary"
PROBE_RESULT_SCHEMA = (
    "space int, probe bigint, role int, distance double, detour double"
)

_POINT_COLUMNS = ["row_id", "label", "roles"]
_ASSIGNED_POINT_COLUMNS = [*_POINT_COLUMNS, "space", "cell", "vector"]


def _vectors(rows: pa.Table) -> np.ndarray:
    return from_blobs(rows["vector"], rows["vector"][0].as_buffer().size // 8)


def fit_split(block_rows: int, sample: pa.Table) -> pa.Table:
    """Fit subcell pivots from a sample of one cell's ``n_candidates`` rows. Oversized subcells get multiple blocks."""
    vectors = _vectors(sample.sort_by("draw"))
    cell_info = sample.drop_columns("vector")[:1].to_pylist()[0]
    with np.errstate(over="ignore", invalid="ignore"):
        subcells = fit_cells(distinct_rows(vectors), cell_info["n_subcells"])
        fractions = np.bincount(
            subcells.home(vectors), minlength=len(subcells.pivots)
        ) / len(vectors)
    n_blocks = np.maximum(
        np.ceil(fractions * cell_info["n_candidates"] / block_rows), 1
    ).astype(np.int64)
    content = serialize_table(
        pa.table(
            {
                "vector": to_blobs(subcells.centre + subcells.pivots),
                "n_blocks": n_blocks,
            }
        )
    )
    return pa.table(
        {"cell": sample["cell"][:1], "n_blocks": [n_blocks.sum()], "content": [content]}
    )


def _read_split(first_block: int, split: pa.Table) -> tuple[Cells, np.ndarray]:
    """Return the subcells of a split cell and each subcell's first block id."""
    pivots = _vectors(split)
    centre = np.median(pivots, axis=0)
    return Cells(0, centre, pivots - centre), first_block + np.append(
        0, to_vector(split["n_blocks"]).cumsum()
    )


def settle(first_block: int, split: pa.Table, rows: pa.Table) -> pa.Table:
    """Assign each row of a split cell to a ``block``. Identical vectors share a ``draw``, so they share a block."""
    subcells, offsets = _read_split(first_block, split)
    subcell_ids = subcells.home(_vectors(rows))
    block_ids = (
        offsets[subcell_ids] + to_vector(rows["draw"]) % np.diff(offsets)[subcell_ids]
    )
    return rows.select(_ASSIGNED_POINT_COLUMNS).append_column(
        "block", pa.array(block_ids)
    )


def _opened(query_batches: pa.Table) -> pa.Table:
    return pa.concat_tables(
        deserialize_table(blob.as_buffer()) for blob in query_batches["parcel"]
    ).combine_chunks()


def _with_infinite_limits(queries: pa.Table) -> pa.Table:
    return queries.append_column(
        "limits",
        to_list_array(np.full((len(queries), len(queries["roles"][0])), np.inf)),
    )


@dataclass(frozen=True, eq=False)
class Router:
    """Routes queries and searches blocks. Cell c owns the block ids in ``[first_blocks[c], first_blocks[c + 1])``.

    ``slacks`` maps each space to the maximum detour allowed for its queries. Without it, the search is exact.
    A query with too few matches is routed to at least the ``n_nearby`` nearest cells with eligible candidates.
    """

    cells: Broadcast[dict[int, Cells]]
    first_blocks: np.ndarray
    census: CellPartSummary
    k: int
    rows_per_cell: int
    slacks: Mapping[int, float] = field(default_factory=dict)
    n_nearby: int = NEARBY_CELLS

    def at_home(
        self, block_id: int, block: pa.Table | None, queries: pa.Table
    ) -> pa.Table:
        """Search the queries' home block. Return each query's matches, then query batches for the cells to search next.

        ``is_short`` marks queries with fewer than k matches in this block for at least one role.
        """
        tile = self._tile(_with_infinite_limits(queries))
        home_cell = self._cell_of(block_id)
        if block is not None:
            tile.search(np.arange(len(queries)), block)
        matches = tile.found()
        limit = tile.limits.max(axis=0)
        query_idx, cell_ids, detours = self._trips(tile, home_cell)
        # A distance bound of zero cannot be improved, so queries with many exact duplicates are not routed further.
        should_route = (
            np.diff(self.first_blocks)[cell_ids] > (cell_ids == home_cell)
        ) & (limit[query_idx] > 0)
        search_state = {
            "limits": to_list_array(tile.limits.T),
            "is_short": np.isinf(limit),
        }
        outgoing = pa.table(
            {
                **{name: queries[name] for name in (*_ASSIGNED_POINT_COLUMNS, "block")},
                **search_state,
            }
        )
        query_batches = self._parcels(
            outgoing,
            query_idx[should_route],
            self.first_blocks[cell_ids[should_route]],
            detour=detours[should_route],
        )
        return pa.concat_tables(
            [self._answers(outgoing, matches), query_batches], promote_options="default"
        )

    def forward(
        self, first_block: int, split: pa.Table, query_batches: pa.Table
    ) -> pa.Table:
        """Forward the queries routed to a split cell to the blocks of the subcells they need to search."""
        (subcells, offsets), queries, routes = (
            _read_split(first_block, split),
            _opened(query_batches),
            [],
        )
        tile = self._tile(queries)
        prior_detours = to_vector(queries["detour"])
        subcells = replace(subcells, slack=tile.cells.slack, n_nearby=self.n_nearby)
        limit = tile.limits.max(axis=0)
        for home_subcell, indices in group_by_key(
            np.arange(len(queries)), subcells.home(tile.vectors)
        ).items():
            positions, subcell_ids, _ = subcells.visits(
                tile.vectors[indices],
                home_subcell,
                limit[indices],
                prior_detours[indices],
            )
            routes.append(np.stack([indices[positions], subcell_ids]))
        query_idx, subcell_ids = np.hstack(routes)
        query_idx = np.repeat(query_idx, np.diff(offsets)[subcell_ids])
        block_ids = ranges(offsets[subcell_ids], offsets[subcell_ids + 1])
        is_unsearched = block_ids != to_vector(queries["block"])[query_idx]
        return self._parcels(
            queries, query_idx[is_unsearched], block_ids[is_unsearched]
        )

    def away(
        self, block_id: int, block: pa.Table | None, query_batches: pa.Table
    ) -> pa.Table:
        """Search a block for the queries routed to it. Return only those that improve on their home-block matches."""
        queries = _opened(query_batches)
        tile = self._tile(queries)
        if block is not None:
            tile.search(np.arange(len(queries)), block)
        matches = tile.found()
        return self._answers(queries, matches).filter(
            to_vector(matches.value_lengths()) > 0
        )

    def probe(
        self, probes: Broadcast[pa.Table], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Run an exact search for a few probe queries. A match's ``detour`` is the minimum slack needed to find it."""
        settle_worker()
        spaces = to_vector(probes.value["space"])
        searches = {}
        for space in np.unique(spaces):
            tile = self._tile(
                _with_infinite_limits(probes.value.filter(spaces == space))
            )
            sq_distances = tile.cells.squares(tile.vectors)
            searches[space] = tile, sq_distances, self._yardsticks(tile, sq_distances)
        for block_id, content, split in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            for space, (tile, sq_distances, reference_distances) in searches.items():
                if (
                    0
                    <= (cell := self._cell_of(block_id.as_py()) - tile.cells.first)
                    < len(tile.cells.pivots)
                ):
                    cell_detours = to_relative_distances(
                        sq_distances[:, cell], *reference_distances
                    )
                    block_detours = cell_detours + self._second_detours(
                        tile.vectors, block_id.as_py(), split
                    )
                    matches = self._probed(
                        tile, deserialize_table(content.as_buffer()), block_detours
                    )
                    yield matches.add_column(
                        0, "space", pa.array(np.full(len(matches), space))
                    )

    def _trips(self, tile: Tile, home_cell: int) -> Pairs:
        """Return the distinct (query, cell) pairs to search across all roles, each with its minimum detour."""
        routes = []
        for view, roles, queries in self.census.views(tile.cells, tile.parts):
            unique_queries, inverse = np.unique(queries, return_inverse=True)
            limit = np.zeros(len(unique_queries))
            np.maximum.at(limit, inverse, tile.limits[roles, queries])
            positions, cell_ids, detours = view.visits(
                tile.vectors[unique_queries], home_cell, limit
            )
            routes.append((unique_queries[positions], cell_ids, detours))
        query_idx, cell_ids, detours = concat_pairs(routes)
        order = np.lexsort((detours, cell_ids, query_idx))
        shortest = order[
            np.diff([query_idx[order], cell_ids[order]], prepend=-1).any(axis=0)
        ]
        return query_idx[shortest], cell_ids[shortest], detours[shortest]

    def _yardsticks(self, tile: Tile, sq_distances: np.ndarray) -> np.ndarray:
        """Compute both reference distances (:meth:`Cells.yardsticks`) per role and query, over its eligible cells."""
        reference_distances = np.ones((2, *tile.parts.shape))
        for view, roles, queries in self.census.views(tile.cells, tile.parts):
            unique_queries, inverse = np.unique(queries, return_inverse=True)
            per_query = np.vstack(
                [
                    np.hstack(view.yardsticks(sq_distances[unique_queries[chunk]]))
                    for chunk in view.chunks(unique_queries)
                ]
            )
            reference_distances[:, roles, queries] = per_query[inverse].T
        return reference_distances

    def _second_detours(
        self, vectors: np.ndarray, block: int, split: pa.BinaryScalar
    ) -> np.ndarray | float:
        if not split.is_valid:
            return 0.0
        subcells, offsets = _read_split(
            self.first_blocks[self._cell_of(block)],
            deserialize_table(split.as_buffer()),
        )
        return subcells.detours(vectors)[
            :, np.searchsorted(offsets, block, side="right") - 1
        ]

    def _probed(
        self, tile: Tile, block: pa.Table, block_detours: np.ndarray
    ) -> pa.RecordBatch:
        tile.search(np.arange(len(tile.vectors)), block)
        match_lists = tile.found()
        row_ids = to_vector(block["row_id"])
        candidates = _vectors(block)
        matches = pa.RecordBatch.from_struct_array(match_lists.flatten()).add_column(
            0, "probe", match_lists.value_parent_indices()
        )
        matches = matches.filter(np.isin(to_vector(matches["neighbor_id"]), row_ids))
        query_idx = to_vector(matches["probe"])
        candidate_idx = np.searchsorted(row_ids, to_vector(matches["neighbor_id"]))
        detours = block_detours[to_vector(matches["role"]), query_idx]
        if len(matches) and (subcells := fit_subcells(candidates, self.rows_per_cell)):
            inner_detours = subcells.detours(tile.vectors)[
                query_idx, subcells.home(candidates[candidate_idx])
            ]
            detours = np.maximum(detours, inner_detours / INNER_SLACK)
        return matches.select(["probe", "role", "distance"]).append_column(
            "detour", pa.array(detours)
        )

    def _tile(self, queries: pa.Table) -> Tile:
        space = queries["space"][0].as_py()
        cells = replace(
            self.cells.value[space],
            slack=self.slacks.get(space, np.inf),
            n_nearby=self.n_nearby,
        )
        return Tile(queries, cells, self.k, self.rows_per_cell)

    def _cell_of(self, block: int) -> int:
        return int(np.searchsorted(self.first_blocks, block, side="right")) - 1

    def _parcels(
        self,
        queries: pa.Table,
        query_idx: np.ndarray,
        block_ids: np.ndarray,
        **extra_cols: np.ndarray,
    ) -> pa.Table:
        """Serialize queries into one compressed batch per target block, appending any per-route ``extra_cols``."""
        routes_by_block = group_by_key(np.arange(len(block_ids)), block_ids)
        row_ids = to_vector(queries["row_id"])

        def serialize_batch(routes: np.ndarray) -> bytes:
            columns = zip(queries.column_names, queries.take(query_idx[routes]).columns)
            return serialize_table(
                pa.table(
                    dict(columns)
                    | {name: values[routes] for name, values in extra_cols.items()}
                )
            )

        query_batches = {
            "row_id": pa.array(
                [row_ids[query_idx[routes[0]]] for routes in routes_by_block.values()],
                pa.int64(),
            ),
            "block": pa.array(list(routes_by_block), pa.int64()),
            "cell": pa.array(map(self._cell_of, routes_by_block), pa.int32()),
            "n_rows": pa.array(map(len, routes_by_block.values()), pa.int64()),
            "parcel": pa.array(
                map(serialize_batch, routes_by_block.values()), pa.binary()
            ),
        }
        return pa.table(query_batches)

    @staticmethod
    def _answers(queries: pa.Table, matches: pa.ListArray) -> pa.Table:
        results = queries.select(_POINT_COLUMNS).append_column("found", matches)
        return results.append_column("is_short", queries["is_short"])

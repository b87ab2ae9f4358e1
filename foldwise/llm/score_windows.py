"""Find the top-k rows within score windows, using zone maps to skip blocks that cannot match.

Anchors are split into partitions (``tile``), as are candidate blocks (``shelf``), both in storage order. Each tile
is first cogrouped with just the zone maps to prune blocks that none of its anchors needs. Only the remaining blocks
are read, one block partition per task. Each anchor is multiplied only with blocks that overlap its windows, and a
window's lower bound rises once it has k matches. A task holds at most one tile and one block partition, and emits
at most k rows per window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.arrays import to_matrix, to_vector
from foldwise.llm.frames import materialize
from foldwise.llm.products import (
    OVERFLOW,
    VectorGroup,
    cast_exact,
    to_int64_scores,
    iter_vector_groups,
    select_exact_dtype,
    top_k_per_group,
)
from foldwise.llm.zone_maps import (
    BLOCK_KEY,
    ZONE_MAP_COLUMNS,
    BlockTable,
    ZoneMap,
    iter_block_rows,
    iter_zone_maps,
)
from foldwise.session import core_count
from foldwise.workers import settle_worker

# Maximum size of a tile or block partition, as doubles. Blocks are replicated per tile, so larger tiles shuffle less.
SIDE_BYTES = 32 << 20

_ANCHOR_BATCH_SIZE = 2048
_MATCHES_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("anchor_id", "window", "vec_id", "score")]
)


@dataclass(frozen=True)
class WindowQuery:
    """A query for the top ``k`` rows per window, among rows with either the anchor's label or any other label."""

    k: int
    same_label: bool


class AnchorGroup:
    """Anchors from one vector group, with their score windows (``floors`` to ``ceilings``) and running matches."""

    def __init__(self, table: pa.Table, vectors: VectorGroup, wanted: WindowQuery):
        table = table.drop_columns("embedding").take(vectors.rows)
        self._vectors, self._wanted = vectors, wanted
        self._doubles = vectors.matrix.astype(np.float64, copy=False)
        self._magnitudes = np.abs(self._doubles)
        self._ids = to_vector(table["vec_id"])
        self._labels = to_vector(table["label"])
        n_windows = len(table["floors"][0])
        self._floors, self._ceilings = (
            to_matrix(table[name], n_windows).T.copy()
            for name in ("floors", "ceilings")
        )
        # Tie-breaker: a row scoring exactly a window's lower bound needs a smaller id than this to replace a match.
        self._last_ids = np.full(self._floors.shape, OVERFLOW)
        self._finds = [np.empty((3, 0), np.int64)]

    def readers(self, zone_map: ZoneMap) -> np.ndarray:
        """Return the indices of the anchors that must scan the block described by ``zone_map``."""
        if len(zone_map.low) != self._vectors.width:
            return np.empty(0, np.int64)
        if self._wanted.same_label:
            may_match = (zone_map.least_label <= self._labels) & (
                self._labels <= zone_map.greatest_label
            )
        else:
            may_match = (zone_map.least_label != self._labels) | (
                self._labels != zone_map.greatest_label
            )
        min_scores, max_scores = zone_map.score_bounds(self._doubles, self._magnitudes)
        overlaps = (
            (self._floors <= max_scores)
            & (min_scores <= self._ceilings)
            & (self._floors <= self._ceilings)
        )
        return np.flatnonzero(may_match & overlaps.any(axis=0))

    def search(
        self, active_anchors: np.ndarray, block: pa.Table, vectors: VectorGroup
    ) -> None:
        """Score a block against the anchors indexed by ``active_anchors`` and record the matches."""
        dtype = select_exact_dtype(self._vectors, vectors)
        products = (
            cast_exact(self._vectors.matrix[active_anchors], dtype)
            @ cast_exact(vectors.matrix, dtype).T
        )
        products = to_int64_scores(products) if dtype is object else products
        lower_bounds = (
            self._floors[:, active_anchors].min(axis=0).astype(products.dtype)
        )
        upper_bounds = (
            self._ceilings[:, active_anchors].max(axis=0).astype(products.dtype)
        )
        active_idx, row_idx = np.nonzero(
            (lower_bounds[:, None] <= products) & (products <= upper_bounds[:, None])
        )

        anchor_idx = active_anchors[active_idx]
        ids = to_vector(block["vec_id"])[row_idx]
        scores = to_int64_scores(products[active_idx, row_idx])
        is_same_label = self._labels[anchor_idx] == to_vector(block["label"])[row_idx]
        is_eligible = (is_same_label == self._wanted.same_label) & (
            ids != self._ids[anchor_idx]
        )
        floors = self._floors[:, anchor_idx]
        is_better = (scores > floors) | (
            (scores == floors) & (ids <= self._last_ids[:, anchor_idx])
        )
        window_idx, pair_idx = np.nonzero(
            is_eligible & is_better & (scores <= self._ceilings[:, anchor_idx])
        )
        self._finds.append(
            np.stack(
                [
                    window_idx * len(self._ids) + anchor_idx[pair_idx],
                    scores[pair_idx],
                    ids[pair_idx],
                ]
            )
        )
        if (
            sum(matches.shape[1] for matches in self._finds[1:])
            > self._finds[0].shape[1] // 2
        ):
            self._narrow()

    def found(self) -> pa.RecordBatch:
        """Return the top-k matches for every window."""
        self._narrow()
        group_ids, scores, ids = self._finds[0]
        window_idx, anchor_idx = np.divmod(group_ids, len(self._ids))
        return pa.record_batch(
            [self._ids[anchor_idx], window_idx, ids, scores], schema=_MATCHES_SCHEMA
        )

    def _narrow(self) -> None:
        group_ids, scores, ids = matches = np.hstack(self._finds)
        top_k_idx, kth_idx = top_k_per_group(group_ids, scores, ids, self._wanted.k)
        (
            self._floors.flat[group_ids[kth_idx]],
            self._last_ids.flat[group_ids[kth_idx]],
        ) = (scores[kth_idx], ids[kth_idx])
        self._finds = [matches[:, top_k_idx]]


def _iter_anchor_groups(tile: pa.Table, wanted: WindowQuery) -> Iterator[AnchorGroup]:
    settle_worker()
    if len(tile):
        table = pa.concat_tables(iter_block_rows(tile)).combine_chunks()
        for vectors in iter_vector_groups(table["embedding"]):
            yield from (
                AnchorGroup(table, batch, wanted)
                for batch in vectors.portions(_ANCHOR_BATCH_SIZE)
            )


def _prune_blocks(wanted: WindowQuery, tile: pa.Table, zones: pa.Table) -> pa.Table:
    groups = list(_iter_anchor_groups(tile, wanted))
    needs_scan = [
        any(len(anchors.readers(zone_map)) for anchors in groups)
        for zone_map in iter_zone_maps(zones)
    ]
    return zones.filter(pa.array(needs_scan, pa.bool_())).select(["tile", *BLOCK_KEY])


def _search_blocks(wanted: WindowQuery, tile: pa.Table, shelf: pa.Table) -> pa.Table:
    groups = list(_iter_anchor_groups(tile, wanted))
    for zone_map, block in zip(iter_zone_maps(shelf), iter_block_rows(shelf)):
        (vectors,) = iter_vector_groups(block["embedding"])
        for anchors in groups:
            if len(active_anchors := anchors.readers(zone_map)):
                anchors.search(active_anchors, block, vectors)
    return pa.Table.from_batches(
        [anchors.found() for anchors in groups], _MATCHES_SCHEMA
    )


def _meet(
    tiles: DataFrame, blocks: DataFrame, partition_col: str, func: partial, schema: str
) -> DataFrame:
    cogrouped = tiles.groupBy("tile", partition_col).cogroup(
        blocks.groupBy("tile", partition_col)
    )
    return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)


def plan_block_reads(
    tiles: DataFrame,
    n_tiles: int,
    index: BlockTable,
    section_rows: int,
    wanted: WindowQuery,
) -> DataFrame:
    """Return the keys of the blocks that each ``tile`` must read. Zone maps are checked one section at a time."""
    section_id, n_sections = index.stretches(section_rows)
    all_tile_ids, all_section_ids = (
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (n_tiles, n_sections)
    )
    zones = index.blocks.select(
        *BLOCK_KEY,
        *ZONE_MAP_COLUMNS,
        section_id.alias("section"),
        all_tile_ids.alias("tile"),
    )
    tiles = tiles.withColumn("section", all_section_ids)
    return materialize(
        _meet(
            tiles,
            zones,
            "section",
            partial(_prune_blocks, wanted),
            "tile int, file int, first_row long",
        )
    )


def search_windows(
    anchors: BlockTable,
    index: BlockTable,
    wanted: WindowQuery,
    block_rows: int,
    task_rows: int | None = None,
) -> DataFrame:
    """Return the top-k index rows per window: ``anchor_id``, ``window``, one-based ``rank``, ``vec_id`` and ``score``.

    All anchors have ``floors`` and ``ceilings`` arrays of equal length, and ``window`` is a zero-based index into them.
    Each task gets about ``task_rows`` rows from each table; by default, as many as fit in ``SIDE_BYTES``.
    """
    task_rows = task_rows or max(SIDE_BYTES // (8 * index.widest), block_rows)
    tile_id, n_tiles = anchors.stretches(task_rows)
    tiles = anchors.blocks.select(tile_id.alias("tile"), "content")
    read_plan = plan_block_reads(
        tiles, n_tiles, index, task_rows * max(block_rows // 4, 1), wanted
    )

    rows_per_core = index.n_rows * n_tiles // core_count(tiles.sparkSession) + 1
    partition_id, _ = index.stretches(min(task_rows, rows_per_core))
    task_keys = read_plan.select(
        F.col("tile").alias("visitor"), partition_id.alias("shelf")
    ).distinct()
    replicated_tiles = tiles.join(task_keys, F.col("tile") == F.col("visitor")).drop(
        "visitor"
    )
    blocks = index.read(read_plan).withColumn("shelf", partition_id)
    schema = ", ".join(f"{name} long" for name in _MATCHES_SCHEMA.names)
    matches = _meet(
        replicated_tiles, blocks, "shelf", partial(_search_blocks, wanted), schema
    )
    rank = F.row_number().over(
        Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= wanted.k)

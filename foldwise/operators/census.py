"""Identify the cells that can contain a query's neighbours, given that rows from its own part are excluded.

Random folds are mixed in every cell, but folds by time, site or group are not: a query is surrounded by rows from its
own part, and its eligible neighbours are many cells away. A per-cell summary lets the search prune the cells between.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.cells import Cells, group_by_key

# Part IDs are 32-bit, so these sentinels cannot collide with them.
MIXED, EMPTY = 1 << 32, -(1 << 32)


@dataclass(frozen=True, eq=False)
class CellPartSummary:
    """The part ID shared by all candidates for each role and cell, or ``MIXED`` or ``EMPTY`` if there is none."""

    sole_parts: np.ndarray

    @classmethod
    def take(
        cls, candidates_df: DataFrame, n_cells: int
    ) -> tuple[CellPartSummary, np.ndarray]:
        """Compute the summary and per-cell row counts in one pass. Their size is independent of row and part counts."""
        roles_df = candidates_df.select(
            "cell", F.posexplode("roles").alias("role", "own")
        )
        part = F.when(F.col("own.is_candidate"), F.col("own.part").cast("long"))
        sole_part = (
            F.when(F.min(part) == F.max(part), F.min(part))
            .when(F.count(part) > 0, MIXED)
            .otherwise(EMPTY)
        )
        cell_stats = (
            roles_df.groupBy("role", "cell").agg(sole_part, F.count("*")).collect()
        )
        roles, cells, parts, counts = np.array(cell_stats, np.int64).reshape(-1, 4).T
        sole_parts = np.full((roles.max(initial=0) + 1, n_cells), EMPTY)
        n_rows = np.zeros(n_cells, np.int64)
        sole_parts[roles, cells], n_rows[cells] = parts, counts
        return cls(sole_parts), n_rows

    def views(
        self, cells: Cells, parts_by_role: np.ndarray
    ) -> Iterator[tuple[Cells, np.ndarray, np.ndarray]]:
        """Yield (cells, roles, query indices) for each distinct open-cell mask, given part IDs by role and query."""
        pairs_by_mask: dict[bytes, list[np.ndarray]] = {}
        space_parts = self.sole_parts[:, cells.first : cells.first + len(cells.pivots)]
        for role, (parts, cell_parts) in enumerate(
            zip(parts_by_role.astype(np.int64), space_parts)
        ):
            for part, queries in group_by_key(
                np.arange(len(parts)),
                np.where(np.isin(parts, cell_parts), parts, EMPTY),
            ).items():
                mask = (cell_parts != part) & (cell_parts != EMPTY)
                pairs_by_mask.setdefault(mask.tobytes(), []).append(
                    np.stack([np.full_like(queries, role), queries])
                )
        for mask, pairs in pairs_by_mask.items():
            yield replace(cells, is_open=np.frombuffer(mask, bool)), *np.hstack(pairs)

"""The k-nearest-neighbour search that each task of the neighbour join runs on a query block and a candidate block.

A matrix product gives cheap lower bounds on the distances. Exact distances are computed only for the few pairs
that those bounds cannot prune.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Distances are rounded to this many decimals for comparison, so that ties do not depend on summation order.
DISTANCE_DECIMALS = 6
ROUNDING_MARGIN = 2 * 10.0**-DISTANCE_DECIMALS

_QUERIES_PER_TILE = 256
_PAIRS_PER_TILE = 1 << 20
_VALUES_PER_CHUNK = 1 << 15
_MIN_ROWS_PER_CHUNK = 256

# Maximum number of bounding hyperplanes per block, and the number of queries needed to justify each one.
_MAX_PLANES = 48
_QUERIES_PER_PLANE = 16

# One exact distance costs about as much as this many full-dimensional lower bounds.
_EXACT_DISTANCE_COST = 32

# Query indices, candidate indices and rounded squared distances.
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

# Reduces the dimensionality of a matrix's rows without increasing any pairwise distance.
Sketch = Callable[[np.ndarray], np.ndarray]


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def sketched(centre: np.ndarray, axes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Project points onto orthonormal axes and append the residual norm. Pairwise distances never increase."""
    centred = points - centre
    coords = centred @ axes.T
    return np.column_stack(
        [coords, np.sqrt(np.maximum(squared_norms(centred) - squared_norms(coords), 0))]
    )


def _chunk_slices(rows: np.ndarray) -> list[slice]:
    size = max(_VALUES_PER_CHUNK // rows.shape[1], _MIN_ROWS_PER_CHUNK)
    return [slice(start, start + size) for start in range(0, max(len(rows), 1), size)]


def apply_in_chunks(
    func: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Apply a row-wise function in chunks to avoid a temporary copy of the whole matrix."""
    return np.concatenate([func(rows[chunk]) for chunk in _chunk_slices(rows)])


def concat_pairs(parts: list[Pairs]) -> Pairs:
    empty = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(np.concatenate(column) for column in zip(empty, *parts))


def _argsort_pairs(
    query: np.ndarray, candidate: np.ndarray, distance: np.ndarray
) -> np.ndarray:
    """Return the indices that sort pairs by query, distance and candidate.

    Sorting integers is many times faster than a multi-column sort, so each pair's query, leading distance bits and
    position are packed into one integer. Only pairs that tie on the first two are re-sorted.
    """
    query_bits = int(query.max(initial=0)).bit_length()
    position_bits = len(query).bit_length()
    distance_prefix = distance.view(np.int64) >> (query_bits + position_bits)
    packed = np.sort(
        (query << (63 - query_bits))
        | (distance_prefix << position_bits)
        | np.arange(len(query))
    )
    order = packed & ((1 << position_bits) - 1)
    keys = packed >> position_bits
    equals_previous = np.zeros(len(keys) + 1, bool)
    equals_previous[1:-1] = keys[1:] == keys[:-1]
    tied = np.flatnonzero(equals_previous[1:] | equals_previous[:-1])
    order[tied] = order[tied][
        np.lexsort((candidate[order[tied]], distance[order[tied]], keys[tied]))
    ]
    return order


def keep_nearest(pairs: Pairs, k: int, limit: np.ndarray) -> Pairs:
    """Return each query's top k pairs by distance, then candidate. Lowers ``limit`` in place to the k-th distance.

    Any extra columns in ``pairs`` are preserved.
    """
    in_range = np.flatnonzero(pairs[2] <= limit[pairs[0]])
    order = (
        in_range[_argsort_pairs(*(column[in_range] for column in pairs[:3]))]
        if len(in_range)
        else in_range
    )
    query = pairs[0][order]
    is_top_k = np.ones(len(order), bool)
    is_top_k[k:] = query[k:] != query[:-k]
    order = order[is_top_k]
    query, _, distance, *_ = top_k = tuple(column[order] for column in pairs)
    shifted_query = query[k - 1 :]
    kth_idx = k - 1 + np.flatnonzero(shifted_query == query[: len(shifted_query)])
    limit[query[kth_idx]] = distance[kth_idx]
    return top_k


def _squared_distance_bound(limit: np.ndarray) -> np.ndarray:
    """Return an upper bound on the squared distances that fall within ``limit`` after rounding."""
    return limit * (1 + 1e-6) + ROUNDING_MARGIN


def _find_set_bits(bitmap: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the positions of the set bits among the first ``n_bits``. Skips zero bytes, as the bitmap is sparse."""
    byte_idx = np.flatnonzero(bitmap != 0)
    bit_idx = np.flatnonzero(np.unpackbits(bitmap[byte_idx]).view(bool))
    positions = (byte_idx[bit_idx >> 3] << 3) | (bit_idx & 7)
    return positions[: np.searchsorted(positions, n_bits)]


class _DistanceLowerBounds:
    """Lower bounds on the squared distances between the rows of two matrices, given by ``left @ right.T + own``.

    The product uses single precision, so the norms are scaled down by its worst-case rounding error to keep the bound
    valid. Rows already rounded to single precision need a zero ``centre``, as their errors are relative to the origin.
    """

    def __init__(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        centre: np.ndarray | None = None,
    ):
        centre = (
            np.median(queries[:: -(-len(queries) // 63)], axis=0)
            if centre is None
            else centre
        )
        self._error = (queries.shape[1] + 8) * float(np.finfo(np.float32).eps)
        scale = 1 - self._error
        self.own, norms = (
            scale * apply_in_chunks(lambda batch: squared_norms(batch - centre), rows)
            for rows in (queries, candidates)
        )
        dtype = (
            np.float32
            if max(self.own.max(), norms.max(initial=0)) < 1e30
            else np.float64
        )
        self.left, self.right = (
            np.ones((len(rows), len(centre) + 1), dtype)
            for rows in (queries, candidates)
        )
        for chunk in _chunk_slices(queries):
            self.left[chunk, :-1] = queries[chunk] - centre
        for chunk in _chunk_slices(candidates):
            self.right[chunk, :-1] = -2 * (candidates[chunk] - centre)
        self.right[:, -1] = norms

    def floors(self) -> np.ndarray:
        """Return a lower bound on each query's squared distance to its nearest candidate.

        Uses supporting hyperplanes of the candidate set, with normals pointing towards a sample of the queries.
        """
        queries = self.left[:, :-1]
        scaled = self.right[:, :-1]
        sample = queries[:: max(len(queries) // _MAX_PLANES + 1, _QUERIES_PER_PLANE)]
        normals = (
            sample
            + scaled[:: len(scaled) // _MIN_ROWS_PER_CHUNK + 1].mean(
                axis=0, dtype=np.float64
            )
            / 2
        )
        normals = (normals / (np.sqrt(squared_norms(normals))[:, None] + 1e-30)).astype(
            queries.dtype
        )
        offsets = (
            apply_in_chunks(
                lambda batch: (normals @ batch.T).min(axis=1)[None], scaled
            ).min(axis=0)
            / -2
        )
        error_margin = (
            2 * self._error * (np.sqrt(self.own) + np.sqrt(self.right[:, -1].max()))
        )
        return (
            np.fmax(
                (normals @ queries.T - offsets[:, None]).max(axis=0) - error_margin, 0
            )
            ** 2
        )


class BlockSearch:
    """Finds the nearest candidates for a block of queries. Both inputs must be non-empty.

    An optional ``sketch`` makes the bounds cheaper. The search falls back to full vectors once it prunes too few
    pairs to be worthwhile. Precomputed candidate ``sketches`` may be passed in single precision.
    """

    def __init__(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        k: int,
        sketch: Sketch | None = None,
        sketches: np.ndarray | None = None,
    ):
        self._queries = queries
        self._candidates = candidates
        self._k = k
        self._is_sketched = sketch is not None
        if sketches is None:
            self._bounds = _DistanceLowerBounds(
                *(
                    apply_in_chunks(sketch, rows) if sketch else rows
                    for rows in (queries, candidates)
                )
            )
        else:
            self._bounds = _DistanceLowerBounds(
                apply_in_chunks(sketch, queries), sketches, np.zeros(sketches.shape[1])
            )
        self._floors = self._bounds.floors()
        self._n_wasted = 0

    def nearest(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, limit: np.ndarray
    ) -> Pairs:
        """Return the k nearest of ``candidate_idx`` for each query in ``query_idx``, breaking ties by lowest index.

        Candidates farther than a query's entry in ``limit`` are excluded, and the entry is lowered in place to the
        distance of the k-th neighbour found.
        """
        query_idx = query_idx[
            self._floors[query_idx] <= _squared_distance_bound(limit[query_idx])
        ]
        if not (len(query_idx) and len(candidate_idx)):
            return concat_pairs([])
        results = []
        right = self._bounds.right.take(candidate_idx, axis=0)
        tile_size = min(_QUERIES_PER_TILE, _PAIRS_PER_TILE // len(candidate_idx) + 1)
        for start in range(0, len(query_idx), tile_size):
            tile = query_idx[start : start + tile_size]
            shortlist = self._shortlist(
                tile, candidate_idx, self._bounds.left[tile] @ right.T, limit
            )
            results.append(keep_nearest(shortlist, self._k, limit))
            self._n_wasted += len(shortlist[0]) - len(tile) * (
                4 * self._k + len(candidate_idx) / _EXACT_DISTANCE_COST
            )
            if self._is_sketched and self._n_wasted > len(self._candidates):
                self._bounds, self._is_sketched = (
                    _DistanceLowerBounds(self._queries, self._candidates),
                    False,
                )
                right = self._bounds.right[candidate_idx]
        return concat_pairs(results)

    def _shortlist(
        self,
        tile: np.ndarray,
        candidate_idx: np.ndarray,
        products: np.ndarray,
        limit: np.ndarray,
    ) -> Pairs:
        """Return a superset of each tile query's k nearest pairs within its limit, with exact distances."""
        probed_mask, results = 0, []
        if np.isinf(limit[tile]).any() and len(candidate_idx) >= self._k:
            # The minima of k groups come from k distinct candidates, so their distances give an initial limit.
            n_groups = min(8 * self._k, len(candidate_idx))
            minima = (
                products[:, : len(candidate_idx) // n_groups * n_groups]
                .reshape(len(tile), -1, n_groups)
                .min(axis=1)
            )
            probed_mask = np.packbits(
                products <= np.partition(minima, self._k - 1, axis=1)[:, [self._k - 1]]
            )
            results.append(
                keep_nearest(
                    self._measure(tile, candidate_idx, probed_mask), self._k, limit
                )
            )
        threshold = (
            _squared_distance_bound(limit[tile]) - self._bounds.own[tile]
        ).astype(products.dtype)
        remaining_mask = ~(np.packbits(products > threshold[:, None]) | probed_mask)
        return concat_pairs(
            [*results, self._measure(tile, candidate_idx, remaining_mask)]
        )

    def _measure(
        self, tile: np.ndarray, candidate_idx: np.ndarray, mask: np.ndarray
    ) -> Pairs:
        """Compute exact squared distances for the pairs that a bit-packed mask selects from a tile's product matrix."""
        flat_idx = _find_set_bits(mask, len(tile) * len(candidate_idx))
        query = tile[flat_idx // len(candidate_idx)]
        candidate = candidate_idx[flat_idx % len(candidate_idx)]
        distance = np.empty(len(flat_idx))
        chunk_size = max(_VALUES_PER_CHUNK // self._queries.shape[1], 1)
        for start in range(0, len(flat_idx), chunk_size):
            differences = self._queries.take(query[start : start + chunk_size], axis=0)
            differences -= self._candidates.take(
                candidate[start : start + chunk_size], axis=0
            )
            distance[start : start + chunk_size] = squared_norms(differences)
        return (
            query,
            candidate,
            np.where(distance < 2.0**53, distance.round(DISTANCE_DECIMALS), distance),
        )

"""Exact inner-product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, PODC 2004).

An inner product is the sum of m partial scores, one per slice of the dimensions, so each query has m score lists.
A partial score is at most the product of the two slices' norms, so ordering candidates by descending norm gives an
upper bound on the rest of a list without computing it.

1. Score the head of each list, i.e. the highest-norm candidates. Their k-th best total is a safe cutoff.
2. Send the cutoff to the blocks whose upper bound reaches it. A row must score at least cutoff / m in some list, so
   each list is scanned only as far as an entry can reach that uniform threshold. Prune rows that miss the cutoff
   even if all their unread entries are just below the threshold.
3. Compute the missing entries of the remaining rows and rank their exact totals.

The head and the tail are disjoint, so no entry is computed twice. Candidates whose norm is too small for a query
are never paired with it. Only totals that reach the cutoff are shuffled, at most k per query and block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.arrays import to_vector
from foldwise.functions.numeric import constant_array
from foldwise.llm.frames import materialize
from foldwise.llm.products import (
    OVERFLOW,
    VectorGroup,
    cast_exact,
    to_int64_scores,
    iter_vector_groups,
    checked_score,
    select_exact_dtype,
    top_k_per_group,
    lengths_of,
    prepare_integer_vectors,
)
from foldwise.session import core_count
from foldwise.workers import settle_worker, ship_package

NO_CUTOFF = -OVERFLOW
# Maximum size of a query or candidate block as doubles. Each side is replicated once per block of the other.
BLOCK_BYTES = 32 << 20
MIN_BLOCK_ROWS = 4096

# Norms are bucketed on a logarithmic scale to keep the histogram small.
_NORM_BUCKETS_PER_DOUBLING = 8
_N_NORM_BUCKETS = 512
_ENTRIES_PER_BATCH = 1 << 21
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


class SlicedVectors:
    """Vectors and their ids, split into dimension slices and cast to a dtype that keeps their products exact."""

    def __init__(self, ids: np.ndarray, vectors: VectorGroup, n_lists: int, kind: type):
        bounds = pairwise(vectors.width * i // n_lists for i in range(n_lists + 1))
        slices = [vectors.matrix[:, start:end] for start, end in bounds]
        self.ids, self.kind = ids[vectors.rows], kind
        self.parts = [cast_exact(part, kind) for part in slices]
        self.lengths = list(map(lengths_of, slices))


class ScoreLists:
    """Threshold-pruned score lists for queries against a block. ``n_entries`` counts the partial scores computed."""

    def __init__(
        self, queries: SlicedVectors, block: SlicedVectors, cutoffs: np.ndarray
    ):
        self._queries = queries
        self._block = block
        self._cutoffs = cutoffs.copy()
        self._rows, self._entries, thresholds = [], [], self._thresholds()
        for left, right, query_norms, candidate_norms in zip(
            queries.parts, block.parts, queries.lengths, block.lengths
        ):
            with np.errstate(divide="ignore", invalid="ignore"):
                min_norm = np.where(thresholds > 0, thresholds / query_norms, 0).min()
            rows = np.flatnonzero(candidate_norms >= min_norm)
            self._rows.append(rows)
            self._entries.append(
                left @ (right if len(rows) == len(right) else right[rows]).T
            )
        self.n_entries = sum(entries.size for entries in self._entries)

    def best(self, k: int) -> pa.RecordBatch:
        """Return each query's top k rows that reach its cutoff. Missing cutoffs are derived from the list heads."""
        if (self._cutoffs == NO_CUTOFF).any():
            query_idx, ids, scores = self._resolve(*self._heads(k))
            kth_idx = top_k_per_group(query_idx, scores, ids, k)[1]
            self._cutoffs[query_idx[kth_idx]] = scores[kth_idx]
        query_idx, ids, scores = self._resolve(*self.sufficient())
        top_idx = top_k_per_group(query_idx, scores, ids, k)[0]
        return pa.record_batch(
            [self._queries.ids[query_idx[top_idx]], ids[top_idx], scores[top_idx]],
            schema=_HITS_SCHEMA,
        )

    def sufficient(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) pairs with a partial score at or above the uniform threshold."""
        thresholds = cast_exact(self._thresholds(), self._block.kind)
        selected = []
        for entries in self._entries:
            meets_threshold = entries >= thresholds[:, None]
            meets_threshold[self._cutoffs == NO_CUTOFF] = True
            selected.append(
                np.divmod(np.flatnonzero(meets_threshold), entries.shape[1])
            )
        return self._pairs(selected)

    def _thresholds(self) -> np.ndarray:
        return -(-self._cutoffs // len(self._block.parts))

    def _heads(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's top rows for queries without a cutoff. Takes k + 1, since one may be a self-match."""
        query_idx = np.flatnonzero(self._cutoffs == NO_CUTOFF)
        size = min(k + 1, len(self._block.ids))
        heads = (
            np.argpartition(entries[query_idx], -size, axis=1)[:, -size:]
            for entries in self._entries
        )
        return self._pairs(
            [(query_idx.repeat(size), positions.ravel()) for positions in heads]
        )

    def _pairs(
        self, selected: list[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[np.ndarray, np.ndarray]:
        n_rows = len(self._block.ids)
        pair_keys = [
            query_idx * n_rows + rows[positions]
            for rows, (query_idx, positions) in zip(self._rows, selected)
        ]
        query_idx, row_idx = np.divmod(np.unique(np.concatenate(pair_keys)), n_rows)
        ids_differ = self._queries.ids[query_idx] != self._block.ids[row_idx]
        return query_idx[ids_differ], row_idx[ids_differ]

    def _resolve(
        self, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, candidate id and exact score of each pair that reaches the cutoff."""
        bounds = np.tile(
            cast_exact(self._thresholds() - 1, self._block.kind)[query_idx],
            (len(self._rows), 1),
        )
        scored_masks = [np.isin(row_idx, rows, kind="table") for rows in self._rows]
        for list_bounds, is_scored, rows, entries in zip(
            bounds, scored_masks, self._rows, self._entries
        ):
            list_bounds[is_scored] = entries[
                query_idx[is_scored], np.searchsorted(rows, row_idx[is_scored])
            ]
        may_meet_cutoff = (
            to_int64_scores(bounds.sum(axis=0)) >= self._cutoffs[query_idx]
        )
        for list_bounds, is_scored, left, right in zip(
            bounds, scored_masks, self._queries.parts, self._block.parts
        ):
            missing = np.flatnonzero(may_meet_cutoff & ~is_scored)
            for chunk in np.array_split(
                missing, len(missing) * left.shape[1] // _ENTRIES_PER_BATCH + 1
            ):
                list_bounds[chunk] = (
                    left[query_idx[chunk]] * right[row_idx[chunk]]
                ).sum(axis=1)
            self.n_entries += len(missing)
        scores = to_int64_scores(bounds.sum(axis=0))
        meets_cutoff = scores >= self._cutoffs[query_idx]
        return (
            query_idx[meets_cutoff],
            self._block.ids[row_idx[meets_cutoff]],
            scores[meets_cutoff],
        )


def iter_score_lists(
    queries: pa.Table, block: pa.Table, n_lists: int
) -> Iterator[ScoreLists]:
    """Yield score lists in batches of bounded size. Queries need ``cutoff`` and ``grade`` (norm bucket) columns."""
    queries = queries.sort_by("grade")
    query_ids = to_vector(queries["vec_id"])
    cutoffs = to_vector(queries["cutoff"])
    for query_group, candidate_group in product(
        iter_vector_groups(queries["embedding"]), iter_vector_groups(block["embedding"])
    ):
        if query_group.width == candidate_group.width:
            dtype = select_exact_dtype(query_group, candidate_group)
            candidates = SlicedVectors(
                to_vector(block["vec_id"]), candidate_group, n_lists, dtype
            )
            for chunk in query_group.portions(
                max(_ENTRIES_PER_BATCH // (n_lists * len(candidates.ids)), 1)
            ):
                yield ScoreLists(
                    SlicedVectors(query_ids, chunk, n_lists, dtype),
                    candidates,
                    cutoffs[chunk.rows],
                )


def _l2_norm(vector_col: str) -> Column:
    return F.sqrt(
        F.aggregate(vector_col, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _norm_bucket(norm: Column) -> Column:
    return F.least(
        F.ceil(_NORM_BUCKETS_PER_DOUBLING * F.log2(1 + norm)),
        F.lit(_N_NORM_BUCKETS - 1),
    ).cast("int")


class _NormHistogram:
    """Row counts per norm bucket (``grade``). Rows are ordered by bucket, then by hash within each bucket."""

    def __init__(self, df: DataFrame, longest_first: bool):
        self._counts = np.zeros(_N_NORM_BUCKETS, np.int64)
        self.widest = 1
        for bucket, count, width in (
            df.groupBy("grade").agg(F.count("*"), F.max(F.size("embedding"))).collect()
        ):
            self._counts[bucket], self.widest = count, max(self.widest, width)
        self._ends = (
            self._counts[::-1].cumsum()[::-1]
            if longest_first
            else self._counts.cumsum()
        )
        self.n_rows = int(self._counts.sum())

    def place(self, seed: int = 0) -> Column:
        """Return each row's position in the ordering, assigned by hash within its bucket."""
        return self.last_place() - F.pmod(
            F.xxhash64("vec_id", F.lit(seed)), self._of_grade(self._counts)
        )

    def last_place(self) -> Column:
        """Return the last position in or before a row's bucket, or -1. The row may come from any DataFrame."""
        return self._of_grade(self._ends - 1)

    @staticmethod
    def _of_grade(values: np.ndarray) -> Column:
        return F.get(constant_array(values, "bigint"), F.col("grade"))


def _search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_lists: int,
    block_rows: int | None,
) -> DataFrame:
    """Score each query against the blocks that contain candidates in its norm bucket (``grade``) or a higher one."""
    query_hist = _NormHistogram(queries, longest_first=False)
    candidate_hist = _NormHistogram(candidates, longest_first=True)
    max_rows = max(
        BLOCK_BYTES // (8 * max(query_hist.widest, candidate_hist.widest)), 1
    )
    size = block_rows or min(
        max(
            candidate_hist.n_rows // core_count(queries.sparkSession) + 1,
            MIN_BLOCK_ROWS,
        ),
        max_rows,
    )

    def assign_blocks(
        df: DataFrame,
        hist: _NormHistogram,
        other_hist: _NormHistogram,
        key_cols: tuple[str, str],
    ) -> DataFrame:
        block, last_other_block = (
            F.call_function("div", pos, F.lit(size))
            for pos in (hist.place(), other_hist.last_place())
        )
        eligible = df.filter(other_hist.last_place() >= 0).withColumn(
            key_cols[0], block
        )
        return eligible.withColumn(
            key_cols[1], F.explode(F.sequence(F.lit(0).cast("long"), last_other_block))
        )

    def search_block(query_block: pa.Table, block: pa.Table) -> pa.Table:
        settle_worker()
        return pa.Table.from_batches(
            [lists.best(k) for lists in iter_score_lists(query_block, block, n_lists)],
            _HITS_SCHEMA,
        )

    left = assign_blocks(
        queries, query_hist, candidate_hist, ("tile", "block")
    ).groupBy("tile", "block")
    right = assign_blocks(
        candidates, candidate_hist, query_hist, ("block", "tile")
    ).groupBy("tile", "block")
    return left.cogroup(right).applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    n_lists: int = 2,
    block_rows: int | None = None,
    scale: int | None = None,
) -> DataFrame:
    """Return each query's top k inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantized to floor(``scale`` * x); integer vectors
    need no scale. Self-matches by id are excluded, ties go to the smaller id, and a query with fewer than k candidates
    returns them all. Only vectors of the same dimension are compared. Both sides are partitioned into blocks of about
    ``block_rows`` rows, by default as many as fit in ``BLOCK_BYTES``, so neither has to fit in memory on one node.

    Rows are dropped if their id or vector is null, or the vector contains a null or non-finite value. Rows are
    deduplicated by id. Other columns are ignored, and the result is empty if either input is. Scores are exact at
    any magnitude; an error is raised if a score in the result does not fit in 64 bits.
    """
    if min(k, n_lists, 1 if block_rows is None else block_rows) < 1:
        raise ValueError("k, n_lists and block_rows must be positive")
    ship_package(queries.sparkSession)
    queries, candidates = (
        prepare_integer_vectors(df.select("vec_id", "embedding"), scale)
        for df in (queries, candidates)
    )
    queries, candidates = materialize(queries), materialize(
        candidates.withColumn("grade", _norm_bucket(_l2_norm("embedding")))
    )

    # With sqrt(B) of the B blocks in the head, the head and tail each shuffle about k * sqrt(B) scores per query.
    hist = _NormHistogram(candidates, longest_first=True)
    n_head = min(
        math.ceil(hist.n_rows / 8),
        math.isqrt(hist.n_rows * (block_rows or MIN_BLOCK_ROWS)),
    )
    in_head = hist.place(seed=1) < n_head
    head_queries = queries.withColumns({"cutoff": F.lit(NO_CUTOFF), "grade": F.lit(0)})
    head_hits = materialize(
        _rank_hits(
            _search_blocks(
                head_queries, candidates.filter(in_head), k, n_lists, block_rows
            ),
            k,
        )
    )

    cutoffs = head_hits.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS cutoff"
    )
    cutoff = F.coalesce("cutoff", F.lit(NO_CUTOFF))
    min_norm = F.when(
        cutoff > 0, cutoff / _l2_norm("embedding") * (1 - 1e-9)
    ).otherwise(0)
    tail_queries = queries.join(cutoffs, "vec_id", "left").withColumns(
        {"cutoff": cutoff, "grade": _norm_bucket(min_norm)}
    )
    tail_hits = _search_blocks(
        materialize(tail_queries), candidates.filter(~in_head), k, n_lists, block_rows
    )
    return _rank_hits(head_hits.drop("rank").unionByName(tail_hits), k).withColumn(
        "score", checked_score(F.col("score"))
    )

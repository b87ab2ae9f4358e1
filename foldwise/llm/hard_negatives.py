"""Hard negative mining: find rows with a different label that score slightly lower than a positive.

Candidates are sorted along a Hilbert curve and stored as Parquet blocks with zone maps. Each positive of an anchor
defines a score window, and interval arithmetic on the zone maps determines which blocks can overlap it. Positives
are found the same way, in blocks sorted by label first. The bounds are only used for pruning, so results are exact.

Block pruning is effective when the vectors are clustered or low-dimensional. When they are spread uniformly over many
dimensions, every bounding box is wide and nearly every block is scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.frames import materialize
from foldwise.llm.hilbert import with_hilbert_positions
from foldwise.llm.products import OVERFLOW, checked_score, prepare_integer_vectors
from foldwise.llm.score_windows import WindowQuery, search_windows
from foldwise.llm.zone_maps import BlockTable


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives per anchor and negatives per positive, and the score range for negatives.

    A negative scores between ``least_percent`` and ``most_percent`` of its positive's score, inclusive. The upper
    bound excludes rows so similar to the anchor that they are probably mislabelled.
    """

    n_positives: int = 5
    n_negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95

    def __post_init__(self) -> None:
        if (
            min(self.n_positives, self.n_negatives) < 1
            or not 0 <= self.least_percent < self.most_percent <= 100
        ):
            raise ValueError(
                "the counts must be positive, and the percentages rise within 0 to 100"
            )

    def window(self, score: Column) -> Column:
        """Return the score ``floor`` and ``ceiling`` for a positive's negatives. A null score gives an empty window."""
        one_percent = score.cast("decimal(19, 0)") / 100
        floor = F.ceil(one_percent * self.least_percent).cast("long")
        ceiling = F.when(score == OVERFLOW, score).otherwise(
            F.floor(one_percent * self.most_percent).cast("long")
        )
        empty = F.struct(
            F.lit(OVERFLOW).alias("floor"), F.lit(-OVERFLOW).alias("ceiling")
        )
        return F.when(
            floor <= ceiling, F.struct(floor.alias("floor"), ceiling.alias("ceiling"))
        ).otherwise(empty)


def _with_score_windows(
    anchors: DataFrame, positives: DataFrame, config: MiningConfig
) -> DataFrame:
    scores = [
        F.max(F.when(F.col("window") == i, F.col("positive_score")))
        for i in range(config.n_positives)
    ]
    anchor_scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array(*scores).alias("scores")
    )
    windows = F.transform("scores", config.window)
    bounds = anchor_scores.select(
        "vec_id", windows["floor"].alias("floors"), windows["ceiling"].alias("ceilings")
    )
    return materialize(anchors.join(bounds, "vec_id"))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    scale: int | None = None,
    block_rows: int = 256,
    task_rows: int | None = None,
) -> DataFrame:
    """Mine training triplets for rows matching ``is_anchor`` from a table of ``vec_id``, ``embedding`` and ``label``.

    A row's score is its inner product with the anchor, after each component x is quantised to floor(``scale`` * x).
    Integer vectors need no scale. An anchor's positives are the top-scoring other rows with the same label, and a
    positive's negatives are the top-scoring rows with a different label within the configured score window. If too
    few rows qualify, all of them are used. Ties are broken by the smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. A positive with an empty window,
    such as one that scores below zero, produces no rows.

    Rows are dropped if their id, label or vector is null, or the vector contains a null or non-finite value. Rows are
    deduplicated by id; identical vectors with different ids count separately. Vectors are compared only with those
    of the same dimension. Other columns are ignored, and empty input returns no rows. Scores are exact at any
    magnitude; an error is raised if a score in the output does not fit in 64 bits.
    """
    if min(block_rows, 1 if task_rows is None else task_rows) < 1:
        raise ValueError("block_rows and task_rows must be positive")
    # Hash the labels to support any data type. Distinct integers never collide.
    labelled = vectors.filter(F.col("label").isNotNull()).select(
        "vec_id",
        "embedding",
        F.xxhash64("label").alias("label"),
        is_anchor.alias("is_anchor"),
    )
    hilbert_df = materialize(
        with_hilbert_positions(materialize(prepare_integer_vectors(labelled, scale)))
    )
    candidates = hilbert_df.drop("is_anchor")
    anchors = hilbert_df.filter("is_anchor").drop("is_anchor")

    def search(query_df: DataFrame, query: WindowQuery) -> DataFrame:
        sort_cols = ["label", "position"] if query.same_label else ["position"]
        tiles, index = (
            BlockTable.write(df, sort_cols, block_rows) for df in (query_df, candidates)
        )
        return search_windows(tiles, index, query, block_rows, task_rows)

    unbounded_window = {
        "floors": F.array(F.lit(-OVERFLOW)),
        "ceilings": F.array(F.lit(OVERFLOW)),
    }
    positives = search(
        anchors.withColumns(unbounded_window),
        WindowQuery(config.n_positives, same_label=True),
    )
    positives = materialize(
        positives.selectExpr(
            "anchor_id",
            "rank - 1L AS window",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )
    negatives = search(
        _with_score_windows(anchors, positives, config),
        WindowQuery(config.n_negatives, same_label=False),
    )
    return negatives.join(positives, ["anchor_id", "window"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        checked_score(F.col("positive_score")).alias("positive_score"),
        F.col("score").alias("negative_score"),
    )

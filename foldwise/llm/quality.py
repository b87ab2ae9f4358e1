"""Score document quality with a factorisation machine trained on labelled documents.

Features are extracted from the labelled documents once and stored as shards. In each pass, every shard runs
mini-batch SGD from the same weights, and the updates are averaged (McDonald, Hall and Mann, NAACL 2010). Only
weights leave the executors, and their size is independent of the corpus. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.arrays import (
    serialize_table,
    to_ragged_list_array,
    to_vector,
    deserialize_table,
)
from foldwise.llm.batches import sizes_to_offsets, get_sizes, sliced_udf
from foldwise.llm.factorisation import (
    SparseRows,
    descend,
    init_weights,
    logits,
    sigmoid,
)
from foldwise.llm.frames import materialize, uniform
from foldwise.llm.quality_features import FeatureSpace
from foldwise.llm.sums import Sums, aggregate_sums
from foldwise.session import small_frame
from foldwise.workers import broadcast

# Maximum number of example ids to broadcast when joining to the documents. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 1 << 21

# Updates are summed in fixed point at this resolution, so the result is the same in any order and on any cluster.
_UNIT = 2.0**-24
_STORED = (
    "metadata array<string>, word_buckets int, metadata_buckets int, weights binary"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``max_examples`` labelled documents.

    ``rank`` is the number of latent factors per feature. In each of ``passes``, every shard of about ``shard_rows``
    examples trains on ``steps`` mini-batches of ``batch_size``. The learning rate decays from ``step`` towards zero.
    """

    max_examples: int = 20_000
    rank: int = 8
    passes: int = 6
    steps: int = 128
    batch_size: int = 32
    step: float = 0.5
    penalty: float = 0.002
    shard_rows: int = 4096
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(
                self.max_examples,
                self.passes,
                self.steps,
                self.batch_size,
                self.shard_rows,
                self.rank + 1,
            )
            < 1
        ):
            raise ValueError(
                "rank must not be negative, and all other counts must be positive"
            )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained factorisation machine and its feature space."""

    space: FeatureSpace
    weights: np.ndarray

    def scores(self, inputs: pa.StructArray) -> pa.Array:
        """Predict the probability of label 1 for documents in the format produced by :meth:`FeatureSpace.inputs`."""
        return pa.array(sigmoid(logits(self.weights, self.space.rows(inputs))))

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame, so it can be saved and reused on other tables."""
        return small_frame(
            spark,
            [(*astuple(self.space), self.weights.astype("<f4").tobytes())],
            _STORED,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> QualityModel:
        """Load a model serialised by :meth:`as_table`."""
        row = table.first()
        space = FeatureSpace(
            tuple(row.metadata), row.word_buckets, row.metadata_buckets
        )
        return cls(space, np.frombuffer(row.weights, "<f4").reshape(-1, space.size))


def _sample_labels(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample the ``limit`` labelled documents with the smallest hashes, pre-filtering to keep the sort small."""
    label = F.col("label").cast("double")
    valid_labels = (
        labels.filter(label.between(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
    )
    matched = materialize(
        valid_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sample_key = uniform(F.col("doc_id"))
    oversample_size = limit + 8 * math.sqrt(limit) + 16
    return materialize(
        matched.filter(sample_key < oversample_size / max(matched.count(), 1))
        .sort(sample_key, "doc_id")
        .limit(limit)
    )


def _extract_features(space: FeatureSpace, inputs: pa.StructArray) -> pa.StructArray:
    rows = space.rows(inputs)
    list_arrays = [
        to_ragged_list_array(entries, np.diff(rows.offsets))
        for entries in (rows.columns, rows.values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["columns", "values"])


def _serialize_shard(examples: pa.Table) -> pa.Table:
    content = serialize_table(
        examples.sort_by("doc_id").select(["label", "columns", "values"])
    )
    return pa.table({"shard": examples["shard"][:1], "content": [content]})


def _shards(
    docs: DataFrame, sampled_labels: DataFrame, space: FeatureSpace, n_shards: int
) -> DataFrame:
    """Build one serialised row of features per shard. No text is shuffled if ``sampled_labels`` is broadcast."""
    features_udf = sliced_udf(
        docs.sparkSession,
        partial(map, partial(_extract_features, space)),
        "columns array<int>, values array<float>",
    )
    labelled_docs = docs.select("doc_id", space.inputs(docs).alias("inputs")).join(
        sampled_labels, "doc_id"
    )
    features = labelled_docs.select(
        "doc_id", "label", features_udf("inputs").alias("features")
    )
    examples = features.groupBy("doc_id", "label").agg(
        F.max("features").alias("features")
    )
    shard_id = F.pmod(F.hash("doc_id"), F.lit(n_shards)).alias("shard")
    partitioned = examples.select(
        "doc_id", "label", "features.*", shard_id
    ).repartitionById(n_shards, "shard")
    return materialize(
        partitioned.groupBy("shard").applyInArrow(
            _serialize_shard, "shard int, content binary"
        )
    )


def _train_shards(
    start: Broadcast[np.ndarray],
    training: TrainingConfig,
    pass_no: int,
    shards: pa.RecordBatch,
) -> Sums:
    weight_delta = np.zeros(start.value.shape, np.int64)
    for shard_id, content in zip(shards["shard"].to_pylist(), shards["content"]):
        labels, columns, values = (
            column.chunk(0) for column in deserialize_table(content.as_buffer()).columns
        )
        rows = SparseRows(
            sizes_to_offsets(get_sizes(columns)),
            to_vector(columns.flatten()),
            to_vector(values.flatten()),
        )
        order = np.random.default_rng([training.seed, pass_no, shard_id]).permutation(
            len(labels)
        )
        batches = np.resize(
            order, (training.steps, min(training.batch_size, len(labels)))
        )
        learning_rate = training.step * (1 - pass_no / training.passes) ** 2
        new_weights = descend(
            start.value,
            rows,
            to_vector(labels),
            batches,
            learning_rate,
            training.penalty,
        )
        weight_delta += np.rint((new_weights - start.value) / _UNIT).astype(np.int64)
    return {"change": weight_delta, "n_shards": np.array(len(shards))}


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    space: FeatureSpace = FeatureSpace(),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` in ``labels``: 1 for high quality and 0 for low.

    At most ``training.max_examples`` are sampled by id hash, and training is deterministic across clusters. Labels
    that are null, outside [0, 1], or match no document are dropped. Multiple labels for a document are averaged,
    and rows sharing an id are deduplicated to one example. Null text is treated as empty. With no examples, the
    model scores every document 0.5.
    """
    sampled_labels = _sample_labels(docs, labels, training.max_examples)
    n_examples, n_positive = sampled_labels.agg(F.count("*"), F.sum("label")).first()
    weights = init_weights(space.size, training.rank, training.seed)
    if not n_examples:
        return QualityModel(space, np.zeros_like(weights))
    weights[0, 0] = math.log((n_positive + 1) / (n_examples - n_positive + 1))
    sampled_labels = (
        F.broadcast(sampled_labels)
        if n_examples <= MAX_BROADCAST_IDS
        else sampled_labels
    )
    shards = _shards(
        docs, sampled_labels, space, math.ceil(n_examples / training.shard_rows)
    )
    for pass_no in range(training.passes):
        with broadcast(docs.sparkSession, weights) as broadcast_weights:
            sums = aggregate_sums(
                shards, partial(_train_shards, broadcast_weights, training, pass_no)
            )
        weights = (weights + sums["change"] * _UNIT / sums["n_shards"]).astype(
            np.float32
        )
    return QualityModel(space, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite ``score``, the probability that a document is high quality.

    All rows and other columns are preserved. The score depends only on the full ``text`` and the model's metadata
    columns, so duplicate rows get equal scores. Null text is treated as empty, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = sliced_udf(
        docs.sparkSession,
        lambda batches: map(broadcast_model.value.scores, batches),
        "double",
    )
    return docs.withColumn("score", score_udf(model.space.inputs(docs)))

"""Fitted models: ``pyspark.ml`` transformers that add a ``prediction`` column to a DataFrame with ``features``."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.arrays import to_list_array, to_matrix, to_vector
from foldwise.dataset import DataSet, get_features_column
from foldwise.functions.numeric import is_vector
from foldwise.functions.scores import argmax_class, linear_score, threshold_class
from foldwise.operators.neighbor_index import NeighborIndex
from foldwise.operators.neighbors import index_neighbors, nearest_neighbors
from foldwise.operators.scaling import Scaling
from foldwise.operators.votes import predict_from_neighbors
from foldwise.training.network import Dense, Network
from foldwise.workers import ship_package

# Up to this many weights, a linear model is faster as a Spark expression than as a matrix product.
MAX_INLINE_WEIGHTS = 100


class ConstantModel(Model):
    """Predicts a constant. For binary classification, also adds the ``mean`` training label as ``score``."""

    def __init__(
        self, value: float | None, n_classes: int | None, mean: float | None = None
    ):
        super().__init__()
        self.value = value
        self.n_classes = n_classes
        self.mean = mean

    def outputs(self) -> dict[str, Column]:
        score = (
            {"score": F.lit(self.mean).cast("double")} if self.n_classes == 2 else {}
        )
        return {
            **score,
            "prediction": F.lit(self.value).cast(
                "double" if self.n_classes is None else "int"
            ),
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.outputs())


class NeighborModel(Model):
    """Predicts from the ``k`` nearest training rows. Input rows must have a unique ``row_id``.

    For binary classification, also adds ``score``, the fraction of neighbors in class 1. Training rows in
    ``without_fold`` are excluded, so the models of all folds can share one dataset. Setting ``recall`` enables
    approximate search: the training rows are indexed once, unless ``index`` is provided, and only the query rows
    are shuffled to the index blocks when scoring.
    """

    def __init__(
        self,
        training: DataSet,
        k: int,
        scaling: Scaling | None = None,
        recall: float | None = None,
        without_fold: int | None = None,
        index: NeighborIndex | None = None,
    ):
        super().__init__()
        self.training = training
        self.k = k
        self.scaling = scaling
        self.n_classes = training.n_classes
        self.recall = recall
        self.without_fold = without_fold
        self._index = index

    def index(self) -> NeighborIndex:
        """Return the approximate search index over the scaled training rows, building it on first use."""
        self._index = self._index or index_neighbors(
            self._candidates(), self.training.width, self.k
        )
        return self._index

    def _side(self, df: DataFrame, is_query: bool) -> DataFrame:
        features = (
            F.col("features")
            if self.scaling is None
            else self.scaling.of_column(F.col("features"))
        )
        role = {
            "part": int(is_query),
            "is_query": is_query,
            "is_candidate": not is_query,
        }
        return df.withColumns(
            {
                "features": features,
                **{name: F.lit(value) for name, value in role.items()},
            }
        )

    def _candidates(self) -> DataFrame:
        train_df = self.training.rows
        if self.without_fold is not None:
            train_df = train_df.filter(F.col("fold") != self.without_fold)
        return self._side(
            train_df.select("row_id", "features", "label"), is_query=False
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        queries = self._side(
            df.select("row_id", get_features_column(df).alias("features")),
            is_query=True,
        )
        queries = queries.filter(is_vector(F.col("features"), self.training.width))
        if self.recall is None:
            points = self._candidates().unionByName(queries, allowMissingColumns=True)
            neighbors = nearest_neighbors(points, self.training.width, self.k)
        else:
            neighbors = self.index().search(queries, self.recall)
        predictions = predict_from_neighbors(neighbors, self.n_classes)
        output_cols = [
            name for name in ("score", "prediction") if name in predictions.columns
        ]
        return df.drop(*output_cols).join(
            predictions.select("row_id", *output_cols), "row_id", "left"
        )


class _FeatureAdapter(Model):
    """Converts features to the format the wrapped model was fitted on, restoring the original column afterwards."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model

    def _applied(self, df: DataFrame, features: Column) -> DataFrame:
        scored_df = self.model.transform(
            df.withColumns({self.uid: F.col("features"), "features": features})
        )
        return scored_df.withColumn("features", F.col(self.uid)).drop(self.uid)


class VectorModel(_FeatureAdapter):
    """Adapts a ``pyspark.ml`` model that expects vectors to also accept array features."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._applied(df, array_to_vector(get_features_column(df)))


class StandardizedModel(_FeatureAdapter):
    """Adapts a regressor fitted on standardized data to accept raw features and predict in the original units.

    ``scaling`` holds the training statistics of the features, followed by those of the target as the last element.
    """

    def __init__(self, model: Model, scaling: Scaling):
        super().__init__(model)
        self.scaling = scaling

    def _transform(self, df: DataFrame) -> DataFrame:
        mean = self.scaling.mean
        std = self.scaling.deviation
        scored_df = self._applied(
            df, Scaling(mean[:-1], std[:-1]).of_column(get_features_column(df))
        )
        return scored_df.withColumn(
            "prediction", F.col("prediction") * float(std[-1]) + float(mean[-1])
        )


class NetworkModel(Model):
    """A linear model or neural network with optional input scaling. Scoring needs no shuffle and supports streaming.

    A classifier also adds ``score`` if it has one output, or ``logits`` if it has several. All output columns are
    null for rows without the expected number of finite features.
    """

    def __init__(
        self,
        network: Network,
        weights: np.ndarray,
        n_classes: int | None,
        scaling: Scaling | None = None,
    ):
        super().__init__()
        self.network = network
        self.weights = weights.astype(np.float64)
        self.n_classes, self.scaling = n_classes, scaling

    @classmethod
    def linear(
        cls,
        coefficients: np.ndarray,
        intercepts: np.ndarray,
        n_classes: int | None,
        scaling: Scaling | None,
    ) -> NetworkModel:
        """Build a single-layer model from one row of coefficients and one intercept per output."""
        network = Network((Dense(coefficients.shape[1], coefficients.shape[0]),))
        return cls(
            network,
            np.concatenate([coefficients.ravel(), intercepts]),
            n_classes,
            scaling,
        )

    @property
    def layers(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The flattened weights and biases of each layer."""
        return [
            (matrix.ravel(), bias.ravel())
            for matrix, bias in self.network.parts(self.weights)
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        return score_by_key(df, F.lit(0), {0: self})


def _linear_outputs(
    input_col: str, key: Column, models: Mapping[int, NetworkModel]
) -> Column:
    """Score single-output linear models without a Python UDF, folding the scaling into the weights."""
    score = F.lit(None)
    for model_key, model in models.items():
        ((weights, (bias,)),) = model.layers
        if model.scaling is not None:
            weights, bias = model.scaling.for_raw_features(weights, bias)
        score = F.when(
            key == model_key, linear_score(input_col, weights, bias)
        ).otherwise(score)
    return F.array(score)


def _network_outputs(
    input_col: str, key: Column, models: Mapping[int, NetworkModel]
) -> Column:
    params_by_key = {
        model_key: (model.network, model.weights, model.scaling)
        for model_key, model in models.items()
    }
    ((width, n_outputs),) = {
        (model.network.width, model.network.n_outputs) for model in models.values()
    }

    @F.arrow_udf("array<double>")
    def network_outputs(features: pa.Array, keys: pa.Array) -> pa.Array:
        is_valid = to_vector(features.is_valid())
        feature_matrix = to_matrix(features, width)
        row_keys = to_vector(keys)[is_valid]
        outputs = np.empty((len(feature_matrix), n_outputs))
        for model_key, (network, weights, scaling) in params_by_key.items():
            inputs = feature_matrix[row_keys == model_key]
            outputs[row_keys == model_key] = network.outputs(
                weights, inputs if scaling is None else scaling.of_matrix(inputs)
            )
        return to_list_array(outputs).take(
            pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        )

    return network_outputs(input_col, key)


def score_by_key(
    df: DataFrame, key: Column, models: Mapping[int, NetworkModel]
) -> DataFrame:
    """Score each row with the model selected by ``key`` (e.g. the row's fold) in a single pass."""
    first_model = next(iter(models.values()))
    features = get_features_column(df)
    validated_df = df.withColumn(
        "_inputs", F.when(is_vector(features, first_model.network.width), features)
    )
    is_single_unit = all(
        model.network.layers == (Dense(first_model.network.width, 1),)
        for model in models.values()
    )
    if is_single_unit and len(models) * first_model.network.width <= MAX_INLINE_WEIGHTS:
        scored_df = validated_df.withColumn(
            "_outputs", _linear_outputs("_inputs", key, models)
        )
    else:
        ship_package(df.sparkSession)
        scored_df = validated_df.withColumn(
            "_outputs", _network_outputs("_inputs", key, models)
        )

    outputs = F.col("_outputs")
    if first_model.n_classes is None:
        output_cols = {"prediction": F.get(outputs, 0)}
    elif first_model.network.n_outputs == 1:
        output_cols = {
            "score": F.get(outputs, 0),
            "prediction": threshold_class(F.get(outputs, 0)),
        }
    else:
        output_cols = {"logits": outputs, "prediction": argmax_class(outputs)}
    return scored_df.withColumns(output_cols).drop("_inputs", "_outputs")

"""Save fitted models as tables and load them back.

``model_layers`` has one row per network layer, ``model_rows`` holds the training rows of neighbour
models, and ``models`` holds the metadata: each model's kind, task and input scaling. ``pyspark.ml`` models
are saved alongside these tables in their own format, as are the indexes of approximate neighbour models
fitted on all rows. ``models`` is written last.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.dataset import DataSet
from foldwise.learners.models import (
    ConstantModel,
    NeighborModel,
    NetworkModel,
    StandardizedModel,
    VectorModel,
)
from foldwise.operators.folds import NO_FOLD
from foldwise.operators.neighbor_index import NeighborIndex
from foldwise.operators.reshape import union_with_tag
from foldwise.operators.scaling import Scaling
from foldwise.session import run_concurrently, small_frame
from foldwise.sources.store import Outputs
from foldwise.sources.tables import SCHEMAS
from foldwise.training.network import Conv, Dense, Network, conv_layer

log = logging.getLogger(__name__)

# A stored network is collected to the driver and sent to every task, so its size is checked first.
MAX_STORED_WEIGHTS = 1 << 24

MODELS_SCHEMA = (
    "model_name string, kind string, n_classes int, width int, k int, value double, mean_label double, "
    "mean array<double>, deviation array<double>, joint_mean array<double>, joint_deviation array<double>, "
    "recall double, without_fold int, stored_as string, index_folder string, trained_on string"
)
MODEL_ROWS_SCHEMA = (
    "model_name string, row_id bigint, features array<double>, label double, fold int"
)


def read_network(
    layers: DataFrame, name: str, width: int
) -> tuple[Network, np.ndarray]:
    """Load a network's architecture and weights, validating layer shapes against each other and the input."""
    model_layers = layers.filter(F.col("model_name") == name)
    n_values = model_layers.agg(
        F.sum(F.array_size("weights") + F.array_size("bias") + 1)
    ).first()[0]
    if n_values is None:
        raise ValueError(f"there is no stored model '{name}'")
    if n_values > MAX_STORED_WEIGHTS:
        raise ValueError(f"model '{name}' has more than {MAX_STORED_WEIGHTS:,} weights")

    layer_specs = []
    flat_weights = []
    input_size = width
    for layer_no, row in sorted(
        {row["layer_no"]: row for row in model_layers.toArrow().to_pylist()}.items()
    ):
        error_prefix = f"layer {layer_no} of model '{name}'"
        if row["kind"] not in ("dense", "conv") or min(row["n_in"], row["n_out"]) < 1:
            raise ValueError(
                f"{error_prefix} is not a dense or conv layer with inputs and outputs"
            )
        layer = (Dense if row["kind"] == "dense" else partial(conv_layer, input_size))(
            row["n_in"], row["n_out"]
        )
        if layer.sizes[0] != input_size:
            raise ValueError(
                f"{error_prefix} takes {layer.sizes[0]} values but is given {input_size}"
            )
        if (len(row["weights"]), len(row["bias"])) != (
            layer.n_out * layer.fan_in,
            layer.n_out,
        ):
            raise ValueError(
                f"{error_prefix} has the wrong number of weights or biases"
            )
        layer_specs.append(layer)
        flat_weights += row["weights"] + row["bias"]
        input_size = layer.sizes[1]
    weights = np.array(flat_weights, np.float64)
    if not np.isfinite(weights).all():
        raise ValueError(f"model '{name}' has weights that are not finite")
    return Network(tuple(layer_specs)), weights


def read_classifier(layers: DataFrame, name: str, width: int) -> NetworkModel:
    """Load a stored network as a classifier that outputs logits and applies no feature scaling."""
    network, weights = read_network(layers, name, width)
    return NetworkModel(network, weights, max(network.n_outputs, 2))


def _unwrap_model(model: Model) -> Model:
    """Return the underlying model without its feature preprocessing wrappers."""
    return (
        _unwrap_model(model.model)
        if isinstance(model, (StandardizedModel, VectorModel))
        else model
    )


def _get_model_metadata(model: Model) -> dict[str, object]:
    if isinstance(model, StandardizedModel):
        joint_scaling = {
            "joint_mean": model.scaling.mean,
            "joint_deviation": model.scaling.deviation,
        }
        return _get_model_metadata(model.model) | joint_scaling
    if isinstance(model, VectorModel):
        return _get_model_metadata(model.model)
    if isinstance(model, ConstantModel):
        return {
            "kind": "constant",
            "n_classes": model.n_classes,
            "value": model.value,
            "mean_label": model.mean,
        }
    if isinstance(model, NeighborModel):
        search_params = {
            "k": model.k,
            "recall": model.recall,
            "without_fold": model.without_fold,
        }
        metadata = {"kind": "neighbors", "width": model.training.width, **search_params}
    elif isinstance(model, NetworkModel):
        metadata = {"kind": "network", "width": model.network.width}
    else:
        return {"kind": "pyspark.ml", "stored_as": f"estimator-{uuid.uuid4().hex}"}
    return {
        **metadata,
        "n_classes": model.n_classes,
        **(vars(model.scaling) if model.scaling else {}),
    }


def save_models(
    outputs: Outputs,
    models: Mapping[str, Model],
    reports: Mapping[str, DataFrame] | None = None,
    trained_on: str | None = None,
) -> None:
    """Save models by name, replacing any previous ones, along with optional small report tables.

    ``trained_on`` optionally identifies the training data and settings for :func:`is_current`. Neighbour models
    fitted on the same data set share its stored rows. External models that are not ``MLWritable`` are skipped
    with a warning.
    """
    spark = outputs.spark
    tables = dict(reports or {})
    writes = []
    records = []
    layers = []
    model_name_by_data_set = {}
    for name, wrapped in models.items():
        model = _unwrap_model(wrapped)
        metadata = _get_model_metadata(wrapped)
        if isinstance(model, NetworkModel):
            for layer_no, (layer, layer_params) in enumerate(
                zip(model.network.layers, model.layers)
            ):
                kind = "conv" if isinstance(layer, Conv) else "dense"
                layers.append(
                    (name, layer_no, kind, layer.n_in, layer.n_out, *layer_params)
                )
        elif isinstance(model, NeighborModel):
            metadata["stored_as"] = model_name_by_data_set.setdefault(
                model.training, name
            )
            if model.recall is not None and model.without_fold in (None, NO_FOLD):
                metadata["index_folder"] = f"index-{uuid.uuid4().hex}"
                writes.append(
                    partial(
                        model.index().save, outputs.within(metadata["index_folder"])
                    )
                )
        elif isinstance(model, MLWritable):
            writes.append(
                partial(
                    PipelineModel([model]).save,
                    f"{outputs.path}/{metadata['stored_as']}",
                )
            )
        elif not isinstance(model, ConstantModel):
            log.warning(
                "model '%s' is not stored: a %s cannot write itself",
                name,
                type(model).__name__,
            )
            continue
        records.append({**metadata, "model_name": name, "trained_on": trained_on})
    if layers:
        tables["model_layers"] = small_frame(spark, layers, SCHEMAS["model_layers"])
    if model_name_by_data_set:
        rows = union_with_tag(
            {name: data_set.rows for data_set, name in model_name_by_data_set.items()},
            "model_name",
        )
        writes.append(
            partial(
                outputs.table("model_rows").replace,
                rows.to(StructType.fromDDL(MODEL_ROWS_SCHEMA)),
            )
        )

    if (layers or model_name_by_data_set) and outputs.table("models").exists():
        # Clear the metadata first so an interrupted save cannot pair old metadata with new weights.
        outputs.report({"models": small_frame(spark, [], MODELS_SCHEMA)})
    run_concurrently(spark, [partial(outputs.report, tables), *writes])
    columns = StructType.fromDDL(MODELS_SCHEMA).names
    outputs.report(
        {
            "models": small_frame(
                spark,
                [tuple(map(record.get, columns)) for record in records],
                MODELS_SCHEMA,
            )
        }
    )


def is_current(outputs: Outputs, trained_on: str) -> bool:
    """Return whether the stored models were trained on the data and settings identified by ``trained_on``."""
    return (
        not outputs.table("models")
        .read(MODELS_SCHEMA)
        .filter(F.col("trained_on") == trained_on)
        .isEmpty()
    )


def _restore_model(outputs: Outputs, metadata: Row) -> Model:
    scaling = (
        None
        if metadata.mean is None
        else Scaling(np.array(metadata.mean), np.array(metadata.deviation))
    )
    if metadata.kind == "constant":
        model = ConstantModel(metadata.value, metadata.n_classes, metadata.mean_label)
    elif metadata.kind == "neighbors":
        rows = (
            outputs.table("model_rows")
            .read(MODEL_ROWS_SCHEMA)
            .filter(F.col("model_name") == metadata.stored_as)
        )
        training = DataSet(
            metadata.model_name,
            rows.drop("model_name"),
            metadata.width,
            metadata.n_classes,
        )
        index = (
            NeighborIndex.load(outputs.within(metadata.index_folder))
            if metadata.index_folder
            else None
        )
        model = NeighborModel(
            training, metadata.k, scaling, metadata.recall, metadata.without_fold, index
        )
    elif metadata.kind == "network":
        layers = outputs.table("model_layers").read(SCHEMAS["model_layers"])
        model = NetworkModel(
            *read_network(layers, metadata.model_name, metadata.width),
            metadata.n_classes,
            scaling,
        )
    else:
        model = VectorModel(
            PipelineModel.load(f"{outputs.path}/{metadata.stored_as}").stages[0]
        )
    if metadata.joint_mean is None:
        return model
    return StandardizedModel(
        model,
        Scaling(np.array(metadata.joint_mean), np.array(metadata.joint_deviation)),
    )


def load_models(outputs: Outputs) -> dict[str, Model]:
    """Load all models from the latest :func:`save_models` call, keyed by name."""
    return {
        row.model_name: _restore_model(outputs, row)
        for row in outputs.table("models").read(MODELS_SCHEMA).collect()
    }


def load_model(outputs: Outputs, name: str) -> Model:
    """Load a model saved by :func:`save_models` for scoring other tables."""
    metadata = (
        outputs.table("models")
        .read(MODELS_SCHEMA)
        .filter(F.col("model_name") == name)
        .first()
    )
    if metadata is None:
        raise ValueError(f"there is no stored model '{name}'")
    return _restore_model(outputs, metadata)

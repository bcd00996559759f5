"""Load and serialize networks stored in the `model_files` table."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from speciesmill.errors import JobError, ModelNotFoundError
from speciesmill.imaging.network import Layer, Network
from speciesmill.operators.registry import (
    PRODUCTION,
    VERSION_KEYS,
    current_versions,
    production_intervals,
)
from speciesmill.session import checkpoint
from speciesmill.sources import files
from speciesmill.sources.catalog import Tables, read_table, create_small_df
from speciesmill.sources.schemas import TABLE_SCHEMAS

CLASSIFIER = "species-classifier"
BACKBONE_PREFIX = "backbones/"

# Networks that run together share one broadcast, at eight bytes per weight.
MAX_WEIGHTS = 100_000_000
MAX_PRODUCTION_INTERVALS = 10_000


def _weight_count() -> Column:
    onnx_weight_count = F.coalesce(F.ceil(F.length("onnx_graph") / 4), F.lit(0))
    return F.aggregate(
        "layers",
        onnx_weight_count,
        lambda acc, layer: acc + F.size(F.flatten(layer["weights"])),
    )


def map_broadcast_groups(
    model_files: DataFrame, run: Callable[[list[Network]], DataFrame]
) -> DataFrame:
    """Group networks to fit the broadcast limit, apply `run` to each group sequentially and union the results."""
    groups, remaining_capacity = [[]], MAX_WEIGHTS
    for uri, weight_count in sorted(
        model_files.select("model_uri", _weight_count()).collect()
    ):
        if weight_count > remaining_capacity and groups[-1]:
            groups, remaining_capacity = [*groups, []], MAX_WEIGHTS
        groups[-1].append(uri)
        remaining_capacity -= weight_count
    results = (
        run(load_networks(model_files.filter(F.col("model_uri").isin(uris))))
        for uris in groups
    )
    return (
        next(results)
        if len(groups) == 1
        else reduce(DataFrame.unionByName, map(checkpoint, results))
    )


def load_networks(model_files: DataFrame) -> list[Network]:
    """Load networks sorted by name and version, after checking that together they fit the broadcast limit."""
    weight_count = model_files.agg(F.sum(_weight_count())).first()[0] or 0
    if weight_count > MAX_WEIGHTS:
        raise JobError(
            f"{weight_count:,} weights are too many to send to every executor; the limit is {MAX_WEIGHTS:,}."
        )
    table = model_files.toArrow()
    networks = [
        _deserialize_network(row, layers)
        for row, layers in zip(
            table.drop_columns("layers").to_pylist(), table["layers"]
        )
    ]
    return sorted(networks, key=lambda network: (network.name, network.version))


def backbone_files(spark: SparkSession, tables: Tables) -> DataFrame:
    return read_table(spark, tables, "model_files").filter(
        F.col("model_uri").startswith(BACKBONE_PREFIX)
    )


def load_backbones(
    spark: SparkSession, tables: Tables, names: Sequence[str]
) -> list[Network]:
    """Load frozen backbones by short name, such as "small"."""
    is_requested = F.col("model_uri").isin([BACKBONE_PREFIX + name for name in names])
    return load_networks(backbone_files(spark, tables).filter(is_requested))


def load_backbone(spark: SparkSession, tables: Tables, name: str) -> Network:
    for backbone in load_backbones(spark, tables, [name]):
        return backbone
    raise ModelNotFoundError(f"There is no model file {BACKBONE_PREFIX}{name}.")


def read_backbone(
    spark: SparkSession, onnx_file: str, name: str, image_size: int, scaling: str
) -> Network:
    """Read a frozen backbone from an ONNX model exported without its classification head."""
    onnx_df = spark.read.format("binaryFile").load(files.escape_glob(onnx_file))
    for row in onnx_df.filter(F.col("length") <= 4 * MAX_WEIGHTS).take(1):
        return Network(
            BACKBONE_PREFIX + name,
            f"backbone-{name}",
            1,
            image_size,
            scaling,
            (),
            graph=bytes(row.content),
        )
    raise JobError(f"{onnx_file} is empty, or too large to send to every executor.")


def classifier_files(
    spark: SparkSession,
    tables: Tables,
    model_name: str = CLASSIFIER,
    versions: Sequence[int] | None = None,
) -> DataFrame:
    """Return a classifier's `model_files` rows, optionally filtered to the given versions."""
    model_files_df = read_table(spark, tables, "model_files").filter(
        F.col("model_name") == model_name
    )
    return (
        model_files_df
        if versions is None
        else model_files_df.filter(F.col("model_version").isin(list(versions)))
    )


def load_classifier(
    spark: SparkSession, tables: Tables, model_name: str, version: int
) -> Network:
    return load_networks(classifier_files(spark, tables, model_name, [version]))[0]


def loadable_versions(
    spark: SparkSession, tables: Tables, model_name: str = CLASSIFIER
) -> dict[str, int]:
    """Return the highest version with a model file for each stage. Raise if Production has none."""
    events_df = read_table(spark, tables, "registry_events").filter(
        F.col("model_name") == model_name
    )
    saved_df = classifier_files(spark, tables, model_name).select(*VERSION_KEYS)
    max_versions_df = (
        current_versions(events_df)
        .join(saved_df, VERSION_KEYS, "left_semi")
        .groupBy("stage")
        .agg(F.max("model_version"))
    )
    version_by_stage = dict(max_versions_df.collect())
    if PRODUCTION not in version_by_stage:
        raise ModelNotFoundError(
            f"No version of {model_name} is both in Production and saved as a model file."
        )
    return version_by_stage


def load_served_model(
    spark: SparkSession, tables: Tables, model_name: str = CLASSIFIER
) -> Network:
    """Load the served model: the highest Production version that has a model file."""
    return load_classifier(
        spark,
        tables,
        model_name,
        loadable_versions(spark, tables, model_name)[PRODUCTION],
    )


def served_version_at(
    spark: SparkSession, tables: Tables, model_name: str, instant: Column
) -> Column:
    """Return the version served as of `instant` (inclusive), or null if there was none.

    The expression is a binary search over Production interval boundaries, with a branch for each boundary.
    """
    events_df = read_table(spark, tables, "registry_events").filter(
        F.col("model_name") == model_name
    )
    intervals_df = production_intervals(events_df).join(
        classifier_files(spark, tables, model_name), VERSION_KEYS, "left_semi"
    )
    intervals = intervals_df.select(
        "model_version", F.unix_micros("start.event_at"), F.unix_micros("end.event_at")
    ).distinct()
    intervals = intervals.limit(MAX_PRODUCTION_INTERVALS + 1).collect()
    if len(intervals) > MAX_PRODUCTION_INTERVALS:
        raise JobError(
            f"Saved versions of {model_name} have entered Production more than {MAX_PRODUCTION_INTERVALS:,} times."
        )

    def build_lookup(boundaries: list[float]) -> Column:
        if mid := len(boundaries) // 2:
            is_before_mid = F.unix_micros(instant) < boundaries[mid]
            return F.when(is_before_mid, build_lookup(boundaries[:mid])).otherwise(
                build_lookup(boundaries[mid:])
            )
        active_versions = (
            version
            for version, start, end in intervals
            if start <= boundaries[0] and (end is None or boundaries[0] < end)
        )
        return F.lit(max(active_versions, default=None)).cast("bigint")

    return build_lookup(
        sorted(
            {
                -math.inf,
                *(
                    bound
                    for _, *bounds in intervals
                    for bound in bounds
                    if bound is not None
                ),
            }
        )
    )


def to_model_file_df(spark: SparkSession, network: Network) -> DataFrame:
    return create_small_df(
        spark, [to_model_record(network)], TABLE_SCHEMAS["model_files"]
    )


def to_model_record(network: Network) -> dict:
    """Serialize a network to a `model_files` row, casting its weights to float32."""
    layers = [
        {
            "weights": list(layer.weights.astype(np.float32)),
            "bias": layer.bias.astype(np.float32),
            "activation": layer.activation,
        }
        for layer in network.layers
    ]
    return {
        "model_uri": network.uri,
        "model_name": network.name,
        "model_version": network.version,
        "image_size": network.image_size,
        "scaling": network.scaling,
        "layers": layers,
        "onnx_graph": network.graph,
        "classes": [
            {"name": name, "description": text}
            for name, text in zip(network.classes, network.descriptions)
        ],
    }


def _deserialize_network(row: dict, layers: pa.ListScalar) -> Network:
    return Network(
        uri=row["model_uri"],
        name=row["model_name"],
        version=row["model_version"],
        image_size=row["image_size"],
        scaling=row["scaling"],
        layers=tuple(map(_deserialize_layer, layers)),
        classes=tuple(entry["name"] for entry in row["classes"]),
        descriptions=tuple(entry["description"] for entry in row["classes"]),
        graph=row["onnx_graph"],
    )


def _deserialize_layer(saved: pa.StructScalar) -> Layer:
    bias = np.asarray(saved["bias"].values, np.float64)
    weights = np.asarray(saved["weights"].values.flatten(), np.float64).reshape(
        len(bias), -1
    )
    return Layer(weights, bias, saved["activation"].as_py())

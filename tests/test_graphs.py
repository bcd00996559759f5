"""Tests for convolutional backbones imported from ONNX."""

import numpy as np
import pytest

from speciesmill.errors import JobError
from speciesmill.imaging.graphs import run_graph
from speciesmill.imaging.network import forward
from speciesmill.plans import pictures, scoring, training
from speciesmill.sources.models import load_networks
from speciesmill.training.fit import Settings
from tests.brute_force import network_input
from tests.helpers import index_by, rows
from tests.scenes import Scenario
from tests.test_training import read_metric_values

KERNELS = np.random.default_rng(0).normal(size=(6, 3, 3, 3)).astype(np.float32)
IMAGE_SIZE = 5


def encode_protobuf(*fields) -> bytes:
    """Encode (field number, value) pairs as a protobuf message, so the tests don't need an ONNX exporter."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(field_number, value):
        if isinstance(value, int):
            return encode_varint(8 * field_number) + encode_varint(value)
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*field) for field in fields)


def make_convolutional_graph(
    channels_last: bool, ending: str = "pooled", batch: int | bytes = 1
) -> bytes:
    """Build an ONNX model that applies a convolution with KERNELS followed by a ReLU.

    `ending` selects the output: "pooled" for global average pooling, or "first" / "last" for a
    channels-first / channels-last feature map.
    """

    def make_node(op_type, *inputs, name=None, axes=()):
        attributes = (
            [(5, encode_protobuf((1, b"perm"), *((8, axis) for axis in axes), (20, 7)))]
            if axes
            else []
        )
        return 1, encode_protobuf(
            *((1, input_name) for input_name in inputs),
            (2, name or op_type),
            (4, op_type),
            *attributes,
        )

    def make_float_value_info(name, *shape):
        shape_proto = encode_protobuf(
            *(
                (1, encode_protobuf((1 if isinstance(dim, int) else 2, dim)))
                for dim in (batch, *shape)
            )
        )
        return encode_protobuf(
            (1, name),
            (2, encode_protobuf((1, encode_protobuf((1, 1), (2, shape_proto))))),
        )

    input_shape, axes = (
        ((IMAGE_SIZE, IMAGE_SIZE, 3), (0, 3, 1, 2))
        if channels_last
        else ((3, IMAGE_SIZE, IMAGE_SIZE), (0, 1, 2, 3))
    )
    output_node, output_shape = {
        "pooled": (
            make_node(b"GlobalAveragePool", b"Relu", name=b"output"),
            (len(KERNELS), 1, 1),
        ),
        "first": (
            make_node(b"Identity", b"Relu", name=b"output"),
            (len(KERNELS), 3, 3),
        ),
        "last": (
            make_node(b"Transpose", b"Relu", name=b"output", axes=(0, 2, 3, 1)),
            (3, 3, len(KERNELS)),
        ),
    }[ending]
    graph = encode_protobuf(
        make_node(b"Transpose", b"picture", axes=axes),
        make_node(b"Conv", b"Transpose", b"kernels"),
        make_node(b"Relu", b"Conv"),
        output_node,
        (2, b"backbone"),
        (
            5,
            encode_protobuf(
                *((1, dim) for dim in KERNELS.shape),
                (2, 1),
                (8, b"kernels"),
                (9, KERNELS.tobytes()),
            ),
        ),
        (11, make_float_value_info(b"picture", *input_shape)),
        (12, make_float_value_info(b"Conv", len(KERNELS), 3, 3)),
        (12, make_float_value_info(b"output", *output_shape)),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def by_hand(picture: np.ndarray) -> np.ndarray:
    patches = np.lib.stride_tricks.sliding_window_view(picture, (3, 3), axis=(0, 1))
    return np.einsum("yxcij,kcij->yxk", patches, KERNELS).clip(0).mean(axis=(0, 1))


@pytest.mark.parametrize("channels_last", [True, False])
@pytest.mark.parametrize("ending", ["pooled", "first", "last"])
@pytest.mark.parametrize("batch", [1, 3, b"any"])
def test_returns_one_feature_per_channel_in_either_channel_order(
    channels_last, ending, batch
):
    graph = make_convolutional_graph(channels_last, ending, batch)
    inputs = np.random.default_rng(1).normal(size=(10, IMAGE_SIZE, IMAGE_SIZE, 3))
    assert np.array_equal(run_graph(graph, inputs)[5:6], run_graph(graph, inputs[5:6]))
    assert run_graph(graph, inputs) == pytest.approx(
        np.array(list(map(by_hand, inputs))), abs=1e-5
    )
    assert run_graph(graph, inputs[:0]).shape == (0, 6)


def test_imported_backbone_supports_training_and_serving(
    spark, awkward_tables, tmp_path, output
):
    onnx_path = tmp_path / "backbone.onnx"
    onnx_path.write_bytes(make_convolutional_graph(channels_last=False, ending="first"))
    options = {
        "name": "conv",
        "onnx_file": str(onnx_path),
        "image_size": IMAGE_SIZE,
        "scaling": "standard",
    }
    assert rows(pictures.import_backbone(spark, awkward_tables, output, **options)) == [
        {"model_uri": "backbones/conv", "features": 6}
    ]
    with pytest.raises(JobError, match="already"):
        pictures.import_backbone(spark, awkward_tables, output, **options)

    tables = [output, awkward_tables]
    features = index_by(
        "object_key",
        pictures.backbone_features(spark, tables).filter(
            "model_uri = 'backbones/conv'"
        ),
    )
    for image in Scenario(awkward_tables).readable_images:
        scaled = np.reshape(
            network_input(image["rgb"], options), (IMAGE_SIZE, IMAGE_SIZE, 3)
        )
        assert features[image["object_key"]]["features"] == pytest.approx(
            by_hand(scaled), abs=1e-5
        )

    train_kwargs = {"backbone": "conv", "settings": Settings(epochs=1)}
    training_predictions = index_by(
        "object_key", training.train_and_promote(spark, tables, output, **train_kwargs)
    )
    serving_predictions = index_by("object_key", scoring.score_dataset(spark, tables))
    assert {key: row["confidence"] for key, row in serving_predictions.items()} == {
        key: row["confidence"] for key, row in training_predictions.items()
    }
    assert len(rows(training.train_best_checkpoint(spark, tables, **train_kwargs))) == 1


def test_pooled_backbone_saves_earliest_checkpoint_with_best_accuracy(
    spark, tiny_tables, tmp_path, output
):
    onnx_path = tmp_path / "backbone.onnx"
    options = {"image_size": IMAGE_SIZE, "scaling": "unit"}
    onnx_path.write_bytes(
        make_convolutional_graph(channels_last=True, ending="last", batch=b"any")
    )
    settings = Settings(epochs=4, learning_rate=0.1)
    result_df = training.train_pooled_backbone(
        spark,
        tiny_tables,
        output,
        onnx_file=str(onnx_path),
        settings=settings,
        **options,
    )

    accuracies = read_metric_values(spark, output, "val_accuracy")
    best_epoch = accuracies.index(max(accuracies))
    [final_model], [best_checkpoint] = (
        load_networks(spark.read.parquet(f"{output}/runs/*/{subdir}model.parquet"))
        for subdir in ("", f"epoch={best_epoch}/")
    )
    assert len(accuracies) == 4 and final_model.digest == best_checkpoint.digest
    assert (
        read_metric_values(spark, output, "train_loss")[-1]
        < 0.95 * read_metric_values(spark, output, "train_loss")[0]
    )
    results_by_key = index_by("object_key", result_df)
    for image in Scenario(tiny_tables).readable_images:
        row = results_by_key.pop(image["object_key"])
        scaled = np.reshape(
            network_input(image["rgb"], options), (IMAGE_SIZE, IMAGE_SIZE, 3)
        )
        assert row["features"] == pytest.approx(by_hand(scaled), abs=1e-5)
        assert row["confidence"] == pytest.approx(
            forward(final_model.layers, np.array([row["features"]])).max()
        )
    assert not results_by_key

"""A saved neural network and its forward pass."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from speciesmill.imaging.graphs import run_graph
from speciesmill.imaging.pixels import apply_in_padded_blocks, normalize_images

# A multiple of the tile heights used by BLAS libraries, so no remainder rows go through a different kernel.
_BLOCK_ROWS = 96


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def relu(scores: np.ndarray) -> np.ndarray:
    return np.maximum(scores, 0.0)


ACTIVATIONS = {"relu": relu, "softmax": softmax}


@dataclass(frozen=True, eq=False)
class Layer:
    """A dense layer with one row of weights per output."""

    weights: np.ndarray
    bias: np.ndarray
    activation: str


def forward(layers: Sequence[Layer], inputs: np.ndarray) -> np.ndarray:
    """Run a forward pass through the layers for a batch of input rows."""

    def forward_block(block: np.ndarray) -> np.ndarray:
        for layer in layers:
            block = ACTIVATIONS[layer.activation](block @ layer.weights.T + layer.bias)
        return block

    return (
        apply_in_padded_blocks(forward_block, inputs, _BLOCK_ROWS) if layers else inputs
    )


@dataclass(frozen=True, eq=False)
class Network:
    """A frozen backbone (no classes) or a classifier, together with its input specification."""

    uri: str
    name: str
    version: int
    image_size: int
    scaling: str
    layers: tuple[Layer, ...]
    classes: tuple[str, ...] = ()
    descriptions: tuple[str | None, ...] = ()
    graph: bytes | None = None
    """An optional ONNX graph applied to the input before the dense layers."""

    @cached_property
    def width(self) -> int:
        """The output dimension: the number of features for a backbone, or of classes for a classifier."""
        empty_batch = np.zeros((0, self.image_size, self.image_size, 3), np.uint8)
        return (
            len(self.layers[-1].bias)
            if self.layers
            else self.outputs_of_resized(empty_batch).shape[1]
        )

    @cached_property
    def digest(self) -> str:
        """A SHA-256 hash of everything that affects the outputs, independent of the network's name."""
        shapes = [(layer.weights.shape, layer.activation) for layer in self.layers]
        digest = hashlib.sha256(
            repr((self.image_size, self.scaling, shapes, self.classes)).encode()
        )
        digest.update(self.graph or b"")
        for layer in self.layers:
            digest.update(layer.weights.tobytes() + layer.bias.tobytes())
        return digest.hexdigest()

    def with_head(self, head: Sequence[Layer], classes: Sequence[str]) -> Network:
        """Combine this backbone and a head into a self-contained classifier with input size, scaling and classes."""
        return replace(
            self,
            layers=(*self.layers, *head),
            classes=tuple(classes),
            descriptions=(None,) * len(classes),
        )

    def outputs_of_resized(self, images: np.ndarray) -> np.ndarray:
        features = normalize_images(images, self.scaling)
        if self.graph:
            features = run_graph(self.graph, features.reshape(images.shape))
        return forward(self.layers, features)

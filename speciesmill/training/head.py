"""The computation that a task runs on each mini-batch: forward pass, gradient and optimiser step."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from speciesmill.functions.scores import PROBABILITY_FLOOR
from speciesmill.imaging.network import Layer, relu, softmax

# Sized so that a chunk of parameters, with its gradient and moment estimates, stays in the CPU cache during a step.
_PARAMETER_CHUNK_SIZE = 32_768
_CACHE_LINE_BYTES = 64

# The moment estimates of a dead unit decay into subnormal numbers, on which arithmetic is many times slower.
# They are flushed to zero well before that, at magnitudes too small to affect a parameter.
_NEGLIGIBLE_MEAN = 1e-24
_NEGLIGIBLE_MEAN_SQUARE = 1e-33
_STEPS_PER_SWEEP = 64


@dataclass(frozen=True, eq=False)
class Head:
    """A classifier head's architecture. Its parameters are stored separately, as a flat vector that is easy to average.

    Input features are centred and whitened, so that training converges in few steps even at a small learning rate.
    """

    sizes: tuple[int, ...]
    """The widths of the input, the hidden layers and the output."""

    dropout: tuple[float, ...]
    """The dropout rate applied to each layer's inputs during training."""

    centre: np.ndarray | None = None
    whitening: np.ndarray | None = None
    """None for a warm-started head, whose trained layers expect raw features."""

    @property
    def parameter_count(self) -> int:
        return sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.sizes))

    def split(self, parameters: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Split the flat parameter vector into views of each layer's weights (one row per input) and bias."""
        layers, offset = [], 0
        for fan_in, fan_out in pairwise(self.sizes):
            block = parameters[offset : offset + (fan_in + 1) * fan_out].reshape(
                fan_in + 1, fan_out
            )
            layers.append((block[:-1], block[-1]))
            offset += block.size
        return layers

    def first_parameters(
        self, class_means: np.ndarray, class_sizes: np.ndarray, seed: int
    ) -> np.ndarray:
        """Initialise hidden layers randomly and the output layer as a nearest-centroid classifier, a useful baseline."""
        parameters = np.zeros(self.parameter_count)
        *hidden_layers, (output_weights, output_bias) = self.split(parameters)
        rng = np.random.default_rng(abs(seed))
        means = self.whitened(class_means)
        for weights, _ in hidden_layers:
            weights[:] = rng.normal(0.0, np.sqrt(2 / len(weights)), weights.shape)
            means = relu(means @ weights)
        priors = class_sizes / class_sizes.sum()
        overall_mean = priors @ means
        # Without temperature scaling, the initial predictions would be too confident to learn from.
        offsets = means - overall_mean
        temperature = self.sizes[-2] / np.sqrt(self.sizes[0])
        output_weights[:] = offsets.T / temperature
        output_bias[:] = (
            np.log(priors) - offsets @ overall_mean - (offsets**2).sum(axis=1) / 2
        ) / temperature
        return parameters

    def whitened(self, features: np.ndarray) -> np.ndarray:
        return (
            features
            if self.whitening is None
            else (features - self.centre) @ self.whitening
        )

    def probabilities(self, parameters: np.ndarray, features: np.ndarray) -> np.ndarray:
        *hidden_layers, (output_weights, output_bias) = self.split(parameters)
        activations = self.whitened(features)
        for weights, bias in hidden_layers:
            activations = relu(activations @ weights + bias)
        return softmax(activations @ output_weights + output_bias)

    def descend(
        self,
        optimiser: Adam,
        features: np.ndarray,
        labels: np.ndarray,
        batch_size: int,
        rng: np.random.Generator,
    ) -> Score:
        """Run one optimiser step per mini-batch and return the training score over these rows."""
        inputs = self.whitened(features).astype(optimiser.parameters.dtype)
        probabilities = np.empty((len(labels), self.sizes[-1]))
        for start in range(0, len(labels), batch_size):
            rows = slice(start, start + batch_size)
            gradient, probabilities[rows] = self.gradient(
                optimiser.parameters, inputs[rows], labels[rows], rng
            )
            optimiser.step(gradient)
        return compute_score(probabilities, labels)

    def gradient(
        self,
        parameters: np.ndarray,
        whitened_features: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the batch's mean cross-entropy under dropout, and the forward-pass probabilities."""
        layers = self.split(parameters)
        cache = []
        values = whitened_features
        for depth, ((weights, bias), drop_rate) in enumerate(zip(layers, self.dropout)):
            mask = (
                (rng.random(values.shape) >= drop_rate).astype(values.dtype)
                / (1 - drop_rate)
                if drop_rate
                else 1.0
            )
            if depth:
                mask = mask * (values > 0)
            cache.append((values * mask, mask))
            values = cache[-1][0] @ weights + bias

        probabilities = softmax(values)
        delta = probabilities / len(labels)
        delta[np.arange(len(labels)), labels] -= 1 / len(labels)
        [gradient] = _allocate_aligned(1, len(parameters), parameters.dtype)
        for depth, (grad_weights, grad_bias) in reversed(
            list(enumerate(self.split(gradient)))
        ):
            inputs, mask = cache[depth]
            np.matmul(inputs.T, delta, out=grad_weights)
            delta.sum(axis=0, out=grad_bias)
            if depth:
                delta = np.multiply((layers[depth][0] @ delta.T).T, mask, order="C")
        return gradient, probabilities

    def layers(self, parameters: np.ndarray) -> tuple[Layer, ...]:
        """Export the head as dense layers over raw features, with centring and whitening folded into the first."""
        (weights, bias), *remaining_layers = self.split(parameters)
        if self.whitening is not None:
            weights = self.whitening @ weights
            bias = bias - self.centre @ weights
        dense = [(weights, bias), *remaining_layers]
        activations = ["relu"] * len(remaining_layers) + ["softmax"]
        return tuple(
            Layer(weights.T, bias, activation)
            for (weights, bias), activation in zip(dense, activations)
        )


def flatten_layers(layers: Sequence[Layer]) -> np.ndarray:
    """Flatten trained layers into the parameter vector of a head without whitening."""
    return np.concatenate(
        [np.vstack([layer.weights.T, layer.bias]).ravel() for layer in layers]
    )


def compute_whitening_matrix(
    within_cov: np.ndarray, total_cov: np.ndarray, samples: float
) -> np.ndarray:
    """Return the inverse square root of the within-class covariance, with stronger damping for fewer samples."""
    width = len(total_cov)
    eigenvalues, eigenvectors = np.linalg.eigh(within_cov)
    eigenvalues = eigenvalues.clip(0.0)
    damping = (
        (0.01 + width / samples) * eigenvalues.mean()
        + 0.001 * max(np.trace(total_cov), 0.0) / width
        + 1e-9
    )
    return eigenvectors / np.sqrt(eigenvalues + damping) @ eigenvectors.T


class Score(NamedTuple):
    """Metric totals that can be summed across batches and tasks. The means are None when there are no samples."""

    samples: float = 0.0
    summed_loss: float = 0.0
    correct: float = 0.0
    in_top_five: float = 0.0

    def plus(self, other: Score) -> Score:
        return Score(*(left + right for left, right in zip(self, other)))

    @property
    def loss(self) -> float | None:
        return self.summed_loss / self.samples if self.samples else None

    @property
    def accuracy(self) -> float | None:
        return self.correct / self.samples if self.samples else None

    @property
    def top_five_accuracy(self) -> float | None:
        return self.in_top_five / self.samples if self.samples else None


def evaluate_labels(
    probabilities: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each label's probability and whether it is in the top five. Label -1 marks a class unknown to the head."""
    is_known = labels >= 0
    label_probabilities = np.where(
        is_known, probabilities[np.arange(len(labels)), labels], 0.0
    )
    return label_probabilities, is_known & (
        (probabilities > label_probabilities[:, None]).sum(axis=1) < 5
    )


def compute_score(probabilities: np.ndarray, labels: np.ndarray) -> Score:
    label_probabilities, in_top_five = evaluate_labels(probabilities, labels)
    loss = -np.log(np.maximum(label_probabilities, PROBABILITY_FLOOR))
    return Score(
        *map(
            float,
            (
                len(labels),
                loss.sum(),
                (probabilities.argmax(axis=1) == labels).sum(),
                in_top_five.sum(),
            ),
        )
    )


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015) with default decay rates. It updates its own copy of the parameters.

    Its `state` has three rows: the parameters, and the first and second moment estimates of the gradient. It uses
    single precision, which halves the time per step.
    """

    def __init__(self, state: np.ndarray, rate: float, steps: int = 0):
        self.state = _allocate_aligned(*state.shape)
        self.rate = rate
        self.steps = steps
        self.state[:] = state
        self.parameters, self.mean, self.mean_square = self.state
        self.scratch = _allocate_aligned(2, _PARAMETER_CHUNK_SIZE)

    def __reduce__(self) -> tuple:
        """Unpickle via the constructor, as default pickling would turn the row views of `state` into copies."""
        return Adam, (self.state, self.rate, self.steps)

    @staticmethod
    def first_state(parameters: np.ndarray) -> np.ndarray:
        return np.stack([parameters, 0 * parameters, 0 * parameters]).astype(np.float32)

    def step(self, gradient: np.ndarray) -> None:
        self.steps += 1
        bias_corrected_rate = (
            self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        )
        for start in range(0, len(gradient), _PARAMETER_CHUNK_SIZE):
            chunk = slice(start, start + _PARAMETER_CHUNK_SIZE)
            parameters, mean, mean_square = self.state[:, chunk]
            update, denominator = self.scratch[:, : len(parameters)]
            mean += np.multiply(
                np.subtract(gradient[chunk], mean, out=update), 0.1, out=update
            )
            np.subtract(np.square(gradient[chunk], out=update), mean_square, out=update)
            mean_square += np.multiply(update, 0.001, out=update)
            np.add(np.sqrt(mean_square, out=denominator), 1e-8, out=denominator)
            parameters -= np.divide(
                np.multiply(mean, bias_corrected_rate, out=update),
                denominator,
                out=update,
            )
        if self.steps % _STEPS_PER_SWEEP == 0:
            self.mean[np.abs(self.mean) < _NEGLIGIBLE_MEAN] = 0
            self.mean_square[self.mean_square < _NEGLIGIBLE_MEAN_SQUARE] = 0


def _allocate_aligned(
    rows: int, width: int, dtype: np.dtype = np.float32
) -> np.ndarray:
    """Allocate an uninitialised matrix with cache-line-aligned rows, so that no SIMD access spans two cache lines."""
    row_bytes = (
        -(-width * np.dtype(dtype).itemsize // _CACHE_LINE_BYTES) * _CACHE_LINE_BYTES
    )
    buf = np.empty(rows * row_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buf[-buf.ctypes.data % _CACHE_LINE_BYTES :][: rows * row_bytes]
        .view(dtype)
        .reshape(rows, -1)[:, :width]
    )

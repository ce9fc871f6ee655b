"""NumPy code that runs on executors: a dense ReLU regressor, backpropagation and Adam.

A network's parameters are held in one flat vector, so Spark can shuffle, store and average them
as a single array column. Layer by layer, the vector holds each unit's weights and then its bias.

A matrix with one such vector per row represents a stack of independent networks. Inputs, labels
and losses then have a matching leading axis.
"""

from collections.abc import Sequence
from itertools import pairwise
from math import prod, sqrt

import numpy as np

# Adam's decay rates and numerical stability term (Kingma and Ba, 2015).
BETA1, BETA2, EPSILON = 0.9, 0.999, 1e-8

# Windows per matrix multiplication, small enough for the activations to fit in the CPU cache.
CHUNK = 256


class Network:
    """A dense network with the given layer sizes, input first. Uses the parameters' dtype."""

    def __init__(self, sizes: Sequence[int], parameters: Sequence | np.ndarray):
        self.sizes = [int(size) for size in sizes]
        initial = np.asarray(parameters)
        self.parameters, self._gradient = (
            _buffer(initial.shape, initial.dtype) for _ in range(2)
        )
        self.parameters[:] = initial
        self._layers_by_batch_size: dict[int, list[_Layer]] = {}

    @classmethod
    def untrained(cls, sizes: Sequence[int], seed: int) -> "Network":
        """Initialise weights and biases uniformly within +/- 1 / sqrt(fan_in)."""
        rng = np.random.default_rng(seed)
        layers = [
            rng.uniform(-1, 1, units * (fan_in + 1)) / sqrt(fan_in)
            for fan_in, units in pairwise(sizes)
        ]
        return cls(sizes, np.concatenate(layers))

    def output(self, inputs: np.ndarray) -> np.ndarray:
        """Predict one value per row of `inputs`. Does not support stacked networks."""
        outputs = np.empty(len(inputs))
        for start in range(0, len(inputs), CHUNK):
            chunk = inputs[start : start + CHUNK]
            outputs[start : start + CHUNK] = _forward(self._layers(len(chunk)), chunk)[
                0
            ]
        return outputs

    def squared_error(
        self, inputs: np.ndarray, labels: np.ndarray, shares: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum of squared errors, with `shares` as sample weights, and its gradient.

        The gradient buffer is reused, so the next call overwrites it.
        """
        layers = self._layers(labels.shape[-1])
        delta = _forward(layers, inputs)
        errors = delta[..., 0, :] - labels
        weighted_errors = errors * shares
        np.add(weighted_errors, weighted_errors, delta[..., 0, :])
        for layer in layers[:0:-1]:
            np.matmul(delta, layer.inputs.mT, layer.gradient)
            # For the single output unit this is an outer product, which broadcasting does faster.
            product_fn = np.multiply if layer is layers[-1] else np.matmul
            product_fn(layer.weights.mT, delta, layer.blame)
            layer.blame *= layer.inputs > layer.zeros
            delta = layer.blame[..., :-1, :]
        np.matmul(delta, layers[0].inputs.mT, layers[0].gradient)
        return np.vecdot(errors, weighted_errors), self._gradient

    def keep_first(self, count: int) -> None:
        """Slice the stack to its first `count` networks without copying. The rest are unchanged."""
        self.parameters, self._gradient = (
            self.parameters[:count],
            self._gradient[:count],
        )
        for layers in self._layers_by_batch_size.values():
            for layer in layers:
                layer.keep_first(count)

    def _layers(self, batch_size: int) -> list["_Layer"]:
        if batch_size not in self._layers_by_batch_size:
            layers, start = [], 0
            for fan_in, units in pairwise(self.sizes):
                stop = start + units * (fan_in + 1)
                shape = (*self.parameters.shape[:-1], units, fan_in + 1)
                views = [
                    v[..., start:stop].reshape(shape)
                    for v in (self.parameters, self._gradient)
                ]
                layers.append(_Layer(*views, batch_size))
                start = stop
            self._layers_by_batch_size[batch_size] = layers
        return self._layers_by_batch_size[batch_size]


class Adam:
    """Bias-corrected Adam optimiser that updates a network's parameters in place."""

    def __init__(
        self, network: Network, rate: float, moments: Sequence = (), updates: int = 0
    ):
        self.network = network
        self.rate = rate
        self.updates = int(updates)
        shape = network.parameters.shape
        dtype = network.parameters.dtype
        self._first = _buffer(shape, dtype)
        self._second = _buffer(shape, dtype)
        if self.updates:
            self._first[:], self._second[:] = np.split(np.asarray(moments), 2, axis=-1)

    @property
    def moments(self) -> np.ndarray:
        """The concatenated first and second moments, used to restore the optimiser state."""
        return np.concatenate([self._first, self._second], axis=-1)

    def keep_first(self, count: int) -> None:
        """Slice the stack and its moments to the first `count` networks."""
        self.network.keep_first(count)
        self._first, self._second = self._first[:count], self._second[:count]

    def update(self, gradient: np.ndarray) -> None:
        """Apply one optimiser step, overwriting `gradient` as scratch space."""
        # The moments are stored as exponentially decayed sums. Their (1 - beta) factors and the
        # bias corrections are folded into two scalars, which saves several passes over the vectors.
        self.updates += 1
        first_moment = self._first
        second_moment = self._second
        first_scale = (1 - BETA1) / (1 - BETA1**self.updates)
        second_scale = sqrt((1 - BETA2) / (1 - BETA2**self.updates))
        first_moment *= BETA1
        first_moment += gradient
        second_moment *= BETA2
        second_moment += np.square(gradient, gradient)
        step = np.sqrt(second_moment, gradient)
        step += EPSILON / second_scale
        np.divide(first_moment, step, step)
        step *= self.rate * first_scale / second_scale
        self.network.parameters -= step
        if self.updates % 100 == 0:
            # The moments of dead units decay into subnormal numbers, which are very slow.
            for moment in (first_moment, second_moment):
                moment *= np.abs(moment) > 1e-30

    def learn(self, inputs: np.ndarray, labels: np.ndarray) -> None:
        """Run one training step on the mean squared error of a batch."""
        self.update(self.network.squared_error(inputs, labels, 1 / len(labels))[1])


class _Layer:
    """A layer's weights and gradient, with buffers for its inputs and input gradients (`blame`).

    The buffers have one column per window and an extra last row for the bias term.
    """

    def __init__(self, weights: np.ndarray, gradient: np.ndarray, batch_size: int):
        self.weights, self.gradient = weights, gradient
        shape = (*weights.shape[:-2], weights.shape[-1], batch_size)
        self.inputs, self.blame, self.zeros = (
            _buffer(shape, weights.dtype) for _ in range(3)
        )
        self.inputs[..., -1, :] = 1
        self.values = self.inputs[..., :-1, :]

    def keep_first(self, count: int) -> None:
        vars(self).update(
            {name: stacked[:count] for name, stacked in vars(self).items()}
        )


def _forward(layers: list[_Layer], inputs: np.ndarray) -> np.ndarray:
    layers[0].values[...] = inputs.mT
    for layer, next_layer in pairwise(layers):
        np.matmul(layer.weights, layer.inputs, next_layer.values)
        np.maximum(next_layer.inputs, next_layer.zeros, out=next_layer.inputs)
    return layers[-1].weights @ layers[-1].inputs


def _buffer(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed array, aligned to a cache line for faster SIMD instructions."""
    num_bytes = prod(shape) * dtype.itemsize
    raw_buffer = np.zeros(num_bytes + 64, np.uint8)
    offset = -raw_buffer.ctypes.data % 64
    return raw_buffer[offset : offset + num_bytes].view(dtype).reshape(shape)

"""Forward pass and squared-error gradients for the three small neural network regressors.

All three share one structure: optional learned input mixing, a 1D convolution with ReLU, a dense
ReLU layer and a linear output. A convolution as wide as the input is equivalent to a dense layer, and
mixing followed by width-one filters is equivalent to a graph layer.
"""

from math import prod, sqrt
from typing import NamedTuple

import numpy as np

from thermocast.settings import CONV_NET, DENSE_NET, FEATURES, GRAPH_NET

Layers = dict[str, np.ndarray]

# Values (rows x units) per batch, sized so that a layer's activations fit in the CPU cache.
_CACHED_VALUES = 48_000

# Training uses larger batches to amortise the cost of selecting the active units.
_TRAINED_VALUES = 96_000


def sample_dropout_mask(
    rng: np.random.Generator, n_rows: int, n_units: int, rate: float
) -> np.ndarray:
    """Sample a (row, unit) dropout mask at the given ``rate``, where True marks a retained unit."""
    mask = np.empty(n_rows * n_units, bool)
    draws = np.empty(_CACHED_VALUES)
    for start in range(0, len(mask), len(draws)):
        chunk = mask[start : start + len(draws)]
        np.greater_equal(rng.random(out=draws[: len(chunk)]), rate, out=chunk)
    return mask.reshape(n_rows, n_units)


def _apply_relu_dropout(
    values: np.ndarray, mask: np.ndarray | int, rows: slice
) -> tuple[np.ndarray, ...]:
    """Apply ReLU and dropout to a layer's (unit, row) ``values``, skipping units that are inactive for every row.

    Returns the active unit indices, their activations, and the multipliers that were applied to them.
    """
    is_positive = values > 0
    [active] = is_positive.any(axis=1).nonzero()
    gates = is_positive[active]
    values = values[active] if len(active) < len(values) else values
    gates = (
        gates * mask[rows].T[active] if isinstance(mask, np.ndarray) else gates
    ).astype(float)
    values *= gates
    return active, values, gates


def _compute_dense_gradients(
    first_layer: np.ndarray,
    layers: Layers,
    inputs: np.ndarray,
    target: np.ndarray,
    masks,
    scales,
) -> Layers:
    """Backpropagate through a network with a dense ``first_layer``, whose last row holds its bias."""
    hidden, output, [bias] = (
        layers["hidden"] * scales[0],
        layers["output"][:, 0] * scales[1],
        layers["hidden_bias"],
    )
    grad_first = np.zeros(first_layer.shape)
    grad_hidden = np.zeros(hidden.shape)
    grad_bias = np.zeros(bias.shape)

    def accumulate_batch(rows: slice) -> float:
        batch_inputs = np.vstack([inputs[rows].T, np.ones_like(target[rows])])
        filters, filter_out, filter_gates = _apply_relu_dropout(
            first_layer.T @ batch_inputs, masks[0], rows
        )
        hidden_out = hidden[filters].T @ filter_out
        hidden_out += bias[:, None]
        units, hidden_out, hidden_delta = _apply_relu_dropout(
            hidden_out, masks[1], rows
        )
        output_delta = 2 * (
            output[units] @ hidden_out + layers["output_bias"][0] - target[rows]
        )
        grad_bias[units] += hidden_delta @ output_delta
        hidden_delta *= output_delta
        weight_indices = filters[:, None] * len(bias) + units
        grad_hidden.ravel()[weight_indices] += filter_out @ hidden_delta.T
        filter_gates *= np.matmul(
            hidden.take(weight_indices) * output[units], hidden_delta, out=filter_out
        )
        grad_first.T[filters] += filter_gates @ batch_inputs.T
        return output_delta.sum()

    step = max(1, _TRAINED_VALUES // sum(hidden.shape))
    grad_output_bias = sum(
        accumulate_batch(slice(start, start + step))
        for start in range(0, len(inputs), step)
    )
    return {
        "first": grad_first,
        "hidden": grad_hidden * output * scales[0],
        "hidden_bias": grad_bias * output,
        "output": ((grad_hidden * hidden).sum(axis=0) + grad_bias * bias) * scales[1],
        "output_bias": grad_output_bias,
    }


class Architecture(NamedTuple):
    """Layer sizes and regularisation of a network."""

    filter_width: int
    n_filters: int
    n_hidden: int
    mixes_inputs: bool = False
    filter_l2: float = 0.0
    hidden_l2: float = 0.0
    filter_dropout: float = 0.0
    hidden_dropout: float = 0.0

    def shapes(self) -> dict[str, tuple[int, int]]:
        """Return the shape of each weight matrix, ordered as in the flat parameter vector."""
        n_inputs = len(FEATURES)
        return {
            "filters": (self.filter_width, self.n_filters),
            **(
                {"mixing": (n_inputs, n_inputs)}
                if self.mixes_inputs
                else {"filter_bias": (1, self.n_filters)}
            ),
            "hidden": (
                (n_inputs - self.filter_width + 1) * self.n_filters,
                self.n_hidden,
            ),
            "hidden_bias": (1, self.n_hidden),
            "output": (self.n_hidden, 1),
            "output_bias": (1, 1),
        }

    def n_parameters(self) -> int:
        """Return the length of the flat parameter vector."""
        return sum(map(prod, self.shapes().values()))

    def layers(self, parameters: np.ndarray) -> Layers:
        """Return weight matrix views of a parameter vector or a stack of parameter vectors."""
        shapes = self.shapes()
        parts = np.split(
            parameters, np.cumsum([prod(shape) for shape in shapes.values()]), axis=-1
        )
        return {
            name: part.reshape(*part.shape[:-1], *shapes[name])
            for name, part in zip(shapes, parts)
        }

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Initialise parameters with Glorot-uniform weights, zero biases and an all-ones mixing matrix."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(self.n_parameters())
        for name, weights in self.layers(parameters).items():
            if name in ("filters", "hidden", "output"):
                n_taps = (
                    self.filter_width
                    if name == "filters" and self.filter_width < len(FEATURES)
                    else 1
                )
                weights[:] = rng.uniform(-1, 1, weights.shape) * sqrt(
                    6 / (len(weights) + n_taps * weights.shape[1])
                )
            elif name == "mixing":
                weights[:] = 1
        return parameters

    def penalties(self) -> np.ndarray:
        """Return the L2 regularisation factor for each parameter."""
        factors = np.zeros(self.n_parameters())
        self.layers(factors)["filters"][:], self.layers(factors)["hidden"][:] = (
            self.filter_l2,
            self.hidden_l2,
        )
        return factors

    def activations(
        self, layers: Layers, inputs: np.ndarray, masks=(1, 1)
    ) -> tuple[np.ndarray, ...]:
        """Run a forward pass with optional dropout ``masks``.

        Returns the inputs to the filter, dense and output layers, followed by the prediction.
        """
        mixed = inputs @ layers["mixing"].mT if self.mixes_inputs else inputs
        taps = np.arange(len(FEATURES) - self.filter_width + 1)[:, None] + np.arange(
            self.filter_width
        )
        patches = mixed[..., taps].reshape(*inputs.shape[:-2], -1, self.filter_width)
        filter_out = np.maximum(
            patches @ layers["filters"] + layers.get("filter_bias", 0), 0
        )
        filter_out = filter_out.reshape(*inputs.shape[:-1], -1) * masks[0]
        hidden_out = (
            np.maximum(filter_out @ layers["hidden"] + layers["hidden_bias"], 0)
            * masks[1]
        )
        return (
            patches,
            filter_out,
            hidden_out,
            (hidden_out @ layers["output"] + layers["output_bias"])[..., 0],
        )

    def outputs(self, layers: Layers, inputs: np.ndarray) -> np.ndarray:
        """Compute a single network's predictions in cache-sized batches."""
        step = max(1, _CACHED_VALUES // sum(layers["hidden"].shape))
        outputs = np.empty(len(inputs))
        for start in range(0, len(inputs), step):
            outputs[start : start + step] = self.activations(
                layers, inputs[start : start + step]
            )[-1]
        return outputs

    def slopes(
        self,
        layers: Layers,
        inputs: np.ndarray,
        target: np.ndarray,
        masks=(1, 1),
        scales=(1, 1),
    ) -> np.ndarray:
        """Compute the gradient of the sum of squared errors with respect to a single network's parameters.

        For dropout, the two ReLU layers are multiplied by ``masks``, each a (row, unit) array or 1, and by ``scales``.
        """
        graph_grad_fn = (
            self._graph_slopes
            if isinstance(masks[0], np.ndarray)
            else self._two_channel_slopes
        )
        grad_fn = graph_grad_fn if self.mixes_inputs else self._filter_slopes
        grads = grad_fn(layers, inputs, target, masks, scales)
        return np.concatenate([grads[name] for name in self.shapes()], axis=None)

    def _filter_slopes(
        self, layers: Layers, inputs: np.ndarray, target: np.ndarray, masks, scales
    ) -> Layers:
        """Compute gradients by expanding the convolution into a dense layer with weights shared across positions."""
        positions = np.arange(len(FEATURES) - self.filter_width + 1)[:, None]
        taps = positions + np.arange(self.filter_width)
        first_layer = np.zeros((len(FEATURES) + 1, len(positions), self.n_filters))
        first_layer[taps, positions], first_layer[-1] = (
            layers["filters"],
            layers["filter_bias"],
        )
        grads = _compute_dense_gradients(
            first_layer.reshape(len(first_layer), -1),
            layers,
            inputs,
            target,
            masks,
            scales,
        )
        grad_first = grads["first"].reshape(first_layer.shape)
        return grads | {
            "filters": grad_first[taps, positions].sum(axis=0),
            "filter_bias": grad_first[-1].sum(axis=0),
        }

    def _graph_slopes(
        self, layers: Layers, inputs: np.ndarray, target: np.ndarray, masks, scales
    ) -> Layers:
        """Compute gradients by fusing mixing and width-one filters into a dense layer (their Kronecker product)."""
        mixing, [filters] = layers["mixing"].T, layers["filters"]
        first_layer = np.pad(np.kron(mixing, filters), ((0, 1), (0, 0)))
        grads = _compute_dense_gradients(
            first_layer, layers, inputs, target, masks, scales
        )
        grad_first = grads["first"][:-1].reshape(*mixing.shape, -1)
        return grads | {
            "filters": np.tensordot(mixing, grad_first),
            "mixing": (grad_first @ filters).T,
        }

    def _two_channel_slopes(
        self, layers: Layers, inputs: np.ndarray, target: np.ndarray, masks, scales
    ) -> Layers:
        """Compute gradients using an equivalent two-channel graph layer.

        Without dropout, every channel is a multiple of ReLU(x) or ReLU(-x), so two channels are enough.
        """
        signs = np.array([[1.0], [-1.0]])
        coefficients = np.maximum(signs * layers["filters"], 0)
        hidden = layers["hidden"].reshape(len(FEATURES), self.n_filters, self.n_hidden)
        reduced_layers = layers | {
            "filters": signs.T,
            "hidden": (coefficients @ hidden).reshape(-1, self.n_hidden),
        }
        grads = self._graph_slopes(reduced_layers, inputs, target, masks, scales)
        grad_hidden = grads["hidden"].reshape(len(FEATURES), len(signs), self.n_hidden)
        grad_filters = (
            (grad_hidden @ hidden.mT).sum(axis=0) * signs * (coefficients > 0)
        ).sum(axis=0)
        return grads | {"filters": grad_filters, "hidden": coefficients.T @ grad_hidden}


ARCHITECTURES = {
    DENSE_NET: Architecture(
        5,
        64,
        32,
        filter_l2=0.01,
        hidden_l2=0.01,
        filter_dropout=0.2,
        hidden_dropout=0.1,
    ),
    CONV_NET: Architecture(2, 32, 32, filter_l2=0.001, hidden_dropout=0.1),
    GRAPH_NET: Architecture(1, 16, 16, mixes_inputs=True),
}

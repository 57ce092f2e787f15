"""Layer-by-layer reference implementations of the three networks, with full-batch, single-process training.

Only the random draws (initial weights and dropout masks) are shared with the library.
"""

import numpy as np

from thermocast.learners.networks import ARCHITECTURES

# Per network: the L2 penalties of its first two layers, and the dropout rates after them.
L2_PENALTIES = {"ANN": (0.01, 0.01), "CNN": (0.001, 0), "GCN": (0, 0)}
DROPOUT_RATES = {"ANN": (0.2, 0.1), "CNN": (0, 0.1), "GCN": (0, 0)}


def forward_first_layer(model_name, weights, x):
    """Return the first layer's pre-activations and a function mapping upstream gradients to weight gradients."""
    filters = weights["filters"]
    if model_name == "ANN":
        return x @ filters + weights["filter_bias"], lambda grad: {
            "filters": x.T @ grad,
            "filter_bias": grad.sum(axis=0),
        }
    if model_name == "CNN":
        windows = np.stack([x[:, :-1], x[:, 1:]], axis=2)
        return windows @ filters + weights["filter_bias"], lambda grad: {
            "filters": np.einsum("rpt,rpf->tf", windows, grad),
            "filter_bias": grad.sum(axis=(0, 1)),
        }
    node_features = x[:, :, None] * filters
    return np.einsum("ji,rif->rjf", weights["mixing"], node_features), lambda grad: {
        "filters": np.einsum("ji,ri,rjf->f", weights["mixing"], x, grad),
        "mixing": np.einsum("rif,rjf->ji", node_features, grad),
    }


def forward_backward(model_name, weights, x, y=0.0, dropout_masks=(1, 1)):
    """Return the predictions, the L2-regularised mean squared error and its gradients."""
    z1, first_layer_backward = forward_first_layer(model_name, weights, x)
    h1 = np.maximum(z1, 0).reshape(len(x), -1) * dropout_masks[0]
    h2 = (
        np.maximum(h1 @ weights["hidden"] + weights["hidden_bias"], 0)
        * dropout_masks[1]
    )
    prediction = (h2 @ weights["output"] + weights["output_bias"])[:, 0]

    grad_output = 2 * (prediction - y)[:, None] / len(x)
    grad_z2 = grad_output @ weights["output"].T * dropout_masks[1] * (h2 > 0)
    grad_z1 = grad_z2 @ weights["hidden"].T * dropout_masks[0] * (h1 > 0)
    grads = first_layer_backward(grad_z1.reshape(z1.shape))
    grads.update(
        output=h2.T @ grad_output,
        output_bias=grad_output.sum(),
        hidden=h1.T @ grad_z2,
        hidden_bias=grad_z2.sum(axis=0),
    )
    loss = np.mean((prediction - y) ** 2)
    for layer, penalty in zip(("filters", "hidden"), L2_PENALTIES[model_name]):
        loss += penalty * np.sum(weights[layer] ** 2)
        grads[layer] = grads[layer] + 2 * penalty * weights[layer]
    return prediction, loss, grads


def train(model_name, x, y, is_validation, n_epochs):
    """Run ``n_epochs`` Adam steps and return the weights with the lowest validation loss, possibly the initial ones."""
    net = ARCHITECTURES[model_name]
    checkpoints = [net.layers(net.initial_parameters(42))]
    first_moment = dict.fromkeys(checkpoints[0], 0.0)
    second_moment = dict.fromkeys(checkpoints[0], 0.0)
    for step in range(1, n_epochs + 1):
        weights, dropout_rng = dict(checkpoints[-1]), np.random.default_rng(
            [42, step - 1, 0]
        )
        dropout_masks = [
            (
                (dropout_rng.random((np.sum(~is_validation), units)) >= rate)
                / (1 - rate)
                if rate
                else 1
            )
            for units, rate in zip(weights["hidden"].shape, DROPOUT_RATES[model_name])
        ]
        step_size = 0.02 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for layer, grad in forward_backward(
            model_name, weights, x[~is_validation], y[~is_validation], dropout_masks
        )[2].items():
            first_moment[layer] = 0.9 * first_moment[layer] + 0.1 * grad
            second_moment[layer] = 0.999 * second_moment[layer] + 0.001 * grad**2
            weights[layer] = weights[layer] - step_size * first_moment[layer] / (
                np.sqrt(second_moment[layer]) + 1e-7
            )
        checkpoints.append(weights)
    return min(
        checkpoints,
        key=lambda weights: forward_backward(
            model_name, weights, x[is_validation], y[is_validation]
        )[1],
    )


def train_and_predict(model_name, splits, n_epochs):
    """Fit one network across all (series ID, train, test) ``splits`` and return predictions by (series ID, month)."""
    train_rows = [row for _, rows, _ in splits for row in rows]
    is_validation = np.array(
        [
            i >= max(1, len(rows) * 9 // 10)
            for _, rows, _ in splits
            for i in range(len(rows))
        ]
    )
    x = np.array([row.inputs for row in train_rows])
    y = np.array([row.actual for row in train_rows])
    weights = train(
        model_name, (x - x.mean(axis=0)) / x.std(axis=0), y, is_validation, n_epochs
    )
    inputs_by_key = {
        (series_id, row.start): row.inputs
        for series_id, *subsets in splits
        for subset in subsets
        for row in subset
    }
    return dict(
        zip(
            inputs_by_key,
            forward_backward(
                model_name,
                weights,
                (list(inputs_by_key.values()) - x.mean(axis=0)) / x.std(axis=0),
            )[0],
        )
    )


def predict_logged(model, inputs):
    """Predict one row using a logged network's ``layers`` and scaling statistics."""
    scaled = [
        (x - mean) / (std or 1)
        for x, mean, std in zip(inputs, model["input_means"], model["input_deviations"])
    ]
    first_layer, second_layer, *_ = layers = model["layers"]

    def apply_layer(layer, values):
        return np.dot(values, layer["kernel"]) + layer["bias"]

    if model["model_name"] == "ANN":
        z1 = apply_layer(first_layer, scaled)
    elif model["model_name"] == "CNN":
        z1 = np.concatenate(
            [apply_layer(first_layer, scaled[i : i + 2]) for i in range(4)]
        )
    else:
        z1 = np.outer(
            np.dot(second_layer["kernel"], scaled), first_layer["kernel"][0]
        ).ravel()
    return float(
        apply_layer(
            layers[-1], np.maximum(apply_layer(layers[-2], np.maximum(z1, 0)), 0)
        )[0]
    )

"""Test the vectorized learners against recursive reference trees, finite differences and exact least squares."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force as slow
from tests.support import DOUBLE, NODE_TYPE, close
from thermocast.learners import least_squares, networks
from thermocast.learners.blocks import batch_by_size
from thermocast.learners.prediction import ModelBlock

SAVED_MODEL_TYPE = pa.struct(
    {
        "intercept": DOUBLE,
        "weights": pa.list_(DOUBLE),
        "trees": pa.list_(pa.list_(NODE_TYPE)),
        "packed_trees": pa.struct({"features": pa.binary(), "values": pa.binary()}),
    }
)


def make_packed_model(features, values):
    return {
        "packed_trees": {
            "features": np.int8(features).tobytes(),
            "values": np.float64(values).tobytes(),
        }
    }


def make_series_block(*sizes, seed=0):
    """Generate a block of random series with many tied feature values. Pass ``sizes`` in descending order."""
    rng = np.random.default_rng(seed)
    inputs = rng.normal(size=(len(sizes), max(sizes), 5)).round(1)
    target = (
        np.sin(inputs[:, :, 3] * 2)
        + inputs[:, :, 0]
        + rng.normal(0, 0.2, inputs.shape[:2])
    )
    return inputs, target, np.array(sizes)


def flatten_training_rows(inputs, target, sizes):
    """Concatenate the training rows of every series in a block."""
    is_train = np.arange(target.shape[1]) < sizes[:, None]
    return inputs[is_train], target[is_train], sizes


def reference_tree_predictions(inputs, target, depth, ridge=0.0):
    """Return the fitted values of a greedy tree built by exhaustive split search."""

    def gain(mask):
        return target[mask].sum() ** 2 / (mask.sum() + ridge)

    candidate_masks = (
        [
            column <= threshold
            for column in inputs.T
            for threshold in np.unique(column)[:-1]
        ]
        if depth
        else []
    )
    left_mask = max(
        candidate_masks, key=lambda mask: gain(mask) + gain(~mask), default=None
    )
    fitted = np.full(len(target), target.sum() / (len(target) + ridge))
    if left_mask is not None and gain(left_mask) + gain(~left_mask) > gain(
        left_mask | ~left_mask
    ):
        for mask in (left_mask, ~left_mask):
            fitted[mask] = reference_tree_predictions(
                inputs[mask], target[mask], depth - 1, ridge
            )
    return fitted


def reference_forest_predictions(intercept, forest, inputs):
    model = {"intercept": intercept, "weights": [0.0] * 5, "packed_trees": forest}
    return np.array([slow.predict(model, row) for row in inputs])


@pytest.mark.parametrize(
    "name, n_parameters", [("ANN", 2497), ("CNN", 4257), ("GCN", 1354)]
)
def test_network_gradients_match_finite_differences(name, n_parameters):
    net = networks.ARCHITECTURES[name]
    rng = np.random.default_rng(0)
    [inputs], [target], _ = make_series_block(16)
    dropout_masks = [
        (rng.random((16, units)) > 0.2) * 1.25 for units in net.shapes()["hidden"]
    ]
    parameters = rng.normal(0, 0.3, n_parameters)
    grads = net.slopes(net.layers(parameters), inputs + 0.01, target, dropout_masks)

    def compute_loss(perturbed_parameters):
        return np.square(
            net.activations(
                net.layers(perturbed_parameters), inputs + 0.01, dropout_masks
            )[-1]
            - target
        ).sum()

    assert net.n_parameters() == n_parameters
    for layer in net.shapes():
        delta = np.zeros_like(parameters)
        net.layers(delta)[layer][:] = rng.normal(0, 1e-7, net.shapes()[layer])
        assert grads @ delta == pytest.approx(
            (compute_loss(parameters + delta) - compute_loss(parameters - delta)) / 2,
            rel=1e-4,
        )


@settings(deadline=None, derandomize=True, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([-0.5, 0.0, 0.25, 1.0])] * 6),
        min_size=1,
        max_size=10,
    )
)
def test_both_solvers_return_minimum_norm_solution(rows):
    rows = np.array(rows) * [4, 4, 100, 1, 1, 1] + [2000, 6, 400.1, 0, 0, 0]
    expected_intercept, expected_coefs = slow.fit_least_squares(
        rows[:, :5].tolist(), rows[:, 5].tolist()
    )
    [intercept], [coefs] = least_squares.fit_rows([rows])
    [covariance_coefs] = least_squares.slopes_from_covariance(
        np.cov((rows - rows[0]).T, bias=True)[None]
    )
    assert close(
        [intercept, *coefs, *covariance_coefs],
        list(map(float, [expected_intercept, *expected_coefs, *expected_coefs])),
    )


@pytest.mark.parametrize(
    "flaw",
    [
        {"weights": [1.0]},
        {"weights": [0.0, 0.0, None, 0.0, 0.0]},
        {"intercept": None},
        {"trees": [[]]},
        {"trees": [[{"leaf": None}]]},
        {
            "trees": [
                [{"feature": 0, "threshold": 1.0, "lo": 1, "hi": 2}, {"leaf": 1.0}]
            ]
        },
        {
            "trees": [
                [
                    {"feature": 5, "threshold": 1.0, "lo": 1, "hi": 2},
                    {"leaf": 1.0},
                    {"leaf": 1.0},
                ]
            ]
        },
        {
            "trees": [
                [{"feature": 0, "threshold": 1.0, "lo": 1, "hi": 2}] * 2
                + [{"leaf": 1.0}]
            ]
        },
        make_packed_model([0, -1], [1, 1]),
        make_packed_model([0, -1, -1], [1, 1]),
        make_packed_model([5, -1, -1], [1, 1, 1]),
        make_packed_model([-1], [np.nan]),
    ],
)
def test_malformed_models_do_not_load(flaw):
    with pytest.raises(ValueError, match="Cannot load"):
        ModelBlock(
            pa.array(
                [{"intercept": 0.0, "weights": [0.0] * 5, "trees": []} | flaw],
                SAVED_MODEL_TYPE,
            )
        )


def test_batches_cover_all_items_within_size_limit():
    sizes = np.array([5, 500, 0, 40, 41, 7, 39])
    batches = list(batch_by_size(sizes, 100))
    assert sorted(np.concatenate(batches)) == list(range(len(sizes)))
    assert all(
        len(batch) == 1 or len(batch) * sizes[batch].max() <= 100 for batch in batches
    )

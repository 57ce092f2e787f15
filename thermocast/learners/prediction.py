"""Run one-step-ahead or recursive inference with saved models on a block of series."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thermocast.learners.blocks import lengths, batch_by_size, start_offsets
from thermocast.learners.cuts import LEAF, take
from thermocast.learners.networks import ARCHITECTURES
from thermocast.settings import FEATURES, LONGEST_LAG

# Number of (row, tree) pairs evaluated per block. Bounds task memory and keeps the working set in cache.
_BLOCK_BUDGET = 24_000


def _require(condition: bool, expectation: str) -> None:
    if not condition:
        raise ValueError(f"Cannot load a model: expected {expectation}")


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _to_matrix(lists: pa.Array, width: int, field_name: str) -> np.ndarray:
    values = _to_numpy(lists.flatten()).astype(float)
    _require(
        (lengths(lists) == width).all() and np.isfinite(values).all(),
        f"{width} finite {field_name}",
    )
    return values.reshape(-1, width)


def _count_packed_trees(packed: pa.StructArray) -> np.ndarray:
    """Count each model's trees as leaves minus splits, since every tree has one more leaf than it has splits."""
    features = pc.struct_field(packed, "features").fill_null(b"").to_pylist()
    return np.array(
        [
            2 * np.count_nonzero(np.frombuffer(nodes, np.int8) == LEAF) - len(nodes)
            for nodes in features
        ]
    )


class _Trees:
    """The trees of a block of models as flat arrays. ``value`` is a split's threshold or a leaf's prediction."""

    def __init__(self, n_trees, roots, is_split, feature, value, lo, hi):
        self.members = np.flatnonzero(n_trees)
        self.n_trees = n_trees[self.members]
        self.roots = roots
        self.is_split = is_split
        self.value = value
        feature = feature * is_split
        self.feature = feature.astype(np.intp)
        _require(
            ((0 <= feature) & (feature < len(FEATURES))).all(),
            "trees that split on known features",
        )
        _require(np.isfinite(value).all(), "finite thresholds and leaves")
        # The children of node n are next[2n] (lo) and next[2n + 1] (hi). Leaves point to themselves.
        self.next = np.arange(2 * len(value)) >> 1
        splits = np.flatnonzero(is_split)
        self.next[::2][splits], self.next[1::2][splits] = lo, hi

    @classmethod
    def from_lists(cls, forests: pa.Array) -> "_Trees":
        """Load trees stored as ``schemas.TREES_TYPE``."""
        sizes = lengths(forests.flatten())
        feature, threshold, lo, hi, leaf = forests.flatten().flatten().flatten()
        is_split = _to_numpy(feature.is_valid())
        children = np.stack(
            [_to_numpy(side.fill_null(-1))[is_split] for side in (lo, hi)]
        )
        in_bounds = (0 <= children) & (children < np.repeat(sizes, sizes)[is_split])
        _require(sizes.all() and in_bounds.all(), "trees whose nodes all exist")
        value = np.where(is_split, _to_numpy(threshold), _to_numpy(leaf))
        roots = start_offsets(sizes)
        children = children + np.repeat(roots, sizes)[is_split]
        # Traversal cannot cycle if every node is referenced at most once. Packed trees guarantee this by construction.
        _require(
            np.bincount(np.concatenate([roots, *children])).max(initial=0) <= 1,
            "trees without loops",
        )
        return cls(
            lengths(forests),
            roots,
            is_split,
            _to_numpy(feature.fill_null(0)),
            value,
            *children,
        )

    @classmethod
    def from_packed(cls, packed: pa.StructArray) -> "_Trees":
        """Load trees stored as ``schemas.PACKED_TREES_TYPE``."""
        features, values = (
            field.fill_null(b"").to_pylist() for field in packed.flatten()
        )
        sizes = np.array([len(nodes) for nodes in features])
        n_trees = _count_packed_trees(packed)
        is_complete = (8 * sizes == [len(nodes) for nodes in values]) & (
            (n_trees > 0) | (sizes == 0)
        )
        _require(is_complete.all(), "trees whose nodes all exist")
        feature = np.frombuffer(b"".join(features), np.int8)
        n_splits = (sizes - n_trees) // 2
        roots = np.repeat(2 * start_offsets(n_splits), n_trees) + np.arange(
            n_trees.sum()
        )
        lo = np.repeat(np.cumsum(n_trees), n_splits) + 2 * np.arange(n_splits.sum())
        return cls(
            n_trees,
            roots,
            feature != LEAF,
            feature,
            np.frombuffer(b"".join(values), "<f8"),
            lo,
            lo + 1,
        )

    def _descend(
        self, nodes: np.ndarray, row_offsets: np.ndarray, inputs: np.ndarray
    ) -> np.ndarray:
        """Traverse from ``nodes`` to their leaves, skipping finished paths once at least half have finished."""
        while True:
            for _ in range(2):
                is_hi_branch = ~(
                    take(inputs, row_offsets + take(self.feature, nodes))
                    <= take(self.value, nodes)
                )
                nodes = take(self.next, nodes + nodes + is_hi_branch)
            active = np.flatnonzero(take(self.is_split, nodes))
            if 2 * len(active) <= len(nodes):
                break
        if len(active):
            nodes[active] = self._descend(nodes[active], row_offsets[active], inputs)
        return nodes

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return the sum of the leaf values for each model and row."""
        row_offsets = (
            np.arange(0, inputs.size, len(FEATURES))
            .reshape(inputs.shape[:2])
            .repeat(self.n_trees, axis=0)
        )
        leaves = self._descend(
            np.repeat(self.roots, inputs.shape[1]), row_offsets.ravel(), inputs.ravel()
        )
        return np.add.reduceat(
            self.value.take(leaves).reshape(row_offsets.shape),
            start_offsets(self.n_trees),
        )


class _NetworkBlock:
    """The networks that share one architecture within a block of models."""

    def __init__(self, networks: pa.StructArray, name: str):
        _require(name in ARCHITECTURES, f"a known kind of network, not {name!r}")
        self.net = ARCHITECTURES[name]
        self.members = np.flatnonzero(
            _to_numpy(pc.struct_field(networks, "architecture")) == name
        )
        selected = networks.take(self.members)
        self.means = _to_matrix(selected.field("means"), len(FEATURES), "means")[
            :, None
        ]
        self.scales = _to_matrix(selected.field("scales"), len(FEATURES), "scales")[
            :, None
        ]
        parameters = _to_matrix(
            selected.field("parameters"), self.net.n_parameters(), "parameters"
        )
        self.is_shared = (parameters == parameters[0]).all()
        self.layers = self.net.layers(
            parameters[0].copy() if self.is_shared else parameters
        )

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Standardise the inputs with the training statistics and return a prediction for each model and row."""
        z_scores = (inputs - self.means) / self.scales
        if self.is_shared:
            return self.net.outputs(
                self.layers, z_scores.reshape(-1, len(FEATURES))
            ).reshape(inputs.shape[:2])
        return self.net.activations(self.layers, z_scores)[-1]


class ModelBlock:
    """A block of saved models, each predicting intercept + weights x inputs + one leaf per tree + an optional network.

    Loading raises ``ValueError`` if any model is malformed.
    """

    def __init__(self, models: pa.StructArray):
        self.intercept = _to_numpy(models.field("intercept"))
        self.weights = _to_matrix(models.field("weights"), len(FEATURES), "weights")
        # The intercept can overflow for a series with extreme values. Such a model still loads,
        # but its infinite error fails every quality gate.
        _require(not np.isnan(self.intercept).any(), "an intercept")
        parts = []
        if "trees" in models.type.names:
            parts.append(_Trees.from_lists(models.field("trees")))
        if "packed_trees" in models.type.names:
            parts.append(_Trees.from_packed(models.field("packed_trees")))
        if "network" in models.type.names:
            names = (
                pc.struct_field(models, ["network", "architecture"])
                .drop_null()
                .unique()
                .to_pylist()
            )
            parts += [_NetworkBlock(models.field("network"), name) for name in names]
        self.nonlinear_parts = [part for part in parts if len(part.members)]

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return each model's predictions for its own rows of a (model, row, feature) array."""
        predictions = (inputs @ self.weights[:, :, None])[:, :, 0] + self.intercept[
            :, None
        ]
        for part in self.nonlinear_parts:
            predictions[part.members] += part.predict(inputs[part.members])
        return predictions

    def roll_forward(
        self, history: np.ndarray, covariates: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Forecast recursively, feeding each value back as a lag feature. Returns a (step, model, path) array.

        ``history`` holds each model's last twelve values and ``covariates`` its future (step, year/month/CO2) inputs.
        ``noise`` has shape (step, model, path) and is added before a value is fed back.
        """
        values = np.empty((LONGEST_LAG + len(noise), *noise.shape[1:]))
        values[:LONGEST_LAG] = history.T[:, :, None]
        inputs = np.empty((*noise.shape[1:], len(FEATURES)))
        for step, step_noise in enumerate(noise):
            t = LONGEST_LAG + step
            for feature, column in enumerate(
                [*covariates[:, step].T[:, :, None], values[t - 1], values[step]]
            ):
                inputs[:, :, feature] = column
            values[t] = self.predict(inputs) + step_noise
        return values[LONGEST_LAG:]


def map_model_blocks(
    models: pa.StructArray,
    n_rows: np.ndarray,
    func: Callable[[ModelBlock, np.ndarray], pa.Array],
) -> pa.Array:
    """Apply ``func(model_block, indices)`` to blocks of bounded size and return the results in input order."""
    cost = np.ones(len(models), np.int64)
    for name, count_trees in (
        ("trees", lengths),
        ("packed_trees", _count_packed_trees),
    ):
        if name in models.type.names:
            cost += count_trees(models.field(name))
    blocks = list(batch_by_size(n_rows, _BLOCK_BUDGET, cost))
    with np.errstate(over="ignore", invalid="ignore"):
        results = [func(ModelBlock(models.take(block)), block) for block in blocks]
    return pa.concat_arrays(results).take(np.argsort(np.concatenate(blocks)))

"""Convert between Arrow list columns and padded NumPy arrays."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Values below 2 ** _SAFE_EXPONENT can be added and multiplied without overflow.
_SAFE_EXPONENT = 400


def safe_scale_factor(max_abs: np.ndarray) -> np.ndarray:
    """Return a power-of-two divisor that scales ``max_abs`` into the safe range without rounding error.

    The factor is 1 for all but extreme values.
    """
    return np.ldexp(1.0, np.maximum(np.frexp(max_abs)[1] - _SAFE_EXPONENT, 0))


def lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating nulls as empty."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes."""
    return np.cumsum(sizes) - sizes


def sequence_mask(sizes: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask that is true for the first ``sizes[i]`` elements of row ``i``."""
    return np.arange(width) < sizes[:, None]


def _stack_fields(lists: pa.Array, fields: Sequence[str]) -> np.ndarray:
    structs = lists.flatten()
    return np.column_stack(
        [structs.field(name).to_numpy(zero_copy_only=False) for name in fields]
    )


def to_ragged_arrays(lists: pa.Array, fields: Sequence[str]) -> list[np.ndarray]:
    """Convert each list of structs to an array with axes (position, field)."""
    return np.split(_stack_fields(lists, fields), start_offsets(lengths(lists))[1:])


def pad_struct_lists(lists: pa.Array, fields: Sequence[str]) -> np.ndarray:
    """Convert lists of structs to a zero-padded array with axes (list, position, field)."""
    sizes = lengths(lists)
    padded = np.zeros((len(lists), sizes.max(initial=0), len(fields)))
    padded[sequence_mask(sizes, padded.shape[1])] = _stack_fields(lists, fields)
    return padded


def pad_numeric_lists(lists: pa.Array, width: int) -> np.ndarray:
    """Convert lists of at most ``width`` numbers to a zero-padded matrix with one row per list."""
    padded = np.zeros((len(lists), width))
    padded[sequence_mask(lengths(lists), width)] = lists.flatten().to_numpy(
        zero_copy_only=False
    )
    return padded


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def unpad_rows(padded: np.ndarray, sizes: np.ndarray | None = None) -> pa.ListArray:
    """Convert matrix rows to Arrow lists, truncated to ``sizes`` if given."""
    if sizes is None:
        sizes = np.full(len(padded), padded.shape[1])
    return to_list_array(padded[sequence_mask(sizes, padded.shape[1])], sizes)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def batch_by_size(
    sizes: np.ndarray, budget: int, weights: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield item indices, longest item first, in batches whose padded, weighted size fits ``budget``.

    An item that exceeds the budget gets its own batch.
    """
    order = np.argsort(-sizes, kind="stable")
    cumulative_weights = np.append(
        0, np.cumsum(np.ones_like(sizes) if weights is None else weights[order])
    )
    start = 0
    while start < len(order):
        weight_limit = cumulative_weights[start] + budget // max(sizes[order[start]], 1)
        stop = max(
            start + 1,
            np.searchsorted(cumulative_weights, weight_limit, side="right") - 1,
        )
        yield order[start:stop]
        start = stop

"""Array helpers for the code that runs inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from thermocast.functions.udf import apply_nondeterministic_udf

# Texts are worked on in runs of about this size, which bounds a task's temporary arrays.
BATCH_BYTES = 2 * 2**20

# A word ends at ASCII white space, and where one of these marks follows an ASCII letter.
WHITE_SPACE = " \t\n\x0b\x0c\r"
TRAILING_PUNCTUATION = ".,;:!?#$%&*"

_OTHER, _SPACE, _LETTER, _MARK = range(4)
_BYTE_KINDS = bytes(
    (
        _SPACE
        if char in WHITE_SPACE
        else (
            _MARK
            if char in TRAILING_PUNCTUATION
            else _LETTER if char.isalpha() else _OTHER
        )
    )
    for char in map(chr, range(128))
).ljust(256, bytes([_OTHER]))


class WordBatch(NamedTuple):
    """The words of several texts in a row, and the offsets at which each text's begin and the last one's end."""

    words: pa.DictionaryArray
    offsets: np.ndarray


def iter_text_batches(texts: pa.Array) -> Iterator[slice]:
    """Consecutive slices of about ``RUN_BYTES``. No text is cut; texts must not be null."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    run_of_text = (np.cumsum(sizes) - sizes) // BATCH_BYTES
    cuts = np.flatnonzero(np.diff(run_of_text)) + 1
    for start, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield slice(start, end)
        # Arrow would keep a run's freed memory for as long as the worker lives.
        pa.default_memory_pool().release_unused()


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """One value per text, which ``function`` computes for a run of texts at a time."""

    def in_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[run]) for run in iter_text_batches(texts)]
        )

    return apply_nondeterministic_udf(in_runs, result_type, text)


def split_words(texts: pa.Array) -> WordBatch:
    """Cut texts at ``WHITE_SPACE``, and before ``CLOSING_MARKS`` that follow a letter."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = content[bounds[0] : bounds[-1]].to_pybytes() if content else b""
    bounds = bounds - bounds[0]

    kinds = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    visible = kinds != _SPACE
    begins = np.ones(len(data), bool)
    begins[1:] = ~visible[:-1] | ((kinds[:-1] == _LETTER) & (kinds[1:] == _MARK))
    begins[bounds[bounds < len(data)]] = True
    begins &= visible

    letters = data.translate(None, WHITE_SPACE.encode())
    word_offsets = np.append(np.flatnonzero(begins[visible]), len(letters))
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(letters)
    )
    return WordBatch(
        words.dictionary_encode(), np.searchsorted(np.flatnonzero(begins), bounds)
    )


def hash_buckets(words: pa.DictionaryArray, n_buckets: int) -> np.ndarray:
    """The bucket of each word, which is the same in every task and run."""
    distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, distinct), np.int64, len(distinct))
    return (hashes % n_buckets)[words.indices.to_numpy()]


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All members of several ranges of integers: the number of each member's range, and the member."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) + (starts - (np.cumsum(counts) - counts))[owner]

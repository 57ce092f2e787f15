"""Learn word vectors by random indexing (Kanerva, Kristoferson and Holst, 2000) and pool them per document.

Every word has a sparse random index vector. Its context vector is the sum of the index vectors of its
neighbours throughout the corpus. Words are hashed into a fixed number of buckets, so the embedding table
takes 8 MB for any corpus, and out-of-vocabulary words also get a vector.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from thermocast.llm.batches import hash_buckets, split_words, iter_text_batches
from thermocast.llm.columns import text_or_empty
from thermocast.session import get_target_parallelism
from thermocast.settings import SEED

BUCKETS = 2**15
DIMENSIONS = 64

# The nonzero entries of an index vector, and the context window size in words on each side.
INDEX_SIGNS = (1, -1, 1, -1)
WINDOW = 2

# Pooled document features: the mean and standard deviation of the word vectors, the L2 norm of each, the
# autocorrelation at each lag within the window, and the log word count.
POOLED_PART_WIDTHS = (DIMENSIONS, DIMENSIONS, 1, 1, *[1] * WINDOW, 1)
POOLED_WIDTH = sum(POOLED_PART_WIDTHS)

# The table of partial sums is split into this many slices for the shuffle.
_NUM_SLICES = 128
_WORDS_PER_BATCH = 8192


def learn_word_vectors(
    docs: DataFrame, text_col: str = "text", seed: int = SEED
) -> np.ndarray:
    """Learn one vector per hash bucket from all texts. Integer sums make the result independent of partitioning."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index_dims = _index_vector_dimensions(seed)
        sums = np.zeros((BUCKETS + 1, DIMENSIONS), np.int64)
        for texts in (
            batch["text"][chunk]
            for batch in batches
            for chunk in iter_text_batches(batch["text"])
        ):
            _accumulate_context_vectors(sums.reshape(-1), texts, index_dims)
        slices = [
            zlib.compress(part, 1) for part in np.split(sums[:BUCKETS], _NUM_SLICES)
        ]
        yield pa.record_batch({"slice": range(_NUM_SLICES), "sums": slices})

    def merge_sums(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = (
            np.frombuffer(zlib.decompress(part.as_py()), np.int64)
            for batch in batches
            for part in batch["sums"]
        )
        yield pa.record_batch(
            {"slice": [key[0].as_py()], "sums": [sum(parts).tobytes()]}
        )

    texts = docs.select(text_or_empty(text_col).alias("text")).coalesce(
        get_target_parallelism(docs.sparkSession, 2)
    )
    partial_sums = texts.mapInArrow(compute_partial_sums, "slice BIGINT, sums BINARY")
    context_vectors = np.zeros((BUCKETS, DIMENSIONS))
    for slice_id, sums in (
        partial_sums.groupBy("slice")
        .applyInArrow(merge_sums, partial_sums.schema)
        .collect()
    ):
        context_vectors.reshape(_NUM_SLICES, -1)[slice_id] = np.frombuffer(
            sums, np.int64
        )

    index_vectors = np.zeros((BUCKETS, DIMENSIONS))
    for sign, bucket_dims in zip(INDEX_SIGNS, _index_vector_dimensions(seed)):
        index_vectors[np.arange(BUCKETS), bucket_dims[:BUCKETS]] += sign
    # The context vector captures a word's usage; its index vector distinguishes it from words with similar contexts.
    return (_normalize_rows(context_vectors) + _normalize_rows(index_vectors)).astype(
        np.float32
    )


def pool_documents(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool all word vectors of each text into ``POOLED_WIDTH`` features. A text without words gets all zeros."""
    words, offsets = split_words(texts)
    buckets = hash_buckets(words, BUCKETS)
    sums, sum_squares = np.zeros((2, len(texts), DIMENSIONS))
    autocorrelation = np.zeros((len(texts), WINDOW))
    for row, (first, end) in enumerate(pairwise(offsets.tolist())):
        for start in range(first, end, _WORDS_PER_BATCH):
            with_lookahead = vectors.take(
                buckets[start : min(start + _WORDS_PER_BATCH + WINDOW, end)], axis=0
            )
            batch = with_lookahead[:_WORDS_PER_BATCH]
            sums[row] += np.einsum("ij->j", batch)
            sum_squares[row] += np.einsum("ij,ij->j", batch, batch)
            for lag in range(1, WINDOW + 1):
                shifted = with_lookahead[lag : lag + _WORDS_PER_BATCH]
                autocorrelation[row, lag - 1] += np.einsum(
                    "ij,ij->j", batch[: len(shifted)], shifted
                ).sum()
    autocorrelation /= np.maximum(sum_squares.sum(axis=1, keepdims=True), 1)
    counts = np.diff(offsets)[:, None]
    means = sums / np.maximum(counts, 1)
    stddevs = np.sqrt(np.maximum(sum_squares / np.maximum(counts, 1) - means**2, 0))
    norms = [
        np.linalg.norm(pooled, axis=1, keepdims=True) for pooled in (means, stddevs)
    ]
    return np.hstack([means, stddevs, *norms, autocorrelation, np.log1p(counts)])


def _index_vector_dimensions(seed: int) -> np.ndarray:
    """Return the dimension of each sign in each bucket's index vector. The signs cancel in an extra padding bucket."""
    index_dims = np.random.default_rng(seed).integers(
        DIMENSIONS, size=(len(INDEX_SIGNS), BUCKETS + 1)
    )
    index_dims[:, BUCKETS] = 0
    return index_dims


def _accumulate_context_vectors(
    sums: np.ndarray, texts: pa.Array, index_dims: np.ndarray
) -> None:
    words, offsets = split_words(texts)
    # Separate texts with the padding bucket, whose index vector is zero, so no context window spans two texts.
    buckets = np.insert(
        hash_buckets(words, BUCKETS), np.repeat(offsets[1:], WINDOW), BUCKETS
    )
    row_offsets = buckets * DIMENSIONS
    for sign, bucket_dims in zip(INDEX_SIGNS, index_dims):
        dimensions = bucket_dims[buckets]
        for lag in range(1, WINDOW + 1):
            np.add.at(sums, row_offsets[:-lag] + dimensions[lag:], sign)
            np.add.at(sums, row_offsets[lag:] + dimensions[:-lag], sign)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize the rows of an integer-valued matrix, leaving zero rows unchanged."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)

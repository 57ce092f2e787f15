"""Sample a corpus so that its token distribution matches target weights on several columns at once.

Spark sums the tokens in each stratum (combination of classes). That table, whose size is bounded by the targets, is
fitted to them by raking (iterative proportional fitting), and each document is sampled at its stratum's rate.
"""

import logging
from collections.abc import Mapping, Sequence
from math import prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.llm.batches import hash_buckets, apply_text_udf, split_words
from thermocast.llm.columns import wrap_rows, column, unwrap_rows
from thermocast.llm.vocabulary import Vocabulary
from thermocast.settings import SEED

log = logging.getLogger(__name__)

# Column name -> value as a string -> relative weight. The None key covers nulls and all unlisted values.
Targets = Mapping[str, Mapping[str | None, float]]

# The strata table is collected to the driver and broadcast, so its size is limited.
MAX_STRATA = 1_000_000

MAX_ITERATIONS = 1000
TOLERANCE = 1e-9

# Keeps weights finite when conflicting targets make them diverge.
_MAX_WEIGHT = 1e100

# Shorter words are mostly function words, which say little about a topic.
TOPIC_WORD_BYTES = 6


def text_profile(text: Column, vocabulary: Vocabulary, n_topics: int = 8) -> Column:
    """Compute a struct of ``topic`` and ``n_tokens`` in one pass over the words. ``text`` must not be null.

    The topic is a proxy for corpora without topic labels: the hash bucket that holds most of the text's long
    words. Ties, including texts with no long words, resolve to the lowest topic id.
    """

    def profile_batch(texts: pa.Array) -> pa.Array:
        words, offsets = split = split_words(texts)
        is_long = (pc.binary_length(words.dictionary).to_numpy() >= TOPIC_WORD_BYTES)[
            words.indices.to_numpy()
        ]
        bucket_indices = np.repeat(
            np.arange(len(texts)) * n_topics, np.diff(offsets)
        ) + hash_buckets(words, n_topics)
        bucket_counts = np.bincount(bucket_indices, is_long, len(texts) * n_topics)
        topics = pa.array(
            bucket_counts.reshape(-1, n_topics).argmax(axis=1), pa.int32()
        )
        n_tokens = vocabulary.encode(texts, split).value_lengths().cast(pa.int64())
        return pa.StructArray.from_arrays([topics, n_tokens], ["topic", "n_tokens"])

    return apply_text_udf(profile_batch, "STRUCT<topic: INT, n_tokens: BIGINT>", text)


def compute_smoothed_targets(
    docs: DataFrame,
    columns: Sequence[str],
    exponent: float = 0.7,
    n_named: int = 64,
    tokens_col: str = "n_tokens",
) -> Targets:
    """Compute targets that upweight small classes by raising each value's token count to ``exponent``.

    A column's top ``n_named`` values are listed individually. Nulls and the rest form one class with their summed weight.
    """

    def compute_column_weights(name: str) -> dict[str | None, float]:
        value = column(name).cast("string").alias("value")
        weights = docs.groupBy(value).agg(
            F.pow(F.sum(_non_negative_token_count(tokens_col)), exponent).alias(
                "weight"
            )
        )
        top_weights = dict(
            weights.filter("value IS NOT NULL")
            .orderBy(F.desc("weight"), "value")
            .limit(n_named)
            .collect()
        )
        other_weights = weights.filter(
            F.col("value").isNull() | ~F.col("value").isin(*top_weights)
        )
        return top_weights | {
            None: other_weights.agg(F.sum("weight")).first()[0] or 0.0
        }

    return {name: compute_column_weights(name) for name in columns}


def calibrate_mixture(
    docs: DataFrame,
    targets: Targets,
    token_share: float = 0.6,
    max_epochs: float = 1.0,
    seed: int = SEED,
    id_col: str = "doc_id",
    tokens_col: str = "n_tokens",
) -> DataFrame:
    """Add ``rate`` (a document's expected number of copies) and ``copies`` (the number actually sampled).

    The mixture targets ``token_share`` of the corpus tokens. Rates are capped at ``max_epochs``; with a cap of 1
    they are probabilities. A class with too few tokens is sampled at the cap, and other classes cover the shortfall.
    If targets conflict, the last column takes precedence and a warning is logged. ``docs`` is scanned twice.

    Null and unlisted values use the weight under the None key, which defaults to 0. Null or negative token counts
    are treated as 0, and those documents are still sampled at their stratum's rate. The random draw depends only
    on the id and seed, so duplicate rows share a draw, as do rows with null ids. Empty input returns no rows.
    Other columns are preserved; existing ``rate`` and ``copies`` columns are overwritten.
    """
    listed_values = {
        name: [value for value in weights if value is not None]
        for name, weights in targets.items()
    }
    weights = [
        np.array(
            [*map(targets[name].get, listed_values[name]), targets[name].get(None, 0)],
            float,
        )
        for name in targets
    ]
    shape = [len(margin) for margin in weights]
    if not targets or prod(shape) > MAX_STRATA:
        raise ValueError(
            f"The targets must name a column, and make at most {MAX_STRATA} combinations of classes"
        )
    if min(token_share, max_epochs) <= 0 or not all(
        ((0 <= margin) & (margin < np.inf)).all() for margin in weights
    ):
        raise ValueError(
            "token_share and max_epochs must be positive, and weights finite and not negative"
        )

    stratum_id = F.lit(0)
    for name, values in listed_values.items():
        stratum_id = stratum_id * (len(values) + 1) + _class_index(column(name), values)
    stratified = wrap_rows(
        docs,
        cell=stratum_id,
        tokens=_non_negative_token_count(tokens_col),
        key=column(id_col),
    )

    totals = (
        stratified.groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("cell")
    )
    token_counts = totals["tokens"].to_numpy().astype(float)
    classes = np.unravel_index(totals["cell"].to_numpy(), shape)
    fitted_rates = rake(token_counts, classes, weights, token_share, max_epochs)
    rates = docs.sparkSession.createDataFrame(
        pa.table({"cell": totals["cell"], "rate": fitted_rates})
    )

    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit("mixture"), F.lit(seed), "key"), 11)
        / 2**53
    )
    sampled = stratified.join(F.broadcast(rates), "cell").withColumn(
        "copies", F.ceil(F.col("rate") - uniform_draw).cast("int")
    )
    return unwrap_rows(sampled, "rate", "copies")


def replicate_sampled_rows(calibrated: DataFrame) -> DataFrame:
    """Build the mixture by repeating each row from ``calibrate_mixture`` according to its ``copies`` value."""
    replicated = wrap_rows(calibrated).select(
        F.explode(F.array_repeat("row", "row.copies")).alias("row")
    )
    return unwrap_rows(replicated).drop("rate", "copies")


def rake(
    token_counts: np.ndarray,
    classes: Sequence[np.ndarray],
    weights: Sequence[np.ndarray],
    share: float,
    ceiling: float,
) -> np.ndarray:
    """Fit each stratum's sampling rate as a product of one factor per margin, capped at ``ceiling``.

    For each margin, ``classes`` holds the class of every stratum and ``weights`` the target weight of every class.
    """
    is_eligible = np.all(
        [weight[class_ids] > 0 for class_ids, weight in zip(classes, weights)], axis=0
    )
    capacity = token_counts * is_eligible * ceiling
    budget = min(share * token_counts.sum(), capacity.sum())
    target_margins = [
        _allocate_capped_budget(
            weight, np.bincount(class_ids, capacity, len(weight)), budget
        )
        for class_ids, weight in zip(classes, weights)
    ]
    rates = share * is_eligible
    for _ in range(MAX_ITERATIONS):
        max_error = 0.0
        for class_ids, target in zip(classes, target_margins):
            expected = np.bincount(
                class_ids, token_counts * np.minimum(rates, ceiling), len(target)
            )
            factors = np.divide(
                target, expected, out=np.ones(len(target)), where=expected > 0
            )
            rates = np.minimum(rates * factors[class_ids], _MAX_WEIGHT)
            max_error = max(max_error, np.abs(target - expected).max())
        if max_error <= TOLERANCE * budget:
            break
    else:
        log.warning(
            "The targets cannot all be met: one class is off by %.2g of the mixture",
            max_error / budget,
        )
    return np.minimum(rates, ceiling)


def _allocate_capped_budget(
    weights: np.ndarray, capacity: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget in proportion to the weights, capping each class at its capacity."""
    allocations = np.zeros(len(weights))
    eligible = np.flatnonzero(weights)
    scarcest_first = eligible[np.argsort(capacity[eligible] / weights[eligible])]
    remaining_weights = np.cumsum(weights[scarcest_first][::-1])[::-1]
    for index, remaining_weight in zip(scarcest_first, remaining_weights):
        allocations[index] = min(
            capacity[index], budget * weights[index] / remaining_weight
        )
        budget -= allocations[index]
    return allocations


def _non_negative_token_count(name: str) -> Column:
    return F.greatest(column(name).cast("bigint"), F.lit(0))


def _class_index(value: Column, listed_values: Sequence[str]) -> Column:
    """Return the zero-based index of ``value`` in ``listed_values``, or the list's length if null or not found."""
    position = F.array_position(
        F.lit(list(listed_values)).cast("array<string>"), value.cast("string")
    )
    return F.coalesce(F.nullif(position, F.lit(0)) - 1, F.lit(len(listed_values)))

"""Deterministic shuffling into equal-sized shards using only native Spark expressions.

Rows are numbered in id order, and a keyed Feistel network permutes the row numbers. A row's shard and
slot depend only on its row number, the row count and the seed, so a data loader can recompute them.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.llm.columns import column, materialize_with_row_ids, unwrap_rows
from thermocast.operators.ordering import number_rows_globally
from thermocast.settings import SEED

FEISTEL_ROUNDS = 6


def shuffled_position(row_index: Column, n_rows: int, seed: int = SEED) -> Column:
    """Map ``row_index`` to its position in a pseudorandom permutation of 0 to ``n_rows`` - 1.

    The Feistel domain size is ``n_rows`` rounded up to a perfect square. Out-of-range results are permuted again
    until they are in range (cycle walking). No out-of-range value is visited twice, so this always terminates.
    """
    radix = isqrt(max(n_rows - 1, 0)) + 1
    n_padding = radix * radix - n_rows
    rounds = F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS))

    def feistel_round(value: Column, round_number: Column) -> Column:
        left = F.call_function("div", value, F.lit(radix))
        right = value % radix
        shift = F.pmod(
            F.xxhash64(F.lit(seed).cast("bigint"), round_number, right), radix
        )
        return right * radix + (left + shift) % radix

    def cycle_walk_step(value: Column, _: Column) -> Column:
        return F.when(value < n_rows, value).otherwise(
            F.aggregate(rounds, value, feistel_round)
        )

    def cycle_walk(value: Column) -> Column:
        return F.when(value < n_rows, value).otherwise(
            F.aggregate(F.array_repeat(value, n_padding), value, cycle_walk_step)
        )

    return F.aggregate(rounds, row_index.cast("bigint"), feistel_round, cycle_walk)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = SEED, id_col: str = "doc_id"
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. Slots are contiguous and shard sizes differ by at most one row.

    The result is independent of input order and partitioning. Every row gets its own slot: null ids are
    numbered first, ties on id are broken by a content hash, and duplicate texts and rows are shuffled like
    any others. Empty input returns no rows. Other columns are preserved; existing ``shard`` or ``slot``
    columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    materialized = materialize_with_row_ids(df, key=column(id_col))
    numbered, n_rows = number_rows_globally(
        materialized.drop("row"), ["key", "content", "row_id"]
    )
    shuffled = numbered.select(
        "row_id", shuffled_position(F.col("position"), n_rows, seed).alias("place")
    )
    assignments = shuffled.selectExpr(
        "row_id", f"int(place % {n_shards}) AS shard", f"place DIV {n_shards} AS slot"
    )
    return unwrap_rows(materialized.join(assignments, "row_id"), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files by name gives slot order.

    A single shard can be written by multiple tasks.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)

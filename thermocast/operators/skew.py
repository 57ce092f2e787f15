"""Skew-tolerant deduplication and joins, and repartitioning helpers that maintain parallelism."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.session import get_target_parallelism


def get_latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the keys, ``order_columns`` and ``value_columns`` of each key's greatest row by ``order_columns``.

    Uses an aggregate, so only one row per key and input partition is shuffled.
    """
    latest_expr = (
        f"max(struct({', '.join([*order_columns, *value_columns])})) AS _latest"
    )
    return df.groupBy(*keys).agg(F.expr(latest_expr)).selectExpr(*keys, "_latest.*")


def join_skewed(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A lookup aggregated by the join key,
    or a subsequent ``groupBy`` on it, prevents that. Adding the key's hash as an extra join key
    forces dedicated shuffles for the join. Spark still broadcasts a lookup it measures as small.
    """
    key_hash = F.hash(*keys)
    joined = df.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), [*keys, "_route"], how
    )
    return joined.drop("_route")


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame that must never be broadcast.

    Spark estimates table size from file size. Trees, maps and sequential ids compress so well
    that they can fall below the broadcast threshold even when they do not fit in memory.
    """
    return df.hint("merge")


def repartition_by_series(df: DataFrame, tasks_per_core: int = 1) -> DataFrame:
    """Repartition by series ahead of a step that is compute-heavy relative to its input size.

    AQE would otherwise coalesce the partitions into a few slow tasks. Input that was just
    aggregated by series needs two tasks per core, or Spark drops the repartition as redundant.
    """
    return df.repartition(
        get_target_parallelism(df.sparkSession, tasks_per_core), "series_id"
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a table scan that has too few input splits to use the cores. Larger tables are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() < n_cores else df

"""Row numbering and lags for sequences that may be too large for one task, plus surrogate key generation."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.operators.skew import join_skewed
from thermocast.session import get_target_parallelism
from thermocast.sources.workspace import materialize

# Keys with at most this many rows are not worth splitting across tasks.
MIN_SPLIT_ROWS = 20_000

# Rows per block when computing lags over a sequence that spans multiple tasks.
LAG_BLOCK_ROWS = 2048

# monotonically_increasing_id() stores the row's offset within its partition in these low bits, and the partition ID above.
_ROW_OFFSET_BITS = 33
_ROW_OFFSET_MASK = 2**_ROW_OFFSET_BITS - 1

# Output column -> (source column, lag offset).
Lags = Mapping[str, tuple[str, int]]


def number_rows_globally(
    rows: DataFrame, order_columns: Sequence[str], lags: Lags | None = None
) -> tuple[DataFrame, int]:
    """Add a global zero-based ``position`` and ``lags``, and also return the row count. The ordering must have no ties.

    Rows are range-partitioned and materialized so that task retries cannot change the partition boundaries.
    Only one count per partition is collected, to convert offsets within a partition into global positions.
    """
    sorted_rows = materialize(
        rows.orderBy(*order_columns).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_sizes = dict(
        sorted_rows.groupBy(F.shiftright("_id", _ROW_OFFSET_BITS)).count().collect()
    )
    n_partitions = max(partition_sizes, default=0) + 1
    partition_offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(n_partitions)), initial=0
        )
    )
    offsets_sql = ", ".join(f"{offset}L" for offset in partition_offsets)
    position = F.expr(
        f"array({offsets_sql})[int(shiftright(_id, {_ROW_OFFSET_BITS}))] + (_id & {_ROW_OFFSET_MASK})"
    )
    return (
        _lags_by_block(sorted_rows.withColumn("position", position).drop("_id"), lags),
        partition_offsets[-1],
    )


def _lags_by_block(
    numbered_rows: DataFrame, lags: Lags | None, *keys: str
) -> DataFrame:
    """Compute lags in fixed-size blocks of positions, each prefixed with a copy of the earlier rows its lags need."""
    if not lags:
        return numbered_rows
    max_lag = max(offset for _, offset in lags.values())
    block_size = max(LAG_BLOCK_ROWS, max_lag)
    block_ids = F.expr(
        f"explode(sequence(position DIV {block_size}, (position + {max_lag}) DIV {block_size}))"
    )
    window = Window.partitionBy("_block", *keys).orderBy("position")
    return (
        numbered_rows.withColumn("_block", block_ids)
        .withColumns({name: F.lag(*lag).over(window) for name, lag in lags.items()})
        .filter(f"_block = position DIV {block_size}")
        .drop("_block")
    )


def _has_oversized_key(rows: DataFrame, key: str) -> bool:
    """Return whether any key's row count exceeds both ``MIN_SPLIT_ROWS`` and the average rows per task."""
    max_key_rows, total_rows = (
        rows.groupBy(key).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_key_rows is not None and max_key_rows > max(
        MIN_SPLIT_ROWS, total_rows / get_target_parallelism(rows.sparkSession)
    )


def number_rows_by_key(
    rows: DataFrame, key: str, order_columns: Sequence[str], lags: Lags | None = None
) -> DataFrame:
    """Add a zero-based ``position`` and ``lags`` within each non-null key, handling skewed keys.

    Rows are counted per key first. If the largest key fits in one task, a single window is used. Otherwise a
    global sort splits large keys across tasks, and each key's start offset is subtracted from the global position.
    """
    if _has_oversized_key(rows, key):
        numbered_rows, _ = number_rows_globally(rows, [key, *order_columns])
        key_offsets = numbered_rows.groupBy(key).agg(F.min("position").alias("_start"))
        joined = join_skewed(
            _lags_by_block(numbered_rows, lags, key), key_offsets, [key]
        )
        return joined.withColumn("position", F.expr("position - _start")).drop("_start")
    window = Window.partitionBy(key).orderBy(*order_columns)
    lag_columns = {name: F.lag(*lag).over(window) for name, lag in (lags or {}).items()}
    return rows.withColumns(
        {"position": F.row_number().over(window).cast("bigint") - 1, **lag_columns}
    )


def with_new_ids(
    rows: DataFrame,
    name: str,
    existing_ids: DataFrame,
    keys: Sequence[str],
    *order_columns: str,
) -> DataFrame:
    """Add unique IDs above the maximum in column ``name`` of ``existing_ids``, leaving rows partitioned by ``keys``.

    IDs are interleaved across partitions, so they are nearly contiguous and need no coordination between tasks.
    ``keys`` and ``order_columns`` must uniquely identify a row, so that task retries assign the same IDs.
    """
    max_id = existing_ids.agg(F.max(name)).first()[0] or 0
    n_partitions = get_target_parallelism(rows.sparkSession)
    id_offset_sql = f"(monotonically_increasing_id() & {_ROW_OFFSET_MASK}) * {n_partitions} + spark_partition_id()"
    partitioned_rows = rows.repartition(n_partitions, *keys).sortWithinPartitions(
        *keys, *order_columns
    )
    return partitioned_rows.withColumn(name, F.expr(f"{max_id + 1}L + {id_offset_sql}"))

"""Cogroup queries with the index cells they probe, keeping group sizes bounded on both sides."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.operators.skew import join_skewed
from thermocast.session import get_target_parallelism
from thermocast.sources.workspace import materialize


def search_cells(
    index_df: DataFrame,
    probes_df: DataFrame,
    block_rows: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``search_fn`` with the index rows of each ``cell`` and each block of about ``block_rows`` of its probes.

    To handle skew, probes are salted into blocks by a hash of ``query_id`` and the cell is replicated per block.
    Cells with no probes are skipped. ``probes_df`` is read twice.
    """
    block_counts_df = materialize(
        probes_df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_rows).alias("n_blocks")
        )
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    query_block = F.pmod(F.xxhash64("query_id"), F.col("n_blocks"))

    def group_by_block(df: DataFrame, block_expr):
        salted_df = (
            join_skewed(df, block_counts_df, ["cell"])
            .withColumn("block", block_expr)
            .drop("n_blocks")
        )
        # The search costs far more than the data size suggests, so Spark must not coalesce these partitions.
        partitioned_df = salted_df.toDF(*salted_df.columns).repartition(
            get_target_parallelism(df.sparkSession), "cell", "block"
        )
        return partitioned_df.groupBy("cell", "block")

    return (
        group_by_block(index_df, all_blocks)
        .cogroup(group_by_block(probes_df, query_block))
        .applyInArrow(search_fn, schema)
    )

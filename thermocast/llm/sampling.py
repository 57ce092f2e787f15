"""Bounded-size sampling for fitting models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, max_rows: int, n_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` of the ``n_rows`` input rows by lowest ``key`` hash, independent of partitioning.

    Rows very unlikely to be selected are filtered out first, to avoid every task sending ``max_rows`` rows.
    """
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) / 2**53
    return (
        df.filter(uniform_hash < (1.2 * max_rows + 100) / max(n_rows, 1))
        .orderBy(uniform_hash, *df.columns)
        .limit(max_rows)
    )

"""Helpers for referencing arbitrary input columns and adding temporary ones without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.sources.workspace import materialize


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column(name), F.lit(""))


def wrap_rows(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so that their names cannot collide with ``extra_cols``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(expr.alias(name) for name, expr in extra_cols.items())
    )


def unwrap_rows(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any fields with the same name."""
    passthrough_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def materialize_with_row_ids(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Wrap rows and write them to shared storage with a unique ``row_id`` and a ``content`` hash for tie-breaking.

    Narrow projections can then be sorted, numbered and joined back by id, so wide rows are shuffled only once.
    """
    content_hash = F.xxhash64(F.col("row").cast("string"))
    with_ids_df = wrap_rows(rows, **extra_cols).withColumns(
        {"content": content_hash, "row_id": F.monotonically_increasing_id()}
    )
    return materialize(with_ids_df)

"""Batch and streaming readers for the input tables at ``<folder>/<name>.parquet``."""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from thermocast.sources.paths import join_path, list_descending, escape_glob
from thermocast.sources.schemas import INPUT_SCHEMAS


@dataclass(frozen=True)
class Inputs:
    """A folder of input tables, plus DataFrames that override some or all of them.

    Overrides let a job read from a catalog, raw files or a model store.
    """

    folder: str | os.PathLike | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)


# A job's input source: a folder path or an `Inputs` instance.
Source = str | os.PathLike | Inputs


def get_supplied_table(source: Source, name: str) -> DataFrame | None:
    """Return the DataFrame that ``source`` supplies for table ``name``, if any."""
    return source.tables.get(name) if isinstance(source, Inputs) else None


def get_data_folder(source: Source) -> str | os.PathLike | None:
    """Return the folder, if any, for tables that ``source`` does not supply as DataFrames."""
    return source.folder if isinstance(source, Inputs) else source


def _table_path(source: Source, name: str) -> str:
    folder = get_data_folder(source)
    if not folder:
        raise ValueError(
            f"This job needs the table {name}; give the folder that holds {name}.parquet"
        )
    return join_path(escape_glob(os.fspath(folder)), f"{name}.parquet")


def read_input(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table (a file or folder) with its declared schema. Raises an error if the path is missing."""
    supplied_df = get_supplied_table(source, name)
    if supplied_df is not None:
        return supplied_df
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(_table_path(source, name))


def read_optional_input(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Like :func:`read_input`, but return an empty DataFrame if the table does not exist."""
    if get_supplied_table(source, name) is None:
        if not get_data_folder(source) or not any(
            list_descending(spark, _table_path(source, name))
        ):
            return spark.createDataFrame([], INPUT_SCHEMAS[name]).limit(0)
    return read_input(spark, source, name)


def read_checked_input(
    spark: SparkSession, source: Source, name: str, columns: Sequence[str]
) -> DataFrame:
    """Like :func:`read_input`, but fail if any of ``columns`` is missing instead of reading it as null."""
    raw_df = get_supplied_table(source, name)
    if raw_df is None:
        raw_df = spark.read.parquet(_table_path(source, name))
    require_columns(raw_df, columns, name)
    return read_input(spark, source, name)


def stream_input(
    spark: SparkSession, source: Source, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a file stream. A supplied table must already be a streaming DataFrame."""
    supplied_df = get_supplied_table(source, name)
    if supplied_df is not None:
        if not supplied_df.isStreaming:
            raise ValueError(
                f"This job follows {name} as a stream, but was given a static table"
            )
        return supplied_df
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # File streams require a folder or a glob pattern; using a glob also supports single-file tables.
    pattern = _table_path(source, name).removesuffix(".parquet") + "{.parquet}"
    return reader.schema(INPUT_SCHEMAS[name]).parquet(pattern)


def require_columns(df: DataFrame, columns: Sequence[str], name: str) -> None:
    """Raise a ``ValueError`` listing any required ``columns`` missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise ValueError(f"{name} lacks required columns: {', '.join(missing_columns)}")

"""Manage shared storage folders for results and intermediate tables, and run concurrent writes."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from thermocast.session import is_local
from thermocast.sources.paths import join_path, escape_glob

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

# For tables with large array columns. Small row groups limit per-task memory usage on read.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="thermocast-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` if given, otherwise a unique folder path on shared storage."""
    return (
        join_path(out_dir)
        if out_dir
        else join_path(get_shared_folder(spark), f"thermocast-{uuid.uuid4().hex}")
    )


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    path = resolve_output_folder(df.sparkSession)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def run_concurrent_writes(
    spark: SparkSession, *write_fns: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Run independent writes as concurrent Spark jobs and return their results. Raises if any write fails."""
    with ThreadPoolExecutor(len(write_fns)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]
    return [future.result() for future in futures]

"""Streaming ingestion of temperature and CO2 files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.operators import deliveries
from thermocast.operators.skew import get_latest_by_key, repartition_by_series
from thermocast.settings import INPUT_PATHS
from thermocast.sources.inputs import Source, stream_input
from thermocast.sources.store import Table
from thermocast.sources.workspace import resolve_output_folder
from thermocast.streaming.runner import Pace, run_incremental_series_stream

_FILE_KEY = ["series_id", "file_path"]


def _get_latest_files(files: DataFrame) -> DataFrame:
    return get_latest_by_key(files, _FILE_KEY, deliveries.DELIVERY_ORDER, ["file_text"])


def _build_monthly_frame(files: DataFrame) -> DataFrame:
    return deliveries.build_monthly_frame(
        deliveries.join_monthly_values(repartition_by_series(files))
    ).drop("obs_year", "obs_month")


def stream_frame_from_files(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Keep every series' monthly frame up to date as temperature and CO2 files are delivered.

    The ``newest_files`` table stores the latest temperature and CO2 file for each series.
    Each micro-batch uses it to recompute the affected series in ``live_frame``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    file_stream = stream_input(spark, source, "data_files", pace.files_per_batch)
    files = Table(
        spark,
        f"{output_folder}/newest_files",
        file_stream.schema,
        key=_FILE_KEY,
        clustered=True,
    )
    input_stream = file_stream.filter(F.col("file_path").isin(*INPUT_PATHS))
    return run_incremental_series_stream(
        input_stream,
        files,
        pace,
        combine=_get_latest_files,
        derive=_build_monthly_frame,
        results_path=f"{output_folder}/live_frame",
    )

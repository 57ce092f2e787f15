"""Streaming jobs for observations and their revisions.

Each micro-batch is merged into a state table holding the latest revision per series and month.
Rows are partially aggregated before the shuffle, so a frequently resent series does not cause
task skew. Per-series results are then recomputed for the affected series, using the same
operators as the batch jobs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.operators import forecasting, history, scoring
from thermocast.operators.features import build_modelling_rows
from thermocast.operators.skew import repartition_by_series
from thermocast.sources.inputs import Source, read_input, stream_input
from thermocast.sources.store import Table
from thermocast.sources.workspace import resolve_output_folder
from thermocast.streaming.runner import Pace, run_stream, run_incremental_series_stream


def _prepare_month_stream_and_state(
    spark: SparkSession, source: Source, folder: str, pace: Pace
) -> tuple[DataFrame, Table]:
    """Return the stream of monthly observations and its state table in ``folder``."""
    month_stream = history.as_tracked_months(
        stream_input(spark, source, "observations", pace.files_per_batch)
    )
    return month_stream, Table(
        spark,
        f"{folder}/current_months",
        month_stream.schema,
        history.MONTH_KEY,
        clustered=True,
    )


def _maintain_derived_table(
    spark: SparkSession,
    source: Source,
    folder: str,
    pace: Pace,
    derive: Callable[..., DataFrame],
    *static: DataFrame,
) -> DataFrame:
    """Incrementally maintain ``derive(current months, *static)`` as a table in ``folder``."""
    month_stream, state_table = _prepare_month_stream_and_state(
        spark, source, folder, pace
    )
    return run_incremental_series_stream(
        month_stream,
        state_table,
        pace,
        combine=history.combine_tracked_months,
        derive=derive,
        results_path=f"{folder}/results",
        static=static,
    )


def stream_current_observations(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the current monthly values, handling revisions, duplicates and late-arriving rows.

    Values are stored in the ``current_months`` table. ``is_revised`` flags months received with more
    than one observation ID.
    """
    month_stream, state_table = _prepare_month_stream_and_state(
        spark, source, resolve_output_folder(spark, out_dir), pace
    )
    run_stream(
        month_stream,
        state_table,
        pace,
        lambda batch_df, batch_label: state_table.merge(
            batch_df, history.combine_tracked_months, batch_label
        ),
    )
    return state_table.read()


def stream_dataset_summary(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Update each series' dataset summary as monthly observations are added, revised or withdrawn."""

    def build_summary(current_months: DataFrame) -> DataFrame:
        return history.summarize(
            current_months, F.max("received_at").alias("last_received_at")
        )

    return _maintain_derived_table(
        spark,
        source,
        f"{resolve_output_folder(spark, out_dir)}/dataset_summary",
        pace,
        build_summary,
    )


def stream_next_month_forecast(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Refresh each series' next-month forecast with its best saved model whenever its data changes.

    A series' forecast is deleted if its history drops below twelve rows.
    """

    def build_forecast(current_months: DataFrame, models: DataFrame) -> DataFrame:
        return forecasting.forecast_next_month(
            scoring.select_best_models(models),
            forecasting.compute_origins(history.filter_usable_months(current_months)),
        )

    folder = f"{resolve_output_folder(spark, out_dir)}/next_month"
    return _maintain_derived_table(
        spark,
        source,
        folder,
        pace,
        build_forecast,
        read_input(spark, source, "saved_models"),
    )


def stream_residual_alerts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    n_sigmas: float = 3.0,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain alerts for months where the best model's absolute residual exceeds ``n_sigmas`` times the noise scale.

    A late or revised month changes the lag features of later rows, so that series' alerts are updated or deleted.
    """

    def build_alerts(current_months: DataFrame, models: DataFrame) -> DataFrame:
        modelling_rows = build_modelling_rows(
            repartition_by_series(history.filter_usable_months(current_months))
        )
        return scoring.find_residual_outliers(
            modelling_rows, scoring.select_best_models(models), n_sigmas
        )

    folder = f"{resolve_output_folder(spark, out_dir)}/residual_alerts"
    return _maintain_derived_table(
        spark,
        source,
        folder,
        pace,
        build_alerts,
        read_input(spark, source, "saved_models"),
    )

"""Streaming jobs for forecast requests and the service call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.operators import forecasting, monitoring, requests
from thermocast.plans.reading import read_history
from thermocast.settings import LATENCY_LIMIT_MS
from thermocast.sources.inputs import Source, read_input, stream_input
from thermocast.sources.store import Table
from thermocast.sources.workspace import materialize, resolve_output_folder
from thermocast.streaming.runner import Pace, run_stream, filter_by_series

_HOURLY_METRICS_SCHEMA = """hour_start TIMESTAMP_NTZ, deployment STRING, route STRING, n_calls BIGINT, n_errors BIGINT,
    n_slow BIGINT, n_timed BIGINT, total_latency_ms DOUBLE, mean_latency_ms DOUBLE,
    error_alert BOOLEAN, latency_alert BOOLEAN"""


def stream_forecast_requests(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    noise_seed: int | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Deduplicate forecast requests and answer each one exactly once.

    Answers are appended to ``live_answers``; invalid requests get a rejection reason. Forecast
    origins are materialized at startup, so micro-batches do not read the observations. Setting
    ``noise_seed`` adds the same noise as ``noisy_forecast``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    models = read_input(spark, source, "saved_models")
    origins = materialize(forecasting.compute_origins(read_history(spark, source)))
    request_stream = stream_input(
        spark, source, "forecast_requests", pace.files_per_batch
    )
    requests_table = Table(
        spark, f"{output_folder}/received_requests", request_stream.schema
    )
    answers_table = Table(
        spark, f"{output_folder}/live_answers", requests.ANSWER_SCHEMA
    )

    def answer_requests(batch_df: DataFrame, batch_label: str) -> None:
        new_requests = requests_table.append(
            requests_table.unseen(batch_df, "request_id"), batch_label
        )
        requested_series = new_requests.select("series_id").distinct()
        series_models = filter_by_series(models, requested_series)
        resolved_requests = requests.resolve_requests(new_requests, series_models)
        forecast_paths = requests.forecast_requested_paths(
            resolved_requests,
            series_models,
            filter_by_series(origins, requested_series),
            noise_seed,
        )
        answers_table.append(
            requests.build_answers(resolved_requests, forecast_paths), batch_label
        )

    run_stream(request_stream, requests_table, pace, answer_requests)
    return answers_table.read().drop("mean_forecast")


def stream_service_alerts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    latency_limit_ms: float = LATENCY_LIMIT_MS,
    alert_percent: int = 5,
    pace: Pace = Pace(),
) -> DataFrame:
    """Aggregate service calls by hour and alert on error rate and forecast latency.

    ``seen_calls`` is used to deduplicate redelivered calls. Hourly metrics are stored in
    ``service_hours``; a late-arriving call updates the hour in which it was made.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    call_stream = stream_input(
        spark, source, "service_calls", pace.files_per_batch
    ).drop("series_id")
    seen_calls_table = Table(spark, f"{output_folder}/seen_calls", call_stream.schema)
    hourly_metrics_table = Table(
        spark,
        f"{output_folder}/service_hours",
        _HOURLY_METRICS_SCHEMA,
        key=monitoring.HOUR_KEY,
    )

    def merge_hourly_totals(totals: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(column).alias(column) for column in monitoring.HOURLY_TOTALS]
        return monitoring.with_alerts(
            totals.groupBy(*monitoring.HOUR_KEY).agg(*sum_exprs), alert_percent
        )

    def update_hourly_metrics(batch_df: DataFrame, batch_label: str) -> None:
        new_calls = seen_calls_table.append(
            seen_calls_table.unseen(batch_df, "call_id"), batch_label
        )
        hourly_metrics_table.merge(
            monitoring.compute_hourly_totals(new_calls, latency_limit_ms),
            merge_hourly_totals,
            batch_label,
        )

    run_stream(call_stream, seen_calls_table, pace, update_hourly_metrics)
    return hourly_metrics_table.read().drop("n_timed", "total_latency_ms")

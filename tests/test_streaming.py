"""Test that streaming jobs converge to the batch result regardless of arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force as slow
from tests.odd_tables import (
    BOUNDARY_TIMESTAMPS,
    make_co2_file,
    month,
    make_temperature_file,
)
from tests.support import (
    assert_rows_equal,
    failing_write,
    read_input_rows,
    run_sql,
    collect_tuples,
    write_input,
)
from thermocast.sources.inputs import Inputs, read_input, stream_input
from thermocast.streaming import (
    deliveries,
    final_tables_sql,
    observations,
    service,
    training,
)
from thermocast.streaming.runner import Pace


def make_sql_reference(sql):
    return lambda folder: collect_tuples(run_sql(sql, folder))


def next_months(folder):
    for series_id, history, model in slow.get_forecastable_series(folder):
        [step] = slow.forecast(model, history, 1)
        lags = history[-1].anomaly, history[-12].anomaly
        yield series_id, step.start, model["model_name"], *lags, step.co2, step.forecast


def residual_alerts(folder):
    for series_id, history, model in slow.get_forecastable_series(folder):
        for row in sum(slow.split(history), ()):
            prediction = slow.predict(model, row.inputs)
            if abs(row.actual - prediction) > 3 * model["noise_scale"] + 1e-9:
                yield series_id, row.start, row.actual, prediction, row.actual - prediction


def answered_requests(folder):
    requests = read_input_rows(folder, "forecast_requests")
    requests_by_id = {
        row["request_id"]: (row["series_id"], row["requested_at"]) for row in requests
    }
    return [
        (request_id, *requests_by_id[request_id], *response[:-1])
        for request_id, response in slow.compute_expected_responses(folder).items()
    ]


# Job -> (streaming source table, function that computes the expected final rows).
STREAMS = {
    deliveries.stream_frame_from_files: (
        "data_files",
        make_sql_reference(final_tables_sql.LIVE_FRAME),
    ),
    observations.stream_current_observations: (
        "observations",
        make_sql_reference(final_tables_sql.CURRENT_MONTHS),
    ),
    observations.stream_dataset_summary: (
        "observations",
        make_sql_reference(final_tables_sql.LIVE_SUMMARY),
    ),
    observations.stream_next_month_forecast: ("observations", next_months),
    observations.stream_residual_alerts: ("observations", residual_alerts),
    training.stream_prediction_metrics: (
        "test_predictions",
        make_sql_reference(final_tables_sql.SESSION_ERRORS),
    ),
    training.stream_summary_promotions: (
        "summary_docs",
        make_sql_reference(final_tables_sql.LIVE_MARKERS),
    ),
    service.stream_forecast_requests: ("forecast_requests", answered_requests),
    service.stream_service_alerts: (
        "service_calls",
        make_sql_reference(final_tables_sql.SERVICE_HOURS),
    ),
}
parametrize_streams = pytest.mark.parametrize(
    "job", STREAMS, ids=lambda job: job.__name__
)


@parametrize_streams
def test_final_table_matches_batch_result(spark, sample_dir, job):
    assert_rows_equal(job(spark, sample_dir), STREAMS[job][1](sample_dir))


@parametrize_streams
def test_recovers_from_crash_with_late_and_replayed_rows(spark, odd_dir, tmp_path, job):
    source_table, compute_expected = STREAMS[job]
    out_dir = tmp_path / "out"
    for name in {"observations", "saved_models"} - {source_table}:
        write_input(
            tmp_path, name, [row.values() for row in read_input_rows(odd_dir, name)]
        )
    rows = [row.values() for row in read_input_rows(odd_dir, source_table)]
    random.Random(1).shuffle(rows)

    write_input(tmp_path, source_table, rows[0::3])
    write_input(tmp_path, source_table, rows[1::3])
    with failing_write(None, "batch_1", after_writing=True), pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        job(spark, tmp_path, out_dir, pace=Pace(files_per_batch=1))
    write_input(tmp_path, source_table, rows[2::3] + rows[::5])
    assert_rows_equal(job(spark, tmp_path, out_dir), compute_expected(odd_dir))


def test_processing_time_trigger_consumes_supplied_stream_until_stopped(
    spark, tmp_path
):
    write_input(
        tmp_path, "observations", [(1, 1, month(0), 0.5, 400.0, BOUNDARY_TIMESTAMPS[0])]
    )
    source = Inputs(
        tables={
            "observations": stream_input(
                spark, tmp_path, "observations", files_per_batch=1
            )
        }
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            observations.stream_current_observations,
            spark,
            source,
            pace=Pace(every="0.1 seconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_input(
                tmp_path,
                "observations",
                [(2, 1, month(0), 0.75, 400.0, BOUNDARY_TIMESTAMPS[1])],
            )
            # The first call may return after a trigger that listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result().select("anomaly", "is_revised"), [(0.75, True)])


def test_rejects_static_table_as_streaming_source(spark, odd_dir):
    source = Inputs(tables={"observations": read_input(spark, odd_dir, "observations")})
    with pytest.raises(ValueError, match="static table"):
        observations.stream_current_observations(spark, source)


def test_invalid_newer_file_clears_frame_and_older_file_is_ignored(spark, tmp_path):
    def ingest_and_count_months(*files):
        write_input(tmp_path, "data_files", files)
        return deliveries.stream_frame_from_files(
            spark, tmp_path, tmp_path / "out"
        ).count()

    temperature_path = "data/temperature.csv"
    co2_file = 2, 1, "data/co2.csv", BOUNDARY_TIMESTAMPS[1], make_co2_file(9)
    assert (
        ingest_and_count_months(
            (
                1,
                1,
                temperature_path,
                BOUNDARY_TIMESTAMPS[1],
                make_temperature_file([1] * 5),
            ),
            co2_file,
        )
        == 5
    )
    assert (
        ingest_and_count_months(
            (
                3,
                1,
                temperature_path,
                BOUNDARY_TIMESTAMPS[0],
                make_temperature_file([1] * 9),
            )
        )
        == 5
    )
    assert (
        ingest_and_count_months(
            (4, 1, temperature_path, BOUNDARY_TIMESTAMPS[2], "no header")
        )
        == 0
    )


def test_removes_forecast_when_history_drops_below_twelve_months(spark, tmp_path):
    def ingest_and_collect_forecasts(rows):
        write_input(tmp_path, "observations", rows)
        return collect_tuples(
            observations.stream_next_month_forecast(
                spark, tmp_path, tmp_path / "out"
            ).select("forecast")
        )

    last_value_plus_one = (
        1,
        1,
        "Linear Regression",
        BOUNDARY_TIMESTAMPS[0],
        0.1,
        0.1,
        1.0,
        [0, 0, 0, 1, 0],
        [],
    )
    write_input(tmp_path, "saved_models", [last_value_plus_one])
    assert ingest_and_collect_forecasts(
        [(i, 1, month(i), i, 400.0, BOUNDARY_TIMESTAMPS[0]) for i in range(12)]
    ) == [(12.0,)]
    assert (
        ingest_and_collect_forecasts(
            [(99, 1, month(4), None, 400.0, BOUNDARY_TIMESTAMPS[1])]
        )
        == []
    )


def test_records_failure_reason_for_failed_summaries(spark, odd_dir, tmp_path):
    n_failed = sum(
        row.n_failed
        for row in training.stream_summary_promotions(
            spark, odd_dir, tmp_path
        ).collect()
    )
    validation_results = spark.read.parquet(f"{tmp_path}/judged_summaries/*").collect()
    failures = [row.failure for row in validation_results if not row.passed]
    assert len(failures) == n_failed
    assert set(failures) == {
        "unreadable",
        "no_best",
        "best_not_in_metrics",
        "no_rmse",
        "over_limit",
    }

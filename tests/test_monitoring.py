"""Check that approximate monitoring metrics are within their error bounds and all other metrics are exact."""

import math
from collections import defaultdict

from tests import brute_force as slow
from tests.support import close, read_input_rows
from thermocast.plans import monitoring


def read_deduplicated_rows(folder, table_name, *key_columns):
    return {
        tuple(row[column] for column in key_columns): row
        for row in read_input_rows(folder, table_name)
    }.values()


def assert_percentiles(row, values, percentiles, rank_error=0.002):
    values = sorted(values)
    for percentile in percentiles:
        min_rank = max(math.floor((percentile / 100 - rank_error) * len(values)), 1)
        max_rank = min(
            math.ceil((percentile / 100 + rank_error) * len(values)) + 1, len(values)
        )
        assert values[min_rank - 1] <= row[f"p{percentile:02d}"] <= values[max_rank - 1]


def test_anomalies_by_year(spark, data_dir):
    anomalies_by_year = defaultdict(list)
    for series, history in slow.histories(data_dir).items():
        for month in history:
            anomalies_by_year[month.start.year].append((series, month.anomaly))
    result = monitoring.approx_anomaly_distribution(spark, data_dir).collect()
    assert sorted(row.obs_year for row in result) == sorted(anomalies_by_year)
    for row in result:
        series, anomalies = zip(*anomalies_by_year[row.obs_year])
        assert row.n_rows == len(anomalies)
        assert abs(row.n_series - len(set(series))) <= 0.03 * len(set(series))
        assert_percentiles(row, anomalies, (10, 50, 90))


def test_residuals_by_model(spark, data_dir):
    residuals = defaultdict(list)
    for row in read_deduplicated_rows(
        data_dir,
        "test_predictions",
        "series_id",
        "session_id",
        "model_name",
        "month_start",
    ):
        if slow.is_finite(row["actual"]) and slow.is_finite(row["prediction"]):
            residuals[row["model_name"]].append(row["actual"] - row["prediction"])
    result = monitoring.approx_residual_quantiles(spark, data_dir).collect()
    assert sorted(row.model_name for row in result) == sorted(residuals)
    for row in result:
        model_residuals = residuals[row.model_name]
        assert (row.n_rows, row.max_abs_residual) == (
            len(model_residuals),
            max(map(abs, model_residuals)),
        )
        assert_percentiles(row, model_residuals, (5, 25, 50, 75, 95))


def test_latencies_by_day_and_route(spark, data_dir):
    latencies_by_group = defaultdict(list)
    for call in read_deduplicated_rows(data_dir, "service_calls", "call_id"):
        if slow.is_finite(call["latency_ms"]):
            latencies_by_group[
                call["called_at"].date(), call["deployment"], call["route"]
            ].append(call["latency_ms"])
    result = monitoring.approx_latency_percentiles(spark, data_dir).collect()
    assert len(result) == len({row[:3] for row in result}) == len(latencies_by_group)
    for row in result:
        latencies = latencies_by_group[row[:3]]
        assert close(
            row[3:5],
            (
                len(latencies),
                sum(latency > 500 for latency in latencies) / len(latencies),
            ),
        )
        assert_percentiles(row, latencies, (50, 95, 99))

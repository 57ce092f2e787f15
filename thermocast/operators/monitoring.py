"""Distributions and alerts across all series. Quantiles use mergeable sketches to avoid sorting groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.functions.dates import truncate_to_hour
from thermocast.functions.numbers import finite_or_null, is_finite

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# Distinct counts use 2^14 HyperLogLog buckets, for a standard error under one percent.
_HLL_BITS = 14

HOUR_KEY = ["route", "deployment", "hour_start"]
HOURLY_TOTALS = ["n_calls", "n_errors", "n_slow", "n_timed", "total_latency_ms"]


def _aggregate_with_percentiles(
    rows: DataFrame,
    group_keys: Sequence[Column | str],
    value_column: str,
    percentiles: Sequence[int],
    *aggregates: Column,
) -> DataFrame:
    """Group by ``group_keys`` and compute ``aggregates``, followed by a ``pNN`` column per approximate percentile."""
    approx_percentiles = F.percentile_approx(
        value_column, [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )
    percentile_exprs = [
        f"percentiles[{index}] AS p{percentile:02d}"
        for index, percentile in enumerate(percentiles)
    ]
    return (
        rows.groupBy(*group_keys)
        .agg(*aggregates, approx_percentiles.alias("percentiles"))
        .selectExpr("* EXCEPT (percentiles)", *percentile_exprs)
    )


def compute_anomaly_distribution(history: DataFrame) -> DataFrame:
    """Compute the row count, approximate distinct series count and anomaly percentiles per calendar year."""
    n_series = F.hll_sketch_estimate(F.hll_sketch_agg("series_id", _HLL_BITS)).alias(
        "n_series"
    )
    year = F.year("month_start").alias("obs_year")
    return _aggregate_with_percentiles(
        history, [year], "anomaly", (10, 50, 90), F.expr("count(*) AS n_rows"), n_series
    )


def compute_residual_distribution(predictions: DataFrame) -> DataFrame:
    """Compute each model's residual percentiles and maximum absolute residual over distinct test months."""
    residuals = predictions.selectExpr(
        "model_name", "actual - prediction AS residual"
    ).filter("residual IS NOT NULL")
    aggregates = F.expr("count(*) AS n_rows"), F.expr("max(abs(residual)) AS largest")
    distribution = _aggregate_with_percentiles(
        residuals, ["model_name"], "residual", (5, 25, 50, 75, 95), *aggregates
    )
    return distribution.selectExpr("* EXCEPT (largest)", "largest AS max_abs_residual")


def compute_latency_distribution(
    calls: DataFrame, latency_limit_ms: float
) -> DataFrame:
    """Compute latency percentiles and the exact fraction of calls over the limit per day, deployment and route."""
    group_keys = ["call_day", "deployment", "route"]
    timed_calls = calls.filter(is_finite("latency_ms")).withColumn(
        "call_day", F.expr("date(called_at)")
    )
    slow_share = (
        F.count_if(F.col("latency_ms") > latency_limit_ms) / F.count("*")
    ).alias("slow_share")
    distinct_calls = timed_calls.select("call_id", *group_keys, "latency_ms").distinct()
    return _aggregate_with_percentiles(
        distinct_calls,
        group_keys,
        "latency_ms",
        (50, 95, 99),
        F.expr("count(*) AS n_calls"),
        slow_share,
    )


def compute_request_metrics(
    calls: DataFrame, bucket_limits_ms: Sequence[int]
) -> DataFrame:
    """Compute distinct call counts, total latency and a cumulative histogram per deployment, route and status class."""
    status_class = F.expr(
        "coalesce(concat(http_status DIV 100, 'xx'), 'unanswered') AS status_class"
    )
    bucket_counts = [
        F.expr(f"count_if(latency_ms <= {limit:d}) AS n_within_{limit:d}_ms")
        for limit in bucket_limits_ms
    ]
    return (
        calls.select(
            "call_id",
            "deployment",
            "route",
            "http_status",
            finite_or_null("latency_ms").alias("latency_ms"),
        )
        .distinct()
        .groupBy("deployment", "route", status_class)
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr("count(latency_ms) AS n_timed"),
            F.expr("coalesce(sum(latency_ms), 0) AS total_latency_ms"),
            *bucket_counts,
        )
    )


def compute_hourly_totals(calls: DataFrame, latency_limit_ms: float) -> DataFrame:
    """Aggregate deduplicated calls by ``HOUR_KEY``. Totals are additive, so late-arriving calls can be merged in."""
    latency = finite_or_null("latency_ms")
    return (
        calls.withColumn("hour_start", truncate_to_hour("called_at"))
        .groupBy(*HOUR_KEY)
        .agg(
            F.expr("count(*) AS n_calls"),
            F.expr("count_if(http_status IS NULL OR http_status >= 500) AS n_errors"),
            F.count_if(latency > latency_limit_ms).alias("n_slow"),
            F.count(latency).alias("n_timed"),
            F.sum(latency).alias("total_latency_ms"),
        )
    )


def with_alerts(hourly_totals: DataFrame, alert_percent: int) -> DataFrame:
    """Add mean latency, and flag hours in which failed calls or slow forecast calls exceed ``alert_percent``."""
    alert_threshold = F.col("n_calls") * alert_percent
    derived_columns = {
        "mean_latency_ms": F.expr("try_divide(total_latency_ms, n_timed)"),
        "error_alert": F.expr("n_errors * 100") > alert_threshold,
        "latency_alert": F.expr("route <=> '/forecast'")
        & (F.expr("n_slow * 100") > alert_threshold),
    }
    return hourly_totals.withColumns(derived_columns)

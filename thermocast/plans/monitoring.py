"""Jobs that aggregate distribution metrics across all series and service calls for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from thermocast.operators import monitoring
from thermocast.operators.evaluation import explode_test_months
from thermocast.plans.reading import read_history, read_tested_models
from thermocast.settings import LATENCY_BUCKETS_MS, LATENCY_LIMIT_MS
from thermocast.sources.inputs import Source, read_input


def approx_anomaly_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distribution of monthly anomalies and the distinct series count for each year."""
    return monitoring.compute_anomaly_distribution(read_history(spark, source))


def approx_residual_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the spread and skewness of each model's test residuals to check the Gaussian noise assumption."""
    return monitoring.compute_residual_distribution(
        explode_test_months(read_tested_models(spark, source))
    )


def approx_latency_percentiles(
    spark: SparkSession, source: Source, *, latency_limit_ms: float = LATENCY_LIMIT_MS
) -> DataFrame:
    """Return approximate daily latency percentiles and the fraction of slow calls per deployment and route."""
    return monitoring.compute_latency_distribution(
        read_input(spark, source, "service_calls"), latency_limit_ms
    )


def service_request_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Count calls per deployment, route and HTTP status class, with a cumulative latency histogram."""
    return monitoring.compute_request_metrics(
        read_input(spark, source, "service_calls"), LATENCY_BUCKETS_MS
    )

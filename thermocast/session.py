"""Create a SparkSession with the recommended configuration, and inspect existing sessions."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Files explode into monthly rows and models into forecasts, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A training session runs many small plans; cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, so skip session artifact lookups when compiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Scheduled jobs run unattended, so disable the Spark UI by default.
    "spark.ui.enabled": "false",
}


def get_session(
    app_name: str = "thermocast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resources are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_target_parallelism(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return the shuffle partition count, raised to at least ``tasks_per_core`` partitions per core.

    Spark's default is sized for a cluster, so a local session with no explicit setting is sized by its cores alone.
    """
    min_partitions = tasks_per_core * spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return min_partitions
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), min_partitions)

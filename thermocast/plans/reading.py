"""Shared readers that load and clean the large inputs used by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from thermocast.operators import evaluation, history, scoring
from thermocast.sources.inputs import (
    Source,
    read_input,
    read_optional_input,
    get_supplied_table,
)


def read_current_months(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``months`` table if supplied, otherwise the latest observations. Includes unusable months."""
    supplied_months = get_supplied_table(source, "months")
    return (
        history.current_months(read_input(spark, source, "observations"))
        if supplied_months is None
        else supplied_months
    )


def read_history(spark: SparkSession, source: Source) -> DataFrame:
    """Read the usable months of each series."""
    return history.filter_usable_months(read_current_months(spark, source))


def read_run_models(spark: SparkSession, source: Source) -> DataFrame:
    """Read the best model of each run, keyed by ``run_id`` and ready for scoring."""
    models = read_optional_input(spark, source, "run_models")
    return scoring.with_network(models) if "layers" in models.columns else models


def read_tested_models(
    spark: SparkSession, source: Source, latest_only: bool = False
) -> DataFrame:
    """Read tested models with their deduplicated test months, optionally only from each series' latest session."""
    tested_models = evaluation.collect_test_months(
        read_input(spark, source, "test_predictions")
    )
    return (
        evaluation.filter_latest_session(tested_models)
        if latest_only
        else tested_models
    )

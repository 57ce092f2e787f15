"""Evaluate and compare models using the test predictions stored by training sessions."""

from pyspark.sql import DataFrame, SparkSession

from thermocast.operators import evaluation
from thermocast.plans.reading import read_tested_models
from thermocast.sources.inputs import Source, read_input


def prediction_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute RMSE, MAE and R-squared per series, session and model.

    Only months with a finite actual and prediction are included. R-squared is null for a single month; if the
    actuals are constant, it is 1 for a perfect model and 0 otherwise.
    """
    return evaluation.compute_model_metrics(read_tested_models(spark, source)).drop(
        "noise_scale"
    )


def select_best_models(spark: SparkSession, source: Source) -> DataFrame:
    """Select the model with the lowest test RMSE per series and session, and compute its residual spread.

    RMSE is compared to nine decimal places, with ties broken by candidate order. ``noise_scale``
    is the population standard deviation of the best model's residuals.
    """
    return evaluation.summarize_best_models(
        evaluation.compute_model_metrics(read_tested_models(spark, source))
    )


def model_win_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each candidate model's win rate and mean RMSE by region, using each series' latest session.

    Series that have no region or are missing from the catalog are grouped under a null region.
    """
    scores = evaluation.compute_model_metrics(
        read_tested_models(spark, source, latest_only=True)
    )
    return evaluation.compute_win_rates(
        scores, read_input(spark, source, "series_catalog")
    )


def prediction_comparison_wide(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the latest session's test predictions to one column per candidate model, alongside the actuals.

    Predictions are aligned by month and are null where a model has no prediction for that month.
    """
    return evaluation.build_comparison_wide(
        read_tested_models(spark, source, latest_only=True)
    )


def prediction_comparison_long(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per test month and model in each series' latest session, with nulls for missing predictions."""
    return evaluation.build_comparison_long(
        read_tested_models(spark, source, latest_only=True)
    )

"""Jobs that fit, score, backtest and forecast with a linear model per series."""

from pyspark.sql import DataFrame, SparkSession

from thermocast.functions.metrics import error_metrics, residual_stddev
from thermocast.operators import forecasting, linear
from thermocast.operators.features import build_modelling_rows
from thermocast.operators.skew import repartition_by_series
from thermocast.plans.reading import read_history
from thermocast.settings import SHORT_HORIZON
from thermocast.sources.inputs import Source
from thermocast.sources.store import save
from thermocast.sources.workspace import resolve_output_folder


def _read_modelling_rows(spark: SparkSession, source: Source) -> DataFrame:
    return build_modelling_rows(repartition_by_series(read_history(spark, source)))


def _fit_linear_models(spark: SparkSession, source: Source) -> DataFrame:
    return linear.fit_per_series(_read_modelling_rows(spark, source))


def linear_coefficients(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear model per series and return its intercept and five coefficients.

    If the solution is not unique (e.g. with a constant feature), the minimum-norm solution is used.
    Writes ``linear_models``, which the scoring and forecasting operators can load.
    """
    models = save(
        _fit_linear_models(spark, source).drop("test_rows"),
        f"{resolve_output_folder(spark, out_dir)}/linear_models",
    )
    return models.selectExpr("series_id", "n_train", "intercept", *linear.NAMED_WEIGHTS)


def linear_test_metrics(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Fit a linear model per series and return its test error metrics and residual standard deviation.

    Writes the underlying predictions to ``linear_test_predictions``.
    """
    group_keys = ["series_id", "n_train", "n_test"]
    predictions = linear.predict_test_rows(_fit_linear_models(spark, source)).select(
        *group_keys, "month_start", "actual", "prediction"
    )
    saved_predictions = save(
        predictions, f"{resolve_output_folder(spark, out_dir)}/linear_test_predictions"
    )
    return saved_predictions.groupBy(*group_keys).agg(
        *error_metrics(), residual_stddev().alias("noise_scale")
    )


def naive_baseline_skill(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each series' linear model with naive baselines that lag by one and twelve rows.

    ``winner`` is ``linear``, ``lag_1`` or ``lag_12``, with ties broken in that order.
    """
    return linear.compare_with_baselines(_fit_linear_models(spark, source))


def rolling_origin_backtest(
    spark: SparkSession, source: Source, *, min_train_rows: int = 24
) -> DataFrame:
    """Backtest yearly retraining by scoring each year with a linear model fitted on all earlier years.

    A year is scored only if at least ``min_train_rows`` modelling rows precede it.
    """
    return linear.backtest_by_year(_read_modelling_rows(spark, source), min_train_rows)


def linear_recursive_forecast(
    spark: SparkSession, source: Source, *, months_ahead: int = SHORT_HORIZON
) -> DataFrame:
    """Fit a linear model per series and forecast recursively, using predictions as lag features."""
    forecasts = forecasting.forecast(
        _fit_linear_models(spark, source),
        forecasting.compute_origins(read_history(spark, source)),
        months_ahead,
    )
    return forecasts.select("series_id", "step_no", "month_start", "forecast")


def forecast_error_by_horizon(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the linear model's recursive forecast error with its one-step-ahead error at each horizon.

    Each row averages over the series whose test period covers that horizon.
    """
    return linear.compute_error_by_horizon(_fit_linear_models(spark, source))

"""Compute metrics, select the best models and build comparison views from stored test predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.metrics import (
    TIE_DECIMALS,
    candidate_rank,
    error_metrics,
    residual_stddev,
)
from thermocast.functions.numbers import finite_or_null
from thermocast.operators.skew import prevent_broadcast
from thermocast.settings import ALL_MODELS

SESSION_KEY = ["series_id", "session_id"]
MODEL_KEY = [*SESSION_KEY, "model_name"]


def nullify_non_finite(predictions: DataFrame) -> DataFrame:
    """Replace NaN and infinite actuals and predictions with null."""
    return predictions.withColumns(
        {"actual": finite_or_null("actual"), "prediction": finite_or_null("prediction")}
    )


def collect_test_months(predictions: DataFrame) -> DataFrame:
    """Collect the distinct test ``months`` into one row per series, session and model.

    Repeated writes produce identical rows, so ``collect_set`` keeps one entry per calendar
    month and deduplicates before the shuffle.
    """
    months = F.expr("collect_set(struct(month_start, actual, prediction)) AS months")
    return nullify_non_finite(predictions).groupBy(*MODEL_KEY).agg(months)


def filter_latest_session(test_results: DataFrame) -> DataFrame:
    """Keep the models with each series' highest ``session_id``. Spark also drops older sessions before the shuffle."""
    latest_first = Window.partitionBy("series_id").orderBy(F.desc("session_id"))
    return (
        test_results.withColumn("age", F.rank().over(latest_first))
        .filter("age = 1")
        .drop("age")
    )


def explode_test_months(test_results: DataFrame) -> DataFrame:
    """Explode ``months`` into one row per model and test month."""
    return test_results.selectExpr(*MODEL_KEY, "inline(months)")


def compute_model_metrics(test_results: DataFrame) -> DataFrame:
    """Compute usable ``n_rows``, ``rmse``, ``mae``, ``r2`` and ``noise_scale`` per series, session and model."""
    aggregations = (
        F.expr("count(actual - prediction) AS n_rows"),
        *error_metrics(),
        residual_stddev().alias("noise_scale"),
    )
    return explode_test_months(test_results).groupBy(*MODEL_KEY).agg(*aggregations)


def flag_best_model(metrics: DataFrame) -> DataFrame:
    """Keep models with usable rows and flag each session's lowest RMSE as ``is_best``; candidate order breaks ties."""
    window = Window.partitionBy(*SESSION_KEY).orderBy(
        F.round("rmse", TIE_DECIMALS), candidate_rank(), "model_name"
    )
    return metrics.filter("n_rows > 0").withColumn(
        "is_best", F.row_number().over(window) == 1
    )


def summarize_best_models(metrics: DataFrame) -> DataFrame:
    """Return the best model's name, RMSE and residual stddev, and the model count, per series and session."""
    best_struct = (
        "struct(model_name AS best_model_name, rmse AS best_rmse, noise_scale)"
    )
    return (
        flag_best_model(metrics)
        .groupBy(*SESSION_KEY)
        .agg(
            F.expr(f"first({best_struct}) FILTER (WHERE is_best) AS best"),
            F.expr("int(count(*)) AS n_models"),
        )
        .selectExpr(*SESSION_KEY, "best.*", "n_models")
    )


def compute_win_rates(metrics: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the series count, win count, win rate and mean RMSE per region and model."""
    return (
        flag_best_model(metrics)
        .join(catalog, "series_id", "left")
        .groupBy("region_name", "model_name")
        .agg(
            F.expr("count(*) AS n_series"),
            F.expr("count_if(is_best) AS n_wins"),
            F.expr("count_if(is_best) / count(*) AS win_rate"),
            F.expr("avg(rmse) AS mean_rmse"),
        )
    )


def build_comparison_wide(test_results: DataFrame) -> DataFrame:
    """Pivot to one row per series and test month, with the actual and one prediction column per candidate model."""
    prediction_columns = [
        F.expr(
            f"max(prediction) FILTER (WHERE model_name = '{name}') AS {name.lower().replace(' ', '_')}"
        )
        for name in ALL_MODELS
    ]
    return (
        explode_test_months(test_results)
        .groupBy("series_id", "month_start")
        .agg(F.max("actual").alias("actual"), *prediction_columns)
    )


def build_comparison_long(test_results: DataFrame) -> DataFrame:
    """Return every test month of a series for each of its models, with null for missing predictions."""
    actuals = (
        explode_test_months(test_results)
        .groupBy("series_id", "month_start")
        .agg(F.max("actual").alias("actual"))
        .groupBy("series_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month_start, actual))) AS actuals"
            )
        )
    )
    present_then_missing_months = "concat(months.month_start, array_except(map_keys(actuals), months.month_start))"
    return (
        test_results.join(prevent_broadcast(actuals), "series_id")
        .selectExpr(
            "*", f"posexplode({present_then_missing_months}) AS (at, month_start)"
        )
        .selectExpr(
            "series_id",
            "month_start",
            "model_name",
            "actuals[month_start] AS actual",
            "get(months, at).prediction AS prediction",
        )
    )

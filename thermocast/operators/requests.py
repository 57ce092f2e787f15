"""Process forecast requests in batch.

A shorter forecast is a prefix of a longer one, so each requested model runs only
once, to its maximum requested horizon, regardless of how many requests use it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.operators.forecasting import with_forecast_path
from thermocast.operators.scoring import MODEL_RANK_ORDER
from thermocast.operators.skew import join_skewed, prevent_broadcast
from thermocast.operators.trend import CURVE_COLUMNS
from thermocast.settings import MAX_HORIZON

ANSWER_SCHEMA = """
    request_id BIGINT, series_id BIGINT, requested_at TIMESTAMP_NTZ, months_used INT, model_used STRING,
    outcome STRING, last_month DATE, last_forecast DOUBLE, mean_forecast DOUBLE"""


def resolve_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """Apply the default horizon and model to deduplicated requests, and set a ``refusal`` reason on invalid ones."""
    available_models = models.groupBy("series_id").agg(
        F.min_by("model_name", F.struct(*MODEL_RANK_ORDER)).alias("best_model"),
        F.collect_set("model_name").alias("model_names"),
    )
    rejection_reason_sql = f"""CASE WHEN months_used < 1 OR months_used > {MAX_HORIZON} THEN 'bad_horizon'
                       WHEN best_model IS NULL THEN 'no_state'
                       WHEN NOT array_contains(model_names, model_used) THEN 'unknown_model' END AS refusal"""
    return (
        join_skewed(requests, available_models, ["series_id"], "left")
        .withColumn("months_used", F.expr(f"coalesce(months_ahead, {MAX_HORIZON})"))
        .withColumn(
            "model_used", F.expr("coalesce(nullif(model_name, ''), best_model)")
        )
        .selectExpr(
            "request_id",
            "series_id",
            "requested_at",
            "months_used",
            "model_used",
            rejection_reason_sql,
        )
    )


def forecast_requested_paths(
    resolved_requests: DataFrame,
    models: DataFrame,
    origins: DataFrame,
    noise_seed: int | None = None,
) -> DataFrame:
    """Compute one forecast path per requested model, along with its distinct requested ``horizons``.

    If ``noise_seed`` is set, add noise scaled to the residuals of the series' best model.
    """
    best_noise_scale = F.min_by("noise_scale", F.struct(*MODEL_RANK_ORDER)).over(
        Window.partitionBy("series_id")
    )
    requests_by_series = (
        resolved_requests.filter("refusal IS NULL")
        .groupBy("series_id")
        .agg(F.expr("collect_set(struct(model_used, months_used)) AS asked"))
    )
    requested_models = (
        prevent_broadcast(models)
        .join(requests_by_series, "series_id")
        .withColumn("noise_scale", best_noise_scale)
        .withColumn(
            "horizons",
            F.expr(
                "filter(asked, request -> request.model_used = model_name).months_used"
            ),
        )
        .filter("size(horizons) > 0")
    )
    paths = with_forecast_path(
        requested_models, origins, F.array_max("horizons"), noise_seed
    )
    return paths.select(
        "series_id",
        "model_name",
        "horizons",
        "last_month",
        *CURVE_COLUMNS,
        "noise",
        "path",
    )


def build_answers(resolved_requests: DataFrame, paths: DataFrame) -> DataFrame:
    """Build one ``ANSWER_SCHEMA`` row per request with its outcome and, if ``ok``, the final and mean forecast."""
    horizon_summaries = paths.selectExpr(
        "*", "explode(horizons) AS months_used"
    ).selectExpr(
        "series_id",
        "model_name AS model_used",
        "months_used",
        "add_months(last_month, months_used) AS last_month",
        "element_at(path, months_used) AS last_forecast",
        "aggregate(slice(path, 1, months_used), 0D, (total, value) -> total + value) / months_used AS mean_forecast",
    )
    return join_skewed(
        resolved_requests,
        horizon_summaries,
        ["series_id", "model_used", "months_used"],
        "left",
    ).selectExpr(
        "request_id",
        "series_id",
        "requested_at",
        "months_used",
        "model_used",
        "coalesce(refusal, if(last_month IS NULL, 'short_history', 'ok')) AS outcome",
        "last_month",
        "last_forecast",
        "mean_forecast",
    )

"""Recursive forecasting, where each month's prediction is fed back as a lag feature.

Each series' history is first aggregated into one small row, its forecast *origin*: the last
twelve values and the CO2 trend. Origins are joined to models, and the sequential forecast
steps run within each task, vectorized over thousands of series.
"""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.functions.noise import sample_normal
from thermocast.functions.udf import apply_nondeterministic_udf
from thermocast.learners.blocks import (
    lengths,
    to_list_array,
    pad_numeric_lists,
    to_struct_array,
    unpad_rows,
)
from thermocast.learners.prediction import ModelBlock, map_model_blocks
from thermocast.operators.scoring import model_struct
from thermocast.operators.skew import prevent_broadcast, repartition_by_series
from thermocast.operators.trend import (
    CURVE_COLUMNS,
    check_horizon,
    fit_trend,
    trend_at_year_sql,
    with_future_month,
)
from thermocast.settings import LAGS, LONGEST_LAG, SEED, SMOKE_HORIZON

_CAN_FORECAST = f"n_history >= {LONGEST_LAG}"

# The state a task needs to forecast from an origin, including projected CO2 for each year in the horizon.
_INITIAL_STATE = f"""struct(recent, horizon, last_year, month(last_month) AS last_month,
    transform(sequence(last_year, last_year + (horizon + 11) DIV 12), year -> {trend_at_year_sql("year")}) AS yearly_co2)"""


def compute_origins(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``n_history``, the twelve most ``recent`` anomalies, the CO2 trend and any ``extra_aggs`` per series."""
    recent_anomalies = ", ".join(
        f"max(anomaly) FILTER (WHERE age = {age})"
        for age in reversed(range(LONGEST_LAG))
    )
    aggregations = F.expr("count(*) AS n_history"), F.expr(
        f"array({recent_anomalies}) AS recent"
    )
    return fit_trend(repartition_by_series(history), *aggregations, *extra_aggs)


def fill_origins_from_archive(
    origins: DataFrame, models: DataFrame, month_archive: DataFrame
) -> DataFrame:
    """Fall back to the origin of a model's training session when its series' history is missing or too short."""
    valid_origins = origins.filter(_CAN_FORECAST)
    unmatched_sessions = models.select("series_id", "session_id").join(
        valid_origins, "series_id", "left_anti"
    )
    return valid_origins.unionByName(
        compute_origins(
            month_archive.join(
                unmatched_sessions, unmatched_sessions.columns, "left_semi"
            )
        )
    )


def _forecast_recursively(
    models: ModelBlock, start: pa.StructArray, noise: np.ndarray
) -> np.ndarray:
    """Forecast from each model's ``_INITIAL_STATE``. ``noise`` and the result are indexed by step, model and path."""
    years_ahead, month_index = np.divmod(
        start.field("last_month").to_numpy()[:, None] + np.arange(len(noise)), 12
    )
    yearly_co2 = pad_numeric_lists(
        start.field("yearly_co2"), lengths(start.field("yearly_co2")).max()
    )
    years = start.field("last_year").to_numpy()[:, None] + years_ahead
    future_features = np.dstack(
        [years, month_index + 1, np.take_along_axis(yearly_co2, years_ahead, axis=1)]
    )
    return models.roll_forward(
        pad_numeric_lists(start.field("recent"), LONGEST_LAG), future_features, noise
    )


def _predict_paths(saved: pa.Array, start: pa.Array, noise: pa.Array) -> pa.Array:
    horizons = start.field("horizon").to_numpy()

    def predict_block(models: ModelBlock, indices: np.ndarray) -> pa.Array:
        shocks = pad_numeric_lists(noise.take(indices), horizons[indices].max())
        paths = _forecast_recursively(models, start.take(indices), shocks.T[:, :, None])
        return unpad_rows(paths[:, :, 0].T, horizons[indices])

    return map_model_blocks(saved, np.ones(len(saved), int), predict_block)


def _join_origins(
    models: DataFrame, origins: DataFrame, horizon: int | Column
) -> DataFrame:
    """Join models to their series' origin and add ``horizon``, dropping series with insufficient history."""
    horizon = horizon if isinstance(horizon, Column) else F.lit(check_horizon(horizon))
    return (
        repartition_by_series(origins.filter(_CAN_FORECAST))
        .join(prevent_broadcast(models), "series_id")
        .withColumn("horizon", horizon)
    )


def with_forecast_path(
    models: DataFrame,
    origins: DataFrame,
    horizon: int | Column,
    noise_seed: int | None = None,
) -> DataFrame:
    """Join models to their series' origin and add the forecast ``path``, an array with one value per step.

    ``horizon`` is a number of months, or a column of per-model horizons. If ``noise_seed`` is
    set, the ``noise`` array is added to the predictions before they are fed back as lags.
    """
    if noise_seed is None:
        noise = F.expr("CAST(array() AS ARRAY<DOUBLE>)")
    else:
        noise = sample_normal(
            noise_seed, key="series_id", n_draws="horizon", scale="noise_scale"
        )
    forecast_inputs = _join_origins(models, origins, horizon).withColumn("noise", noise)
    return forecast_inputs.withColumn(
        "path",
        apply_nondeterministic_udf(
            _predict_paths,
            "ARRAY<DOUBLE>",
            model_struct(models),
            F.expr(_INITIAL_STATE),
            "noise",
        ),
    )


def explode_forecast_paths(paths: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode paths into one row per step: ``step_no``, the month, projected ``co2``, ``noise`` and ``forecast``."""
    steps = paths.selectExpr("*", "posexplode(path) AS (step, forecast)").selectExpr(
        "series_id",
        "model_name",
        *passthrough_columns,
        "last_month",
        *CURVE_COLUMNS,
        "step + 1 AS step_no",
        "coalesce(get(noise, step), 0D) AS noise",
        "forecast",
    )
    return with_future_month(steps).drop("last_month", *CURVE_COLUMNS)


def forecast(
    models: DataFrame, origins: DataFrame, horizon: int, noise_seed: int | None = None
) -> DataFrame:
    """Forecast with every model whose series has enough history. See :func:`explode_forecast_paths` for the output."""
    return explode_forecast_paths(
        with_forecast_path(models, origins, horizon, noise_seed)
    )


def forecast_next_month(models: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each model's one-step-ahead forecast with its input features."""
    first_step = with_future_month(
        with_forecast_path(models, origins, horizon=1).withColumn("step_no", F.lit(1))
    )
    lags = [f"element_at(recent, -{offset}) AS {name}" for name, offset in LAGS.items()]
    return first_step.selectExpr(
        "series_id", "month_start", "model_name", *lags, "co2", "path[0] AS forecast"
    )


def smoke_test(models: DataFrame, origins: DataFrame) -> DataFrame:
    """Run a short forecast for each model with enough history, and set ``smoke_ok`` if all values are finite."""
    is_finite = F.expr("forall(path, value -> abs(value) < double('inf'))")
    return with_forecast_path(models, origins, SMOKE_HORIZON).withColumn(
        "smoke_ok", is_finite
    )


def find_unforecastable_series(
    models: DataFrame, origins: DataFrame, model_name: str | None = None
) -> DataFrame:
    """Find series that cannot be forecast, with a ``reason``: ``no_state``, ``unknown_model`` or ``short_history``."""
    is_requested_model = (
        F.col("model_name") == model_name if model_name else F.lit(True)
    )
    model_availability = models.groupBy("series_id").agg(
        F.bool_or(is_requested_model).alias("has_model")
    )
    reason_expr = f"""CASE WHEN has_model IS NULL THEN 'no_state' WHEN NOT has_model THEN 'unknown_model'
                      WHEN NOT {_CAN_FORECAST} THEN 'short_history' END AS reason"""
    series = model_availability.join(origins, "series_id", "full").fillna(
        0, ["n_history"]
    )
    return series.selectExpr("series_id", "n_history", reason_expr).filter(
        "reason IS NOT NULL"
    )


def simulate_prediction_intervals(
    models: DataFrame,
    origins: DataFrame,
    horizon: int,
    coverage: float = 0.9,
    n_paths: int = 256,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the central prediction interval per model and future month from ``n_paths`` simulated forecasts.

    At each step, the noise is a seeded permutation of evenly spaced normal quantiles
    (Latin hypercube sampling), which needs far fewer paths than independent draws.
    """
    if not 0 < coverage < 1:
        raise ValueError(f"The coverage must lie between 0 and 1, got {coverage}")
    quantiles = [
        NormalDist().inv_cdf((path + 0.5) / n_paths) for path in range(n_paths)
    ]
    n_tail = int(n_paths * (1 - coverage) / 2)

    def compute_intervals(
        saved: pa.Array, start: pa.Array, scale: pa.Array
    ) -> pa.Array:
        shocks = np.random.default_rng(seed).permuted(
            np.tile(quantiles, (horizon, 1, 1)), axis=2
        )

        def simulate_block(block_models: ModelBlock, indices: np.ndarray) -> pa.Array:
            paths = _forecast_recursively(
                block_models,
                start.take(indices),
                shocks * scale.to_numpy()[indices, None],
            )
            paths.sort(axis=2)
            bounds = to_struct_array(
                band_low=paths[:, :, n_tail].T.ravel(),
                band_high=paths[:, :, -1 - n_tail].T.ravel(),
            )
            return to_list_array(bounds, np.full(len(indices), horizon))

        return map_model_blocks(saved, np.full(len(saved), n_paths), simulate_block)

    intervals_schema = "ARRAY<STRUCT<band_low: DOUBLE, band_high: DOUBLE>>"
    month_start = "add_months(last_month, step + 1) AS month_start"
    return (
        _join_origins(models, origins, horizon)
        .withColumn(
            "bands",
            apply_nondeterministic_udf(
                compute_intervals,
                intervals_schema,
                model_struct(models),
                F.expr(_INITIAL_STATE),
                "noise_scale",
            ),
        )
        .selectExpr("*", "posexplode(bands) AS (step, band)")
        .selectExpr(
            "series_id", "step + 1 AS step_no", month_start, "model_name", "band.*"
        )
    )

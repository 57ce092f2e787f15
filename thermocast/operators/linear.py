"""Fit and evaluate linear regression per series or per backtest year.

Python only solves the small least-squares systems; features, predictions and errors remain Spark expressions.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.metrics import TIE_DECIMALS, mae, rmse
from thermocast.functions.udf import apply_nondeterministic_udf
from thermocast.learners import least_squares
from thermocast.learners.blocks import (
    lengths,
    to_list_array,
    to_ragged_arrays,
    to_struct_array,
    unpad_rows,
)
from thermocast.operators.features import VARIABLES, collect_series_rows
from thermocast.settings import FEATURE_LABELS, FEATURES, LAGS, LINEAR, MONTH_NAMES

NAMED_WEIGHTS = [
    f"weights[{index}] AS w_{label}" for index, label in enumerate(FEATURE_LABELS)
]

_FITS_SCHEMA = (
    "ARRAY<STRUCT<n_train: BIGINT, intercept: DOUBLE, weights: ARRAY<DOUBLE>>>"
)


def linear_prediction_sql(prefix: str = "") -> str:
    """Return SQL that applies ``intercept`` and ``weights`` to the feature columns prefixed with ``prefix``."""
    terms = [
        f"weights[{index}] * {prefix}{feature}"
        for index, feature in enumerate(FEATURES)
    ]
    return " + ".join(["intercept", *terms])


def _fit_first_rows(rows: pa.Array, sizes: pa.Array) -> pa.Array:
    all_series = to_ragged_arrays(rows, VARIABLES)
    training_rows = (
        series[:size]
        for series, train_sizes in zip(all_series, sizes.to_pylist())
        for size in train_sizes
    )
    intercept, weights = least_squares.fit_rows(training_rows)
    return to_list_array(
        to_struct_array(
            n_train=sizes.flatten(), intercept=intercept, weights=unpad_rows(weights)
        ),
        lengths(sizes),
    )


def _fit_expanding_windows(rows: DataFrame, train_sizes: str) -> DataFrame:
    """Fit a model on the first n ``rows`` of each series, for each n in the array expression ``train_sizes``."""
    fits = apply_nondeterministic_udf(
        _fit_first_rows, _FITS_SCHEMA, "rows", F.expr(train_sizes)
    )
    return (
        collect_series_rows(rows)
        .withColumn("fits", fits)
        .selectExpr("series_id", "rows", "inline(fits)")
    )


def fit_per_series(rows: DataFrame) -> DataFrame:
    """Fit each series with training data, returning a saved-model row with ``n_train``, ``n_test`` and ``test_rows``."""
    return _fit_expanding_windows(rows, "array(n_train)").selectExpr(
        "series_id",
        f"'{LINEAR}' AS model_name",
        "n_train",
        "size(rows) - n_train AS n_test",
        "intercept",
        "weights",
        "slice(rows, int(n_train) + 1, size(rows)) AS test_rows",
    )


def predict_test_rows(models: DataFrame) -> DataFrame:
    """Explode each linear model's ``test_rows`` and add ``actual`` and the ``prediction`` from observed lags."""
    rows = models.selectExpr("*", "inline(test_rows)")
    return rows.selectExpr(
        "*", "anomaly AS actual", f"{linear_prediction_sql()} AS prediction"
    )


def compare_with_baselines(models: DataFrame) -> DataFrame:
    """Compute each series' test RMSE for the linear model and both naive lag baselines, and select the lowest."""
    prediction_columns = {"linear": "prediction", "lag_1": "lag_1", "lag_12": "lag_12"}
    ranking_structs = [
        f"struct(round({name}_rmse, {TIE_DECIMALS}) AS error, {priority} AS place, '{name}' AS name)"
        for priority, name in enumerate(prediction_columns)
    ]
    return (
        predict_test_rows(models)
        .groupBy("series_id", "n_test")
        .agg(
            *(
                rmse("actual", column).alias(f"{name}_rmse")
                for name, column in prediction_columns.items()
            )
        )
        .withColumn("winner", F.expr(f"least({', '.join(ranking_structs)}).name"))
    )


def compute_error_by_horizon(models: DataFrame) -> DataFrame:
    """Compute the MAE of one-step-ahead and recursive forecasts at each test step.

    The model is linear, so a recursive error is the one-step error plus the weighted errors in its lags.
    """
    one_step_errors = f"transform(test_rows, month -> {linear_prediction_sql('month.')} - month.anomaly)"
    propagated_error = " + ".join(
        f"weights[{FEATURES.index(lag)}] * coalesce(try_element_at(earlier, -{offset}), 0)"
        for lag, offset in LAGS.items()
    )
    append_error = (
        f"(earlier, error) -> concat(earlier, array(error + {propagated_error}))"
    )
    return (
        models.selectExpr("weights", f"{one_step_errors} AS one_step")
        .selectExpr(
            "one_step",
            f"aggregate(one_step, CAST(array() AS ARRAY<DOUBLE>), {append_error}) AS fed_back",
        )
        .selectExpr("posexplode(arrays_zip(one_step, fed_back)) AS (step, error)")
        .groupBy(F.expr("step + 1 AS step_no"))
        .agg(
            F.expr("count(*) AS n_series"),
            F.expr("avg(abs(error.one_step)) AS one_step_mae"),
            F.expr("avg(abs(error.fed_back)) AS recursive_mae"),
        )
    )


def backtest_by_year(rows: DataFrame, min_train_rows: int) -> DataFrame:
    """Run a yearly expanding-window backtest per series, skipping years with fewer than ``min_train_rows`` prior rows."""
    if min_train_rows < 1:
        raise ValueError(f"A fit needs at least one training row, got {min_train_rows}")
    is_year_start = "rows[row_no].obs_year != rows[row_no - 1].obs_year"
    models = _fit_expanding_windows(
        rows,
        f"filter(rows.row_no, row_no -> row_no >= {int(min_train_rows)} AND {is_year_start})",
    )
    test_rows_expr = f"slice(rows, int(n_train) + 1, {len(MONTH_NAMES)}) AS test_rows"
    return (
        predict_test_rows(
            models.selectExpr(
                "*", "rows[n_train].obs_year AS test_year", test_rows_expr
            )
        )
        .filter("obs_year = test_year")
        .groupBy("series_id", "test_year", "n_train")
        .agg(F.count("*").alias("n_test"), rmse().alias("rmse"), mae().alias("mae"))
    )

"""Select saved models and score feature rows whose lag values are known."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.udf import apply_nondeterministic_udf
from thermocast.learners.blocks import lengths, pad_struct_lists, unpad_rows
from thermocast.learners.prediction import ModelBlock, map_model_blocks
from thermocast.operators.skew import prevent_broadcast
from thermocast.settings import ALL_MODELS, FEATURES

MODEL_RANK_ORDER = ["test_rmse", "model_id"]

MODEL_PARTS = ["intercept", "weights", "trees", "packed_trees", "network"]

# Prediction batch size for a shared model of up to a few hundred trees.
_SHARED_MODEL_BATCH_ROWS = 400


def model_struct(models: DataFrame) -> Column:
    """Return a struct of the columns in ``models`` that are needed for prediction."""
    return F.struct(*(column for column in MODEL_PARTS if column in models.columns))


def empty_linear_columns() -> dict[str, Column]:
    """Return zero ``intercept`` and ``weights`` columns for a network-only model, for use with ``withColumns``."""
    return {"intercept": F.lit(0.0), "weights": F.lit([0.0] * len(FEATURES))}


def _model_rank() -> Column:
    return F.row_number().over(
        Window.partitionBy("series_id").orderBy(*MODEL_RANK_ORDER)
    )


def with_best_flag(models: DataFrame) -> DataFrame:
    """Flag the model with the lowest test RMSE per series as ``is_best``, breaking ties by lowest ``model_id``."""
    return models.withColumn("is_best", _model_rank() == 1)


def select_best_models(models: DataFrame) -> DataFrame:
    """Select the best model per series. Spark prunes lower-ranked models early, which avoids shuffling their trees."""
    return models.withColumn("place", _model_rank()).filter("place = 1").drop("place")


def check_model_name(
    models: DataFrame, model_name: str | None, always_known: Sequence[str] = ALL_MODELS
) -> None:
    """Raise ``ValueError`` if ``model_name`` is given but is in neither ``models`` nor ``always_known``."""
    if (
        model_name
        and model_name not in always_known
        and models.filter(F.col("model_name") == model_name).isEmpty()
    ):
        raise ValueError(f"No series has a model named {model_name!r}")


def select_models(models: DataFrame, model_name: str | None) -> DataFrame:
    """Select the named model per series, defaulting to the best. Raise ``ValueError`` if no series has that model."""
    check_model_name(models, model_name, always_known=())
    return (
        models.filter(F.col("model_name") == model_name)
        if model_name
        else select_best_models(models)
    )


def select_models_with_best_noise_scale(
    models: DataFrame, model_name: str | None
) -> DataFrame:
    """Select the named or best model per series, taking ``best_model_name`` and ``noise_scale`` from the best model."""
    best_models = select_best_models(models).withColumn(
        "best_model_name", F.col("model_name")
    )
    if not model_name:
        return best_models
    named_models = prevent_broadcast(
        models.filter(F.col("model_name") == model_name).drop("noise_scale")
    )
    return named_models.join(
        best_models.select("series_id", "best_model_name", "noise_scale"), "series_id"
    )


def with_network(models: DataFrame) -> DataFrame:
    """Build a ``network`` struct and zero the linear terms for models with logged ``layers`` and scaling statistics."""
    network_sql = """named_struct(
        'architecture', model_name,
        'means', input_means,
        'scales', transform(input_deviations, deviation -> if(deviation = 0, 1D, deviation)),
        'parameters', flatten(transform(layers, layer -> concat(flatten(layer.kernel), layer.bias))))"""
    model_columns = {
        name: F.when(F.size("layers") > 0, column).otherwise(
            F.col(name) if name in models.columns else None
        )
        for name, column in {
            "network": F.expr(network_sql),
            **empty_linear_columns(),
        }.items()
    }
    return models.withColumns(model_columns).drop(
        "input_means", "input_deviations", "layers"
    )


def _check_loadable(saved: pa.Array) -> pa.Array:
    return map_model_blocks(
        saved,
        np.ones(len(saved), int),
        lambda _, block_indices: pa.repeat(True, len(block_indices)),
    )


def validate_models(models: DataFrame) -> DataFrame:
    """Return the rows unchanged, with a lazy check that fails the job if any model cannot be loaded."""
    return models.filter(
        apply_nondeterministic_udf(_check_loadable, "BOOLEAN", model_struct(models))
    )


def predict_months(saved: pa.Array, rows: pa.Array) -> pa.Array:
    """Return each saved model's predictions for its list of feature rows. Runs on executors."""
    n_rows = lengths(rows)

    def predict(models: ModelBlock, block_indices: np.ndarray) -> pa.Array:
        return unpad_rows(
            models.predict(pad_struct_lists(rows.take(block_indices), FEATURES)),
            n_rows[block_indices],
        )

    return map_model_blocks(saved, n_rows, predict)


def with_predictions(models: DataFrame) -> DataFrame:
    """Add each model's ``predictions`` for the feature rows in its ``months`` array."""
    return models.withColumn(
        "predictions",
        apply_nondeterministic_udf(
            predict_months, "ARRAY<DOUBLE>", model_struct(models), "months"
        ),
    )


def with_shared_prediction(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``prediction`` to each feature row using the single-row ``model`` DataFrame.

    Each task receives the model once and scores monthly rows in batches, so its memory usage is independent
    of the number and length of the series.
    """
    saved = model.select(model_struct(model)).toArrow().column(0).combine_chunks()

    def predict(*features: pa.Array) -> pa.Array:
        loaded_model = ModelBlock(saved)
        feature_matrix = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in features]
        )
        batches = np.split(
            feature_matrix,
            range(
                _SHARED_MODEL_BATCH_ROWS, len(feature_matrix), _SHARED_MODEL_BATCH_ROWS
            ),
        )
        with np.errstate(over="ignore", invalid="ignore"):
            return pa.array(
                np.concatenate(
                    [loaded_model.predict(batch[None])[0] for batch in batches]
                )
            )

    return rows.withColumn(
        "prediction", apply_nondeterministic_udf(predict, "DOUBLE", *FEATURES)
    )


def score(
    rows: DataFrame, models: DataFrame, keep: Sequence[str] = ("model_name",)
) -> DataFrame:
    """Score feature rows with every model of their series, returning ``actual``, ``prediction`` and ``residual``.

    Each series' rows are first collected into an array, so each model is joined and loaded only once.
    ``keep`` lists the columns of ``models`` to include in every output row.
    """
    months = F.expr(
        f"collect_list(struct(month_start, anomaly, {', '.join(FEATURES)})) AS months"
    )
    return (
        with_predictions(
            rows.groupBy("series_id")
            .agg(months)
            .join(prevent_broadcast(models), "series_id")
        )
        .selectExpr("*", "posexplode(predictions) AS (at, prediction)")
        .selectExpr(
            "series_id",
            *keep,
            "months[at].month_start AS month_start",
            "months[at].anomaly AS actual",
            "prediction",
            "months[at].anomaly - prediction AS residual",
        )
    )


def find_residual_outliers(
    rows: DataFrame, models: DataFrame, n_sigmas: float
) -> DataFrame:
    """Return the scored rows whose absolute residual exceeds ``n_sigmas`` times the model's ``noise_scale``."""
    excess = F.abs("residual") - F.col("noise_scale") * n_sigmas
    return (
        score(rows, models, keep=["noise_scale"])
        .filter(excess > 1e-9)
        .drop("noise_scale")
    )

"""Log training runs and build reports from the run log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.functions.dates import timestamp_literal, utc_now
from thermocast.operators import evaluation, runs
from thermocast.plans.reading import read_tested_models
from thermocast.settings import RMSE_LIMIT
from thermocast.sources.inputs import Source, read_input
from thermocast.sources.model_store import ModelStore


def log_training_runs(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Idempotently log each session in the stored test predictions and return the logged metrics.

    Each model is logged as a child run under a parent run that records the best model's metrics as
    ``best_*``. Runs are appended to the model store's ``runs`` table.
    """
    store = ModelStore(spark, out_dir)
    now = timestamp_literal(utc_now())
    scores = evaluation.flag_best_model(
        evaluation.compute_model_metrics(read_tested_models(spark, source))
    ).selectExpr(
        "*",
        "CAST(NULL AS MAP<STRING, STRING>) AS model_params",
        "map('n_test', string(n_rows)) AS data_params",
    )
    session_start = F.expr(
        "CAST(try_to_timestamp(session_id, 'yyyyMMdd_HHmmss') AS TIMESTAMP_NTZ)"
    )
    unlogged_scores = runs.filter_unlogged_scores(scores, store.runs.read())
    store.runs.append(
        runs.build_run_records(
            unlogged_scores, store.taken_run_ids(), F.coalesce(session_start, now), now
        )
    )
    return runs.explode_run_metrics(store.runs.read())


def training_session_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the run log by session: series trained, model runs, failures and elapsed time.

    A run without a session tag inherits its parent's. If neither has one, it is grouped under a null session ID.
    """
    return runs.summarize_sessions(read_input(spark, source, "training_runs"))


def run_parameter_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare test errors across the values of each model hyperparameter.

    Only finished model runs with a finite RMSE are included. Values are compared as their logged strings.
    """
    return runs.aggregate_errors_by_parameter(
        read_input(spark, source, "training_runs")
    )


def metric_drift_report(
    spark: SparkSession,
    source: Source,
    *,
    worsening_factor: float = 1.25,
    rmse_limit: float = RMSE_LIMIT
) -> DataFrame:
    """Compare each series' best RMSE across consecutive sessions, flagging degradation and best-model changes.

    ``worsened`` means that the RMSE grew by a factor greater than ``worsening_factor``. ``crossed_limit``
    means that it went from at or below ``rmse_limit`` to above it.
    """
    return runs.compute_error_drift(
        read_input(spark, source, "training_runs"), worsening_factor, rmse_limit
    )

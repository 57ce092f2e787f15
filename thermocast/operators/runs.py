"""Build and report on the run log, which has one parent run per series and session and one child run per model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.functions.dates import seconds_between
from thermocast.functions.metrics import logged_rmse, model_family
from thermocast.functions.numbers import finite_or_null
from thermocast.operators.evaluation import SESSION_KEY
from thermocast.operators.ordering import number_rows_by_key, with_new_ids
from thermocast.operators.skew import join_skewed, prevent_broadcast

FINISHED_SESSION = "parent_run_id IS NULL AND run_status = 'FINISHED'"
RUN_START_ORDER = ["started_at", "run_id"]


def filter_unlogged_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the scores whose series and session have no parent run yet."""
    logged_sessions = runs.filter("parent_run_id IS NULL").selectExpr(
        "series_id", "run_tags['session_id'] AS session_id"
    )
    return scores.join(prevent_broadcast(logged_sessions), SESSION_KEY, "left_anti")


def build_run_records(
    scores: DataFrame, existing_ids: DataFrame, started_at: Column, ended_at: Column
) -> DataFrame:
    """Build a child run per scored model and a parent run with the best model's metrics as ``best_*``.

    ``scores`` must include ``is_best`` and the map columns ``model_params`` and ``data_params``. New IDs
    start after the maximum ``run_id`` in ``existing_ids``.
    """
    runs = scores.selectExpr(
        "*", "explode(if(is_best, array(true, false), array(false))) AS is_parent"
    )
    parent_id_sql = (
        f"max(if(is_parent, run_id, NULL)) OVER (PARTITION BY {', '.join(SESSION_KEY)})"
    )
    metrics_sql = "map('rmse', rmse, 'mae', mae, 'r2', r2)"
    return (
        with_new_ids(
            runs, "run_id", existing_ids, SESSION_KEY, "is_parent", "model_name"
        )
        .withColumns(
            {"started_at": started_at, "ended_at": ended_at, "family": model_family()}
        )
        .selectExpr(
            "run_id",
            f"if(is_parent, NULL, {parent_id_sql}) AS parent_run_id",
            "series_id",
            "if(is_parent, concat('training-', session_id), model_name) AS run_name",
            "'FINISHED' AS run_status",
            "started_at",
            "ended_at",
            "if(is_parent, data_params, model_params) AS run_params",
            f"transform_keys({metrics_sql}, (name, value) -> if(is_parent, concat('best_', name), name)) AS run_metrics",
            """if(is_parent, map('session_id', session_id, 'best_model', model_name),
                             map('session_id', session_id, 'model_family', family)) AS run_tags""",
        )
    )


def explode_run_metrics(runs: DataFrame) -> DataFrame:
    """Return one row per run and metric, with the run's tags as columns."""
    return runs.selectExpr(
        "series_id",
        "run_tags['session_id'] AS session_id",
        "parent_run_id IS NULL AS is_parent",
        "run_name",
        "explode(run_metrics) AS (metric_name, metric_value)",
        "run_tags['model_family'] AS model_family",
        "run_tags['best_model'] AS best_model",
    )


def summarize_sessions(runs: DataFrame) -> DataFrame:
    """Aggregate run counts and timings per session. Runs without a session tag inherit it from their parent."""
    run_columns = ["parent_run_id", "series_id", "run_status", "started_at", "ended_at"]
    runs = runs.withColumn("session_id", F.expr("run_tags['session_id']"))
    tagged_runs = runs.filter("session_id IS NOT NULL")
    parent_sessions = prevent_broadcast(
        tagged_runs.selectExpr("run_id AS parent_run_id", "session_id")
    )
    untagged_runs = join_skewed(
        runs.filter("session_id IS NULL").select(*run_columns),
        parent_sessions,
        ["parent_run_id"],
        "left",
    )
    model_seconds = F.sum(
        F.when(
            F.expr("parent_run_id IS NOT NULL"),
            seconds_between("started_at", "ended_at"),
        )
    )
    return (
        untagged_runs.unionByName(tagged_runs.select(*run_columns, "session_id"))
        .groupBy("session_id")
        .agg(
            F.expr("count(DISTINCT series_id) AS n_series"),
            F.expr("count_if(parent_run_id IS NULL) AS n_parent_runs"),
            F.expr("count(parent_run_id) AS n_model_runs"),
            F.expr("count_if(run_status = 'FAILED') AS n_failed"),
            F.expr("count_if(ended_at IS NULL) AS n_unfinished"),
            F.expr("min(started_at) AS first_start"),
            F.expr("max(ended_at) AS last_end"),
            seconds_between("min(started_at)", "max(ended_at)")
            .cast("double")
            .alias("elapsed_seconds"),
            F.coalesce(model_seconds.cast("double"), F.lit(0.0)).alias("model_seconds"),
        )
    )


def aggregate_errors_by_parameter(runs: DataFrame) -> DataFrame:
    """Aggregate the RMSE of finished model runs by model, hyperparameter and value."""
    return (
        runs.withColumn("rmse", finite_or_null("run_metrics['rmse']"))
        .filter(
            "parent_run_id IS NOT NULL AND run_status = 'FINISHED' AND rmse IS NOT NULL"
        )
        .selectExpr(
            "*",
            "run_name AS model_name",
            "explode(run_params) AS (param_name, param_value)",
        )
        .filter("param_value IS NOT NULL")
        .groupBy("model_name", "param_name", "param_value")
        .agg(
            F.expr("count(*) AS n_runs"),
            F.expr("count(DISTINCT series_id) AS n_series"),
            F.expr("avg(rmse) AS mean_rmse"),
            F.expr("min(rmse) AS min_rmse"),
            F.expr("min(struct(rmse, run_id)).run_id AS best_run_id"),
        )
    )


def compute_error_drift(
    runs: DataFrame, degradation_factor: float, rmse_limit: float
) -> DataFrame:
    """Compare each finished session's best RMSE and best model with those of the series' previous session."""
    sessions = (
        runs.filter(FINISHED_SESSION)
        .select(
            "series_id",
            *RUN_START_ORDER,
            logged_rmse().alias("rmse"),
            F.expr("run_tags['best_model'] AS winner"),
        )
        .filter("rmse IS NOT NULL")
    )
    lags = {
        f"previous_{column}": (column, 1) for column in ("run_id", "rmse", "winner")
    }
    rmse = F.col("rmse")
    previous_rmse = F.col("previous_rmse")
    return (
        number_rows_by_key(sessions, "series_id", RUN_START_ORDER, lags)
        .filter("position > 0")
        .select(
            "run_id",
            "series_id",
            "rmse",
            "previous_run_id",
            "previous_rmse",
            (rmse - previous_rmse * degradation_factor > 1e-9).alias("worsened"),
            ((rmse > rmse_limit) & (previous_rmse <= rmse_limit)).alias(
                "crossed_limit"
            ),
            F.expr("(winner != previous_winner) IS TRUE AS winner_changed"),
        )
    )

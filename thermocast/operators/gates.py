"""Quality gates a model must pass before promotion to production. A gate fails if its metric is missing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.functions.metrics import logged_rmse, rmse
from thermocast.functions.numbers import is_within_limit
from thermocast.operators.registry import get_latest_versions, join_run_details
from thermocast.operators.scoring import score
from thermocast.operators.skew import join_skewed, get_latest_by_key, prevent_broadcast
from thermocast.operators.summaries import extract_best_rmse, get_latest_summaries


def _apply_gates(metrics: DataFrame, gates: dict[str, Column]) -> DataFrame:
    return metrics.withColumns(gates).withColumn("passed", F.expr(" AND ".join(gates)))


def get_latest_rmse(
    catalog: DataFrame,
    versions: DataFrame,
    runs: DataFrame,
    documents: DataFrame,
    registry_name: str,
) -> DataFrame:
    """Return each catalog series' latest model ``rmse`` from its registry run, falling back to the latest summary."""
    registered_versions = join_run_details(
        get_latest_versions(versions, registry_name),
        runs,
        logged_rmse().alias("run_rmse"),
    )
    source_expr = "CASE WHEN run_rmse IS NOT NULL THEN 'registry' WHEN best_rmse IS NOT NULL THEN 'summary' END"
    return (
        catalog.join(registered_versions, "series_id", "left")
        .join(extract_best_rmse(get_latest_summaries(documents)), "series_id", "left")
        .selectExpr(
            "series_id",
            "latest_version",
            "summary_id",
            "best_model_name",
            f"{source_expr} AS rmse_source",
            "coalesce(run_rmse, best_rmse) AS rmse",
        )
    )


def evaluate_gates(
    metrics: DataFrame, calls: DataFrame, rmse_limit: float, latency_limit_ms: float
) -> DataFrame:
    """Check each series' RMSE and the HTTP status and latency of its latest forecast probe in staging.

    ``passed`` requires all three gates to pass.
    """
    staging_calls = calls.filter("deployment = 'staging' AND route = '/forecast'")
    probes = get_latest_by_key(
        staging_calls,
        ["series_id"],
        ["called_at", "call_id"],
        ["http_status", "latency_ms"],
    )
    gates = {
        "rmse_ok": is_within_limit("rmse", rmse_limit),
        "smoke_ok": F.expr("http_status <=> 200"),
        "latency_ok": is_within_limit("latency_ms", latency_limit_ms),
    }
    return _apply_gates(metrics.join(probes, "series_id", "left"), gates)


def evaluate_smoke_test_gates(
    metrics: DataFrame,
    rmse_limit: float,
    elapsed_seconds: float,
    time_limit_seconds: float | None,
) -> DataFrame:
    """Check each model's ``rmse``, its ``smoke_ok`` result from a real forecast, and the job's elapsed time."""
    gates = {
        "rmse_ok": is_within_limit("rmse", rmse_limit),
        "smoke_ok": F.expr("smoke_ok IS TRUE"),
        "time_ok": F.lit(
            time_limit_seconds is None or elapsed_seconds <= time_limit_seconds
        ),
    }
    return _apply_gates(
        metrics.withColumn("elapsed_seconds", F.lit(elapsed_seconds)), gates
    )


def compare_champion_challenger(
    versions: DataFrame, run_models: DataFrame, test_rows: DataFrame
) -> DataFrame:
    """Score each series' live and candidate versions on the same test rows and compare their RMSE."""
    models = prevent_broadcast(
        run_models.drop("series_id").withColumn("is_traced", F.lit(True))
    )
    version_models = join_skewed(versions, models, ["run_id"], "left")
    metrics = (
        score(test_rows, version_models.filter("is_traced"), ["side"])
        .groupBy("series_id", "side")
        .agg(rmse().alias("rmse"))
    )
    aggregations = [
        F.expr(f"max({column}) FILTER (WHERE side = '{side}') AS {side}_{column}")
        for column in ("version", "rmse")
        for side in ("live", "candidate")
    ]
    verdict_expr = """CASE WHEN n_traced < 2 THEN 'untraceable' WHEN n_test = 0 THEN 'no_test_rows'
                      WHEN candidate_rmse < live_rmse - 1e-9 THEN 'better'
                      WHEN candidate_rmse > live_rmse + 1e-9 THEN 'worse' ELSE 'same' END AS verdict"""
    return (
        version_models.join(metrics, ["series_id", "side"], "left")
        .groupBy("series_id")
        .agg(F.count("is_traced").alias("n_traced"), *aggregations)
        .join(
            test_rows.groupBy("series_id").agg(F.count("*").alias("n_test")),
            "series_id",
            "left",
        )
        .fillna(0, ["n_test"])
        .selectExpr(
            "series_id",
            "live_version",
            "candidate_version",
            "n_test",
            "live_rmse",
            "candidate_rmse",
            verdict_expr,
        )
    )

"""Model registry versions and stages, keyed by series and registry name. Versions are compared numerically."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.dates import timestamp_literal
from thermocast.functions.metrics import logged_rmse
from thermocast.operators.ordering import number_rows_by_key, with_new_ids
from thermocast.operators.runs import FINISHED_SESSION, RUN_START_ORDER
from thermocast.operators.skew import join_skewed, get_latest_by_key, prevent_broadcast

_MODEL_KEY = ["series_id", "registry_name"]
_IS_PRODUCTION = "stage_name = 'Production'"


def with_version_number(
    versions: DataFrame, registry_name: str | None = None
) -> DataFrame:
    """Add a numeric ``version`` column, optionally filtering to an exact ``registry_name``."""
    if registry_name is not None:
        versions = versions.filter(F.col("registry_name") == registry_name)
    return versions.withColumn("version", F.expr("bigint(version_text)"))


def get_latest_versions(
    versions: DataFrame, registry_name: str | None = None
) -> DataFrame:
    """Return the latest version, its stage and run, the version count and the Production version per series and name."""
    return (
        with_version_number(versions, registry_name)
        .groupBy(*_MODEL_KEY)
        .agg(
            F.expr("max(version) AS latest_version"),
            F.expr("max_by(stage_name, version) AS stage_name"),
            F.expr("max_by(run_id, version) AS run_id"),
            F.expr("count(*) AS n_versions"),
            F.expr(
                f"max(version) FILTER (WHERE {_IS_PRODUCTION}) AS production_version"
            ),
        )
    )


def join_run_details(
    versions: DataFrame, runs: DataFrame, *run_columns: Column | str
) -> DataFrame:
    """Left join ``run_columns`` to each version on ``run_id``. They are null if the run is missing."""
    return join_skewed(
        versions,
        prevent_broadcast(runs.select("run_id", *run_columns)),
        ["run_id"],
        "left",
    )


def with_run_status(latest_versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``run_status`` to the output of :func:`get_latest_versions`."""
    return join_run_details(latest_versions, runs, "run_status").select(
        *_MODEL_KEY,
        "latest_version",
        "stage_name",
        "run_id",
        "run_status",
        "n_versions",
        "production_version",
    )


def get_current_promotions(
    versions: DataFrame, markers: DataFrame, registry_name: str
) -> DataFrame:
    """Return each series' latest Production ``version`` and ``run_id``, falling back to its marker's model and ``rmse``."""
    production_versions = get_latest_by_key(
        with_version_number(versions, registry_name).filter(_IS_PRODUCTION),
        ["series_id"],
        ["version"],
        ["run_id"],
    )
    fallback_markers = markers.select("series_id", "best_model_name", "rmse").join(
        production_versions, "series_id", "left_anti"
    )
    return production_versions.unionByName(fallback_markers, allowMissingColumns=True)


def resolve_promoted_models(
    promotions: DataFrame, run_models: DataFrame, other_models: DataFrame
) -> DataFrame:
    """Resolve :func:`get_current_promotions` to the exact models and their ``version``, never matching on name alone.

    Versions match on run ID. Markers have no run ID, so they match the latest model with the same name and test RMSE.
    """
    matched_by_run = prevent_broadcast(run_models).join(
        promotions.select("series_id", "run_id", "version"), ["series_id", "run_id"]
    )
    marker_keys = promotions.selectExpr(
        "series_id", "best_model_name AS model_name", "rmse AS test_rmse"
    )
    all_models = run_models.unionByName(other_models, allowMissingColumns=True)
    recency_rank = F.row_number().over(
        Window.partitionBy("series_id").orderBy(F.desc("session_id"), F.desc("run_id"))
    )
    matched_by_marker = (
        prevent_broadcast(all_models)
        .join(marker_keys, marker_keys.columns)
        .withColumn("age", recency_rank)
        .filter("age = 1")
        .drop("age")
    )
    return matched_by_run.unionByName(matched_by_marker, allowMissingColumns=True)


def get_champion_challenger_versions(
    versions: DataFrame, registry_name: str
) -> DataFrame:
    """Return one row per ``side``, with its version and run, for series whose Production and latest versions differ."""
    latest_version_sql = "max(struct(version, run_id))"
    return (
        with_version_number(versions, registry_name)
        .groupBy("series_id")
        .agg(
            F.expr(f"{latest_version_sql} FILTER (WHERE {_IS_PRODUCTION}) AS live"),
            F.expr(f"{latest_version_sql} AS candidate"),
        )
        .filter("live.version != candidate.version")
        .selectExpr(
            "series_id",
            "stack(2, 'live', live, 'candidate', candidate) AS (side, entry)",
        )
        .select("series_id", "side", "entry.*")
    )


def build_new_versions(
    runs: DataFrame, versions: DataFrame, registry_name: str, created_at: datetime
) -> DataFrame:
    """Build registry rows in stage ``None`` for the best model of each finished session not yet registered."""
    existing_versions = with_version_number(versions, registry_name)
    unregistered_runs = (
        runs.filter(FINISHED_SESSION)
        .selectExpr(
            "series_id", *RUN_START_ORDER, "run_tags['best_model'] AS model_name"
        )
        .filter("model_name != ''")
        .join(existing_versions.select("run_id").distinct(), "run_id", "left_anti")
    )
    max_versions = existing_versions.groupBy("series_id").agg(
        F.max("version").alias("highest")
    )
    numbered_runs = join_skewed(
        number_rows_by_key(unregistered_runs, "series_id", RUN_START_ORDER),
        max_versions,
        ["series_id"],
        "left",
    )
    new_versions = numbered_runs.select(
        "series_id",
        F.lit(registry_name).alias("registry_name"),
        F.expr("string(coalesce(highest, 0) + position + 1) AS version_text"),
        "run_id",
        F.lit("None").alias("stage_name"),
        timestamp_literal(created_at).alias("created_at"),
        "model_name",
    )
    return with_new_ids(new_versions, "version_id", versions, ["run_id"])


def compute_stage_transitions(
    versions: DataFrame,
    registry_name: str,
    target_versions: DataFrame,
    version_column: str,
) -> DataFrame:
    """Return the updated registry rows that make each series' target version its only Production version."""
    targets = target_versions.select(
        "series_id", F.col(version_column).alias("chosen_version")
    )
    new_stage_sql = f"CASE WHEN version = chosen_version THEN 'Production' WHEN {_IS_PRODUCTION} THEN 'Archived' END"
    return (
        join_skewed(
            with_version_number(versions, registry_name), targets, ["series_id"]
        )
        .filter(f"{new_stage_sql} != stage_name")
        .withColumn("stage_name", F.expr(new_stage_sql))
    )


def find_rollback_targets(
    versions: DataFrame, registry_name: str, released_at: datetime | str
) -> DataFrame:
    """Find the earlier promoted version to restore where the Production version was created at or after ``released_at``."""
    promoted_versions = (
        with_version_number(versions, registry_name)
        .filter("stage_name IN ('Production', 'Archived')")
        .withColumn("in_release", F.col("created_at") >= timestamp_literal(released_at))
    )
    production_versions = get_latest_by_key(
        promoted_versions.filter(_IS_PRODUCTION),
        ["series_id"],
        ["version"],
        ["in_release"],
    )
    versions_to_roll_back = production_versions.filter("in_release").selectExpr(
        "series_id", "version AS from_version"
    )
    restorable_version_sql = (
        "if(version < from_version AND NOT in_release, version, NULL)"
    )
    return (
        join_skewed(promoted_versions, versions_to_roll_back, ["series_id"])
        .groupBy("series_id", "from_version")
        .agg(
            F.expr(f"max({restorable_version_sql}) AS to_version"),
            F.expr(f"max_by(run_id, {restorable_version_sql}) AS to_run_id"),
        )
        .withColumn("rolled_back", F.expr("to_version IS NOT NULL"))
    )


def audit_production_versions(
    versions: DataFrame, runs: DataFrame, rmse_limit: float
) -> DataFrame:
    """Return one row per Production version and finding: superseded, missing run, missing RMSE or RMSE over the limit."""
    production_versions = with_version_number(versions).filter(_IS_PRODUCTION)
    max_versions = production_versions.groupBy(*_MODEL_KEY).agg(
        F.max("version").alias("highest")
    )
    run_columns = F.lit(True).alias("has_run"), logged_rmse().alias("rmse")
    findings_sql = f"""array(if(version < highest, 'superseded', NULL),
                         CASE WHEN has_run IS NULL THEN 'missing_run' WHEN rmse IS NULL THEN 'no_rmse'
                              WHEN rmse > {float(rmse_limit)!r}D THEN 'over_limit' END)"""
    return (
        join_run_details(
            join_skewed(production_versions, max_versions, _MODEL_KEY),
            runs,
            *run_columns,
        )
        .selectExpr(
            "version_id",
            f"explode({findings_sql}) AS finding",
            *_MODEL_KEY,
            "version_text",
            "rmse",
        )
        .filter("finding IS NOT NULL")
    )

"""Jobs for model registration, quality gates, promotion and rollback.

Jobs that modify the registry use its copy in the model store (``out_dir``), which is
initialised from the ``model_versions`` input on first use. Each change is a single write.
"""

import logging
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.functions.dates import timestamp_literal, utc_now
from thermocast.operators import forecasting, gates, registry, scoring
from thermocast.operators.features import build_modelling_rows
from thermocast.operators.skew import prevent_broadcast
from thermocast.plans.reading import read_history, read_run_models
from thermocast.plans.sessions import resumable_session
from thermocast.settings import (
    CLASSIC_MODELS,
    LATENCY_LIMIT_MS,
    REGISTRY_NAME,
    RMSE_LIMIT,
)
from thermocast.sources.inputs import (
    Source,
    get_data_folder,
    read_input,
    read_optional_input,
    get_supplied_table,
)
from thermocast.sources.model_store import ModelStore
from thermocast.sources.store import save
from thermocast.sources.workspace import materialize

logger = logging.getLogger(__name__)


class GatesFailed(RuntimeError):
    """Raised if any series fails a quality gate, after verdicts and any promotions have been written."""


def _report_failures(verdicts: DataFrame, path: str, strict: bool) -> None:
    """If any series failed a gate, log a warning with the count, or raise ``GatesFailed`` if ``strict``."""
    if n_failed := verdicts.filter("NOT passed").count():
        message = f"{n_failed} series failed a quality gate; see {path}"
        if strict:
            raise GatesFailed(message)
        logger.warning(message)


def _with_promotion_time(df: DataFrame, timestamp: Column) -> DataFrame:
    """Add ``promoted_at`` as an ISO 8601 UTC string, the format used in marker files."""
    return df.withColumn(
        "promoted_at", F.regexp_replace(timestamp.cast("string"), " (.*)", "T$1Z")
    )


def _open_model_store(
    spark: SparkSession, source: Source, out_dir: str | None
) -> ModelStore:
    """Open the store in ``out_dir``, initialising a missing registry from the source's versions if available."""
    store = ModelStore(spark, out_dir)
    has_versions = (
        get_data_folder(source)
        or get_supplied_table(source, "model_versions") is not None
    )
    if has_versions and not store.registry.exists():
        versions = read_input(spark, source, "model_versions")
        store.registry.overwrite(
            versions.withColumn("model_name", F.expr("string(NULL)"))
        )
    return store


def _run_gates(
    store: ModelStore,
    source: Source,
    registry_name: str,
    rmse_limit: float,
    latency_limit_ms: float,
) -> DataFrame:
    """Evaluate the gates for every catalogued series, then save and return the verdicts with their metrics.

    The store's registry and runs take precedence because they are newer than the source's.
    """
    spark = store.spark
    versions = (
        store.registry.read()
        if store.registry.exists()
        else read_input(spark, source, "model_versions")
    )
    runs = read_input(spark, source, "training_runs")
    if store.runs.exists():
        runs = runs.join(
            prevent_broadcast(store.runs.read()), "run_id", "left_anti"
        ).unionByName(store.runs.read())
    catalog = read_input(spark, source, "series_catalog")
    latest_rmse = gates.get_latest_rmse(
        catalog,
        versions,
        runs,
        read_input(spark, source, "summary_docs"),
        registry_name,
    )
    verdicts = gates.evaluate_gates(
        latest_rmse,
        read_input(spark, source, "service_calls"),
        rmse_limit,
        latency_limit_ms,
    )
    return save(verdicts, store.path("gate_verdicts"))


def quality_gate_verdicts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    registry_name: str = REGISTRY_NAME,
    rmse_limit: float = RMSE_LIMIT,
    latency_limit_ms: float = LATENCY_LIMIT_MS,
    strict: bool = False,
) -> DataFrame:
    """Evaluate each series' latest model against the RMSE, smoke test and latency gates.

    The RMSE comes from the latest version's run, falling back to the latest summary. The other two
    gates use the latest forecast call in staging. A gate fails if its input is missing. Writes
    ``gate_verdicts``. Failures log a warning with the number of failed series or, with ``strict``, raise
    ``GatesFailed``, which the CLI maps to exit status 1.
    """
    store = ModelStore(spark, out_dir)
    verdicts = _run_gates(store, source, registry_name, rmse_limit, latency_limit_ms)
    _report_failures(verdicts, store.path("gate_verdicts"), strict)
    return verdicts.select(
        "series_id",
        "rmse_source",
        "rmse",
        "rmse_ok",
        "smoke_ok",
        "latency_ok",
        "passed",
    )


def promote_model_versions(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    registry_name: str = REGISTRY_NAME,
    rmse_limit: float = RMSE_LIMIT,
    latency_limit_ms: float = LATENCY_LIMIT_MS,
    strict: bool = False,
) -> DataFrame:
    """Promote each latest version that passes the gates to Production and archive the versions it replaces.

    Returns the full registry with each version's old and new stage. With ``strict``, raises
    ``GatesFailed`` after promotion if any series failed a gate.
    """
    store = _open_model_store(spark, source, out_dir)
    registry_snapshot = store.registry.read()
    verdicts = _run_gates(store, source, registry_name, rmse_limit, latency_limit_ms)
    passing_series = verdicts.filter("passed AND rmse_source = 'registry'")
    transitions = store.registry.upsert(
        registry.compute_stage_transitions(
            registry_snapshot, registry_name, passing_series, "latest_version"
        )
    )
    _report_failures(verdicts, store.path("gate_verdicts"), strict)
    return registry_snapshot.join(
        transitions.selectExpr("version_id", "stage_name AS changed_to"),
        "version_id",
        "left",
    ).selectExpr(
        "version_id",
        "series_id",
        "registry_name",
        "version_text",
        "stage_name AS old_stage",
        "coalesce(changed_to, stage_name) AS new_stage",
    )


def write_production_markers(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    registry_name: str = REGISTRY_NAME,
    rmse_limit: float = RMSE_LIMIT,
    latency_limit_ms: float = LATENCY_LIMIT_MS,
    strict: bool = False,
) -> DataFrame:
    """Write a JSON production marker for each series that passed the gates using its summary's RMSE.

    Markers are upserted into ``markers`` by series and record the UTC time of the run. With
    ``strict``, raises ``GatesFailed`` after the write if any series failed a gate.
    """
    store = ModelStore(spark, out_dir)
    verdicts = _run_gates(store, source, registry_name, rmse_limit, latency_limit_ms)
    passing_series = verdicts.filter("passed AND rmse_source = 'summary'")
    markers = store.markers.upsert(
        _with_promotion_time(passing_series, timestamp_literal(utc_now()))
    )
    _report_failures(verdicts, store.path("gate_verdicts"), strict)
    return markers.drop("promoted_at")


def gate_model_store(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    rmse_limit: float = RMSE_LIMIT,
    time_limit_seconds: float | None = None,
    strict: bool = False,
) -> DataFrame:
    """Promote each series' best saved model if it passes the gates, without using the registry.

    Checks the RMSE, the optional time limit and a smoke test, which runs a five-month forecast that must be
    finite. Writes ``store_verdicts`` and ``markers``. Markers are initialised from the source, and a failing
    series keeps its existing marker. With ``strict``, raises ``GatesFailed`` afterwards if any series failed.
    """
    store = ModelStore(spark, out_dir)
    null_summary_id = {"summary_id": F.lit(None).cast("bigint")}
    source_markers = read_optional_input(spark, source, "production_markers")
    store.markers.create_if_absent(
        _with_promotion_time(
            source_markers.withColumns(null_summary_id), F.col("promoted_at")
        )
    )

    start_time = time.monotonic()
    best_models = scoring.select_best_models(read_input(spark, source, "saved_models"))
    smoke_results = forecasting.smoke_test(
        best_models, forecasting.compute_origins(read_history(spark, source))
    )
    last_forecast_expr = "if(smoke_ok, element_at(path, -1), NULL) AS probe_forecast"
    smoke_summary = materialize(
        smoke_results.selectExpr("series_id", "smoke_ok", last_forecast_expr)
    )
    gate_inputs = (
        best_models.selectExpr("series_id", "model_name", "test_rmse AS rmse")
        .join(store.markers.read().select("series_id"), "series_id", "full")
        .join(smoke_summary, "series_id", "left")
    )
    gate_results = gates.evaluate_smoke_test_gates(
        gate_inputs, rmse_limit, time.monotonic() - start_time, time_limit_seconds
    )
    verdicts = save(gate_results, store.path("store_verdicts"))

    passing_series = verdicts.filter("passed").withColumns(
        null_summary_id | {"best_model_name": F.col("model_name")}
    )
    store.markers.upsert(
        _with_promotion_time(passing_series, timestamp_literal(utc_now()))
    )
    _report_failures(verdicts, store.path("store_verdicts"), strict)
    production_exprs = (
        "series_id",
        "best_model_name AS production_model",
        "rmse AS production_rmse",
    )
    report = verdicts.select(
        "series_id",
        "model_name",
        "rmse",
        "rmse_ok",
        "smoke_ok",
        "probe_forecast",
        "passed",
    )
    return report.join(
        store.markers.read().selectExpr(*production_exprs), "series_id", "left"
    )


def compare_candidate_with_production(
    spark: SparkSession, source: Source, *, registry_name: str = REGISTRY_NAME
) -> DataFrame:
    """Compare each series' latest version with its Production version on the current test set, without refitting.

    ``verdict`` is ``untraceable`` if either run has no saved model and ``no_test_rows`` if the test set is empty.
    Otherwise it rates the candidate as ``better``, ``worse`` or ``same``. Logged error metrics are not used.
    """
    version_pairs = materialize(
        registry.get_champion_challenger_versions(
            read_input(spark, source, "model_versions"), registry_name
        )
    )
    months = read_history(spark, source).join(version_pairs, "series_id", "left_semi")
    test_rows = materialize(build_modelling_rows(months).filter("NOT is_train"))
    return gates.compare_champion_challenger(
        version_pairs, read_run_models(spark, source), test_rows
    )


def register_best_models(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    registry_name: str = REGISTRY_NAME,
) -> DataFrame:
    """Register the best model of each finished, unregistered run as its series' next version.

    New versions start in stage ``None`` and are numbered in order of run start time.
    """
    registry_table = _open_model_store(spark, source, out_dir).registry
    runs = read_input(spark, source, "training_runs")
    new_versions = registry_table.upsert(
        registry.build_new_versions(
            runs, registry_table.read(), registry_name, utc_now()
        )
    )
    return new_versions.selectExpr(
        "run_id",
        "series_id",
        "model_name AS best_model",
        "bigint(version_text) AS new_version",
    )


def rollback_production_versions(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    released_at: str,
    registry_name: str = REGISTRY_NAME,
) -> DataFrame:
    """Roll back Production versions created since ``released_at`` to each series' previously promoted version.

    A series with no rollback target is reported and left unchanged.
    """
    registry_table = _open_model_store(spark, source, out_dir).registry
    registry_snapshot = registry_table.read()
    rollback_targets = registry.find_rollback_targets(
        registry_snapshot, registry_name, released_at
    )
    registry_table.upsert(
        registry.compute_stage_transitions(
            registry_snapshot,
            registry_name,
            rollback_targets.filter("rolled_back"),
            "to_version",
        )
    )
    return rollback_targets


def rehearse_rollback(
    spark: SparkSession, source: Source, *, released_at: str = "2026-01-10"
) -> DataFrame:
    """Dry-run ``rollback_production_versions`` against a temporary copy of the registry."""
    return rollback_production_versions(spark, source, released_at=released_at)


def latest_model_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest version of each registered model, with its stage and run status.

    Versions are compared numerically, so 10 is newer than 9.
    """
    latest_versions = registry.get_latest_versions(
        read_input(spark, source, "model_versions")
    )
    return registry.with_run_status(
        latest_versions, read_input(spark, source, "training_runs")
    )


def registry_audit(
    spark: SparkSession, source: Source, *, rmse_limit: float = RMSE_LIMIT
) -> DataFrame:
    """Find Production versions that are superseded, have no run or RMSE, or exceed the RMSE limit.

    ``finding`` is ``superseded``, ``missing_run``, ``no_rmse`` or ``over_limit``.
    """
    versions = read_input(spark, source, "model_versions")
    return registry.audit_production_versions(
        versions, read_input(spark, source, "training_runs"), rmse_limit
    )


def nightly_train_and_promote(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    session_id: str | None = None,
    candidates: Sequence[str] = CLASSIC_MODELS,
    share_trees: bool = False,
    registry_name: str = REGISTRY_NAME,
    rmse_limit: float = RMSE_LIMIT,
    time_limit_seconds: float | None = None,
    strict: bool = False,
) -> DataFrame:
    """Retrain every series from its files, register the best models and promote those that pass the gates.

    Writes the RMSE, smoke test and time limit verdicts to ``session_verdicts``. Promotion runs last,
    so an earlier failure leaves production unchanged, and rerunning the command resumes the session.
    With ``strict``, raises ``GatesFailed`` after promotion if any series failed a gate.
    """
    store = _open_model_store(spark, source, out_dir)
    with resumable_session(
        store, "nightly_train_and_promote", candidates, session_id, share_trees
    ) as session:
        training_result = session.train_on_files(
            read_input(spark, source, "data_files"), registry_name
        )

        smoke_results = forecasting.smoke_test(
            scoring.select_best_models(training_result.models),
            forecasting.compute_origins(training_result.frames),
        )
        best_models = smoke_results.selectExpr(
            "series_id",
            "model_name AS best_model_name",
            "test_rmse AS rmse",
            "smoke_ok",
        )
        versions = training_result.versions.selectExpr(
            "series_id", "bigint(version_text) AS new_version"
        )
        gate_inputs = versions.join(best_models, "series_id")
        gate_results = gates.evaluate_smoke_test_gates(
            gate_inputs, rmse_limit, session.elapsed_seconds(), time_limit_seconds
        )
        verdicts = save(gate_results, store.path("session_verdicts"), session.id)

        transitions = registry.compute_stage_transitions(
            store.registry.read(),
            registry_name,
            verdicts.filter("passed"),
            "new_version",
        )
        store.registry.upsert(transitions, f"{session.id}-promoted")
    _report_failures(verdicts, store.path("session_verdicts"), strict)
    return (
        training_result.intake.join(verdicts, "series_id", "left")
        .join(
            registry.get_latest_versions(store.registry.read(), registry_name),
            "series_id",
            "left",
        )
        .selectExpr(
            "series_id",
            "n_rows",
            "rejection IS NULL AS trained",
            "best_model_name",
            "rmse",
            "new_version",
            "smoke_ok",
            "passed IS TRUE AS promoted",
            "production_version",
        )
    )

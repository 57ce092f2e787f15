"""Compare batch job output with independent reference SQL, on edge cases and on realistic data."""

import pytest

from tests.support import assert_matches_sql
from thermocast.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    observations,
    observations_sql,
    release,
    release_sql,
    summaries,
    summaries_sql,
    tracking,
    tracking_sql,
)

EXPECTED_SQL = {
    ingestion.ingest_temperature_files: ingestion_sql.TEMPERATURE_MONTHS,
    ingestion.ingest_co2_files: ingestion_sql.CO2_MONTHS,
    ingestion.validate_input_files: ingestion_sql.FILE_VERDICTS,
    ingestion.build_frame_from_files: ingestion_sql.FRAME_FROM_FILES,
    ingestion.unpivot_temperature_matrix: ingestion_sql.UNPIVOTED_MATRIX,
    ingestion.build_frame_from_tables: ingestion_sql.FRAME_FROM_TABLES,
    ingestion.clean_co2_monthly: ingestion_sql.CO2_VERDICTS,
    ingestion.join_loss_audit: ingestion_sql.JOIN_LOSSES,
    ingestion.temperature_release_diff: ingestion_sql.RELEASE_CHANGES,
    observations.rehearse_observation_merge: observations_sql.MERGED_MONTHS,
    observations.dataset_summary: observations_sql.DATASET_SUMMARY,
    observations.history_preview: observations_sql.FIRST_MONTHS,
    observations.history_gaps: observations_sql.GAPS,
    observations.stale_models: observations_sql.STALE_MODELS,
    observations.training_data_as_of_versions: observations_sql.HISTORY_AS_OF_VERSIONS,
    features.lag_features: features_sql.LAG_FEATURES,
    features.calendar_lag_features: features_sql.CALENDAR_LAGS,
    features.chronological_split: features_sql.CHRONOLOGICAL_SPLIT,
    features.training_readiness: features_sql.READINESS,
    features.standardize_features: features_sql.STANDARD_SCORES,
    features.long_series_lags_split: features_sql.LONG_SERIES_LAGS,
    evaluation.prediction_metrics: evaluation_sql.PREDICTION_METRICS,
    evaluation.select_best_models: evaluation_sql.BEST_MODELS,
    evaluation.model_win_rates: evaluation_sql.WIN_RATES,
    evaluation.prediction_comparison_wide: evaluation_sql.COMPARISON_WIDE,
    evaluation.prediction_comparison_long: evaluation_sql.COMPARISON_LONG,
    summaries.parse_summary_documents: summaries_sql.DOCUMENT_VERDICTS,
    summaries.model_leaderboard: summaries_sql.LEADERBOARD,
    summaries.status_report: summaries_sql.STATUS,
    tracking.log_training_runs: tracking_sql.LOGGED_METRICS,
    tracking.training_session_overview: tracking_sql.SESSION_OVERVIEW,
    tracking.run_parameter_comparison: tracking_sql.ERRORS_BY_PARAMETER,
    tracking.metric_drift_report: tracking_sql.ERROR_DRIFT,
    release.quality_gate_verdicts: release_sql.GATE_VERDICTS,
    release.promote_model_versions: release_sql.PROMOTED_REGISTRY,
    release.write_production_markers: release_sql.PRODUCTION_MARKERS,
    release.register_best_models: release_sql.NEW_VERSIONS,
    release.rehearse_rollback: release_sql.ROLLBACKS,
    release.latest_model_versions: release_sql.LATEST_VERSIONS,
    release.registry_audit: release_sql.AUDIT_FINDINGS,
    monitoring.service_request_metrics: monitoring_sql.REQUEST_METRICS,
}


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), EXPECTED_SQL[job], data_dir)

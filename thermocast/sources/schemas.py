"""Schemas for the input tables and saved models. Timestamps are timezone-naive UTC."""

from thermocast.settings import MONTH_NAMES

MONTH_COLUMNS = tuple(f"m_{name.lower()}" for name in MONTH_NAMES)

# Each tree is an array of nodes with the root first. A node with a null feature is a leaf; a split
# node branches to index `lo` if the feature value is at most `threshold`, otherwise to `hi`.
TREES_TYPE = "ARRAY<ARRAY<STRUCT<feature: INT, threshold: DOUBLE, lo: INT, hi: INT, leaf: DOUBLE>>>"

# Binary tree encoding written by training, nine bytes per node: the feature index as a signed byte (-1 for
# a leaf) and the threshold or leaf value as a little-endian double. Nodes are in breadth-first order. All
# roots come first, and the k-th pair after them holds the `lo` and `hi` children of the k-th split.
PACKED_TREES_TYPE = "STRUCT<features: BINARY, values: BINARY>"

# A network's flattened parameters, with the training statistics used to standardise its inputs.
NETWORK_TYPE = "STRUCT<architecture: STRING, means: ARRAY<DOUBLE>, scales: ARRAY<DOUBLE>, parameters: ARRAY<DOUBLE>>"

# Network format logged by external systems: one entry per layer, with each kernel as an array of rows.
_LOGGED_NETWORK_SCHEMA = """input_means ARRAY<DOUBLE>, input_deviations ARRAY<DOUBLE>,
    layers ARRAY<STRUCT<kernel: ARRAY<ARRAY<DOUBLE>>, bias: ARRAY<DOUBLE>>>"""

# A newly fitted model, with its predictions for the months it was scored on.
FITTED_MODEL_SCHEMA = f"""
    series_id BIGINT, model_name STRING, test_rmse DOUBLE, noise_scale DOUBLE,
    intercept DOUBLE, weights ARRAY<DOUBLE>, packed_trees {PACKED_TREES_TYPE}, network {NETWORK_TYPE},
    n_train BIGINT, n_test BIGINT, epochs_trained INT, has_shared_trees BOOLEAN,
    scored ARRAY<STRUCT<month_start: DATE, is_train: BOOLEAN, actual: DOUBLE, prediction: DOUBLE>>"""

SUMMARY_DOCUMENT_SCHEMA = """STRUCT<
    summary: STRUCT<rows: BIGINT, start_date: STRING, end_date: STRING, temperature_mean: DOUBLE, co2_mean: DOUBLE>,
    metrics: MAP<STRING, STRUCT<rmse: DOUBLE, mae: DOUBLE, r2: DOUBLE>>,
    best_model_name: STRING, available_models: ARRAY<STRING>, noise_scale: DOUBLE>"""

INPUT_SCHEMAS = {
    "series_catalog": "series_id BIGINT, series_name STRING, region_name STRING, site_id BIGINT",
    "data_files": "file_id BIGINT, series_id BIGINT, file_path STRING, received_at TIMESTAMP_NTZ, file_text STRING",
    "temp_matrix": "row_id BIGINT, series_id BIGINT, obs_year INT, "
    + ", ".join(f"{column} STRING" for column in MONTH_COLUMNS),
    "co2_monthly": "row_id BIGINT, site_id BIGINT, obs_year INT, obs_month INT, average DOUBLE",
    "observations": """
        obs_id BIGINT, series_id BIGINT, month_start DATE, anomaly DOUBLE, co2 DOUBLE, received_at TIMESTAMP_NTZ""",
    "saved_models": f"""
        model_id BIGINT, series_id BIGINT, model_name STRING, saved_at TIMESTAMP_NTZ, test_rmse DOUBLE,
        noise_scale DOUBLE, intercept DOUBLE, weights ARRAY<DOUBLE>, trees {TREES_TYPE}""",
    "saved_networks": f"network_id BIGINT, series_id BIGINT, model_name STRING, {_LOGGED_NETWORK_SCHEMA}",
    "run_models": f"""
        run_id BIGINT, series_id BIGINT, session_id STRING, model_name STRING, test_rmse DOUBLE, noise_scale DOUBLE,
        intercept DOUBLE, weights ARRAY<DOUBLE>, trees {TREES_TYPE}, {_LOGGED_NETWORK_SCHEMA}""",
    "production_markers": "series_id BIGINT, best_model_name STRING, rmse DOUBLE, promoted_at TIMESTAMP_NTZ",
    "forecast_responses": "series_id BIGINT, response_json STRING",
    "test_predictions": """
        series_id BIGINT, session_id STRING, model_name STRING, month_start DATE, actual DOUBLE, prediction DOUBLE""",
    "training_runs": """
        run_id BIGINT, parent_run_id BIGINT, series_id BIGINT, run_name STRING, run_status STRING,
        started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ,
        run_params MAP<STRING, STRING>, run_metrics MAP<STRING, DOUBLE>, run_tags MAP<STRING, STRING>""",
    "model_versions": """
        version_id BIGINT, series_id BIGINT, registry_name STRING, version_text STRING, run_id BIGINT,
        stage_name STRING, created_at TIMESTAMP_NTZ""",
    "summary_docs": "summary_id BIGINT, series_id BIGINT, written_at TIMESTAMP_NTZ, summary_json STRING",
    "forecast_requests": """
        request_id BIGINT, series_id BIGINT, requested_at TIMESTAMP_NTZ, months_ahead INT, model_name STRING""",
    "service_calls": """
        call_id BIGINT, series_id BIGINT, called_at TIMESTAMP_NTZ, deployment STRING, route STRING,
        http_status INT, latency_ms DOUBLE""",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, value DOUBLE",
}

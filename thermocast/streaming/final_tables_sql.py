"""DuckDB SQL for the expected final output of the streaming jobs."""

from thermocast.plans.evaluation_sql import SCORES_CTE
from thermocast.plans.ingestion_sql import PARSED_FILES_CTE
from thermocast.plans.observations_sql import DATASET_SUMMARY, HISTORY_CTE
from thermocast.plans.summaries_sql import DOCUMENTS_CTE

LIVE_FRAME = (
    f"WITH {PARSED_FILES_CTE} SELECT * EXCLUDE (obs_year, obs_month) FROM file_frame"
)

CURRENT_MONTHS = f"""WITH {HISTORY_CTE},
arrivals AS (
    SELECT series_id, month_start, min(received_at) AS first_received_at, count(DISTINCT obs_id) > 1 AS is_revised
    FROM observations GROUP BY series_id, month_start)
SELECT series_id, month_start, obs_id, if(isfinite(anomaly), anomaly, NULL) AS anomaly,
       if(isfinite(co2), co2, NULL) AS co2, received_at, first_received_at, is_revised
FROM current_months JOIN arrivals USING (series_id, month_start)"""

LIVE_SUMMARY = f"""
SELECT * FROM ({DATASET_SUMMARY})
JOIN (SELECT series_id, max(received_at) AS last_received_at FROM observations GROUP BY series_id) USING (series_id)"""

SESSION_ERRORS = f"""WITH {SCORES_CTE}
SELECT session_id, model_name, count(error) AS n_rows, count(*) - count(error) AS n_unusable,
       sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, avg(error) AS bias
FROM (SELECT *, actual - prediction AS error FROM tested) GROUP BY session_id, model_name"""

LIVE_MARKERS = f"""WITH {DOCUMENTS_CTE},
gated AS (SELECT *, coalesce(best_rmse <= 0.5, false) AS passed FROM judged),
live AS (SELECT * FROM gated WHERE passed QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY age) = 1)
SELECT series_id, summary_id, best_model_name, best_rmse AS rmse, n_passed, n_failed, latest_passed
FROM (SELECT series_id, count(*) FILTER (passed) AS n_passed, count(*) FILTER (NOT passed) AS n_failed,
             bool_or(passed AND age = 1) AS latest_passed
      FROM gated GROUP BY series_id)
LEFT JOIN live USING (series_id)"""

SERVICE_HOURS = """
SELECT *, n_errors * 20 > n_calls AS error_alert,
       coalesce(route = '/forecast', false) AND n_slow * 20 > n_calls AS latency_alert
FROM (SELECT date_trunc('hour', called_at) AS hour_start, deployment, route, count(*) AS n_calls,
             count(*) FILTER (coalesce(http_status, 500) >= 500) AS n_errors,
             count(*) FILTER (isfinite(latency_ms) AND latency_ms > 500) AS n_slow,
             avg(latency_ms) FILTER (isfinite(latency_ms)) AS mean_latency_ms
      FROM (SELECT DISTINCT * FROM service_calls) GROUP BY 1, 2, 3)"""

"""DuckDB reference queries for the registry and quality gate jobs."""

from thermocast.plans.summaries_sql import DOCUMENTS_CTE
from thermocast.plans.tracking_sql import RUNS_CTE

_VERSIONS_CTE = """
versions AS (
    SELECT *, version_text::BIGINT AS number,
           row_number() OVER (PARTITION BY series_id, registry_name ORDER BY version_text::BIGINT DESC) AS age
    FROM model_versions),
own_versions AS (SELECT * FROM versions WHERE registry_name = 'anomaly_model')"""

_GATES_CTE = f"""{_VERSIONS_CTE}, {RUNS_CTE}, {DOCUMENTS_CTE},
probes AS (
    SELECT * FROM service_calls WHERE deployment = 'staging' AND route = '/forecast'
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY called_at DESC, call_id DESC) = 1),
checks AS (
    SELECT s.series_id, d.summary_id, d.best_model_name,
           CASE WHEN r.rmse IS NOT NULL THEN 'registry' WHEN d.verdict = 'ok' THEN 'summary' END AS rmse_source,
           coalesce(r.rmse, d.best_rmse) AS rmse, coalesce(coalesce(r.rmse, d.best_rmse) <= 0.5, false) AS rmse_ok,
           coalesce(http_status = 200, false) AS smoke_ok,
           coalesce(isfinite(latency_ms) AND latency_ms <= 500, false) AS latency_ok
    FROM series_catalog s LEFT JOIN own_versions v ON v.series_id = s.series_id AND v.age = 1
    LEFT JOIN runs r ON r.run_id = v.run_id LEFT JOIN judged d ON d.series_id = s.series_id AND d.age = 1
    LEFT JOIN probes p ON p.series_id = s.series_id),
gates AS (SELECT *, rmse_ok AND smoke_ok AND latency_ok AS passed FROM checks)"""

GATE_VERDICTS = (
    f"WITH {_GATES_CTE} SELECT * EXCLUDE (summary_id, best_model_name) FROM gates"
)

PRODUCTION_MARKERS = f"""WITH {_GATES_CTE}
SELECT series_id, summary_id, best_model_name, rmse FROM gates WHERE passed AND rmse_source = 'summary'"""

PROMOTED_REGISTRY = f"""WITH {_GATES_CTE}
SELECT version_id, series_id, registry_name, version_text, stage_name AS old_stage,
       CASE WHEN (passed AND rmse_source = 'registry' AND registry_name = 'anomaly_model') IS NOT TRUE THEN stage_name
            WHEN age = 1 THEN 'Production' WHEN stage_name = 'Production' THEN 'Archived'
            ELSE stage_name END AS new_stage
FROM versions LEFT JOIN gates USING (series_id)"""

NEW_VERSIONS = f"""WITH {_VERSIONS_CTE}
SELECT run_id, series_id, run_tags['best_model'] AS best_model,
       row_number() OVER (PARTITION BY series_id ORDER BY started_at, run_id)
       + coalesce((SELECT max(number) FROM own_versions v WHERE v.series_id = r.series_id), 0) AS new_version
FROM training_runs r
WHERE parent_run_id IS NULL AND run_status = 'FINISHED' AND run_tags['best_model'] != ''
  AND NOT EXISTS (SELECT 1 FROM own_versions v WHERE v.run_id = r.run_id)"""

ROLLBACKS = f"""WITH {_VERSIONS_CTE},
live AS (
    SELECT * FROM own_versions WHERE stage_name = 'Production'
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY number DESC) = 1)
SELECT live.series_id, live.number AS from_version, v.number AS to_version, v.run_id AS to_run_id,
       v.number IS NOT NULL AS rolled_back
FROM live LEFT JOIN own_versions v ON v.series_id = live.series_id AND v.number < live.number
     AND v.created_at < TIMESTAMP '2026-01-10' AND v.stage_name IN ('Archived', 'Production')
WHERE live.created_at >= TIMESTAMP '2026-01-10'
QUALIFY row_number() OVER (PARTITION BY live.series_id ORDER BY v.number DESC) = 1"""

LATEST_VERSIONS = f"""WITH {_VERSIONS_CTE},
totals AS (
    SELECT series_id, registry_name, count(*) AS n_versions,
           max(number) FILTER (stage_name = 'Production') AS production_version
    FROM versions GROUP BY series_id, registry_name)
SELECT v.series_id, registry_name, number AS latest_version, stage_name, v.run_id, run_status,
       n_versions, production_version
FROM versions v JOIN totals USING (series_id, registry_name) LEFT JOIN training_runs r ON r.run_id = v.run_id
WHERE age = 1"""

AUDIT_FINDINGS = f"""WITH {_VERSIONS_CTE}, {RUNS_CTE},
live AS (
    SELECT v.*, r.run_id IS NULL AS is_lost, r.rmse,
           max(number) OVER (PARTITION BY v.series_id, registry_name) AS highest
    FROM versions v LEFT JOIN runs r ON r.run_id = v.run_id WHERE stage_name = 'Production'),
findings AS (
    SELECT *, 'superseded' AS finding FROM live WHERE number < highest
    UNION ALL SELECT *, 'missing_run' FROM live WHERE is_lost
    UNION ALL SELECT *, 'no_rmse' FROM live WHERE NOT is_lost AND rmse IS NULL
    UNION ALL SELECT *, 'over_limit' FROM live WHERE rmse > 0.5)
SELECT version_id, finding, series_id, registry_name, version_text, rmse FROM findings"""

"""DuckDB SQL queries for the run log and its reports."""

from thermocast.plans.evaluation_sql import SCORES_CTE

RUNS_CTE = """
runs AS (
    SELECT *, list_filter([run_metrics['RMSE'], run_metrics['rmse'], run_metrics['best_rmse']],
                          lambda metric: isfinite(metric))[1] AS rmse
    FROM training_runs)"""

LOGGED_METRICS = f"""WITH {SCORES_CTE},
metrics AS (SELECT *, unnest(['rmse', 'mae', 'r2']) AS metric_name, unnest([rmse, mae, r2]) AS metric_value FROM ranked)
SELECT series_id, session_id, false AS is_parent, model_name AS run_name, metric_name, metric_value,
       if(model_name IN ('ANN', 'CNN', 'GCN'), 'neural', 'classic') AS model_family, NULL::VARCHAR AS best_model
FROM metrics
UNION ALL
SELECT series_id, session_id, true, 'training-' || session_id, 'best_' || metric_name, metric_value, NULL, model_name
FROM metrics WHERE place = 1"""

SESSION_OVERVIEW = """
SELECT coalesce(r.run_tags['session_id'], p.run_tags['session_id']) AS session_id,
       count(DISTINCT r.series_id) AS n_series,
       count(*) - count(r.parent_run_id) AS n_parent_runs, count(r.parent_run_id) AS n_model_runs,
       count(*) FILTER (r.run_status = 'FAILED') AS n_failed, count(*) - count(r.ended_at) AS n_unfinished,
       min(r.started_at) AS first_start, max(r.ended_at) AS last_end,
       (epoch_us(max(r.ended_at)) - epoch_us(min(r.started_at))) / 1e6 AS elapsed_seconds,
       coalesce(sum(epoch_us(r.ended_at) - epoch_us(r.started_at)) FILTER (r.parent_run_id IS NOT NULL), 0) / 1e6
       AS model_seconds
FROM training_runs r LEFT JOIN training_runs p ON p.run_id = r.parent_run_id GROUP BY 1"""

ERRORS_BY_PARAMETER = """
SELECT model_name, param_name, param_value, count(*) AS n_runs, count(DISTINCT series_id) AS n_series,
       avg(rmse) AS mean_rmse, min(rmse) AS min_rmse, first(run_id ORDER BY rmse, run_id) AS best_run_id
FROM (SELECT run_id, series_id, run_name AS model_name, run_metrics['rmse'] AS rmse,
             unnest(map_keys(run_params)) AS param_name, unnest(map_values(run_params)) AS param_value
      FROM training_runs WHERE parent_run_id IS NOT NULL AND run_status = 'FINISHED')
WHERE isfinite(rmse) AND param_value IS NOT NULL GROUP BY model_name, param_name, param_value"""

ERROR_DRIFT = f"""WITH {RUNS_CTE},
sessions AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY started_at, run_id) AS place
    FROM runs WHERE parent_run_id IS NULL AND run_status = 'FINISHED' AND rmse IS NOT NULL)
SELECT r.run_id, r.series_id, r.rmse, p.run_id AS previous_run_id, p.rmse AS previous_rmse,
       r.rmse > 1.25 * p.rmse + 1e-9 AS worsened, r.rmse > 0.5 AND p.rmse <= 0.5 AS crossed_limit,
       coalesce(r.run_tags['best_model'] != p.run_tags['best_model'], false) AS winner_changed
FROM sessions r JOIN sessions p ON p.series_id = r.series_id AND p.place = r.place - 1"""

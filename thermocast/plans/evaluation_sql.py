"""DuckDB reference queries for the evaluation jobs."""

from thermocast.settings import ALL_MODELS

SCORES_CTE = f"""
tested AS (
    SELECT DISTINCT series_id, session_id, model_name, month_start, if(isfinite(actual), actual, NULL) AS actual,
           if(isfinite(prediction), prediction, NULL) AS prediction
    FROM test_predictions),
latest_sessions AS (SELECT series_id, max(session_id) AS session_id FROM tested GROUP BY series_id),
latest_tested AS (SELECT * FROM tested JOIN latest_sessions USING (series_id, session_id)),
scores AS (
    SELECT series_id, session_id, model_name, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse,
           avg(abs(error)) AS mae,
           CASE WHEN count(*) = 1 THEN NULL
                WHEN count(DISTINCT actual) > 1 THEN 1 - avg(error * error) / var_pop(actual)
                WHEN sqrt(avg(error * error)) < 1e-9 THEN 1 ELSE 0 END AS r2,
           stddev_pop(error) AS noise_scale
    FROM (SELECT *, actual - prediction AS error FROM tested) WHERE error IS NOT NULL
    GROUP BY series_id, session_id, model_name),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY series_id, session_id) AS n_models,
           row_number() OVER (PARTITION BY series_id, session_id ORDER BY round(rmse, 9),
                              list_position({list(ALL_MODELS)}, model_name) NULLS LAST, model_name) AS place
    FROM scores)"""

PREDICTION_METRICS = f"""WITH {SCORES_CTE}
SELECT series_id, session_id, model_name, coalesce(n_rows, 0) AS n_rows, rmse, mae, r2
FROM (SELECT DISTINCT series_id, session_id, model_name FROM tested)
LEFT JOIN scores USING (series_id, session_id, model_name)"""

BEST_MODELS = f"""WITH {SCORES_CTE}
SELECT series_id, session_id, model_name AS best_model_name, rmse AS best_rmse, noise_scale, n_models::INT AS n_models
FROM ranked WHERE place = 1"""

WIN_RATES = f"""WITH {SCORES_CTE}
SELECT region_name, model_name, count(*) AS n_series, count(*) FILTER (place = 1) AS n_wins,
       avg((place = 1)::INT) AS win_rate, avg(rmse) AS mean_rmse
FROM ranked JOIN latest_sessions USING (series_id, session_id) LEFT JOIN series_catalog USING (series_id)
GROUP BY region_name, model_name"""

_MODEL_COLUMNS = ", ".join(
    f"any_value(prediction) FILTER (model_name = '{name}') AS {name.lower().replace(' ', '_')}"
    for name in ALL_MODELS
)

COMPARISON_WIDE = f"""WITH {SCORES_CTE}
SELECT series_id, month_start, max(actual) AS actual, {_MODEL_COLUMNS}
FROM latest_tested GROUP BY series_id, month_start"""

COMPARISON_LONG = f"""WITH {SCORES_CTE}
SELECT series_id, month_start, model_name, months.actual, prediction
FROM (SELECT series_id, month_start, max(actual) AS actual FROM latest_tested GROUP BY ALL) months
JOIN (SELECT DISTINCT series_id, model_name FROM latest_tested) USING (series_id)
LEFT JOIN latest_tested USING (series_id, month_start, model_name)"""

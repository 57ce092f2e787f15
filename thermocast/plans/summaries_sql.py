"""DuckDB SQL queries for the summary reports."""

from thermocast.plans.evaluation_sql import SCORES_CTE


def _json_number_sql(value: str, path: str) -> str:
    number = f"try_cast(json_extract_string({value}, '{path}') AS DOUBLE)"
    return f"if(json_type({value}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND isfinite({number}), {number}, NULL)"


def _json_string_sql(value: str, path: str) -> str:
    return f"if(json_type({value}, '{path}') = 'VARCHAR', json_extract_string({value}, '{path}'), NULL)"


DOCUMENTS_CTE = f"""
documents AS MATERIALIZED (
    SELECT *, {_json_string_sql("document", "$.best_model_name")} AS best_model_name,
           row_number() OVER (PARTITION BY series_id ORDER BY written_at DESC, summary_id DESC) AS age
    FROM (SELECT *, CASE WHEN json_valid(summary_json) AND regexp_matches(summary_json, '^\\s*[{{]')
                         THEN summary_json END AS document FROM summary_docs)),
entries AS MATERIALIZED (
    SELECT summary_id, entry, model_name, {_json_number_sql("metrics", "$.rmse")} AS rmse, {_json_number_sql("metrics", "$.mae")} AS mae,
           {_json_number_sql("metrics", "$.r2")} AS r2
    FROM (SELECT summary_id, unnest(json_keys(document, '$.metrics')) AS model_name,
                 generate_subscripts(json_keys(document, '$.metrics'), 1) AS entry,
                 unnest(json_extract(document, '$.metrics.*')) AS metrics
          FROM documents WHERE json_type(document, '$.metrics') = 'OBJECT')),
judged AS (
    SELECT d.summary_id, series_id, age,
           CASE WHEN document IS NULL THEN 'unreadable' WHEN best_model_name IS NULL THEN 'no_best'
                WHEN e.model_name IS NULL THEN 'best_not_in_metrics'
                WHEN rmse IS NULL THEN 'no_rmse' ELSE 'ok' END AS verdict,
           best_model_name, rmse AS best_rmse,
           if(document IS NULL, NULL,
              (SELECT count(*) FROM entries n WHERE n.summary_id = d.summary_id))::INT AS n_models
    FROM documents d LEFT JOIN entries e ON e.summary_id = d.summary_id AND e.model_name = d.best_model_name)"""

DOCUMENT_VERDICTS = f"WITH {DOCUMENTS_CTE} SELECT * EXCLUDE (age) FROM judged"

LEADERBOARD = f"""WITH {DOCUMENTS_CTE},
listed AS (
    SELECT DISTINCT summary_id, {_json_string_sql("name", "$")} AS model_name, true AS is_listed
    FROM (SELECT summary_id, unnest(json_extract(document, '$.available_models[*]')) AS name FROM documents))
SELECT series_id, model_name,
       (row_number() OVER (PARTITION BY series_id ORDER BY rmse NULLS LAST, entry))::INT AS place,
       rmse, mae, r2, coalesce(model_name = best_model_name, false) AS is_best,
       coalesce(is_listed, false) AS is_available
FROM documents JOIN entries USING (summary_id) LEFT JOIN listed USING (summary_id, model_name) WHERE age = 1"""

STATUS = f"""WITH {DOCUMENTS_CTE}, {SCORES_CTE},
lists AS (
    SELECT series_id, model_name AS best_model_name,
           list(strftime(month_start, '%Y-%m-%d') ORDER BY month_start) AS dates,
           list(actual ORDER BY month_start) AS actuals, list(prediction ORDER BY month_start) AS predictions
    FROM latest_tested GROUP BY series_id, model_name)
SELECT series_id,
       if(json_type(document, '$.summary.rows') IN ('BIGINT', 'UBIGINT'),
          try_cast(json_extract_string(document, '$.summary.rows') AS BIGINT), NULL) AS n_rows,
       {_json_string_sql("document", "$.summary.start_date")} AS start_date,
       {_json_string_sql("document", "$.summary.end_date")} AS end_date,
       best_model_name, {_json_number_sql("document", "$.noise_scale")} AS noise_scale,
       if(json_type(document, '$.available_models') = 'ARRAY',
          json_array_length(document, '$.available_models'), NULL)::INT AS n_models,
       session_id, coalesce(dates, []) AS test_dates, coalesce(actuals, []) AS actuals,
       coalesce(predictions, []) AS predictions
FROM documents LEFT JOIN latest_sessions USING (series_id) LEFT JOIN lists USING (series_id, best_model_name)
WHERE age = 1 AND document IS NOT NULL"""

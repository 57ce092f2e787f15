"""DuckDB reference queries for the observation jobs."""

HISTORY_CTE = """
current_months AS (
    SELECT * FROM observations
    QUALIFY row_number() OVER (PARTITION BY series_id, month_start ORDER BY received_at DESC, obs_id DESC) = 1),
history AS (
    SELECT series_id, month_start, year(month_start)::INT AS obs_year, month(month_start)::INT AS obs_month,
           anomaly, co2, row_number() OVER (PARTITION BY series_id ORDER BY month_start) - 1 AS place
    FROM current_months WHERE isfinite(anomaly) AND isfinite(co2))"""

MERGED_MONTHS = f"""WITH {HISTORY_CTE}
SELECT series_id, month_start, obs_id, if(isfinite(anomaly), anomaly, NULL) AS anomaly,
       if(isfinite(co2), co2, NULL) AS co2, received_at,
       CASE WHEN received_at < TIMESTAMP '2025-07-01' THEN 'kept'
            WHEN first_received_at < TIMESTAMP '2025-07-01' THEN 'updated' ELSE 'inserted' END AS change_kind
FROM current_months
JOIN (SELECT series_id, month_start, min(received_at) AS first_received_at FROM observations GROUP BY ALL)
USING (series_id, month_start)"""

DATASET_SUMMARY = f"""WITH {HISTORY_CTE}
SELECT series_id, count(month_start) AS n_rows, strftime(min(month_start), '%Y-%m-%d') AS start_date,
       strftime(max(month_start), '%Y-%m-%d') AS end_date, avg(anomaly) AS temperature_mean, avg(co2) AS co2_mean
FROM (SELECT DISTINCT series_id FROM observations) LEFT JOIN history USING (series_id) GROUP BY series_id"""

FIRST_MONTHS = f"""WITH {HISTORY_CTE}
SELECT series_id, place::INT AS row_no, month_start, obs_year, obs_month, anomaly, co2 FROM history WHERE place < 12"""

GAPS = f"""WITH {HISTORY_CTE},
gaps AS (
    SELECT a.series_id, (a.month_start + INTERVAL 1 MONTH)::DATE AS gap_start,
           (b.month_start - INTERVAL 1 MONTH)::DATE AS gap_end
    FROM history a JOIN history b ON a.series_id = b.series_id AND b.place = a.place + 1 WHERE gap_start <= gap_end)
SELECT g.series_id, gap_start, gap_end, (date_diff('month', gap_start, gap_end) + 1)::INT AS n_months,
       count(c.month_start)::INT AS n_unusable
FROM gaps g LEFT JOIN current_months c ON c.series_id = g.series_id AND c.month_start BETWEEN gap_start AND gap_end
GROUP BY g.series_id, gap_start, gap_end"""

STALE_MODELS = f"""WITH {HISTORY_CTE},
saved AS (SELECT series_id, max(saved_at) AS saved_at FROM saved_models GROUP BY series_id),
earlier AS (
    SELECT * FROM (
        SELECT * FROM observations JOIN saved USING (series_id) WHERE received_at <= saved_at
        QUALIFY row_number() OVER (PARTITION BY series_id, month_start ORDER BY received_at DESC, obs_id DESC) = 1)
    WHERE isfinite(anomaly) AND isfinite(co2)),
changes AS (
    SELECT series_id, CASE WHEN e.co2 IS NULL THEN 'added' WHEN h.co2 IS NULL THEN 'removed'
                           WHEN e.co2 != h.co2 OR e.anomaly != h.anomaly THEN 'revised' END AS change
    FROM earlier e FULL JOIN history h USING (series_id, month_start))
SELECT series_id, saved_at, count(*) FILTER (change = 'added') AS n_added,
       count(*) FILTER (change = 'removed') AS n_removed,
       count(*) FILTER (change = 'revised') AS n_revised, count(change) > 0 AS needs_retrain
FROM saved LEFT JOIN changes USING (series_id) GROUP BY series_id, saved_at"""

HISTORY_AS_OF_VERSIONS = """
WITH seen AS (
    SELECT version_id, month_start, anomaly, co2
    FROM model_versions JOIN observations USING (series_id) WHERE received_at <= created_at
    QUALIFY row_number() OVER (PARTITION BY version_id, month_start ORDER BY received_at DESC, obs_id DESC) = 1)
SELECT version_id, series_id, count(month_start) AS n_rows, max(month_start) AS end_month,
       avg(anomaly) AS temperature_mean, avg(co2) AS co2_mean
FROM model_versions LEFT JOIN (SELECT * FROM seen WHERE isfinite(anomaly) AND isfinite(co2)) USING (version_id)
GROUP BY version_id, series_id"""

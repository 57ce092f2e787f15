"""DuckDB reference queries for the feature engineering jobs."""

from thermocast.plans.observations_sql import HISTORY_CTE
from thermocast.settings import FEATURE_LABELS, FEATURES

_MODELLING_ROWS_CTE = f"""{HISTORY_CTE},
lagged AS (
    SELECT h.series_id, h.month_start, h.place - 12 AS row_no, h.obs_year, h.obs_month, h.co2,
           a.anomaly AS lag_1, b.anomaly AS lag_12, h.anomaly
    FROM history h JOIN history a ON a.series_id = h.series_id AND a.place = h.place - 1
    JOIN history b ON b.series_id = h.series_id AND b.place = h.place - 12),
split AS (SELECT *, count(*) OVER (PARTITION BY series_id) * 4 // 5 AS split_index FROM lagged)"""

LAG_FEATURES = f"WITH {_MODELLING_ROWS_CTE} SELECT * FROM lagged"

CHRONOLOGICAL_SPLIT = f"""WITH {_MODELLING_ROWS_CTE}
SELECT series_id, month_start, row_no, split_index, row_no < split_index AS is_train, anomaly FROM split"""

CALENDAR_LAGS = f"""WITH {HISTORY_CTE}
SELECT h.series_id, h.month_start, h.anomaly, h.co2, a.anomaly AS lag_1, b.anomaly AS lag_12,
       b.place != h.place - 12 AS row_lag_differs
FROM history h JOIN history a ON a.series_id = h.series_id AND a.month_start = h.month_start - INTERVAL 1 MONTH
JOIN history b ON b.series_id = h.series_id AND b.month_start = h.month_start - INTERVAL 12 MONTH"""

READINESS = f"""WITH {HISTORY_CTE},
sized AS (
    SELECT series_id, count(place) AS n_history, greatest(count(place) - 12, 0) AS n
    FROM series_catalog LEFT JOIN history USING (series_id) GROUP BY series_id)
SELECT s.series_id, n_history, n * 4 // 5 AS n_train, n - n * 4 // 5 AS n_test, h.month_start AS first_test_month,
       n_history >= 12 AS can_forecast, n * 4 // 5 >= 1 AS can_train
FROM sized s LEFT JOIN history h ON h.series_id = s.series_id AND h.place = 12 + n * 4 // 5"""

_STATISTICS = ", ".join(
    f"avg({name}) AS mean_{name}, if(min({name}) = max({name}), 1, stddev_pop({name})) AS scale_{name}"
    for name in FEATURES
)
_Z_SCORE_COLUMNS = ", ".join(
    f"({name} - mean_{name}) / scale_{name} AS z_{label}"
    for name, label in zip(FEATURES, FEATURE_LABELS)
)

STANDARD_SCORES = f"""WITH {_MODELLING_ROWS_CTE}
SELECT series_id, month_start, row_no < split_index AS is_train, {_Z_SCORE_COLUMNS}
FROM split JOIN (SELECT series_id, {_STATISTICS} FROM split WHERE row_no < split_index GROUP BY series_id)
USING (series_id)"""

LONG_SERIES_LAGS = """
WITH lagged AS (
    SELECT row_number() OVER timeline - 13 AS row_no, event_id, ts, value AS event_value,
           lag(value, 1) OVER timeline AS lag_1, lag(value, 12) OVER timeline AS lag_12
    FROM events WHERE ts IS NOT NULL AND isfinite(value) WINDOW timeline AS (ORDER BY ts, event_id, value))
SELECT *, row_no < count(*) OVER () * 4 // 5 AS is_train FROM lagged WHERE row_no >= 0"""

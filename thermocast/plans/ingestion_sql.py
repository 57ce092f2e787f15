"""DuckDB reference queries for the ingestion jobs."""

from thermocast.settings import MONTH_NAMES

_MONTH_ROWS = ", ".join(
    f"({number}, '{name}')" for number, name in enumerate(MONTH_NAMES, 1)
)
_MONTHS_CTE = f"months(obs_month, month_name) AS (VALUES {_MONTH_ROWS})"

_PARSE_NUMBER_EXPR = r"""CASE WHEN regexp_full_match(trim(cell, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END"""

PARSED_FILES_CTE = rf"""{_MONTHS_CTE},
delivered AS (
    SELECT *, row_number() OVER (PARTITION BY series_id, file_path ORDER BY received_at DESC, file_id DESC) AS age
    FROM data_files),
file_lines AS (
    SELECT file_id, file_path, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS lines FROM delivered)),
wide_lines AS (
    SELECT file_id, line_no, string_split(line, ',') AS fields,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place
    FROM file_lines WHERE file_path = 'data/temperature.csv' AND line != ''),
wide_headers AS (
    SELECT * FROM (
        SELECT file_id, min(line_no) AS header_no, arg_min(fields, line_no) AS names
        FROM wide_lines WHERE place = 2 OR (place = 1 AND list_contains(fields, 'Year')) GROUP BY file_id)
    WHERE list_has_all(names, {["Year", *MONTH_NAMES]})),
long_lines AS (
    SELECT file_id, line_no, list_transform(string_split(kept, ','), lambda field: trim(field, ' ')) AS fields
    FROM (SELECT *, split_part(line, '#', 1) AS kept FROM file_lines WHERE file_path = 'data/co2.csv')
    WHERE trim(kept, ' ') != ''),
long_headers AS (
    SELECT * FROM (
        SELECT file_id, min(line_no) AS header_no,
               list_transform(arg_min(fields, line_no), lambda name: lower(name)) AS names
        FROM long_lines GROUP BY file_id)
    WHERE list_has_all(names, ['year', 'month']) AND list_has_any(names, ['monthly_average', 'average', 'co2'])),
cells AS (
    SELECT file_id, line_no, trim(fields[list_position(names, 'Year')], ' ') AS year_text,
           obs_month::VARCHAR AS month_text, fields[list_position(names, month_name)] AS cell
    FROM wide_lines JOIN wide_headers USING (file_id) JOIN months ON list_contains(names, month_name)
    WHERE line_no > header_no AND length(year_text) = 4
    UNION ALL
    SELECT file_id, line_no, fields[list_position(names, 'year')], fields[list_position(names, 'month')],
           fields[coalesce(list_position(names, 'monthly_average'), list_position(names, 'average'),
                           list_position(names, 'co2'))]
    FROM long_lines JOIN long_headers USING (file_id) WHERE line_no > header_no),
parsed AS (
    SELECT series_id, file_id, file_path, age, line_no, try_cast(year_text AS INT) AS obs_year,
           try_cast(month_text AS INT) AS obs_month, {_PARSE_NUMBER_EXPR} AS number
    FROM cells JOIN delivered USING (file_id)
    WHERE regexp_full_match(year_text, '[0-9]+') AND regexp_full_match(month_text, '[0-9]+')
      AND obs_year BETWEEN 1000 AND 9999 AND obs_month BETWEEN 1 AND 12),
file_frame AS (
    SELECT series_id,
           row_number() OVER (PARTITION BY series_id ORDER BY obs_year, obs_month, t.line_no, c.line_no) - 1 AS row_no,
           make_date(obs_year, obs_month, 1) AS month_start, obs_year, obs_month, t.number AS anomaly, c.number AS co2,
           t.file_id AS temperature_file_id, c.file_id AS co2_file_id
    FROM parsed t JOIN parsed c USING (series_id, obs_year, obs_month)
    WHERE t.file_path = 'data/temperature.csv' AND c.file_path = 'data/co2.csv' AND t.age = 1 AND c.age = 1
      AND t.number IS NOT NULL AND c.number IS NOT NULL)"""

TEMPERATURE_MONTHS = f"""WITH {PARSED_FILES_CTE}
SELECT series_id, line_no, obs_year, obs_month, number AS anomaly
FROM parsed WHERE age = 1 AND file_path = 'data/temperature.csv'"""

CO2_MONTHS = f"""WITH {PARSED_FILES_CTE}
SELECT series_id, line_no, obs_year, obs_month, number AS co2
FROM parsed WHERE age = 1 AND file_path = 'data/co2.csv'"""

FRAME_FROM_FILES = f"WITH {PARSED_FILES_CTE} SELECT * EXCLUDE (temperature_file_id, co2_file_id) FROM file_frame"

FILE_VERDICTS = f"""WITH {PARSED_FILES_CTE},
expected AS (
    SELECT series_id, unnest(['data/temperature.csv', 'data/co2.csv']) AS file_path
    FROM (SELECT DISTINCT series_id FROM data_files)),
covered AS (
    SELECT file_id, count(*) AS n, min(make_date(obs_year, obs_month, 1)) AS first_month,
           max(make_date(obs_year, obs_month, 1)) AS last_month
    FROM parsed WHERE number IS NOT NULL GROUP BY file_id)
SELECT series_id, file_path, file_id,
       CASE WHEN file_id IS NULL THEN 'missing'
            WHEN file_id NOT IN (SELECT file_id FROM wide_headers UNION SELECT file_id FROM long_headers)
            THEN 'bad_header' WHEN n IS NULL THEN 'no_values' ELSE 'ok' END AS verdict,
       coalesce(n, 0) AS n_values, first_month, last_month
FROM expected LEFT JOIN (SELECT * FROM delivered WHERE age = 1) USING (series_id, file_path)
LEFT JOIN covered USING (file_id)"""

RELEASE_CHANGES = f"""WITH {PARSED_FILES_CTE},
released AS (
    SELECT series_id, age, obs_year, obs_month, arg_max(number, line_no) AS anomaly
    FROM parsed WHERE file_path = 'data/temperature.csv' AND number IS NOT NULL AND series_id IN (
        SELECT series_id FROM delivered WHERE file_path = 'data/temperature.csv' AND age = 2)
    GROUP BY ALL)
SELECT series_id, obs_year, obs_month, a.anomaly AS old_anomaly, b.anomaly AS new_anomaly,
       CASE WHEN a.anomaly IS NULL THEN 'added' WHEN b.anomaly IS NULL THEN 'removed' ELSE 'revised' END AS change_kind
FROM (SELECT * FROM released WHERE age = 2) a
FULL JOIN (SELECT * FROM released WHERE age = 1) b USING (series_id, obs_year, obs_month)
WHERE a.anomaly IS DISTINCT FROM b.anomaly"""

_CELLS = " UNION ALL ".join(
    f"SELECT row_id, {number} AS obs_month, series_id, obs_year, '{name}' AS month_name, m_{name} AS cell"
    " FROM temp_matrix"
    for number, name in enumerate(MONTH_NAMES, 1)
)

_MATRIX_MONTHS_CTE = f"""
unpivoted AS (SELECT *, {_PARSE_NUMBER_EXPR} AS anomaly FROM ({_CELLS})),
temperatures AS (SELECT * FROM unpivoted WHERE anomaly IS NOT NULL AND obs_year BETWEEN 1000 AND 9999),
readings AS (
    SELECT series_id, row_id, obs_year, obs_month, average FROM co2_monthly JOIN series_catalog USING (site_id)
    WHERE isfinite(average) AND obs_year BETWEEN 1000 AND 9999 AND obs_month BETWEEN 1 AND 12)"""

UNPIVOTED_MATRIX = f"""WITH {_MATRIX_MONTHS_CTE}
SELECT * EXCLUDE (cell), CASE WHEN anomaly IS NOT NULL THEN 'number' WHEN trim(cell, ' ') = '***' THEN 'marker'
                              WHEN coalesce(trim(cell, ' '), '') = '' THEN 'blank' ELSE 'junk' END AS cell_kind
FROM unpivoted"""

FRAME_FROM_TABLES = f"""WITH {_MATRIX_MONTHS_CTE}
SELECT series_id,
       row_number() OVER (PARTITION BY series_id ORDER BY obs_year, obs_month, t.row_id, c.row_id) - 1 AS row_no,
       make_date(obs_year, obs_month, 1) AS month_start, obs_year, obs_month, anomaly, average AS co2
FROM temperatures t JOIN readings c USING (series_id, obs_year, obs_month)"""

JOIN_LOSSES = f"""WITH {_MATRIX_MONTHS_CTE},
compared AS (
    SELECT * FROM (SELECT series_id, obs_year, obs_month, count(*) AS t FROM temperatures GROUP BY ALL)
    FULL JOIN (SELECT series_id, obs_year, obs_month, count(*) AS c, min(average) AS lowest FROM readings GROUP BY ALL)
    USING (series_id, obs_year, obs_month))
SELECT series_id, count(t * c) AS n_matched, count(t) FILTER (c IS NULL) AS n_temp_only,
       count(c) FILTER (t IS NULL) AS n_co2_only, coalesce(sum(t * c), 0)::BIGINT AS n_frame_rows,
       count(*) FILTER (t * c > 1) AS n_multiplied, count(t) FILTER (lowest < 0) AS n_placeholder
FROM (SELECT DISTINCT series_id FROM temp_matrix) LEFT JOIN compared USING (series_id) GROUP BY series_id"""

CO2_VERDICTS = """
WITH flawed AS (
    SELECT *, CASE WHEN (obs_year BETWEEN 1000 AND 9999 AND obs_month BETWEEN 1 AND 12) IS NOT TRUE THEN 'bad_date'
                   WHEN isfinite(average) IS NOT TRUE THEN 'no_value' WHEN average < 0 THEN 'placeholder' END AS flaw
    FROM co2_monthly),
judged AS (
    SELECT *, coalesce(flaw, if(row_id = max(row_id) OVER (PARTITION BY site_id, obs_year, obs_month, flaw),
                                'ok', 'superseded')) AS verdict
    FROM flawed)
SELECT row_id, site_id, verdict,
       CASE WHEN verdict != 'bad_date' THEN make_date(obs_year, obs_month, 1) END AS month_start,
       CASE WHEN verdict = 'ok' THEN average END AS co2
FROM judged"""

"""Parse delivered CSV files into typed monthly rows, resolving columns from each file's header.

Each file is stored as a single value in ``data_files``, so all its lines are already in one task.
Only the latest file contents are shuffled, once; parsing and joining need no further shuffle.
Both file types share one parser, so a job that needs both scans the contents once.
"""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.dates import calendar_parts, first_of_month
from thermocast.functions.numbers import parse_decimal
from thermocast.session import get_target_parallelism
from thermocast.settings import (
    CO2_VALUE_NAMES,
    INPUT_PATHS,
    MONTH_NAMES,
    TEMPERATURE_PATH,
)

FRAME_COLUMNS = [
    "series_id",
    "row_no",
    "month_start",
    "obs_year",
    "obs_month",
    "anomaly",
    "co2",
]
DELIVERY_ORDER = ["received_at", "file_id"]

# The cross product for a month duplicated in both files is split into tiles of at most this many lines per file.
TILE_LINES = 128

_IS_TEMPERATURE = f"file_path = '{TEMPERATURE_PATH}'"
_PROBLEM_EXPR = "CASE WHEN file_id IS NULL THEN 'missing' WHEN NOT has_header THEN 'bad_header' END AS problem"

# Matches the first non-empty line, unless it has a field named Year.
_TITLE_LINE_PATTERN = r"\A(\n*+)(?!(?:[^\n]*,)?Year(?:,|\n|\z))[^\n]*"
_COMMENT_PATTERN = r"#[^\n]*"


def _case_by_file_type(temperature: str, co2: str) -> str:
    """Return SQL that selects the ``temperature`` or ``co2`` expression by file type."""
    return f"if({_IS_TEMPERATURE}, {temperature}, {co2})"


def get_latest_files(
    deliveries: DataFrame,
    paths: Sequence[str] = INPUT_PATHS,
    content: str = "file_text",
) -> DataFrame:
    """Return the latest delivery's ``file_id`` and ``content`` per series and path, or nulls if there is none."""
    delivery_struct = f"struct({', '.join(DELIVERY_ORDER)}, {content})"
    latest_by_path = ", ".join(
        f"'{path}', max({delivery_struct}) FILTER (WHERE file_path = '{path}')"
        for path in paths
    )
    # Files at other paths only establish that the series has deliveries, so only their series_id is read.
    requested_files = deliveries.filter(F.col("file_path").isin(*paths))
    return (
        requested_files.unionByName(
            deliveries.select("series_id"), allowMissingColumns=True
        )
        .groupBy("series_id")
        .agg(F.expr(f"map({latest_by_path}) AS files"))
        .selectExpr("series_id", "explode_outer(files) AS (file_path, newest)")
        .selectExpr("series_id", "file_path", "newest.file_id", f"newest.{content}")
    )


def _detect_layout(files: DataFrame) -> DataFrame:
    """Add each file's ``table_text``, column positions (1-based; 0 if absent) and ``has_header``.

    Temperature files may start with a title line, and their headers must match exactly. CO2 files
    allow full-line and inline comments, and their headers are matched ignoring case and padding.
    Titles and comments are blanked rather than removed to preserve line numbers.
    """
    normalized_text = r"replace(file_text, '\r\n', '\n')"
    table_text = _case_by_file_type(
        temperature=f"regexp_replace({normalized_text}, r'{_TITLE_LINE_PATTERN}', '$1')",
        co2=f"regexp_replace({normalized_text}, r'{_COMMENT_PATTERN}', '')",
    )
    co2_header = r"regexp_extract(table_text, r'[^\n ][^\n]*', 0)"
    lowercase_header = f"translate({co2_header}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    header = _case_by_file_type(
        temperature=r"split(regexp_extract(table_text, r'[^\n]+', 0), ',')",
        co2=f"split(trim({lowercase_header}), ' *, *')",
    )
    month_positions = ", ".join(
        f"array_position(header, '{name}')" for name in MONTH_NAMES
    )
    co2_positions = ", ".join(
        f"array_position(header, '{name}')" for name in CO2_VALUE_NAMES
    )
    year_pos = _case_by_file_type(
        temperature="array_position(header, 'Year')",
        co2="array_position(header, 'year')",
    )
    month_pos = _case_by_file_type(
        temperature="NULL", co2="array_position(header, 'month')"
    )
    value_positions = _case_by_file_type(
        temperature=f"array({month_positions})",
        co2=f"slice(array_remove(array({co2_positions}), 0), 1, 1)",
    )
    return (
        files.selectExpr("*", f"{table_text} AS table_text")
        .selectExpr("*", f"{header} AS header")
        .selectExpr(
            "*",
            f"{year_pos} AS year_at",
            f"{month_pos} AS month_at",
            f"{value_positions} AS values_at",
        )
        .selectExpr(
            "*",
            "least(year_at, month_at, coalesce(array_min(values_at), 0)) > 0 AS has_header",
        )
    )


def _parse_lines(files: DataFrame) -> DataFrame:
    """Split files into one row per line, with its ``fields`` and the month of its first value.

    ``obs_year`` is null for lines without a valid date, such as the header. An unparseable
    file produces a single row with a null ``obs_year``.
    """
    has_valid_date = _case_by_file_type(
        temperature=r"year_text RLIKE r'\A *[1-9][0-9]{3} *\z'",
        co2=r"year_text RLIKE r'\A *0*[1-9][0-9]{3} *\z' AND month_text RLIKE r'\A *0*(?:[1-9]|1[0-2]) *\z'",
    )
    passthrough_columns = [column for column in files.columns if column != "file_text"]
    return (
        _detect_layout(files)
        .selectExpr(
            "*",
            r"posexplode_outer(split(if(has_header, table_text, NULL), '\n')) AS (line_at, line)",
        )
        # Wrapping the split in a generator stops the optimizer from inlining it into every downstream filter.
        .selectExpr("*", "explode_outer(array(split(line, ','))) AS fields")
        .selectExpr(
            "*",
            "get(fields, int(year_at) - 1) AS year_text",
            "get(fields, int(month_at) - 1) AS month_text",
        )
        .selectExpr(
            *passthrough_columns,
            "has_header",
            "values_at",
            "line_at + 1 AS line_no",
            "fields",
            f"if({has_valid_date}, try_cast(year_text AS INT), NULL) AS obs_year",
            f"{_case_by_file_type(temperature='1', co2='try_cast(month_text AS INT)')} AS first_month",
        )
    )


def _explode_months(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per month, with ``obs_month`` and ``value``. Undated lines produce nulls."""
    return (
        lines.selectExpr(
            "*",
            "posexplode_outer(if(obs_year IS NULL, NULL, values_at)) AS (slot, value_at)",
        )
        .withColumn("obs_month", F.expr("first_month + slot"))
        .withColumn("value", parse_decimal("get(fields, int(value_at) - 1)"))
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files into monthly rows: ``line_no``, ``obs_year``, ``obs_month`` and ``value`` (null if non-numeric)."""
    return _explode_months(_parse_lines(files)).filter("slot IS NOT NULL")


def find_file_problems(
    deliveries: DataFrame, paths: Sequence[str] = INPUT_PATHS
) -> DataFrame:
    """Return the latest file's ``problem`` per series and path: ``missing``, ``bad_header`` or null.

    File contents are not shuffled.
    """
    latest_files = get_latest_files(
        _detect_layout(deliveries), paths, content="has_header"
    )
    return latest_files.selectExpr("series_id", "file_path", "file_id", _PROBLEM_EXPR)


def validate_files(files: DataFrame) -> DataFrame:
    """Classify each file as ``missing``, ``bad_header``, ``no_values`` or ``ok``, and report its date range."""
    month = F.when(F.expr("value IS NOT NULL"), first_of_month())
    verdict_expr = """CASE WHEN file_id IS NULL THEN 'missing' WHEN NOT has_header THEN 'bad_header'
                      WHEN n_values = 0 THEN 'no_values' ELSE 'ok' END AS verdict"""
    return (
        _explode_months(_parse_lines(files))
        .groupBy("series_id", "file_path", "file_id", "has_header")
        .agg(
            F.count("value").alias("n_values"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
        )
        .selectExpr(
            "series_id",
            "file_path",
            "file_id",
            verdict_expr,
            "n_values",
            "first_month",
            "last_month",
        )
    )


def join_monthly_values(files: DataFrame) -> DataFrame:
    """Collect both files' values per series and month into ``temperatures`` and ``readings``, in line order.

    ``first_row`` is the number of joined rows in the series' earlier months. Each expected file also gets
    a row with a null month and its status in ``file``; see :func:`extract_file_problems`.
    """
    cells_expr = f"sort_array(collect_list(struct(line_no, value, file_id, {_IS_TEMPERATURE} AS is_temperature))) AS cells"
    file_status_expr = (
        "if(value IS NULL, struct(file_path, file_id, has_header), NULL) AS file"
    )
    n_pairs = F.size("temperatures").cast("bigint") * F.size("readings")
    window = Window.partitionBy("series_id").orderBy("month_start")
    return (
        _explode_months(_parse_lines(files))
        .withColumn("month_start", F.when(F.col("value").isNotNull(), first_of_month()))
        .groupBy("series_id", "month_start", F.expr(file_status_expr))
        .agg(F.expr(cells_expr))
        .withColumn("temperatures", F.filter("cells", lambda cell: cell.is_temperature))
        .withColumn("readings", F.filter("cells", lambda cell: ~cell.is_temperature))
        .drop("cells")
        .withColumn("first_row", F.sum(n_pairs).over(window) - n_pairs)
    )


def extract_file_problems(monthly_values: DataFrame) -> DataFrame:
    """Derive the :func:`find_file_problems` result from :func:`join_monthly_values` without rereading file contents."""
    files = monthly_values.filter("month_start IS NULL").select("series_id", "file.*")
    return files.selectExpr("series_id", "file_path", "file_id", _PROBLEM_EXPR)


def build_monthly_frame(monthly_values: DataFrame) -> DataFrame:
    """Explode :func:`join_monthly_values` into rows numbered in time order: ``FRAME_COLUMNS``, then both file IDs.

    As in an inner join, months missing a value on either side are dropped and duplicates yield a cross product.
    Row numbers are computed from offsets within each month, so a series of any size can be partitioned in tiles.
    """
    tiles = monthly_values.filter(
        "size(temperatures) > 0 AND size(readings) > 0"
    ).withColumn("width", F.size("readings"))
    for side in ("temperatures", "readings"):
        tiles = tiles.withColumn(
            f"{side}_from",
            F.expr(f"explode(sequence(0, size({side}) - 1, {TILE_LINES}))"),
        )
        tiles = tiles.withColumn(
            side, F.slice(side, F.col(f"{side}_from") + 1, TILE_LINES)
        )
    tile_offset = F.expr(
        "first_row + bigint(temperatures_from) * width + readings_from"
    )
    row_bucket = F.expr(f"first_row DIV {TILE_LINES**2}")
    return (
        tiles.withColumn("first_row", tile_offset)
        .repartition(
            get_target_parallelism(monthly_values.sparkSession),
            "series_id",
            row_bucket,
            "readings_from",
        )
        .selectExpr("*", "posexplode(temperatures) AS (down, temperature)")
        .selectExpr("*", "posexplode(readings) AS (across, reading)")
        .selectExpr("*", "first_row + bigint(down) * width + across AS row_no")
        .withColumns(
            {
                "anomaly": F.col("temperature.value"),
                "co2": F.col("reading.value"),
                **calendar_parts(),
            }
        )
        .selectExpr(
            *FRAME_COLUMNS,
            "temperature.file_id AS temperature_file_id",
            "reading.file_id AS co2_file_id",
        )
    )


def diff_latest_release(deliveries: DataFrame) -> DataFrame:
    """Return the months added, removed or revised by each series' latest temperature file."""
    latest_first = Window.partitionBy("series_id").orderBy(*map(F.desc, DELIVERY_ORDER))
    # Spark also applies the rank limit before the shuffle, so each task shuffles at most two files per series.
    last_two_releases = (
        deliveries.filter(_IS_TEMPERATURE)
        .withColumn("age", F.row_number().over(latest_first))
        .filter("age <= 2")
        .withColumn("n_releases", F.expr("count(*) OVER (PARTITION BY series_id)"))
        .filter("n_releases = 2")
        .select("series_id", "file_path", "age", "file_text")
    )
    change_kind_expr = "CASE WHEN old_anomaly IS NULL THEN 'added' WHEN new_anomaly IS NULL THEN 'removed' ELSE 'revised' END"
    return (
        parse_files(last_two_releases)
        .groupBy("series_id", "obs_year", "obs_month")
        .agg(
            F.expr(
                "max_by(value, line_no) FILTER (WHERE value IS NOT NULL AND age = 2) AS old_anomaly"
            ),
            F.expr(
                "max_by(value, line_no) FILTER (WHERE value IS NOT NULL AND age = 1) AS new_anomaly"
            ),
        )
        .filter("old_anomaly IS DISTINCT FROM new_anomaly")
        .withColumn("change_kind", F.expr(change_kind_expr))
    )

"""Clean and join the raw wide-format temperature matrix and the long-format site CO2 table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.dates import first_of_month, is_valid_month, is_valid_year
from thermocast.functions.numbers import is_finite, parse_decimal
from thermocast.operators.deliveries import FRAME_COLUMNS
from thermocast.operators.ordering import number_rows_by_key
from thermocast.operators.skew import join_skewed, prevent_broadcast
from thermocast.settings import MISSING_MARKER, MONTH_NAMES
from thermocast.sources.schemas import MONTH_COLUMNS
from thermocast.sources.workspace import materialize

MATRIX_COLUMNS = ["row_id", "series_id", "obs_year", *MONTH_COLUMNS]
CO2_COLUMNS = ["row_id", "site_id", "obs_year", "obs_month", "average"]

_MONTHS = range(1, len(MONTH_NAMES) + 1)
_SITE_YEAR = ["site_id", "obs_year"]


def unpivot_matrix(matrix: DataFrame) -> DataFrame:
    """Unpivot each matrix row into twelve monthly rows with a parsed ``anomaly`` and a ``cell_kind``."""
    stack_args = ", ".join(
        f"{month}, '{name}', {column}"
        for month, name, column in zip(_MONTHS, MONTH_NAMES, MONTH_COLUMNS)
    )
    cell_kind_sql = f"""CASE WHEN anomaly IS NOT NULL THEN 'number' WHEN trim(cell) = '{MISSING_MARKER}' THEN 'marker'
                    WHEN cell IS NULL OR trim(cell) = '' THEN 'blank' ELSE 'junk' END AS cell_kind"""
    return (
        matrix.selectExpr(
            "row_id",
            "series_id",
            "obs_year",
            f"stack(12, {stack_args}) AS (obs_month, month_name, cell)",
        )
        .withColumn("anomaly", parse_decimal("cell"))
        .selectExpr(
            "row_id",
            "obs_month",
            "series_id",
            "obs_year",
            "month_name",
            "anomaly",
            cell_kind_sql,
        )
    )


def _filter_valid_co2(co2: DataFrame) -> DataFrame:
    return co2.filter(is_valid_month() & is_finite("average"))


def build_matrix_frame(
    matrix: DataFrame, catalog: DataFrame, co2: DataFrame
) -> DataFrame:
    """Join numeric cells to CO2 readings by site and month, and number each series' rows chronologically.

    The joins run on the wide format (one row per year). The monthly cell is then selected for each matched CO2 row.
    """
    readings = _filter_valid_co2(co2).selectExpr(
        *_SITE_YEAR, "obs_month", "row_id AS co2_row_id", "average AS co2"
    )
    matrix_with_site = join_skewed(
        matrix, catalog.select("series_id", "site_id"), ["series_id"]
    )
    joined = join_skewed(matrix_with_site, prevent_broadcast(readings), _SITE_YEAR)
    order_columns = ["obs_year", "obs_month", "row_id", "co2_row_id"]
    anomaly = parse_decimal(f"elt(obs_month, {', '.join(MONTH_COLUMNS)})")
    monthly_rows = materialize(
        joined.select("series_id", *order_columns, "co2", anomaly.alias("anomaly"))
    )
    return (
        number_rows_by_key(
            monthly_rows.filter("anomaly IS NOT NULL"), "series_id", order_columns
        )
        .withColumns({"row_no": F.col("position"), "month_start": first_of_month()})
        .select(*FRAME_COLUMNS)
    )


def _flag_invalid_co2(co2: DataFrame) -> DataFrame:
    rejection_reason = (
        F.when(~is_valid_month(), "bad_date")
        .when(~is_finite("average"), "no_value")
        .when(F.expr("average < 0"), "placeholder")
    )
    return co2.withColumns(
        {
            "flaw": rejection_reason,
            "month_start": F.when(is_valid_month(), first_of_month()),
        }
    )


def clean_co2(co2: DataFrame) -> DataFrame:
    """Drop rows with an invalid date or value, then deduplicate by site and month, keeping the last loaded row."""
    return (
        _flag_invalid_co2(co2)
        .filter("flaw IS NULL")
        .groupBy("site_id", "month_start")
        .agg(
            F.max("row_id").alias("row_id"), F.max_by("average", "row_id").alias("co2")
        )
        .selectExpr("row_id", "site_id", "'ok' AS verdict", "month_start", "co2")
    )


def get_quarantined_co2(co2: DataFrame, cleaned_co2: DataFrame) -> DataFrame:
    """Return the raw rows missing from ``cleaned_co2``, with the rejection reason in ``verdict``."""
    rejected = _flag_invalid_co2(
        co2.join(prevent_broadcast(cleaned_co2), "row_id", "left_anti")
    )
    return rejected.withColumn("verdict", F.expr("coalesce(flaw, 'superseded')")).drop(
        "flaw"
    )


def audit_join_cardinality(
    matrix: DataFrame, catalog: DataFrame, co2: DataFrame
) -> DataFrame:
    """Count the months per series that :func:`build_matrix_frame` matches, drops and fans out.

    Both sides are pre-aggregated to twelve counts per year, which avoids running the audited join.
    """
    cell_counts = [
        F.count(F.when(is_valid_year(), parse_decimal(column)))
        for column in MONTH_COLUMNS
    ]
    series_years = matrix.groupBy("series_id", "obs_year").agg(
        F.array(*cell_counts).alias("cell_counts")
    )

    reading_counts_sql = ", ".join(
        f"count_if(obs_month = {month})" for month in _MONTHS
    )
    site_years = (
        _filter_valid_co2(co2)
        .groupBy(*_SITE_YEAR)
        .agg(
            F.expr(f"array({reading_counts_sql}) AS reading_counts"),
            F.expr("bit_count(bit_or(shiftleft(1, obs_month - 1))) AS n_co2"),
            F.expr(
                "bit_or(if(average < 0, shiftleft(1, obs_month - 1), 0)) AS placeholder_bits"
            ),
        )
    )
    site_totals = site_years.groupBy("site_id").agg(F.sum("n_co2").alias("n_co2"))

    series_years_with_site = series_years.join(
        catalog.select("series_id", "site_id"), "series_id", "left"
    )
    series_totals = (
        join_skewed(series_years_with_site, site_years, _SITE_YEAR, "left")
        .selectExpr("*", "posexplode_outer(cell_counts) AS (slot, n_cells)")
        .selectExpr("*", "n_cells * coalesce(reading_counts[slot], 0) AS n_pairs")
        .groupBy("series_id", "site_id")
        .agg(
            F.expr("count_if(n_cells > 0) AS n_temp"),
            F.expr("count_if(n_pairs > 0) AS n_matched"),
            F.expr("sum(n_pairs) AS n_frame_rows"),
            F.expr("count_if(n_pairs > 1) AS n_multiplied"),
            F.expr(
                "count_if(n_pairs > 0 AND getbit(placeholder_bits, slot) = 1) AS n_placeholder"
            ),
        )
    )
    return join_skewed(series_totals, site_totals, ["site_id"], "left").selectExpr(
        "series_id",
        "n_matched",
        "n_temp - n_matched AS n_temp_only",
        "coalesce(n_co2, 0) - n_matched AS n_co2_only",
        "n_frame_rows",
        "n_multiplied",
        "n_placeholder",
    )

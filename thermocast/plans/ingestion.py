"""Ingestion jobs that turn raw files and loaded tables into typed, joined monthly rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.operators import deliveries, matrix
from thermocast.operators.skew import repartition_small_scan
from thermocast.settings import CO2_PATH, TEMPERATURE_PATH
from thermocast.sources.inputs import (
    Source,
    read_checked_input,
    read_input,
    require_columns,
)
from thermocast.sources.store import save, save_with_rejects
from thermocast.sources.workspace import materialize, resolve_output_folder


def _ingest(
    spark: SparkSession, source: Source, file_path: str, value_name: str, table: str
) -> DataFrame:
    """Save the monthly rows from each series' latest file at ``file_path``, and record unparseable files as rejects."""
    raw_files = read_input(spark, source, "data_files").filter(
        F.col("file_path") == file_path
    )
    rejects = deliveries.find_file_problems(raw_files, [file_path]).filter(
        "problem IS NOT NULL"
    )
    monthly_rows = deliveries.parse_files(
        deliveries.get_latest_files(raw_files, [file_path])
    ).selectExpr(
        "series_id", "line_no", "obs_year", "obs_month", f"value AS {value_name}"
    )
    return save_with_rejects(monthly_rows, rejects, table)


def ingest_temperature_files(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse each series' latest year-by-month temperature CSV into monthly rows.

    The header may follow one title line, and its columns may be in any order. A cell that is not a plain
    decimal, such as ``***``, yields a null ``anomaly``. There is no fallback to an older delivery. Writes
    ``temperature``. Files without a valid header are written to ``temperature_rejects``.
    """
    return _ingest(
        spark,
        source,
        TEMPERATURE_PATH,
        "anomaly",
        f"{resolve_output_folder(spark, out_dir)}/temperature",
    )


def ingest_co2_files(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse each series' latest CO2 CSV, which may contain comments, into monthly rows.

    The value column is the first available of ``monthly_average``, ``average`` and ``co2``. Lines without a
    valid year and month are skipped, while sentinel values such as -99.99 are kept. Writes ``co2``.
    Files without a valid header are written to ``co2_rejects``.
    """
    return _ingest(
        spark, source, CO2_PATH, "co2", f"{resolve_output_folder(spark, out_dir)}/co2"
    )


def validate_input_files(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Check before training that each series has both files, with the required columns and at least one value.

    A file's ``verdict`` is ``missing``, ``bad_header``, ``no_values`` or ``ok``. Writes
    ``file_verdicts``, with one row per series and expected path.
    """
    validation_results = deliveries.validate_files(
        deliveries.get_latest_files(read_input(spark, source, "data_files"))
    )
    return save(
        validation_results, f"{resolve_output_folder(spark, out_dir)}/file_verdicts"
    )


def build_frame_from_files(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    allow_empty: bool = False,
) -> DataFrame:
    """Build the monthly frame by joining each series' temperature and CO2 files.

    Only months with a numeric value in both files are kept, and duplicate months yield one row per matching pair.
    Writes ``frame``. Missing or invalid files are written to ``frame_rejects``. An empty frame indicates
    a broken delivery and raises ``ValueError`` unless ``allow_empty`` is set.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    monthly_values = materialize(
        deliveries.join_monthly_values(
            deliveries.get_latest_files(read_input(spark, source, "data_files"))
        )
    )
    rejects = deliveries.extract_file_problems(monthly_values).filter(
        "problem IS NOT NULL"
    )
    monthly_rows = deliveries.build_monthly_frame(monthly_values).select(
        deliveries.FRAME_COLUMNS
    )
    frame = save_with_rejects(monthly_rows, rejects, f"{output_folder}/frame")
    require_columns(frame, deliveries.FRAME_COLUMNS, "The monthly frame")
    if not allow_empty and frame.isEmpty():
        raise ValueError(
            f"No series has a month with both a temperature and a CO2 value; see {output_folder}/frame_rejects"
        )
    return frame


def unpivot_temperature_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the wide temperature matrix into monthly rows, keeping and classifying non-numeric cells.

    ``cell_kind`` is ``number``, ``marker`` for ``***``, ``blank`` or ``junk``.
    """
    return matrix.unpivot_matrix(
        repartition_small_scan(read_input(spark, source, "temp_matrix"))
    )


def build_frame_from_tables(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build the monthly frame by joining the wide temperature matrix with the CO2 rows for each series' site.

    Writes ``frame``. Raises an error if an input is missing a required column.
    """
    frame = matrix.build_matrix_frame(
        read_checked_input(spark, source, "temp_matrix", matrix.MATRIX_COLUMNS),
        read_input(spark, source, "series_catalog"),
        read_checked_input(spark, source, "co2_monthly", matrix.CO2_COLUMNS),
    )
    return save(frame, f"{resolve_output_folder(spark, out_dir)}/frame")


def clean_co2_monthly(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Quarantine CO2 rows with an invalid date, a missing or sentinel value, or a duplicate month.

    Writes ``co2_clean`` and ``co2_quarantine``, and returns every row with its validation result.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    co2 = read_input(spark, source, "co2_monthly")
    clean = save(matrix.clean_co2(co2), f"{output_folder}/co2_clean")
    quarantined = save(
        matrix.get_quarantined_co2(co2, clean), f"{output_folder}/co2_quarantine"
    )
    return clean.unionByName(quarantined, allowMissingColumns=True).select(
        *clean.columns
    )


def join_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per series, the months that the CO2 join silently drops or duplicates.

    ``n_frame_rows`` is the expected row count of the series' frame. ``n_multiplied`` counts the months
    that fan out to multiple rows, and ``n_placeholder`` those that would introduce a negative CO2 value
    into the training data.
    """
    return matrix.audit_join_cardinality(
        repartition_small_scan(read_input(spark, source, "temp_matrix")),
        read_input(spark, source, "series_catalog"),
        read_input(spark, source, "co2_monthly"),
    )


def temperature_release_diff(spark: SparkSession, source: Source) -> DataFrame:
    """List the months added, removed or revised in each series' latest temperature file.

    Parsed values are compared with the previous delivery, so formatting-only changes are ignored.
    """
    return deliveries.diff_latest_release(read_input(spark, source, "data_files"))

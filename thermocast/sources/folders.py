"""Read raw CSV files directly from per-series folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.settings import CO2_PATH, TEMPERATURE_PATH
from thermocast.sources.paths import join_path, escape_glob


def _read_files(
    spark: SparkSession, root: str, relative_path: str, canonical_path: str
) -> DataFrame:
    pattern = join_path(
        escape_glob(join_path(root)), "[0-9]*", escape_glob(relative_path)
    )
    series_folder = f"split_part(path, '/', -{relative_path.count('/') + 2})"
    text_without_bom = (
        r"regexp_replace(make_valid_utf8(string(content)), r'\A\x{FEFF}', '')"
    )
    return spark.read.load(pattern, "binaryFile").select(
        F.expr("xxhash64(path, modificationTime) AS file_id"),
        F.expr(f"try_cast({series_folder} AS BIGINT) AS series_id"),
        F.lit(canonical_path).alias("file_path"),
        F.expr(
            "convert_timezone('UTC', CAST(modificationTime AS TIMESTAMP_NTZ)) AS received_at"
        ),
        F.expr(f"{text_without_bom} AS file_text"),
    )


def read_series_folders(
    spark: SparkSession,
    root: str,
    temperature_path: str = TEMPERATURE_PATH,
    co2_path: str = CO2_PATH,
) -> DataFrame:
    """Read the temperature and CO2 files under each ``<root>/<series_id>/`` into the ``data_files`` schema.

    Only the two given relative paths are read; files with the same name elsewhere are ignored.
    Raises an error if either path matches no files in any series.
    """
    temperature_files = _read_files(spark, root, temperature_path, TEMPERATURE_PATH)
    return temperature_files.unionByName(
        _read_files(spark, root, co2_path, CO2_PATH)
    ).filter("series_id IS NOT NULL")

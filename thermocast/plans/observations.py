"""Jobs that maintain and profile each series' history from the feed of observations and revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.functions.dates import timestamp_literal
from thermocast.operators import history
from thermocast.operators.as_of import history_as_of
from thermocast.plans.reading import read_current_months, read_history
from thermocast.sources.inputs import Source, read_input
from thermocast.sources.store import Table
from thermocast.sources.workspace import resolve_output_folder

_MONTHLY_SCHEMA = """series_id BIGINT, month_start DATE, obs_id BIGINT, anomaly DOUBLE, co2 DOUBLE,
    received_at TIMESTAMP_NTZ, change_kind STRING"""


def upsert_observations(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    received_since: str,
) -> DataFrame:
    """Upsert observations received at or after ``received_since`` into the ``monthly`` table.

    The first run initialises the table from the earlier rows. The upsert atomically writes only
    the changed months, so it is idempotent and safe to retry after an interruption. ``change_kind``
    is ``inserted`` or ``updated`` for upserted rows and ``kept`` for rows from the initial load.
    """
    observations = read_input(spark, source, "observations")
    is_new = F.col("received_at") >= timestamp_literal(received_since)
    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/monthly",
        _MONTHLY_SCHEMA,
        history.MONTH_KEY,
        clustered=True,
    )
    table.create_if_absent(
        history.current_months(observations.filter(~is_new)).withColumn(
            "change_kind", F.lit("kept")
        )
    )
    new_observations = observations.filter(is_new)
    table.upsert(
        history.find_months_to_upsert(
            new_observations, table.lookup(new_observations.select(*history.MONTH_KEY))
        )
    )
    return table.read()


def rehearse_observation_merge(
    spark: SparkSession, source: Source, *, received_since: str = "2025-07-01"
) -> DataFrame:
    """Dry-run ``upsert_observations`` against an isolated temporary table."""
    return upsert_observations(spark, source, received_since=received_since)


def dataset_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each series' history: row count, first and last month, and mean anomaly and CO2.

    Series with no usable months are included with a row count of zero.
    """
    return history.summarize(read_current_months(spark, source))


def history_preview(
    spark: SparkSession, source: Source, *, n_months: int = 12
) -> DataFrame:
    """Return the first ``n_months`` usable months of each series."""
    return history.get_first_months(read_history(spark, source), n_months)


def history_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List ranges of consecutive missing months, where row-based lags span more months than intended.

    ``n_unusable`` counts the months in a gap that were received but whose latest revision has a
    missing value.
    """
    return history.find_gaps(read_current_months(spark, source))


def stale_models(spark: SparkSession, source: Source) -> DataFrame:
    """Flag the series whose history has changed since their models were saved.

    Counts added, removed and revised months. Redelivered identical values do not count as changes.
    """
    return history.compute_model_staleness(
        read_input(spark, source, "saved_models"),
        read_input(spark, source, "observations"),
    )


def training_data_as_of_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the training data available as of each registered version's creation time.

    Only rows received by then are included, so later revisions do not affect the point-in-time result.
    """
    versions = read_input(spark, source, "model_versions")
    return history_as_of(
        read_input(spark, source, "observations"), versions, "version_id", "created_at"
    )

"""Build and summarize each series' history from the feed of observations and revisions.

A *history* has the columns ``series_id``, ``month_start``, ``anomaly`` and ``co2``. A history
built from files may contain duplicate months and is ordered by an additional ``row_no`` column.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermocast.functions.dates import calendar_parts, format_iso_date, month_index
from thermocast.functions.numbers import finite_or_null
from thermocast.operators.skew import join_skewed, get_latest_by_key

MONTH_KEY = ["series_id", "month_start"]
REVISION_ORDER = ["received_at", "obs_id"]
IS_USABLE = "anomaly IS NOT NULL AND co2 IS NOT NULL"

_VERSION = f"struct({', '.join(REVISION_ORDER)})"
_REVISION = f"struct({', '.join(REVISION_ORDER)}, anomaly, co2)"
_CURRENT_COLUMNS = [*MONTH_KEY, "obs_id", "anomaly", "co2", "received_at"]


def time_column(history: DataFrame) -> str:
    """Return the name of the column that orders a history."""
    return "row_no" if "row_no" in history.columns else "month_start"


def time_ordered_window(history: DataFrame) -> WindowSpec:
    """Return a window partitioned by series and ordered by time."""
    return Window.partitionBy("series_id").orderBy(time_column(history))


def with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Extend the frame to the whole partition, keeping the ordering so Spark evaluates both windows in one pass."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def nullify_non_finite(observations: DataFrame) -> DataFrame:
    """Replace NaN and infinite readings with null."""
    return observations.withColumns(
        {"anomaly": finite_or_null("anomaly"), "co2": finite_or_null("co2")}
    )


def current_months(observations: DataFrame) -> DataFrame:
    """Return the latest revision for each series and month, even if its values are null."""
    current_months = get_latest_by_key(
        nullify_non_finite(observations), MONTH_KEY, REVISION_ORDER, ["anomaly", "co2"]
    )
    return current_months.selectExpr(*_CURRENT_COLUMNS)


def filter_usable_months(current_months: DataFrame) -> DataFrame:
    """Keep the current months where both values are non-null, without falling back to older revisions."""
    columns = dict.fromkeys([*MONTH_KEY, "anomaly", "co2", time_column(current_months)])
    # Filter null keys here; joins would add that filter to only some branches, preventing shuffle reuse.
    return current_months.filter(f"series_id IS NOT NULL AND {IS_USABLE}").selectExpr(
        *columns
    )


def build_history(observations: DataFrame) -> DataFrame:
    """Build each series' history, with one row per usable month."""
    return filter_usable_months(current_months(observations))


def summarize(months: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the count, date range and means of each series' usable months; 0 and nulls if it has none."""
    usable_filter = f"FILTER (WHERE {IS_USABLE})"
    return months.groupBy("series_id").agg(
        F.expr(f"count(*) {usable_filter} AS n_rows"),
        format_iso_date(f"min(month_start) {usable_filter}").alias("start_date"),
        format_iso_date(f"max(month_start) {usable_filter}").alias("end_date"),
        F.expr(f"avg(anomaly) {usable_filter} AS temperature_mean"),
        F.expr(f"avg(co2) {usable_filter} AS co2_mean"),
        *extra_aggs,
    )


def get_first_months(history: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` months of each series' history, numbered from 0."""
    return (
        history.withColumns(
            {
                "place": F.row_number().over(time_ordered_window(history)),
                **calendar_parts(),
            }
        )
        .filter(F.col("place") <= n_rows)
        .selectExpr(
            "series_id",
            "place - 1 AS row_no",
            "month_start",
            "obs_year",
            "obs_month",
            "anomaly",
            "co2",
        )
    )


def find_gaps(current_months: DataFrame) -> DataFrame:
    """Find ranges of missing months within each history, and count the delivered but unusable months in each."""
    window = time_ordered_window(current_months)
    return (
        current_months.withColumn("place", F.row_number().over(window))
        .filter(IS_USABLE)
        .withColumns(
            {
                "before": F.lag("month_start").over(window),
                "place_before": F.lag("place").over(window),
            }
        )
        .withColumn("n_months", month_index("month_start") - month_index("before") - 1)
        .filter("n_months > 0")
        .selectExpr(
            "series_id",
            "add_months(before, 1) AS gap_start",
            "add_months(month_start, -1) AS gap_end",
            "n_months",
            "place - place_before - 1 AS n_unusable",
        )
    )


def find_months_to_upsert(
    observations: DataFrame, stored_months: DataFrame
) -> DataFrame:
    """Return the current months that are absent from ``stored_months`` or supersede its row, with ``change_kind``."""
    return (
        current_months(observations)
        .join(
            stored_months.selectExpr(*MONTH_KEY, f"{_VERSION} AS known"),
            MONTH_KEY,
            "left",
        )
        .filter(f"known IS NULL OR {_VERSION} > known")
        .selectExpr(
            *_CURRENT_COLUMNS, "if(known IS NULL, 'inserted', 'updated') AS change_kind"
        )
    )


def as_tracked_months(observations: DataFrame) -> DataFrame:
    """Initialize revision tracking columns, treating each observation as the only one for its month."""
    tracking_columns = ["received_at AS first_received_at", "false AS is_revised"]
    return nullify_non_finite(observations).selectExpr(
        *_CURRENT_COLUMNS, *tracking_columns
    )


def combine_tracked_months(tracked: DataFrame) -> DataFrame:
    """Merge tracked rows into one per series and month. Row order and duplicates do not affect the result."""
    return (
        tracked.groupBy(*MONTH_KEY)
        .agg(
            F.expr(f"max({_REVISION}) AS latest"),
            F.expr("min(first_received_at) AS first_received_at"),
            F.expr("bool_or(is_revised) OR min(obs_id) != max(obs_id) AS is_revised"),
        )
        .selectExpr("*", "latest.*")
        .selectExpr(*tracked.columns)
    )


def find_changes_since(
    observations: DataFrame, cutoffs: DataFrame, cutoff_column: str
) -> DataFrame:
    """Count months added, removed and revised since ``cutoff_column``. ``cutoffs`` must have one row per series."""
    latest_values = f"max_by(if({IS_USABLE}, struct(anomaly, co2), NULL), {_VERSION})"
    change_counts = (
        join_skewed(nullify_non_finite(observations), cutoffs, ["series_id"])
        .groupBy(*MONTH_KEY)
        .agg(
            F.expr(
                f"{latest_values} FILTER (WHERE received_at <= {cutoff_column}) AS earlier"
            ),
            F.expr(f"{latest_values} AS present"),
        )
        .groupBy("series_id")
        .agg(
            F.expr("count_if(earlier IS NULL AND present IS NOT NULL) AS n_added"),
            F.expr("count_if(earlier IS NOT NULL AND present IS NULL) AS n_removed"),
            F.expr("count_if(earlier != present) AS n_revised"),
        )
    )
    return cutoffs.join(change_counts, "series_id", "left").fillna(
        0, ["n_added", "n_removed", "n_revised"]
    )


def compute_model_staleness(models: DataFrame, observations: DataFrame) -> DataFrame:
    """Count history changes since each series' latest model was saved, and flag series that need retraining."""
    last_saved = models.groupBy("series_id").agg(F.max("saved_at").alias("saved_at"))
    changes = find_changes_since(observations, last_saved, "saved_at")
    return changes.withColumn(
        "needs_retrain", F.expr("n_added + n_removed + n_revised > 0")
    )

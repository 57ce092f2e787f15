"""Lag features, the chronological train/test split and standardization, sharing one partitioning by series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermocast.functions.dates import month_index
from thermocast.functions.numbers import is_finite
from thermocast.operators.history import time_ordered_window, with_unbounded_frame
from thermocast.operators.ordering import number_rows_globally
from thermocast.settings import (
    FEATURE_LABELS,
    FEATURES,
    LAGS,
    LONGEST_LAG,
    TRAIN_FRACTION,
)

# The feature columns followed by the target column.
VARIABLES = (*FEATURES, "anomaly")

# Z-score expressions for the features. They require the columns from `fit_scalers` to be joined in.
STANDARD_SCORES = [
    f"try_divide({feature} - mean_{label}, scale_{label}) AS z_{label}"
    for feature, label in zip(FEATURES, FEATURE_LABELS)
]


def train_size_sql(n_rows: str, train_fraction: float = TRAIN_FRACTION) -> str:
    """Return SQL for the training set size: ``n_rows`` times ``train_fraction``, rounded down."""
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, got {train_fraction}"
        )
    return f"floor(({n_rows}) * {float(train_fraction)!r}D)"


def build_modelling_rows(
    history: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Build features and assign the chronological train/test split for history rows that have both lags.

    Lags are row-based, so they reach further back when a month is missing. Adds ``row_no``
    (0-based), the series' ``n_train`` and ``is_train``.
    """
    window = time_ordered_window(history)
    lags = {
        name: F.lag("anomaly", offset).over(window) for name, offset in LAGS.items()
    }
    position_columns = {
        "place": F.row_number().over(window),
        "n_history": F.count("*").over(with_unbounded_frame(window)),
    }
    row_no = f"bigint(place - {LONGEST_LAG + 1})"
    n_train = train_size_sql(f"n_history - {LONGEST_LAG}", train_fraction)
    return (
        history.withColumns(lags | position_columns)
        .filter(f"place > {LONGEST_LAG}")
        .selectExpr(
            "series_id",
            "month_start",
            f"{row_no} AS row_no",
            "year(month_start) AS obs_year",
            "month(month_start) AS obs_month",
            "co2",
            *LAGS,
            "anomaly",
            f"{n_train} AS n_train",
            f"{row_no} < {n_train} AS is_train",
        )
    )


def collect_series_rows(
    rows: DataFrame, value_columns: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return one row per series with training data, containing ``n_train`` and a time-ordered ``rows`` array."""
    sorted_rows = F.expr(
        f"sort_array(collect_list(struct(row_no, month_start, {', '.join(value_columns)}))) AS rows"
    )
    return (
        rows.filter("n_train > 0")
        .groupBy("series_id")
        .agg(F.expr("first(n_train) AS n_train"), sorted_rows)
    )


def compute_calendar_lags(history: DataFrame) -> DataFrame:
    """Compute lags by calendar month, keep rows that have both, and flag those whose row-based lags differ."""
    window = Window.partitionBy("series_id").orderBy("month_no")
    lags = {
        name: F.first("anomaly").over(window.rangeBetween(-offset, -offset))
        for name, offset in LAGS.items()
    }
    lag_differs_expr = (
        f"reached_by_rows IS DISTINCT FROM month_no - {LONGEST_LAG} AS row_lag_differs"
    )
    return (
        history.withColumn("month_no", month_index())
        .withColumns(
            {**lags, "reached_by_rows": F.lag("month_no", LONGEST_LAG).over(window)}
        )
        .dropna(subset=list(LAGS))
        .selectExpr(
            "series_id", "month_start", "anomaly", "co2", *LAGS, lag_differs_expr
        )
    )


def build_long_series_rows(
    events: DataFrame, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Compute global lags and the chronological split in parallel for events with a timestamp and a finite value."""
    valid_events = events.filter("ts IS NOT NULL").filter(is_finite("value"))
    # A unique tie-breaker lets a large group of duplicate rows be split across partitions.
    indexed_events = valid_events.select(
        "ts", "event_id", "value", F.monotonically_increasing_id().alias("copy_no")
    )
    ranked_events, n_rows = number_rows_globally(
        indexed_events,
        indexed_events.columns,
        {name: ("value", offset) for name, offset in LAGS.items()},
    )
    row_no = f"position - {LONGEST_LAG}"
    n_train = train_size_sql(f"{n_rows}L - {LONGEST_LAG}", train_fraction)
    return ranked_events.filter(f"{row_no} >= 0").selectExpr(
        f"{row_no} AS row_no",
        "event_id",
        "ts",
        "value AS event_value",
        *LAGS,
        f"{row_no} < {n_train} AS is_train",
    )


def assess_readiness(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Report each catalog series' train/test sizes and whether it has enough history to train and forecast."""
    months = history.groupBy("series_id").agg(
        F.expr("sort_array(collect_list(month_start)) AS months")
    )
    n_rows = f"greatest(n_history - {LONGEST_LAG}, 0)"
    return (
        catalog.join(months, "series_id", "left")
        .withColumn("n_history", F.expr("bigint(coalesce(array_size(months), 0))"))
        .withColumn("n_train", F.expr(train_size_sql(n_rows)))
        .selectExpr(
            "series_id",
            "n_history",
            "n_train",
            f"{n_rows} - n_train AS n_test",
            f"get(months, int({LONGEST_LAG} + n_train)) AS first_test_month",
            f"n_history >= {LONGEST_LAG} AS can_forecast",
            "n_train > 0 AS can_train",
        )
    )


def fit_scalers(rows: DataFrame) -> DataFrame:
    """Compute each feature's ``mean_*`` and population stddev (``scale_*``) over each series' training rows.

    A feature that is constant in the training set gets exactly that value as its mean, and a scale of 1.
    """
    aggregations = []
    for feature, label in zip(FEATURES, FEATURE_LABELS):
        is_constant = f"min({feature}) = max({feature})"
        aggregations.append(
            F.expr(f"if({is_constant}, min({feature}), avg({feature})) AS mean_{label}")
        )
        aggregations.append(
            F.expr(f"if({is_constant}, 1D, stddev_pop({feature})) AS scale_{label}")
        )
    return rows.filter("is_train").groupBy("series_id").agg(*aggregations)


def standardize(rows: DataFrame, scalers: DataFrame) -> DataFrame:
    """Compute feature z-scores (``z_*``) for every series that has a scaler."""
    return rows.join(scalers, "series_id").selectExpr(
        "series_id", "month_start", "is_train", *STANDARD_SCORES
    )

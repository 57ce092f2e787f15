"""Feature engineering jobs: lag features, chronological train/test split, standardisation and CO2 projection."""

from pyspark.sql import DataFrame, SparkSession

from thermocast.operators import features, trend
from thermocast.plans.reading import read_history
from thermocast.settings import MAX_HORIZON, TRAIN_FRACTION
from thermocast.sources.inputs import Source, read_input
from thermocast.sources.store import save
from thermocast.sources.workspace import materialize, resolve_output_folder


def lag_features(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Build the modelling frame, with the anomaly lagged by one and twelve rows.

    Writes ``modelling_frame``. The first twelve rows of each series have incomplete lags and are dropped.
    """
    modelling_rows = features.build_modelling_rows(read_history(spark, source))
    frame = modelling_rows.select(
        "series_id", "month_start", "row_no", *features.VARIABLES
    )
    return save(frame, f"{resolve_output_folder(spark, out_dir)}/modelling_frame")


def calendar_lag_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute lags by calendar month instead of row offset, and flag rows where the two differ.

    A month is kept only if the history contains both the previous month and the same month a year earlier.
    """
    return features.compute_calendar_lags(read_history(spark, source))


def chronological_split(
    spark: SparkSession, source: Source, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Split each series' modelling rows chronologically into training and test sets.

    ``split_index`` is the number of training rows: the row count times ``train_share``, rounded down.
    Every series keeps at least one test row.
    """
    modelling_rows = features.build_modelling_rows(
        read_history(spark, source), train_share
    )
    return modelling_rows.selectExpr(
        "series_id",
        "month_start",
        "row_no",
        "n_train AS split_index",
        "is_train",
        "anomaly",
    )


def training_readiness(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Report which series in the catalog have enough history for training and forecasting.

    Writes ``readiness``. Series too short to train on are also written to ``readiness_rejects``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    catalog = read_input(spark, source, "series_catalog")
    readiness = save(
        features.assess_readiness(catalog, read_history(spark, source)),
        f"{output_folder}/readiness",
    )
    save(readiness.filter("NOT can_train"), f"{output_folder}/readiness_rejects")
    return readiness


def standardize_features(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Standardise each series' features using statistics from its training rows only.

    Writes the means and standard deviations to ``scalers``, so the same scaling can be applied at scoring time.
    """
    feature_rows = materialize(
        features.build_modelling_rows(read_history(spark, source)).drop(
            "row_no", "n_train", "anomaly"
        )
    )
    scalers = save(
        features.fit_scalers(feature_rows),
        f"{resolve_output_folder(spark, out_dir)}/scalers",
    )
    return features.standardize(feature_rows, scalers)


def long_series_lags_split(
    spark: SparkSession, source: Source, *, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Compute lags and a chronological split over all events, treated as one series too large for a single task.

    Events are ordered by timestamp, then id, then value. Events without a timestamp or a finite value
    are dropped.
    """
    return features.build_long_series_rows(
        read_input(spark, source, "events"), train_share
    )


def co2_trend_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Fit each series' quadratic CO2 trend on calendar year and return the curve parameters at its last year.

    ``slope_last`` is in ppm per year, and ``curvature`` is the quadratic coefficient.
    """
    return trend.describe_trend(read_history(spark, source))


def future_frame(
    spark: SparkSession, source: Source, *, months_ahead: int = MAX_HORIZON
) -> DataFrame:
    """Generate each series' future months with CO2 projected from its trend.

    The trend has no seasonality, so all months of a year have the same value. Raises ``ValueError`` if
    the horizon is out of range.
    """
    return trend.project_future_months(
        trend.fit_trend(read_history(spark, source)), months_ahead
    )

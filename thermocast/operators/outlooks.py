"""Views that combine forecasts with history or compare forecasts across models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.json import to_json_document
from thermocast.operators.forecasting import compute_origins
from thermocast.operators.history import time_column
from thermocast.operators.trend import trend_at_year_sql
from thermocast.settings import FORECAST_SEGMENT, HISTORY_SEGMENT


def compute_origins_with_history(history: DataFrame) -> DataFrame:
    """Compute each series' forecast origin with its full history in ``past``, so views scan the history only once."""
    history_sql = f"sort_array(collect_list(struct({time_column(history)} AS place, month_start, anomaly))) AS past"
    return compute_origins(history, F.expr(history_sql))


def concat_history_and_forecast(paths: DataFrame) -> DataFrame:
    """Explode paths built on :func:`compute_origins_with_history` into history and forecast rows, labelled by segment."""
    return (
        paths.selectExpr(
            "*", "posexplode(concat(past.anomaly, path)) AS (at, anomaly_value)"
        )
        .selectExpr("*", "at + 1 - size(past) AS step_no")
        .selectExpr(
            "series_id",
            "if(step_no > 0, add_months(last_month, step_no), past[at].month_start) AS month_start",
            f"if(step_no > 0, '{FORECAST_SEGMENT}', '{HISTORY_SEGMENT}') AS segment_name",
            "anomaly_value",
        )
    )


def aggregate_by_region_year(monthly_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute counts and mean, min and max anomaly per region, year and segment, pre-aggregating by series."""
    return (
        monthly_rows.groupBy(
            "series_id", F.year("month_start").alias("obs_year"), "segment_name"
        )
        .agg(
            F.expr("count(*) AS n_months"),
            F.expr("sum(anomaly_value) AS total"),
            F.expr("min(anomaly_value) AS lowest"),
            F.expr("max(anomaly_value) AS highest"),
        )
        .join(catalog, "series_id", "left")
        .groupBy("region_name", "obs_year", "segment_name")
        .agg(
            F.expr("count(*) AS n_series"),
            F.expr("sum(n_months) AS n_months"),
            F.expr("sum(total) / sum(n_months) AS mean_anomaly"),
            F.expr("min(lowest) AS min_anomaly"),
            F.expr("max(highest) AS max_anomaly"),
        )
    )


def with_model_spread(forecast_steps: DataFrame) -> DataFrame:
    """Add ``model_spread``, the range of forecasts across models for each series and step."""
    window_sql = "OVER (PARTITION BY series_id, step_no)"
    return forecast_steps.selectExpr(
        "*", f"max(forecast) {window_sql} - min(forecast) {window_sql} AS model_spread"
    )


def build_response_documents(paths: DataFrame) -> DataFrame:
    """Serialize paths built on :func:`compute_origins_with_history` to client JSON, with history size and forecast dates."""
    historical_entry_sql = "named_struct('Date', string(seen.month_start), 'Temperature_Anomaly', seen.anomaly)"
    forecast_entry_sql = f"""named_struct(
        'Date', string(day), 'year', year(day), 'month', month(day), 'co2', {trend_at_year_sql("year(day)")},
        'Temperature_Forecast', if(abs(value) < double('inf'), value, NULL))"""
    response_sql = f"""named_struct(
        'model_name', model_name,
        'months_ahead', horizon,
        'historical', transform(past, seen -> {historical_entry_sql}),
        'forecast', zip_with(days, path, (day, value) -> {forecast_entry_sql}))"""
    forecast_dates_sql = "transform(sequence(1, horizon), step_no -> add_months(last_month, step_no)) AS days"
    return paths.selectExpr("*", forecast_dates_sql).select(
        "series_id",
        "model_name",
        F.expr("size(past) AS n_historical"),
        F.expr("string(element_at(days, 1)) AS first_forecast_date"),
        F.expr("string(element_at(days, -1)) AS last_forecast_date"),
        to_json_document(response_sql).alias("response_json"),
    )

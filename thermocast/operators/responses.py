"""Parse JSON forecast responses into typed, dated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.json import parse_json_document
from thermocast.settings import FORECAST_SEGMENT, HISTORY_SEGMENT

# Client-facing response fields. Spark populates _corrupt_record if a value has the wrong type.
_RESPONSE_SCHEMA = """model_name STRING, months_ahead DOUBLE,
    historical ARRAY<STRUCT<Date: STRING, Temperature_Anomaly: DOUBLE>>,
    forecast ARRAY<STRUCT<Date: STRING, co2: DOUBLE, Temperature_Forecast: DOUBLE>>, _corrupt_record STRING"""

_IS_DATE = r"(day RLIKE r'\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z' AND try_cast(day AS DATE) IS NOT NULL) IS TRUE"


def parse_responses(documents: DataFrame) -> DataFrame:
    """Parse ``response_json`` into a ``response`` struct, setting ``problem`` to ``unreadable``, ``invalid_date`` or null."""
    missing_array_sql = "response.historical IS NULL OR response.forecast IS NULL"
    is_malformed = F.expr(
        f"response._corrupt_record IS NOT NULL OR {missing_array_sql}"
    )
    has_valid_dates = F.expr(
        f"forall(concat(response.historical.Date, response.forecast.Date), day -> {_IS_DATE})"
    )
    parse_error = F.when(
        parse_json_document("response_json").isNull() | is_malformed, "unreadable"
    )
    # Wrap from_json in a generator so that the optimizer does not re-parse the JSON for every field.
    parsed_responses = documents.select(
        "*",
        F.explode_outer(F.array(F.from_json("response_json", _RESPONSE_SCHEMA))).alias(
            "response"
        ),
    )
    return parsed_responses.select(
        "series_id",
        "response",
        parse_error.when(~has_valid_dates, "invalid_date").alias("problem"),
    )


def explode_responses(parsed_responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per historical or forecast entry, labelled by segment."""
    historical_entry_sql = f"""named_struct('month_start', date(entry.Date), 'segment_name', '{HISTORY_SEGMENT}',
        'step_no', int(NULL), 'co2', double(NULL), 'anomaly_value', entry.Temperature_Anomaly)"""
    forecast_entry_sql = f"""named_struct('month_start', date(entry.Date), 'segment_name', '{FORECAST_SEGMENT}',
        'step_no', place + 1, 'co2', entry.co2, 'anomaly_value', entry.Temperature_Forecast)"""
    entries_sql = f"""concat(transform(response.historical, entry -> {historical_entry_sql}),
                         transform(response.forecast, (entry, place) -> {forecast_entry_sql}))"""
    metadata_exprs = (
        "response.model_name",
        "try_cast(response.months_ahead AS INT) AS months_ahead",
    )
    rows = parsed_responses.filter("problem IS NULL").selectExpr(
        "series_id", *metadata_exprs, f"inline({entries_sql})"
    )
    return rows.select(
        "series_id",
        "month_start",
        "segment_name",
        "model_name",
        "months_ahead",
        "step_no",
        "co2",
        "anomaly_value",
    )

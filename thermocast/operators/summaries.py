"""Parse and build the per-series JSON summaries written by each training session."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.functions.dates import timestamp_literal
from thermocast.functions.json import (
    json_integer,
    json_number,
    json_object,
    json_string,
    json_strings,
    json_keys_in_order,
    parse_json_document,
)
from thermocast.functions.metrics import candidate_rank
from thermocast.functions.numbers import finite_or_null
from thermocast.operators.evaluation import SESSION_KEY
from thermocast.operators.skew import get_latest_by_key

WRITE_ORDER = ["written_at", "summary_id"]

_METRICS = ("rmse", "mae", "r2")


def get_latest_summaries(documents: DataFrame) -> DataFrame:
    """Return the latest summary document for each series, even if it is malformed."""
    return get_latest_by_key(documents, ["series_id"], WRITE_ORDER, ["summary_json"])


def _parse_documents(documents: DataFrame) -> DataFrame:
    """Add the parsed ``document`` (null if malformed), its ``metrics`` map and its ``best_model_name``."""
    # Wrapping the parse in a generator stops the optimizer from re-evaluating it in downstream filters.
    parsed = documents.select(
        "*",
        F.explode_outer(F.array(parse_json_document("summary_json"))).alias("document"),
    )
    fields = {
        "metrics": json_object("document", "$.metrics"),
        "best_model_name": json_string("document", "$.best_model_name"),
    }
    return parsed.withColumns(fields)


def extract_best_rmse(documents: DataFrame) -> DataFrame:
    """Replace ``summary_json`` with the best model's RMSE and a ``verdict`` naming the first failed check."""
    verdict = """CASE WHEN document IS NULL THEN 'unreadable'
                      WHEN best_model_name IS NULL THEN 'no_best'
                      WHEN map_contains_key(metrics, best_model_name) IS NOT TRUE THEN 'best_not_in_metrics'
                      WHEN best_rmse IS NULL THEN 'no_rmse'
                      ELSE 'ok' END AS verdict"""
    n_models = "if(document IS NULL, NULL, coalesce(array_size(map_keys(metrics)), 0)) AS n_models"
    passthrough_columns = [
        column for column in documents.columns if column != "summary_json"
    ]
    return (
        _parse_documents(documents)
        .withColumn("best_rmse", json_number("metrics[best_model_name]", "$.rmse"))
        .selectExpr(
            *passthrough_columns, verdict, "best_model_name", "best_rmse", n_models
        )
    )


def build_leaderboard(summaries: DataFrame) -> DataFrame:
    """Rank each series' models by RMSE, breaking ties by document order. Expects one document per series."""
    is_available = "array_contains(available, model_name) IS TRUE AS is_available"
    return (
        _parse_documents(summaries)
        .withColumn("available", json_strings("document", "$.available_models"))
        .select(
            "*",
            F.posexplode(json_keys_in_order("summary_json", "metrics")).alias(
                "entry", "model_name"
            ),
        )
        .filter("map_contains_key(metrics, model_name)")
        .withColumns(
            {name: json_number("metrics[model_name]", f"$.{name}") for name in _METRICS}
        )
        .selectExpr("*", "model_name <=> best_model_name AS is_best", is_available)
        .withColumn(
            "place",
            F.expr(
                "row_number() OVER (PARTITION BY series_id ORDER BY rmse NULLS LAST, entry)"
            ),
        )
        .select(
            "series_id",
            "model_name",
            "place",
            "rmse",
            "mae",
            "r2",
            "is_best",
            "is_available",
        )
    )


def build_series_status(summaries: DataFrame, tested_models: DataFrame) -> DataFrame:
    """Return the status of each series with a parseable summary, plus its best model's test results in one session."""
    statuses = _parse_documents(summaries).filter("document IS NOT NULL")
    statuses = statuses.select(
        "series_id",
        json_integer("document", "$.summary.rows").alias("n_rows"),
        json_string("document", "$.summary.start_date").alias("start_date"),
        json_string("document", "$.summary.end_date").alias("end_date"),
        "best_model_name",
        json_number("document", "$.noise_scale").alias("noise_scale"),
        F.array_size(json_strings("document", "$.available_models")).alias("n_models"),
    )
    best_model_months = "sort_array(flatten(collect_list(if(model_name = best_model_name, months, NULL)))) AS months"
    return (
        statuses.join(tested_models, "series_id", "left")
        .groupBy(*statuses.columns, "session_id")
        .agg(F.expr(best_model_months))
        .selectExpr(
            *statuses.columns,
            "session_id",
            "CAST(months.month_start AS ARRAY<STRING>) AS test_dates",
            "months.actual AS actuals",
            "months.prediction AS predictions",
        )
    )


def build_summary_documents(
    scores: DataFrame, data_summaries: DataFrame, written_at: datetime
) -> DataFrame:
    """Build a nested summary ``document`` per series and session. ``scores`` must have an ``is_best`` column."""
    metrics = F.struct(*(finite_or_null(name).alias(name) for name in _METRICS))
    model = F.struct(
        candidate_rank().alias("rank"), "model_name", metrics.alias("metrics")
    )
    sessions = scores.groupBy(*SESSION_KEY).agg(
        F.sort_array(F.collect_list(model)).alias("models"),
        F.expr("first(struct(model_name, noise_scale)) FILTER (WHERE is_best) AS best"),
    )
    means = [
        finite_or_null(name).alias(name) for name in ("temperature_mean", "co2_mean")
    ]
    document = F.struct(
        F.struct(
            F.expr("coalesce(n_rows, 0) AS rows"), "start_date", "end_date", *means
        ).alias("summary"),
        F.expr("map_from_arrays(models.model_name, models.metrics) AS metrics"),
        F.expr("best.model_name AS best_model_name"),
        F.expr("models.model_name AS available_models"),
        finite_or_null("best.noise_scale").alias("noise_scale"),
    )
    documents = sessions.join(data_summaries, "series_id", "left").select(
        *SESSION_KEY,
        timestamp_literal(written_at).alias("written_at"),
        document.alias("document"),
    )
    # Range partitioning writes a small session to one file and spreads a large one across many tasks.
    return documents.withColumn("session", F.col("session_id")).repartitionByRange(
        "session", "series_id"
    )

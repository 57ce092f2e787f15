"""Streaming jobs for training session outputs: test predictions and summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.functions.numbers import is_within_limit
from thermocast.operators import evaluation, summaries
from thermocast.settings import RMSE_LIMIT
from thermocast.sources.inputs import Source, stream_input
from thermocast.sources.store import Table
from thermocast.sources.workspace import resolve_output_folder
from thermocast.streaming.runner import Pace, run_stream

_TOTALS_KEY = ["session_id", "model_name"]
_TOTALS_SCHEMA = """session_id STRING, model_name STRING, n_rows BIGINT, n_unusable BIGINT,
    residuals DOUBLE, absolute_residuals DOUBLE, squared_residuals DOUBLE"""

_MARKER_SCHEMA = """series_id BIGINT, n_passed BIGINT, n_failed BIGINT,
    live STRUCT<written_at: TIMESTAMP_NTZ, summary_id: BIGINT, best_model_name: STRING, best_rmse: DOUBLE>,
    newest STRUCT<written_at: TIMESTAMP_NTZ, summary_id: BIGINT, passed: BOOLEAN>"""


def _filter_unseen_months(test_months: DataFrame, seen_months: DataFrame) -> DataFrame:
    """Remove each model's ``seen_months`` from ``test_months``, dropping models with no months left."""
    seen_by_model = seen_months.groupBy(*evaluation.MODEL_KEY).agg(
        F.expr("flatten(collect_list(months)) AS known")
    )
    unseen_months = F.expr("if(known IS NULL, months, array_except(months, known))")
    return (
        test_months.join(seen_by_model, evaluation.MODEL_KEY, "left")
        .withColumn("months", unseen_months)
        .filter("size(months) > 0")
    )


def _compute_error_totals(test_months: DataFrame) -> DataFrame:
    """Compute the row counts and residual sums needed for error metrics, per session and model."""
    residuals = evaluation.explode_test_months(test_months).selectExpr(
        *_TOTALS_KEY, "actual - prediction AS residual"
    )
    return residuals.groupBy(*_TOTALS_KEY).agg(
        F.expr("count(residual) AS n_rows"),
        F.expr("count_if(residual IS NULL) AS n_unusable"),
        F.expr("sum(residual) AS residuals"),
        F.expr("sum(abs(residual)) AS absolute_residuals"),
        F.expr("sum(residual * residual) AS squared_residuals"),
    )


def _merge_error_totals(totals: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(column).alias(column)
        for column in totals.columns
        if column not in _TOTALS_KEY
    ]
    return totals.groupBy(*_TOTALS_KEY).agg(*sum_exprs)


def stream_prediction_metrics(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain running error metrics per session and model as test predictions arrive.

    ``seen_predictions`` tracks the months already counted, so each micro-batch adds only
    new months to the totals in ``session_errors``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    prediction_stream = stream_input(
        spark, source, "test_predictions", pace.files_per_batch
    )
    seen_predictions_table = Table(
        spark,
        f"{output_folder}/seen_predictions",
        evaluation.collect_test_months(prediction_stream).schema,
    )
    totals = Table(
        spark, f"{output_folder}/session_errors", _TOTALS_SCHEMA, key=_TOTALS_KEY
    )

    def update_error_totals(batch_df: DataFrame, batch_label: str) -> None:
        seen_months = seen_predictions_table.lookup(
            batch_df.select("session_id", "series_id")
        )
        new_months = seen_predictions_table.append(
            _filter_unseen_months(
                evaluation.collect_test_months(batch_df), seen_months
            ),
            batch_label,
        )
        totals.merge(
            _compute_error_totals(new_months), _merge_error_totals, batch_label
        )

    run_stream(prediction_stream, seen_predictions_table, pace, update_error_totals)
    return totals.read().selectExpr(
        *_TOTALS_KEY,
        "n_rows",
        "n_unusable",
        "sqrt(try_divide(squared_residuals, n_rows)) AS rmse",
        "try_divide(absolute_residuals, n_rows) AS mae",
        "try_divide(residuals, n_rows) AS bias",
    )


def _apply_quality_gate(documents: DataFrame, rmse_limit: float) -> DataFrame:
    return (
        summaries.extract_best_rmse(documents)
        .withColumn("passed", is_within_limit("best_rmse", rmse_limit))
        .withColumn(
            "failure",
            F.expr(
                "CASE WHEN verdict != 'ok' THEN verdict WHEN NOT passed THEN 'over_limit' END"
            ),
        )
    )


def _build_markers(documents: DataFrame) -> DataFrame:
    """Build one partial marker per document from its quality gate result, to be merged by series."""
    return documents.selectExpr(
        "series_id",
        "bigint(passed) AS n_passed",
        "bigint(NOT passed) AS n_failed",
        "if(passed, struct(written_at, summary_id, best_model_name, best_rmse), NULL) AS live",
        "struct(written_at, summary_id, passed) AS newest",
    )


def _merge_markers(markers: DataFrame) -> DataFrame:
    return markers.groupBy("series_id").agg(
        F.sum("n_passed").alias("n_passed"),
        F.sum("n_failed").alias("n_failed"),
        F.max("live").alias("live"),
        F.max("newest").alias("newest"),
    )


def stream_summary_promotions(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    rmse_limit: float = RMSE_LIMIT,
    pace: Pace = Pace(),
) -> DataFrame:
    """Apply the RMSE quality gate to incoming summaries and point each series' marker to its latest passing model.

    Markers are stored in ``live_markers``. Every document is recorded in ``judged_summaries``,
    with the reason in the ``failure`` column if it fails the gate.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    summary_stream = stream_input(spark, source, "summary_docs", pace.files_per_batch)
    documents = Table(
        spark,
        f"{output_folder}/judged_summaries",
        _apply_quality_gate(summary_stream, rmse_limit).schema,
    )
    markers = Table(
        spark,
        f"{output_folder}/live_markers",
        _MARKER_SCHEMA,
        key=["series_id"],
        clustered=True,
    )

    def update_markers(batch_df: DataFrame, batch_label: str) -> None:
        new_documents = documents.append(
            _apply_quality_gate(documents.unseen(batch_df, "summary_id"), rmse_limit),
            batch_label,
        )
        markers.merge(_build_markers(new_documents), _merge_markers, batch_label)

    run_stream(summary_stream, documents, pace, update_markers)
    return markers.read().selectExpr(
        "series_id",
        "live.summary_id",
        "live.best_model_name",
        "live.best_rmse AS rmse",
        "n_passed",
        "n_failed",
        "newest.passed AS latest_passed",
    )

"""Jobs that write per-series summary documents and build reports from stored summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.functions.dates import utc_now
from thermocast.functions.json import to_json_document
from thermocast.operators import evaluation, history, summaries
from thermocast.operators.skew import repartition_small_scan
from thermocast.plans.reading import read_history, read_tested_models
from thermocast.sources.inputs import Source, read_input
from thermocast.sources.model_store import ModelStore


def write_summary_documents(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the summary JSON for each series' latest session and return the stored documents.

    Documents are written to the model store's ``summaries``, in one folder per session. An existing
    document is replaced only if its content has changed.
    """
    session_key = evaluation.SESSION_KEY
    table = ModelStore(spark, out_dir).summaries
    metrics = evaluation.flag_best_model(
        evaluation.compute_model_metrics(
            read_tested_models(spark, source, latest_only=True)
        )
    )
    documents = summaries.build_summary_documents(
        metrics, history.summarize(read_history(spark, source)), utc_now()
    )
    new_docs, existing_docs = (
        df.withColumn("text", to_json_document("document"))
        for df in (documents, table.read())
    )
    changed_docs = table.upsert(
        new_docs.join(existing_docs, [*session_key, "text"], "left_anti")
    )
    unchanged_docs = existing_docs.join(metrics, session_key, "left_semi").join(
        changed_docs, session_key, "left_anti"
    )
    return changed_docs.unionByName(unchanged_docs.drop("text")).select(
        *session_key,
        "document.best_model_name",
        F.size("document.available_models").alias("n_models"),
        to_json_document("document").alias("summary_json"),
    )


def parse_summary_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the best model's RMSE from each stored summary, or report which field is missing.

    ``verdict`` is ``unreadable``, ``no_best``, ``best_not_in_metrics``, ``no_rmse`` or ``ok``. A document
    with an unquoted NaN still parses, but neither NaN nor a quoted number is a valid RMSE.
    """
    return summaries.extract_best_rmse(
        repartition_small_scan(read_input(spark, source, "summary_docs"))
    ).drop("written_at")


def model_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the models in each series' latest summary by test RMSE.

    Models without a valid RMSE rank last. Series whose latest summary cannot be parsed are omitted.
    """
    return summaries.build_leaderboard(
        summaries.get_latest_summaries(read_input(spark, source, "summary_docs"))
    )


def status_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each series' stored data summary, best model, noise scale and test predictions.

    Metrics come from the latest summary. The three array columns hold the best model's test results from
    the latest session, ordered by month. Nothing is recomputed.
    """
    latest_summaries = summaries.get_latest_summaries(
        read_input(spark, source, "summary_docs")
    )
    return summaries.build_series_status(
        latest_summaries, read_tested_models(spark, source, latest_only=True)
    )

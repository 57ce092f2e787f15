"""Test the side outputs, error handling and idempotency of ingestion, feature, tracking and summary jobs."""

import json
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests import brute_force as slow
from tests.odd_tables import BOUNDARY_TIMESTAMPS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    close,
    failing_write,
    read_json_lines,
    run_sql,
    collect_tuples,
    write_input,
)
from thermocast.plans import (
    evaluation_sql,
    features,
    ingestion,
    ingestion_sql,
    observations,
    observations_sql,
    summaries,
    tracking,
    tracking_sql,
)
from thermocast.settings import ALL_MODELS
from thermocast.sources.inputs import Inputs
from thermocast.sources.model_store import ModelStore
from thermocast.sources.store import read_saved


def expected_file_verdicts(folder, *verdicts):
    return [
        row[:4]
        for row in collect_tuples(run_sql(ingestion_sql.FILE_VERDICTS, folder))
        if row[3] in verdicts
    ]


@pytest.mark.parametrize("kind", ["temperature", "co2"])
def test_files_with_invalid_headers_are_written_to_rejects(
    spark, odd_dir, tmp_path, kind
):
    monthly_df = getattr(ingestion, f"ingest_{kind}_files")(spark, odd_dir, tmp_path)
    expected_rejects = [
        row for row in expected_file_verdicts(odd_dir, "bad_header") if kind in row[1]
    ]
    assert_rows_equal(read_saved(spark, tmp_path / f"{kind}_rejects"), expected_rejects)
    assert_rows_equal(read_saved(spark, tmp_path / kind), collect_tuples(monthly_df))


def test_missing_and_invalid_files_are_written_to_frame_rejects(
    spark, odd_dir, tmp_path
):
    ingestion.build_frame_from_files(spark, odd_dir, tmp_path)
    assert_rows_equal(
        read_saved(spark, tmp_path / "frame_rejects"),
        expected_file_verdicts(odd_dir, "missing", "bad_header"),
    )


def test_empty_frame_raises_unless_allowed(spark, tmp_path):
    write_input(
        tmp_path,
        "data_files",
        [
            (
                1,
                1,
                "legacy/co2.csv",
                BOUNDARY_TIMESTAMPS[0],
                "year,month,average\n2020,1,1.0",
            )
        ],
    )
    with pytest.raises(ValueError, match="No series has a month"):
        ingestion.build_frame_from_files(spark, tmp_path)
    assert ingestion.build_frame_from_files(spark, tmp_path, allow_empty=True).isEmpty()


def test_missing_column_or_table_raises(spark, odd_dir, tmp_path):
    spark.read.parquet(f"{odd_dir}/temp_matrix.parquet").drop("m_may").write.parquet(
        f"{tmp_path}/temp_matrix.parquet"
    )
    with pytest.raises(ValueError, match="temp_matrix lacks required columns: m_may"):
        ingestion.build_frame_from_tables(spark, tmp_path)
    with pytest.raises(ValueError, match="co2_monthly lacks required columns: row_id"):
        ingestion.build_frame_from_tables(
            spark, Inputs(odd_dir, {"co2_monthly": spark.range(1)})
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        observations.dataset_summary(spark, tmp_path)


def test_upsert_is_idempotent_after_failure(spark, odd_dir, tmp_path):
    with failing_write("monthly", after_writing=True), pytest.raises(
        OSError, match="made-up"
    ):
        observations.upsert_observations(
            spark, odd_dir, tmp_path, received_since="2025-07-01"
        )
    for _ in range(2):
        merged_df = observations.upsert_observations(
            spark, odd_dir, tmp_path, received_since="2025-07-01"
        )
        assert_matches_sql(merged_df, observations_sql.MERGED_MONTHS, odd_dir)


def test_series_too_short_to_train_are_rejected(spark, odd_dir, tmp_path):
    readiness = features.training_readiness(spark, odd_dir, tmp_path).collect()
    assert_rows_equal(
        read_saved(spark, tmp_path / "readiness_rejects"),
        [row for row in readiness if row.n_history < 14],
    )


def test_scalers_store_training_statistics(spark, odd_dir, tmp_path):
    features.standardize_features(spark, odd_dir, tmp_path)
    expected = []
    for series_id, train, _ in slow.get_trainable_series(odd_dir):
        inputs = np.array([row.inputs for row in train])
        scales = np.where(np.ptp(inputs, axis=0) > 0, inputs.std(axis=0), 1)
        expected.append(
            (
                series_id,
                *np.column_stack([inputs.mean(axis=0), scales]).ravel().tolist(),
            )
        )
    assert_rows_equal(read_saved(spark, tmp_path / "scalers"), expected)


def test_train_share_is_configurable_and_validated(spark, odd_dir):
    train_df = features.chronological_split(spark, odd_dir, train_share=0.5).filter(
        "is_train"
    )
    expected = [
        (series_id, (len(train) + len(test)) // 2)
        for series_id, train, test in slow.get_trainable_series(odd_dir)
    ]
    assert_rows_equal(train_df.groupBy("series_id").count(), expected)
    with pytest.raises(ValueError, match="training share"):
        features.chronological_split(spark, odd_dir, train_share=1)


def test_run_logging_is_idempotent_and_links_child_runs_to_parents(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        assert_matches_sql(
            tracking.log_training_runs(spark, odd_dir, tmp_path),
            tracking_sql.LOGGED_METRICS,
            odd_dir,
        )
    runs = ModelStore(spark, tmp_path).runs.read().collect()
    parent_ids = {
        (run.series_id, run.run_tags["session_id"]): run.run_id
        for run in runs
        if run.parent_run_id is None
    }
    assert len({run.run_id for run in runs}) == len(runs)
    for run in runs:
        assert (run.parent_run_id or run.run_id) == parent_ids[
            run.series_id, run.run_tags["session_id"]
        ]


def expected_summaries(folder):
    """Map each series ID to its latest session ID and that session's expected summary document."""
    metrics, latest_session = defaultdict(dict), {}
    for series_id, session_id, name, n_rows, *metric_values in collect_tuples(
        run_sql(evaluation_sql.PREDICTION_METRICS, folder)
    ):
        latest_session[series_id] = max(session_id, latest_session.get(series_id, ""))
        if n_rows:
            metrics[series_id, session_id][name] = dict(
                zip(["rmse", "mae", "r2"], metric_values)
            )
    dataset_stats = {
        row[0]: row[1:]
        for row in collect_tuples(run_sql(observations_sql.DATASET_SUMMARY, folder))
    }
    summary_keys = ["rows", "start_date", "end_date", "temperature_mean", "co2_mean"]
    expected = {}
    for series_id, session_id, best_model_name, _, noise_scale, _ in collect_tuples(
        run_sql(evaluation_sql.BEST_MODELS, folder)
    ):
        if session_id == latest_session[series_id]:
            names = metrics[series_id, session_id].keys()
            expected[series_id] = session_id, {
                "summary": dict(
                    zip(
                        summary_keys,
                        dataset_stats.get(series_id, (0, None, None, None, None)),
                    )
                ),
                "metrics": metrics[series_id, session_id],
                "best_model_name": best_model_name,
                "available_models": [name for name in ALL_MODELS if name in names]
                + sorted(names - set(ALL_MODELS)),
                "noise_scale": noise_scale,
            }
    return expected


def test_summary_documents_are_written_once_to_their_session_partition(
    spark, data_dir, tmp_path
):
    expected = expected_summaries(data_dir)
    for _ in range(2):
        result = summaries.write_summary_documents(spark, data_dir, tmp_path).collect()
        assert (
            len(result)
            == len(expected)
            == len(read_json_lines(tmp_path, "summaries/*/*/*.json"))
        )
        for row in result:
            session_id, document = expected[row.series_id]
            assert row[1:4] == (
                session_id,
                document["best_model_name"],
                len(document["metrics"]),
            )
            assert close(json.loads(row.summary_json), document)
    for series_id, (session_id, document) in expected.items():
        records = read_json_lines(tmp_path, f"summaries/*/session={session_id}/*.json")
        assert close(
            [
                record["document"]
                for record in records
                if record["series_id"] == series_id
            ],
            [document],
        )

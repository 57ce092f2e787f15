"""Check that a model store stays consistent when reused across jobs or after a failure."""

import pytest

from tests.odd_tables import BOUNDARY_TIMESTAMPS, write_deliveries, month
from tests.support import collect_tuples, write_input
from thermocast.functions.dates import utc_now
from thermocast.plans import forecasts, release, summaries
from thermocast.sources.model_store import ModelStore
from thermocast.sources.store import read_saved

FAST_TRAINING_OPTIONS = {"candidates": ["Linear Regression", "Decision Tree"]}


@pytest.fixture
def store(spark, tmp_path):
    write_input(tmp_path, "model_versions", [])
    observations = [
        (i, 1 + i % 2 * 8, month(i // 2), i % 7 / 10, 400.0 + i, BOUNDARY_TIMESTAMPS[0])
        for i in range(80)
    ]
    write_input(tmp_path, "observations", observations)
    return ModelStore(spark, tmp_path / "store")


def collect_served_forecasts(spark, store):
    forecast_df = forecasts.forecast_production_models(
        spark, store.as_inputs(), months_ahead=1
    )
    return sorted(
        collect_tuples(forecast_df.select("series_id", "version", "forecast"))
    )


def test_summary_is_updated_when_predictions_are_added_to_session(
    spark, tmp_path, store
):
    for n_models, (name, prediction) in enumerate(
        {"Linear Regression": 0.5, "Decision Tree": 0.9}.items(), 1
    ):
        write_input(
            tmp_path,
            "test_predictions",
            [(1, "20260101_030000", name, month(0), 1.0, prediction)],
        )
        [row] = summaries.write_summary_documents(
            spark, tmp_path, store.folder
        ).collect()
        assert (row.best_model_name, row.n_models) == (name, n_models)
        assert collect_tuples(
            store.summaries.read().select("document.best_model_name")
        ) == [(name,)]


def test_rollback_restores_previous_forecast(spark, tmp_path, store):
    for run_index, anomaly in enumerate([0.25, 0.75]):
        released_at = utc_now().isoformat()
        write_deliveries(tmp_path, run_index, {1: [anomaly] * 40})
        release.nightly_train_and_promote(
            spark, tmp_path, store.folder, **FAST_TRAINING_OPTIONS
        )
    assert collect_served_forecasts(spark, store) == [(1, 2, 0.75)]
    release.rollback_production_versions(
        spark, tmp_path, store.folder, released_at=released_at
    )
    assert collect_served_forecasts(spark, store) == [(1, 1, 0.25)]


def test_forecast_overflow_fails_smoke_gate_and_strict_nightly_job(
    spark, tmp_path, store
):
    # The fitted coefficient is 1e70, so test predictions stay finite but a five-step recursive forecast overflows.
    write_deliveries(tmp_path, 0, {1: [0.25] * 40, 2: [0] * 26 + [1, 1e70, 1, 1, 1, 1]})
    with pytest.raises(release.GatesFailed, match="1 series"):
        options = {
            "candidates": ["Linear Regression"],
            "rmse_limit": 1e300,
            "strict": True,
        }
        release.nightly_train_and_promote(spark, tmp_path, store.folder, **options)
    verdicts_df = read_saved(spark, store.path("session_verdicts")).select(
        "series_id", "rmse_ok", "smoke_ok"
    )
    assert sorted(collect_tuples(verdicts_df)) == [(1, True, True), (2, True, False)]
    assert sorted(
        collect_tuples(store.registry.read().select("series_id", "stage_name"))
    ) == [(1, "Production"), (2, "None")]

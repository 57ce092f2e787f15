"""Test the model store state after release jobs, including reruns and partial failures."""

from datetime import datetime

import pytest

from tests import brute_force as slow
from tests.odd_tables import BOUNDARY_TIMESTAMPS, make_co2_file, make_temperature_file
from tests.support import (
    assert_rows_equal,
    close,
    failing_write,
    read_input_rows,
    read_json_lines,
    collect_tuples,
    write_input,
)
from thermocast.functions.dates import utc_now
from thermocast.plans import forecasts, release
from thermocast.sources.inputs import Inputs, read_input
from thermocast.sources.model_store import ModelStore
from thermocast.sources.store import read_saved

FAST_TRAINING_OPTIONS = {"candidates": ["Linear Regression", "Decision Tree"]}


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, tmp_path / "store")


def read_registry_stages(store):
    """Map each (series ID, version) to its stage under the default registry name."""
    rows = store.registry.read().filter("registry_name = 'anomaly_model'").collect()
    stages = {(row.series_id, int(row.version_text)): row.stage_name for row in rows}
    assert len(stages) == len(rows) == len({row.version_id for row in rows})
    return stages


def read_input_stages(folder):
    rows = [
        row
        for row in read_input_rows(folder, "model_versions")
        if row["registry_name"] == "anomaly_model"
    ]
    return {
        (row["series_id"], int(row["version_text"])): row["stage_name"] for row in rows
    }


def expected_stages_after_promotion(initial_stages, promoted):
    """Return the stages after moving each series' ``promoted`` version to Production and archiving any it replaces."""
    archived = {
        key: "Archived"
        for key, stage in initial_stages.items()
        if key[0] in promoted and stage == "Production"
    }
    return initial_stages | archived | dict.fromkeys(promoted.items(), "Production")


def test_quality_gates_are_configurable_and_raise_in_strict_mode(spark, odd_dir, store):
    def count_passed(**limits):
        return (
            release.quality_gate_verdicts(spark, odd_dir, **limits)
            .filter("passed")
            .count()
        )

    assert (
        0
        == count_passed(latency_limit_ms=1)
        < count_passed()
        < count_passed(rmse_limit=9, latency_limit_ms=900)
    )
    unregistered_df = release.quality_gate_verdicts(
        spark, odd_dir, registry_name="other"
    )
    assert unregistered_df.filter("rmse_source = 'registry'").isEmpty()
    with pytest.raises(release.GatesFailed):
        release.quality_gate_verdicts(spark, odd_dir, store.folder, strict=True)
    assert read_saved(spark, store.path("gate_verdicts")).count() == len(
        read_input_rows(odd_dir, "series_catalog")
    )


def test_promotion_is_atomic_and_idempotent(spark, odd_dir, store):
    store.registry.overwrite(
        spark.read.parquet(f"{odd_dir}/model_versions.parquet").selectExpr(
            "*", "'' model_name"
        )
    )
    with failing_write("registry"), pytest.raises(OSError, match="made-up"):
        release.promote_model_versions(spark, odd_dir, store.folder)
    assert read_registry_stages(store) == read_input_stages(odd_dir)

    new_stages = collect_tuples(
        release.promote_model_versions(spark, odd_dir, store.folder).select(
            "version_id", "new_stage"
        )
    )
    assert read_registry_stages(store) != read_input_stages(odd_dir)
    assert (
        release.promote_model_versions(spark, odd_dir, store.folder)
        .filter("old_stage != new_stage")
        .isEmpty()
    )
    assert_rows_equal(
        store.registry.read().select("version_id", "stage_name"), new_stages
    )


def test_registration_is_idempotent_and_preserves_existing_versions(
    spark, odd_dir, store
):
    added = release.register_best_models(spark, odd_dir, store.folder).collect()
    assert (
        added and release.register_best_models(spark, odd_dir, store.folder).isEmpty()
    )
    assert read_registry_stages(store) == read_input_stages(odd_dir) | {
        (row.series_id, row.new_version): "None" for row in added
    }


def test_promotion_evaluates_versions_registered_in_store(spark, odd_dir, store):
    release.register_best_models(spark, odd_dir, store.folder)
    latest_versions = dict(sorted(read_registry_stages(store)))
    result_df = release.promote_model_versions(spark, odd_dir, store.folder)
    promoted = result_df.filter(
        "new_stage = 'Production' AND old_stage != new_stage"
    ).collect()
    assert promoted and all(
        int(row.version_text) == latest_versions[row.series_id] for row in promoted
    )


def test_rollback_leaves_only_restored_version_in_production(spark, odd_dir, store):
    def roll_back():
        affected_df = release.rollback_production_versions(
            spark, odd_dir, store.folder, released_at="2026-01-10"
        )
        return affected_df.filter("rolled_back").collect()

    restored = roll_back()
    assert restored and not roll_back()
    assert read_registry_stages(store) == expected_stages_after_promotion(
        read_input_stages(odd_dir), {row.series_id: row.to_version for row in restored}
    )


def test_production_markers_are_upserted_by_series(spark, sample_dir, store):
    written = release.write_production_markers(
        spark, sample_dir, store.folder
    ).collect()
    [first_promoted_at] = {
        marker["promoted_at"]
        for marker in read_json_lines(store.folder, "markers/*/*.json")
    }
    assert (
        first_promoted_at.endswith("Z")
        and datetime.fromisoformat(first_promoted_at[:-1]) <= utc_now()
    )
    rewritten = release.write_production_markers(
        spark, sample_dir, store.folder, rmse_limit=0.25
    ).collect()
    assert 0 < len(rewritten) < len(written)
    assert_rows_equal(store.markers.read().drop("promoted_at"), written)
    assert_rows_equal(
        store.markers.read()
        .filter(f"promoted_at > '{first_promoted_at}'")
        .drop("promoted_at"),
        rewritten,
    )


def test_nightly_job_promotes_exactly_the_best_models_that_pass_gates(
    spark, data_dir, store
):
    result = release.nightly_train_and_promote(spark, data_dir, store.folder).collect()
    initial_stages = read_input_stages(data_dir)
    histories = slow.file_histories(data_dir)
    assert {row.series_id for row in result} == {
        row["series_id"] for row in read_input_rows(data_dir, "data_files")
    }
    assert {row.promoted for row in result if row.trained} == {True, False}
    for row in result:
        history = histories.get(row.series_id, ())
        series_stages = {
            version: stage
            for (series_id, version), stage in initial_stages.items()
            if series_id == row.series_id
        }
        production_version = max(
            (
                version
                for version, stage in series_stages.items()
                if stage == "Production"
            ),
            default=None,
        )
        if len(history) < 14:
            assert row[1:] == (
                len(history),
                False,
                None,
                None,
                None,
                None,
                False,
                production_version,
            )
            continue
        train, test = slow.split(history)
        linear_rmse = slow.evaluate_model(slow.linear_model(train), test)[0]
        assert (
            close(row.rmse, linear_rmse)
            if row.best_model_name == "Linear Regression"
            else row.rmse < linear_rmse
        )
        version, passes = max(series_stages, default=0) + 1, row.rmse <= 0.5
        assert row[1:3] + row[5:] == (
            len(history),
            True,
            version,
            True,
            passes,
            version if passes else production_version,
        )
    registered = {
        (row.series_id, row.new_version): "None" for row in result if row.trained
    }
    promoted = {row.series_id: row.new_version for row in result if row.promoted}
    assert read_registry_stages(store) == expected_stages_after_promotion(
        initial_stages | registered, promoted
    )


@pytest.mark.parametrize("broken_table", ["summaries", "session_verdicts"])
def test_failed_nightly_job_promotes_nothing_and_resumes_without_duplicates(
    spark, odd_dir, store, broken_table
):
    with failing_write(broken_table), pytest.raises(OSError, match="made-up"):
        release.nightly_train_and_promote(
            spark, odd_dir, store.folder, session_id="night", **FAST_TRAINING_OPTIONS
        )
    initial_stages = read_input_stages(odd_dir)
    assert all(
        stage == initial_stages.get(key, "None")
        for key, stage in read_registry_stages(store).items()
    )

    result_df = release.nightly_train_and_promote(
        spark, odd_dir, store.folder, session_id="night", **FAST_TRAINING_OPTIONS
    )
    n_trained = result_df.filter("trained").count()
    assert not result_df.filter("promoted").isEmpty()
    assert len(read_registry_stages(store)) == len(initial_stages) + n_trained
    assert store.runs.read().count() == 3 * n_trained
    assert store.summaries.read().count() == n_trained


def test_nightly_job_over_time_limit_promotes_nothing(spark, odd_dir, store):
    result_df = release.nightly_train_and_promote(
        spark, odd_dir, store.folder, time_limit_seconds=0.001, **FAST_TRAINING_OPTIONS
    )
    assert result_df.filter("promoted").isEmpty()
    verdicts = read_saved(spark, store.path("session_verdicts")).collect()
    assert verdicts and all(
        row.elapsed_seconds > 0.001 and not row.time_ok for row in verdicts
    )


def test_production_keeps_serving_previous_model_after_failed_gate(
    spark, tmp_path, store
):
    def run_nightly_job(run_index, values):
        texts = {
            "data/temperature.csv": make_temperature_file(values),
            "data/co2.csv": make_co2_file(len(values)),
        }
        files = [
            (2 * run_index + i, 1, path, BOUNDARY_TIMESTAMPS[run_index], text)
            for i, (path, text) in enumerate(texts.items())
        ]
        write_input(tmp_path, "data_files", files)
        file_inputs = Inputs(
            tables={"data_files": read_input(spark, tmp_path, "data_files")}
        )
        [row] = release.nightly_train_and_promote(
            spark, file_inputs, store.folder, **FAST_TRAINING_OPTIONS
        ).collect()
        forecast_df = forecasts.forecast_production_models(
            spark, store.as_inputs(), months_ahead=1
        )
        return (
            row.new_version,
            row.promoted,
            *forecast_df.select("version", "forecast").first(),
        )

    assert run_nightly_job(0, [0.25] * 40) == (1, True, 1, 0.25)
    assert run_nightly_job(1, [i**3 % 17 for i in range(40)]) == (2, False, 1, 0.25)


@pytest.mark.parametrize(
    "job", [release.promote_model_versions, release.write_production_markers]
)
def test_strict_promotion_raises_on_failed_gate(spark, odd_dir, job):
    with pytest.raises(release.GatesFailed):
        job(spark, odd_dir, strict=True)


def test_store_gate_smoke_tests_best_models_and_updates_markers_only_on_pass(
    spark, data_dir
):
    marker_rows = read_input_rows(data_dir, "production_markers")
    markers = {
        row["series_id"]: (row["best_model_name"], row["rmse"]) for row in marker_rows
    }
    smoke_forecasts = {
        series_id: slow.forecast(model, history, 5)[-1].forecast
        for series_id, history, model in slow.get_forecastable_series(data_dir)
    }
    expected = []
    for series_id in markers.keys() | slow.saved_models(data_dir).keys():
        best_model = next(
            iter(slow.saved_models(data_dir).get(series_id, {}).values()), {}
        )
        model = best_model.get("model_name"), best_model.get("test_rmse")
        gates = best_model.get("test_rmse", 1) <= 0.5, series_id in smoke_forecasts
        name, rmse = model if all(gates) else markers.get(series_id, (None, None))
        expected.append(
            (
                series_id,
                *model,
                *gates,
                smoke_forecasts.get(series_id),
                all(gates),
                name,
                rmse if rmse == rmse else -1,
            )
        )
    result_df = release.gate_model_store(spark, data_dir)
    assert_rows_equal(
        result_df.replace(float("nan"), -1.0, "production_rmse"), expected
    )


def test_candidate_and_production_are_compared_on_same_test_months(spark, data_dir):
    models = {row["run_id"]: row for row in read_input_rows(data_dir, "run_models")}
    latest, production, expected = {}, {}, []
    for row in sorted(
        read_input_rows(data_dir, "model_versions"),
        key=lambda row: int(row["version_text"]),
    ):
        if row["registry_name"] == "anomaly_model":
            latest[row["series_id"]] = int(row["version_text"]), models.get(
                row["run_id"]
            )
            if row["stage_name"] == "Production":
                production[row["series_id"]] = latest[row["series_id"]]
    for series_id in (
        series_id
        for series_id in production
        if production[series_id] is not latest[series_id]
    ):
        versions, model_pair = zip(production[series_id], latest[series_id])
        _, test = slow.split(slow.histories(data_dir).get(series_id, ()))
        production_rmse, candidate_rmse = (
            slow.evaluate_model(model, test)[0] if model and test else None
            for model in model_pair
        )
        if all(model_pair) and test:
            verdict = (
                "better"
                if candidate_rmse < production_rmse - 1e-9
                else "worse" if candidate_rmse > production_rmse + 1e-9 else "same"
            )
        else:
            verdict = "no_test_rows" if all(model_pair) else "untraceable"
        expected.append(
            (series_id, *versions, len(test), production_rmse, candidate_rmse, verdict)
        )
    assert {row[-1] for row in expected} >= {"better", "worse", "untraceable"}
    assert_rows_equal(
        release.compare_candidate_with_production(spark, data_dir), expected
    )

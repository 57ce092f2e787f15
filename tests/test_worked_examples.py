"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

from tests.odd_tables import NAN, month
from tests.support import assert_rows_equal, write_input
from thermocast.plans import (
    evaluation,
    features,
    ingestion,
    monitoring,
    observations,
    release,
    tracking,
)

NOON = datetime(2026, 1, 1, 12)
LINEAR = "Linear Regression"
TREE = "Decision Tree"


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def test_ingestion_reports(spark, tmp_path):
    write_input(tmp_path, "series_catalog", [(1, "one", "North", 7)])
    write_input(
        tmp_path,
        "temp_matrix",
        [(10, 1, 2000, ".5", " *** ", "1.0d", "-2e-1", *[None] * 8)],
    )
    readings = [
        (2000, 1, 370.0),
        (2000, 1, 371.0),
        (2000, 2, -99.99),
        (2000, 3, NAN),
        (2000, 13, 372.0),
    ]
    write_input(
        tmp_path,
        "co2_monthly",
        [(row_id, 7, *reading) for row_id, reading in enumerate(readings)],
    )

    cells_df = ingestion.unpivot_temperature_matrix(spark, tmp_path).filter(
        "obs_month <= 5"
    )
    expected_cells = [
        ("Jan", 0.5, "number"),
        ("Feb", None, "marker"),
        ("Mar", None, "junk"),
        ("Apr", -0.2, "number"),
    ]
    assert_rows_equal(
        cells_df,
        [
            (10, obs_month, 1, 2000, *cell)
            for obs_month, cell in enumerate(
                [*expected_cells, ("May", None, "blank")], 1
            )
        ],
    )
    co2_df = ingestion.clean_co2_monthly(spark, tmp_path)
    assert_rows_equal(
        co2_df.select("row_id", "verdict"),
        enumerate("superseded ok placeholder no_value bad_date".split()),
    )
    assert_rows_equal(
        co2_df.filter("co2 IS NOT NULL"), [(1, 7, "ok", date(2000, 1, 1), 371.0)]
    )
    assert_rows_equal(
        ingestion.join_loss_audit(spark, tmp_path), [(1, 1, 1, 1, 2, 1, 0)]
    )


def test_gap_detection_and_calendar_lags(spark, tmp_path):
    observation_rows = [
        (i, 1, month(i), None if i == 3 else i / 10, 400.0, NOON)
        for i in range(18)
        if i != 2
    ]
    write_input(tmp_path, "observations", observation_rows)
    assert_rows_equal(
        observations.history_gaps(spark, tmp_path),
        [(1, date(2000, 3, 1), date(2000, 4, 1), 2, 1)],
    )
    assert_rows_equal(
        features.calendar_lag_features(spark, tmp_path),
        [
            (1, date(2001, 1, 1), 1.2, 400.0, 1.1, 0.0, True),
            (1, date(2001, 2, 1), 1.3, 400.0, 1.2, 0.1, True),
            (1, date(2001, 5, 1), 1.6, 400.0, 1.5, 0.4, False),
            (1, date(2001, 6, 1), 1.7, 400.0, 1.6, 0.5, False),
        ],
    )


def test_evaluation_reports_on_stored_predictions(spark, tmp_path):
    write_input(
        tmp_path, "series_catalog", [(1, "one", "North", 7), (2, "two", "North", 7)]
    )
    predictions = [
        (1, LINEAR, 0, 1.5),
        (1, LINEAR, 1, 0.5),
        (1, TREE, 0, 1.25),
        (2, LINEAR, 0, 2.0),
    ]
    write_input(
        tmp_path,
        "test_predictions",
        [
            (series_id, "s", name, month(i), 1.0, value)
            for series_id, name, i, value in predictions
        ],
    )

    expected_win_rates = [
        ("North", LINEAR, 2, 1, 0.5, 0.75),
        ("North", TREE, 1, 1, 1.0, 0.25),
    ]
    assert_rows_equal(evaluation.model_win_rates(spark, tmp_path), expected_win_rates)
    expected_wide = [
        (1, month(0), 1.0, 1.5, 1.25),
        (1, month(1), 1.0, 0.5, None),
        (2, month(0), 1.0, 2.0, None),
    ]
    assert_rows_equal(
        evaluation.prediction_comparison_wide(spark, tmp_path),
        [(*row, *[None] * 5) for row in expected_wide],
    )
    expected_long = [
        (series_id, month(i), name, 1.0, value)
        for series_id, name, i, value in [*predictions, (1, TREE, 1, None)]
    ]
    assert_rows_equal(
        evaluation.prediction_comparison_long(spark, tmp_path), expected_long
    )


def test_run_tracking_reports_and_registry_audit(spark, tmp_path):
    first_tags = {"session_id": "a", "best_model": TREE}
    second_tags = {"session_id": "b", "best_model": LINEAR}
    runs = [
        (
            1,
            None,
            1,
            "night",
            "FINISHED",
            NOON,
            seconds_after_noon(60),
            None,
            {"best_rmse": 0.4},
            first_tags,
        ),
        (
            2,
            1,
            1,
            TREE,
            "FINISHED",
            seconds_after_noon(1),
            seconds_after_noon(11),
            {"max_depth": "5"},
            {"rmse": 0.4},
            None,
        ),
        (
            3,
            1,
            1,
            LINEAR,
            "FAILED",
            seconds_after_noon(12),
            None,
            {"max_depth": "5"},
            {"rmse": 0.1},
            None,
        ),
        (
            4,
            None,
            1,
            "night",
            "FINISHED",
            seconds_after_noon(100),
            seconds_after_noon(130),
            None,
            {"best_rmse": 0.6},
            second_tags,
        ),
        (
            5,
            4,
            1,
            TREE,
            "FINISHED",
            seconds_after_noon(101),
            seconds_after_noon(106),
            {"max_depth": "5"},
            {"rmse": 0.8},
            None,
        ),
    ]
    write_input(tmp_path, "training_runs", runs)
    versions = [(1, 1, "m", "9", 1), (2, 1, "m", "10", 4), (3, 2, "m", "1", 99)]
    write_input(
        tmp_path,
        "model_versions",
        [(*version, "Production", NOON) for version in versions],
    )

    expected_sessions = [
        ("a", 1, 1, 2, 1, 1, NOON, seconds_after_noon(60), 60.0, 10.0),
        ("b", 1, 1, 1, 0, 0, seconds_after_noon(100), seconds_after_noon(130), 30, 5),
    ]
    assert_rows_equal(
        tracking.training_session_overview(spark, tmp_path), expected_sessions
    )
    assert_rows_equal(
        tracking.run_parameter_comparison(spark, tmp_path),
        [(TREE, "max_depth", "5", 2, 1, 0.6, 0.4, 2)],
    )
    assert_rows_equal(
        tracking.metric_drift_report(spark, tmp_path),
        [(4, 1, 0.6, 1, 0.4, True, True, True)],
    )
    expected_findings = [
        (1, "superseded", 1, "m", "9", 0.4),
        (2, "over_limit", 1, "m", "10", 0.6),
    ]
    assert_rows_equal(
        release.registry_audit(spark, tmp_path),
        [*expected_findings, (3, "missing_run", 2, "m", "1", None)],
    )


def test_service_request_metrics(spark, tmp_path):
    calls = [
        (1, 200, 100.0),
        (1, 200, 100.0),
        (2, 204, 700.0),
        (3, 503, 2000.0),
        (4, None, None),
    ]
    write_input(
        tmp_path,
        "service_calls",
        [(call_id, 1, NOON, "staging", "/status", *call) for call_id, *call in calls],
    )
    expected_metrics = [
        ("2xx", 2, 2, 800.0, 1, 1, 2),
        ("5xx", 1, 1, 2000.0, 0, 0, 0),
        ("unanswered", 1, 0, 0.0, 0, 0, 0),
    ]
    assert_rows_equal(
        monitoring.service_request_metrics(spark, tmp_path),
        [("staging", "/status", *row) for row in expected_metrics],
    )

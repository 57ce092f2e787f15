"""Check linear fits and CO2 trends against exact arithmetic, including short, constant and collinear series."""

from collections import defaultdict
from statistics import fmean

import pytest

from tests import brute_force as slow
from tests.support import assert_rows_equal
from thermocast.operators.features import build_modelling_rows
from thermocast.operators.scoring import score
from thermocast.plans import features, linear
from thermocast.plans.reading import read_history
from thermocast.sources.store import read_saved


def linear_test_predictions(folder):
    return [
        (
            series_id,
            row.start,
            row.actual,
            slow.predict(slow.linear_model(train), row.inputs),
        )
        for series_id, train, test in slow.get_trainable_series(folder)
        for row in test
    ]


def test_coefficients_match_minimum_norm_least_squares_solution(spark, data_dir):
    models = [
        (series_id, len(train), slow.linear_model(train))
        for series_id, train, _ in slow.get_trainable_series(data_dir)
    ]
    expected = [
        (series_id, n_train, model["intercept"], *model["weights"])
        for series_id, n_train, model in models
    ]
    assert_rows_equal(linear.linear_coefficients(spark, data_dir), expected)


def test_saved_linear_models_can_be_scored_by_downstream_job(spark, odd_dir, tmp_path):
    linear.linear_coefficients(spark, odd_dir, tmp_path)
    test_df = build_modelling_rows(read_history(spark, odd_dir)).filter("NOT is_train")
    scored_df = score(test_df, read_saved(spark, tmp_path / "linear_models"), keep=())
    assert_rows_equal(scored_df.drop("residual"), linear_test_predictions(odd_dir))


def test_holdout_metrics_and_stored_predictions(spark, data_dir, tmp_path):
    expected = [
        (
            series_id,
            len(train),
            len(test),
            *slow.evaluate_model(slow.linear_model(train), test),
        )
        for series_id, train, test in slow.get_trainable_series(data_dir)
    ]
    assert_rows_equal(linear.linear_test_metrics(spark, data_dir, tmp_path), expected)
    stored_df = read_saved(spark, tmp_path / "linear_test_predictions").drop(
        "n_train", "n_test"
    )
    assert_rows_equal(stored_df, linear_test_predictions(data_dir))


def test_skill_against_naive_lag_baselines(spark, data_dir):
    expected = []
    for series_id, train, test in slow.get_trainable_series(data_dir):
        errors = {"linear": slow.evaluate_model(slow.linear_model(train), test)[0]}
        for name, feature_index in (("lag_1", 3), ("lag_12", 4)):
            errors[name] = slow.compute_error_metrics(
                [row.actual for row in test],
                [row.inputs[feature_index] for row in test],
            )[0]
        expected.append(
            (
                series_id,
                len(test),
                *errors.values(),
                min(errors, key=lambda name: round(errors[name], 9)),
            )
        )
    assert_rows_equal(linear.naive_baseline_skill(spark, data_dir), expected)


def test_backtest_fits_each_year_on_earlier_years_only(spark, data_dir):
    expected = []
    for series_id, *splits in slow.get_trainable_series(data_dir):
        rows = sum(splits, ())
        for year in {row.start.year for row in rows}:
            train = tuple(row for row in rows if row.start.year < year)
            test = [row for row in rows if row.start.year == year]
            if len(train) >= 24:
                metrics = slow.evaluate_model(slow.linear_model(train), test)
                expected.append((series_id, year, len(train), len(test), *metrics[:2]))
    assert_rows_equal(linear.rolling_origin_backtest(spark, data_dir), expected)


def load_all_examples(folder):
    splits = [slow.split(history) for history in slow.histories(folder).values()]
    return [tuple(row for rows in split for row in rows) for split in zip(*splits)]


def test_recursive_forecast(spark, data_dir):
    expected = [
        (series_id, step.number, step.start, step.forecast)
        for series_id, train, _ in slow.get_trainable_series(data_dir)
        for step in slow.forecast(
            slow.linear_model(train), slow.histories(data_dir)[series_id], 60
        )
    ]
    assert_rows_equal(linear.linear_recursive_forecast(spark, data_dir), expected)


def test_error_by_horizon(spark, data_dir):
    errors_by_horizon = defaultdict(list)
    for _, train, test in slow.get_trainable_series(data_dir):
        model, predictions = slow.linear_model(train), []
        for i, row in enumerate(test):
            lags = predictions[i - 1] if i >= 1 else row.inputs[3], (
                predictions[i - 12] if i >= 12 else row.inputs[4]
            )
            predictions.append(slow.predict(model, (*row.inputs[:3], *lags)))
            errors_by_horizon[i + 1].append(
                (
                    abs(row.actual - slow.predict(model, row.inputs)),
                    abs(row.actual - predictions[-1]),
                )
            )
    expected = [
        (step, len(pairs), *map(fmean, zip(*pairs)))
        for step, pairs in errors_by_horizon.items()
    ]
    assert_rows_equal(linear.forecast_error_by_horizon(spark, data_dir), expected)


def test_co2_trend(spark, data_dir):
    expected = []
    for series_id, history in slow.histories(data_dir).items():
        (intercept, slope, curvature), years = slow.co2_trend(history), [
            month.start.year for month in history
        ]
        fitted = [
            float(intercept + slope * year + curvature * year**2) for year in years
        ]
        trend_stats = (
            fitted[-1],
            float(slope + 2 * curvature * years[-1]),
            float(curvature),
        )
        fit_rmse = slow.compute_error_metrics([month.co2 for month in history], fitted)[
            0
        ]
        expected.append((series_id, len(set(years)), years[-1], *trend_stats, fit_rmse))
    assert_rows_equal(features.co2_trend_fit(spark, data_dir), expected)


def test_future_frame(spark, data_dir):
    expected = [
        (series_id, step, month_start, month_start.year, month_start.month, co2)
        for series_id, history in slow.histories(data_dir).items()
        for step, (month_start, co2) in enumerate(slow.future(history, 300), 1)
    ]
    assert_rows_equal(features.future_frame(spark, data_dir), expected)

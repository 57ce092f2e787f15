"""Slow, pure-Python reference implementations of the model computations, with least squares in exact fractions."""

import math
import struct
from collections import defaultdict
from datetime import date
from fractions import Fraction
from functools import cache, lru_cache
from itertools import count
from statistics import fmean, pstdev, pvariance
from typing import NamedTuple

from tests.plain_networks import predict_logged
from tests.support import read_input_rows, run_sql, collect_tuples
from thermocast.plans.ingestion_sql import FRAME_FROM_FILES


class MonthlyObservation(NamedTuple):
    start: date
    anomaly: float
    co2: float


class Example(NamedTuple):
    start: date
    inputs: tuple
    actual: float


class ForecastStep(NamedTuple):
    number: int
    start: date
    co2: float
    forecast: float


def is_finite(value):
    return value is not None and math.isfinite(value)


@cache
def histories(folder):
    """Map each series to its latest observation per month, in date order, skipping null or non-finite values."""
    latest = {}
    for row in sorted(
        read_input_rows(folder, "observations"),
        key=lambda row: (row["received_at"], row["obs_id"]),
    ):
        latest[row["series_id"], row["month_start"]] = MonthlyObservation(
            row["month_start"], row["anomaly"], row["co2"]
        )
    by_series = defaultdict(tuple)
    for (series, _), observation in sorted(latest.items()):
        if is_finite(observation.anomaly) and is_finite(observation.co2):
            by_series[series] += (observation,)
    return dict(by_series)


@cache
def file_histories(folder):
    """Map each series to the observations from its two latest files, in date order."""
    by_series = defaultdict(tuple)
    for series, _, start, _, _, anomaly, co2 in sorted(
        collect_tuples(run_sql(FRAME_FROM_FILES, folder))
    ):
        by_series[series] += (MonthlyObservation(start, anomaly, co2),)
    return dict(by_series)


@cache
def saved_models(folder):
    """Map each series to its saved models, keyed by name and ordered by ascending test RMSE."""
    by_series = defaultdict(dict)
    for row in sorted(
        read_input_rows(folder, "saved_models"),
        key=lambda row: (row["test_rmse"], row["model_id"]),
    ):
        by_series[row["series_id"]][row["model_name"]] = row
    return dict(by_series)


def get_forecastable_series(folder):
    """Return (series, history, best saved model) for each series with a model and at least 12 months of history."""
    return [
        (series, history, next(iter(saved_models(folder)[series].values())))
        for series, history in histories(folder).items()
        if len(history) >= 12 and series in saved_models(folder)
    ]


def split(history):
    """Build examples with lag features and split them chronologically into 80% training and 20% test."""
    examples = [
        Example(
            obs.start,
            (obs.start.year, obs.start.month, obs.co2, lag_1.anomaly, lag_12.anomaly),
            obs.anomaly,
        )
        for lag_12, lag_1, obs in zip(history, history[11:], history[12:])
    ]
    n_train = len(examples) * 4 // 5
    return tuple(examples[:n_train]), tuple(examples[n_train:])


def get_trainable_series(folder):
    """Return (series, training examples, test examples) for each series with at least one training example."""
    return [
        (series, *split(history))
        for series, history in histories(folder).items()
        if len(history) >= 14
    ]


def _solve_linear_system(matrix, rhs):
    rows, solution, pivots = (
        [[*row, value] for row, value in zip(matrix, rhs)],
        [0] * len(rhs),
        {},
    )
    for column in range(len(rhs)):
        pivot = next(
            (i for i, row in enumerate(rows) if i not in pivots and row[column]), None
        )
        if pivot is not None:
            pivots[pivot], pivot_row = column, [
                Fraction(value) / rows[pivot][column] for value in rows[pivot]
            ]
            rows = [
                [
                    value - row[column] * pivot_value
                    for value, pivot_value in zip(row, pivot_row)
                ]
                for row in rows
            ]
            rows[pivot] = pivot_row
    for pivot, column in pivots.items():
        solution[column] = rows[pivot][-1]
    return solution


def _dot(left, right):
    return sum(a * b for a, b in zip(left, right))


def fit_least_squares(inputs, targets):
    """Return the intercept and minimum-norm slopes, exact for values with at most six decimal places."""
    *columns, scaled_targets = (
        [round(value * 10**6) for value in column]
        for column in (*zip(*inputs), targets)
    )

    def comoment(left, right):
        return len(scaled_targets) * _dot(left, right) - sum(left) * sum(right)

    gram = [[comoment(left, right) for right in columns] for left in columns]
    # The minimum-norm solution of G w = b has the form w = G z.
    gram_squared = [[_dot(left, right) for right in gram] for left in gram]
    z = _solve_linear_system(
        gram_squared, [comoment(column, scaled_targets) for column in columns]
    )
    slopes = [Fraction(_dot(row, z)) for row in gram]
    return (sum(scaled_targets) - _dot(slopes, map(sum, columns))) / (
        len(scaled_targets) * 10**6
    ), slopes


@cache
def linear_model(examples):
    intercept, slopes = fit_least_squares(
        [row.inputs for row in examples], [row.actual for row in examples]
    )
    return {
        "intercept": float(intercept),
        "weights": [float(slope) for slope in slopes],
        "trees": [],
    }


@cache
def co2_trend(history):
    """Fit a quadratic CO2 trend and return the exact coefficients of 1, year and year squared."""
    intercept, slopes = fit_least_squares(
        [(m.start.year, m.start.year**2) for m in history], [m.co2 for m in history]
    )
    return intercept, *slopes


@lru_cache(maxsize=8)
def unpack(features, values):
    """Decode packed trees into (nodes, root index) pairs that share a single node list."""
    features = struct.unpack(f"{len(features)}b", features)
    n_trees = len(features) - 2 * sum(feature >= 0 for feature in features)
    nodes, child_indices = [], count(n_trees)
    for feature, value in zip(features, struct.unpack(f"<{len(features)}d", values)):
        if feature < 0:
            nodes.append(dict(feature=None, leaf=value))
        else:
            nodes.append(
                dict(
                    feature=feature,
                    threshold=value,
                    lo=next(child_indices),
                    hi=next(child_indices),
                )
            )
    return [(nodes, root) for root in range(n_trees)]


def extract_trees(model):
    """Return a model's trees as (nodes, root index) pairs, from either the packed or the unpacked format."""
    if model.get("packed_trees"):
        return unpack(**model["packed_trees"])
    return [(nodes, 0) for nodes in model.get("trees") or []]


def predict_tree(nodes, root, inputs):
    node = nodes[root]
    while node["feature"] is not None:
        node = nodes[
            node["lo"] if inputs[node["feature"]] <= node["threshold"] else node["hi"]
        ]
    return node["leaf"]


def predict(model, inputs):
    if model.get("layers"):
        return predict_logged(model, inputs)
    leaf_values = [
        predict_tree(nodes, root, inputs) for nodes, root in extract_trees(model)
    ]
    return model["intercept"] + _dot(model["weights"], inputs) + sum(leaf_values)


@cache
def future(history, n_months):
    """Return (month start, projected CO2) for the ``n_months`` months following the history."""
    last = history[-1].start
    trend = co2_trend(history)
    starts = [
        date(last.year + months // 12, months % 12 + 1, 1)
        for months in range(last.month, last.month + n_months)
    ]
    return [
        (start, float(_dot(trend, (1, start.year, start.year**2)))) for start in starts
    ]


def forecast(model, history, n_months, noise=None, predictor=predict):
    anomalies = [observation.anomaly for observation in history]
    steps = []
    for i, (start, co2) in enumerate(future(history, n_months)):
        prediction = predictor(
            model, (start.year, start.month, co2, anomalies[-1], anomalies[-12])
        )
        anomalies.append(prediction + (noise[i] if noise else 0))
        steps.append(ForecastStep(i + 1, start, co2, anomalies[-1]))
    return steps


def compute_error_metrics(actuals, predictions):
    """Return RMSE, MAE, R-squared and the population standard deviation of the residuals."""
    residuals = [
        actual - prediction
        for actual, prediction in zip(actuals, predictions, strict=True)
    ]
    rmse = math.sqrt(fmean(residual**2 for residual in residuals))
    if len(set(actuals)) > 1:
        r2 = 1 - rmse**2 / pvariance(actuals)
    else:
        r2 = float(rmse < 1e-9) if len(actuals) > 1 else None
    return rmse, fmean(map(abs, residuals)), r2, pstdev(residuals)


def evaluate_model(model, examples):
    return compute_error_metrics(
        [row.actual for row in examples],
        [predict(model, row.inputs) for row in examples],
    )


def compute_expected_responses(folder):
    """Map each request id to (horizon in months, model name, status, last month, last forecast, mean forecast)."""
    responses = {}
    for request in read_input_rows(folder, "forecast_requests"):
        models = saved_models(folder).get(request["series_id"], {})
        history = histories(folder).get(request["series_id"], ())
        n_months = 300 if request["months_ahead"] is None else request["months_ahead"]
        name = request["model_name"] or next(iter(models), None)
        checks = dict(
            bad_horizon=1 <= n_months <= 300,
            no_state=models,
            unknown_model=name in models,
        )
        error = next(
            (
                code
                for code, ok in (checks | {"short_history": len(history) >= 12}).items()
                if not ok
            ),
            None,
        )
        result = error, None, None, None
        if not error:
            steps = forecast(models[name], history, n_months)
            result = (
                "ok",
                steps[-1].start,
                steps[-1].forecast,
                fmean(step.forecast for step in steps),
            )
        responses[request["request_id"]] = n_months, name, *result
    return responses

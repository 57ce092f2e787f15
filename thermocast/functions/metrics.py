"""Aggregate expressions for regression metrics, and the ordering of candidate models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermocast.functions.numbers import finite_or_null
from thermocast.settings import ALL_MODELS, NEURAL_MODELS

# Errors that are equal to this many decimal places are treated as ties.
TIE_DECIMALS = 9


def rmse(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Compute the root mean squared error over rows where both values are non-null."""
    return F.expr(f"sqrt(avg(({actual} - {prediction}) * ({actual} - {prediction})))")


def mae(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Compute the mean absolute error over rows where both values are non-null."""
    return F.expr(f"avg(abs({actual} - {prediction}))")


def r_squared(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Compute the coefficient of determination, or null with fewer than two scored rows.

    If the actuals are constant, the result is 1 for a perfect fit and 0 otherwise.
    """
    residual = f"({actual} - {prediction})"
    scored_actual = f"if({prediction} IS NULL, NULL, {actual})"
    return F.expr(
        f"""CASE WHEN count({residual}) < 2 THEN NULL
                 WHEN min({scored_actual}) = max({scored_actual}) THEN if(sqrt(avg({residual} * {residual})) < 1e-9, 1D, 0D)
                 ELSE 1 - try_divide(avg({residual} * {residual}), var_pop({scored_actual})) END"""
    )


def residual_stddev(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Compute the population standard deviation of residuals, capped at the RMSE to guard against rounding error."""
    return F.least(
        F.expr(f"stddev_pop({actual} - {prediction})"), rmse(actual, prediction)
    )


def root_mean_square(values: str | Column) -> Column:
    """Compute the root mean square of an array of residuals (the array equivalent of :func:`rmse`)."""
    return F.sqrt(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x) / F.size(values)
    )


def array_stddev(values: str) -> Column:
    """Compute the population standard deviation of an array of residuals, capped as in :func:`residual_stddev`."""

    def stddev_from_sum(total: Column) -> Column:
        return root_mean_square(
            F.transform(values, lambda x: x - total / F.size(values))
        )

    stddev = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x, stddev_from_sum)
    return F.least(stddev, root_mean_square(values))


def error_metrics() -> list[Column]:
    """Return the ``rmse``, ``mae`` and ``r2`` aggregates of ``prediction`` against ``actual``."""
    return [rmse().alias("rmse"), mae().alias("mae"), r_squared().alias("r2")]


def candidate_rank(name: str = "model_name") -> Column:
    """Return the model's 1-based position in ``ALL_MODELS``. Unknown models all rank last."""
    cases = " ".join(
        f"WHEN '{model}' THEN {rank}" for rank, model in enumerate(ALL_MODELS, 1)
    )
    return F.expr(f"CASE {name} {cases} ELSE {len(ALL_MODELS) + 1} END")


def model_family(name: str = "model_name") -> Column:
    """Return ``neural`` for neural network models and ``classic`` otherwise."""
    return F.when(F.expr(name).isin(*NEURAL_MODELS), "neural").otherwise("classic")


def logged_rmse(metrics: str = "run_metrics") -> Column:
    """Return a run's test RMSE, using the first finite value among the known metric keys."""
    return F.coalesce(
        *(
            finite_or_null(f"{metrics}['{key}']")
            for key in ("RMSE", "rmse", "best_rmse")
        )
    )

"""Fit a quadratic CO2 trend on calendar year for each series and project it onto future months.

The fit uses polynomials that are orthogonal over the series' own years. This reduces least
squares to a few sums and avoids the precision loss of regressing on raw squared years.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermocast.functions.dates import calendar_parts
from thermocast.operators.history import time_ordered_window, with_unbounded_frame
from thermocast.settings import MAX_HORIZON

# Curve parameters: the last observed year, the value and slope at that year, and the quadratic coefficient.
CURVE_COLUMNS = ["last_year", "co2_last", "slope_last", "curvature"]

# `t` is the year centred on the series' mean year, and `y` is CO2 minus the series' `anchor` (its maximum).
_MOMENTS = {
    "anchor": "first(anchor)",
    "t_first": "min(t)",
    "t_last": "max(t)",
    "tt": "avg(t * t)",
    "ttt": "avg(t * t * t)",
    "tttt": "avg(t * t * t * t)",
    "y": "avg(y)",
    "ty": "avg(t * y)",
    "tty": "avg(t * t * y)",
}


def check_horizon(months_ahead: int) -> int:
    """Return the horizon, or raise ``ValueError`` if it is not an integer from 1 to ``MAX_HORIZON``."""
    if not isinstance(months_ahead, int) or not 1 <= months_ahead <= MAX_HORIZON:
        raise ValueError(
            f"The horizon must be 1 to {MAX_HORIZON} months, got {months_ahead!r}"
        )
    return months_ahead


def trend_at_year_sql(year: str) -> str:
    """Return a SQL expression that evaluates the curve in ``CURVE_COLUMNS`` at a calendar year."""
    return f"co2_last + ({year} - last_year) * (slope_last + ({year} - last_year) * curvature)"


def _solve_coefficients(moments: DataFrame) -> DataFrame:
    """Replace ``_MOMENTS`` with the curve coefficients, solved in the orthogonal basis 1, t and t^2 - lean * t - tt."""
    curvature = """CASE WHEN n_years > 2 THEN (tty - lean * ty - tt * y) / (tttt - lean * ttt - tt * tt)
                        ELSE rise * year_sum / (1 + year_sum * year_sum) END AS curvature"""
    return (
        moments.selectExpr(
            "*",
            "if(n_years > 1, ty / tt, 0) AS rise",
            "if(n_years > 1, ttt / tt, 0) AS lean",
            "2 * last_year - (t_last - t_first) AS year_sum",
        )
        .selectExpr("*", curvature)
        .selectExpr(
            f"* EXCEPT (rise, lean, year_sum, {', '.join(_MOMENTS)})",
            "anchor + (y + rise * t_last + curvature * (t_last * t_last - lean * t_last - tt)) AS co2_last",
            "rise + curvature * (2 * t_last - lean) AS slope_last",
        )
    )


def fit_trend(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``last_month``, ``n_years``, ``CURVE_COLUMNS`` and any ``extra_aggs`` per series in one pass.

    With one year of data the fit is constant at the mean. With two it is underdetermined, so it uses
    the parabola through both yearly means with minimum-norm coefficients on year and year squared.
    ``extra_aggs`` may reference ``age``, the reverse row index within a series (0 is the latest row).
    """
    window = time_ordered_window(history)
    series_window = with_unbounded_frame(window)
    window_columns = {
        "mean_year": F.avg("obs_year").over(series_window),
        # Offsetting CO2 by an observed value avoids rounding error, so a constant series stays exactly constant.
        "anchor": F.max("co2").over(series_window),
        "year_before": F.lag("obs_year").over(window),
        "age": F.count("*").over(series_window) - F.row_number().over(window),
    }
    moments = (
        history.withColumn("obs_year", F.year("month_start"))
        .withColumns(window_columns)
        .selectExpr("*", "obs_year - mean_year AS t", "co2 - anchor AS y")
        .groupBy("series_id")
        .agg(
            F.expr("max(month_start) AS last_month"),
            F.expr("max(obs_year) AS last_year"),
            F.expr("int(count_if(obs_year IS DISTINCT FROM year_before)) AS n_years"),
            *(F.expr(f"{moment} AS {name}") for name, moment in _MOMENTS.items()),
            *extra_aggs,
        )
    )
    return _solve_coefficients(moments)


def describe_trend(history: DataFrame) -> DataFrame:
    """Return each series' fitted trend and its in-sample error, ``fit_rmse``."""
    return (
        fit_trend(history, F.expr("collect_list(struct(obs_year, co2)) AS readings"))
        .selectExpr("*", "inline(readings)")
        .groupBy("series_id", "n_years", *CURVE_COLUMNS)
        .agg(
            F.expr(
                f"sqrt(avg(pow(co2 - ({trend_at_year_sql('obs_year')}), 2))) AS fit_rmse"
            )
        )
    )


def with_future_month(steps: DataFrame) -> DataFrame:
    """Add the month ``step_no`` months after ``last_month`` and its projected CO2. Requires the trend columns."""
    return (
        steps.withColumn("month_start", F.expr("add_months(last_month, step_no)"))
        .withColumns(calendar_parts())
        .withColumn("co2", F.expr(trend_at_year_sql("obs_year")))
    )


def project_future_months(trends: DataFrame, months_ahead: int) -> DataFrame:
    """Generate the ``months_ahead`` months following each series' history, with projected CO2."""
    steps = trends.selectExpr(
        "*", f"explode(sequence(1, {check_horizon(months_ahead)})) AS step_no"
    )
    return with_future_month(steps).select(
        "series_id", "step_no", "month_start", "obs_year", "obs_month", "co2"
    )

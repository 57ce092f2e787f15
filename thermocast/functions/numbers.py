"""Numeric helpers for consistent missing-value handling and lenient parsing of text cells."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a plain ASCII decimal. Spark's cast alone would also accept 1.0d, 0x1p3, inf and tabs.
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def is_finite(value: str) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. The result is never null."""
    return F.expr(f"{value} IS NOT NULL AND abs({value}) < double('inf')")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    # x % inf is x for finite values and NaN otherwise. This form evaluates the expression only once.
    return F.expr(f"nanvl(({value}) % double('inf'), NULL)")


def is_within_limit(value: str, limit: float) -> Column:
    """Return whether the value is finite and at most ``limit``. The result is never null."""
    return F.coalesce(finite_or_null(value) <= limit, F.lit(False))


def parse_decimal(text: str) -> Column:
    """Parse a string such as ``.12`` or `` -1e3 `` as a double.

    Return null for missing-value markers, malformed input and overflow.
    """
    return finite_or_null(
        f"if({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"
    )

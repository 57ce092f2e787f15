"""Type-aware JSON parsing built on Spark's variant type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermocast.functions.numbers import finite_or_null

# Match from the end of the previous match to the next unquoted NaN or Infinity, skipping string literals.
_NON_FINITE_PATTERN = (
    r'\G((?:[^"NI-]++|-(?!I)|"(?:[^"\\]++|\\.)*+")*+)(?:NaN|-?Infinity)'
)


def parse_json_document(text: str) -> Column:
    """Parse the text as a variant, or return null unless it is exactly one JSON object.

    Unquoted NaN and Infinity are parsed as JSON null.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash appended as a sentinel. The hash is the second
    element only if the text is a single complete value.
    """
    has_non_finite = f"contains({text}, 'NaN') OR contains({text}, 'Infinity')"
    sanitized = f"if({has_non_finite}, regexp_replace({text}, r'{_NON_FINITE_PATTERN}', '$1null'), {text})"
    wrapped = f"try_parse_json(concat('[', {sanitized}, ',', xxhash64({text}), ']'))"
    validated = f"filter(array({wrapped}), parsed -> try_variant_get(parsed, '$[1]', 'bigint') = xxhash64({text}))"
    return F.expr(
        rf"if({text} RLIKE r'\A\s*\{{', try_variant_get(get({validated}, 0), '$[0]'), NULL)"
    )


def _cast_if_type_sql(variant: str, sql_type: str) -> str:
    return f"if(schema_of_variant({variant}) = '{sql_type}', CAST({variant} AS {sql_type}), NULL)"


def json_number(variant: str, path: str) -> Column:
    """Extract the finite, unquoted number at ``path``, or null for any other value."""
    # A quoted number keeps its quotes when serialized to JSON, so it fails the cast.
    return finite_or_null(
        f"try_cast(to_json(try_variant_get({variant}, '{path}')) AS DOUBLE)"
    )


def json_integer(variant: str, path: str) -> Column:
    """Extract the unquoted integer at ``path``, or null for any other type."""
    return F.expr(_cast_if_type_sql(f"try_variant_get({variant}, '{path}')", "BIGINT"))


def json_string(variant: str, path: str) -> Column:
    """Extract the string at ``path``, or null for any other type."""
    return F.expr(_cast_if_type_sql(f"try_variant_get({variant}, '{path}')", "STRING"))


def json_object(variant: str, path: str) -> Column:
    """Extract the object at ``path`` as a map of variants, or null for any other type."""
    return F.try_variant_get(F.expr(variant), path, "map<string,variant>")


def json_strings(variant: str, path: str) -> Column:
    """Extract the array at ``path``, or null for any other type. Non-string elements become null."""
    elements = f"try_variant_get({variant}, '{path}', 'array<variant>')"
    return F.expr(
        f"transform({elements}, element -> {_cast_if_type_sql('element', 'STRING')})"
    )


def json_keys_in_order(text: str, field: str) -> Column:
    """Return the keys of a top-level object field in document order, which variants do not preserve."""
    return F.expr(f"map_keys(from_json({text}, '{field} MAP<STRING, STRING>').{field})")


def to_json_document(value: str) -> Column:
    """Serialize a nested value to JSON, including null fields."""
    return F.to_json(F.expr(value), {"ignoreNullFields": "false"})

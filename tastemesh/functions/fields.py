"""Strict parsers for text fields. A plain cast would also accept `7.0`, `1e0` or `NaN`."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, nullif, replace, trim, when

from tastemesh.functions.formulas import is_valid_rating


def parse_id(field: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint, ignoring surrounding spaces; null if invalid or on overflow."""
    return when(field.rlike(r"\A *+[+-]?[0-9]++ *+\z"), trim(field).try_cast("bigint"))


def parse_rating(field: Column) -> Column:
    """Parse a plain decimal rating, ignoring surrounding spaces; null if invalid or out of range."""
    value = trim(field).try_cast("double")
    return when(
        field.rlike(r"\A *+[0-9]++(\.[0-9]++)? *+\z") & is_valid_rating(value), value
    )


def parse_title(field: Column) -> Column:
    """Trim and unquote a title; null if the result is empty."""
    trimmed = trim(field)
    unquoted = replace(trimmed.substr(lit(2), length(trimmed) - 2), lit('""'), lit('"'))
    return nullif(when(trimmed.startswith('"'), unquoted).otherwise(trimmed), lit(""))

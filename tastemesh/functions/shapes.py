"""Helpers for reshaping values into structs, rows and columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, inline, lit, struct


def make_struct(**fields) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode structs into one row each. Structs of aggregates are emitted even if the input is empty."""
    return inline(array(*records))


def with_non_inlined_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row. Catalyst would inline plain columns into every downstream filter."""
    return df.select("*", explode_records([make_struct(**columns)]))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))

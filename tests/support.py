"""Test helpers for running DuckDB SQL on a data directory and comparing tables."""

import math
import sys
from collections.abc import Callable
from contextlib import contextmanager
from contextvars import ContextVar
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest

from tastemesh.plans.limits import PREFIX
from tastemesh.sources.store import FULL, StoredTable
from tastemesh.sources.tables import SCHEMAS

# Floating-point sums may differ between engines by one unit in the ninth decimal place.
TOLERANCE = 1.5e-9
RECORDER: ContextVar[Callable] = ContextVar("recorder", default=lambda df: None)


def get_reference_sql(query) -> str | None:
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(statement: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def fetch_sql_row(statement: str, data_dir: str, **extra_tables: pa.Table) -> dict:
    (row,) = run_sql(statement, data_dir, **extra_tables).to_pylist()
    return row


def session_with_limits(spark, **limits: int):
    """Create an isolated session with overridden limits so small inputs use the plans meant for large ones."""
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(PREFIX + name, str(value))
    return session


@contextmanager
def stopping_at(table_name: str, stopped_kind: str = FULL):
    """Inject and expect a failure just before a write of type `stopped_kind` to the stored table `table_name`."""
    original_write = StoredTable._write

    def write_or_fail(table, df, kind, label):
        if table.path.endswith(f"/{table_name}") and kind == stopped_kind:
            raise InterruptedError("stopped by the test")
        return original_write(table, df, kind, label)

    with patch.object(StoredTable, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def recorded_frames(describe: Callable):
    """Record `describe(df)` for each DataFrame staged, stored or collected within the context."""
    descriptions: list = []
    token = RECORDER.set(lambda df: descriptions.append(describe(df)))
    try:
        yield descriptions
    finally:
        RECORDER.reset(token)


def recorded_plans():
    return recorded_frames(lambda df: df._jdf.queryExecution().sparkPlan().toString())


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _to_sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _close(actual, expected) -> bool:
    if isinstance(actual, dict):
        return all(_close(actual[name], expected[name]) for name in expected)
    if isinstance(actual, list):
        return len(actual) == len(expected) and all(map(_close, actual, expected))
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=TOLERANCE)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row} should be {expected_row}"

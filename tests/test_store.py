import json

import pytest
from pyspark.sql.functions import lit, raise_error

from tastemesh.sources import store
from tastemesh.sources.reports import write_report
from tastemesh.sources.store import StoredTable
from tests.support import collect_sorted_tuples, session_with_limits

SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a [table]"), SCHEMA, ["id"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def test_unwritten_table_is_empty(table):
    assert not table.exists()
    assert table.read().columns == ["id", "value"]
    assert collect_sorted_tuples(table.read()) == []


def test_upsert_replaces_and_deletes_all_rows_for_key(table, rows):
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(
        rows((1, "e"), (4, "f")), deleted=rows((1, None), (2, None), (9, None))
    )
    assert collect_sorted_tuples(table.read()) == [(1, "e"), (3, "d"), (4, "f")]
    table.append(rows((2, "g"))).upsert(rows((4, "h")))
    assert collect_sorted_tuples(table.read()) == [
        (1, "e"),
        (2, "g"),
        (3, "d"),
        (4, "h"),
    ]
    assert collect_sorted_tuples(table.replace(rows((5, "i"))).read()) == [(5, "i")]


def test_labeled_write_is_idempotent(table, rows):
    for label in ("first", "second", "second"):
        table.append(rows((1, label)), label)
    assert collect_sorted_tuples(table.read()) == [(1, "first"), (1, "second")]
    assert collect_sorted_tuples(table.read(before="second")) == [(1, "first")]
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "../elsewhere")


def test_failed_write_is_not_visible_to_readers(table, rows):
    table.replace(rows((1, "kept")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            rows((2, "lost")).withColumn("value", raise_error("stopped")), "retried"
        )
    assert collect_sorted_tuples(table.read()) == [(1, "kept")]
    assert collect_sorted_tuples(table.replace(rows((2, "new")), "retried").read()) == [
        (2, "new")
    ]


def test_repeated_upserts_are_compacted_into_full_version(
    spark, table, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTIAL_WRITES", 2)
    for i in range(3):
        table.upsert(rows((0, f"v{i}"), (i + 1, "new")), label=f"batch{i}")
    assert store.list_versions(spark, table.path)[-1].kind == store.FULL
    assert collect_sorted_tuples(table.read()) == [
        (0, "v2"),
        (1, "new"),
        (2, "new"),
        (3, "new"),
    ]
    assert collect_sorted_tuples(table.read(before="batch2")) == [
        (0, "v1"),
        (1, "new"),
        (2, "new"),
    ]


@pytest.mark.parametrize("write", ["append", "upsert"])
def test_small_writes_are_compacted_without_rewriting_large_version(
    spark, table, rows, monkeypatch, write
):
    monkeypatch.setattr(store, "MAX_PARTIAL_WRITES", 2)
    table.replace(spark.range(50_000).withColumn("value", lit("old")))
    for i in range(4):
        delete_kwargs = {"deleted": rows((i, None))} if write == "upsert" else {}
        getattr(table, write)(rows((-1, f"v{i}")), **delete_kwargs, label=f"batch{i}")
    assert [version.kind for version in store.list_versions(spark, table.path)].count(
        store.FULL
    ) == 1
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    expected_after_append = [(-1, f"v{i}") for i in range(4)] + [
        (i, "old") for i in range(5)
    ]
    assert collect_sorted_tuples(table.read().filter("id < 5")) == (
        expected_after_append if write == "append" else [(-1, "v3"), (4, "old")]
    )


def test_key_lookup_reads_only_matching_partitions(spark, tmp_path):
    session = session_with_limits(spark, part_rows=100)
    table = StoredTable(session, str(tmp_path / "a [table]"), SCHEMA, ["id"], "id")
    table.replace(session.range(3000).withColumn("value", lit("old")))
    table.upsert(
        session.range(5, 300).withColumn("value", lit("new")),
        deleted=session.range(4, 5),
        label="change",
    )
    matched_df = table.matching(session.range(3, 6))
    assert collect_sorted_tuples(matched_df) == [(3, "old"), (5, "new")]
    assert len(matched_df.inputFiles()) <= 6 < 32 <= len(table.read().inputFiles())
    assert collect_sorted_tuples(
        table.matching(session.range(4, 6), before="change")
    ) == [(4, "old"), (5, "old")]
    assert collect_sorted_tuples(table.matching(session.range(0))) == []


def test_write_report_overwrites_existing_report(spark, tmp_path):
    path = tmp_path / "reports" / "report.json"
    for report in ({"long": list(range(100))}, {"é": None}):
        write_report(spark, str(path), report)
        assert json.loads(path.read_text()) == report
    assert [file.name for file in path.parent.iterdir() if file.suffix != ".crc"] == [
        "report.json"
    ]

"""Materialize intermediate results as Parquet tables in the cluster's shared checkpoint folder.

A staged table is computed once, survives executor loss, and gives Catalyst accurate size
statistics, so that only small tables are broadcast.
"""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tastemesh.sources import filesystem

CLEANUP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
COMPACT_SETTINGS = CLEANUP_SETTINGS | {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m"
}
# By default, Parquet buffers at least 100 rows, and a reader loads up to 4,096 rows of a row group at once.
WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.row.count.limit": "4",
}

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. A local session that names none uses its warehouse."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return spark.conf.get("spark.sql.warehouse.dir")


def _get_run_folder(spark: SparkSession) -> str:
    with _run_folders_lock:
        run_key = (spark.sparkContext.applicationId, get_checkpoint_folder(spark))
        if run_key not in _run_folders:
            _run_folders[run_key] = filesystem.create_temp_folder(
                spark, get_checkpoint_folder(spark)
            )
        return _run_folders[run_key]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, valid until the application or enclosing `scratch_scope` ends."""
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in this context on exit, so that they don't accumulate in long-running jobs."""
    with filesystem.temporary_folder(spark, _get_run_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings.

    Each thread restores only the settings it changed, so overlapping uses leave the session as it was.
    """
    originals = {
        name: original
        for name, value in settings.items()
        if (original := spark.conf.get(name)) != value
    }
    for name in originals:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, original in originals.items():
            spark.conf.set(name, original)


def stage(rows: DataFrame, compact: bool = False, wide: bool = False) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back, truncating the lineage.

    `compact` saves disk and memory in jobs that shuffle full texts: it uses stronger compression and
    smaller Arrow batches, and deletes shuffle files immediately instead of at garbage collection.
    `wide` is for rows of several megabytes, which are written and later read a few at a time.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    writer = rows.write.options(**WIDE_ROW_OPTIONS) if wide else rows.write
    if compact:
        with _override_settings(spark, COMPACT_SETTINGS):
            writer.parquet(path, compression="zstd")
    else:
        writer.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, compact: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Stage `rows` and collect their `count` and the given aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [column.alias(name) for name, column in aggregates.items()]
    staged = stage(
        rows.observe(observation, count("*").alias("count"), *metric_exprs), compact
    )
    return staged, observation.get


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `compute` and delete any intermediate tables it staged."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        rows = compute()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_sequentially(
    spark: SparkSession, *steps: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Stage each step's result, deleting its shuffle files and intermediate tables before the next step."""
    with _override_settings(spark, CLEANUP_SETTINGS):
        return [stage_with_cleanup(spark, step) for step in steps]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]

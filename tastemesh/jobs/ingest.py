"""Ingest rating logs and text files into typed tables, quarantining invalid records."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tastemesh.operators.checks import expect_count
from tastemesh.operators.ratings import (
    USER_ITEM_KEY,
    invalid_ratings,
    latest_ratings,
    with_split,
)
from tastemesh.plans.skew import lookup_join
from tastemesh.plans.staging import run_concurrently, stage_with_metrics
from tastemesh.sources import filesystem, lines
from tastemesh.sources.lines import LineSource
from tastemesh.sources.store import StoredTable, next_version_path
from tastemesh.sources.tables import RATING_LOG

logger = logging.getLogger(__name__)

DATASETS = ("train", "test")
QUARANTINE_SCHEMA = "file_name string, line string, status string"
FILE_RATINGS_SCHEMA = (
    "file_name string, dataset string, user_id bigint, item_id bigint, rating double"
)
POOLED_RATINGS_SCHEMA = (
    "user_id bigint, item_id bigint, rating double, source string, file_name string"
)


def validate_and_quarantine(
    parsed: DataFrame,
    name: str,
    quarantine_path: str,
    expected_lines: int | None = None,
) -> DataFrame:
    """Stage parsed lines, fail on an unexpected line count, and quarantine rejected lines."""
    is_rejected = ~col("accepted")
    pruned = parsed.withColumn("line", when(is_rejected, col("line")))
    staged, metrics = stage_with_metrics(pruned, bad=count_if(is_rejected))
    expect_count(name, metrics["count"], expected_lines)
    StoredTable(parsed.sparkSession, quarantine_path, QUARANTINE_SCHEMA).replace(
        lines.rejected_lines(staged)
    )
    logger.info(
        "%s: %d of %d lines set aside in %s",
        name,
        metrics["bad"],
        metrics["count"],
        quarantine_path,
    )
    return staged


def import_rating_files(
    spark: SparkSession,
    path: LineSource,
    output_dir: str,
    partition_columns: Sequence[str] = (),
) -> DataFrame:
    """Load rating files into the `ratings` and `quarantine` tables in `output_dir`; return each line's parse result."""
    raw_lines = lines.read_lines(spark, path, partition_columns)
    if "dataset" not in raw_lines.columns:
        raw_lines = raw_lines.withColumn("dataset", lit(None).cast("string"))
    parsed = validate_and_quarantine(
        lines.parse_rating_lines(raw_lines), "rating files", f"{output_dir}/quarantine"
    )
    StoredTable(spark, f"{output_dir}/ratings", FILE_RATINGS_SCHEMA).replace(
        parsed.filter("accepted")
    )
    return parsed.select("file_name", "dataset", *USER_ITEM_KEY, "rating", "status")


def import_personal_files(
    spark: SparkSession, path: LineSource, output_dir: str, owner: int | None = None
) -> DataFrame:
    """Parse personal files, writing rejected lines to `quarantine` in `output_dir`; return each line's parse result."""
    raw_lines = lines.read_personal_lines(spark, path, owner)
    parsed = validate_and_quarantine(
        lines.parse_personal_lines(raw_lines),
        "personal files",
        f"{output_dir}/quarantine",
    )
    return parsed.select("file_name", *USER_ITEM_KEY, "title", "rating", "accepted")


def publish_current_ratings(rating_log: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest valid rating per user-item pair to `ratings`, and invalid rows to `quarantine`."""
    spark = rating_log.sparkSession
    ratings = StoredTable(spark, f"{output_dir}/ratings", RATING_LOG)
    quarantine = StoredTable(
        spark, f"{output_dir}/quarantine", f"{RATING_LOG}, reason string"
    )
    run_concurrently(
        spark,
        lambda: ratings.replace(latest_ratings(rating_log)),
        lambda: quarantine.replace(invalid_ratings(rating_log)),
    )
    return ratings.read()


def append_files(parsed: DataFrame, source: str, path: str) -> DataFrame:
    """Append accepted ratings to the table at `path`, skipping files already ingested from this `source`.

    Personal files are keyed by file name and owner, since different owners may use the same file name.
    """
    table = StoredTable(parsed.sparkSession, path, POOLED_RATINGS_SCHEMA)
    ratings = lines.accepted_ratings(parsed).withColumn("source", lit(source))
    if table.exists():
        join_keys = ["file_name", "user_id"] if source == "personal" else ["file_name"]
        ingested_files = (
            table.read().filter(col("source") == source).select(*join_keys).distinct()
        )
        ratings = lookup_join(ratings, ingested_files, join_keys, "left_anti")
    return table.append(ratings).read()


def export_split(
    rating_log: DataFrame, output_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    """Export an 80/20 train/test split of the latest ratings, reading the files back to verify row counts.

    Returns the split and the 'train' and 'test' paths, which are in a new version folder under `output_dir`.
    """
    spark = rating_log.sparkSession
    count_exprs = {dataset: count_if(col("dataset") == dataset) for dataset in DATASETS}
    split, expected_counts = stage_with_metrics(
        with_split(latest_ratings(rating_log).drop("rated_at")), **count_exprs
    )
    version_path = next_version_path(spark, output_dir)
    lines.write_rating_files(split, version_path, ["dataset"])

    written = lines.parse_rating_lines(
        lines.read_lines(
            spark, filesystem.escape_glob(version_path), ["dataset string"]
        )
    )
    actual_counts = (
        dict(written.filter("accepted").groupBy("dataset").count().collect())
        if expected_counts["count"]
        else {}
    )
    paths = {dataset: f"{version_path}/dataset={dataset}" for dataset in DATASETS}
    for dataset, path in paths.items():
        filesystem.create_folder(spark, path)
        expect_count(path, actual_counts.get(dataset, 0), expected_counts[dataset])
    return split, paths

"""Schemas and readers for the input tables, each a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.sources import filesystem

RATING_LOG = "user_id bigint, item_id bigint, rating double, rated_at timestamp"

SCHEMAS = {
    "train_ratings": RATING_LOG,
    "test_ratings": RATING_LOG,
    "rating_updates": (
        "update_id bigint, user_id bigint, item_id bigint, op string, rating double, "
        "rated_at timestamp, received_at timestamp"
    ),
    "movies": "item_id bigint, title string",
    "rating_lines": "file_name string, dataset string, line_no bigint, line string",
    "personal_lines": "file_name string, user_id bigint, line_no bigint, line string",
    "deliveries": "file_name string, expected_lines bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream, including files that arrive later."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    # The file stream source requires a directory or glob, so match a single file with a glob.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if filesystem.is_file(spark, path) else path
    )

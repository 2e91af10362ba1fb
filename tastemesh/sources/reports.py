"""JSON output: a single small report file, or a directory with one document per user."""

import json
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, struct, when

from tastemesh.sources import filesystem

CURRENT_FOLDER = "current"


def as_json(report: dict) -> str:
    return json.dumps(report, indent=2, allow_nan=False)


def write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Atomically write a small report to a JSON file, overwriting any existing one."""
    filesystem.write_text_atomically(spark, path, as_json(report) + "\n")


def export_documents(documents: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per row to `<path>/current` and return a DataFrame that reads them back.

    Output goes to a staging directory first. The previous export is archived under an underscore-prefixed
    name, which readers skip. Note that `current` is briefly missing between the two renames.
    """
    spark = documents.sparkSession
    current_path = f"{path}/{CURRENT_FOLDER}"
    export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    documents.write.json(staging_path := f"{path}/_draft-{export_id}")
    if filesystem.glob_exists(spark, filesystem.escape_glob(current_path)):
        filesystem.rename(spark, current_path, f"{path}/_superseded-{export_id}")
    filesystem.rename(spark, staging_path, current_path)
    return spark.read.schema(documents.schema).json(
        filesystem.escape_glob(current_path)
    )


def collect_movie_list(condition: Column | None = None) -> Column:
    """Aggregate a user's top-N rows into a rank-ordered array of (`item_id`, `title`, `prediction`) structs."""
    entry = struct("rank", struct("item_id", "title", "prediction").alias("movie"))
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["movie"]


def export_recommendations(recommendations: DataFrame, path: str) -> DataFrame:
    """Export one JSON document per user with their list of `recommendations`; see `export_documents`."""
    return export_documents(
        recommendations.groupBy("user_id").agg(
            collect_movie_list().alias("recommendations")
        ),
        path,
    )

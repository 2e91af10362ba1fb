"""Data quality checks that delivered files are complete and that predictions cover the test set."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    count,
    format_string,
    lit,
    when,
)

from tastemesh.operators.ratings import USER_ITEM_KEY

MAX_EXAMPLES = 5


class LineCountMismatchError(ValueError):
    """Raised when files do not contain the expected number of lines."""


def expect_count(label: str, actual: int, expected: int | None) -> None:
    """Raise if `actual` differs from `expected`. The check is skipped if `expected` is None."""
    if expected is not None and actual != expected:
        raise LineCountMismatchError(
            f"{label}: expected {expected} lines, found {actual}."
        )


def check_deliveries(
    manifest: DataFrame, lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Report line counts and `status` for each expected or delivered file. If `strict`, raise unless all are 'ok'."""
    line_counts = lines.groupBy("file_name").count()
    files = manifest.withColumn("announced", lit(True)).join(
        line_counts, "file_name", "full"
    )
    actual = coalesce("count", lit(0))
    expected = col("expected_lines")
    status = (
        when(col("announced").isNull(), "unannounced")
        .when(expected.isNull(), "unknown")
        .when(actual == expected, "ok")
        .when(actual == 0, "missing")
        .when(actual < expected, "short")
        .otherwise("long")
    )
    report = files.select(
        "file_name", actual.alias("actual_lines"), expected, status.alias("status")
    )
    if strict and (
        failures := report.filter("status != 'ok'")
        .orderBy("file_name")
        .take(MAX_EXAMPLES)
    ):
        raise LineCountMismatchError(
            "Faulty deliveries include "
            + ", ".join(f"{f.file_name} ({f.status})" for f in failures)
        )
    return report


def require_one_prediction(
    test: DataFrame,
    predictions: DataFrame,
    prediction_cols: Iterable[str],
    trained: bool,
) -> DataFrame:
    """Join test ratings to their predictions, failing at execution time unless they match one-to-one.

    Predictions may be null only if the model was not `trained` on any rating.
    """
    is_predicted = count("*") == 1
    for name in prediction_cols:
        is_predicted &= count(name) == int(trained)
    value_aggs = (
        F.max(name).alias(name)
        for name in predictions.drop(*USER_ITEM_KEY, "rating").columns
    )
    # Large prediction sets are already partitioned by user and item, so only the narrow test ratings are shuffled.
    predicted = predictions.groupBy(*USER_ITEM_KEY).agg(
        is_predicted.alias("is_predicted"), *value_aggs
    )
    is_rated = (count("*") == 1) & (count("rating") == 1)
    rated = test.groupBy(*USER_ITEM_KEY).agg(
        is_rated.alias("is_rated"), F.max("rating").alias("rating")
    )
    message = format_string(
        "User %d and movie %d need one rating and one prediction per method.",
        *USER_ITEM_KEY,
    )
    assertion = assert_true(col("is_rated") & col("is_predicted"), message)
    return (
        rated.join(predicted, USER_ITEM_KEY, "full")
        .filter(assertion.isNull())
        .drop("is_rated", "is_predicted")
    )

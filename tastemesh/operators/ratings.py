"""Validate and deduplicate raw rating logs to one rating per user and movie, and audit train/test splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from tastemesh.functions.formulas import assign_fold, is_valid_rating
from tastemesh.functions.shapes import total

USER_ITEM_KEY = ["user_id", "item_id"]


def has_ids() -> Column:
    return col("user_id").isNotNull() & col("item_id").isNotNull()


def is_valid() -> Column:
    """Check that a log row has both ids and a rating within the rating scale."""
    return has_ids() & is_valid_rating(col("rating"))


def invalid_ratings(rating_log: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with a `reason`."""
    return rating_log.filter(~is_valid()).withColumn(
        "reason", when(has_ids(), "bad_rating").otherwise("missing_id")
    )


def latest_ratings(rating_log: DataFrame) -> DataFrame:
    """Return the latest valid rating for each user-movie pair.

    A null timestamp is treated as the oldest. Ties are broken by the higher rating.
    """
    latest = (
        rating_log.filter(is_valid())
        .groupBy(*USER_ITEM_KEY)
        .agg(F.max(struct("rated_at", "rating")).alias("newest"))
    )
    return latest.select(*USER_ITEM_KEY, "newest.rating", "newest.rated_at")


def highest_ratings(rating_log: DataFrame) -> DataFrame:
    """Return the highest valid rating for each user-movie pair, for sources without timestamps."""
    return (
        rating_log.filter(is_valid())
        .groupBy(*USER_ITEM_KEY)
        .agg(F.max("rating").alias("rating"))
    )


def rated_pairs(rating_log: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs that have a valid rating."""
    return rating_log.filter(is_valid()).select(*USER_ITEM_KEY).distinct()


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Return the rating, user and item counts and the global mean rating."""
    return ratings.agg(
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
        avg("rating").alias("global_mean"),
    )


def with_split(ratings: DataFrame) -> DataFrame:
    """Add a `fold` derived only from the ids, and a `dataset` label: fold 0 is test, the rest are train."""
    fold = assign_fold(col("user_id"), col("item_id"))
    return ratings.withColumns(
        {"fold": fold, "dataset": when(fold == 0, "test").otherwise("train")}
    )


def audit_split(
    train_log: DataFrame, test_log: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return one row counting invalid rows, duplicates, leaked pairs, cold-start pairs and uncatalogued movies."""
    combined = train_log.withColumn("in_train", lit(True)).unionByName(
        test_log.withColumn("in_train", lit(False))
    )
    pair_counts = combined.groupBy(*USER_ITEM_KEY, is_valid().alias("valid")).agg(
        count_if("in_train").alias("train"), count_if(~col("in_train")).alias("test")
    )
    valid, splits = col("valid"), ("train", "test")
    valid_pairs = pair_counts.filter(valid)

    def count_cold_start_pairs(key: str) -> Column:
        key_counts = valid_pairs.groupBy(key).agg(
            F.sum("train").alias("train"), count_if(col("test") > 0).alias("pairs")
        )
        return key_counts.filter("train = 0").agg(total("pairs")).scalar()

    uncatalogued = (
        valid_pairs.select("item_id").distinct().join(movies, "item_id", "left_anti")
    )
    totals = pair_counts.agg(
        *(total(split).alias(f"{split}_rows") for split in splits),
        *(
            total(when(~valid, col(split))).alias(f"{split}_invalid")
            for split in splits
        ),
        *(
            total(when(valid & (col(split) > 1), col(split) - 1)).alias(
                f"{split}_repeats"
            )
            for split in splits
        ),
        count_if(valid & (col("train") > 0) & (col("test") > 0)).alias("leaked_pairs"),
    )
    return totals.select(
        "*",
        count_cold_start_pairs("user_id").alias("cold_user_pairs"),
        count_cold_start_pairs("item_id").alias("cold_item_pairs"),
        uncatalogued.agg(count("*")).scalar().alias("uncatalogued_movies"),
    )

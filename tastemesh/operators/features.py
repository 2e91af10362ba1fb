"""Rating features used to compute similarities: means, normalized deviations and unit vectors."""

from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, try_divide, when

from tastemesh.functions.formulas import normalize_rating, round_score
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.plans.skew import enrich, find_hot_keys, salted_join
from tastemesh.plans.staging import stage, stage_with_metrics


def rating_counts(
    ratings: DataFrame, key: str, output_col: str = "n_ratings"
) -> DataFrame:
    """Count ratings per user or movie."""
    return ratings.groupBy(key).agg(count("*").alias(output_col))


def _deviation() -> Column:
    return normalize_rating(col("rating"), col("mean_rating"))


def user_means(ratings: DataFrame) -> DataFrame:
    """Compute `n_ratings` and `mean_rating` for each user."""
    # Averaging identical ratings can introduce floating-point error, causing spurious deviations.
    mean = when(F.min("rating") < F.max("rating"), avg("rating")).otherwise(
        F.min("rating")
    )
    return ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"), mean.alias("mean_rating")
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Compute `user_means` and the deviations' L2 `norm` (0 if all ratings are equal) from staged ratings."""
    # Equal ratings have equal deviations, so even a high-volume account pre-aggregates to a few rows.
    rating_histogram = ratings.groupBy("user_id", "rating").count()
    norm = sqrt(F.sum(col("count") * _deviation() * _deviation())).alias("norm")
    # A sort-merge join leaves the rows partitioned by user, which the next aggregation reuses.
    with_means = salted_join(
        rating_histogram,
        user_means(ratings).hint("merge"),
        ["user_id"],
        find_hot_keys(ratings, ["user_id"]),
    )
    return with_means.groupBy("user_id", "n_ratings", "mean_rating").agg(norm)


class RatingMatrix:
    """Ratings, one per user-item pair, and their derived features."""

    def __init__(self, ratings: DataFrame):
        self.ratings, rating_metrics = stage_with_metrics(
            ratings.select(*USER_ITEM_KEY, "rating"), mean=avg("rating")
        )
        self.users, user_metrics = stage_with_metrics(user_profiles(self.ratings))
        self.global_mean: float | None = rating_metrics["mean"]
        self.n_users: int = user_metrics["count"]

    @cached_property
    def entries(self) -> DataFrame:
        """Ratings enriched with the user's `n_ratings` and `mean_rating`, plus `deviation` and `unit`.

        `unit` is the deviation divided by the user's norm, or null if the norm is 0.
        """
        features = (
            _deviation().alias("deviation"),
            try_divide(_deviation(), "norm").alias("unit"),
        )
        columns = (*USER_ITEM_KEY, "rating", "n_ratings", "mean_rating", *features)
        return enrich(
            self.ratings, self.users, "user_id", *columns, n_rows=self.n_users
        )

    def limited_to(self, entries: DataFrame) -> "RatingMatrix":
        """Return a copy with the same users and means, for jobs that need only this subset of `entries`."""
        subset = copy(self)
        subset.entries = entries
        return subset

    def rounded_profiles(self) -> DataFrame:
        return self.users.withColumn("norm", round_score(col("norm")))

    def item_means(self) -> DataFrame:
        """Compute `n_ratings`, `mean_rating` and `mean_deviation` for each rated movie."""
        return self.entries.groupBy("item_id").agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            avg("deviation").alias("mean_deviation"),
        )

    def transposed_units(self) -> DataFrame:
        """Return each movie's `unit` deviation vector, with the movie as `user_id` and the rater as `item_id`."""
        norms = self.entries.groupBy("item_id").agg(
            sqrt(F.sum(col("deviation") ** 2)).alias("norm")
        )
        swapped_ids = (col("item_id").alias("user_id"), col("user_id").alias("item_id"))
        return enrich(
            self.entries,
            stage(norms),
            "item_id",
            *swapped_ids,
            try_divide("deviation", "norm").alias("unit")
        )


def filter_nonzero_variance(entries: DataFrame) -> DataFrame:
    """Drop entries of users whose ratings are all equal, since their cosine similarity is undefined."""
    return entries.filter(col("unit").isNotNull())


def with_rating_counts(pairs: DataFrame) -> DataFrame:
    """Add each user's `n_ratings` to user-item pairs; set similarities need no other features."""
    pairs = stage(pairs)
    return enrich(
        pairs,
        stage(rating_counts(pairs, "user_id")),
        "user_id",
        *USER_ITEM_KEY,
        "n_ratings"
    )


def item_profiles(matrix: RatingMatrix, movies: DataFrame) -> DataFrame:
    """Compute the rating count, means and share of all rater pairs for every catalogued or rated movie."""
    rater_pairs = F.pow(coalesce("n_ratings", lit(0)), 2)
    items, metrics = stage_with_metrics(matrix.item_means(), pairs=F.sum(rater_pairs))
    return movies.join(items, "item_id", "full").select(
        "item_id",
        "title",
        coalesce("n_ratings", lit(0)).alias("n_ratings"),
        "mean_rating",
        round_score(col("mean_deviation")).alias("mean_deviation"),
        (rater_pairs / lit(metrics["pairs"]).cast("double")).alias("pair_share"),
    )

"""Catalogue exposure and accuracy metrics for recommendation lists."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
)

from tastemesh.functions.formulas import LIKED_RATING, assign_band
from tastemesh.functions.shapes import explode_records, make_struct, total
from tastemesh.operators.features import rating_counts
from tastemesh.operators.ratings import USER_ITEM_KEY


def catalogue_exposure(
    recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute the distribution of staged recommendations across the catalogue, by popularity band."""
    movie_counts = movies.join(rating_counts(ratings, "item_id"), "item_id", "left")
    movie_counts = movie_counts.join(
        rating_counts(recommendations, "item_id", "places"), "item_id", "left"
    )
    bands = movie_counts.groupBy(assign_band(col("n_ratings")).alias("band")).agg(
        count("*").alias("n_movies"),
        count("places").alias("n_recommended"),
        total("places").alias("n_places"),
        coalesce(F.max("places"), lit(0)).alias("max_places"),
    )
    return bands.withColumn(
        "place_share", try_divide("n_places", recommendations.agg(count("*")).scalar())
    )


def hit_rates(recommendations: Mapping[str, DataFrame], test: DataFrame) -> DataFrame:
    """Compute precision, recall and hit rate per method, over users with at least one liked test movie."""
    sources = {"liked": test.filter(col("rating") >= LIKED_RATING)} | dict(
        recommendations
    )
    tagged = (
        pairs.select(*USER_ITEM_KEY, lit(name).alias("source"))
        for name, pairs in sources.items()
    )
    combined = reduce(DataFrame.union, tagged)
    pairs = combined.groupBy(*USER_ITEM_KEY).agg(
        *(bool_or(col("source") == name).alias(name) for name in sources)
    )

    def hit_counts(name: str) -> Column:
        return make_struct(
            listed=count_if(name), hits=count_if(col(name) & col("liked"))
        ).alias(name)

    def accuracy_metrics(name: str) -> Column:
        n_listed = total(f"{name}.listed")
        n_hits = total(f"{name}.hits")
        return make_struct(
            method=name,
            n_users=count("*"),
            n_listed=n_listed,
            n_hits=n_hits,
            precision=try_divide(n_hits, n_listed),
            recall=try_divide(n_hits, F.sum("n_liked")),
            hit_rate=try_divide(count_if(col(f"{name}.hits") > 0), count("*")),
        )

    user_counts = pairs.groupBy("user_id").agg(
        count_if("liked").alias("n_liked"), *map(hit_counts, recommendations)
    )
    return user_counts.filter("n_liked > 0").select(
        explode_records(map(accuracy_metrics, recommendations))
    )

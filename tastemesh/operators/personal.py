"""Validate personal ratings files submitted by new users and recommend from their unrated movies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc

from tastemesh.functions.formulas import round_score
from tastemesh.functions.shapes import explode_records, make_struct
from tastemesh.operators.features import RatingMatrix
from tastemesh.operators.measures import Neighborhood
from tastemesh.operators.prediction import predict
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.recommendation import LIST_LENGTH
from tastemesh.plans.skew import top_per_group

# Neighbourhood sizes for a personal report. Each counts the file's owner as one of their own neighbours.
PERSONAL_KS = (30, 300)

MIN_RATED_MOVIES = 20


def owner_movies(parsed: DataFrame) -> DataFrame:
    """Deduplicate to one row per owner and movie, keeping the maximum `rating` and minimum `title`, if any."""
    movies = parsed.filter(col("item_id").isNotNull())
    return movies.groupBy(*USER_ITEM_KEY).agg(
        F.min("title").alias("title"), F.max("rating").alias("rating")
    )


def rated(movies: DataFrame) -> DataFrame:
    return movies.filter(col("rating").isNotNull()).select(*USER_ITEM_KEY, "rating")


def filter_unrated(movies: DataFrame) -> DataFrame:
    return movies.filter(col("rating").isNull()).select(*USER_ITEM_KEY, "title")


def check_files(parsed: DataFrame, min_rated: int = MIN_RATED_MOVIES) -> DataFrame:
    """Count lines and movies per owner; `usable` requires `min_rated` rated movies and no semicolon delimiters."""
    movies = parsed.groupBy(*USER_ITEM_KEY).agg(
        count("*").alias("n_lines"),
        count_if(~col("accepted")).alias("rejected_lines"),
        count_if(col("line").rlike(r"\A[0-9]++;")).alias("semicolon_lines"),
        F.max("rating").alias("rating"),
    )
    owner_stats = movies.groupBy("user_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_lines", "rejected_lines", "semicolon_lines")
        ),
        count("rating").alias("rated_movies"),
        (count("item_id") - count("rating")).alias("unrated_movies"),
    )
    return owner_stats.withColumn(
        "usable", (col("rated_movies") >= min_rated) & (col("semicolon_lines") == 0)
    )


def recommend_to_owners(
    base_matrix: RatingMatrix,
    movies: DataFrame,
    ks: Sequence[int] = PERSONAL_KS,
    n: int = LIST_LENGTH,
) -> DataFrame:
    """Return the top `n` unrated movies per owner and `k`, given the staged output of `owner_movies`.

    Each owner is compared only with the users in `base_matrix`, independently of other owners.
    """
    methods = {f"k{k}": Neighborhood(k=k - 1) for k in ks}
    predictions = predict(
        base_matrix,
        filter_unrated(movies),
        methods,
        newcomers=RatingMatrix(rated(movies)),
    )
    scored = predictions.select(
        *USER_ITEM_KEY,
        "title",
        explode_records(
            make_struct(k=k, prediction=round_score(col(f"k{k}"))) for k in ks
        ),
    )
    top_n = top_per_group(scored, ["user_id", "k"], [desc("prediction"), "item_id"], n)
    return top_n.select("user_id", "k", "rank", "item_id", "title", "prediction")

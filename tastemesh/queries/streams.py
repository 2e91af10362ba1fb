"""Queries that run a streaming job over all available data in a table and return its result."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.plans.staging import scratch_path
from tastemesh.queries import inputs, sql
from tastemesh.queries.recommendation import RECOMMEND_WITH_TITLES_SQL
from tastemesh.sources.tables import stream_table
from tastemesh.streaming.ratings import RatingChanges, RatingFiles, UserProfiles
from tastemesh.streaming.serving import (
    DailyErrors,
    PersonalRecommendations,
    Predictions,
    TrendingMovies,
)
from tastemesh.streaming.similarity import JaccardSimilarities

_UTC_DAY = "make_timestamp(epoch_us(rated_at))::DATE"
_DATED_RATINGS = (
    f"(FROM {sql.CHANGES} WHERE rating IS NOT NULL AND rated_at IS NOT NULL)"
)
_REQUESTS = "(SELECT user_id, item_id, rated_at FROM test_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL)"

STREAM_RATING_FILES_SQL = f"""
SELECT dataset, user_id, item_id, max(rating) AS rating, count(*) AS n_lines
FROM {sql.RATING_LINES} WHERE status = 'ok' GROUP BY ALL"""


def stream_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest lines from tab-separated files into a typed rating table."""
    return RatingFiles(spark, output or scratch_path(spark)).catch_up(
        stream_table(spark, data_dir, "rating_lines")
    )


STREAM_RATING_CHANGES_SQL = f"""
SELECT user_id, item_id, update_id, rated_at, rating IS NULL AS removed, rating,
       count(*) OVER (PARTITION BY user_id, item_id) AS n_changes
FROM {sql.CHANGES} QUALIFY {sql.IS_LATEST_CHANGE}"""


def stream_rating_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest state of each rating in the change feed, including deletes."""
    job = RatingChanges(spark, output or scratch_path(spark))
    return job.catch_up(stream_table(spark, data_dir, "rating_updates"))


STREAM_USER_PROFILES_SQL = f"""{sql.model(sql.MERGED_RATINGS)}
SELECT user_id, n_ratings, mean_rating, round(norm, 9) AS norm FROM users"""


def stream_user_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Initialize user profiles from the training ratings and update them from the change feed."""
    job = UserProfiles(
        spark, output or scratch_path(spark), inputs.train(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_updates"))


STREAM_JACCARD_SIMILARITY_SQL = f"""{sql.MODEL}
SELECT user_id, neighbor_id, n_corated, jaccard AS similarity FROM pairs WHERE user_id < neighbor_id"""


def stream_jaccard_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update co-rated counts and Jaccard similarities as ratings arrive."""
    job = JaccardSimilarities(spark, output or scratch_path(spark))
    return job.catch_up(stream_table(spark, data_dir, "train_ratings"))


STREAM_PREDICTIONS_SQL = f"""{sql.model(test=f"(SELECT DISTINCT user_id, item_id FROM {_REQUESTS})")}
SELECT user_id, item_id, rated_at, prediction,
       CASE WHEN mean_rating IS NULL THEN 'global_mean' WHEN w IS NULL THEN 'user_mean' ELSE 'neighbors' END AS basis
FROM {_REQUESTS} JOIN {sql.PREDICTIONS["knn"]} USING (user_id, item_id)"""


def stream_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score a stream of prediction requests with a stored k-NN model."""
    job = Predictions(
        spark, output or scratch_path(spark), inputs.model(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "test_ratings"))


STREAM_DAILY_MAE_SQL = f"""{sql.model(test=f"(SELECT DISTINCT user_id, item_id FROM {_DATED_RATINGS})")}
SELECT {_UTC_DAY} AS rated_on, count(*) AS n_ratings, count(*) FILTER (mean_rating IS NULL) AS n_unknown_user,
       {sql.MAE} AS mae
FROM {_DATED_RATINGS} JOIN {sql.PREDICTIONS["knn"]} USING (user_id, item_id) GROUP BY ALL"""


def stream_daily_mae(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the daily MAE of a static k-NN model on incoming ratings."""
    job = DailyErrors(
        spark, output or scratch_path(spark), inputs.model(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_updates"))


STREAM_PERSONAL_RECOMMENDATIONS_SQL = RECOMMEND_WITH_TITLES_SQL


def stream_personal_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each user's top five recommendations as new lines from their personal file arrive."""
    job = PersonalRecommendations(
        spark, output or scratch_path(spark), inputs.base_matrix(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "personal_lines"))


STREAM_TRENDING_MOVIES_SQL = f"""
SELECT period_start, {sql.row_number("period_start", "n_users DESC, item_id")} AS rank, item_id, title, n_users
FROM (SELECT {_UTC_DAY} - back::INT AS period_start, item_id, count(DISTINCT user_id) AS n_users
      FROM {_DATED_RATINGS}, range(7) periods(back) WHERE rating >= 4 GROUP BY ALL HAVING n_users >= 2)
JOIN movies USING (item_id) QUALIFY rank <= 5"""


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the most liked movies over a seven-day sliding window."""
    job = TrendingMovies(
        spark, output or scratch_path(spark), inputs.movies(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "rating_updates"))

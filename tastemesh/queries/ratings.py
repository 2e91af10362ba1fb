"""Queries that clean, split and profile the ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemesh.functions.formulas import round_score
from tastemesh.jobs import ingest
from tastemesh.operators import features
from tastemesh.operators.graph import extract_k_core
from tastemesh.operators.ratings import USER_ITEM_KEY, audit_split, rating_summary
from tastemesh.plans.staging import scratch_path
from tastemesh.queries import inputs, sql
from tastemesh.sources.tables import read_table

CURRENT_RATINGS_SQL = f"FROM {sql.TRAIN}"


def current_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the latest valid rating per user and movie, quarantining invalid rows."""
    return ingest.publish_current_ratings(
        read_table(spark, data_dir, "train_ratings"), output or scratch_path(spark)
    )


SPLIT_RATINGS_SQL = f"""
SELECT user_id, item_id, rating, {sql.CV_FOLD} AS fold, if(fold = 0, 'test', 'train') AS dataset
FROM {sql.latest_ratings(sql.ALL_RATINGS)}"""


def split_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a deterministic 80/20 split of all ratings and write it as train and test files."""
    return ingest.export_split(
        inputs.read_rating_log(spark, data_dir), output or scratch_path(spark)
    )[0]


SPLIT_AUDIT_SQL = f"""{sql.MODEL}
SELECT (SELECT count(*) FROM train_ratings) AS train_rows,
       (SELECT count(*) FROM test_ratings) AS test_rows,
       (SELECT count(*) FROM train_ratings WHERE NOT {sql.IS_VALID_RATING}) AS train_invalid,
       (SELECT count(*) FROM test_ratings WHERE NOT {sql.IS_VALID_RATING}) AS test_invalid,
       (SELECT count(*) FROM train_ratings WHERE {sql.IS_VALID_RATING}) - (SELECT count(*) FROM train) AS train_repeats,
       (SELECT count(*) FROM test_ratings WHERE {sql.IS_VALID_RATING}) - (SELECT count(*) FROM test) AS test_repeats,
       (SELECT count(*) FROM test SEMI JOIN train USING (user_id, item_id)) AS leaked_pairs,
       (SELECT count(*) FROM test ANTI JOIN train USING (user_id)) AS cold_user_pairs,
       (SELECT count(*) FROM test ANTI JOIN train USING (item_id)) AS cold_item_pairs,
       (SELECT count(DISTINCT item_id) FROM (FROM train UNION ALL FROM test) ANTI JOIN movies USING (item_id))
           AS uncatalogued_movies"""


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows, duplicates, leaked pairs, cold-start pairs and unknown movies in the split."""
    return audit_split(
        *(
            read_table(spark, data_dir, name)
            for name in ("train_ratings", "test_ratings", "movies")
        )
    )


GLOBAL_MEAN_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       avg(rating) AS global_mean
FROM {sql.TRAIN}"""


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all training ratings and the size of the rating matrix."""
    return rating_summary(inputs.train(spark, data_dir))


USER_MEAN_SQL = (
    f"SELECT user_id, avg(rating) AS mean_rating FROM {sql.TRAIN} GROUP BY ALL"
)


def user_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating, the fallback prediction when no neighbor contributes."""
    return features.user_means(inputs.train(spark, data_dir)).select(
        "user_id", "mean_rating"
    )


USER_RATING_COUNTS_SQL = (
    f"SELECT user_id, count(*) AS n_ratings FROM {sql.TRAIN} GROUP BY ALL"
)


def user_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies rated by each user."""
    return features.rating_counts(inputs.read_train_pairs(spark, data_dir), "user_id")


USER_PROFILES_SQL = f"{sql.MODEL} SELECT user_id, n_ratings, mean_rating, round(norm, 9) AS norm FROM users"


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, mean rating and deviation norm."""
    return inputs.train_matrix(spark, data_dir).rounded_profiles()


USER_NORM_SQL = f"{sql.MODEL} SELECT user_id, round(norm, 9) AS norm FROM users"


def user_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the L2 norm of each user's deviation vector. Cosine similarity is undefined when it is 0."""
    return user_profiles(spark, data_dir).select("user_id", "norm")


NORMALIZED_DEVIATION_SQL = f"""{sql.MODEL}
SELECT user_id, item_id, rating, mean_rating, round(deviation, 9) AS deviation FROM vectors"""


def normalized_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating's deviation from the user's mean, scaled to [-1, 1]."""
    entries = inputs.train_matrix(spark, data_dir).entries
    return entries.select(
        *USER_ITEM_KEY,
        "rating",
        "mean_rating",
        round_score(col("deviation")).alias("deviation"),
    )


NORMALIZED_RATING_SQL = f"""{sql.MODEL}
SELECT user_id, item_id, round(unit, 9) AS normalized_rating FROM vectors WHERE norm > 0"""


def normalized_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each user's deviation vector to unit length."""
    vectors = features.filter_nonzero_variance(
        inputs.train_matrix(spark, data_dir).entries
    )
    return vectors.select(
        *USER_ITEM_KEY, round_score(col("unit")).alias("normalized_rating")
    )


ITEM_PROFILES_SQL = f"""{sql.MODEL}
SELECT item_id, title, count(rating) AS n_ratings, avg(rating) AS mean_rating,
       round(avg(deviation), 9) AS mean_deviation,
       pow(count(rating), 2) / nullif(sum(pow(count(rating), 2)) OVER (), 0) AS pair_share
FROM movies FULL JOIN vectors USING (item_id) GROUP BY item_id, title"""


def item_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count, means and share of similarity join rows, to identify hot keys."""
    return features.item_profiles(
        inputs.train_matrix(spark, data_dir), inputs.movies(spark, data_dir)
    )


def rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the ratings, with at least 20 ratings per user and 5 per movie."""
    return extract_k_core(inputs.train(spark, data_dir).drop("rated_at"))

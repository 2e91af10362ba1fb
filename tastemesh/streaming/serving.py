"""Streaming jobs that serve predictions, monitor model error and maintain movie rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, date_sub, desc, explode, lit

from tastemesh.functions.dates import utc_day
from tastemesh.functions.formulas import LIKED_RATING
from tastemesh.jobs.ingest import QUARANTINE_SCHEMA
from tastemesh.jobs.refresh import OPENING, RECOMMENDATIONS, VECTORS
from tastemesh.operators import personal
from tastemesh.operators.evaluation import abs_error
from tastemesh.operators.features import RatingMatrix
from tastemesh.operators.measures import DEFAULT_K
from tastemesh.operators.model import MODEL_USERS_SCHEMA, KnnModel
from tastemesh.operators.ratings import USER_ITEM_KEY, has_ids
from tastemesh.operators.recommendation import LIST_LENGTH
from tastemesh.operators.updates import valid_changes
from tastemesh.plans.skew import top_per_group
from tastemesh.plans.staging import stage
from tastemesh.sources.lines import parse_personal_lines, rejected_lines
from tastemesh.streaming.job import StreamJob


def _get_dated_ratings(feed: DataFrame) -> DataFrame:
    """Return valid changes with a non-null rating and timestamp, adding the UTC date as `rated_on`."""
    return (
        valid_changes(feed)
        .dropna(subset=["rating", "rated_at"])
        .withColumn("rated_on", utc_day(col("rated_at")))
    )


class ModelJob(StreamJob):
    """A streaming job that scores with a fixed model, persisting a partitioned copy of it on the first run."""

    def __init__(self, spark: SparkSession, output_dir: str, model: KnnModel):
        super().__init__(spark, output_dir)
        deviations_schema = (
            "user_id bigint, item_id bigint, rating double, deviation double"
        )
        self.users = self.table(
            "model_users", MODEL_USERS_SCHEMA, parted_by="user_id"
        ).replace(model.users, OPENING)
        self.votes = self.table(
            "model_votes", deviations_schema, parted_by="item_id"
        ).replace(model.deviations, OPENING)
        mean_df = spark.range(1).select(lit(model.global_mean).alias("global_mean"))
        (self.global_mean,) = (
            self.table("model_mean", "global_mean double")
            .replace(mean_df, OPENING)
            .read()
            .first()
        )

    def predict(self, batch: DataFrame) -> DataFrame:
        """Predict ratings using only the neighbor lists of the batch's users and the ratings of its movies."""
        return KnnModel(
            self.users.matching(batch), self.votes.matching(batch), self.global_mean
        ).predict(batch)


class Predictions(ModelJob):
    """Write one prediction for each streamed request that has both a user ID and an item ID."""

    def __init__(self, spark: SparkSession, output_dir: str, model: KnnModel):
        super().__init__(spark, output_dir, model)
        schema = "user_id bigint, item_id bigint, rated_at timestamp, prediction double, basis string"
        self.answers = self.table("answers", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(has_ids()).select(*USER_ITEM_KEY, "rated_at")

    def apply(self, batch: DataFrame, label: str) -> None:
        self.answers.append(self.predict(batch), label)

    def result(self) -> DataFrame:
        return self.answers.read()


class DailyErrors(ModelJob):
    """Track a fixed model's daily error on the change feed to detect when it needs retraining."""

    SUMS = ("n_ratings", "n_unknown_user", "error")

    def __init__(self, spark: SparkSession, output_dir: str, model: KnnModel):
        super().__init__(spark, output_dir, model)
        schema = "rated_on date, n_ratings bigint, n_unknown_user bigint, error double"
        self.days = self.table("days", schema, ["rated_on"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return _get_dated_ratings(stream).dropDuplicates(["update_id"])

    def apply(self, batch: DataFrame, label: str) -> None:
        is_unknown_user = (col("basis") == "global_mean").cast("int")
        batch_errors = self.predict(batch).select(
            "rated_on", lit(1), is_unknown_user, abs_error("prediction")
        )
        existing = self.days.read(before=label).join(
            batch.select("rated_on").distinct(), "rated_on", "left_semi"
        )
        totals = (
            existing.union(batch_errors)
            .groupBy("rated_on")
            .agg(*(F.sum(name).alias(name) for name in self.SUMS))
        )
        self.days.upsert(totals, label=label)

    def result(self) -> DataFrame:
        return (
            self.days.read()
            .withColumn("mae", col("error") / col("n_ratings"))
            .drop("error")
        )


class PersonalRecommendations(StreamJob):
    """Recommend each owner's top unrated movies based on all their personal lines streamed so far."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        base_matrix: RatingMatrix,
        k: int = DEFAULT_K,
    ):
        super().__init__(spark, output_dir)
        self.base, self.k = base_matrix, k
        self.raters = self.table("raters", VECTORS, parted_by="item_id").replace(
            base_matrix.entries, OPENING
        )
        owner_movies_schema = (
            "user_id bigint, item_id bigint, title string, rating double"
        )
        self.listed = self.table("listed", owner_movies_schema, ["user_id"], "user_id")
        self.lists = self.table("lists", RECOMMENDATIONS, ["user_id"])
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_personal_lines(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        incoming = batch.filter("accepted").select(*USER_ITEM_KEY, "title", "rating")
        owners = incoming.select("user_id").distinct()
        existing = self.listed.matching(incoming, before=label)
        owner_movies = stage(personal.owner_movies(incoming.unionByName(existing)))
        base_matrix = self.base.limited_to(stage(self.raters.matching(owner_movies)))
        self.lists.upsert(
            personal.recommend_to_owners(base_matrix, owner_movies, [self.k]),
            deleted=owners,
            label=label,
        )
        self.listed.upsert(owner_movies, label=label)
        self.quarantine.append(rejected_lines(batch), label)

    def result(self) -> DataFrame:
        return self.lists.read()


class TrendingMovies(StreamJob):
    """Rank catalogue movies by distinct users who liked them, in 7-day sliding windows starting each UTC midnight."""

    output_mode = "update"
    PERIOD_DAYS = 7
    MIN_USERS = 2

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        movies: DataFrame,
        n: int = LIST_LENGTH,
    ):
        super().__init__(spark, output_dir)
        self.movies, self.n = movies, n
        schema = (
            "period_start date, rank int, item_id bigint, title string, n_users bigint"
        )
        self.charts = self.table("charts", schema, ["period_start"])

    def transform(self, stream: DataFrame) -> DataFrame:
        likes = _get_dated_ratings(stream).filter(col("rating") >= LIKED_RATING)
        period_start = explode(
            array(*(date_sub("rated_on", days) for days in range(self.PERIOD_DAYS)))
        )
        distinct_likes = likes.select(
            period_start.alias("period_start"), *USER_ITEM_KEY
        ).distinct()
        counts = distinct_likes.groupBy("period_start", "item_id").agg(
            count("*").alias("n_users")
        )
        return counts.filter(col("n_users") >= self.MIN_USERS)

    def apply(self, batch: DataFrame, label: str) -> None:
        # Counts never decrease, so a movie can enter the top N only if this batch updates its count.
        periods = batch.select("period_start").distinct()
        existing = (
            self.charts.read(before=label)
            .join(periods, "period_start", "left_semi")
            .drop("rank")
        )
        unchanged = existing.join(batch, ["period_start", "item_id"], "left_anti")
        candidates = batch.join(self.movies, "item_id").unionByName(unchanged)
        rankings = top_per_group(
            candidates, ["period_start"], [desc("n_users"), "item_id"], self.n
        )
        self.charts.upsert(rankings, label=label)

    def result(self) -> DataFrame:
        return self.charts.read()

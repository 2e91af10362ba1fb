"""Streaming jobs that maintain ratings and the user profiles derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tastemesh.jobs.ingest import QUARANTINE_SCHEMA
from tastemesh.jobs.refresh import RatingStore
from tastemesh.operators import updates
from tastemesh.operators.features import RatingMatrix
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.sources.lines import parse_rating_lines, rejected_lines
from tastemesh.streaming.job import StreamJob


class RatingFiles(StreamJob):
    """Maintain the maximum rating and line count per `dataset`, user and item from a stream of rating lines."""

    output_mode = "update"
    KEY = ["dataset", *USER_ITEM_KEY]

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = "dataset string, user_id bigint, item_id bigint, rating double, n_lines bigint"
        self.ratings = self.table("ratings", schema, self.KEY)
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Emit the stateful aggregates for keys updated in each micro-batch, along with its rejected lines."""
        parsed = parse_rating_lines(stream)
        grouped = parsed.filter("accepted").groupBy(*self.KEY)
        aggregates = grouped.agg(
            F.max("rating").alias("rating"), count("*").alias("n_lines")
        )
        return aggregates.unionByName(rejected_lines(parsed), allowMissingColumns=True)

    def apply(self, batch: DataFrame, label: str) -> None:
        self.ratings.upsert(batch.filter("status IS NULL"), label=label)
        self.quarantine.append(batch.filter("status IS NOT NULL"), label)

    def result(self) -> DataFrame:
        return self.ratings.read()


class RatingChanges(StreamJob):
    """Maintain the latest change for each user-item pair in the change feed, including deletes."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = (
            "user_id bigint, item_id bigint, update_id bigint, rated_at timestamp, "
            "removed boolean, rating double, n_changes bigint"
        )
        self.changes = self.table("changes", schema, USER_ITEM_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        latest_changes = updates.winners(
            updates.valid_changes(stream).dropDuplicates(["update_id"])
        )
        return latest_changes.withColumn("removed", col("rating").isNull())

    def apply(self, batch: DataFrame, label: str) -> None:
        self.changes.upsert(batch, label=label)

    def result(self) -> DataFrame:
        return self.changes.read()


class UserProfiles(StreamJob):
    """Maintain the count, mean and norm of each user's ratings by applying the change feed to `initial_ratings`."""

    def __init__(
        self, spark: SparkSession, output_dir: str, initial_ratings: DataFrame
    ):
        super().__init__(spark, output_dir)
        self.store = RatingStore(spark, output_dir).open(initial_ratings)
        schema = "user_id bigint, n_ratings bigint, mean_rating double, norm double"
        self.profiles = self.table("profiles", schema, ["user_id"])
        if not self.profiles.exists():
            self.profiles.replace(RatingMatrix(self.store.ratings()).rounded_profiles())

    def apply(self, batch: DataFrame, label: str) -> None:
        # A change in a user's mean affects all their deviations, so recompute the whole profile.
        affected_users = updates.valid_changes(batch).select("user_id").distinct()
        ratings = self.store.merge(batch, label).ratings(affected_users)
        self.profiles.upsert(
            RatingMatrix(ratings).rounded_profiles(),
            deleted=affected_users,
            label=label,
        )

    def result(self) -> DataFrame:
        return self.profiles.read()

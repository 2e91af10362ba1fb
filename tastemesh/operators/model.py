"""The k-nearest-neighbour model, which predicts ratings without recomputing similarities."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, when

from tastemesh.operators.features import RatingMatrix
from tastemesh.operators.measures import DEFAULT_K, Neighborhood
from tastemesh.operators.prediction import predicted_rating
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.similarity import neighbor_lists, explode_neighbors
from tastemesh.plans.skew import lookup_join
from tastemesh.plans.staging import stage

NEIGHBOR_LIST_COLUMNS = ("neighbor_ids", "similarities")
MODEL_USERS_SCHEMA = "user_id bigint, mean_rating double, neighbor_ids array<bigint>, similarities array<double>"


def join_neighbor_lists(user_means: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Join each user's `mean_rating` with their neighbour lists, defaulting to empty arrays."""
    users = user_means.select("user_id", "mean_rating").join(
        neighbors, "user_id", "left"
    )
    return users.withColumns(
        {name: coalesce(name, array()) for name in NEIGHBOR_LIST_COLUMNS}
    )


@dataclass(frozen=True)
class KnnModel:
    """A fitted model: `users` from `join_neighbor_lists`, every rating with its `deviation`, and the global mean."""

    users: DataFrame
    deviations: DataFrame
    global_mean: float | None

    @classmethod
    def fit(cls, matrix: RatingMatrix, k: int = DEFAULT_K) -> "KnnModel":
        users = join_neighbor_lists(
            matrix.users, neighbor_lists(matrix.entries, Neighborhood(k=k))
        )
        return cls(stage(users), matrix.entries, matrix.global_mean)

    def limited_to(self, k: int) -> "KnnModel":
        """Return a copy of the model with each neighbour list truncated to the top `k`."""
        return replace(
            self,
            users=self.users.withColumns(
                {name: F.slice(name, 1, k) for name in NEIGHBOR_LIST_COLUMNS}
            ),
        )

    @property
    def voters(self) -> DataFrame:
        """One row per user-neighbour pair with nonzero similarity."""
        return explode_neighbors(self.users).filter("similarity != 0")

    def votes(self, targets: DataFrame) -> DataFrame:
        """Join staged user-item pairs to each nonzero-similarity neighbour's `rating` and `deviation` for the movie."""
        target_neighbors = explode_neighbors(
            lookup_join(targets.select(*USER_ITEM_KEY), self.users, "user_id")
        ).filter("similarity != 0")
        neighbor_ratings = self.deviations.select(
            col("user_id").alias("neighbor_id"), "item_id", "rating", "deviation"
        )
        return lookup_join(
            target_neighbors.select(*USER_ITEM_KEY, "neighbor_id", "similarity"),
            neighbor_ratings,
            ["neighbor_id", "item_id"],
        )

    def predict(self, requests: DataFrame) -> DataFrame:
        """Add a `prediction` and its `basis` to staged requests, which may contain duplicate pairs."""
        similarity = col("similarity")
        weighted_avg = (
            F.sum(similarity * col("deviation")) / F.sum(F.abs(similarity))
        ).alias("weighted")
        weighted_deviations = (
            self.votes(requests.select(*USER_ITEM_KEY).distinct())
            .groupBy(*USER_ITEM_KEY)
            .agg(weighted_avg)
        )
        requests_with_means = lookup_join(
            requests, self.users.select("user_id", "mean_rating"), "user_id", "left"
        )
        basis = (
            when(col("mean_rating").isNull(), "global_mean")
            .when(col("weighted").isNull(), "user_mean")
            .otherwise("neighbors")
        )
        prediction = predicted_rating(col("weighted"), self.global_mean)
        enriched_requests = lookup_join(
            requests_with_means, weighted_deviations, USER_ITEM_KEY, "left"
        )
        return enriched_requests.select(
            *requests.columns, prediction.alias("prediction"), basis.alias("basis")
        )

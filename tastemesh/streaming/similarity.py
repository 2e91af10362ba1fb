"""Streaming job that incrementally maintains co-rated counts and the Jaccard similarities derived from them."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, isnull, lit

from tastemesh.functions.formulas import jaccard_similarity
from tastemesh.operators.features import with_rating_counts
from tastemesh.operators.ratings import rated_pairs
from tastemesh.operators.similarity import build_corater_product
from tastemesh.plans.cells import Cells
from tastemesh.plans.skew import fits_broadcast, find_hot_keys, salted_join
from tastemesh.plans.staging import stage, stage_with_metrics
from tastemesh.streaming.job import StreamJob

USER_PAIR_KEYS = ["user_id", "neighbor_id"]
COUNTS_SCHEMA = "user_id bigint, neighbor_id bigint, n_corated bigint, n_ratings bigint"


def _compute_corated_deltas(cells: Cells) -> dict:
    """Compute co-rated count deltas per user pair. Two new ratings match in both directions but count only once."""
    n_both_new = cells.terms.sum(cells.terms.right("is_new")).astype(np.int64)
    delta = cells.terms.counts - n_both_new * (cells.row >= cells.col)
    row = cells.row[delta > 0]
    col = cells.col[delta > 0]
    rating_counts = np.zeros_like(delta)
    rating_counts[cells.terms.cell] = cells.terms.left("n_ratings") + cells.terms.right(
        "n_ratings"
    )
    user_pairs = {"user_id": np.minimum(row, col), "neighbor_id": np.maximum(row, col)}
    return user_pairs | {
        "n_corated": delta[delta > 0],
        "n_ratings": rating_counts[delta > 0],
    }


def _similarities_from_single_delta(deltas: DataFrame) -> DataFrame:
    """Compute similarities for pairs with a single delta row whose `n_ratings` is still up to date."""
    similarity = F.col("n_corated") / (F.col("n_ratings") - F.col("n_corated"))
    return deltas.select(*USER_PAIR_KEYS, "n_corated", similarity.alias("similarity"))


def _similarities_from_summed_deltas(
    deltas: DataFrame, rating_counts: DataFrame
) -> DataFrame:
    """Compute similarities for any pairs. Hot keys are detected on the raw deltas to avoid aggregating twice."""
    pairs = deltas.groupBy(*USER_PAIR_KEYS).agg(F.sum("n_corated").alias("n_corated"))
    for key in USER_PAIR_KEYS:
        pairs = salted_join(
            pairs,
            rating_counts.toDF(key, f"{key}_size"),
            [key],
            find_hot_keys(deltas, [key]),
        )
    similarity = jaccard_similarity(
        F.col("n_corated"), F.col("user_id_size"), F.col("neighbor_id_size")
    )
    return pairs.select(*USER_PAIR_KEYS, "n_corated", similarity.alias("similarity"))


class JaccardSimilarities(StreamJob):
    """Maintain the co-rated count and similarity of each user pair (smaller ID first) from a stream of ratings.

    A new rating changes all of its user's similarities, but only the co-rated counts with other raters
    of that movie. Each micro-batch therefore reads the raters of its movies and appends per-pair deltas;
    a pair's count is the sum of its rows in `counts`.

    Each rating stores its user's `n_ratings` within that batch, and each delta stores the total for both users.
    Until either user appears in another batch, that single delta row is enough to compute their similarity.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.rated = self.table(
            "rated",
            "user_id bigint, item_id bigint, n_ratings bigint",
            parted_by="item_id",
        )
        self.counts = self.table("counts", COUNTS_SCHEMA)

    def transform(self, stream: DataFrame) -> DataFrame:
        return rated_pairs(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        incoming = with_rating_counts(batch).withColumn("is_new", lit(1))
        raters = incoming.unionByName(
            stage(self.rated.matching(batch, before=label)).withColumn("is_new", lit(0))
        )
        self.counts.append(
            build_corater_product(incoming, raters, "is_new", "n_ratings").reduce(
                _compute_corated_deltas, COUNTS_SCHEMA
            ),
            label,
        )
        self.rated.append(incoming, label)

    def result(self) -> DataFrame:
        is_returning = ~count("*").eqNullSafe(F.min("n_ratings"))
        users = (
            self.rated.read()
            .groupBy("user_id")
            .agg(count("*").alias("size"), is_returning.alias("returned"))
        )
        users, metrics = stage_with_metrics(users, returned=count_if("returned"))
        deltas = self.counts.read()
        rating_counts = users.drop("returned")
        if not metrics["returned"]:
            return _similarities_from_single_delta(deltas)
        if not fits_broadcast(self.spark, metrics["returned"]):
            return _similarities_from_summed_deltas(deltas, rating_counts)
        for key in USER_PAIR_KEYS:
            returning_users = (
                users.filter("returned").drop("size").toDF(key, f"{key}_returned")
            )
            deltas = deltas.join(broadcast(returning_users), key, "left")
        is_up_to_date = isnull("user_id_returned") & isnull("neighbor_id_returned")
        return _similarities_from_single_delta(deltas.filter(is_up_to_date)).union(
            _similarities_from_summed_deltas(
                deltas.filter(~is_up_to_date), rating_counts
            )
        )

"""Neighbour graph analytics (hubs, communities, PageRank) and k-core filtering of the ratings."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    count,
    greatest,
    inline_outer,
    least,
    lit,
    size,
    try_divide,
    when,
)

from tastemesh.functions.formulas import jaccard_similarity
from tastemesh.functions.shapes import explode_records, make_struct, total
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.similarity import explode_neighbors
from tastemesh.plans.components import connected_components
from tastemesh.plans.skew import lookup_join, lookup_join_all
from tastemesh.plans.staging import stage, stage_with_metrics

STEPS_PER_STAGE = 5


def mutual_links(neighbors: DataFrame) -> DataFrame:
    """Return pairs of users (`a` < `b`) who are mutual neighbours."""
    endpoints = (
        least("user_id", "neighbor_id").alias("a"),
        greatest("user_id", "neighbor_id").alias("b"),
    )
    return neighbors.groupBy(*endpoints).count().filter("count = 2").drop("count")


def neighbor_hubs(users: DataFrame, neighbor_lists: DataFrame) -> DataFrame:
    """Compute each user's out-degree, in-degree and number of mutual neighbours."""
    endpoints = explode_neighbors(neighbor_lists).select(
        explode_records(
            [
                make_struct(
                    user_id=col("user_id"), other=col("neighbor_id"), lists=1, listed=0
                ),
                make_struct(
                    user_id=col("neighbor_id"), other=col("user_id"), lists=0, listed=1
                ),
            ]
        )
    )
    edges = endpoints.groupBy("user_id", "other").agg(
        F.max("lists").alias("lists"), F.max("listed").alias("listed")
    )
    degrees = edges.groupBy("user_id").agg(
        F.sum("lists").alias("n_neighbors"),
        F.sum("listed").alias("listed_by"),
        F.sum(col("lists") * col("listed")).alias("n_mutual"),
    )
    return (
        users.select("user_id", "n_ratings")
        .join(degrees, "user_id", "left")
        .fillna(0, degrees.columns[1:])
    )


def list_agreement(cosine_lists: DataFrame, jaccard_lists: DataFrame) -> DataFrame:
    """Compute the overlap of the cosine and Jaccard neighbour lists for each user with Jaccard neighbours."""
    cosine = coalesce("cosine", array())
    jaccard = col("jaccard")
    joined = jaccard_lists.select("user_id", col("neighbor_ids").alias("jaccard")).join(
        cosine_lists.select("user_id", col("neighbor_ids").alias("cosine")),
        "user_id",
        "left",
    )
    id_arrays = {
        "n_cosine": cosine,
        "n_jaccard": jaccard,
        "n_common": array_intersect(cosine, jaccard),
    }
    sizes = joined.select(
        "user_id",
        *(size(ids).cast("bigint").alias(name) for name, ids in id_arrays.items()),
    )
    return sizes.withColumn(
        "overlap",
        jaccard_similarity(col("n_common"), col("n_cosine"), col("n_jaccard")),
    )


def find_communities(
    users: DataFrame, neighbor_lists: DataFrame, min_similarity: float = 0.3
) -> DataFrame:
    """Find connected components of mutual neighbours at or above `min_similarity`, labelled by smallest user id."""
    edges = mutual_links(
        explode_neighbors(neighbor_lists).filter(col("similarity") >= min_similarity)
    )
    components = connected_components(edges).withColumnRenamed("node", "user_id")
    members = users.select("user_id").join(components, "user_id", "left")
    members = stage(members.withColumn("component", coalesce("component", "user_id")))
    communities = members.groupBy("component").agg(
        F.min("user_id").alias("community_id"), count("*").alias("community_size")
    )
    return lookup_join(members, communities, "component").drop("component")


def compute_pagerank(
    users: DataFrame, neighbor_lists: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the neighbour graph, with positive similarities as edge weights.

    In each step, rank not propagated along an edge (teleport and dangling-node mass) is redistributed
    uniformly. That requires a global sum, which would trigger one job per step. Because the update is
    linear, it suffices to propagate one unit from every user through all steps and then take a
    weighted sum of the per-step results.
    """
    positive_edges = F.filter(
        arrays_zip("neighbor_ids", "similarities"),
        lambda edge: edge["similarities"] > 0,
    )
    out_weight = aggregate("links.similarities", lit(0.0), lambda acc, x: acc + x)
    nodes = stage(
        neighbor_lists.select("user_id", positive_edges.alias("links")).withColumn(
            "weight", out_weight
        )
    )

    initial_ranks, initial_metrics = stage_with_metrics(
        users.select("user_id", lit(1.0).alias("step0"))
    )
    rank_batches, masses = [initial_ranks], [initial_metrics["count"] or 1]
    for first_step in range(1, steps + 1, STEPS_PER_STAGE):
        step_cols = [
            f"step{step}"
            for step in range(first_step, min(first_step + STEPS_PER_STAGE, steps + 1))
        ]
        ranks = _propagate_ranks(
            nodes,
            rank_batches[-1].select("user_id", f"step{first_step - 1}"),
            step_cols,
            damping,
        )
        ranks, step_totals = stage_with_metrics(
            ranks, **{name: total(name) for name in step_cols}
        )
        rank_batches.append(ranks)
        masses += [step_totals[name] for name in step_cols]

    # Each step's uniform redistribution restores the total rank to 1. Weights are stored latest first.
    teleport_weights: list[float] = []
    for _ in masses:
        teleport_weights.insert(
            0,
            (
                1
                - sum(
                    weight * mass for weight, mass in zip(teleport_weights, masses[1:])
                )
            )
            / masses[0],
        )
    all_ranks = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rank_batches
    )
    weighted_sum = sum(
        weight * total(f"step{step}") for step, weight in enumerate(teleport_weights)
    )
    return all_ranks.groupBy("user_id").agg(weighted_sum.alias("influence"))


def _propagate_ranks(
    nodes: DataFrame, ranks: DataFrame, step_cols: Sequence[str], damping: float
) -> DataFrame:
    """Propagate the last column of `ranks` along the edges, storing one step in each of `step_cols`."""
    for index, step_col in enumerate(step_cols):
        # Append a null edge as a self-loop that carries the earlier steps' columns forward.
        edges = ranks.join(nodes, "user_id", "left").select(
            "*",
            inline_outer(array_append("links", lit(None))).alias(
                "target", "similarity"
            ),
        )
        contribution = (
            damping * col(ranks.columns[-1]) * try_divide("similarity", "weight")
        )
        previous_steps = (
            F.sum(when(col("target").isNull(), col(previous_col))).alias(previous_col)
            for previous_col in step_cols[:index]
        )
        ranks = edges.groupBy(coalesce("target", "user_id").alias("user_id")).agg(
            *previous_steps, F.sum(contribution).alias(step_col)
        )
    return ranks


def extract_k_core(
    ratings: DataFrame, min_user_ratings: int = 20, min_item_ratings: int = 5
) -> DataFrame:
    """Return the largest subset of ratings in which every user and movie meets its minimum rating count.

    Each iteration removes the ratings of all users and movies below their threshold, and passes
    only the remaining ratings to the next iteration.
    """
    min_counts = dict(zip(USER_ITEM_KEY, (min_user_ratings, min_item_ratings)))
    entities = explode_records(
        make_struct(key=key, id=col(key), needed=min_count)
        for key, min_count in min_counts.items()
    )
    while True:
        ratings = stage(ratings)
        counts = ratings.select(entities).groupBy("key", "id", "needed").count()
        below_threshold, metrics = stage_with_metrics(counts.filter("count < needed"))
        if not metrics["count"]:
            return ratings
        ids_to_remove = {
            key: below_threshold.filter(col("key") == key).select(col("id").alias(key))
            for key in USER_ITEM_KEY
        }
        ratings = lookup_join_all(ratings, ids_to_remove, "left_anti").select(
            *ratings.columns
        )

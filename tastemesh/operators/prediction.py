"""Rating prediction for given user-movie pairs, evaluating multiple methods in a single pass."""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from enum import Enum
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, try_divide, when

from tastemesh.functions.formulas import clip_rating, denormalize_rating, round_score
from tastemesh.functions.shapes import explode_records, make_struct
from tastemesh.operators.features import RatingMatrix
from tastemesh.operators.measures import COSINE, JACCARD, Neighborhood
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.similarity import (
    as_item_user_right,
    as_user_item_left,
    neighbor_lists,
)
from tastemesh.plans.cells import PROBE, Cells
from tastemesh.plans.product import Product
from tastemesh.plans.skew import enrich, lookup_join, lookup_join_all
from tastemesh.plans.staging import stage, stage_with_metrics

VOTERS_LANE = 1


class Baseline(Enum):
    """Baseline predictors that do not require similarities."""

    GLOBAL_MEAN = "the mean of all ratings"
    USER_MEAN = "the mean of the user's ratings"
    ITEM_DEVIATION = (
        "the user's mean, moved by the mean deviation of the movie's ratings"
    )


Method = Baseline | Neighborhood

STANDARD_METHODS: dict[str, Method] = {
    "baseline": Baseline.ITEM_DEVIATION,
    "cosine": Neighborhood(COSINE, k=None),
    "jaccard": Neighborhood(JACCARD, k=None),
    "knn": Neighborhood(COSINE),
}


def predicted_rating(deviation: Column, global_mean: float | None) -> Column:
    """Convert a `deviation` from `mean_rating` to a rating, falling back to the global mean for unknown users."""
    rating = denormalize_rating(col("mean_rating"), coalesce(deviation, lit(0.0)))
    return coalesce(clip_rating(rating), lit(global_mean).cast("double"))


def predict(
    train: RatingMatrix,
    targets: DataFrame,
    methods: Mapping[str, Method],
    newcomers: RatingMatrix | None = None,
) -> DataFrame:
    """Add the user's `mean_rating` and two columns per method to `targets`.

    `targets` must be staged and have one row per user and movie. `<name>` is the prediction and
    `<name>_deviation` is the underlying weighted deviation, which is null if no user with a
    non-zero weight rated the movie. If `newcomers` is given, the target users are read from
    that matrix and compared only with the training users.
    """
    query_matrix = newcomers or train
    mean_lookups = {"user_id": query_matrix.users.select("user_id", "mean_rating")}
    if Baseline.ITEM_DEVIATION in methods.values():
        mean_lookups["item_id"] = train.item_means().select("item_id", "mean_deviation")
    enriched = lookup_join_all(targets, mean_lookups, "left")
    neighborhoods = {
        name: method
        for name, method in methods.items()
        if isinstance(method, Neighborhood)
    }
    if neighborhoods:
        deviations = weighted_deviations(
            query_matrix.entries,
            train.entries,
            targets,
            neighborhoods,
            newcomers is not None,
        )
        enriched = enriched.join(deviations, USER_ITEM_KEY, "left")

    columns = []
    for name, method in methods.items():
        deviation = col(name) if name in neighborhoods else lit(None).cast("double")
        if method is Baseline.ITEM_DEVIATION:
            deviation = when(col("mean_rating").isNotNull(), col("mean_deviation"))
        prediction = predicted_rating(deviation, train.global_mean)
        if method is Baseline.GLOBAL_MEAN:
            prediction = lit(train.global_mean).cast("double")
        columns += [prediction.alias(name), deviation.alias(f"{name}_deviation")]
    return enriched.select(*targets.columns, "mean_rating", *columns)


def predict_with(train: RatingMatrix, targets: DataFrame, method: Method) -> DataFrame:
    """Add the `weighted_deviation` and `prediction` of a single method to the staged `targets`."""
    predictions = predict(train, targets, {"prediction": method})
    deviation = round_score(coalesce("prediction_deviation", lit(0.0)))
    return predictions.select(
        *targets.columns, deviation.alias("weighted_deviation"), "prediction"
    )


def unpivot_predictions(
    predictions: DataFrame, method_names: Iterable[str]
) -> DataFrame:
    """Unpivot the output of `predict` to one row per rated pair and `method`."""
    return predictions.select(
        *USER_ITEM_KEY,
        "rating",
        explode_records(
            make_struct(method=name, prediction=col(name)) for name in method_names
        ),
    )


def weighted_deviations(
    query_entries: DataFrame,
    neighbor_entries: DataFrame,
    targets: DataFrame,
    neighborhoods: Mapping[str, Neighborhood],
    newcomers: bool = False,
    deviation_entries: DataFrame | None = None,
) -> DataFrame:
    """Compute sum(s * d) / sum(|s|) over the neighbours who rated the movie, per target pair and neighbourhood.

    Each tile computes its users' similarities and immediately applies them to the raters of their
    target movies, so no similarity table is materialized or shuffled. Similarities (s) compare
    `query_entries` with `neighbor_entries`. Deviations (d) come from `deviation_entries`, which
    defaults to `neighbor_entries`.
    """
    measure_columns = sorted(
        {neighborhood.measure.column for neighborhood in neighborhoods.values()}
    )
    probes = as_user_item_left(targets).withColumn("role", lit(PROBE))
    right = as_item_user_right(neighbor_entries, "deviation", *measure_columns)
    if deviation_entries is not None:
        probes = probes.withColumn("lane", lit(VOTERS_LANE))
        right_deviations = as_item_user_right(
            deviation_entries, "deviation"
        ).withColumn("lane", lit(VOTERS_LANE))
        right = right.unionByName(right_deviations, allowMissingColumns=True)
    target_users, metrics = stage_with_metrics(targets.select("user_id").distinct())
    target_user_entries = enrich(
        query_entries,
        target_users,
        "user_id",
        "*",
        how="left_semi",
        n_rows=metrics["count"],
    )
    left = as_user_item_left(target_user_entries, *measure_columns).unionByName(
        probes, allowMissingColumns=True
    )
    product = Product(left, right)
    k_values = [neighborhood.k for neighborhood in neighborhoods.values()]
    if all(k_values):
        product = product.without_surplus_copies(measure_columns, max(k_values) + 1)
    # A neighbour's contribution needs both a term and a probe, so a user may defer either role, but not both.
    is_deferrable_role = col("role") == F.min("role").over(Window.partitionBy("row"))
    product = product.deferring(is_deferrable_role)

    partial_rows = product.partial_rows()
    cutoffs = None
    if partial_rows is not None and any(k_values):
        cutoffs = _compute_neighbor_cutoffs(
            stage(partial_rows),
            query_entries,
            neighbor_entries,
            neighborhoods,
            newcomers,
        )

    sum_columns = [
        f"{name}_{suffix}" for name in neighborhoods for suffix in ("votes", "weight")
    ]
    weighted_sums = product.reduce(
        _make_vote_reducer(neighborhoods, newcomers, cutoffs is not None),
        ", ".join(
            ["row bigint", "via bigint", *(f"{name} double" for name in sum_columns)]
        ),
        merge=lambda partials: partials.groupBy("row", "via").agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        ),
        per_row=cutoffs,
        linear=["unit", "deviation"],
    )
    weighted_means = (
        try_divide(f"{name}_votes", f"{name}_weight").alias(name)
        for name in neighborhoods
    )
    return weighted_sums.select(
        col("row").alias("user_id"), col("via").alias("item_id"), *weighted_means
    )


def _compute_neighbor_cutoffs(
    rows: DataFrame,
    query_entries: DataFrame,
    neighbor_entries: DataFrame,
    neighborhoods: Mapping[str, Neighborhood],
    newcomers: bool,
) -> DataFrame:
    """Compute top-k cutoffs for users whose neighbours cannot be ranked within a single tile.

    `<name>_worst` and `<name>_worst_id` are the similarity and id of the k-th neighbour. With fewer
    than k neighbours the cutoff is -inf, so all of them qualify.
    """
    entries = stage(
        lookup_join(
            query_entries,
            rows.select(col("row").alias("user_id")),
            "user_id",
            "left_semi",
        )
    )
    k_by_ranking: dict[Neighborhood, dict[str, int]] = {}
    for name, neighborhood in neighborhoods.items():
        if neighborhood.k:
            k_by_ranking.setdefault(replace(neighborhood, k=None), {})[name] = (
                neighborhood.k
            )

    for ranking, k_by_name in k_by_ranking.items():
        neighbors = neighbor_lists(
            entries,
            replace(ranking, k=max(k_by_name.values())),
            neighbor_entries,
            newcomers,
        )
        cutoff_columns = {}
        for name, k in k_by_name.items():
            cutoff_columns[f"{name}_worst"] = coalesce(
                get("similarities", k - 1), lit(-np.inf)
            )
            cutoff_columns[f"{name}_worst_id"] = get("neighbor_ids", k - 1)
        joined = rows.join(neighbors.withColumnRenamed("user_id", "row"), "row", "left")
        rows = joined.withColumns(cutoff_columns).drop("neighbor_ids", "similarities")
    return stage(rows)


def _make_vote_reducer(
    neighborhoods: Mapping[str, Neighborhood], newcomers: bool, has_cutoffs: bool
):
    """Build a reducer that sums the neighbours' weighted deviations and absolute weights for each probe."""
    max_k = max(neighborhood.k or 0 for neighborhood in neighborhoods.values())

    def sum_weighted_deviations(cells: Cells) -> dict:
        probes = cells.probes
        deviations = probes.right("deviation")

        @cache
        def compute_similarity(ranking: Neighborhood) -> np.ndarray:
            return ranking.similarity(cells, newcomers)

        @cache
        def rank_neighbors(ranking: Neighborhood) -> np.ndarray:
            top_cells, top_ranks = cells.best(compute_similarity(ranking), max_k)
            ranks = np.full(len(cells.row), np.inf)
            ranks[top_cells] = top_ranks
            return ranks[probes.cell]

        sums = {}
        for name, neighborhood in neighborhoods.items():
            ranking = replace(neighborhood, k=None)
            weights = compute_similarity(ranking)[probes.cell]
            is_neighbor = (
                rank_neighbors(ranking) <= neighborhood.k
                if neighborhood.k
                else ~np.isnan(weights)
            )
            if neighborhood.k and has_cutoffs:
                cutoff = probes.left(f"{name}_worst")
                cutoff_id = probes.left(f"{name}_worst_id")
                meets_cutoff = (weights > cutoff) | (
                    (weights == cutoff) & (probes.right("col") <= cutoff_id)
                )
                is_neighbor = np.where(np.isnan(cutoff), is_neighbor, meets_cutoff)
            weights = np.where(is_neighbor, weights, 0.0)
            sums |= {
                f"{name}_votes": weights * deviations,
                f"{name}_weight": np.abs(weights),
            }
        return probes.sum_by_entry(["row", "via"], **sums)

    return sum_weighted_deviations

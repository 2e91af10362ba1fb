"""Histogram of pairwise cosine similarities in buckets of width 0.1, with co-rated movie counts.

To limit skew, one hot movie per user may be deferred from pair generation. Its raters are counted
as if it were their only co-rated movie with that user, which requires only a sort. The per-tile
reducer then moves every pair with more co-rated movies to its correct bucket.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from tastemesh.functions.formulas import ROUNDING_SCALE
from tastemesh.functions.shapes import explode_records, make_struct
from tastemesh.operators.features import filter_nonzero_variance
from tastemesh.operators.measures import signed_lane, signed_queues
from tastemesh.operators.similarity import build_corater_product
from tastemesh.plans.cells import Cells
from tastemesh.plans.product import Product
from tastemesh.plans.skew import with_running_total
from tastemesh.plans.staging import stage

BUCKETS = np.arange(-10, 10, dtype=np.int32)

# Lower bound of every bucket except the first, adjusted for rounding cosines to nine decimals.
BUCKET_EDGES = BUCKETS[1:] / 10 - 0.5 / ROUNDING_SCALE

SUMS = ("n_pairs", "single", "shared")


def similarity_distribution(entries: DataFrame) -> DataFrame:
    """Return unordered user pair count, single-movie pair count and mean overlap per `bucket` (-10 to 9)."""
    is_first = row_number().over(Window.partitionBy("row").orderBy("hub")) == 1
    product = (
        build_corater_product(
            filter_nonzero_variance(entries), filter_nonzero_variance(entries), "unit"
        )
        .deferring(is_first)
        .marking_deferred()
    )
    partial_counts = product.reduce(
        _compute_histogram,
        ", ".join(["bucket int", *(f"{name} bigint" for name in SUMS)]),
        linear=["unit"],
    )
    if product.hubs:
        partial_counts = partial_counts.union(_deferred_movie_histogram(product))
    ordered_pairs = partial_counts.groupBy("bucket").agg(
        *(F.sum(name).alias(name) for name in SUMS)
    )
    return ordered_pairs.filter("n_pairs > 1").selectExpr(
        "bucket",
        "n_pairs div 2 AS n_pairs",
        "single div 2 AS single_movie_pairs",
        "shared / n_pairs AS mean_corated",
    )


def _sum_by_bucket(cosines: np.ndarray, *weight_arrays: np.ndarray) -> list[np.ndarray]:
    bucket_indices = np.searchsorted(BUCKET_EDGES, cosines, side="right")
    return [
        np.bincount(bucket_indices, weights, len(BUCKETS)).astype(np.int64)
        for weights in weight_arrays
    ]


def _compute_histogram(cells: Cells) -> dict:
    terms = cells.terms
    is_pair = cells.row != cells.col
    products = terms.left("unit") * terms.right("unit")
    sums = _sum_by_bucket(
        terms.sum(products),
        is_pair,
        is_pair & (terms.counts == 1),
        is_pair * terms.counts,
    )
    deferred_products = products[terms.left("is_deferred") == 1]
    (deferred_counts,) = _sum_by_bucket(
        deferred_products, np.ones(len(deferred_products))
    )
    return {"bucket": BUCKETS} | {
        name: bucket_sums - deferred_counts for name, bucket_sums in zip(SUMS, sums)
    }


def _deferred_movie_histogram(product: Product) -> DataFrame:
    """Count pairs of a user and a rater of their deferred movie, bucketed by that movie's term alone.

    For each user, one marker row per bucket edge is sorted in with the raters. A bucket's count is
    the number of raters between two consecutive markers.
    """
    magnitude = F.abs("unit")
    edge_markers = (
        make_struct(
            bucket=bucket, key=when(magnitude > 0, edge / magnitude).otherwise(edge)
        )
        for bucket, edge in enumerate(
            [-np.inf, *BUCKET_EDGES.tolist(), np.inf], int(BUCKETS[0])
        )
    )
    users = product.deferred.select(
        "via", col("row").alias("col"), signed_lane(col("unit")).alias("lane"), "unit"
    )
    raters = signed_queues(product.hub_entries, col("unit"))
    raters_and_markers = stage(
        raters.unionByName(
            users.select("via", "col", "lane", explode_records(edge_markers)),
            allowMissingColumns=True,
        )
    )

    is_rater = col("bucket").isNull()
    running_counts = with_running_total(
        raters_and_markers,
        ["via", "lane", desc("key"), "bucket", "col"],
        is_rater.cast("int"),
        "raters",
    )
    bucket = col("bucket")
    preceding_raters = col("raters")
    bucket_deltas = ((bucket, preceding_raters), (bucket - 1, -preceding_raters))
    partial_counts = running_counts.filter(~is_rater).select(
        explode_records(
            make_struct(bucket=bucket_id, **dict.fromkeys(SUMS, delta))
            for bucket_id, delta in bucket_deltas
        )
    )
    return partial_counts.filter(bucket.isin(BUCKETS.tolist()))

"""Detect near-duplicate accounts, such as copied or colluding profiles, by the movies they rated.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): two sets with a large overlap must also
overlap in their rarest elements. Generating candidates from those movies alone avoids joining on
hot keys without missing any pair. Candidates are then verified against their full sets.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    when,
)

from tastemesh.functions.formulas import jaccard_similarity
from tastemesh.operators.features import rating_counts
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.operators.similarity import build_corater_product, dot_products
from tastemesh.plans.cells import Cells
from tastemesh.plans.skew import enrich
from tastemesh.plans.staging import stage

# Bucket popularity on a log scale, so even a high-volume account has at most a few hundred buckets.
BUCKETS_PER_DOUBLING = 8

# Requiring several prefix matches makes prefixes slightly longer but yields far fewer candidates.
MAX_REQUIRED_PREFIX_MATCHES = 3


def find_near_duplicate_users(
    pairs: DataFrame, min_similarity: float = 0.5, min_movies: int = 5
) -> DataFrame:
    """Return all user pairs with at least `min_movies` each and Jaccard similarity >= `min_similarity`."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    pairs = stage(pairs)
    join_keys = ["user_id", "neighbor_id"]
    candidates = stage(_find_candidate_pairs(pairs, min_similarity, min_movies))
    overlaps = dot_products(
        candidates.select(*join_keys), pairs.withColumn("one", lit(1.0)), "one"
    ).join(candidates, join_keys)
    return overlaps.select(
        least(*join_keys).alias("user_id"),
        greatest(*join_keys).alias("neighbor_id"),
        col("dot").cast("bigint").alias("n_corated"),
        jaccard_similarity(col("dot"), col("size"), col("other_size")).alias(
            "similarity"
        ),
    ).filter(col("similarity") >= min_similarity)


def _find_candidate_pairs(
    pairs: DataFrame, min_similarity: float, min_movies: int
) -> DataFrame:
    """Pair each user with the users of equal or smaller set `size` that pass the prefix filter."""
    required_matches = max(
        1, min(MAX_REQUIRED_PREFIX_MATCHES, math.floor(min_similarity * min_movies))
    )
    popularity_bucket = floor(BUCKETS_PER_DOUBLING * log2("n_ratings")).alias("grade")
    bucketed_pairs = enrich(
        pairs,
        stage(rating_counts(pairs, "item_id")),
        "item_id",
        *USER_ITEM_KEY,
        popularity_bucket
    )

    user_window = Window.partitionBy("user_id")
    bucket_counts = bucketed_pairs.groupBy("user_id", "grade").count()
    bucket_counts = bucket_counts.withColumns(
        {
            "size": F.sum("count").over(user_window),
            "from_here": F.sum("count").over(user_window.orderBy(desc("grade"))),
        }
    )

    def prefix_bound(overlap_fraction: float) -> Column:
        """Return the last bucket a prefix needs to guarantee `required_matches` at this overlap fraction."""
        min_overlap = ceil(overlap_fraction * col("size") - 1e-6)
        return F.max(
            when(col("from_here") > min_overlap - required_matches, col("grade"))
        )

    bounds = bucket_counts.filter(col("size") >= min_movies).groupBy("user_id", "size")
    bounds = bounds.agg(
        prefix_bound(min_similarity).alias("as_larger"),
        prefix_bound(2 * min_similarity / (1 + min_similarity)).alias("as_smaller"),
    )
    entries = enrich(bucketed_pairs, stage(bounds), "user_id", "*")

    def filter_candidates(cells: Cells) -> dict:
        size = cells.of_row("size")
        other_size = cells.terms.sum(cells.terms.right("size")) / cells.terms.counts
        is_larger = (size > other_size) | (
            (size == other_size) & (cells.row > cells.col)
        )
        is_candidate = (
            is_larger
            & (other_size / size >= min_similarity)
            & (cells.terms.counts >= required_matches)
        )
        columns = {
            "user_id": cells.row,
            "neighbor_id": cells.col,
            "size": size,
            "other_size": other_size,
        }
        return {name: column[is_candidate] for name, column in columns.items()}

    product = build_corater_product(
        entries.filter("grade <= as_larger"),
        entries.filter("grade <= as_smaller"),
        "size",
    )
    return product.reduce(
        filter_candidates,
        "user_id bigint, neighbor_id bigint, size bigint, other_size double",
    )

"""User-user similarities and nearest neighbours for users and movies.

`entries` are ratings that include the column required by the measure, as in `RatingMatrix.entries`.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tastemesh.operators.features import RatingMatrix
from tastemesh.operators.measures import COSINE, Measure, Neighborhood
from tastemesh.plans.cells import PROBE, Cells
from tastemesh.plans.product import Product
from tastemesh.plans.ranking import top_k_cells, explode_ranked_lists
from tastemesh.plans.staging import stage


def as_user_item_left(entries: DataFrame, *value_columns: str) -> DataFrame:
    """Project `entries` to the left side of a product, with users as `row` and movies as the join key."""
    return entries.select(
        col("user_id").alias("row"), col("item_id").alias("via"), *value_columns
    )


def as_item_user_right(entries: DataFrame, *value_columns: str) -> DataFrame:
    """Project `entries` to the right side of a product, with movies as the join key and users as `col`."""
    return entries.select(
        col("item_id").alias("via"), col("user_id").alias("col"), *value_columns
    )


def as_user_item_right(entries: DataFrame, *value_columns: str) -> DataFrame:
    """Project `entries` to the right side of a product, with users as the join key and movies as `col`."""
    return entries.select(
        col("user_id").alias("via"), col("item_id").alias("col"), *value_columns
    )


def build_corater_product(
    entries: DataFrame, other_entries: DataFrame, *value_columns: str
) -> Product:
    """Build a product with one cell per pair of users from `entries` and `other_entries` who co-rated a movie."""
    return Product(
        as_user_item_left(entries, *value_columns),
        as_item_user_right(other_entries, *value_columns),
    )


def corated_counts(pairs: DataFrame) -> DataFrame:
    """Return `n_corated` for every ordered pair of users who co-rated a movie, including self pairs."""

    def count_corated(cells: Cells) -> dict:
        return {
            "user_id": cells.row,
            "neighbor_id": cells.col,
            "n_corated": cells.terms.counts,
        }

    return build_corater_product(pairs, pairs).reduce(
        count_corated, "user_id bigint, neighbor_id bigint, n_corated bigint"
    )


def similarities(
    entries: DataFrame, measure: Measure = COSINE, both_directions: bool = True
) -> DataFrame:
    """Compute the `similarity` of every pair of distinct users who co-rated a movie.

    If `both_directions` is false, each pair appears once, with the smaller id first.
    """
    full_neighborhood = Neighborhood(measure, k=None)

    def score_pairs(cells: Cells) -> dict:
        similarity = full_neighborhood.similarity(cells)
        selected = np.flatnonzero(
            ~np.isnan(similarity) & (both_directions | (cells.row < cells.col))
        )
        return {
            "user_id": cells.row[selected],
            "neighbor_id": cells.col[selected],
            "similarity": similarity[selected],
        }

    non_null_entries = entries.filter(col(measure.column).isNotNull())
    product = build_corater_product(non_null_entries, non_null_entries, measure.column)
    return product.reduce(
        score_pairs,
        "user_id bigint, neighbor_id bigint, similarity double",
        linear=["unit"],
    )


def neighbor_lists(
    entries: DataFrame,
    neighborhood: Neighborhood = Neighborhood(),
    among: DataFrame | None = None,
    newcomers: bool = False,
) -> DataFrame:
    """Return `neighbor_ids` and `similarities` arrays for every user in `entries` who has a neighbour.

    Neighbours are selected from `among` (default: `entries`) by descending similarity, including
    negative values. Ties are broken by the smaller id. If `newcomers` is true, the users in
    `entries` are treated as distinct from all users in `among`.
    """
    measure = neighborhood.measure
    has_value = col(measure.column).isNotNull()
    neighbor_entries = entries if among is None else among
    product = build_corater_product(
        entries.filter(has_value), neighbor_entries.filter(has_value), measure.column
    )
    product = product.without_surplus_copies(
        [measure.column], neighborhood.k + 1
    ).deferring()

    queues = None
    if len(product.hubs) >= neighborhood.min_overlap:
        deferred = product.deferred.withColumn(
            "n_hubs", count("*").over(Window.partitionBy("row"))
        )
        queues = measure.queues(
            product.hub_entries,
            deferred.filter(col("n_hubs") >= neighborhood.min_overlap),
        )

    def score_cells(cells: Cells) -> dict:
        return {"score": neighborhood.similarity(cells, newcomers)}

    neighbors = top_k_cells(
        product, score_cells, neighborhood.k, queues=queues, linear=["unit"]
    )
    return neighbors.withColumnsRenamed(
        {"row": "user_id", "col": "neighbor_ids", "score": "similarities"}
    )


def explode_neighbors(neighbors: DataFrame) -> DataFrame:
    """Explode neighbour lists to one row per `rank`, with `neighbor_id` and `similarity`."""
    return explode_ranked_lists(
        neighbors, neighbor_id="neighbor_ids", similarity="similarities"
    )


def similar_movies(matrix: RatingMatrix, n: int = 10, min_raters: int = 3) -> DataFrame:
    """Return each movie's `n` most similar movies, requiring a positive cosine and `min_raters` common raters."""
    neighbors = explode_neighbors(
        neighbor_lists(matrix.transposed_units(), Neighborhood(COSINE, n, min_raters))
    )
    return neighbors.filter("similarity > 0").withColumnsRenamed(
        {"user_id": "item_id", "neighbor_id": "similar_item_id"}
    )


def build_candidate_product(
    candidates: DataFrame, entries: DataFrame, *value_columns: str
) -> Product:
    """Build a product that aligns the ratings of a user's candidate neighbours (terms) with the user's own (probes)."""
    terms = candidates.withColumnRenamed("user_id", "row").withColumn(
        "via", col("neighbor_id")
    )
    probes = (
        terms.select("row")
        .distinct()
        .withColumns({"via": col("row"), "role": lit(PROBE)})
    )
    left = stage(terms.unionByName(probes, allowMissingColumns=True))
    return Product(
        left,
        as_user_item_right(entries, *value_columns),
        kinship=as_user_item_left(entries),
    ).deferring()


def dot_products(candidates: DataFrame, entries: DataFrame, column: str) -> DataFrame:
    """Compute the exact `dot` product of the full user vectors for staged (`user_id`, `neighbor_id`) pairs."""

    def compute_dot_products(cells: Cells) -> dict:
        user_values = cells.probes.sum(cells.probes.right(column))
        return cells.terms.sum_by_entry(
            ["row", "neighbor_id"],
            dot=user_values[cells.terms.cell] * cells.terms.right(column),
        )

    scored = build_candidate_product(candidates, entries, column).reduce(
        compute_dot_products,
        "row bigint, neighbor_id bigint, dot double",
        merge=lambda partials: partials.groupBy("row", "neighbor_id").agg(
            F.sum("dot").alias("dot")
        ),
    )
    return scored.withColumnRenamed("row", "user_id")

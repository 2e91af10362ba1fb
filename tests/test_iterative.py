"""Test iterative operators against loop-based reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tastemesh.operators import graph
from tastemesh.queries import ratings, similarity
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def train_ratings(data_dir: str) -> pd.DataFrame:
    return (
        run_sql(ratings.CURRENT_RATINGS_SQL, data_dir)
        .drop_columns("rated_at")
        .to_pandas()
    )


def to_arrow_table(pdf: pd.DataFrame) -> pa.Table:
    return pa.Table.from_pandas(pdf, preserve_index=False)


def test_neighbor_influence_matches_reference_pagerank(spark, tables):
    users = np.unique(train_ratings(tables["awkward"])["user_id"])
    edges_pdf = (
        run_sql(similarity.KNN_NEIGHBORS_SQL, tables["awkward"])
        .to_pandas()
        .query("similarity > 0")
    )
    transition_matrix = np.zeros((len(users), len(users)))
    transition_matrix[
        users.searchsorted(edges_pdf["user_id"]),
        users.searchsorted(edges_pdf["neighbor_id"]),
    ] = edges_pdf["similarity"]
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    influence = np.full(len(users), 1 / len(users))
    for _ in range(20):
        influence = 0.15 / len(users) + 0.85 * influence @ transition_matrix

    actual_users, actual_influence = zip(
        *collect_sorted_tuples(similarity.neighbor_influence(spark, tables["awkward"]))
    )
    assert list(actual_users) == users.tolist()
    np.testing.assert_allclose(actual_influence, influence, rtol=1e-11)


def test_rating_core_matches_reference_k_core(spark, tables):
    core_pdf, previous_size = train_ratings(tables["awkward"]), None
    while len(core_pdf) != previous_size:
        previous_size = len(core_pdf)
        user_counts, movie_counts = (
            core_pdf.groupby(key)["rating"].transform("size")
            for key in ("user_id", "item_id")
        )
        core_pdf = core_pdf[(user_counts >= 20) & (movie_counts >= 5)]
    assert_same_rows(
        ratings.rating_core(spark, tables["awkward"]).toArrow(),
        to_arrow_table(core_pdf),
    )


def test_k_core_prunes_dangling_chain(spark):
    core_edges = [(user, movie) for user in (-1, 0) for movie in (-1, 0)]
    chain_edges = [(user, movie) for user in range(1, 9) for movie in (user - 1, user)]
    edges_df = spark.createDataFrame(
        core_edges + chain_edges, "user_id bigint, item_id bigint"
    )
    assert collect_sorted_tuples(graph.extract_k_core(edges_df, 2, 2)) == core_edges


def test_connected_components_handles_long_chains(spark):
    edges_df = (
        spark.range(1500).where("id % 500 != 499").selectExpr("id AS a", "id + 1 AS b")
    )
    component_stats_df = (
        graph.connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
    )
    assert collect_sorted_tuples(component_stats_df.drop("component")) == [
        (0, 499, 500),
        (500, 999, 500),
        (1000, 1499, 500),
    ]

"""Tests for staging, salting and physical plan structure."""

from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, repeat, when

from tastemesh.operators.features import RatingMatrix
from tastemesh.operators.measures import Neighborhood
from tastemesh.operators.similarity import build_corater_product, neighbor_lists
from tastemesh.plans import locality, skew, staging
from tastemesh.queries import inputs, similarity
from tastemesh.sources import filesystem
from tests.support import assert_same_rows, collect_sorted_tuples, session_with_limits


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged_df, metrics = staging.stage_with_metrics(spark.range(10), top=F.max("id"))
    assert metrics == {"count": 10, "top": 9}
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )


def test_scratch_scope_deletes_only_tables_staged_inside_it(spark):
    outer_df = staging.stage(spark.range(1))
    with staging.scratch_scope(spark):
        (scoped_df,) = staging.run_concurrently(spark, lambda: staging.stage(outer_df))
        assert scoped_df.count() == 1
    assert not filesystem.is_file(spark, scoped_df.inputFiles()[0])
    assert outer_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.get_checkpoint_folder(session)


def test_salting_hot_key_preserves_join_result(spark):
    session = session_with_limits(spark, small_bytes=0, hot_rows=100)
    skewed_df = session.range(3000).withColumn(
        "key", when(col("id") < 1000, 0).when(col("id") < 2990, col("id"))
    )
    lookup_df = session.range(0, 3000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    hot_keys_df = skew.find_hot_keys(skewed_df, ["key"])
    assert collect_sorted_tuples(hot_keys_df) == [(0, 10)]
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert collect_sorted_tuples(
            skew.salted_join(skewed_df, lookup_df, ["key"], hot_keys_df, how)
        ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))


def test_global_position_is_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = skew.with_global_position(session.range(1000), [desc("id")])
    assert len(numbered_df.inputFiles()) > 1
    assert collect_sorted_tuples(numbered_df) == [
        (value, 1000 - value) for value in range(1000)
    ]


def test_top_per_group_applies_limit_before_shuffle(spark):
    plan = get_executed_plan(
        skew.top_per_group(
            spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
        )
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables):
    plan = get_executed_plan(inputs.read_train_pairs(spark, tables["small"]))
    assert "PushedFilters: [IsNotNull" in plan
    assert "rated_at" not in plan


def test_neighbors_are_ranked_without_shuffling_pairs(spark, tables):
    downstream_plan, _ = get_executed_plan(
        similarity.knn_neighbors(spark, tables["small"])
    ).split("FlatMapCoGroupsInArrow")
    assert "Exchange" not in downstream_plan


def test_users_in_same_market_share_tiles(spark):
    session = session_with_limits(spark, tile_terms=200_000)
    ratings_df = session.range(200_000).selectExpr(
        "id div 10 AS user_id", "pmod(hash(id), 1000) / 1000 AS draw"
    )
    item_id_expr = "user_id % 50 * 1000 + floor(100 * draw * draw * draw) AS item_id"
    pairs_df = staging.stage(ratings_df.selectExpr("user_id", item_id_expr).distinct())

    def count_right_entries(cells) -> dict:
        tile = cells.terms.tile
        return {"tile": tile.left["row"][:1], "entries": [len(tile.right["col"])]}

    tiles_df = (
        build_corater_product(pairs_df, pairs_df)
        .reduce(count_right_entries, "tile bigint, entries bigint")
        .distinct()
    )
    assert tiles_df.agg(F.sum("entries")).first()[0] < 4 * pairs_df.count()


def test_home_cluster_assignment_breaks_popularity_ties_deterministically(spark):
    links_df = spark.range(800 * 6).selectExpr(
        "id div 6 AS row", "id div 2400 * 10 + id % 6 AS via"
    )
    clusters_df = locality.assign_home_clusters(
        staging.stage(links_df.orderBy(F.hash("via", "row"))), max_circle=10_000
    )
    assert collect_sorted_tuples(clusters_df.groupBy("home").count()) == [
        (5, 400),
        (15, 400),
    ]


def test_excess_duplicate_profiles_are_dropped_before_pairing(spark):
    session = session_with_limits(spark, hub_terms=100_000)
    pairs_df = staging.stage(
        session.range(2000 * 15).selectExpr(
            "id div 15 AS user_id", "id % 15 AS item_id"
        )
    )
    product = (
        build_corater_product(pairs_df, pairs_df)
        .without_surplus_copies([], keep=4)
        .deferring()
    )
    assert product.hubs == []
    assert collect_sorted_tuples(product.right.select("col").distinct()) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_hot_users_and_movies_are_split_across_tiles(spark):
    session = session_with_limits(spark, tile_terms=2000, row_terms=500)
    ids_df = session.range(1, 10_001)
    id_exprs = (("id", "id"), ("0L", "id"), ("id", "0L"))
    pair_dfs = [
        ids_df.selectExpr(f"{user_expr} AS user_id", f"{item_expr} AS item_id")
        for user_expr, item_expr in id_exprs
    ]
    pairs_df = staging.stage(pair_dfs[0].union(pair_dfs[1]).union(pair_dfs[2]))

    def measure_tile(cells) -> dict:
        tile = cells.terms.tile
        return {
            "entries": [len(tile.left["row"]) + len(tile.right["col"])],
            "terms": [cells.terms.counts.sum()],
        }

    tile_sizes_df = build_corater_product(
        pairs_df.filter("user_id <= 3"), pairs_df
    ).reduce(measure_tile, "entries bigint, terms bigint")
    max_entries, total_terms = tile_sizes_df.agg(
        F.max("entries"), F.sum("terms")
    ).first()
    assert total_terms == 2 * 10_000 + 3 * (10_000 + 2)
    assert max_entries < 2 * 2000


def test_profiles_with_hash_collisions_are_not_treated_as_duplicates(spark):
    session = session_with_limits(spark, hub_terms=1000, hub_ratio=0)
    shared_items_df = session.range(400).selectExpr(
        "id div 2 AS user_id", "id % 2 AS item_id"
    )
    pairs_df = staging.stage(
        shared_items_df.union(session.range(200).selectExpr("id", "2 + id div 150"))
    )
    with patch("tastemesh.plans.product.F.bit_xor", lambda _: lit(0)):
        product = build_corater_product(pairs_df, pairs_df).without_surplus_copies(
            [], keep=2
        )
    assert collect_sorted_tuples(product.right.select("col").distinct()) == [
        (user,) for user in (0, 1, *range(150, 200))
    ]


def test_deferring_all_hub_movies_preserves_exact_neighbors(spark):
    def compute_neighbors(session, n_hubs: int):
        item_id_expr = (
            "IF(id % 2 = 0, id div 2 % 12, 100 + pmod(hash(id), 900)) AS item_id"
        )
        ratings_df = session.range(2400).selectExpr(
            "id div 2 AS user_id", item_id_expr, "1D + pmod(hash(-id), 5) AS rating"
        )
        entries_df = RatingMatrix(ratings_df).entries
        assert (
            len(build_corater_product(entries_df, entries_df).deferring().hubs)
            == n_hubs
        )
        return neighbor_lists(entries_df, Neighborhood(k=3)).toArrow()

    assert_same_rows(
        compute_neighbors(session_with_limits(spark, hub_terms=2000, hub_ratio=0), 12),
        compute_neighbors(spark, 0),
    )


def test_dot_products_of_hot_users_with_arbitrary_floats_are_split_across_tiles(spark):
    session = session_with_limits(spark, tile_terms=2000, row_terms=500)
    entries_df = session.range(20_000).selectExpr(
        "id % 2 AS user_id", "id div 2 AS item_id", "sin(id) AS x"
    )

    def compute_dot_products(cells) -> dict:
        terms = cells.terms
        tile_sizes = [len(terms.tile.left["row"])] * len(cells.row)
        return {
            "row": cells.row,
            "col": cells.col,
            "dot": terms.sum(terms.left("x") * terms.right("x")),
            "load": tile_sizes,
        }

    schema = "row bigint, col bigint, dot double, load bigint"
    cells = collect_sorted_tuples(
        build_corater_product(entries_df, entries_df, "x").reduce(
            compute_dot_products, schema, linear=["x"]
        )
    )
    vectors = np.sin(np.arange(20_000)).reshape(-1, 2)
    assert [dot for _, _, dot, _ in cells] == pytest.approx(
        (vectors.T @ vectors).ravel()
    )
    assert max(tile_size for *_, tile_size in cells) < 20


def test_broadcast_threshold_uses_row_size_not_file_size(spark):
    session = session_with_limits(spark, broadcast_bytes=100_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for width, is_broadcast in ((10, True), (10_000, False)):
        lookup_df = skew.broadcast_if_small(
            session.range(100).withColumn("text", repeat(lit("x"), width))
        )
        assert (
            "Broadcast" in get_executed_plan(session.range(1000).join(lookup_df, "id"))
        ) == is_broadcast


def test_local_session_without_checkpoint_dir_falls_back_to_warehouse():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "warehouse"}, sparkContext=context
    )
    assert staging.get_checkpoint_folder(session) == "warehouse"


def test_tile_size_is_bounded_when_entries_have_few_terms(spark):
    session = session_with_limits(spark, tile_entries=1000)
    pairs_df = staging.stage(
        session.range(10_000).selectExpr("id AS user_id", "id AS item_id")
    )

    def count_task_entries(cells) -> dict:
        return {"task": [TaskContext.get().partitionId()], "entries": [len(cells.row)]}

    task_entries_df = build_corater_product(pairs_df, pairs_df).reduce(
        count_task_entries, "task bigint, entries bigint"
    )
    entries_per_task = [
        count
        for _, count in collect_sorted_tuples(
            task_entries_df.groupBy("task").sum("entries")
        )
    ]
    assert sum(entries_per_task) == 10_000
    assert max(entries_per_task) < 1200


def test_long_row_is_sliced_by_entry_count(spark):
    session = session_with_limits(spark, tile_terms=10_000, tile_entries=4000)
    raters_df = staging.stage(
        session.range(8000).selectExpr("id AS user_id", "id AS item_id")
    )

    def measure_tile(cells) -> dict:
        return {
            "entries": [len(cells.terms.tile.left["row"])],
            "cells": [len(cells.row)],
        }

    hot_user_df = staging.stage(raters_df.selectExpr("0L AS user_id", "item_id"))
    tile_sizes_df = build_corater_product(hot_user_df, raters_df).reduce(
        measure_tile, "entries bigint, cells bigint"
    )
    max_entries, total_cells = tile_sizes_df.agg(
        F.max("entries"), F.sum("cells")
    ).first()
    assert total_cells == 8000
    assert max_entries <= 1000


def test_postings_shared_by_few_rows_are_unpacked_in_chunks(spark):
    session = session_with_limits(spark, tile_entries=1000)
    raters_df = staging.stage(
        session.range(10_000).selectExpr("id AS user_id", "id % 100 AS item_id")
    )

    def count_tile_postings(cells) -> dict:
        return {
            "row": cells.row,
            "col": cells.col,
            "held": [len(cells.terms.tile.right["col"])] * len(cells.row),
        }

    cells = collect_sorted_tuples(
        build_corater_product(raters_df.filter("user_id < 100"), raters_df).reduce(
            count_tile_postings, "row bigint, col bigint, held bigint"
        )
    )
    assert [cell[:2] for cell in cells] == sorted(
        (user % 100, user) for user in range(10_000)
    )
    assert max(n_postings for *_, n_postings in cells) <= 1000

"""Test that very long matrix rows are partitioned as ungrouped entry pairs without changing the results."""

import pytest

from tastemesh.operators.similarity import build_corater_product
from tastemesh.plans.product import Product
from tastemesh.plans.staging import stage
from tests.support import recorded_plans, collect_sorted_tuples, session_with_limits

SCHEMA = "row bigint, col bigint, dot double"


def dots(cells) -> dict:
    return {
        "row": cells.row,
        "col": cells.col,
        "dot": cells.terms.sum(cells.terms.left("x") * cells.terms.right("x")),
    }


def test_heavy_user_join_avoids_collect_list(spark):
    session = session_with_limits(spark, tile_terms=1000, tile_entries=400)
    ratings_df = stage(
        session.range(800).selectExpr(
            "id div 2 AS user_id", "id AS item_id", "double(id) AS x"
        )
    )
    heavy_user_df = stage(ratings_df.selectExpr("-1L AS user_id", "item_id", "2D AS x"))
    with recorded_plans() as staged_plans:
        result_df = build_corater_product(heavy_user_df, ratings_df, "x").reduce(
            dots, SCHEMA
        )
    assert not any("collect_list" in plan for plan in staged_plans)
    assert collect_sorted_tuples(result_df) == [
        (-1, user, 8.0 * user + 2) for user in range(400)
    ]


@pytest.mark.parametrize("defers", [False, True])
def test_product_handles_long_and_short_heavy_rows_with_duplicates_and_hot_key(
    spark, defers
):
    session = session_with_limits(
        spark, tile_terms=400, tile_entries=80, row_terms=100, hub_terms=1, hub_ratio=0
    )
    left = [(0, join_key, 1.0 + join_key % 3) for join_key in (*range(151), 7)] + [
        (row, 0, -2.0) for row in range(1, 5)
    ]
    right = [
        (join_key, col, float(col % 5))
        for col in range(1, 151)
        for join_key in (0, col)
    ] + [(7, 7, 2.0)]
    product = Product(
        stage(session.createDataFrame(left, "row bigint, via bigint, x double")),
        stage(session.createDataFrame(right, "via bigint, col bigint, x double")),
    )
    terms_df = product.left.join(
        product.right.withColumnRenamed("x", "y"), "via"
    ).selectExpr("row", "col", "x * y AS z")
    if defers:
        product = product.deferring(product.left["row"] == 0)
        assert product.hubs == [0]
    assert collect_sorted_tuples(product.reduce(dots, SCHEMA)) == collect_sorted_tuples(
        terms_df.groupBy("row", "col").sum("z")
    )


def test_tables_with_many_rows_in_small_files_are_not_broadcast(spark):
    session = session_with_limits(
        spark, tile_terms=1000, tile_entries=400, broadcast_bytes=10_000
    )
    ratings_df = session.range(800).selectExpr(
        "id AS user_id", "id AS item_id", "1D AS x"
    )
    entries_df = stage(ratings_df.union(ratings_df.selectExpr("-1L", "item_id", "x")))
    with recorded_plans() as staged_plans:
        result_df = build_corater_product(entries_df, entries_df, "x").reduce(
            dots, SCHEMA
        )
    assert not any("BroadcastHashJoin" in plan for plan in staged_plans)
    with recorded_plans() as final_plans:
        assert collect_sorted_tuples(result_df.selectExpr("count(*)", "sum(dot)")) == [
            (3 * 800 + 1, 4 * 800)
        ]
    assert "ShuffledHashJoin" in final_plans[0]

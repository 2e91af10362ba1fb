"""Check that per-task memory use and task count stay bounded as a matrix product grows."""

import numpy as np
import pytest
from tastemesh.operators.similarity import build_corater_product
from tastemesh.plans.product import Product
from tastemesh.plans.staging import stage
from tests.support import collect_sorted_tuples, session_with_limits

SCHEMA = "row bigint, col bigint, n_terms bigint, n_held bigint"


def counts(cells) -> dict:
    terms_in_memory = np.full(len(cells.row), len(cells.terms.cell))
    return {
        "row": cells.row,
        "col": cells.col,
        "n_terms": cells.terms.counts,
        "n_held": terms_in_memory,
    }


def test_hot_user_self_pair_stays_within_slice_limit(spark):
    session = session_with_limits(spark, tile_terms=1000, tile_entries=400)
    raters_df = session.range(800).selectExpr("id AS user_id", "id AS item_id")
    entries_df = stage(raters_df.union(raters_df.selectExpr("-1L", "item_id")))
    cells = collect_sorted_tuples(
        build_corater_product(entries_df.filter("user_id = -1"), entries_df).reduce(
            counts, SCHEMA
        )
    )
    assert [cell[:3] for cell in cells] == [
        (-1, -1, 800),
        *((-1, user, 1) for user in range(800)),
    ]
    assert max(cell[3] for cell in cells) <= 200


def test_rows_without_shared_postings_use_smaller_tiles(spark):
    def count_tile_postings(cells) -> dict:
        return counts(cells) | {
            "n_held": np.full(len(cells.row), len(cells.terms.tile.right["col"]))
        }

    session = session_with_limits(spark, tile_terms=20_000)
    left_df = session.range(2000).selectExpr("id AS row", "id AS via")
    right_df = session.range(100_000).selectExpr("id div 50 AS via", "id AS col")
    cells_df = Product(stage(left_df), stage(right_df)).reduce(
        count_tile_postings, SCHEMA
    )
    n_cells, n_correct, max_tile_postings = cells_df.selectExpr(
        "count(*)", "count_if(col div 50 = row)", "max(n_held)"
    ).first()
    assert n_cells == n_correct == 100_000
    assert max_tile_postings < 10_000


def test_task_count_scales_with_entries_not_pairs(spark):
    session = session_with_limits(spark, tile_terms=4000, tile_entries=1000)
    n_cores = spark.sparkContext.defaultParallelism
    raters_df = stage(session.range(1000).selectExpr("id AS user_id", "0L AS item_id"))
    cells_df = (
        build_corater_product(raters_df, raters_df)
        .reduce(counts, SCHEMA)
        .selectExpr("*", "spark_partition_id() AS task")
    )
    n_terms, n_tasks, max_terms_in_memory = cells_df.selectExpr(
        "sum(n_terms)", "count(DISTINCT task)", "max(n_held)"
    ).first()
    assert n_terms == 1000**2
    assert n_tasks <= max(n_cores, 2) and max_terms_in_memory <= 4 * 4000

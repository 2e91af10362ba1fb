"""Check each query against its reference SQL on edge-case and empty input."""

import re

import pytest

from tastemesh.plans.staging import stage
from tastemesh.queries.catalog import QUERIES
from tests.support import assert_same_rows, recorded_plans, run_sql, get_reference_sql


def find_unscalable_operators(plans: list[str]) -> list[str]:
    return re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", "".join(plans)
    )


@pytest.fixture(scope="module")
def compute(spark, tables):
    def run_query(query, folder):
        with recorded_plans() as plans:
            actual = query(spark, tables[folder]).toArrow()
        return (
            actual,
            plans,
            get_reference_sql(query)
            and run_sql(get_reference_sql(query), tables[folder]),
        )

    return run_query


@pytest.mark.parametrize("query", QUERIES.values())
@pytest.mark.parametrize("folder", ["awkward", "empty"])
def test_query_has_scalable_plan_and_matches_reference_sql(query, folder, outcome):
    actual, plans, expected = outcome
    assert not find_unscalable_operators(plans)
    if folder == "awkward":
        assert actual.num_rows > 0
    if get_reference_sql(query):
        assert_same_rows(actual, expected)


def test_detects_cross_join_upstream_of_staged_table(spark):
    with recorded_plans() as plans:
        stage(spark.range(2).crossJoin(spark.range(2).toDF("other"))).toArrow()
    assert find_unscalable_operators(plans)

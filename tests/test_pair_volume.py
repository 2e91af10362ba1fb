"""Test that shuffles and writes of user-pair tables are minimized."""

from itertools import combinations

import pytest
from tastemesh.plans.staging import stage
from tastemesh.streaming.similarity import JaccardSimilarities
from tests.support import collect_sorted_tuples, session_with_limits


def jaccard_rows(interactions: list[tuple[int, int]]) -> list[tuple]:
    movies_by_user = {
        user: {movie for rater, movie in interactions if rater == user}
        for user, _ in sorted(interactions)
    }
    pairs = combinations(movies_by_user.items(), 2)
    return [
        (a, b, len(x & y), len(x & y) / len(x | y)) for (a, x), (b, y) in pairs if x & y
    ]


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0}])
def test_streaming_result_avoids_shuffle_until_existing_user_is_updated(
    spark, tmp_path, limits
):
    session = session_with_limits(spark, **limits)
    interactions = []
    job = JaccardSimilarities(session, str(tmp_path))

    def apply_and_detect_shuffle(label: str, *batch: tuple[int, int]) -> bool:
        interactions.extend(batch)
        job.apply(
            stage(session.createDataFrame(batch, "user_id bigint, item_id bigint")),
            label,
        )
        result_df = job.result()
        assert collect_sorted_tuples(result_df) == jaccard_rows(interactions)
        return "Exchange" in result_df._jdf.queryExecution().executedPlan().toString()

    assert not apply_and_detect_shuffle(
        "first", (1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 3)
    )
    assert not apply_and_detect_shuffle("newcomer", (0, 1), (0, 3), (0, 4))
    assert apply_and_detect_shuffle("return", (1, 3), (1, 5), (4, 5), (4, 1))

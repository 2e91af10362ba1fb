"""Check results against hand-calculated values for a training set of 13 ratings.

User 4 has constant ratings. Movie 5 and user 6 do not appear in the training set.
"""

import pytest
from tastemesh.operators import evaluation
from tastemesh.operators.checks import require_one_prediction
from tastemesh.operators.measures import COSINE, JACCARD, Neighborhood
from tastemesh.operators.prediction import Baseline
from tastemesh.operators.similarity import similarities
from tests.support import collect_sorted_tuples

SCHEMA = "user_id bigint, item_id bigint, rating double"
TRAIN = {
    1: {1: 5, 2: 3, 3: 1},
    2: {1: 4, 2: 2, 4: 5},
    3: {2: 5, 3: 4, 4: 1},
    4: {1: 3, 2: 3},
    5: {3: 2, 4: 4},
}
TEST = [(1, 4, 4.0), (2, 3, 2.0), (3, 1, 2.0), (4, 3, 3.0), (5, 5, 3.0), (6, 1, 4.0)]


def close_to(expected):
    return pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def split(spark):
    train_rows = [
        (user, movie, float(rating))
        for user, ratings in TRAIN.items()
        for movie, rating in ratings.items()
    ]
    return evaluation.Split(
        spark.createDataFrame(train_rows, SCHEMA), spark.createDataFrame(TEST, SCHEMA)
    )


def test_means_and_norms(split):
    _, counts, means, norms = zip(*collect_sorted_tuples(split.train.users))
    assert split.train.global_mean == close_to(3.230769)
    assert counts == (3, 3, 3, 2, 2)
    assert means == close_to((3, 3.666667, 3.333333, 3, 3))
    assert norms == close_to((1.414214, 1.205456, 1.469694, 0, 0.707107))


def test_deviations(split):
    deviations = [
        row[2]
        for row in collect_sorted_tuples(
            split.train.entries.select("user_id", "item_id", "deviation")
        )
    ]
    assert deviations == close_to(
        [1, 0, -1, 0.25, -0.625, 1, 1, 0.4, -1, 0, 0, -0.5, 0.5]
    )


def test_cosine_similarity_is_symmetric_and_excludes_user_with_constant_ratings(split):
    expected = {
        (1, 2): 0.146647115,
        (1, 3): -0.192450090,
        (1, 5): 0.5,
        (2, 3): -0.917223139,
        (2, 5): 0.586588460,
        (3, 5): -0.673575314,
    }
    actual = {
        (a, b): value
        for a, b, value in collect_sorted_tuples(
            similarities(split.train.entries, COSINE)
        )
    }
    assert actual == expected | {(b, a): value for (a, b), value in expected.items()}


def test_predictions_and_mae(split):
    expected = {
        "one": (Neighborhood(k=1), [4, 2.333333, 1, 3, 3, 3.230769], 0.350427),
        "two": (Neighborhood(k=2), [4.226781, 2.066667, 1, 3, 3, 3.230769], 0.343780),
        "cosine": (
            Neighborhood(k=None),
            [4.404121, 2.363060, 2.446498, 3, 3, 3.230769],
            0.330485,
        ),
        "jaccard": (
            Neighborhood(JACCARD, None),
            [3.2, 2.76, 4.166667, 1.763636, 3, 3.230769],
            0.955377,
        ),
        "mean": (Baseline.USER_MEAN, [3, 3.666667, 3.333333, 3, 3, 3.230769], 0.794872),
    }
    methods = {name: method for name, (method, _, _) in expected.items()}
    rows = split.predictions(methods).orderBy("user_id").collect()
    errors = evaluation.mean_errors(split, methods).first()
    for name, (_, predictions, mae) in expected.items():
        assert [row[name] for row in rows] == close_to(predictions)
        assert errors[name] == close_to(mae)


@pytest.mark.parametrize(("baseline", "lowest"), [(0.345, 2), (0.3, None)])
def test_lowest_k(split, baseline, lowest):
    actual = {
        row.baseline: row.lowest_k
        for row in evaluation.lowest_k(split, [2, 1], baseline).collect()
    }
    assert (actual["fixed"], actual["user_mean"]) == (lowest, 1)


@pytest.mark.parametrize(
    "predictions",
    [TEST[1:], TEST + TEST[:1], [*TEST, (9, 9, 3.0)], [*TEST[1:], (1, 4, None)]],
    ids=["missing", "repeated", "surplus", "null"],
)
def test_requires_exactly_one_prediction_per_test_pair(spark, split, predictions):
    predictions_df = spark.createDataFrame(
        predictions, "user_id bigint, item_id bigint, guess double"
    )
    with pytest.raises(Exception, match="one rating and one prediction"):
        require_one_prediction(
            split.test, predictions_df, ["guess"], trained=True
        ).count()

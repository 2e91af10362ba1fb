import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from tastemesh.functions import formulas
from tests.sample_data import HIGHEST, LOWEST


def test_rating_normalization_is_bounded_and_invertible(spark):
    scale = [1.0, 1.0000001, 1.5, 3.0, 3.3, 4.9999999, 5.0]
    pairs_df = spark.createDataFrame(
        [(rating, mean) for rating in scale for mean in scale],
        "rating double, mean double",
    )
    deviation = formulas.normalize_rating(col("rating"), col("mean"))
    result_df = pairs_df.select(
        "rating", deviation, formulas.denormalize_rating(col("mean"), deviation)
    )
    for rating, normalized, restored in result_df.collect():
        assert -1 <= normalized <= 1
        assert abs(restored - rating) < 1e-12


def test_spark_and_numpy_formulas_are_bitwise_identical(spark):
    rng = np.random.default_rng(1)
    # Products of multiples of 1/32 can end in a 5 in the tenth decimal place, which exercises rounding ties.
    means = np.concatenate([rng.uniform(1, 5, 500), rng.integers(32, 161, 500) / 32])
    deviations = np.concatenate(
        [rng.uniform(-1, 1, 499), [-1e-12], rng.integers(-32, 33, 500) / 32]
    )
    df = spark.createDataFrame(pd.DataFrame({"mean": means, "deviation": deviations}))
    rating = formulas.denormalize_rating(col("mean"), col("deviation"))
    actual = np.array(
        df.select(
            formulas.round_score(rating), formulas.round_score(col("deviation"))
        ).collect()
    )
    expected = formulas.round_score_array(
        np.column_stack(
            [formulas.denormalize_rating_array(means, deviations), deviations]
        )
    )
    assert actual.tobytes() == expected.tobytes()


def test_fold_assignment_is_exact_for_boundary_ids(spark):
    ids = [LOWEST, -7, 0, 3, HIGHEST]
    pairs_df = spark.createDataFrame(
        [(user, movie) for user in ids for movie in ids], "a bigint, b bigint"
    )
    for user, movie, fold in pairs_df.select(
        "a", "b", formulas.assign_fold(col("a"), col("b"))
    ).collect():
        assert fold == (31 * user + 17 * movie) % 5

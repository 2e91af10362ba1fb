"""Test fitted weights against direct least-squares solutions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tastemesh.functions.formulas import round_score_array
from tastemesh.learning.blend import Blend
from tastemesh.operators.ratings import USER_ITEM_KEY
from tastemesh.plans.staging import stage
from tastemesh.queries import prediction, similarity, sql
from tests.support import collect_sorted_tuples


def test_blend_matches_least_squares_with_collinear_features(spark, tmp_path):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.uniform(1, 5, (200, 3)), columns=["a", "b", "noise"])
    pdf = pdf.assign(
        copy=pdf["a"],
        constant=3.0,
        rating=0.9 * pdf["a"] + 0.5 * pdf["b"] - 0.3 * pdf["noise"],
    )
    df = spark.createDataFrame(pdf)
    path = str(tmp_path / "blend.json")
    Blend.fit(df, ["a", "b", "copy", "constant"]).save(spark, path)

    design_matrix = pdf[["a", "b", "constant"]].to_numpy()
    expected = np.clip(
        design_matrix @ np.linalg.lstsq(design_matrix, pdf["rating"])[0], 1, 5
    )
    predictions_df = df.select(Blend.load(spark, path).prediction())
    assert [value for (value,) in predictions_df.collect()] == pytest.approx(expected)


def generate_clustered_ratings(spark):
    """Generate four clusters of 100 users and 20 movies, plus a user who rated every movie and a movie rated by every user."""
    clusters_df = spark.range(8000).selectExpr(
        "id div 20 AS user_id", "id div 20 % 4 + id % 20 * 4 AS item_id"
    )
    hot_keys_df = (
        spark.range(-1, 80)
        .selectExpr("-1L", "id")
        .union(spark.range(400).selectExpr("id", "-1L"))
    )
    return stage(
        clusters_df.union(hot_keys_df).withColumn(
            "value", pmod(xxhash64(*USER_ITEM_KEY), lit(5)) - 2.0
        )
    )

"""A least-squares blend of several predictors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tastemesh.functions.formulas import clip_rating
from tastemesh.sources import filesystem
from tastemesh.sources.reports import write_report

# Relative singular value cutoff. Smaller values are floating-point noise from collinear inputs.
COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Blend:
    """A linear model with an `intercept` and one weight per prediction column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, predictions: DataFrame, input_columns: Sequence[str]) -> "Blend":
        """Fit the blend by aggregating the normal equations in Spark and solving that small system on the driver.

        If the solution is not unique, choose the one closest to an unweighted mean of the inputs.
        """
        features = [lit(1.0), *map(col, input_columns)]
        products = (
            F.sum(left * right)
            for left in features
            for right in [*features, col("rating")]
        )
        sums = predictions.dropna(subset=list(input_columns)).agg(*products).first()
        augmented_matrix = np.array([value or 0.0 for value in sums]).reshape(
            len(features), -1
        )
        gram = augmented_matrix[:, :-1]
        moments = augmented_matrix[:, -1]
        uniform_weights = np.array(
            [0.0] + [1 / len(input_columns)] * len(input_columns)
        )
        solution = (
            uniform_weights
            + np.linalg.lstsq(
                gram, moments - gram @ uniform_weights, rcond=COLLINEARITY_TOLERANCE
            )[0]
        )
        return cls(float(solution[0]), dict(zip(input_columns, solution[1:].tolist())))

    def prediction(self) -> Column:
        return clip_rating(
            sum(
                (weight * col(name) for name, weight in self.weights.items()),
                lit(self.intercept),
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_report(
            spark, path, {"intercept": self.intercept, "weights": self.weights}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Blend":
        schema = "intercept double, weights map<string, double>"
        return cls(
            *spark.read.json(
                filesystem.escape_glob(path), schema, multiLine=True
            ).first()
        )

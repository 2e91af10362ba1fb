"""Cleaned input datasets shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from tastemesh.operators.evaluation import Split
from tastemesh.operators.features import RatingMatrix
from tastemesh.operators.model import KnnModel
from tastemesh.operators.ratings import highest_ratings, latest_ratings, rated_pairs
from tastemesh.sources.lines import parse_personal_lines, parse_rating_lines
from tastemesh.sources.tables import read_table


def train(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(read_table(spark, data_dir, "train_ratings"))


def test(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_ratings(read_table(spark, data_dir, "test_ratings")).drop("rated_at")


def read_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_ratings").union(
        read_table(spark, data_dir, "test_ratings")
    )


def read_train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rated_pairs(read_table(spark, data_dir, "train_ratings"))


def train_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    return RatingMatrix(train(spark, data_dir))


def model(spark: SparkSession, data_dir: str) -> KnnModel:
    return KnnModel.fit(train_matrix(spark, data_dir))


def split(spark: SparkSession, data_dir: str) -> Split:
    return Split(train(spark, data_dir), test(spark, data_dir))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_rating_lines(read_table(spark, data_dir, "rating_lines"))


def personal_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_personal_lines(read_table(spark, data_dir, "personal_lines"))


def base_matrix(spark: SparkSession, data_dir: str) -> RatingMatrix:
    """Build the reference matrix from all rating files, for comparison with users from personal files."""
    return RatingMatrix(highest_ratings(rating_lines(spark, data_dir)))

"""Build and load k-NN models. A build is published only after all of its tables are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from tastemesh.operators.features import RatingMatrix, user_means
from tastemesh.operators.measures import Neighborhood
from tastemesh.operators.model import KnnModel, join_neighbor_lists
from tastemesh.operators.similarity import neighbor_lists
from tastemesh.plans.staging import run_concurrently, scratch_scope
from tastemesh.sources.store import StoredTable

STORED_K = 300

MODEL_TABLE_SCHEMAS = {
    "deviations": "user_id bigint, item_id bigint, rating double, deviation double, unit double",
    "global_mean": "global_mean double",
    "user_means": "user_id bigint, n_ratings bigint, mean_rating double",
    "neighbors": "user_id bigint, neighbor_ids array<bigint>, similarities array<double>",
}


def _get_model_tables(
    spark: SparkSession, model_dir: str, build_id: str
) -> dict[str, StoredTable]:
    return {
        name: StoredTable(spark, f"{model_dir}/builds/{build_id}/{name}", schema)
        for name, schema in MODEL_TABLE_SCHEMAS.items()
    }


def _get_published_table(spark: SparkSession, model_dir: str) -> StoredTable:
    return StoredTable(
        spark, f"{model_dir}/published", "build string, global_mean double"
    )


def build_model(
    ratings: DataFrame, model_dir: str, build_id: str, k: int = STORED_K
) -> KnnModel:
    """Write the model tables for `build_id`, then publish it as the build that `load_model` returns.

    Rerunning a build writes only its missing tables, so passing an earlier `build_id` rolls back to
    that build. The other tables are derived from the stored deviations, which keeps them consistent
    even if the ratings change between runs.
    """
    spark = ratings.sparkSession
    tables = _get_model_tables(spark, model_dir, build_id)

    def make_writer(name: str, compute):
        return lambda: tables[name].exists() or tables[name].replace(compute())

    with scratch_scope(spark):
        make_writer("deviations", lambda: RatingMatrix(ratings).entries)()
        entries = tables["deviations"].read()
        run_concurrently(
            spark,
            make_writer(
                "global_mean", lambda: entries.agg(avg("rating").alias("global_mean"))
            ),
            make_writer("user_means", lambda: user_means(entries)),
            make_writer(
                "neighbors", lambda: neighbor_lists(entries, Neighborhood(k=k))
            ),
        )
    published_table = _get_published_table(spark, model_dir)
    if published_table.read().filter(col("build") == build_id).isEmpty():
        published_table.replace(
            tables["global_mean"].read().withColumn("build", lit(build_id))
        )
    return load_model(spark, model_dir)


def load_model(spark: SparkSession, model_dir: str) -> KnnModel:
    """Load the most recently published model."""
    published = _get_published_table(spark, model_dir).read().first()
    if published is None:
        raise FileNotFoundError(f"No model has been published in {model_dir}.")
    tables = {
        name: table.read()
        for name, table in _get_model_tables(spark, model_dir, published.build).items()
    }
    users = join_neighbor_lists(tables["user_means"], tables["neighbors"])
    return KnnModel(users, tables["deviations"], published.global_mean)

"""Join helpers for tables whose size grows with the corpus."""

from pyspark.sql import DataFrame

from tastemesh.plans.staging import stage


def prepare_hash_join_side(df: DataFrame) -> DataFrame:
    """Stage a narrow table with one row per key for a shuffle hash join against wide or skewed rows.

    The table is never broadcast, so the plan is the same at any scale. A hash join avoids sorting
    the texts. Staging also removes any trailing aggregation from the plan, which would otherwise
    prevent Spark from splitting a skewed partition across several tasks.
    """
    return stage(df, compact=True).hint("shuffle_hash")

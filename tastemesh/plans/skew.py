"""Joins, rankings and row numbering that stay balanced under key skew."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tastemesh.plans.limits import Limits
from tastemesh.plans.staging import stage, stage_with_metrics
from tastemesh.sources import filesystem

# The salt table is broadcast, so its size is capped; the remaining, less frequent keys join unsalted.
MAX_HOT_KEYS = 100_000
MAX_SALTS = 100_000
SAMPLES_PER_HOT_KEY = 100
MAX_SMALL_FILES = 256
HASHED_ROW_BYTES = 48


def _is_small_input(df: DataFrame) -> bool:
    """Check whether `df` reads only a few small files, making it cheap to scan and safe to join unsalted."""
    spark, files = df.sparkSession, df.inputFiles()
    if not 0 < len(files) <= MAX_SMALL_FILES:
        return False
    return (
        sum(filesystem.file_size(spark, uri) for uri in files)
        <= Limits.of(spark).small_bytes
    )


def fits_broadcast(spark: SparkSession, n_rows: int) -> bool:
    """Check whether a hash table of `n_rows` narrow rows fits within `broadcast_bytes`."""
    return n_rows * HASHED_ROW_BYTES <= Limits.of(spark).broadcast_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Stage `df` and add a broadcast hint only if its uncompressed size fits within `broadcast_bytes`."""
    row_bytes = octet_length(to_json(struct("*"))) + HASHED_ROW_BYTES
    staged, metrics = stage_with_metrics(df, compact=True, bytes=F.sum(row_bytes))
    return (
        broadcast(staged)
        if (metrics["bytes"] or 0) <= Limits.of(df.sparkSession).broadcast_bytes
        else staged
    )


def build_salt_table(
    key_loads: DataFrame, keys: Sequence[str], n_tasks: Column
) -> DataFrame | None:
    """Return the keys that need more than one task, with `n_tasks` as `salts`, or None if there are none."""
    salts = ceil(least(n_tasks, lit(MAX_SALTS))).alias("salts")
    hot_keys = (
        key_loads.select(*keys, salts)
        .filter("salts > 1")
        .orderBy(desc("salts"))
        .limit(MAX_HOT_KEYS)
    )
    salt_table, metrics = stage_with_metrics(hot_keys)
    return salt_table if metrics["count"] else None


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Sample `df` to estimate the salt table for a join on `keys`."""
    if _is_small_input(df):
        return None
    limits = Limits.of(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / limits.hot_rows)
    sample_counts = df.select(*keys).sample(fraction, seed=1).groupBy(*keys).count()
    return build_salt_table(
        sample_counts, keys, col("count") / (fraction * limits.hot_rows)
    )


def _hint_shuffle_if_large(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a shuffle join for large tables: Spark goes by file size, so millions of ids can look broadcastable."""
    spark = df.sparkSession
    if not n_rows or fits_broadcast(spark, n_rows):
        return df
    max_hash_join_rows = Limits.of(spark).hot_rows * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return df.hint("shuffle_hash" if n_rows <= max_hash_join_rows else "merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_table: DataFrame | None,
    how: str = "inner",
    n_rows: int = 0,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of `df` to spread them across tasks."""
    if salt_table is None:
        return df.join(_hint_shuffle_if_large(lookup_df, n_rows), list(keys), how)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(broadcast(salt_table), salt_table.columns[:-1], "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    salts = coalesce("salts", lit(1))
    # Salts must be deterministic across task retries, and a recomputed float may differ in its last bit.
    non_float_cols = [
        name
        for name, dtype in df.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    salted = add_salt(df, pmod(xxhash64(*non_float_cols), salts))
    replicated = add_salt(lookup_df, explode(sequence(lit(0), salts - 1)))
    return salted.join(
        _hint_shuffle_if_large(replicated, n_rows), [*keys, "salt"], how
    ).drop("salt")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    n_rows: int = 0,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup_df` with few rows per key.

    A large `df` is scanned an extra time to find and salt its hot keys, so it should be staged or
    cheap to recompute. Spark decides whether to broadcast `lookup_df`, unless `n_rows`, an upper
    bound on its row count, is too large for `broadcast_bytes`.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return salted_join(df, lookup_df, keys, find_hot_keys(df, keys), how, n_rows)


def lookup_join_all(
    df: DataFrame, lookups_by_key: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join `df` to several lookup tables, each on its own join key, as in `lookup_join`."""
    joined = df
    for key, lookup_df in lookups_by_key.items():
        joined = salted_join(joined, lookup_df, [key], find_hot_keys(df, [key]), how)
    return joined


def enrich(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *columns: Column | str,
    how: str = "inner",
    n_rows: int = 0,
) -> DataFrame:
    """Join two staged tables and select `columns`, returning a result that is cheap to read repeatedly.

    For small inputs the join is recomputed on each read; for larger ones it runs once and is staged.
    """
    joined = lookup_join(df, lookup_df, key, how, n_rows).select(*columns)
    is_cheap = (
        fits_broadcast(df.sparkSession, n_rows)
        and _is_small_input(df)
        and _is_small_input(lookup_df)
    )
    return joined if is_cheap else stage(joined)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their `rank`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark limits every group
    before the shuffle, so a skewed group shuffles at most `n` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the cumulative sum of an integer `amount` over a total order, avoiding a single-partition sort."""
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "part", spark_partition_id()
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = stage(
        partitioned.withColumn(output_col, F.sum(amount).over(running_window))
    )

    partition_totals = dict(
        partitioned.groupBy("part").agg(F.max(output_col)).collect()
    )
    offsets = accumulate(
        (
            partition_totals.get(part, 0)
            for part in range(max(partition_totals, default=0))
        ),
        initial=0,
    )
    return partitioned.withColumn(
        output_col, col(output_col) + lit(list(offsets))[col("part")]
    ).drop("part")


def with_global_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add `position`, the 1-based global row number in a total order."""
    return with_running_total(df, order_by, lit(1), "position")

"""A cheap heuristic for clustering product rows that use the same posting lists.

Users mostly rate within a cluster of movies, such as those from their country. If a block holds
users from one cluster, each posting list is replicated to a few blocks instead of one block per
rater. Poor clustering only increases shuffle volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64

from tastemesh.plans.skew import lookup_join
from tastemesh.plans.staging import stage, stage_with_metrics

SAMPLE_ONE_IN = 8
MIN_SHARE = 0.1


def assign_home_clusters(edges: DataFrame, max_circle: int) -> DataFrame:
    """Assign a `home` cluster to most rows in `edges` (`row`, `via`) using one step of label propagation.

    In a sample of rows, each row's anchor is its most frequent join key, and each key is labelled
    with the most frequent anchor among those shared by at least `MIN_SHARE` of its rows. Every row
    then takes the most common label of its keys. Keys with more than `max_circle` rows are not
    assigned to any cluster.
    """
    sample, sample_metrics = stage_with_metrics(
        edges.filter(pmod(xxhash64("row"), lit(SAMPLE_ONE_IN)) == 0)
    )
    key_counts = sample.groupBy("via").agg(count("*").alias("size"))
    key_counts = key_counts.filter(col("size").between(2, max_circle / SAMPLE_ONE_IN))
    sample_with_counts = stage(
        lookup_join(sample, key_counts, "via", n_rows=sample_metrics["count"])
    )
    anchors = sample_with_counts.groupBy("row").agg(
        _best("via", "size").alias("anchor"), F.max("size").alias("anchor_size")
    )

    anchor_counts = (
        lookup_join(sample_with_counts, anchors, "row", n_rows=sample_metrics["count"])
        .groupBy("via", "size", "anchor", "anchor_size")
        .count()
    )
    frequent_anchors = anchor_counts.filter(
        (col("count") > 1) & (col("count") >= MIN_SHARE * col("size"))
    )
    labels, label_metrics = stage_with_metrics(
        frequent_anchors.groupBy("via").agg(
            _best("anchor", "anchor_size").alias("label")
        )
    )

    label_counts = (
        lookup_join(edges, labels, "via", n_rows=label_metrics["count"])
        .groupBy("row", "label")
        .count()
    )
    return label_counts.groupBy("row").agg(_best("label", "count").alias("home"))


def _best(value_column: str, order_column: str) -> Column:
    """Return `value_column` at the maximum of `order_column`.

    Ties are broken by the larger value, so the rows of a cluster agree regardless of input order.
    """
    return F.max(struct(order_column, value_column))[value_column]

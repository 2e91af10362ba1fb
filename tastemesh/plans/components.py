"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tastemesh.functions.shapes import explode_records, make_struct
from tastemesh.plans.skew import lookup_join, lookup_join_all
from tastemesh.plans.staging import stage, stage_with_metrics

JOINS_PER_STAGE = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` (`a`, `b`) with its `component`, identified by one of its member nodes.

    Each iteration maps every node to the minimum of itself and its neighbours and merges nodes
    with the same target, until no edges remain. Iterations alternate between two orderings: the
    node id, which collapses stars and cliques immediately, and a reseeded hash, which shrinks
    long chains by a constant factor.
    """
    edges = stage(edges.select("a", "b"))
    mappings = []
    while True:
        adjacency = edges.select(
            explode_records(
                make_struct(node=col(x), other=col(y)) for x in "ab" for y in "ab"
            )
        )
        min_neighbor = (
            min_by("other", xxhash64("other", lit(len(mappings))))
            if len(mappings) % 2
            else F.min("other")
        )
        mapping = stage(adjacency.groupBy("node").agg(min_neighbor.alias("target")))
        mappings.append(mapping)

        contracted = lookup_join_all(
            edges, {"a": mapping.toDF("a", "x"), "b": mapping.toDF("b", "y")}
        ).filter("x != y")
        edges, metrics = stage_with_metrics(
            contracted.selectExpr("least(x, y) AS a", "greatest(x, y) AS b").distinct()
        )
        if not metrics["count"]:
            break

    components = mappings.pop().toDF("node", "component")
    for n_joins, mapping in enumerate(reversed(mappings), 1):
        joined = lookup_join(
            mapping, components.toDF("target", "component"), "target", "left"
        )
        components = joined.select(
            "node", coalesce("component", "target").alias("component")
        )
        if n_joins % JOINS_PER_STAGE == 0:
            components = stage(components)
    return components

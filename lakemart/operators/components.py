"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations is logarithmic in the longest path length, the edge count never increases,
and no step collects a node's adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.joins import lookup_join
from lakemart.runtime import checkpoint


def with_connected_components(
    vertices: DataFrame, key: str, input_edges: DataFrame
) -> DataFrame:
    """Add `group_id`, the minimum key in each vertex's connected component, and `group_size`.

    `input_edges` has two columns of vertex keys. An isolated vertex forms its own component.
    """
    endpoints = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    edges = checkpoint(edges.where(F.col("node") != F.col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))

    roots = edges.select(F.col("node").alias(key), F.col("parent").alias("group_id"))
    sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    components = vertices.join(roots, key, "left").withColumn(
        "group_id", F.coalesce("group_id", key)
    )
    return lookup_join(components, sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its parent to that parent's minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges, grandparents, ["parent"], "left")
    return joined_df.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and connect its other parents to that minimum."""
    parent = F.col("parent")
    min_parent = F.col("lowest")
    node = F.when(parent == min_parent, F.col("node")).otherwise(parent)
    joined_df = lookup_join(edges, _get_min_parents(edges), ["node"])
    return joined_df.select(node.alias("node"), min_parent.alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "end")
    )
    not_converged = (F.max("has_parent") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )

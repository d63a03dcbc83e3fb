"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never increases, and a chain of n nodes takes about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_null_safe
from skyledger.workspace import materialise


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if it has one."""
    grandparents = _min_parent_per_node(edges).withColumnRenamed("node", "parent")
    joined = join_null_safe(edges, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's smallest parent, and attach its other parents to that one."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_null_safe(edges, _min_parent_per_node(edges), ["node"])
    return joined.select(child.alias("node"), F.col("lowest").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    occurrences = edges.select("node").union(edges.select("parent").distinct())
    return occurrences.groupBy("node").count().filter(F.col("count") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column undirected edge list to its `component`'s smallest node.

    That smallest node has no row of its own. Nodes may be of any orderable type.
    """
    larger = F.greatest(*edges.columns)
    smaller = F.least(*edges.columns)
    directed = edges.filter(larger != smaller).select(
        larger.alias("node"), smaller.alias("parent")
    )
    parent_edges = materialise(directed.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = materialise(_small_star(_large_star(parent_edges)).distinct())
    return parent_edges.withColumnRenamed("parent", "component")

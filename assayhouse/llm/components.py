"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step only needs a node's
minimum neighbour, which is aggregated map-side before the shuffle, so nodes may have any degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayhouse.operators.keyed import skew_safe_join
from assayhouse.session import materialize


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component, given edges between ``a`` and ``b``.

    Roots are omitted from the output. Long chains take a logarithmic number of iterations, each materialized.
    """
    directed_edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    edges = materialize(directed_edges.where("node > parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return skew_safe_join(edges, grandparents, ["parent"]).select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = skew_safe_join(edges, _min_parents(edges), ["node"], "inner")
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n_edges")
    )
    return degrees.where("is_child = 1 AND n_edges > 1").isEmpty()

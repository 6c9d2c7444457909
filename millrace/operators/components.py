"""Connected components by alternating star contractions.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
roughly halves the length of every path, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.storage.scratch import Scratch


def find_connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given edges between ``a`` and ``b``.

    The smallest node is returned as ``root`` and has no row of its own.
    """
    directed_edges = input_edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    edges = scratch.pin(directed_edges, moved=F.count("*"))
    while edges.metrics["moved"]:
        contracted = _merge_roots(_compress_paths(edges.rows))
        deduplicated = contracted.groupBy("node", "root").agg(
            F.max("moved").alias("moved")
        )
        edges = scratch.pin(deduplicated, moved=F.count_if("moved"))
    return edges.rows.select("node", "root")


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum root of its current root, if there is one."""
    parent_roots = _get_min_roots(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, parent_roots, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root", "least IS NOT NULL AS moved"
    )


def _merge_roots(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root, and attach its other roots to that root."""
    return lookup_join(edges, _get_min_roots(edges), ["node"]).selectExpr(
        "IF(root = least, node, root) AS node",
        "least AS root",
        "moved OR root <> least AS moved",
    )

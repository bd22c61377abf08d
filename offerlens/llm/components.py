"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each edge points from a ``child`` to a ``parent`` with a smaller id. Both steps need only each node's
minimum parent, so adjacency lists are never collected, even for high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.skew import HotKeys, fits_broadcast
from offerlens.sources.scratch import Workspace

_EDGE_BYTES = 24


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the minimum id reachable via edges ``(a, b)``.

    The minimum id of a component gets no output row. Edges are undirected and may be duplicated.
    """
    directed_edges = input_edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    edges = workspace.store(directed_edges.distinct())
    while True:
        n_edges, n_unconverged = _convergence_stats(edges)
        if not n_unconverged:
            return edges.toDF("doc_id", "component_id")
        can_broadcast = fits_broadcast(input_edges.sparkSession, n_edges * _EDGE_BYTES)
        edges = workspace.store(_large_star(edges, can_broadcast))
        edges = workspace.store(_small_star(edges, can_broadcast).distinct())


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Count the edges and the child nodes with degree above 1. Star graphs have no such nodes."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_child").alias("up"), F.count("*").alias("degree")
    )
    return degrees.agg(
        F.sum("up"), F.count_if((F.col("up") > 0) & (F.col("degree") > 1))
    ).first()


def _with_min_parent(edges: DataFrame, join_key: str, can_broadcast: bool) -> DataFrame:
    min_parents = edges.groupBy("child").agg(F.min("parent")).toDF(join_key, "lowest")
    if can_broadcast:
        return edges.join(F.broadcast(min_parents), join_key, "left")
    return HotKeys.find(edges, join_key).join(edges, min_parents, "left")


def _large_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    joined = _with_min_parent(edges, "parent", can_broadcast)
    return joined.select("child", F.coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame, can_broadcast: bool) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    joined = _with_min_parent(edges, "child", can_broadcast)
    return joined.select(child.alias("child"), F.col("lowest").alias("parent"))

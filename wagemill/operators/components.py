"""Connected components for graphs of any size and shape, using only joins and aggregations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.operators.joins import lookup_join
from wagemill.storage.scratch import Workspace

EDGES_PER_TASK = 2_000_000


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one contraction pass over edges from a `node` to a smaller `component`, preserving connectivity.

    A node's parent is its smallest neighbour. Pointer jumping links the node to its grandparent, which halves
    every chain. Its other edges are reassigned to its parent, which merges the trees they connect.
    """
    parents = edges.groupBy("node").agg(
        F.expr("min(component) AS parent"), F.expr("max(component) AS largest")
    )
    grandparents = parents.selectExpr("node AS parent", "parent AS grandparent")
    shortcut_edges = lookup_join(parents, grandparents, ["parent"], "left").selectExpr(
        "node",
        "coalesce(grandparent, parent) AS component",
        "grandparent IS NOT NULL AS changed",
    )
    branching_nodes = parents.filter("parent < largest").drop("largest")
    reassigned_edges = lookup_join(edges, branching_nodes, ["node"]).filter(
        "NOT component <=> parent"
    )
    return shortcut_edges.unionByName(
        reassigned_edges.selectExpr(
            "component AS node", "parent AS component", "true AS changed"
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that is connected to a smaller one with its `component`, the smallest reachable node.

    `edges` has `src` and `dst` columns of any orderable type. Edge direction, duplicates, self-loops and
    edges with a null endpoint are ignored. The smallest node of each component is omitted from the result.

    The algorithm (based on Kiveris et al., 2014) converges when every component is a star. The iteration count
    is polylogarithmic regardless of diameter, and the edge count never grows. High-degree nodes are handled by
    partial aggregation and skew joins. Each iteration is staged in scratch storage, replacing the previous one.
    """
    default_parallelism = edges.sparkSession.sparkContext.defaultParallelism
    oriented_edges = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS component"
    )
    with Workspace() as workspace:
        current_edges = workspace.stage(oriented_edges)
        num_partitions = max(
            default_parallelism, math.ceil(current_edges.count() / EDGES_PER_TASK)
        )
        while True:
            previous_edges, current_edges = current_edges, workspace.stage(
                _contract_edges(current_edges).coalesce(num_partitions)
            )
            workspace.release(previous_edges)
            if current_edges.filter("changed").isEmpty():
                return workspace.keep(current_edges).drop("changed")

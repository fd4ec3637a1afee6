"""Shortest paths to a set of targets, over edges with `src` and `dst` columns.

The edges are staged once and only scanned after that. Each iteration propagates only the routes that
changed in the previous one (the frontier), and stages only the routes that improve.

A long chain or ladder graph would need one iteration per hop. So for nodes with low out-degree, each iteration
also adds shortcut edges twice as long as the previous ones, making the iteration count logarithmic in path length.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.operators.joins import lookup_join, union_all
from wagemill.session import run_concurrently
from wagemill.storage.scratch import Workspace, stage

# A node gets shortcuts of a given length only if they reach at most this many nodes, which bounds the shortcut count.
_MAX_SHORTCUT_DEGREE = 4

# The staged routes are compacted into one table once this many passes have accumulated.
_PASSES_PER_MERGE = 8


def _filter_low_degree_edges(steps: DataFrame) -> DataFrame:
    low_degree_nodes = (
        steps.groupBy("src")
        .agg(F.expr("count(*) AS exits"))
        .filter(f"exits <= {_MAX_SHORTCUT_DEGREE}")
    )
    return lookup_join(steps, low_degree_nodes.select("src"), ["src"], "left_semi")


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Join consecutive shortcuts, keeping low-degree sources. Fan-out is at most `_MAX_SHORTCUT_DEGREE` squared per node."""
    two_hop_paths = lookup_join(
        shortcuts, shortcuts.selectExpr("src AS dst", "dst AS beyond"), ["dst"]
    ).filter("NOT src <=> beyond")
    adjacency = two_hop_paths.groupBy("src", "length").agg(
        F.expr("collect_set(beyond) AS exits")
    )
    return adjacency.filter(f"size(exits) <= {_MAX_SHORTCUT_DEGREE}").selectExpr(
        "src", "explode(exits) AS dst", "2 * length AS length"
    )


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("node").agg(F.expr("min(route) AS route"))


def _improved(steps: DataFrame, changed: DataFrame, known: DataFrame) -> DataFrame:
    """Relax the edges into the `changed` nodes, and return the routes that improve on all `known` routes of their node."""
    candidates = lookup_join(steps, changed.toDF("dst", "route"), ["dst"]).selectExpr(
        "src AS node", "struct(route.moves + length AS moves, route.target) AS route"
    )
    candidates = _select_shortest_routes(candidates)
    dominated = (
        known.toDF("node", "held").join(candidates, "node").filter("held <= route")
    )
    return candidates.join(dominated, "node", "left_anti")


def find_nearest_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the nearest `target` and its hop count (`moves`) for each `node` that can reach a target.

    Ties go to the smallest target. `targets` has one row per `node`. Duplicate edges, self-loops and cycles
    do not affect the result.
    """
    with Workspace() as workspace:
        frontier = workspace.stage(
            targets.selectExpr("node", "struct(0L AS moves, node AS target) AS route")
        )
        non_target_edges = lookup_join(
            edges.filter("src <> dst"),
            frontier.selectExpr("node AS src"),
            ["src"],
            "left_anti",
        )
        edge_dfs, route_dfs = [
            workspace.stage(
                non_target_edges.selectExpr("src", "dst", "1L AS length").distinct()
            )
        ], [frontier]
        # The edge count bounds the length of any shortest path, so no shortcut needs to be longer.
        shortcuts, remaining_doublings = (
            _filter_low_degree_edges(edge_dfs[0]),
            edge_dfs[0].count().bit_length(),
        )
        while True:
            pending_dfs = [
                _improved(union_all(edge_dfs), frontier, union_all(route_dfs))
            ]
            pending_dfs += [_double_shortcuts(shortcuts)] if remaining_doublings else []
            frontier, *new_shortcuts = run_concurrently(
                edges.sparkSession,
                *(partial(workspace.stage, df) for df in pending_dfs),
            )
            if frontier.isEmpty():
                return stage(_select_shortest_routes(union_all(route_dfs))).select(
                    "node", "route.*"
                )
            if new_shortcuts and not new_shortcuts[0].isEmpty():
                edge_dfs, shortcuts, remaining_doublings = (
                    edge_dfs + new_shortcuts,
                    new_shortcuts[0],
                    remaining_doublings - 1,
                )
            else:
                remaining_doublings = 0
            if len(route_dfs) >= _PASSES_PER_MERGE:
                previous_route_dfs, route_dfs = route_dfs, [
                    workspace.stage(_select_shortest_routes(union_all(route_dfs)))
                ]
                workspace.release(*previous_route_dfs)
            route_dfs.append(frontier)

"""Career mobility analysis over the graph of related occupations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.codes import is_child_code, parent_code
from wagemill.functions.measures import rounded
from wagemill.operators.components import connected_components
from wagemill.operators.graph import find_nearest_targets
from wagemill.operators.joins import lookup_join
from wagemill.operators.ordering import top_n_per_group
from wagemill.plans.analysis.skills import read_skill_importance
from wagemill.plans.analysis.wages import compute_occupation_pay
from wagemill.sources.inputs import Source, read_cleaned
from wagemill.storage.scratch import stage


def _read_career_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Read the edges between well-formed child occupation codes as `src`, `dst` and `tier`."""
    edges = read_cleaned(
        spark, source, "related_occupations", ["onet_soc_code", "related_code", "tier"]
    )
    return edges.toDF("src", "dst", "tier").filter(
        f"{is_child_code('src')} AND {is_child_code('dst')}"
    )


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def _with_pay(df: DataFrame, pay: DataFrame, code_col: str, pay_col: str) -> DataFrame:
    joined = df.join(
        F.broadcast(pay.toDF("occ_code", pay_col)),
        F.expr(f"occ_code = {parent_code(code_col)}"),
    )
    return joined.drop("occ_code")


def better_paid_moves(
    spark: SparkSession, source: Source, min_ratio: float = 1.1
) -> DataFrame:
    """List the related occupations that pay more than `min_ratio` times a worker's current one."""
    pay = compute_occupation_pay(spark, source)
    moves = _with_pay(
        _with_pay(_read_career_edges(spark, source), pay, "src", "current_pay"),
        pay,
        "dst",
        "related_pay",
    )
    return (
        moves.filter(F.col("related_pay") > F.col("current_pay") * min_ratio)
        .selectExpr(
            "src AS onet_soc_code", "dst AS related_code", "current_pay", "related_pay"
        )
        .distinct()
        .selectExpr("*", "try_divide(related_pay, current_pay) AS pay_ratio")
    )


def skill_gaps_for_moves(
    spark: SparkSession, source: Source, min_ratio: float = 1.1, count: int = 3
) -> DataFrame:
    """List the skills with the largest increase in importance for each better-paid move, to prioritise training."""
    importance = stage(read_skill_importance(spark, source).drop("occ_code"))
    moves = better_paid_moves(spark, source, min_ratio).select(
        "onet_soc_code", "related_code"
    )
    current = lookup_join(
        moves,
        importance.toDF("onet_soc_code", "element_id", "current_importance"),
        ["onet_soc_code"],
    )
    related = importance.toDF("related_code", "element_id", "related_importance")
    gap = F.round(F.expr("related_importance - current_importance"), 6)
    gaps = lookup_join(current, related, ["related_code", "element_id"]).filter(gap > 0)
    top_gaps = top_n_per_group(
        gaps, moves.columns, [gap.desc(), "element_id"], count, "gap_rank"
    )
    return top_gaps.select(
        *moves.columns,
        "gap_rank",
        "element_id",
        "current_importance",
        "related_importance",
    )


def career_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group occupations into families: connected components over `close` edges, labelled by their smallest code."""
    edges = _read_career_edges(spark, source)
    components = connected_components(edges.filter("tier = 'close'"))
    sizes = components.groupBy(F.expr("component AS family_code")).agg(
        F.expr("count(*) + 1 AS size")
    )
    members = _distinct_nodes(edges).join(components, "node", "left")
    members = members.selectExpr(
        "node AS onet_soc_code", "coalesce(component, node) AS family_code"
    )
    return lookup_join(members, sizes, ["family_code"], "left").selectExpr(
        *members.columns, "coalesce(size, 1) AS family_size"
    )


def steps_to_high_pay(
    spark: SparkSession, source: Source, min_pay: float = 90_000.0
) -> DataFrame:
    """Count the fewest `close` or `near` hops from each occupation to one paying at least `min_pay`, if reachable."""
    edges = _read_career_edges(spark, source)
    nodes = _distinct_nodes(edges)
    targets = _with_pay(
        nodes, compute_occupation_pay(spark, source), "node", "pay"
    ).filter(F.expr(rounded("pay")) >= min_pay)
    shortest_paths = find_nearest_targets(
        edges.filter("tier IN ('close', 'near')"), targets
    )
    return nodes.join(shortest_paths, "node", "left").selectExpr(
        "node AS onet_soc_code", "int(moves) AS moves", "target AS target_code"
    )

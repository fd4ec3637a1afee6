"""Occupation-level wage percentiles, pooled from the published percentiles of individual estimates."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.codes import is_parent_code
from wagemill.operators.joins import lookup_join
from wagemill.sources.inputs import Source, read_cleaned
from wagemill.storage.scratch import Workspace

# Maps each published percentile column to its cumulative percentage of an estimate's workers.
_PUBLISHED_PERCENTILES = {
    "a_pct10": 10,
    "a_pct25": 25,
    "a_median": 50,
    "a_pct75": 75,
    "a_pct90": 90,
}
_POOLED_PERCENTILES = (25, 50, 75)

# Each iteration splits every bracket into this many subintervals and keeps one.
_SUBINTERVALS_PER_BRACKET = 16


def _wage_cdf_percent_sql(wage: str) -> str:
    """Build SQL for an estimate's wage CDF in percent: linear between percentiles, tails clamped to the outer ones."""
    (min_col, min_pct), *_, (max_col, max_pct) = _PUBLISHED_PERCENTILES.items()
    segment_exprs = (
        f"{upper_pct - lower_pct} * least(greatest(({wage} - {lower_col}) / ({upper_col} - {lower_col}), 0), 1)"
        for (lower_col, lower_pct), (upper_col, upper_pct) in pairwise(
            _PUBLISHED_PERCENTILES.items()
        )
    )
    return f"(if({wage} >= {min_col}, {min_pct}, 0) + {' + '.join(segment_exprs)} + if({wage} >= {max_col}, {100 - max_pct}, 0))"


def _refine_brackets(brackets: DataFrame, estimates: DataFrame) -> DataFrame:
    """Evaluate the pooled CDF at each bracket's split points and keep the subinterval containing the percentile."""
    split_points_expr = f"explode(transform(sequence(1, {_SUBINTERVALS_PER_BRACKET - 1}), k -> exp(low + k * width / {_SUBINTERVALS_PER_BRACKET}))) AS wage"
    probes = brackets.selectExpr("*", split_points_expr).groupBy("occ_code")
    probes = probes.agg(F.expr("sort_array(collect_list((percent, wage))) AS probes"))
    exploded = lookup_join(estimates, probes, ["occ_code"], "left").selectExpr(
        "*", "posexplode(probes) AS (probe, p)"
    )
    cdf_expr = (
        f"sum(tot_emp * {_wage_cdf_percent_sql('p.wage')}) / sum(tot_emp) AS earning"
    )
    pooled_cdf = exploded.groupBy("occ_code", "p.percent", "probe").agg(
        F.expr(cdf_expr)
    )
    offsets = pooled_cdf.groupBy("occ_code", "percent").agg(
        F.expr("count_if(earning < percent) AS passed")
    )
    return (
        brackets.join(offsets, ["occ_code", "percent"])
        .withColumns(
            {
                "low": F.expr(f"low + passed * width / {_SUBINTERVALS_PER_BRACKET}"),
                "width": F.col("width") / _SUBINTERVALS_PER_BRACKET,
            }
        )
        .drop("passed")
    )


def pooled_wage_percentiles(
    spark: SparkSession, source: Source, tolerance: float = 0.0009
) -> DataFrame:
    """Estimate each occupation's overall median and quartile wages by pooling the published percentiles.

    Only estimates whose five annual percentiles are positive and strictly increasing are used; `coverage` is their
    share of the occupation's employment. Each pooled percentile is bracketed on a log scale, and a few aggregation
    passes narrow the bracket to the relative `tolerance`. This avoids sorting or collecting an occupation's estimates.
    """
    is_increasing = " AND ".join(
        f"{lower} < {upper}" for lower, upper in pairwise([0, *_PUBLISHED_PERCENTILES])
    )
    wages = read_cleaned(
        spark,
        source,
        "wage_estimates",
        ["occ_code", "tot_emp", *_PUBLISHED_PERCENTILES],
    )
    with Workspace() as workspace:
        estimates = workspace.stage(
            wages.filter(f"{is_parent_code('occ_code')} AND tot_emp > 0")
        )
        occupation_stats = estimates.groupBy("occ_code").agg(
            F.expr(f"sum(tot_emp) FILTER (WHERE {is_increasing}) AS pooled_emp"),
            F.expr("sum(tot_emp) AS all_emp"),
            F.expr(f"ln(min(a_pct10) FILTER (WHERE {is_increasing})) AS low"),
            F.expr(f"ln(max(a_pct90) FILTER (WHERE {is_increasing})) AS high"),
        )
        brackets = workspace.stage(
            occupation_stats.filter("pooled_emp > 0").selectExpr(
                "*",
                "high - low AS width",
                f"explode(array{_POOLED_PERCENTILES}) AS percent",
            )
        )
        max_width = brackets.selectExpr("coalesce(max(width), 0)").first()[0]
        while max_width / 2 > math.log1p(tolerance):
            brackets, max_width = (
                workspace.stage(
                    _refine_brackets(brackets, estimates.filter(is_increasing))
                ),
                max_width / _SUBINTERVALS_PER_BRACKET,
            )
        return workspace.keep(brackets).selectExpr(
            "occ_code",
            "percent",
            "pooled_emp",
            "pooled_emp / all_emp AS coverage",
            "exp(low + width / 2) AS pooled_wage",
        )

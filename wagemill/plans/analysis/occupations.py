"""Occupation hierarchy and hierarchical wage lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.codes import (
    is_child_code,
    is_parent_code,
    major_group,
    parent_code,
)
from wagemill.functions.quoting import literal
from wagemill.operators.cleaning import lowercase_values
from wagemill.operators.joins import lookup_join
from wagemill.plans.conditions import equals_if_given
from wagemill.plans.reporting.views import INHERITED_MEASURES
from wagemill.schemas import DEFAULT_STATE, IMPORTANCE_SCALE, RATING_KEY, TOTAL_CODE
from wagemill.sources.inputs import Source, clean_sheet, read_cleaned, read_input
from wagemill.storage.scratch import stage

MAIN_MEASURES = ("tot_emp", "a_mean", "h_mean")

_LABEL_COLUMNS = ("occ_code", "prim_state", "occ_title")

# An ancestor code is the child code's prefix of this length, with the remaining digits set to zero.
_ANCESTOR_PREFIX_LENGTHS = {"parent": 7, "broad": 6, "major": 2, "total": 0}


def code_hierarchy(spark: SparkSession, source: Source) -> DataFrame:
    """Build the occupation dimension: each child code with its parent, major group, titles and parent's child count."""
    skills = read_cleaned(
        spark, source, "skill_ratings", ["onet_soc_code", "title"]
    ).filter("onet_soc_code IS NOT NULL")
    children = stage(skills.groupBy("onet_soc_code").agg(F.expr("min(title) AS title")))
    children = children.selectExpr("*", f"{parent_code('onet_soc_code')} AS occ_code")
    wages = read_cleaned(spark, source, "wage_estimates", ["occ_code", "occ_title"])
    titles = wages.groupBy("occ_code").agg(F.expr("min(occ_title) AS occ_title"))
    parents = (
        children.groupBy("occ_code")
        .agg(F.expr("count(*) AS child_count"))
        .join(titles, "occ_code", "left")
    )
    return lookup_join(children, parents, ["occ_code"]).selectExpr(
        "onet_soc_code",
        "occ_code",
        f"{major_group('onet_soc_code')} AS soc_major_group",
        "title",
        "occ_title",
        "child_count",
    )


def _aggregate_by_occupation_and_state(
    wages: DataFrame, measures: Sequence[str]
) -> DataFrame:
    return wages.groupBy("occ_code", "prim_state").agg(
        F.expr("min(occ_title) AS occ_title"),
        F.expr("count(*) AS row_count"),
        *(F.expr(f"avg({measure}) AS {measure}") for measure in measures),
    )


def collapse_to_grain(spark: SparkSession, source: Source) -> DataFrame:
    """Average wage estimates across areas and industries, returning one row per occupation and state."""
    wages = read_input(
        spark, source, "wage_estimates", [*_LABEL_COLUMNS, *INHERITED_MEASURES]
    )
    return _aggregate_by_occupation_and_state(clean_sheet(wages), INHERITED_MEASURES)


def read_parent_wages(spark: SparkSession, source: Source, state: str) -> DataFrame:
    """Return each occupation's title, mean employment and mean wages in one state, for `join_skills_to_parents`."""
    wages = read_cleaned(
        spark, source, "wage_estimates", [*_LABEL_COLUMNS, *MAIN_MEASURES]
    )
    state_wages = wages.filter(
        f"{equals_if_given('prim_state', state)} AND occ_code IS NOT NULL"
    )
    return _aggregate_by_occupation_and_state(state_wages, MAIN_MEASURES).selectExpr(
        "occ_code",
        "occ_code AS oews_occ_code",
        "occ_title AS oews_occ_title",
        *MAIN_MEASURES,
    )


def join_skills_to_parents(
    skills: DataFrame, parents: DataFrame, scale: str | None, how: str
) -> DataFrame:
    """Filter raw skill ratings (batch or streaming) by scale and join them to their parent occupations."""
    ratings = lowercase_values(skills.select(*RATING_KEY)).filter(
        equals_if_given("scale_id", scale)
    )
    keyed = ratings.selectExpr(
        "onet_soc_code",
        "element_id AS skill_id",
        f"{parent_code('onet_soc_code')} AS occ_code",
    )
    return lookup_join(keyed, parents, ["occ_code"], how).drop("occ_code")


def skills_keep_unmatched(
    spark: SparkSession,
    source: Source,
    state: str = DEFAULT_STATE,
    scale: str | None = IMPORTANCE_SCALE,
) -> DataFrame:
    """Left join one scale's skill ratings to parent wages, leaving nulls where the state has no matching parent."""
    skills = read_input(spark, source, "skill_ratings")
    return join_skills_to_parents(
        skills, read_parent_wages(spark, source, state), scale, "left"
    )


def closest_published_wage(
    spark: SparkSession, source: Source, state: str = DEFAULT_STATE
) -> DataFrame:
    """Look up each child code's annual wage from its nearest ancestor with a published wage in the state.

    The fallback order is parent, broad occupation, major group, then the all-occupations total.
    """
    ancestor_exprs = {
        level: f"substr(onet_soc_code, 1, {prefix_len}) || {literal(TOTAL_CODE[prefix_len:])}"
        for level, prefix_len in _ANCESTOR_PREFIX_LENGTHS.items()
    }
    wages = read_cleaned(
        spark, source, "wage_estimates", ["occ_code", "prim_state", "a_mean"]
    )
    state_wages = wages.filter(
        f"{equals_if_given('prim_state', state)} AND {is_parent_code('occ_code')}"
    )
    published_wages = (
        state_wages.groupBy("occ_code")
        .agg(F.expr("avg(a_mean) AS a_mean"))
        .filter("a_mean IS NOT NULL")
    )

    children = read_cleaned(
        spark, source, "skill_ratings", ["onet_soc_code"]
    ).distinct()
    children = children.filter(is_child_code("onet_soc_code"))
    for level, code_expr in ancestor_exprs.items():
        # The code format limits `published_wages` to a million narrow rows, and all four joins reuse one broadcast.
        ancestor_wages = F.broadcast(
            published_wages.toDF(f"{level}_code", f"{level}_wage")
        )
        children = children.join(
            ancestor_wages, F.expr(f"{level}_code = {code_expr}"), "left"
        )
    when_clauses = " ".join(
        f"WHEN {level}_code IS NOT NULL THEN '{level}'" for level in ancestor_exprs
    )
    return children.selectExpr(
        "onet_soc_code",
        f"CASE {when_clauses} ELSE 'none' END AS match_level",
        f"coalesce({', '.join(f'{level}_code' for level in ancestor_exprs)}) AS matched_code",
        f"coalesce({', '.join(f'{level}_wage' for level in ancestor_exprs)}) AS a_mean",
    )

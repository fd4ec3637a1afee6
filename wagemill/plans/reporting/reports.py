"""Reports that rank occupation groups and codes by wage.

The reports average the rows of `skills_with_parent_wage`, so each parent is weighted by its children's skill row
count rather than by employment. The averages are computed from per-code row counts, without materialising those rows.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagemill.functions.codes import major_group, parent_code
from wagemill.functions.measures import dollars, weighted_mean
from wagemill.functions.quoting import literal
from wagemill.operators.cleaning import (
    coerce_numeric,
    resolve_column_name,
    lowercase_values,
)
from wagemill.operators.joins import lookup_join, union_all
from wagemill.operators.ordering import top_n_per_group
from wagemill.plans.conditions import equals_if_given
from wagemill.plans.reporting.views import parent_wages_query, relations
from wagemill.schemas import DEFAULT_STATE, IMPORTANCE_SCALE
from wagemill.session import run_concurrently
from wagemill.sources.inputs import Source, read_cleaned, read_input
from wagemill.storage.csv import write_export
from wagemill.storage.scratch import stage
from wagemill.storage.warehouse import EmptyTableError, Warehouse

TOP_CODE_COUNT = 10
HEADLINE_CODE_COUNT = 5

CAVEAT = (
    "Wages are published per parent occupation and every child code inherits its parent's wage, "
    "so these figures say nothing about pay differences between the children of one parent."
)

_WAGE_COLUMN = "avg_annual_mean_wage"


def _wage_desc_order(code_column: str) -> list[Column | str]:
    """Order by wage descending, then code. Siblings tie by design; rounding stops float error from reordering them."""
    return [F.desc_nulls_last(F.round(_WAGE_COLUMN, 4)), code_column]


def _count_skill_rows_per_code(
    spark: SparkSession, source: Source, scale: str | None
) -> DataFrame:
    skills_df = lowercase_values(
        read_input(spark, source, "skill_ratings", ["onet_soc_code", "scale_id"])
    )
    filtered_df = skills_df.filter(
        f"onet_soc_code IS NOT NULL AND {equals_if_given('scale_id', scale)}"
    )
    counts_df = filtered_df.groupBy(F.col("onet_soc_code").alias("code")).agg(
        F.expr("count(*) AS view_rows")
    )
    return counts_df.selectExpr("*", f"{parent_code('code')} AS occ_code")


def _average_state_wages(
    spark: SparkSession, source: Source, condition: str
) -> DataFrame:
    wages_df = read_cleaned(
        spark, source, "wage_estimates", ["occ_code", "prim_state", "a_mean"]
    )
    return (
        wages_df.filter(condition)
        .groupBy("occ_code", "prim_state")
        .agg(F.avg("a_mean").alias(_WAGE_COLUMN))
    )


def _with_parent_wages(codes_df: DataFrame, wages_df: DataFrame) -> DataFrame:
    return lookup_join(codes_df, wages_df, ["occ_code"]).selectExpr(
        "*", f"if({_WAGE_COLUMN} IS NULL, 0, view_rows) AS wage_rows"
    )


def _summarise_codes_in_state(
    spark: SparkSession, source: Source, state: str, scale: str | None
) -> DataFrame:
    """Return the row count (`view_rows`), non-null wage count (`wage_rows`) and mean wage for each child `code`."""
    wages_df = _average_state_wages(spark, source, equals_if_given("prim_state", state))
    return _with_parent_wages(
        _count_skill_rows_per_code(spark, source, scale), wages_df
    )


def _aggregate_codes(codes_df: DataFrame, *group_keys: str) -> DataFrame:
    return codes_df.groupBy(*group_keys).agg(
        F.expr("sum(view_rows) AS view_rows"),
        F.expr(f"{weighted_mean(_WAGE_COLUMN, 'wage_rows')} AS {_WAGE_COLUMN}"),
    )


def _aggregate_by_major_group(codes_df: DataFrame, *group_keys: str) -> DataFrame:
    with_group_df = codes_df.selectExpr(
        "*", f"{major_group('code')} AS soc_major_group"
    ).filter("soc_major_group IS NOT NULL")
    return _aggregate_codes(with_group_df, *group_keys, "soc_major_group")


def _rank_major_groups(codes_df: DataFrame) -> DataFrame:
    """Sort major groups by mean wage. There are at most 100, so a single partition is enough."""
    return (
        _aggregate_by_major_group(codes_df)
        .coalesce(1)
        .orderBy(*_wage_desc_order("soc_major_group"))
    )


def _select_top_codes(codes_df: DataFrame, count: int) -> DataFrame:
    return (
        codes_df.filter("code IS NOT NULL")
        .orderBy(*_wage_desc_order("code"))
        .limit(count)
    )


def wage_by_major_group(
    spark: SparkSession,
    source: Source,
    state: str = DEFAULT_STATE,
    scale: str | None = IMPORTANCE_SCALE,
) -> DataFrame:
    """Rank the major occupation groups by mean annual wage in one state, highest first."""
    return _rank_major_groups(
        _summarise_codes_in_state(spark, source, state, scale)
    ).select("soc_major_group", _WAGE_COLUMN)


def top_codes_by_wage(
    spark: SparkSession,
    source: Source,
    state: str = DEFAULT_STATE,
    scale: str | None = IMPORTANCE_SCALE,
    count: int = TOP_CODE_COUNT,
) -> DataFrame:
    """Return the child codes with the highest mean annual wage in one state, breaking ties by ascending code."""
    return _select_top_codes(
        _summarise_codes_in_state(spark, source, state, scale), count
    ).selectExpr("code AS onet_soc_code", _WAGE_COLUMN)


def _build_headlines(codes_df: DataFrame) -> DataFrame:
    """Build the headline rows. Each code is unpivoted into a code row and a group row to rank both in one pass."""
    unpivot_expr = f"stack(2, 'top_group', {major_group('code')}, 'top_code', code) AS (insight, code)"
    unpivoted_df = codes_df.selectExpr(
        unpivot_expr, "view_rows", "wage_rows", _WAGE_COLUMN
    ).filter("code IS NOT NULL")
    mean_wages_df = _aggregate_codes(unpivoted_df, "insight", "code")
    ranked_df = top_n_per_group(
        mean_wages_df,
        ["insight"],
        _wage_desc_order("code"),
        HEADLINE_CODE_COUNT,
        "place",
    )
    top_n_df = ranked_df.groupBy("insight").agg(
        F.expr(f"sort_array(collect_list((place, code, {_WAGE_COLUMN}))) AS top")
    )
    subject_expr = "if(insight = 'top_code', 'occupation code', 'major group')"
    wage_phrase_expr = (
        "coalesce('at ' || wage_text || ' a year', 'though no wage is published')"
    )
    headlines_df = top_n_df.selectExpr(
        "insight",
        "top[0].code AS code",
        f"{dollars(f'top[0].{_WAGE_COLUMN}')} AS wage_text",
        "if(insight = 'top_code', array_join(top.code, ', '), NULL) AS top_codes",
    ).selectExpr(
        "*",
        f"format_string('The best-paid %s is %s, %s.', {subject_expr}, code, {wage_phrase_expr}) AS message",
    )
    return union_all(
        [
            headlines_df,
            codes_df.sparkSession.sql(
                f"SELECT 'caveat' AS insight, {literal(CAVEAT)} AS message"
            ),
        ]
    )


def wage_insights(
    spark: SparkSession,
    source: Source,
    state: str = DEFAULT_STATE,
    scale: str | None = IMPORTANCE_SCALE,
) -> DataFrame:
    """Return the report's headlines: the best-paid major group, the best-paid codes and the inherited-wage caveat."""
    return _build_headlines(_summarise_codes_in_state(spark, source, state, scale))


def major_group_wages_by_state(
    spark: SparkSession, source: Source, scale: str | None = IMPORTANCE_SCALE
) -> DataFrame:
    """Compute `wage_by_major_group` for every state in one pass."""
    child_counts_df = _count_skill_rows_per_code(spark, source, scale)
    parent_counts_df = child_counts_df.groupBy("occ_code").agg(
        F.expr("sum(view_rows) AS view_rows")
    )
    codes_df = _with_parent_wages(
        parent_counts_df, _average_state_wages(spark, source, "prim_state IS NOT NULL")
    )
    return _aggregate_by_major_group(
        codes_df.withColumnRenamed("occ_code", "code"), "prim_state"
    )


def top_codes_by_state(
    spark: SparkSession,
    source: Source,
    scale: str | None = IMPORTANCE_SCALE,
    count: int = TOP_CODE_COUNT,
) -> DataFrame:
    """Compute `top_codes_by_wage` for every state in one pass.

    Siblings tie on wage, so only a parent's first `count` children can qualify. The rest are pruned before the join.
    """
    candidates_df = top_n_per_group(
        _count_skill_rows_per_code(spark, source, scale),
        ["occ_code"],
        ["code"],
        count,
        "sibling_no",
    )
    codes_df = _with_parent_wages(
        candidates_df, _average_state_wages(spark, source, "prim_state IS NOT NULL")
    )
    top_codes_df = top_n_per_group(
        codes_df, ["prim_state"], _wage_desc_order("code"), count, "wage_rank"
    )
    return top_codes_df.selectExpr(
        "prim_state", "wage_rank", "code AS onet_soc_code", _WAGE_COLUMN
    )


class Report(NamedTuple):
    """Analysis results for one view. `summary` combines the groups, the top codes and the view's total in one table."""

    detail: DataFrame
    major_groups: DataFrame
    top_codes: DataFrame
    headlines: DataFrame
    summary: DataFrame


def analyse_view(spark: SparkSession, view_name: str) -> Report:
    """Analyse any view or table that has a child code and an annual wage. Raise `EmptyTableError` if it is empty.

    The wage column is `a_mean`, falling back to `oews_a_mean`; non-numeric values become null. The code column is
    `soc_code`, falling back to `onet_soc_code`. The view is materialised once, so all sections use the same snapshot.
    """
    view_df = spark.table(view_name)
    wage_column = resolve_column_name(view_df, ["a_mean", "oews_a_mean"])
    code_column = resolve_column_name(view_df, ["soc_code", "onet_soc_code"])
    detail_df = stage(coerce_numeric(view_df, [wage_column])).withColumn(
        "soc_major_group", F.expr(major_group(code_column))
    )
    codes_df = stage(
        detail_df.groupBy(F.col(code_column).alias("code")).agg(
            F.expr("count(*) AS view_rows"),
            F.count(wage_column).alias("wage_rows"),
            F.avg(wage_column).alias(_WAGE_COLUMN),
        )
    )
    if codes_df.isEmpty():
        raise EmptyTableError(f"The view {view_name} has no rows to report on.")

    major_groups_df = _rank_major_groups(codes_df)
    top_codes_df = _select_top_codes(codes_df, TOP_CODE_COUNT)
    sections = {
        "major_group": major_groups_df.withColumnRenamed("soc_major_group", "code"),
        "top10": top_codes_df,
        "detail": _aggregate_codes(codes_df),
    }
    row_no = F.row_number().over(
        Window.partitionBy("section").orderBy(*_wage_desc_order("code"))
    )
    summary_df = union_all(
        df.withColumn("section", F.lit(section)) for section, df in sections.items()
    )
    return Report(
        detail=detail_df,
        major_groups=major_groups_df,
        top_codes=top_codes_df.selectExpr(
            f"code AS {code_column}", "view_rows", _WAGE_COLUMN
        ),
        headlines=_build_headlines(codes_df),
        summary=summary_df.select(
            "section", row_no.alias("row_no"), "code", "view_rows", _WAGE_COLUMN
        ),
    )


def export_report(report: Report, warehouse: Warehouse) -> None:
    """Overwrite the report's three CSV exports. The two rankings are each written as a single sorted file."""
    exports = {
        "detail": report.detail,
        "wage_by_major_group": report.major_groups.drop("view_rows"),
        "top_codes_by_wage": report.top_codes.drop("view_rows"),
    }
    write_actions = (
        partial(write_export, df, warehouse.export_folder("reports", name))
        for name, df in exports.items()
    )
    run_concurrently(warehouse.spark, *write_actions)


def report_bundle(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    state: str | None = DEFAULT_STATE,
    scale: str | None = IMPORTANCE_SCALE,
    view_name: str | None = None,
) -> DataFrame:
    """Analyse a view of skills and wages, export its rows and both rankings as CSV, and summarise the exports.

    `view_name` is the catalog name of an existing view, which is not modified. If omitted, the view
    `curated.skills_with_parent_wage` is defined over the source for `state` and `scale`.
    """
    target_warehouse = warehouse or Warehouse.scratch(spark)
    if view_name is None:
        query = parent_wages_query(*relations(spark, source, warehouse), state, scale)
        view_name = target_warehouse.define_view(
            "curated", "skills_with_parent_wage", query
        )
    report = analyse_view(spark, view_name)
    export_report(report, target_warehouse)
    return report.summary

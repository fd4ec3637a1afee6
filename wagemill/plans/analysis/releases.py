"""Compare wage estimates with the next annual release.

Between releases, codes can be renamed, split, merged or reused for a different occupation. Measures are
therefore compared by *occupation*: a connected component of old and new codes in the crosswalk graph.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.codes import is_parent_code
from wagemill.functions.measures import weighted_mean
from wagemill.operators.components import connected_components
from wagemill.operators.joins import lookup_join, union_all
from wagemill.plans.conditions import HAS_EMPLOYMENT_AND_WAGE
from wagemill.schemas import NEXT_RELEASE_YEAR, RELEASE_COLUMNS
from wagemill.sources.inputs import Source, clean_sheet, read_cleaned, read_input
from wagemill.storage.scratch import stage

RELEASES = ("old", "new")


def read_raw_releases(
    spark: SparkSession, source: Source, year: int
) -> dict[str, DataFrame]:
    """Read the shared columns of the raw `old` and `new` releases, filtering the new release to `year`."""
    new_release = read_input(spark, source, "next_wage_estimates").filter(
        F.col("release_year") == year
    )
    return {
        "old": read_input(spark, source, "wage_estimates", RELEASE_COLUMNS),
        "new": new_release.select(*RELEASE_COLUMNS),
    }


def _read_detailed_rows(spark: SparkSession, source: Source, year: int) -> DataFrame:
    releases = read_raw_releases(spark, source, year).items()
    estimates = union_all(
        clean_sheet(df).withColumn("release", F.lit(release))
        for release, df in releases
    )
    return estimates.filter(f"o_group = 'detailed' AND {is_parent_code('occ_code')}")


def _with_occupation(
    spark: SparkSession, source: Source, totals: DataFrame
) -> DataFrame:
    """Add an `occupation` ID based on `release` and `occ_code`. Old codes not in the crosswalk map to themselves."""
    totals = stage(totals).selectExpr("*", "release || occ_code AS node")
    crosswalk = read_cleaned(spark, source, "code_crosswalk", ["old_code", "new_code"])
    crosswalk = crosswalk.filter(
        f"{is_parent_code('old_code')} AND {is_parent_code('new_code')}"
    )
    old_codes = (
        totals.filter("release = 'old'").selectExpr("occ_code AS old_code").distinct()
    )
    unchanged = old_codes.join(crosswalk, "old_code", "left_anti").selectExpr(
        "old_code", "old_code AS new_code"
    )
    edges = crosswalk.unionByName(unchanged).selectExpr(
        "'old' || old_code AS src", "'new' || new_code AS dst"
    )
    with_components = lookup_join(totals, connected_components(edges), ["node"], "left")
    return with_components.selectExpr("*", "coalesce(component, node) AS occupation")


def _release_value_sql(release: str, value: str) -> str:
    return f"if(release = '{release}', {value}, NULL)"


def wage_change_between_releases(
    spark: SparkSession, source: Source, year: int = NEXT_RELEASE_YEAR
) -> DataFrame:
    """Compare each occupation's employment and wages between two annual releases, accounting for code changes.

    Wages use the same weighting as the views, so the denominator includes employment with suppressed wages.
    """
    sum_exprs = (
        "sum(tot_emp) AS emp",
        "sum(a_mean * tot_emp) AS a_pay",
        "sum(h_mean * tot_emp) AS h_pay",
    )
    code_totals = (
        _read_detailed_rows(spark, source, year)
        .groupBy("release", "occ_code")
        .agg(*map(F.expr, sum_exprs))
    )

    def build_agg_exprs(release: str) -> list[str]:
        emp, a_pay, h_pay = (
            f"sum({_release_value_sql(release, measure)})"
            for measure in ("emp", "a_pay", "h_pay")
        )
        return [
            f"array_join(sort_array(collect_list({_release_value_sql(release, 'occ_code')})), ',') AS {release}_codes",
            f"{emp} AS {release}_emp",
            f"try_divide({a_pay}, {emp}) AS {release}_a_wage",
            f"try_divide({h_pay}, {emp}) AS {release}_h_wage",
        ]

    def build_comparison_exprs(measure: str) -> list[str]:
        return [
            f"old_{measure}",
            f"new_{measure}",
            f"try_divide(new_{measure}, old_{measure}) AS {measure}_ratio",
        ]

    by_occupation = _with_occupation(spark, source, code_totals).groupBy("occupation")
    return by_occupation.agg(
        *map(F.expr, build_agg_exprs("old") + build_agg_exprs("new"))
    ).selectExpr(
        "old_codes",
        "new_codes",
        *build_comparison_exprs("emp"),
        *build_comparison_exprs("a_wage"),
        *build_comparison_exprs("h_wage"),
    )


def wage_growth_by_state(
    spark: SparkSession, source: Source, year: int = NEXT_RELEASE_YEAR
) -> DataFrame:
    """Decompose each state's wage growth into within-occupation growth and change in the occupation mix.

    `pay_factor` is the growth with the old mix held constant, and `mix_factor` is the residual. Only occupations
    with employment and a wage in the state in both releases are included.
    """
    paid_emp = (
        f"if({HAS_EMPLOYMENT_AND_WAGE} AND prim_state IS NOT NULL, tot_emp, NULL)"
    )
    state_code_totals = (
        _read_detailed_rows(spark, source, year)
        .groupBy("release", "occ_code", "prim_state")
        .agg(
            F.expr(f"sum({paid_emp}) AS emp"),
            F.expr(f"sum({paid_emp} * a_mean) AS payroll"),
        )
    )
    sum_exprs = (
        f"sum({_release_value_sql(release, measure)}) AS {release}_{measure}"
        for release in RELEASES
        for measure in ("emp", "payroll")
    )
    pivoted = (
        _with_occupation(spark, source, state_code_totals)
        .groupBy("prim_state", "occupation")
        .agg(*map(F.expr, sum_exprs))
    )
    state_wages = (
        pivoted.filter("old_emp > 0 AND new_emp > 0")
        .groupBy("prim_state")
        .agg(
            F.expr("count(*) AS occupations"),
            *(
                F.expr(f"sum({release}_payroll) / sum({release}_emp) AS {release}_wage")
                for release in RELEASES
            ),
            F.expr(
                f"{weighted_mean('(new_payroll / new_emp)', 'old_emp')} AS at_old_mix"
            ),
        )
    )
    return state_wages.selectExpr(
        "* EXCEPT (at_old_mix)",
        "try_divide(at_old_mix, old_wage) AS pay_factor",
        "try_divide(new_wage, at_old_mix) AS mix_factor",
    )

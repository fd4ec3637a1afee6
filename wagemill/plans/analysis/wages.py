"""Employment-weighted wages by occupation, state and major group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.codes import is_parent_code
from wagemill.functions.measures import total_weight, weighted_mean
from wagemill.operators.joins import lookup_join
from wagemill.plans.conditions import HAS_EMPLOYMENT_AND_WAGE, IS_DETAILED_ESTIMATE
from wagemill.sources.inputs import Source, read_cleaned
from wagemill.storage.scratch import stage


def compute_occupation_pay(spark: SparkSession, source: Source) -> DataFrame:
    """Compute `pay`, the employment-weighted mean annual wage, for each well-formed `occ_code`.

    Only rows with both employment and a wage are included. The code format limits the result to a million
    narrow rows, so it is safe to broadcast.
    """
    wages = read_cleaned(
        spark, source, "wage_estimates", ["occ_code", "tot_emp", "a_mean"]
    )
    valid_estimates = wages.filter(
        f"{HAS_EMPLOYMENT_AND_WAGE} AND {is_parent_code('occ_code')}"
    )
    return valid_estimates.groupBy("occ_code").agg(
        F.expr(f"{weighted_mean('a_mean', 'tot_emp')} AS pay")
    )


def read_detailed_estimates(
    spark: SparkSession, source: Source, *measures: str
) -> DataFrame:
    """Read the occupation code, state and given measures from the wage estimates, excluding summary rows."""
    wages = read_cleaned(
        spark,
        source,
        "wage_estimates",
        ["o_group", "occ_code", "prim_state", *measures],
    )
    return wages.filter(IS_DETAILED_ESTIMATE).drop("o_group")


def weighted_wage_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the downward bias from suppressed wages on each occupation's weighted mean in the published views."""
    wages = read_cleaned(
        spark, source, "wage_estimates", ["occ_code", "tot_emp", "a_mean"]
    )
    occupation_stats = (
        wages.filter("occ_code IS NOT NULL")
        .groupBy("occ_code")
        .agg(
            F.expr("sum(tot_emp) AS total_emp"),
            F.expr(
                f"{total_weight('a_mean', 'tot_emp', skip_missing=True)} AS covered_emp"
            ),
            F.expr(f"{weighted_mean('a_mean', 'tot_emp')} AS weighted_all"),
            F.expr(
                f"{weighted_mean('a_mean', 'tot_emp', skip_missing=True)} AS weighted_covered"
            ),
        )
    )
    return occupation_stats.selectExpr(
        "*", "try_divide(covered_emp, total_emp) AS coverage"
    )


def _aggregate_by_state_and_occupation(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Aggregate detailed estimates by state and occupation. `paid_emp` and `payroll` include only rows with a wage."""
    return (
        read_detailed_estimates(spark, source, "tot_emp", "a_mean")
        .groupBy("prim_state", "occ_code")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(tot_emp) AS tot_emp"),
            F.expr(f"sum(if({HAS_EMPLOYMENT_AND_WAGE}, tot_emp, NULL)) AS paid_emp"),
            F.expr(
                f"sum(if({HAS_EMPLOYMENT_AND_WAGE}, a_mean * tot_emp, NULL)) AS payroll"
            ),
        )
    )


def employment_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate employment and weighted wages by state and major group, with subtotals and a grand total."""
    state_code_totals = _aggregate_by_state_and_occupation(spark, source).selectExpr(
        "*", "substr(occ_code, 1, 2) AS soc_major_group"
    )
    totals = state_code_totals.cube("prim_state", "soc_major_group").agg(
        F.expr("array('state_group', 'state', 'group', 'all')[grouping_id()] AS grain"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("count(DISTINCT occ_code) AS occupations"),
        F.expr("sum(tot_emp) AS tot_emp"),
        F.expr("sum(payroll) / sum(paid_emp) AS weighted_a_mean"),
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def state_wage_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each state's mean wage with the expected wage for its occupation mix at all-state average wages."""
    benchmark_expr = "sum(payroll) OVER (PARTITION BY occ_code) / sum(paid_emp) OVER (PARTITION BY occ_code) AS benchmark"
    state_code_totals = (
        _aggregate_by_state_and_occupation(spark, source)
        .filter("paid_emp IS NOT NULL")
        .selectExpr("*", benchmark_expr)
    )
    state_wages = state_code_totals.groupBy("prim_state").agg(
        F.expr("count(*) AS occupations"),
        F.expr("sum(paid_emp) AS tot_emp"),
        F.expr("sum(payroll) / sum(paid_emp) AS actual_wage"),
        F.expr(f"{weighted_mean('benchmark', 'paid_emp')} AS expected_wage"),
    )
    return state_wages.selectExpr(
        "*", "try_divide(actual_wage, expected_wage) AS wage_index"
    )


def location_quotients(spark: SparkSession, source: Source) -> DataFrame:
    """Compute location quotients: each occupation's share of state employment divided by its overall share."""
    valid_estimates = read_detailed_estimates(spark, source, "tot_emp").filter(
        "tot_emp > 0"
    )
    state_code_totals = stage(
        valid_estimates.groupBy("prim_state", "occ_code").agg(
            F.expr("sum(tot_emp) AS tot_emp")
        )
    )
    state_totals = state_code_totals.groupBy("prim_state").agg(
        F.expr("sum(tot_emp) AS state_emp")
    )
    state_totals = state_totals.withColumn(
        "all_emp", state_code_totals.selectExpr("sum(tot_emp)").scalar()
    )
    return lookup_join(state_code_totals, state_totals, ["prim_state"]).selectExpr(
        *state_code_totals.columns,
        "tot_emp / state_emp AS state_share",
        "tot_emp / state_emp * all_emp / sum(tot_emp) OVER (PARTITION BY occ_code) AS location_quotient",
    )

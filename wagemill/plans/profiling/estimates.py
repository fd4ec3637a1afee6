"""Approximate profiling and sampling for tables that are too large to profile exactly on every run."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators import sketches
from wagemill.operators.sampling import stratified_sample
from wagemill.plans.profiling.profiles import read_raw_tables
from wagemill.schemas import ESTIMATE_KEY
from wagemill.sources.inputs import Source, read_cleaned


def approx_distinct_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct values in every raw column, typically to within 1%."""
    return sketches.estimate_distinct_counts(read_raw_tables(spark, source))


def approx_frequent_values(spark: SparkSession, source: Source) -> DataFrame:
    """Find the frequent values in each raw column, such as hot keys and markers for withheld data.

    Every value in at least 2% of the rows is reported, and none in fewer than 1%.
    """
    return sketches.estimate_frequent_values(read_raw_tables(spark, source))


def approx_wage_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate five percentiles of the annual mean wage in every state."""
    wages = read_cleaned(spark, source, "wage_estimates", ["prim_state", "a_mean"])
    estimates = sketches.estimate_percentiles(
        wages, "prim_state", "a_mean", [5, 25, 50, 75, 95]
    )
    return estimates.withColumnRenamed("estimate", "wage_estimate")


def stratified_wage_sample(
    spark: SparkSession, source: Source, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of wage rows, stratified by state, with sampling weights.

    Within a state, each occupation is sampled proportionally, to within one row.
    """
    value_columns = [*ESTIMATE_KEY, "tot_emp", "a_mean"]
    wages = read_cleaned(
        spark, source, "wage_estimates", ["prim_state", *value_columns]
    )
    sample = stratified_sample(wages, "prim_state", "occ_code", size, seed)
    return sample.selectExpr(
        "prim_state",
        "sample_no",
        "stratum_rows AS state_rows",
        "sample_weight",
        *value_columns
    )

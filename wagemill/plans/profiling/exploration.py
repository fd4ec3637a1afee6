"""Exploratory profiling of the raw tables, for investigating findings in the stored profile."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.operators.cleaning import clean
from wagemill.operators.column_profiles import (
    cell_counts,
    character_counts,
    extreme_values,
)
from wagemill.operators.correlation import cramers_v, pearson
from wagemill.plans.profiling.profiles import (
    TEXT_COLUMNS,
    count_measure_values,
    read_measure_tables,
    apply_per_table,
    read_raw_tables,
)
from wagemill.sources.inputs import Source

_CATEGORICAL_COLUMNS = (
    "prim_state",
    "naics",
    "o_group",
    "annual",
    "hourly",
    "element_id",
    "scale_id",
    "recommend_suppress",
    "not_relevant",
    "domain_source",
)


def profile_extreme_values(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """List the smallest and largest values of every measure to detect sentinel values and unit errors."""
    return extreme_values(count_measure_values(spark, source), count)


def profile_characters(spark: SparkSession, source: Source) -> DataFrame:
    """Count each character in the text columns to detect confusable dashes and invisible whitespace."""
    return character_counts(cell_counts(read_raw_tables(spark, source, TEXT_COLUMNS)))


def profile_missing_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the nullity correlation of every pair of measures within a raw table."""

    def compute_null_correlations(measures: DataFrame) -> DataFrame:
        null_indicators = measures.selectExpr(
            *(f"double({name} IS NULL) AS {name}" for name in measures.columns)
        )
        return pearson(null_indicators).drop("pair_count")

    return apply_per_table(
        compute_null_correlations, read_measure_tables(spark, source)
    )


def profile_associations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the association (Cramér's V) between the cleaned categorical columns of each raw table."""
    return apply_per_table(
        lambda df: cramers_v(clean(df)),
        read_raw_tables(spark, source, _CATEGORICAL_COLUMNS),
    )

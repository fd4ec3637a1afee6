"""Data drift checks that compare a new release with the previous one before it is used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.cells import cleaned, number
from wagemill.functions.quoting import literals
from wagemill.operators.column_profiles import (
    cell_counts,
    count_cells_where,
    with_cell_expressions,
)
from wagemill.operators.joins import union_all
from wagemill.operators.ordering import with_running_totals
from wagemill.plans.analysis.releases import RELEASES, read_raw_releases
from wagemill.schemas import NEXT_RELEASE_YEAR, WAGE_MEASURES
from wagemill.sources.inputs import Source
from wagemill.storage.scratch import stage

_IS_MEASURE = f"column_name IN ({literals(WAGE_MEASURES)})"


def release_drift(
    spark: SparkSession, source: Source, year: int = NEXT_RELEASE_YEAR
) -> DataFrame:
    """Measure drift in each column's null rate, distinct values and distribution from one wage release to the next.

    `distance` is exact and ranges from 0 to 1: the Kolmogorov-Smirnov distance for measures, and the total
    variation distance for text. For text, `values_gone` and `values_added` count values found in only one release.
    """
    parsed_counts = with_cell_expressions(
        cell_counts(read_raw_releases(spark, source, year)),
        text=f"if({_IS_MEASURE}, NULL, {cleaned('cell')})",
        value=f"if({_IS_MEASURE}, {number('cell')}, NULL)",
    )
    count_exprs = (
        F.expr(count_cells_where(f"table_name = '{release}'")).alias(release)
        for release in RELEASES
    )
    counts = stage(
        parsed_counts.groupBy("column_name", "text", "value").agg(*count_exprs)
    )
    is_null = "text IS NULL AND value IS NULL"
    column_stats = counts.groupBy("column_name").agg(
        *(
            F.expr(
                f"try_divide(sum(if({is_null}, {name}, 0)), sum({name})) AS {name}_null_share"
            )
            for name in RELEASES
        ),
        *(
            F.expr(f"sum(if({is_null}, 0, {name})) AS {name}_values")
            for name in RELEASES
        ),
        F.expr(
            f"if({_IS_MEASURE}, NULL, count_if(text IS NOT NULL AND new = 0)) AS values_gone"
        ),
        F.expr(
            f"if({_IS_MEASURE}, NULL, count_if(text IS NOT NULL AND old = 0)) AS values_added"
        ),
    )

    # A common denominator turns the differences in relative frequency into integers, so their sums are exact.
    diff_expr = "CAST(old AS decimal(16)) * new_values - CAST(new AS decimal(16)) * old_values AS gap"
    diffs = counts.join(F.broadcast(column_stats), "column_name").selectExpr(
        "column_name", "text", "value", diff_expr
    )
    cumulative_diffs = with_running_totals(
        diffs.filter("value IS NOT NULL"), ["column_name"], ["value"], "gap"
    )
    unnormalised_distances = union_all(
        [
            cumulative_diffs.groupBy("column_name").agg(
                F.expr("double(max(abs(weight_before))) AS span")
            ),
            diffs.filter("text IS NOT NULL")
            .groupBy("column_name")
            .agg(F.expr("double(sum(abs(gap))) / 2 AS span")),
        ]
    )
    return column_stats.join(
        F.broadcast(unnormalised_distances), "column_name", "left"
    ).selectExpr(
        "column_name",
        "old_null_share",
        "new_null_share",
        "try_divide(span, double(old_values) * new_values) AS distance",
        "values_gone",
        "values_added",
    )

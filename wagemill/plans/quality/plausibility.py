"""Range and consistency checks for values that are well-formed but implausible."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from wagemill.functions.cells import month
from wagemill.schemas import (
    ESTIMATE_KEY,
    IMPORTANCE_SCALE,
    LEVEL_SCALE,
    RATING_KEY,
    SKILL_MEASURES,
    WAGE_MEASURES,
)
from wagemill.sources.inputs import Source, clean_sheet, read_input

# Published annual wages are hourly wages multiplied by 52 weeks of 40 hours.
HOURS_PER_YEAR = 2080

# The minimum and maximum valid rating for each scale.
SCALE_RANGES = {IMPORTANCE_SCALE: (1, 5), LEVEL_SCALE: (0, 7)}

_PERCENTILES = ("pct10", "pct25", "median", "pct75", "pct90")


def _find_rule_violations(
    df: DataFrame, output_columns: Sequence[str], rules: Mapping[str, str]
) -> DataFrame:
    """Return one row per input row and matching violation condition, with the rule name in `fault`."""
    violation_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return df.selectExpr(
        *output_columns, f"explode(array({violation_exprs})) AS fault"
    ).filter("fault IS NOT NULL")


def _violates_monotonicity(columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true if any column is less than the nearest preceding non-null column."""
    return " OR ".join(
        f"{columns[i]} < coalesce({', '.join(reversed(columns[:i]))})"
        for i in range(1, len(columns))
    )


def check_wage_consistency(
    spark: SparkSession, source: Source, tolerance: float = 0.01
) -> DataFrame:
    """Flag wage rows with a negative measure, decreasing percentiles, or inconsistent annual and hourly means."""
    wages = read_input(
        spark, source, "wage_estimates", [*ESTIMATE_KEY, "prim_state", *WAGE_MEASURES]
    )
    rules = {
        "negative_figure": f"least({', '.join(WAGE_MEASURES)}) < 0",
        "annual_percentiles_fall": _violates_monotonicity(
            [f"a_{name}" for name in _PERCENTILES]
        ),
        "hourly_percentiles_fall": _violates_monotonicity(
            [f"h_{name}" for name in _PERCENTILES]
        ),
        "means_disagree": f"abs(a_mean - {HOURS_PER_YEAR} * h_mean) > {float(tolerance)}D * abs(a_mean)",
    }
    return _find_rule_violations(
        clean_sheet(wages), [*ESTIMATE_KEY, "prim_state", "a_mean", "h_mean"], rules
    )


def check_rating_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Flag skill ratings that are outside their scale range or confidence interval, or have an unparseable date."""
    ratings = read_input(
        spark, source, "skill_ratings", [*RATING_KEY, *SKILL_MEASURES, "rating_date"]
    )
    rules = {
        "off_scale": " OR ".join(
            f"scale_id = '{scale}' AND (data_value < {low} OR data_value > {high})"
            for scale, (low, high) in SCALE_RANGES.items()
        ),
        "outside_bounds": _violates_monotonicity(
            ["lower_ci_bound", "data_value", "upper_ci_bound"]
        ),
        "bad_date": f"rating_date IS NOT NULL AND {month('rating_date')} IS NULL",
    }
    return _find_rule_violations(
        clean_sheet(ratings), [*RATING_KEY, "data_value", "rating_date"], rules
    )

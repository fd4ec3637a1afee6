"""Models of wages as the product of an occupation effect and a state effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.operators.effects import (
    fit_level_effects,
    approx_median_by_key,
    fit_robust_level_effects,
)
from wagemill.operators.joins import lookup_join
from wagemill.operators.sampling import build_holdout_condition
from wagemill.plans.analysis.wages import read_detailed_estimates
from wagemill.schemas import DEFAULT_STATE
from wagemill.sources.inputs import Source
from wagemill.storage.scratch import stage

# Fraction of the labelled data held out from training to evaluate a model.
TEST_FRACTION = 0.2


def state_wage_effects(
    spark: SparkSession, source: Source, state: str = DEFAULT_STATE
) -> DataFrame:
    """Estimate each state's wage factor relative to `state`, controlling for occupation.

    Log wages are fitted by least squares as an occupation effect plus a state effect, so a state's mix of
    occupations does not bias its factor. The factor is null if no shared occupations connect the two states.
    """
    wages = read_detailed_estimates(spark, source, "a_mean").filter("a_mean > 0")
    # The code format limits the number of distinct occupations to one million.
    log_wage_totals = wages.groupBy(
        F.expr("int(replace(occ_code, '-')) AS unit"), F.expr("prim_state AS level")
    ).agg(F.expr("count(*) AS n"), F.expr("sum(ln(a_mean)) AS total"))
    effects = fit_level_effects(log_wage_totals, anchor=state.strip().lower())
    return effects.selectExpr(
        "level AS prim_state", "n AS row_count", "exp(effect) AS wage_factor"
    )


def impute_withheld_wages(
    spark: SparkSession, source: Source, seed: int = 0
) -> DataFrame:
    """Predict the annual wage for every occupation-state pair in the data, whether published or withheld.

    Log wages are fitted as an occupation effect plus a state effect, using medians for robustness to errors
    in the published values. The model is trained on 80% of the published wages; `is_test` marks the holdout
    set. An occupation unseen in training falls back to its major group's median, then to the global median.
    """
    key_columns = ["occ_code", "prim_state"]
    observed_wage = F.expr("avg(if(a_mean > 0, a_mean, NULL)) AS observed_wage")
    wages = stage(
        read_detailed_estimates(spark, source, "a_mean")
        .groupBy(*key_columns)
        .agg(observed_wage)
    )
    is_published = F.expr("observed_wage IS NOT NULL")
    wages = wages.withColumn(
        "is_test",
        is_published
        & build_holdout_condition(
            wages.filter(is_published), key_columns, TEST_FRACTION, seed
        ),
    )
    wages = wages.selectExpr(
        "*",
        "occ_code AS unit",
        "prim_state AS level",
        "substr(occ_code, 1, 2) AS major",
    )

    train_df = wages.filter(is_published & ~F.col("is_test")).withColumn(
        "value", F.ln("observed_wage")
    )
    global_median = train_df.selectExpr(
        "coalesce(percentile_approx(value, 0.5D), 0)"
    ).first()[0]
    effects = fit_robust_level_effects(train_df)
    train_with_effects = lookup_join(train_df, effects, ["level"], "left")
    wages = lookup_join(wages, effects, ["level"], "left")
    for group in ("unit", "major"):
        wages = lookup_join(
            wages,
            approx_median_by_key(
                train_with_effects, group, "value - effect", f"{group}_level"
            ),
            [group],
            "left",
        )
    log_wage = F.coalesce("unit_level", "major_level", F.lit(global_median)) + F.expr(
        "coalesce(effect, 0)"
    )
    clipped_log_wage = F.least(F.greatest(log_wage, F.lit(-700.0)), F.lit(700.0))
    return wages.select(
        *key_columns,
        "observed_wage",
        "is_test",
        F.exp(clipped_log_wage).alias("predicted_wage"),
    )

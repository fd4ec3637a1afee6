"""Skill importance by occupation and state, and its relationship to wages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.cells import month
from wagemill.functions.codes import is_child_code, parent_code
from wagemill.functions.measures import weighted_mean
from wagemill.operators.ordering import top_n_per_group
from wagemill.plans.analysis.wages import compute_occupation_pay
from wagemill.plans.conditions import all_not_null, equals_if_given
from wagemill.schemas import IMPORTANCE_SCALE, LEVEL_SCALE, RATING_KEY
from wagemill.sources.inputs import Source, read_cleaned


def read_skill_importance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean `importance` per well-formed child code and skill, with the parent code as `occ_code`."""
    ratings = read_cleaned(
        spark, source, "skill_ratings", [*RATING_KEY, "data_value"]
    ).filter(
        f"{equals_if_given('scale_id', IMPORTANCE_SCALE)} AND {is_child_code('onet_soc_code')}"
    )
    mean_ratings = ratings.groupBy("onet_soc_code", "element_id").agg(
        F.expr("avg(data_value) AS importance")
    )
    valid_ratings = mean_ratings.filter(all_not_null("element_id", "importance"))
    return valid_ratings.selectExpr("*", f"{parent_code('onet_soc_code')} AS occ_code")


def current_skill_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the latest importance and level ratings into one row per occupation and skill.

    Ratings without a valid month sort as oldest. Ties within a month resolve to the highest rating.
    """
    ratings = read_cleaned(
        spark, source, "skill_ratings", [*RATING_KEY, "data_value", "rating_date"]
    )
    valid_ratings = ratings.filter(all_not_null(*RATING_KEY, "data_value")).filter(
        F.col("scale_id").isin(IMPORTANCE_SCALE, LEVEL_SCALE)
    )
    dated_ratings = valid_ratings.selectExpr(
        *RATING_KEY, f"struct({month('rating_date')} AS month, data_value) AS rating"
    )
    latest_ratings = dated_ratings.groupBy("onet_soc_code", "element_id").agg(
        F.expr(
            f"max(if({equals_if_given('scale_id', IMPORTANCE_SCALE)}, rating, NULL)) AS importance"
        ),
        F.expr(
            f"max(if({equals_if_given('scale_id', LEVEL_SCALE)}, rating, NULL)) AS level"
        ),
    )
    return latest_ratings.selectExpr(
        "onet_soc_code",
        "element_id",
        "importance.data_value AS importance",
        "importance.month AS importance_month",
        "level.data_value AS skill_level",
        "level.month AS level_month",
    )


def top_skills_by_major_group(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Return the top skills by mean importance in each major occupation group, weighting child codes equally."""
    major_group_col = F.expr("substr(onet_soc_code, 1, 2) AS soc_major_group")
    skills = (
        read_skill_importance(spark, source)
        .groupBy(major_group_col, "element_id")
        .agg(
            F.expr("count(*) AS code_count"),
            F.expr("avg(importance) AS mean_importance"),
        )
    )
    order_by = [F.desc(F.round("mean_importance", 6)), "element_id"]
    top_skills = top_n_per_group(
        skills, ["soc_major_group"], order_by, count, "skill_rank"
    )
    return top_skills.select(
        "soc_major_group", "skill_rank", "element_id", "code_count", "mean_importance"
    )


def _has_variance(column: str) -> str:
    """Build a SQL predicate that checks whether a group's values vary beyond the rounding error from averaging."""
    return f"max({column}) - min({column}) > 1e-12 * max(abs({column}))"


def skill_wage_premium(spark: SparkSession, source: Source) -> DataFrame:
    """Regress pay on each skill's importance across child codes, returning the slope and correlation."""
    skills_with_pay = read_skill_importance(spark, source).join(
        F.broadcast(compute_occupation_pay(spark, source)), "occ_code"
    )
    correlation = "try_divide(covar_pop(pay, importance), stddev_pop(pay) * stddev_pop(importance))"
    return skills_with_pay.groupBy("element_id").agg(
        F.expr("count(*) AS code_count"),
        F.expr(
            f"if({_has_variance('importance')}, regr_slope(pay, importance), NULL) AS wage_per_point"
        ),
        F.expr(
            f"if({_has_variance('importance')} AND {_has_variance('pay')}, {correlation}, NULL) AS correlation"
        ),
    )


def state_skill_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Compute employment-weighted skill importance for each state.

    Both sides are aggregated by parent code before the join to avoid fan-out: each parent contributes one row
    per state and skill, regardless of how many estimates and child codes it has.
    """
    parent_skills = (
        read_skill_importance(spark, source)
        .groupBy("occ_code", "element_id")
        .agg(F.expr("avg(importance) AS need"))
    )
    wages = read_cleaned(
        spark, source, "wage_estimates", ["occ_code", "prim_state", "tot_emp"]
    )
    valid_estimates = wages.filter("tot_emp > 0 AND prim_state IS NOT NULL")
    employment = valid_estimates.groupBy("occ_code", "prim_state").agg(
        F.expr("sum(tot_emp) AS jobs")
    )
    return (
        employment.join(parent_skills, "occ_code")
        .groupBy("prim_state", "element_id")
        .agg(
            F.expr("count(*) AS occupations"),
            F.expr("sum(jobs) AS tot_emp"),
            F.expr(f"{weighted_mean('need', 'jobs')} AS weighted_importance"),
        )
    )

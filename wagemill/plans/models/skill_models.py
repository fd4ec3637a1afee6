"""Models that represent occupations as skill feature vectors.

An occupation's profile holds its importance rating for every skill. Missing ratings are imputed with the
skill's mean over the occupations that have a rating.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.codes import parent_code
from wagemill.operators import sparse
from wagemill.operators.sampling import build_holdout_condition
from wagemill.operators.vectors import gram_matrix, project_vectors, double_array_sql
from wagemill.plans.analysis.skills import read_skill_importance
from wagemill.plans.analysis.wages import compute_occupation_pay
from wagemill.plans.models.wage_models import TEST_FRACTION
from wagemill.session import run_concurrently
from wagemill.sources.inputs import Source
from wagemill.storage.scratch import stage

# Skills are strongly correlated, so the regression needs a small ridge penalty per training row to be stable.
_RIDGE_PENALTY = 0.025


def build_skill_profiles(spark: SparkSession, source: Source) -> sparse.SparsePoints:
    """Build a profile for every well-formed child code with an importance rating. Supports any number of skills."""
    ratings = read_skill_importance(spark, source).select(
        "onet_soc_code", "element_id", "importance"
    )
    return sparse.build_sparse_points(ratings.toDF("id", "dimension", "value"))


def similar_occupations(
    spark: SparkSession, source: Source, count: int = 5, recall: float = 0.98
) -> DataFrame:
    """Find each occupation's nearest neighbours by skill profile.

    Distances are exact. The search is approximate and is tuned automatically to the target `recall`, the
    fraction of true neighbours found.
    """
    return sparse.find_neighbours(
        build_skill_profiles(spark, source), count, recall
    ).selectExpr(
        "id AS onet_soc_code",
        "rank AS neighbour_rank",
        "neighbour AS neighbour_code",
        "distance",
    )


def cluster_occupations(
    spark: SparkSession, source: Source, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster occupations by skill profile using k-means, regardless of their codes."""
    profiles = build_skill_profiles(spark, source)
    clustered = profiles.points.selectExpr("id", "size(entries) AS skills_rated").join(
        sparse.fit_kmeans(profiles, clusters, seed), "id"
    )
    return clustered.withColumnRenamed("id", "onet_soc_code")


def skill_components(spark: SparkSession, source: Source, count: int = 3) -> DataFrame:
    """Run PCA on the skill profiles and return each skill's loadings on the leading components.

    Each component's sign is chosen so that its largest-magnitude loading is positive. Zero-variance components are dropped.
    """
    axes, variance_ratios = sparse.compute_principal_axes(
        build_skill_profiles(spark, source), count
    )
    loadings = axes.selectExpr(
        "dimension",
        f"posexplode(slice(vector, 1, {len(variance_ratios)})) AS (axis, loading)",
    )
    signs = loadings.groupBy("axis").agg(
        F.expr("sign(min_by(loading, (-round(abs(loading), 12), dimension))) AS sign")
    )
    return loadings.join(F.broadcast(signs), "axis").selectExpr(
        "axis + 1 AS component_no",
        "dimension AS element_id",
        "sign * loading AS loading",
        f"{double_array_sql(variance_ratios)}[axis] AS variance_share",
    )


def _fit_ridge_regression(train_df: DataFrame, num_features: int) -> np.ndarray:
    """Fit ridge weights for `label`. The last element of `vector` must be a constant 1 for the unpenalised intercept."""
    gram = gram_matrix(
        train_df.selectExpr("array_append(vector, label) AS vector"), num_features + 1
    )
    penalty = np.append(np.full(num_features - 1, _RIDGE_PENALTY * gram[-2, -2]), 0)
    normal_matrix = gram[:-1, :-1] + np.diag(penalty)
    scale = np.sqrt(normal_matrix.diagonal()).clip(1e-9)[:, None]
    return (
        np.linalg.lstsq(normal_matrix / scale / scale.T, gram[:-1, -1:] / scale)[0]
        / scale
    )


def predict_wage_from_skills(
    spark: SparkSession, source: Source, seed: int = 0
) -> DataFrame:
    """Predict a wage for each child code from its skill profile.

    A ridge regression of log pay is trained on the children of 80% of the parent codes with known pay;
    `is_test` marks the holdout set. Siblings share a label, so they are always in the same split. Predictions
    are clipped to the range of pay in the training set.
    """
    profiles, pay = run_concurrently(
        spark,
        lambda: build_skill_profiles(spark, source),
        lambda: stage(compute_occupation_pay(spark, source)),
    )
    children = profiles.points.selectExpr("*", f"{parent_code('id')} AS occ_code")
    is_held_out = build_holdout_condition(
        pay.join(children.select("occ_code").distinct(), "occ_code"),
        ["occ_code"],
        TEST_FRACTION,
        seed,
    )
    is_test = F.col("pay").isNotNull() & is_held_out
    children = children.join(F.broadcast(pay), "occ_code", "left").withColumns(
        {
            "is_test": is_test,
            "vector": F.array_append("vector", 1.0),
            "label": F.ln("pay"),
        }
    )
    train_df = children.filter("label < double('inf') AND NOT is_test")
    min_label, max_label = train_df.selectExpr(
        "coalesce(min(label), 0)", "coalesce(max(label), 0)"
    ).first()
    predictions = project_vectors(
        children, _fit_ridge_regression(train_df, profiles.width + 1)
    )
    clipped_log_pay = F.least(
        F.greatest(F.col("vector")[0], F.lit(min_label)), F.lit(max_label)
    )
    return predictions.withColumn("predicted_pay", F.exp(clipped_log_pay)).selectExpr(
        "id AS onet_soc_code", "pay AS parent_pay", "is_test", "predicted_pay"
    )

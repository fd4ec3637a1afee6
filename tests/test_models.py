"""Tests of the models against exact NumPy results, or against simple baselines on held-out rows."""

import numpy as np
import pandas as pd
import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, as_sorted_tuples
from tests.support.tables import read_table, write_tables
from wagemill.operators.clustering import kmeans
from wagemill.operators.neighbours import find_nearest_neighbours
from wagemill.plans.models import skill_models, wage_models


@pytest.fixture(scope="module")
def strays(medium, tmp_path_factory):
    """Extend the medium dataset with 5,000 sparse skills (two ratings each) and 5,000 single-row states."""
    rng = np.random.default_rng(8)
    codes = plain.build_skill_profiles(medium).index
    wages = (
        detailed_wages(medium)
        .query("a_mean > 0")
        .sample(5000, replace=True, random_state=8)
        .astype(str)
    )
    wages["prim_state"] = [f"stray {i}" for i in range(5000)]
    ratings = [
        {
            "onet_soc_code": code,
            "element_id": f"stray {i}",
            "scale_id": "im",
            "data_value": str(rng.uniform(2, 4)),
        }
        for i in range(5000)
        for code in rng.choice(codes, 2)
    ]
    return write_tables(
        tmp_path_factory.mktemp("strays"),
        wage_estimates=read_table(medium, "wage_estimates") + wages.to_dict("records"),
        skill_ratings=read_table(medium, "skill_ratings") + ratings,
    )


def detailed_wages(source):
    wages = plain.read_cleaned_frame(
        source, "wage_estimates", ["occ_code", "prim_state", "o_group", "a_mean"]
    )
    wages = wages.dropna(subset=["occ_code", "prim_state"])
    return wages[
        (wages.o_group == "detailed")
        & wages.occ_code.str.fullmatch(plain.PARENT_CODE_PATTERN)
    ]


def test_state_effects_match_dense_least_squares_fit(spark, source):
    wages = detailed_wages(source).query("a_mean > 0")
    design = pd.get_dummies(
        wages[["prim_state", "occ_code"]], prefix="", prefix_sep="", dtype=float
    ).drop(columns="md")
    effects = dict(
        zip(design.columns, np.linalg.lstsq(design, np.log(wages.a_mean))[0]), md=0
    )
    expected = [
        {"prim_state": state, "row_count": count, "wage_factor": np.exp(effects[state])}
        for state, count in wages.prim_state.value_counts().items()
    ]
    assert_same_rows(wage_models.state_wage_effects(spark, source), expected)


def test_state_effects_are_transitive_across_shared_occupations(spark, tmp_path):
    observations = [
        (1, "md", 100),
        (1, "va", 200),
        (2, "va", 50),
        (2, "dc", 150),
        (3, "pa", 10),
        (3, "ny", 20),
    ]
    wages = [
        {
            "occ_code": f"11-000{code_suffix}",
            "prim_state": state,
            "a_mean": str(wage),
            "o_group": "detailed",
        }
        for code_suffix, state, wage in observations
    ]
    source = write_tables(tmp_path, wage_estimates=wages)
    factors = dict(
        as_sorted_tuples(
            wage_models.state_wage_effects(spark, source), "prim_state", "wage_factor"
        )
    )
    assert factors == pytest.approx({"md": 1, "va": 2, "dc": 6, "pa": None, "ny": None})
    assert set(
        as_sorted_tuples(
            wage_models.state_wage_effects(spark, source, state="zz"), "wage_factor"
        )
    ) == {(None,)}


@pytest.mark.parametrize("tables", ["small", "medium", "strays"])
def test_imputation_outperforms_occupation_mean_baseline(spark, request, tables):
    source = request.getfixturevalue(tables)
    actual = (
        wage_models.impute_withheld_wages(spark, source)
        .toPandas()
        .sort_values(["occ_code", "prim_state"])
    )
    wages = detailed_wages(source)
    observed = (
        wages.a_mean.where(wages.a_mean > 0)
        .groupby([wages.occ_code, wages.prim_state])
        .mean()
    )
    np.testing.assert_allclose(actual.observed_wage, observed)
    assert actual.predicted_wage.between(1, 1e7).all()

    actual["log"] = np.log(actual.observed_wage)
    test = actual[actual.is_test]
    train = actual[~actual.is_test]
    assert len(test) / actual.log.count() == pytest.approx(0.2, abs=0.02)
    baseline = test.occ_code.map(train.groupby("occ_code").log.mean()).fillna(
        train.log.mean()
    )
    assert (np.log(test.predicted_wage) - test.log).abs().median() < (
        baseline - test.log
    ).abs().median()


def test_imputation_has_no_test_set_leakage(spark, odd, tmp_path):
    original_df = wage_models.impute_withheld_wages(spark, odd).drop("observed_wage")
    test_keys = set(
        as_sorted_tuples(original_df.where("is_test"), "occ_code", "prim_state")
    )
    wages = [
        (
            {**row, "a_mean": "1"}
            if (plain.text(row["occ_code"]), plain.text(row["prim_state"])) in test_keys
            else row
        )
        for row in read_table(odd, "wage_estimates")
    ]
    altered_df = wage_models.impute_withheld_wages(
        spark, write_tables(tmp_path, wage_estimates=wages)
    )
    assert_same_rows(altered_df.drop("observed_wage"), original_df)


@pytest.mark.parametrize("tables", ["medium", "strays"])
def test_skill_wage_model_outperforms_median_baseline(spark, request, tables):
    source = request.getfixturevalue(tables)
    actual = (
        skill_models.predict_wage_from_skills(spark, source)
        .toPandas()
        .sort_values("onet_soc_code")
    )
    parent_codes = actual.onet_soc_code.str[:7]
    assert list(actual.onet_soc_code) == list(plain.build_skill_profiles(source).index)
    np.testing.assert_allclose(
        actual.parent_pay, parent_codes.map(plain.mean_wage_by_occupation(source))
    )
    assert actual.predicted_pay.between(1, 1e7).all()

    test_fractions = actual.dropna().groupby(parent_codes).is_test.mean()
    assert set(test_fractions) == {0, 1} and test_fractions.mean() == pytest.approx(
        0.2, abs=0.02
    )
    test = actual[actual.is_test]
    train = actual[~actual.is_test]
    baseline_error = np.log(test.parent_pay / train.parent_pay.median()).abs().median()
    assert (
        np.log(test.parent_pay / test.predicted_pay).abs().median()
        <= 0.85 * baseline_error
    )


def assert_nearest_neighbours(rows, points):
    """Check sorted (id, rank, neighbour, distance) `rows` against a brute-force search of `points`."""
    matrix = points.to_numpy()
    exact_distances = pd.DataFrame(
        [np.hypot.reduce(matrix - row, axis=1) for row in matrix],
        points.index,
        points.index,
    )
    k = min(5, len(points) - 1)
    assert [row[:2] for row in rows] == [
        (code, rank + 1) for code in points.index for rank in range(k)
    ]
    assert len(
        {(code, neighbour) for code, _, neighbour, _ in rows if code != neighbour}
    ) == len(rows)
    assert rows == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    assert [row[3] for row in rows] == pytest.approx(
        [exact_distances.at[code, neighbour] for code, _, neighbour, _ in rows]
    )
    kth_distance = dict(zip(points.index, np.sort(exact_distances.to_numpy())[:, k]))
    assert (
        np.mean(
            [distance <= kth_distance[code] + 1e-9 for code, _, _, distance in rows]
        )
        >= 0.95
    )


def test_similar_occupations(spark, source):
    assert_nearest_neighbours(
        as_sorted_tuples(skill_models.similar_occupations(spark, source)),
        plain.build_skill_profiles(source),
    )


def as_points(spark, matrix):
    points = pd.DataFrame(matrix, [f"p{i:04}" for i in range(len(matrix))])
    return points, spark.createDataFrame(
        zip(points.index, matrix.tolist()), "id string, vector array<double>"
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("different", "copies"), [(1200, 0), (500, 300), (1, 40), (3, 0)]
)
def test_nearest_neighbours_with_random_and_duplicate_points(spark, different, copies):
    matrix = np.random.default_rng(5).normal(size=(different, 12))
    points, df = as_points(spark, np.vstack([matrix, matrix[[0] * copies]]))
    neighbours_df = find_nearest_neighbours(df, 5, block_points=100)
    assert_nearest_neighbours(
        as_sorted_tuples(neighbours_df, "id", "rank", "neighbour", "distance"), points
    )


def assert_clusters_converged(assignments, points):
    centroids = points.groupby(assignments.cluster_no).mean()
    distances = np.hypot.reduce(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = np.hypot.reduce(
        points.to_numpy() - centroids.loc[assignments.cluster_no].to_numpy(), axis=1
    )
    np.testing.assert_allclose(assignments.distance, assigned_distances, atol=1e-9)
    assert (assignments.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert assignments.cluster_no.between(1, 8).all()


def best_kmeans_cost(matrix):
    rng, costs = np.random.default_rng(6), []
    for _ in range(100):
        centroids = rng.choice(matrix, 8, replace=False)
        for _ in range(15):
            sq_dists = ((matrix[:, None] - centroids) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    matrix[sq_dists.argmin(axis=1) == k].mean(axis=0)
                    for k in set(sq_dists.argmin(axis=1))
                ]
            )
        costs.append(sq_dists.min(axis=1).sum())
    return min(costs)


def test_clustering_cost_is_close_to_best_of_random_restarts(spark, source):
    points = plain.build_skill_profiles(source)
    assignments = (
        skill_models.cluster_occupations(spark, source)
        .toPandas()
        .set_index("onet_soc_code")
        .sort_index()
    )
    assert_clusters_converged(assignments, points)
    assert (assignments.distance**2).sum() <= 1.1 * best_kmeans_cost(points.to_numpy())


def test_kmeans_separates_outliers_from_dominant_cluster(spark):
    rng = np.random.default_rng(7)
    matrix = np.vstack(
        [rng.normal(size=(2000, 7)), np.zeros((1000, 7)), 1000 * np.eye(7)]
    )
    points, df = as_points(spark, matrix)
    assignments = kmeans(df, 8).toPandas().set_index("id").sort_index()
    assert_clusters_converged(assignments, points)
    assert sorted(assignments.cluster_no.value_counts()) == [1] * 7 + [3000]


def expected_principal_components(points):
    _, sigma, components = np.linalg.svd(points - points.mean(), full_matrices=False)
    return [
        dict(
            component_no=k + 1,
            element_id=skill,
            loading=loading,
            variance_share=sigma[k] ** 2 / (sigma**2).sum(),
        )
        for k in range(3)
        for skill, loading in zip(
            points.columns, components[k] * np.sign(max(components[k], key=abs))
        )
    ]


def test_principal_components_match_svd(spark, source):
    assert_same_rows(
        skill_models.skill_components(spark, source),
        expected_principal_components(plain.build_skill_profiles(source)),
    )


@pytest.mark.parametrize(
    ("profiles", "expected"),
    [
        ([(1, 2)], []),
        ([(0.1, 3.3)] * 3, []),
        ([(1, 4), (2, 3), (4, 1)], [(1, "a", 0.5**0.5, 1), (1, "b", -(0.5**0.5), 1)]),
    ],
)
def test_zero_variance_components_are_dropped(spark, tmp_path, profiles, expected):
    ratings = [
        {
            "onet_soc_code": f"11-0001.0{i}",
            "element_id": skill,
            "scale_id": "IM",
            "data_value": str(value),
        }
        for i, profile in enumerate(profiles)
        for skill, value in zip("ab", profile)
    ]
    actual = as_sorted_tuples(
        skill_models.skill_components(
            spark, write_tables(tmp_path, skill_ratings=ratings)
        )
    )
    assert actual == list(map(pytest.approx, expected))


def test_many_single_row_states_get_factors_without_affecting_other_states(
    spark, medium, strays
):
    effects_df = wage_models.state_wage_effects(spark, strays)
    assert (
        effects_df.where("prim_state LIKE 'stray%' AND wage_factor > 0").count() == 5000
    )
    assert_same_rows(
        effects_df.where("prim_state NOT LIKE 'stray%'"),
        wage_models.state_wage_effects(spark, medium),
    )


def test_many_sparse_skills_contribute_to_distances_and_loadings(spark, strays):
    points = plain.build_skill_profiles(strays)
    assert_nearest_neighbours(
        as_sorted_tuples(skill_models.similar_occupations(spark, strays)), points
    )
    assignments = skill_models.cluster_occupations(spark, strays).toPandas()
    assert_clusters_converged(
        assignments.set_index("onet_soc_code").sort_index(), points
    )
    expected = sorted(
        tuple(row.values()) for row in expected_principal_components(points)
    )
    assert as_sorted_tuples(skill_models.skill_components(spark, strays)) == [
        pytest.approx(row, abs=1e-6) for row in expected
    ]


def test_skill_models_handle_rating_that_overflows_when_squared(spark, small, tmp_path):
    ratings = read_table(small, "skill_ratings")
    code, skill = (labels[0] for labels in plain.build_skill_profiles(small).axes)
    ratings.append(
        {
            "onet_soc_code": code,
            "element_id": skill,
            "scale_id": "im",
            "data_value": "1e200",
        }
    )
    source = write_tables(tmp_path, skill_ratings=ratings)
    points = plain.build_skill_profiles(source)
    assert_nearest_neighbours(
        as_sorted_tuples(skill_models.similar_occupations(spark, source)), points
    )
    assignments = skill_models.cluster_occupations(spark, source).toPandas()
    assert_clusters_converged(
        assignments.set_index("onet_soc_code").sort_index(), points
    )
    first_component_df = skill_models.skill_components(spark, source).where(
        "component_no = 1"
    )
    assert as_sorted_tuples(first_component_df) == [
        pytest.approx((1, name, float(name == skill), 1)) for name in points.columns
    ]

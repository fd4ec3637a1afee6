"""Nearest neighbours, k-means and PCA for sparse points with any number of dimensions.

Missing values are imputed with the dimension's mean, so their deviation is zero. Points stay in long format,
and exact results are computed with joins. Searches and initialisation use a dense *sketch* of bounded width:
the most variable dimensions each get their own element, and deviations in the rest are mapped to additional
elements by signed feature hashing (Weinberger et al., 2009). No dimension is dropped, and the data collected
to the driver does not grow with the number of dimensions.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.functions.quoting import literals
from wagemill.operators.clustering import CONVERGENCE_THRESHOLD, kmeans
from wagemill.operators.joins import lookup_join
from wagemill.operators.neighbours import find_nearest_neighbours
from wagemill.operators.ordering import top_n_per_group
from wagemill.operators.vectors import gram_matrix, project_vectors, double_array_sql
from wagemill.storage.scratch import Workspace, stage

DENSE_FEATURES = HASHED_ELEMENTS = 512

# Sketch values above this magnitude are compressed with a fourth root so that their squares stay finite.
_OVERFLOW_THRESHOLD = "1e50D"

# Hashing slightly distorts distances, so overfetch candidates by this factor and re-rank by exact distance.
_EXTRA_NEIGHBOURS = 4

_OVERSAMPLING_AXES = 13


class SparsePoints(NamedTuple):
    """Sparse points with their dimension statistics and sketch layout.

    `points` has an `id`, the map `entries` from each observed dimension to its `value` and `mean`, and the sketch
    `vector`. `dimensions` has each `dimension` with its `mean` and `spread` (half its range). `leading` maps each
    dense (unhashed) dimension to its mean, and `width` is the sketch length.
    """

    points: DataFrame
    dimensions: DataFrame
    leading: dict[str, float]
    width: int


def build_sparse_points(long_df: DataFrame) -> SparsePoints:
    """Build points from rows of `id`, string `dimension` and `value`, with one row per point and observed dimension."""
    with Workspace() as workspace:
        long_df = workspace.stage(long_df)
        aggregates = (
            "avg(value / power(2, 32)) * power(2, 32) AS mean",
            "max(value) / 2 - min(value) / 2 AS spread",
            "count(*) AS n",
        )
        dimensions = stage(long_df.groupBy("dimension").agg(*map(F.expr, aggregates)))
        ranked = (
            dimensions.filter("spread > 0")
            .orderBy(F.expr("-spread * sqrt(n)"), "dimension")
            .take(DENSE_FEATURES + 1)
        )
        dense_means = dict(
            sorted((row.dimension, row.mean) for row in ranked[:DENSE_FEATURES])
        )
        num_buckets = HASHED_ELEMENTS if len(ranked) > DENSE_FEATURES else 1

        grouped = lookup_join(long_df, dimensions, ["dimension"], "left").groupBy("id")
        entries = "map_from_entries(sort_array(collect_list((dimension, (value, mean))))) AS entries"
        points = grouped.agg(F.expr(entries))
        deviation = "(e.value.value - e.value.mean) * if(hash(e.key) < 0, -1, 1)"
        hashed_entries = f"transform({_remaining_entries_sql(dense_means)}, e -> (pmod(xxhash64(e.key), {num_buckets}) AS slot, {deviation} AS x))"
        bucket_sums = f"transform(sequence(0, {num_buckets - 1}), i -> aggregate(others, 0D, (x, e) -> x + if(e.slot = i, e.x, 0)))"
        elements = f"concat({_imputed_values_sql(dense_means)}, transform(array({hashed_entries}), others -> {bucket_sums})[0])"
        compressed = f"if(abs(x) > {_OVERFLOW_THRESHOLD}, sign(x) * {_OVERFLOW_THRESHOLD} * power(least(abs(x), 1e308D) / {_OVERFLOW_THRESHOLD}, 0.25D), x)"
        points = points.selectExpr(
            "*", f"transform({elements}, x -> {compressed}) AS vector"
        )
        return SparsePoints(
            stage(points), dimensions, dense_means, len(dense_means) + num_buckets
        )


def _dimension_names_sql(dense_means: dict[str, float]) -> str:
    return f"cast(array({literals(dense_means)}) AS array<string>)"


def _imputed_values_sql(dense_means: dict[str, float]) -> str:
    """Build SQL for a point's values in the dense dimensions, imputing missing values with the mean."""
    value = "coalesce(try_element_at(entries, name).value, fill)"
    return f"zip_with({_dimension_names_sql(dense_means)}, {double_array_sql(dense_means.values())}, (name, fill) -> {value})"


def _remaining_entries_sql(dense_means: dict[str, float]) -> str:
    """Build SQL for a point's entries outside the dense dimensions."""
    return f"filter(map_entries(entries), e -> NOT array_contains({_dimension_names_sql(dense_means)}, e.key))"


def _norm_sql(differences: str) -> str:
    """Build SQL for an array's Euclidean norm that avoids overflow and is independent of element order."""
    return f"aggregate(sort_array(transform({differences}, x -> abs(x))), 0D, (total, x) -> hypot(total, x))"


def find_neighbours(dataset: SparsePoints, k: int, recall: float) -> DataFrame:
    """Return up to `k` nearest points per `id` as `neighbour`, retrieved by sketch and re-ranked by exact `distance`."""
    overfetch_factor = _EXTRA_NEIGHBOURS if dataset.width > DENSE_FEATURES + 1 else 1
    pairs = find_nearest_neighbours(
        dataset.points, overfetch_factor * k, recall
    ).select("id", "neighbour")
    for join_key, alias in (("id", "own"), ("neighbour", "other")):
        pairs = lookup_join(
            pairs,
            dataset.points.selectExpr(f"id AS {join_key}", f"entries AS {alias}"),
            [join_key],
            "left",
        )
    differences = "map_values(map_zip_with(own, other, (name, a, b) -> coalesce(a.value, b.mean) - coalesce(b.value, a.mean)))"
    distances = pairs.selectExpr(
        "id", "neighbour", f"{_norm_sql(differences)} AS distance"
    )
    return top_n_per_group(distances, ["id"], ["distance", "neighbour"], k, "rank")


def _compute_centroid_distances(
    labelled: DataFrame, dense_means: dict[str, float], workspace: Workspace
) -> DataFrame:
    """Return each point's `cluster_no`, its exact `distance` to that cluster's centroid, and the `nearest` cluster.

    Dense dimensions are materialised for every point. In the sparse dimensions, missing values contribute the
    centroid's total squared deviation minus its squared deviation in the point's observed dimensions.
    """
    dense_entries = f"zip_with({_dimension_names_sql(dense_means)}, {_imputed_values_sql(dense_means)}, (name, x) -> (name AS name, x AS x, double(NULL) AS mean))"
    sparse_entries = f"transform({_remaining_entries_sql(dense_means)}, e -> (e.key AS name, e.value.value AS x, e.value.mean AS mean))"
    long_df = labelled.selectExpr(
        "id", "cluster_no", f"inline(concat({dense_entries}, {sparse_entries}))"
    )
    sizes = dict(labelled.groupBy("cluster_no").count().collect())
    observed_fraction = f"count(*) / {double_array_sql(sizes.get(cluster_no, 1) for cluster_no in range(max(sizes) + 1))}[cluster_no]"
    centroid_sql = f"avg(x / power(2, 32)) * power(2, 32) * {observed_fraction} + coalesce(max(mean), 0) * (1 - {observed_fraction}) AS centre"
    centroids = workspace.stage(
        long_df.groupBy("name", "cluster_no").agg(
            F.expr(centroid_sql), F.expr("max(mean) AS mean")
        )
    )
    deviations = centroids.groupBy("cluster_no").agg(
        F.count("mean"), F.expr("coalesce(sum(power(centre - mean, 2)), 0)")
    )

    def distance_sql(
        cluster_no: int, num_sparse_dimensions: int, total_sq_deviation: float
    ) -> str:
        observed_terms = f"array_compact(transform(cells, c -> power(try_element_at(c.centres, {cluster_no}) - c.mean, 2)))"
        residual = f"greatest(double('{total_sq_deviation}') - aggregate({observed_terms}, 0D, (a, b) -> a + b), 0)"
        differences = f"transform(cells, c -> c.x - coalesce(try_element_at(c.centres, {cluster_no}), c.mean))"
        distance = f"hypot({_norm_sql(differences)}, if(size({observed_terms}) < {num_sparse_dimensions}, sqrt({residual}), 0))"
        return f"struct({distance} AS distance, cluster_no <> {cluster_no} AS is_other, {cluster_no} AS cluster_no)"

    centroid_lookup = centroids.groupBy("name").agg(
        F.expr("map_from_entries(collect_list((cluster_no, centre))) AS centres")
    )
    grouped = lookup_join(long_df, centroid_lookup, ["name"], "left").groupBy(
        "id", "cluster_no"
    )
    candidates_sql = f"array({', '.join(distance_sql(*row) for row in deviations.collect())}) AS choices"
    points = grouped.agg(F.expr("collect_list((x, mean, centres)) AS cells"))
    return points.selectExpr("id", "cluster_no", candidates_sql).selectExpr(
        "id",
        "cluster_no",
        "filter(choices, choice -> NOT choice.is_other)[0].distance AS distance",
        "array_min(choices).cluster_no AS nearest",
    )


def fit_kmeans(dataset: SparsePoints, k: int, seed: int) -> DataFrame:
    """Return each `id` with its 1-based `cluster_no` and its exact `distance` to the cluster centroid.

    Runs k-means on the sketches, then refines the assignments on the original points until convergence.
    """
    with Workspace() as workspace:
        labelled = workspace.stage(
            kmeans(dataset.points, k, seed).select("id", "entries", "cluster_no")
        )
        if labelled.isEmpty():
            return dataset.points.selectExpr("id", "0 AS cluster_no", "0D AS distance")
        while True:
            assignments = workspace.stage(
                _compute_centroid_distances(labelled, dataset.leading, workspace)
            )
            if (
                assignments.selectExpr("avg(int(nearest <> cluster_no))").first()[0]
                <= CONVERGENCE_THRESHOLD
            ):
                return workspace.keep(assignments).drop("nearest")
            labelled = dataset.points.join(
                assignments.selectExpr("id", "nearest AS cluster_no"), "id"
            )


def _compute_orthonormal_basis(
    df: DataFrame, width: int, max_rank: int, origin: np.ndarray | float = 0.0
) -> tuple:
    """Return the top left singular vectors as columns (None if the rank is zero) and their squared singular values."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix(df, width, origin))
    top_idx = np.flatnonzero(eigenvalues > 1e-12 * eigenvalues.sum())[::-1][:max_rank]
    return (
        project_vectors(
            df, eigenvectors[:, top_idx] / np.sqrt(eigenvalues[top_idx]), origin
        )
        if len(top_idx)
        else None
    ), eigenvalues[top_idx]


def compute_principal_axes(
    dataset: SparsePoints, k: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a `vector` of loadings per `dimension` for the top `k` principal axes, and their explained variance ratios.

    Scores are initialised from the sketches. Subspace iteration on the long-format table then alternates
    between scores and loadings until the variances converge. Axes with zero variance are omitted.
    """
    scale = dataset.dimensions.selectExpr("max(spread)").first()[0]
    if not scale:
        return dataset.dimensions.selectExpr(
            "dimension", f"{double_array_sql([])} AS vector"
        ), np.zeros(0)
    long_df = dataset.points.selectExpr("id", "explode(entries) AS (dimension, e)")
    long_df = long_df.select(
        "id", "dimension", (F.expr("e.value / 2 - e.mean / 2") / scale).alias("x")
    )
    sum_of_squares = long_df.selectExpr("sum(x * x)").first()[0]
    sketches = dataset.points.select("id", "vector")
    sketch_means = (
        sketches.selectExpr("posexplode(vector)").groupBy("pos").avg("col").collect()
    )
    scores, eigenvalues = _compute_orthonormal_basis(
        sketches,
        dataset.width,
        k + _OVERSAMPLING_AXES,
        np.array(sorted(sketch_means))[:, 1],
    )
    eigenvalues = eigenvalues / scale / scale / 4

    with Workspace() as workspace:

        def multiply_and_orthonormalise(
            basis: DataFrame, join_key: str, group_key: str
        ) -> tuple:
            products = ", ".join(
                f"sum(x * vector[{axis}])" for axis in range(len(eigenvalues))
            )
            grouped = lookup_join(long_df, basis, [join_key], "left").groupBy(group_key)
            projected = workspace.stage(
                grouped.agg(F.expr(f"array({products}) AS vector"))
            )
            return _compute_orthonormal_basis(
                projected, len(eigenvalues), len(eigenvalues)
            )

        while True:
            prev_eigenvalues, (loadings, eigenvalues) = (
                eigenvalues,
                multiply_and_orthonormalise(scores, "id", "dimension"),
            )
            if np.all(
                np.abs(eigenvalues - prev_eigenvalues[: len(eigenvalues)])[:k]
                <= 1e-13 * sum_of_squares
            ):
                return stage(loadings), eigenvalues[:k] / sum_of_squares
            scores, eigenvalues = multiply_and_orthonormalise(
                loadings, "dimension", "id"
            )

"""k-means clustering for points with `id` and `vector` columns.

A single initialisation often converges to a poor local optimum, and each restart of MLlib's KMeans costs
a full set of passes over the data. Here one pass reduces the points to a coreset of a few hundred weighted
means, similar to k-means|| (Bahmani et al., 2012). The restarts run on that coreset, and only the best
result is refined on the full dataset.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.operators.vectors import (
    sample_vectors,
    squared_distances,
    sum_over_batches,
    to_matrix,
)

_DRAWS_PER_CLUSTER = 12
_NUM_RESTARTS = 20
_SUMMARY_STEPS = 20

# Refinement stops once at most this fraction of the points would be reassigned to another cluster.
CONVERGENCE_THRESHOLD = 0.01


def _nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return squared_distances(points, centres).argmin(axis=1)


def _cluster_means(
    sums: np.ndarray, sizes: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    """Compute the mean of each cluster. Empty clusters keep their current centre."""
    return np.divide(sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0)


def _assign_clusters(
    points: DataFrame, centres: np.ndarray, means: np.ndarray
) -> DataFrame:
    @F.arrow_udf("cluster_no int, distance double")
    def predict_cluster(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        labels = _nearest_centres(matrix, centres)
        distances = np.linalg.norm(matrix - means[labels], axis=1)
        return pa.StructArray.from_arrays(
            [(labels + 1).astype(np.int32), distances], ["cluster_no", "distance"]
        )

    return points.withColumn("_label", predict_cluster("vector")).select(
        *points.columns, "_label.*"
    )


def _run_lloyd_iteration(
    points: DataFrame, centres: np.ndarray, previous_centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the cluster means, cluster sizes and number of points reassigned relative to `previous_centres`."""

    def aggregate_batch(matrix: np.ndarray) -> np.ndarray:
        labels = _nearest_centres(matrix, centres)
        is_reassigned = labels != _nearest_centres(matrix, previous_centres)
        return np.eye(len(centres))[labels].T @ np.column_stack(
            [matrix, np.ones(len(matrix)), is_reassigned]
        )

    totals = sum_over_batches(
        points, aggregate_batch, (len(centres), centres.shape[1] + 2)
    )
    return (
        _cluster_means(totals[:, :-2], totals[:, -2], centres),
        totals[:, -2],
        totals[:, -1].sum(),
    )


def _choose_initial_centres(
    coreset: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Return the lowest-cost centres from several runs of weighted k-means++ on the coreset."""
    rng = np.random.default_rng(seed)

    def compute_costs(centres: np.ndarray) -> np.ndarray:
        return weights * ((coreset[:, None] - centres) ** 2).sum(axis=2).min(axis=1)

    def run_local_kmeans() -> np.ndarray:
        centres = rng.choice(coreset, 1, p=weights / weights.sum())
        while (
            len(centres) < num_clusters and (costs := compute_costs(centres)).sum() > 0
        ):
            candidates = (
                np.vstack([centres, new_centre])
                for new_centre in rng.choice(coreset, 4, p=costs / costs.sum())
            )
            centres = min(
                candidates, key=lambda candidate: compute_costs(candidate).sum()
            )
        for _ in range(_SUMMARY_STEPS):
            membership_weights = (
                np.eye(len(centres))[_nearest_centres(coreset, centres)].T * weights
            )
            centres = _cluster_means(
                membership_weights @ coreset, membership_weights.sum(axis=1), centres
            )
        return centres

    return min(
        (run_local_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda centres: compute_costs(centres).sum(),
    )


def kmeans(points: DataFrame, num_clusters: int, seed: int = 0) -> DataFrame:
    """Add each point's 1-based `cluster_no` and its `distance` to the mean of that cluster.

    `points` is scanned multiple times.
    """
    samples = sample_vectors(points, num_clusters * _DRAWS_PER_CLUSTER, seed)
    if not len(samples):
        return points.selectExpr(
            "*", "int(NULL) AS cluster_no", "double(NULL) AS distance"
        )
    # A second sample, weighted by squared distance, finds small, distant clusters that uniform sampling misses.
    distant_samples = sample_vectors(
        _assign_clusters(points, samples, samples),
        num_clusters * _DRAWS_PER_CLUSTER,
        seed + 1,
        "pow(distance, 2)",
    )
    samples = np.array([*samples, *distant_samples])
    coreset, weights, _ = _run_lloyd_iteration(points, samples, samples)

    centres = _choose_initial_centres(coreset, weights, num_clusters, seed)
    means, _, _ = _run_lloyd_iteration(points, centres, centres)
    # Every update lowers the cost, so only rounding error could cycle back to earlier centres.
    seen_centres = set()
    while centres.tobytes() not in seen_centres:
        seen_centres.add(centres.tobytes())
        next_means, sizes, num_reassigned = _run_lloyd_iteration(points, means, centres)
        if num_reassigned > CONVERGENCE_THRESHOLD * sizes.sum():
            centres, means = means, next_means
    return _assign_clusters(points, centres, means)

"""Utilities for numeric vectors stored in an array column named `vector`."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.functions.quoting import literals
from wagemill.operators.sampling import exponential_draw


def double_array_sql(values: Iterable[float]) -> str:
    """Format the values as a SQL array of doubles."""
    return f"cast(array({literals(str(float(value)) for value in values)}) AS array<double>)"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of vectors to a NumPy matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two sets of points with one matrix product.

    Centring on the median avoids catastrophic cancellation caused by a large offset or a single outlier.
    """
    origin = np.median(right, axis=0)
    left, right = left - origin, right - origin
    return np.maximum(
        (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1), 0
    )


def sample_vectors(
    points: DataFrame, sample_size: int, seed: int, weight: str = "1"
) -> np.ndarray:
    """Sample points by `id` with probability proportional to `weight`, and return their distinct vectors."""
    sort_key = F.expr(f"{exponential_draw(f'{seed:d}', 'id')} / {weight}")
    sampled = (
        points.filter(f"{weight} > 0")
        .orderBy(sort_key)
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    return (
        np.unique(to_matrix(sampled["vector"]), axis=0)
        if sampled.num_rows
        else np.zeros((0, 0))
    )


def sum_over_batches(
    points: DataFrame,
    summarise: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Sum `summarise(matrix)` over all batches of vectors. Spark combines the per-partition sums element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (summarise(to_matrix(batch["vector"])) for batch in batches if len(batch)),
            np.zeros(shape),
        )
        nonzero_idx = np.flatnonzero(total)
        yield pa.record_batch(
            {"entry": nonzero_idx, "value": total.ravel()[nonzero_idx]}
        )

    partial_sums = points.select("vector").mapInArrow(
        sum_partition, "entry bigint, value double"
    )
    entries = partial_sums.groupBy("entry").agg(F.expr("sum(value) AS value")).toArrow()
    total = np.zeros(shape)
    total.flat[entries["entry"].to_numpy()] = entries["value"].to_numpy()
    return total


def gram_matrix(
    points: DataFrame, num_dimensions: int, origin: np.ndarray | float = 0.0
) -> np.ndarray:
    """Compute the Gram matrix (the sum of outer products) of the vectors after subtracting `origin`."""
    return sum_over_batches(
        points,
        lambda matrix: (matrix - origin).T @ (matrix - origin),
        (num_dimensions, num_dimensions),
    )


def project_vectors(
    points: DataFrame, matrix: np.ndarray, origin: np.ndarray | float = 0.0
) -> DataFrame:
    """Replace each vector with its projection `(vector - origin) @ matrix`."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return to_list_array((to_matrix(vectors) - origin) @ matrix)

    return points.withColumn("vector", project("vector"))

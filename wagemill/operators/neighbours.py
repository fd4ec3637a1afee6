"""Approximate nearest neighbour search over points with a string `id` and a `vector`.

As in an inverted file (IVF) index, the space is divided into cells around randomly sampled centroids,
and each query probes only its nearest cells. The probe count is calibrated against exact results on a
sample to reach the target recall on the input data. Oversized cells are split into blocks, so the
work per task does not grow with the table.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.operators.ordering import top_n_per_group
from wagemill.operators.vectors import (
    sample_vectors,
    squared_distances,
    to_list_array,
    to_matrix,
)
from wagemill.storage.scratch import stage

# Approximate number of query points, and of cell members, that a task compares at a time.
BLOCK_POINTS = 2048

_MIN_POINTS_PER_CELL = 64
_RECALL_SAMPLE_SIZE = 256

# Limits the broadcast centroids and the per-task distance matrices to 32 MB each.
_MAX_MATRIX_ENTRIES = 4_000_000


def _exact_knn(
    queries: np.ndarray, members: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, member indices and exact distances for each query's `k` nearest members, including ties."""
    sq_distances = squared_distances(queries, members)
    kth = min(k, len(members)) - 1
    sq_radius = np.partition(sq_distances, kth, axis=1)[:, [kth]]
    query_idx, member_idx = np.nonzero(sq_distances <= sq_radius * (1 + 1e-9))
    return (
        query_idx,
        member_idx,
        np.linalg.norm(queries[query_idx] - members[member_idx], axis=1),
    )


def _estimate_probe_count(
    points: DataFrame, centroids: np.ndarray, k: int, recall: float, seed: int
) -> int:
    """Estimate the number of cells to probe to reach the target `recall`, using a sample of points."""
    queries = sample_vectors(points, _RECALL_SAMPLE_SIZE, seed)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            members = np.unique(to_matrix(batch["vector"]), axis=0)
            query_idx, member_idx, distances = _exact_knn(queries, members, k + 1)
            yield pa.record_batch(
                {
                    "trial": query_idx,
                    "distance": distances,
                    "vector": to_list_array(members[member_idx]),
                }
            )

    candidates = points.select("vector").mapInArrow(
        search_partition, "trial bigint, distance double, vector array<double>"
    )
    ground_truth = top_n_per_group(
        candidates.filter("distance > 0"), ["trial"], ["distance"], k, "rank"
    ).toArrow()
    if not ground_truth.num_rows:
        return 1
    cell_ranks = squared_distances(queries, centroids).argsort(axis=1).argsort(axis=1)
    hit_ranks = cell_ranks[
        ground_truth["trial"].to_numpy(),
        _find_nearest_cells(to_matrix(ground_truth["vector"]), centroids, 1)[:, 0],
    ]
    return int(np.quantile(hit_ranks, recall, method="higher")) + 1


def _find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    def search_chunk(chunk: np.ndarray) -> np.ndarray:
        return np.argpartition(squared_distances(chunk, centroids), [0, k - 1], axis=1)[
            :, :k
        ].astype(np.int32)

    num_chunks = math.ceil(len(points) * len(centroids) / _MAX_MATRIX_ENTRIES)
    return np.vstack(
        [search_chunk(chunk) for chunk in np.array_split(points, num_chunks)]
    )


def _assign_probe_cells(
    points: DataFrame, centroids: Broadcast, num_probes: int
) -> DataFrame:
    """Return each point with the `cells` to probe, starting with the cell that contains it."""

    @F.arrow_udf("array<int>")
    def find_probe_cells(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            _find_nearest_cells(to_matrix(vectors), centroids.value, num_probes)
        )

    return stage(
        points.select("id", "vector", find_probe_cells("vector").alias("cells"))
    )


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    recall: float = 0.98,
    seed: int = 0,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Return each point's `k` approximate nearest neighbours as `neighbour`, with `rank` and exact `distance`.

    If there are fewer than `k` other points, all of them are returned. `points` is scanned several times.
    """
    num_points, num_dimensions = points.selectExpr(
        "count(*)", "max(size(vector))"
    ).first()
    if not num_points:
        return points.selectExpr("id", "id AS neighbour", "0D AS distance", "0 AS rank")
    num_cells = min(
        num_points / _MIN_POINTS_PER_CELL,
        4 * math.sqrt(num_points),
        _MAX_MATRIX_ENTRIES / num_dimensions,
    )
    centroids = sample_vectors(points, math.ceil(num_cells), seed)
    # Every cell contains at least its centroid, so probing k + 1 cells always yields enough neighbours.
    num_probes = min(
        max(_estimate_probe_count(points, centroids, k, recall, seed + 1), k + 1),
        len(centroids),
    )
    assigned = _assign_probe_cells(
        points, points.sparkSession.sparkContext.broadcast(centroids), num_probes
    )

    # Ties are broken by smallest id, so only the first k + 1 occurrences of a vector can be neighbours.
    members = top_n_per_group(assigned, ["vector"], ["id"], k + 1, "copy")
    cell_points = members.selectExpr(
        "id", "vector", "true AS is_member", "cells[0] AS cell"
    ).unionByName(
        assigned.selectExpr(
            "id", "vector", "false AS is_member", "explode(cells) AS cell"
        )
    )
    blocks_per_cell = cell_points.groupBy("cell").agg(
        F.expr(f"int(count_if(is_member) div {block_points} + 1) AS member_blocks"),
        F.expr(
            f"int(count_if(NOT is_member) div {block_points} + 1) AS searcher_blocks"
        ),
    )
    blocked = (
        cell_points.join(F.broadcast(blocks_per_cell), "cell")
        .selectExpr(
            *cell_points.columns,
            "pmod(hash(id), if(is_member, member_blocks, searcher_blocks)) AS own",
            "explode(sequence(0, if(is_member, searcher_blocks, member_blocks) - 1)) AS other",
        )
        .selectExpr(
            "*",
            "if(is_member, own, other) AS member_block",
            "if(is_member, other, own) AS searcher_block",
        )
    )

    def search_block(block: pa.Table) -> pa.Table:
        is_member = block["is_member"].to_numpy()
        vectors = to_matrix(block["vector"])
        query_idx = np.zeros(0, int)
        member_idx = np.zeros(0, int)
        distances = np.zeros(0)
        if is_member.any():
            query_idx, member_idx, distances = _exact_knn(
                vectors[~is_member], vectors[is_member], k + 1
            )
        query_ids = block["id"].filter(~is_member).take(query_idx)
        return pa.table(
            {
                "id": query_ids,
                "neighbour": block["id"].filter(is_member).take(member_idx),
                "distance": distances,
            }
        )

    candidates = blocked.groupBy("cell", "member_block", "searcher_block").applyInArrow(
        search_block, "id string, neighbour string, distance double"
    )
    return top_n_per_group(
        candidates.filter("id <> neighbour"),
        ["id"],
        ["distance", "neighbour"],
        k,
        "rank",
    )

"""Two-way fixed effects (value = unit effect + level effect) for a bounded set of units and any number of levels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.operators.components import connected_components
from wagemill.operators.joins import lookup_join
from wagemill.storage.scratch import Workspace, stage

_MEDIAN_POLISH_ITERATIONS = 2


def _mean_unit_effects_by_level(
    levels: pa.RecordBatch, units: np.ndarray, effects: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the weighted mean unit effect per level, plus each cell's level index, unit index and observation count."""
    level_idx = np.repeat(
        np.arange(len(levels)), levels["units"].value_lengths().to_numpy()
    )
    unit_idx = np.searchsorted(units, levels["units"].flatten().to_numpy())
    counts = levels["counts"].flatten().to_numpy()
    return (
        np.bincount(level_idx, counts * effects[unit_idx]) / levels["n"].to_numpy(),
        level_idx,
        unit_idx,
        counts,
    )


def _compute_absorbed_effects(
    levels: DataFrame, units: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Sum the part of the unit effects absorbed by the level means over each unit's observations."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(units))
        for batch in batches:
            means, level_idx, unit_idx, counts = _mean_unit_effects_by_level(
                batch, units, effects
            )
            totals += np.bincount(unit_idx, counts * means[level_idx], len(units))
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "value": totals[totals != 0]}
        )

    sums = (
        levels.mapInArrow(reduce_partition, "place bigint, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(units))


def _solve_unit_effects(levels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted units and their effects, solved by conjugate gradients with one scan of `levels` per iteration."""
    cells = levels.selectExpr("mean", "inline(arrays_zip(units, counts, totals))")
    agg_exprs = map(
        F.expr, ("sum(counts)", "sum(totals)", "sum(totals - counts * mean)")
    )
    unit_stats = cells.groupBy("units").agg(*agg_exprs).toArrow().sort_by("units")
    units, counts, totals, residual = (
        column.to_numpy() for column in unit_stats.columns
    )
    effects = np.zeros(len(units))
    direction = residual / counts
    error = residual @ (residual / counts)
    while error > 1e-25 * (totals @ (totals / counts) + counts.sum()):
        matvec = counts * direction - _compute_absorbed_effects(
            levels, units, direction
        )
        step_size = error / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        previous_error = error
        error = residual @ (residual / counts)
        direction = residual / counts + error / previous_error * direction
    return units, effects


def fit_level_effects(cells: DataFrame, anchor: str) -> DataFrame:
    """Fit by least squares, and return each `level` with its `n` and `effect` relative to the reference level `anchor`.

    `cells` has one row per integer `unit` and `level`, with the observation count `n` and the `total` of
    their values. The caller must bound the number of units, because per-unit vectors are held in memory. Level
    effects are absorbed batch by batch on the executors, so there may be any number of levels. The effect is
    null for levels that are not connected to the anchor through shared units.
    """
    with Workspace() as workspace:
        agg_exprs = (
            "collect_list((unit, n, total)) AS cells",
            "sum(n) AS n",
            "sum(total) / sum(n) AS mean",
        )
        levels = cells.groupBy("level").agg(
            *map(F.expr, agg_exprs), F.expr("min(unit) AS node")
        )
        array_exprs = (
            "cells.unit AS units",
            "cells.n AS counts",
            "cells.total AS totals",
        )
        levels = workspace.stage(levels.selectExpr("* EXCEPT (cells)", *array_exprs))
        units, effects = _solve_unit_effects(levels)

        def subtract_unit_effects(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                level_effects = (
                    batch["mean"].to_numpy()
                    - _mean_unit_effects_by_level(batch, units, effects)[0]
                )
                yield batch.select(["level", "n", "node"]).append_column(
                    "effect", pa.array(level_effects)
                )

        fitted = levels.mapInArrow(
            subtract_unit_effects,
            levels.selectExpr("level", "n", "node", "mean AS effect").schema,
        )
        components = connected_components(
            levels.selectExpr("node AS src", "explode(units) AS dst").distinct()
        )
        fitted = lookup_join(fitted, components, ["node"], "left")
        fitted = stage(
            fitted.selectExpr(
                "level", "n", "effect", "coalesce(component, node) AS component"
            )
        )
    anchor_effect, anchor_component = fitted.filter(F.col("level") == anchor).select(
        "effect", "component"
    ).first() or (None, None)
    return fitted.select(
        "level",
        "n",
        F.when(
            F.col("component") == anchor_component, F.col("effect") - anchor_effect
        ).alias("effect"),
    )


def approx_median_by_key(
    df: DataFrame, key: str, value_expr: str, alias: str
) -> DataFrame:
    """Compute an expression's median per key in bounded memory: exact for small groups, else within 0.01% in rank."""
    median_bounds = f"percentile_approx({value_expr}, array(0.49999D, 0.50001D))"
    return df.groupBy(key).agg(
        F.expr(f"({median_bounds}[0] + {median_bounds}[1]) / 2 AS {alias}")
    )


def fit_robust_level_effects(cells: DataFrame) -> DataFrame:
    """Estimate the `effect` of each `level` using Tukey's median polish on rows of `unit`, `level` and `value`.

    All rows are used, and an extreme outlier has no more influence than a moderate one.
    """
    with_level_effects = cells.selectExpr("*", "0D AS effect")
    for _ in range(_MEDIAN_POLISH_ITERATIONS):
        with_unit_effects = lookup_join(
            cells,
            approx_median_by_key(
                with_level_effects, "unit", "value - effect", "unit_effect"
            ),
            ["unit"],
            "left",
        )
        level_effects = stage(
            approx_median_by_key(
                with_unit_effects, "level", "value - unit_effect", "effect"
            )
        )
        with_level_effects = lookup_join(cells, level_effects, ["level"], "left")
    return level_effects

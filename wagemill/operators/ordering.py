"""Per-group ranking, running totals and deduplication that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill.operators.joins import lookup_join
from wagemill.storage.scratch import stage


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark also applies the limit before the shuffle, so each task sends at most
    `n` rows per group regardless of group size.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, with nulls sorting lowest. Uses map-side partial aggregation."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_cols)).alias("_winner")
    )
    return latest.selectExpr(
        *(name if name in keys else f"_winner.{name}" for name in df.columns)
    )


def filter_newer_changes(
    changes: DataFrame, target: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the changes that have a new key or are newer, by `order_by`, than the matching target row.

    Both inputs must have one row per key. The target is inner-joined to the changes, so it is scanned
    without a shuffle whenever the changes are small enough for Spark to broadcast.
    """
    incoming = changes.select(*keys, F.struct(*order_by).alias("_offered"))
    existing = target.select(*keys, F.struct(*order_by).alias("_held"))
    stale = existing.join(incoming, list(keys)).filter("_held >= _offered")
    return changes.join(stale, list(keys), "left_anti").select(*changes.columns)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str = "1",
    peek: str | None = None,
) -> DataFrame:
    """Add `weight_before`, the total weight of the preceding rows in the group, and the group total `group_weight`.

    If `peek` names a column, also add `next_value`: its value in the group's next row, or null for the last row.
    Ties in `order_by` are ordered arbitrarily, so aggregate duplicates into counts first.

    A window partitioned by group would sort a skewed group in one task. Instead, the table is range
    partitioned, windows run within each partition, and groups that span a boundary carry their totals over.
    At most two groups per partition do so, which bounds the broadcast by the number of partitions.
    """
    partitioned = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys_sql = ", ".join(keys)
    order_sql = ", ".join(order_by)
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

    first_value = f"min_by({peek}, struct({order_sql}))" if peek else "0"
    subtotals = partitioned.groupBy(*keys, "_range").agg(
        F.expr(f"sum({weight}) AS _weight"), F.expr(f"{first_value} AS _first")
    )
    group_window = f"PARTITION BY {keys_sql} ORDER BY _range"
    offsets = subtotals.selectExpr(
        *keys,
        "_range",
        f"sum(_weight) OVER ({group_window} {preceding_frame}) AS _carried",
        f"sum(_weight) OVER ({group_window} {full_frame}) AS _total",
        f"count(*) OVER ({group_window} {full_frame}) AS _ranges",
        f"lead(_first) OVER ({group_window}) AS _following",
    ).filter("_ranges > 1")

    local_window = f"PARTITION BY {keys_sql}, _range ORDER BY {order_sql}"
    window_exprs = [
        f"coalesce(_carried, 0) + coalesce(sum({weight}) OVER ({local_window} {preceding_frame}), 0) AS weight_before",
        f"coalesce(_total, sum({weight}) OVER ({local_window} {full_frame})) AS group_weight",
    ]
    if peek:
        is_last = f"lead(_range) OVER ({local_window}) IS NULL"
        window_exprs.append(
            f"if({is_last}, _following, lead({peek}) OVER ({local_window})) AS next_value"
        )
    return lookup_join(
        partitioned, F.broadcast(offsets), [*keys, "_range"], "left"
    ).selectExpr(*df.columns, *window_exprs)


def cumulative_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the frequency `n` of each distinct `value` per group and add running totals (see `with_running_totals`)."""
    return with_running_totals(
        counts.groupBy(*keys, "value").agg(F.expr("sum(n) AS n")), keys, ["value"], "n"
    )


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: dict[str, float]
) -> DataFrame:
    """Compute `value_count` and the named quantiles for each group, using linear interpolation.

    Each row of `counts` holds the group keys, a `value` and its frequency `n`. Spark's built-in exact
    percentile would hold all of a group's distinct values in one task's memory.
    """
    return quantiles_from_cumulative_counts(
        with_running_totals(counts, keys, ["value"], "n"), keys, quantiles
    )


def quantiles_from_cumulative_counts(
    cumulative_counts: DataFrame, keys: Sequence[str], quantiles: dict[str, float]
) -> DataFrame:
    """Compute the same result as `exact_quantiles` from the output of `cumulative_value_counts`."""

    def value_at_sql(position: str) -> str:
        return f"max(if({position} >= weight_before AND {position} < weight_before + n, value, NULL))"

    def quantile_sql(probability: float) -> str:
        position = f"({probability!r}D * (group_weight - 1))"
        lower = value_at_sql(f"floor{position}")
        upper = value_at_sql(f"ceil{position}")
        return f"{lower} + ({upper} - {lower}) * max({position} - floor{position})"

    return cumulative_counts.groupBy(*keys).agg(
        F.expr("max(group_weight) AS value_count"),
        *(
            F.expr(f"{quantile_sql(probability)} AS {name}")
            for name, probability in quantiles.items()
        ),
    )


def mean_ranks(cumulative_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each value's 1-based `rank` in its group from `cumulative_value_counts`. Ties get their average rank."""
    return cumulative_counts.selectExpr(
        *keys, "value", "weight_before + (n + 1) / 2 AS rank"
    )

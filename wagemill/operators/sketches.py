"""Approximate statistics from fixed-size sketches. Only the sketches are shuffled, regardless of table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.functions.cells import present
from wagemill.operators.column_profiles import (
    COLUMN_KEYS,
    Tables,
    unpivot_cells,
    column_list,
    resolve_column_positions,
)
from wagemill.operators.joins import union_all

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch of this size has a maximum error of 0.2% of the row count.
_TRACKED_ITEMS = 2048

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2000


def _aggregate_sketches(tables: Tables, *aggregates: str) -> DataFrame:
    def aggregate_table(name: str, df: DataFrame) -> DataFrame:
        cells = unpivot_cells(df).selectExpr("position", f"{present('cell')} AS cell")
        return resolve_column_positions(
            cells.groupBy("position").agg(*map(F.expr, aggregates)), name, df.columns
        )

    return union_all(aggregate_table(name, df) for name, df in tables.items())


def estimate_distinct_counts(tables: Tables) -> DataFrame:
    """Return the exact non-missing count and the approximate distinct count for each column."""
    estimates = _aggregate_sketches(
        tables,
        "count(cell) AS cells",
        f"hll_sketch_estimate(hll_sketch_agg(binary(cell), {_REGISTER_BITS})) AS kinds",
    )
    return (
        column_list(tables)
        .join(F.broadcast(estimates), COLUMN_KEYS, "left")
        .selectExpr(
            *COLUMN_KEYS,
            "coalesce(cells, 0) AS value_count",
            "coalesce(least(kinds, cells), 0) AS distinct_estimate",
        )
    )


def estimate_frequent_values(tables: Tables, min_support: float = 0.015) -> DataFrame:
    """Return each column's non-missing values whose estimated relative frequency is at least `min_support`."""
    if not 0.005 <= min_support <= 1:
        raise ValueError("The sketch resolves shares from 0.005 to 1.")
    top_k_sql = f"approx_top_k(coalesce(cell, ''), {int(2 / min_support)}, {_TRACKED_ITEMS}) AS top"
    return (
        _aggregate_sketches(tables, top_k_sql, "count(*) AS row_count")
        .selectExpr(
            *COLUMN_KEYS, "inline(top) AS (cell_value, count_estimate)", "row_count"
        )
        .filter(f"cell_value <> '' AND count_estimate >= {min_support} * row_count")
    )


def estimate_percentiles(
    df: DataFrame, key_col: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return the exact `value_count` and an `estimate` per key and `percent`. Each estimate is one of the key's values."""
    aggregated = (
        df.dropna(subset=[key_col, value_col])
        .groupBy(key_col)
        .agg(
            F.expr("count(*) AS value_count"),
            F.percentile_approx(
                value_col, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    percents_sql = ", ".join(f"{percent:d}" for percent in percents)
    estimates = aggregated.selectExpr(
        "*",
        f"inline(arrays_zip(array({percents_sql}), estimates)) AS (percent, estimate)",
    )
    return estimates.select(key_col, "percent", "value_count", "estimate")

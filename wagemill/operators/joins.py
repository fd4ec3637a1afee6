"""Join and union helpers for tables that may have heavily skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.functions.quoting import quoted


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts the lookup table if its runtime size allows, and otherwise splits skewed partitions
    across tasks. The join is written so that one of the two always applies:

    * Skew splitting needs shuffles that are exclusive to the join, but a plain join shares them with any
      aggregation on the same keys. A null-safe comparison hashes differently, so it gets its own shuffles.
    * An inner join would let Spark broadcast a highly compressed `df` instead, and a single task would then
      produce all rows for a hot key. It is therefore run as a left join filtered to the matched rows.
    """
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    lookup_exprs = (
        f"{quoted(name)} AS {quoted(key_aliases.get(name, name))}"
        for name in lookup_df.columns
    )
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
        )
    )
    joined = df.join(
        lookup_df.selectExpr(*lookup_exprs, "true AS _found"),
        join_condition,
        "left" if how == "inner" else how,
    )
    if how == "inner":
        # The optimiser would rewrite a filter on `_found` alone back into an inner join.
        joined = joined.filter(join_condition.eqNullSafe(F.col("_found")))
    return joined.drop("_found", *key_aliases.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)

"""Deterministic sampling that depends only on row values and a seed, never on row order or partitioning."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagemill.operators.joins import lookup_join
from wagemill.operators.ordering import with_running_totals, top_n_per_group

_HOLDOUT_BUCKETS = 4096


def exponential_draw(*exprs: str) -> str:
    """Build SQL for an exponentially distributed value derived from a hash of `exprs`."""
    return f"-ln((shiftrightunsigned(xxhash64({', '.join(exprs)}), 12) + 0.5D) / power(2, 52))"


def stratified_sample(
    df: DataFrame, stratum_col: str, balance_col: str, size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per stratum (or all, if fewer) with equal probability and without replacement.

    Adds `sample_no`, `stratum_rows` and `sample_weight`. Quotas are allocated systematically across the
    values of `balance_col`, so each is within one row of its expected size, and are then filled by the rows
    with the lowest random sort keys. Duplicate rows are counted rather than enumerated: their lowest
    sort keys are generated in order from the spacings between exponential order statistics.
    """
    group_keys = [stratum_col, balance_col]
    group_sizes = df.groupBy(*group_keys).agg(F.expr("count(*) AS n"))
    randomised = group_sizes.selectExpr(
        "*", f"xxhash64({seed:d}, {stratum_col}, {balance_col}) AS place"
    )
    sample_size = f"least({size:d}, group_weight)"

    def cumulative_quota_sql(position: str) -> str:
        return f"((({position}) * {sample_size} + pmod(xxhash64({stratum_col}, {seed:d}), group_weight)) div group_weight)"

    quotas = with_running_totals(
        randomised, [stratum_col], ["place", balance_col], "n"
    ).selectExpr(
        *group_keys,
        f"{cumulative_quota_sql('weight_before')} AS _taken",
        f"{cumulative_quota_sql('weight_before + n')} - {cumulative_quota_sql('weight_before')} AS _quota",
        "group_weight AS stratum_rows",
        f"group_weight / {sample_size} AS sample_weight",
    )
    eligible = lookup_join(df, quotas.filter("_quota > 0"), group_keys)
    candidates = (
        eligible.groupBy(*eligible.columns)
        .agg(F.expr("count(*) AS _copies"))
        .selectExpr(
            "*",
            f"xxhash64({seed:d}, to_json(struct({', '.join(df.columns)}))) AS _identity",
            "explode(sequence(1, least(_copies, _quota))) AS _copy",
        )
    )
    spacing = f"{exponential_draw('_identity', 'i')} / (_copies - i + 1)"
    keyed = candidates.selectExpr(
        "*",
        f"aggregate(sequence(1, _copy), 0D, (total, i) -> total + {spacing}) AS _ticket",
    )
    sampled = top_n_per_group(keyed, group_keys, ["_ticket"], size, "_place").filter(
        "_place <= _quota"
    )
    return sampled.selectExpr(
        *df.columns,
        "int(_taken + _place) AS sample_no",
        "stratum_rows",
        "sample_weight",
    )


def build_holdout_condition(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int
) -> Column:
    """Build a predicate on `keys` that selects a random `fraction` of the rows in `df`.

    Keys are hashed into a fixed number of buckets, and the cutoff is set where the observed fraction
    is closest to the target, so small tables are split as accurately as large ones.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(_HOLDOUT_BUCKETS))
    bucket_sizes = np.zeros(_HOLDOUT_BUCKETS + 1)
    for bucket_id, count in df.groupBy(bucket).count().collect():
        bucket_sizes[bucket_id + 1] = count
    return bucket < int(
        np.abs(bucket_sizes.cumsum() - fraction * bucket_sizes.sum()).argmin()
    )

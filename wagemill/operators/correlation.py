"""Correlations between all pairs of columns, using pairwise complete observations.

Hundreds of `corr` aggregates in one query exceed Spark's code generation limits. Instead, each task reduces
blocks of rows to centred sums per column pair with NumPy, and Spark merges the partial results.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.functions.cells import finite_or_null
from wagemill.functions.quoting import literals, quoted
from wagemill.operators.joins import lookup_join, union_all
from wagemill.storage.scratch import stage

_BATCHES_PER_BLOCK = 25
_ROWS_PER_SLICE = 1 << 16
_CELLS_PER_PIECE = 1024
_PER_COLUMN_STATS = ("min", "max", "unit", "mean", "squares")
_PAIR_STATS = (
    "n",
    "products",
    *(f"{name}_{side}" for side in "ab" for name in _PER_COLUMN_STATS),
)
_PAIR_STATS_SCHEMA = ", ".join(f"{name} double" for name in ("pair", *_PAIR_STATS))
_ENCODED_SCHEMA = (
    "block bigint, position int, start int, numbers array<{}>, codes binary"
)


def _centre_and_scale(values: np.ndarray) -> tuple[np.ndarray, tuple[float, ...]]:
    """Return centred values and their stats, scaled by a power of two near the max magnitude to avoid overflow."""
    min_value, max_value = values.min(), values.max()
    scale = np.ldexp(0.5, np.frexp(max(-min_value, max_value, np.finfo(float).tiny))[1])
    scaled = values / scale
    mean = scaled.mean()
    scaled -= mean
    return scaled, (min_value, max_value, scale, mean, scaled @ scaled)


def _pair_sums(a: np.ndarray, b: np.ndarray) -> tuple[float, ...]:
    (centred_a, stats_a), (centred_b, stats_b) = _centre_and_scale(
        a
    ), _centre_and_scale(b)
    return len(a), centred_a @ centred_b, *stats_a, *stats_b


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        yield pa.Table.from_batches(block_batches)


def _slice_sums(columns: np.ndarray) -> np.ndarray:
    """Compute the index and `_pair_sums` of each column pair with complete observations, using matrix products.

    Each column is centred once, and its sums are then shifted to the mean of each pair's complete rows. If that
    would lose precision, as when those rows are constant or far from the rest, the pair is recomputed directly.
    """
    is_valid = ~np.isnan(columns)
    centred = np.zeros(columns.shape)
    column_stats = np.zeros((len(columns), len(_PER_COLUMN_STATS)))
    for i in np.flatnonzero(is_valid.any(axis=1)):
        centred[i][is_valid[i]], column_stats[i] = _centre_and_scale(
            columns[i][is_valid[i]]
        )
    weights = is_valid.astype(float)
    counts = weights @ weights.T
    totals = centred @ weights.T
    sum_squares = np.square(centred) @ weights.T
    mean_shifts = totals / np.maximum(counts, 1)
    cross_products = centred @ centred.T - totals * mean_shifts.T
    centred_sum_squares = sum_squares - totals * mean_shifts
    is_precise = centred_sum_squares > np.maximum(sum_squares / 2, np.finfo(float).eps)

    def get_column_stats(
        column_idx: np.ndarray, other_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        min_value, max_value, scale, mean, _ = column_stats[column_idx].T
        return (
            min_value,
            max_value,
            scale,
            mean + mean_shifts[column_idx, other_idx],
            centred_sum_squares[column_idx, other_idx],
        )

    a, b = np.triu_indices(len(columns), 1)
    pair_stats = np.column_stack(
        [
            np.arange(len(a)),
            counts[a, b],
            cross_products[a, b],
            *get_column_stats(a, b),
            *get_column_stats(b, a),
        ]
    )
    has_rows = counts[a, b] > 0
    for pair in np.flatnonzero(has_rows & ~(is_precise[a, b] & is_precise[b, a])):
        complete_rows = np.flatnonzero(is_valid[a[pair]] & is_valid[b[pair]])
        pair_stats[pair, 1:] = _pair_sums(
            columns[a[pair]].take(complete_rows), columns[b[pair]].take(complete_rows)
        )
    return pair_stats[has_rows]


def _block_sums(values: Mapping[str, np.ndarray]) -> pa.Table:
    """Compute the sums for each column pair of a block, in slices of bounded size. NaN is treated as missing."""
    pair_stats = []
    for start in range(0, max(map(len, values.values())), _ROWS_PER_SLICE):
        columns = [
            values[name][start : start + _ROWS_PER_SLICE] for name in sorted(values)
        ]
        pair_stats.extend(_slice_sums(np.array(columns, float)))
    return pa.table(
        list(np.reshape(pair_stats, (-1, 1 + len(_PAIR_STATS))).T),
        names=["pair", *_PAIR_STATS],
    )


def _merge_block_correlations(
    block_stats: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Merge the `_block_sums` of all blocks into pairwise correlations."""
    pairs = list(combinations(sorted(columns), 2))

    def format_for_both_sides(*templates: str) -> list[str]:
        return [
            template.format(side, "OVER (PARTITION BY pair)")
            for template in templates
            for side in "ab"
        ]

    all_pairs = block_stats.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "int(id) AS pair"
    )
    shifted = (
        union_all([block_stats.withColumn("pair", F.expr("int(pair)")), all_pairs])
        .selectExpr(
            "*", *format_for_both_sides("unit_{0} / max(unit_{0}) {1} AS scale_{0}")
        )
        .selectExpr(
            "*",
            *format_for_both_sides(
                "mean_{0} * scale_{0} - sum(n * mean_{0} * scale_{0}) {1} / sum(n) {1} AS {0}"
            ),
        )
    )
    norm_product = " * ".join(
        format_for_both_sides(
            "sqrt(sum(squares_{0} * scale_{0} * scale_{0} + n * {0} * {0}))"
        )
    )
    coefficient = finite_or_null(
        f"try_divide(sum(products * scale_a * scale_b + n * a * b), {norm_product})"
    )
    merged = shifted.groupBy("pair").agg(
        F.expr("bigint(coalesce(sum(n), 0)) AS pair_count"),
        F.expr(
            f"if(min(min_a) < max(max_a) AND min(min_b) < max(max_b), {coefficient}, NULL) AS r"
        ),
    )
    return merged.selectExpr(
        f"array({literals(a for a, _ in pairs)})[pair] AS column_a",
        f"array({literals(b for _, b in pairs)})[pair] AS column_b",
        "pair_count",
        "if(abs(r) > 1, sign(r), r) AS correlation",
    )


def pearson(rows: DataFrame) -> DataFrame:
    """Compute `pair_count` and the Pearson `correlation` for each column pair. All columns must be doubles.

    The correlation is null if either column is constant over the pair's complete rows.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield from _block_sums(
                {name: block[name].to_numpy() for name in block.column_names}
            ).to_batches()

    return _merge_block_correlations(
        rows.mapInArrow(reduce_partition, _PAIR_STATS_SCHEMA), rows.columns
    )


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each column of each block into distinct values (`numbers`) and per-row indices (`codes`).

    Both arrays are split into chunks at offset `start`, because Spark reads thousands of rows at a time.
    """
    for block_id, block in enumerate(
        _iter_blocks(batches), TaskContext.get().partitionId() << 32
    ):
        for position, column in enumerate(block.columns):
            encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
            dictionary, codes = encoded.dictionary, encoded.indices.to_numpy()
            offsets = range(0, len(codes), _CELLS_PER_PIECE)
            chunks = {
                "block": pa.array([block_id] * len(offsets), pa.int64()),
                "position": pa.array([position] * len(offsets), pa.int32()),
                "start": pa.array(offsets, pa.int32()),
                "numbers": pa.ListArray.from_arrays(
                    np.minimum([*offsets, len(codes)], len(dictionary)), dictionary
                ),
                "codes": pa.array(
                    [
                        codes[start : start + _CELLS_PER_PIECE].tobytes()
                        for start in offsets
                    ],
                    pa.binary(),
                ),
            }
            yield pa.record_batch(chunks)


def rank_correlation(
    rows: DataFrame,
    ranks: DataFrame,
    stage_fn: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Compute correlations as in `pearson`, using the rank that `ranks` assigns to each `column_name` and `value`.

    Rows are split into blocks of bounded size, and only each block's distinct values are joined to their
    ranks. Cells stay dictionary-encoded until the task that aggregates their block maps them to ranks.
    `stage_fn` materialises the blocks so that they stay consistent across task retries.
    """
    columns = rows.columns
    value_type = dict(ranks.dtypes)["value"]

    def reduce_block(chunks: pa.Table, code_ranks: pa.Table) -> pa.Table:
        def decode_ranks(position: int) -> np.ndarray:
            column_chunks, column_ranks = (
                table.filter(pc.equal(table["position"], position))
                for table in (chunks, code_ranks)
            )
            codes = np.frombuffer(
                b"".join(column_chunks.sort_by("start")["codes"].to_pylist()), np.int32
            )
            rank_by_code = np.full(len(codes), np.nan)
            rank_by_code[column_ranks["code"].to_numpy()] = column_ranks[
                "rank"
            ].to_numpy()
            return rank_by_code[codes]

        return _block_sums(
            {name: decode_ranks(position) for position, name in enumerate(columns)}
        )

    typed_df = rows.selectExpr(
        *(f"CAST({name} AS {value_type}) AS {name}" for name in map(quoted, columns))
    )
    blocks = stage_fn(
        typed_df.mapInArrow(
            _dictionary_encode_blocks, _ENCODED_SCHEMA.format(value_type)
        )
    )
    values = blocks.selectExpr(
        "block", "position", "start", "posexplode(numbers) AS (place, value)"
    )
    position_expr = (
        f"int(array_position(array({literals(columns)}), column_name)) - 1 AS position"
    )
    ranks = ranks.selectExpr(position_expr, "value", "rank")
    joined = lookup_join(
        values.filter("value IS NOT NULL"), ranks, ["position", "value"], "left"
    )
    code_ranks = joined.selectExpr("block", "position", "start + place AS code", "rank")
    # Both sides derive from the same DataFrame, so re-alias their columns to avoid ambiguous references.
    chunks, code_ranks = (
        df.toDF(*df.columns).groupBy("block")
        for df in (blocks.drop("numbers"), code_ranks)
    )
    return _merge_block_correlations(
        chunks.cogroup(code_ranks).applyInArrow(reduce_block, _PAIR_STATS_SCHEMA),
        columns,
    )


def cramers_v(rows: DataFrame) -> DataFrame:
    """Compute `pair_count` and Cramér's V (0 to 1) for each pair of string columns with complete observations.

    V is null if either column has only one distinct value in those rows.
    """
    pair_keys = ["column_a", "column_b"]
    stack_args = [
        f"{literals((a, b))}, {quoted(a)}, {quoted(b)}"
        for a, b in combinations(sorted(rows.columns), 2)
    ]
    joint_counts = stage(
        rows.groupBy(*map(quoted, rows.columns))
        .agg(F.expr("count(*) AS _n"))
        .selectExpr(
            "_n",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_a, column_b, a, b)",
        )
        .dropna()
        .groupBy(*pair_keys, "a", "b")
        .agg(F.expr("sum(_n) AS n"))
    )
    with_marginals = joint_counts
    for side in "ab":
        marginal_counts = joint_counts.groupBy(*pair_keys, side).agg(
            F.expr(f"sum(n) AS n_{side}")
        )
        with_marginals = lookup_join(
            with_marginals, marginal_counts, [*pair_keys, side]
        )
    # The conditional frequencies for each value sum to 1, so their total is the number of distinct values.
    degrees_of_freedom = "round(least(sum(n / n_a), sum(n / n_b))) - 1"
    return with_marginals.groupBy(*pair_keys).agg(
        F.expr("sum(n) AS pair_count"),
        F.expr(
            f"sqrt(try_divide(greatest(sum(n / n_a * n / n_b) - 1, 0), {degrees_of_freedom})) AS cramers_v"
        ),
    )

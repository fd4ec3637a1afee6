"""Per-column profiling statistics for any set of named tables.

One scan per table computes the value counts of every column, using map-side partial aggregation.
All other statistics are derived from those counts, so regex matching and numeric parsing run once per
distinct value instead of once per cell, and the number of scans is independent of the number of columns.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagemill.functions.cells import finite_or_null, matches, number, present, stripped
from wagemill.functions.quoting import literal, literals, quoted
from wagemill.operators.joins import lookup_join, union_all
from wagemill.operators.ordering import (
    exact_quantiles,
    cumulative_value_counts,
    quantiles_from_cumulative_counts,
    top_n_per_group,
)
from wagemill.storage.scratch import stage

Tables = Mapping[str, DataFrame]

# DataFrames with one row per profiled column are bounded by schema size, so they are safe to broadcast.
COLUMN_KEYS = ["table_name", "column_name"]

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_CHARACTER_CLASSES = {
    "letters": r"\p{L}",
    "digits": r"\p{Nd}",
    "spaces": r"\p{IsWhite_Space}",
    "others": r"[^\p{L}\p{Nd}\p{IsWhite_Space}]",
    "non_ascii": r"\P{ASCII}",
}


def unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with the column index as `position` and the lowercased string as `cell`."""
    string_casts = ", ".join(f"string({quoted(name)})" for name in df.columns)
    cells = df.selectExpr(f"posexplode(array({string_casts})) AS (position, cell)")
    return cells.selectExpr("position", "lower(cell) AS cell")


def resolve_column_positions(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Replace `position` with `table_name` and `column_name`."""
    return df.selectExpr(
        f"{literal(table_name)} AS table_name",
        f"array({literals(columns)})[position] AS column_name",
        "* EXCEPT (position)",
    )


def column_list(tables: Tables) -> DataFrame:
    """Return one row per table and column."""
    pairs = ", ".join(
        f"({literals((name, column))})"
        for name, df in tables.items()
        for column in df.columns
    )
    return next(iter(tables.values())).sparkSession.sql(
        f"VALUES {pairs} AS listed(table_name, column_name)"
    )


def cell_counts(tables: Tables) -> DataFrame:
    """Count the occurrences (`n`) of each lowercased `cell` value per column, including nulls.

    Every column also gets a placeholder row with `n` = 0, so that empty tables still appear in summaries.
    """
    counts_per_table = [
        resolve_column_positions(
            unpivot_cells(df).groupBy("position", "cell").agg(F.expr("count(*) AS n")),
            name,
            df.columns,
        )
        for name, df in tables.items()
    ]
    return union_all(
        [*counts_per_table, column_list(tables).selectExpr("*", "0L AS n")]
    )


def with_cell_expressions(counts: DataFrame, **expressions: str) -> DataFrame:
    """Add columns derived from `cell`.

    Making them depend on `n` prevents predicate pushdown of later filters below the count aggregation,
    where the expressions would be evaluated for every cell of the table.
    """
    return counts.selectExpr(
        "*",
        *(f"if(n > 0, {expr}, NULL) AS {name}" for name, expr in expressions.items()),
    )


def count_cells_where(condition: str) -> str:
    """Build a SQL aggregate that counts the cells matching a condition."""
    return f"sum(if({condition}, n, 0))"


def _aggregate_per_column(df: DataFrame, *agg_exprs: str) -> DataFrame:
    return df.groupBy(*COLUMN_KEYS).agg(*map(F.expr, agg_exprs))


def _compute_column_stats(counts: DataFrame) -> DataFrame:
    has_text = f"{stripped('text')} <> ''"
    return _aggregate_per_column(
        with_cell_expressions(counts, text=present("cell"), value=number("cell")),
        "sum(n) AS row_count",
        f"{count_cells_where('text IS NULL')} AS missing_count",
        "count(text) AS distinct_count",
        f"{count_cells_where('value IS NOT NULL')} AS numeric_count",
        f"{count_cells_where('value = 0')} AS zero_count",
        f"{count_cells_where(f'value IS NULL AND {has_text}')} AS non_numeric_count",
    )


def column_summary(counts: DataFrame) -> DataFrame:
    """Count each column's missing, distinct and numeric values, and classify it as empty, numeric, text or mixed."""
    return _compute_column_stats(counts).selectExpr(
        *COLUMN_KEYS,
        "row_count",
        "missing_count",
        "try_divide(missing_count, row_count) AS missing_share",
        "distinct_count",
        "numeric_count",
        """CASE WHEN missing_count = row_count THEN 'empty'
                WHEN missing_count + numeric_count = row_count THEN 'numeric'
                WHEN numeric_count = 0 THEN 'text'
                ELSE 'mixed' END AS kind""",
    )


def column_alerts(counts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Flag constant, unique or mostly missing columns, and measures with over 1% zeros or any non-numeric text."""
    is_measure = f"array_contains(array({literals(measures)}), column_name)"
    rules = {
        "constant": ("distinct_count = 1", "row_count - missing_count"),
        "unique": ("row_count > 1 AND distinct_count = row_count", "row_count"),
        "mostly_missing": ("2 * missing_count > row_count", "missing_count"),
        "many_zeros": (f"{is_measure} AND 100 * zero_count > row_count", "zero_count"),
        "non_numeric": (f"{is_measure} AND non_numeric_count > 0", "non_numeric_count"),
    }
    stack_args = ", ".join(
        f"'{alert}', if({condition}, {count_expr}, NULL)"
        for alert, (condition, count_expr) in rules.items()
    )
    return (
        _compute_column_stats(counts)
        .selectExpr(
            *COLUMN_KEYS,
            "row_count",
            f"stack({len(rules)}, {stack_args}) AS (alert, cell_count)",
        )
        .filter("cell_count IS NOT NULL")
        .selectExpr(
            *COLUMN_KEYS, "alert", "cell_count", "cell_count / row_count AS share"
        )
    )


def top_values(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent non-missing values of each column, with their share of the table's rows."""
    values = with_cell_expressions(counts, cell_value=present("cell")).filter(
        "cell_value IS NOT NULL"
    )
    top_n = top_n_per_group(
        values, COLUMN_KEYS, [F.desc("n"), "cell_value"], limit, "value_rank"
    )
    return top_n.join(
        F.broadcast(_aggregate_per_column(counts, "sum(n) AS row_count")), COLUMN_KEYS
    ).selectExpr(
        *COLUMN_KEYS,
        "value_rank",
        "cell_value",
        "n AS value_count",
        "n / row_count AS share",
    )


def extreme_cells(counts: DataFrame, limit: int) -> DataFrame:
    """Return each `text` among the `limit` lowest and highest cells per column, with its `share` of the table's rows.

    Missing values sort highest, and each missing-value marker is listed as null. A value at both ends appears twice.
    """
    candidates = counts.filter("n > 0").selectExpr(
        "*", f"{present('cell')} AS text", "explode(array(true, false)) AS is_low"
    )
    partition_keys = [*COLUMN_KEYS, "is_low"]
    sort_order = [F.asc_nulls_last("low_text"), F.desc_nulls_first("text"), F.desc("n")]
    top_n = top_n_per_group(
        candidates.selectExpr("*", "if(is_low, text, NULL) AS low_text"),
        partition_keys,
        sort_order,
        limit,
        "place",
    )
    cumulative_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    extremes = top_n.withColumn("so_far", F.sum("n").over(cumulative_window)).filter(
        f"so_far - n < {limit} OR text IS NULL"
    )
    return extremes.join(
        F.broadcast(_aggregate_per_column(counts, "sum(n) AS row_count")), COLUMN_KEYS
    ).selectExpr(*COLUMN_KEYS, "text", "n / row_count AS share")


def text_summary(counts: DataFrame) -> DataFrame:
    """Compute length statistics, character class counts and word counts for each column's non-missing values."""

    def build_weighted_sum(expr: str, alias: str) -> str:
        return f"coalesce(sum(n * ({expr})), 0) AS {alias}"

    return _aggregate_per_column(
        with_cell_expressions(counts, text=present("cell")).selectExpr(
            "*", "length(text) AS length"
        ),
        f"{count_cells_where('text IS NOT NULL')} AS value_count",
        "min(length) AS min_length",
        "max(length) AS max_length",
        f"try_divide(sum(n * length), {count_cells_where('text IS NOT NULL')}) AS mean_length",
        *(
            build_weighted_sum(
                f"length - length(regexp_replace(text, {literal(pattern + '++')}, ''))",
                name,
            )
            for name, pattern in _CHARACTER_CLASSES.items()
        ),
        build_weighted_sum(f"regexp_count(text, {literal(_WORD_PATTERN)})", "words"),
    )


def top_words(counts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent words of each column, where a word is a sequence of letters or digits."""
    tokenised = with_cell_expressions(
        counts,
        words=f"regexp_extract_all({present('cell')}, {literal(_WORD_PATTERN)}, 0)",
    )
    # Append each value's distinct words to its full word list, so one explode gives both occurrence and row counts.
    word_lists = tokenised.selectExpr(
        *COLUMN_KEYS,
        "n",
        "size(words) AS uses",
        "concat(words, array_distinct(words)) AS words",
    )
    word_counts = (
        word_lists.selectExpr(
            "* EXCEPT (words)", "posexplode(words) AS (position, word)"
        )
        .groupBy(*COLUMN_KEYS, "word")
        .agg(
            F.expr(f"{count_cells_where('position < uses')} AS occurrences"),
            F.expr(f"{count_cells_where('position >= uses')} AS row_count"),
        )
    )
    top_n = top_n_per_group(
        word_counts, COLUMN_KEYS, [F.desc("occurrences"), "word"], limit, "word_rank"
    )
    return top_n.select(*COLUMN_KEYS, "word_rank", "word", "occurrences", "row_count")


def numeric_value_counts(counts: DataFrame) -> DataFrame:
    """Parse each counted cell as a numeric `value`. Non-numeric cells get a null value and `n` = 0."""
    return with_cell_expressions(counts, value=number("cell")).selectExpr(
        *COLUMN_KEYS, "value", "if(value IS NULL, 0, n) AS n"
    )


def numeric_summary(numeric_counts: DataFrame) -> DataFrame:
    """Compute the range, mean, sample standard deviation, skewness and excess kurtosis of each column.

    Moments are centred on the mean and scaled by half the range to avoid catastrophic cancellation and overflow.
    If even the plain sum overflows, the mean is also computed on scaled values.
    """
    mean_template = "try_divide(sum(n * (value / {0})), sum(n)) * {0}"
    base_stats = _aggregate_per_column(
        numeric_counts,
        "sum(n) AS value_count",
        "min(value) AS min_value",
        "max(value) AS max_value",
        f"coalesce({finite_or_null(mean_template.format(1))}, {mean_template.format('power(2, 64)')}) AS mean_value",
    )
    half_range = "(max_value / 2 - min_value / 2)"
    deviation_expr = f"2 * try_divide(value / 2 - mean_value / 2, {half_range}) AS z"
    centred = numeric_counts.join(F.broadcast(base_stats), COLUMN_KEYS).selectExpr(
        "*", deviation_expr
    )
    moments = centred.groupBy(*base_stats.columns).agg(
        F.expr(f"{count_cells_where('value = 0')} AS zero_count"),
        F.expr(f"{count_cells_where('value < 0')} AS negative_count"),
        *(
            F.expr(f"try_divide(sum(n * power(z, {k})), value_count) AS m{k}")
            for k in (2, 3, 4)
        ),
    )
    return moments.selectExpr(
        *COLUMN_KEYS,
        *(
            "value_count",
            "zero_count",
            "negative_count",
            "min_value",
            "max_value",
            "mean_value",
        ),
        f"if(value_count > 1, {half_range} * sqrt(coalesce(m2, 0) * value_count / (value_count - 1)), NULL) AS stddev",
        "try_divide(m3, power(m2, 1.5D)) AS skewness",
        "try_divide(m4, m2 * m2) - 3 AS kurtosis",
    )


def rank_numeric_values(numeric_counts: DataFrame) -> DataFrame:
    """Stage the cumulative counts of each column's distinct numeric values for reuse in quantiles and ranks."""
    return stage(
        cumulative_value_counts(numeric_counts.filter("value IS NOT NULL"), COLUMN_KEYS)
    )


def quantile_summary(cumulative_counts: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Compute exact quantiles, interquartile range and median absolute deviation for each column of a `column_list`."""
    probabilities = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    quantiles = quantiles_from_cumulative_counts(
        cumulative_counts, COLUMN_KEYS, probabilities
    )
    deviations = cumulative_counts.join(F.broadcast(quantiles), COLUMN_KEYS).selectExpr(
        *COLUMN_KEYS, "abs(value - p50) AS value", "n"
    )
    return _aggregate_per_column(
        union_all(
            [
                columns_df,
                quantiles,
                exact_quantiles(deviations, COLUMN_KEYS, {"mad": 0.5}),
            ]
        ).coalesce(1),
        "coalesce(max(value_count), 0) AS value_count",
        *(f"max({name}) AS {name}" for name in probabilities),
        "max(p75 - p25) AS iqr",
        "max(mad) AS mad",
    )


def histogram(numeric_counts: DataFrame, num_bins: int = 50) -> DataFrame:
    """Count values in equal-width bins between each column's minimum and maximum, including empty bins."""
    values = numeric_counts.filter("value IS NOT NULL")
    ranges = _aggregate_per_column(values, "min(value) AS lo", "max(value) AS hi")
    bin_expr = f"int(if(lo = hi, 0, least(floor(({num_bins} * (value - lo)) / (hi - lo)), {num_bins - 1}))) + 1"
    # A plain join would add a not-null key filter to this branch of `ranges`, so Spark would compute it twice.
    with_ranges = lookup_join(values, F.broadcast(ranges), COLUMN_KEYS, "left")
    binned_values = with_ranges.selectExpr(
        *ranges.columns, f"{bin_expr} AS bin_no", "n"
    )
    empty_bins = ranges.selectExpr(
        "*", f"explode(sequence(1, if(lo = hi, 1, {num_bins}))) AS bin_no", "0L AS n"
    )
    bin_counts = (
        binned_values.unionByName(empty_bins)
        .groupBy(*ranges.columns, "bin_no")
        .agg(F.expr("sum(n) AS value_count"))
    )
    return bin_counts.selectExpr(
        *COLUMN_KEYS,
        "bin_no",
        f"lo + (bin_no - 1) * (hi - lo) / {num_bins} AS lower_bound",
        f"lo + bin_no * (hi - lo) / {num_bins} AS upper_bound",
        "value_count",
    )


def extreme_values(numeric_counts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the `lowest` and `highest` distinct numeric values of each column, ranking the most extreme first."""
    values = (
        numeric_counts.filter("value IS NOT NULL")
        .groupBy(*COLUMN_KEYS, "value")
        .agg(F.expr("sum(n) AS value_count"))
    )
    candidates = values.selectExpr(
        "*", "stack(2, 'lowest', value, 'highest', -value) AS (side, inward)"
    )
    top_n = top_n_per_group(
        candidates, [*COLUMN_KEYS, "side"], ["inward"], limit, "value_rank"
    )
    return top_n.select(*COLUMN_KEYS, "side", "value_rank", "value", "value_count")


def character_counts(counts: DataFrame) -> DataFrame:
    """Count and classify every character in each column's non-missing values."""
    character_lists = with_cell_expressions(
        counts, characters=f"regexp_extract_all({present('cell')}, '(?s).', 0)"
    )
    characters = character_lists.selectExpr(
        *COLUMN_KEYS, "n", "explode(characters) AS symbol"
    )
    when_clauses = (
        f"WHEN {matches('symbol', pattern)} THEN '{name}'"
        for name, pattern in _CHARACTER_CLASSES.items()
    )
    return characters.groupBy(*COLUMN_KEYS, "symbol").agg(
        F.expr("ascii(symbol) AS code_point"),
        F.expr(f"CASE {' '.join(when_clauses)} END AS character_class"),
        F.expr("sum(n) AS occurrences"),
    )

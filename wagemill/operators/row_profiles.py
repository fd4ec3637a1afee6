"""Row-level profiling: counts, duplicates, samples and missing-value patterns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagemill.functions.cells import isolate_codegen, present
from wagemill.functions.quoting import literal, literals, quoted
from wagemill.operators.cleaning import mask_missing
from wagemill.operators.column_profiles import Tables, extreme_cells
from wagemill.operators.joins import union_all

# Cells are lowercased, so an uppercase letter can delimit them without escaping.
_SEPARATOR = "X"

# Masking and shuffling a row costs far more than scanning it, so it only pays off for a small fraction of a table.
_MAX_BOUNDARY_KEY_FRACTION = 0.05


def _count_row_occurrences(
    rows: DataFrame, keys: Sequence[str] = ("packed",)
) -> DataFrame:
    """Count rows as `copies`, grouped by `keys`: SQL expressions over `packed`, the row's concatenated cells.

    A single concatenated key hashes faster and shuffles far fewer bytes than one key per column.
    """
    normalised_exprs = (
        present(f"lower(string({quoted(name)}))") for name in rows.columns
    )
    cells_sql = ", ".join(
        isolate_codegen(f"coalesce({expr}, '')") for expr in normalised_exprs
    )
    keyed = rows.selectExpr(
        f"concat_ws('{_SEPARATOR}', {cells_sql}) AS packed"
    ).selectExpr(*keys)
    return keyed.groupBy(*keyed.columns).agg(F.expr("count(*) AS copies"))


def compute_overview(tables: Tables) -> DataFrame:
    """Count the rows, columns, missing cells and duplicate rows in each table.

    Only counts are returned, so each row is shuffled as a SHA-256 digest of its cells, regardless of its width.
    """

    def profile_table(name: str, rows: DataFrame) -> DataFrame:
        missing_count = f"{len(rows.columns)} - size(array_remove(split(packed, '{_SEPARATOR}'), '')) AS gaps"
        return _count_row_occurrences(
            rows, [missing_count, "unhex(sha2(packed, 256)) AS digest"]
        ).selectExpr(
            f"{literal(name)} AS table_name",
            "coalesce(sum(copies), 0) AS row_count",
            f"{len(rows.columns)} AS column_count",
            "coalesce(sum(gaps * copies), 0) AS missing_cells",
            f"sum(gaps * copies) / (sum(copies) * {len(rows.columns)}) AS missing_share",
            "count(*) AS distinct_rows",
            "coalesce(sum(copies - 1), 0) AS surplus_rows",
        )

    return union_all(profile_table(name, rows) for name, rows in tables.items())


def overview_from_summaries(columns: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Derive the `compute_overview` result from `column_summary` and `duplicate_rows` output, without a table scan."""
    summaries = union_all([columns, duplicates.select("table_name", "copies")])
    return summaries.groupBy("table_name").agg(
        F.expr("max(row_count) AS row_count"),
        F.expr("int(count(column_name)) AS column_count"),
        F.expr("sum(missing_count) AS missing_cells"),
        F.expr("try_divide(sum(missing_count), sum(row_count)) AS missing_share"),
        F.expr("max(row_count) - coalesce(sum(copies - 1), 0) AS distinct_rows"),
        F.expr("coalesce(sum(copies - 1), 0) AS surplus_rows"),
    )


def duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return each duplicated row with its count as `copies`, after normalising case and missing-value markers."""
    duplicates = (
        _count_row_occurrences(rows)
        .filter("copies > 1")
        .selectExpr(f"split(packed, '{_SEPARATOR}') AS cells", "copies")
    )
    cell_exprs = (
        f"nullif(cells[{i}], '') AS {quoted(name)}"
        for i, name in enumerate(rows.columns)
    )
    return duplicates.selectExpr(*cell_exprs, "copies")


def find_duplicate_keys(rows: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Return each duplicated key with its row count and distinct value count, ignoring keys that contain nulls."""
    key_counts = (
        rows.dropna(subset=list(key))
        .groupBy(*key)
        .agg(
            F.expr("count(*) AS row_count"),
            F.count_distinct(value).alias("distinct_values"),
        )
    )
    return key_counts.filter("row_count > 1")


def _filter_matching_rows(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Semi-join `rows` to a small, already masked `lookup`, masking only the join columns for the comparison."""
    key_exprs = (
        present(f"lower({quoted(name)})") if dtype == "string" else quoted(name)
        for name, dtype in lookup.dtypes
    )
    lookup_cols = [f"_wanted_{i}" for i in range(len(lookup.columns))]
    join_conditions = [
        F.expr(f"{expr} <=> {name}") for expr, name in zip(key_exprs, lookup_cols)
    ]
    return rows.join(
        F.broadcast(lookup.toDF(*lookup_cols)), join_conditions, "left_semi"
    )


def find_boundary_keys(
    tables: Tables,
    counts: DataFrame,
    sort_keys: Mapping[str, Sequence[str]],
    count: int,
) -> Tables:
    """Use `cell_counts` output to find the first sort key's values in each table's `first_and_last_rows`.

    Omits a table if too many rows have those values, or if the column is not a string and so sorts differently.
    Collects at most `count` values from each end of each table.
    """
    columns = {name: sort_keys[name][0] for name in tables}
    sort_column_sql = f"map({literals(text for pair in columns.items() for text in pair)})[table_name]"
    cells = extreme_cells(
        counts.filter(f"column_name = {sort_column_sql}"), count
    ).collect()
    keys = {}
    for name, column in columns.items():
        table_cells = [cell for cell in cells if cell.table_name == name]
        if (column, "string") in tables[name].dtypes and sum(
            cell.share for cell in table_cells
        ) <= _MAX_BOUNDARY_KEY_FRACTION:
            key_values = F.lit([cell.text for cell in table_cells]).cast(
                "array<string>"
            )
            keys[name] = counts.sparkSession.range(1, numPartitions=1).select(
                F.explode(key_values).alias(column)
            )
    return keys


def first_and_last_rows(
    rows: DataFrame,
    sort_keys: Sequence[str],
    count: int = 10,
    known_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the first and last `count` rows, ordered by `sort_keys` and then all other columns, nulls last.

    Each task keeps only `count` rows per end as it scans, which avoids any large sort, shuffle or materialisation.
    The boundaries are found from the sort keys alone, and only matching rows are compared on all columns.
    This takes two scans per end. With `known_keys` from `find_boundary_keys`, a single scan covers both ends.
    """
    order_by = [
        quoted(name)
        for name in (
            *sort_keys,
            *(name for name in rows.columns if name not in sort_keys),
        )
    ]
    ascending = list(map(F.asc_nulls_last, order_by))
    descending = list(map(F.desc_nulls_first, order_by))
    keys = order_by[: len(sort_keys)]

    def select_top_rows(sort_order: list[Column]) -> DataFrame:
        candidates = rows
        if known_keys is not None:
            # The shuffle is identical for both ends, so Spark reuses the exchange and scans only once.
            candidates = _filter_matching_rows(rows, known_keys).hint(
                "rebalance", *map(F.col, order_by)
            )
        elif keys:
            boundary_keys = (
                mask_missing(rows.select(*keys))
                .orderBy(*sort_order[: len(keys)])
                .limit(count)
            )
            candidates = _filter_matching_rows(rows, boundary_keys)
        return mask_missing(candidates).orderBy(*sort_order).limit(count)

    boundary_rows = union_all(
        select_top_rows(sort_order).selectExpr(f"'{section}' AS section", "*")
        for section, sort_order in (("first", ascending), ("last", descending))
    )
    numbered = boundary_rows.withColumn(
        "row_no", F.row_number().over(Window.partitionBy("section").orderBy(*ascending))
    )
    return numbered.selectExpr("section", "row_no", *map(quoted, rows.columns))


def missing_patterns(rows: DataFrame) -> DataFrame:
    """Count rows per combination of null columns. The schema bounds the combinations, so one task computes the total."""
    null_columns = ", ".join(
        f"if({quoted(name)} IS NULL, {literal(name)}, NULL)" for name in rows.columns
    )
    null_count = " + ".join(f"int({quoted(name)} IS NULL)" for name in rows.columns)
    patterns = rows.selectExpr(
        f"concat_ws(',', {null_columns}) AS missing_columns",
        f"{null_count} AS missing_count",
    )
    pattern_counts = patterns.groupBy(*patterns.columns).agg(
        F.expr("count(*) AS row_count")
    )
    return pattern_counts.selectExpr("*", "row_count / sum(row_count) OVER () AS share")

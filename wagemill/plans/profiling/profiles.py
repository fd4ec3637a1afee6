"""Exact profiles of the two raw tables.

Values are lowercased but not trimmed before comparison, and a value is missing if it is null, empty or a
missing-value marker. Each section is a standalone job, and `profile_raw_layer` stores them all.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from wagemill.functions.quoting import literal, literals
from wagemill.operators import column_profiles, row_profiles
from wagemill.operators.cleaning import coerce_numeric
from wagemill.operators.column_profiles import (
    COLUMN_KEYS,
    Tables,
    cell_counts,
    numeric_value_counts,
    rank_numeric_values,
)
from wagemill.operators.correlation import pearson, rank_correlation
from wagemill.operators.joins import union_all
from wagemill.operators.ordering import mean_ranks
from wagemill.plans.conditions import equals_if_given
from wagemill.schemas import MEASURES, SKILL_COLUMNS, WAGE_COLUMNS, WAGE_MEASURES
from wagemill.session import run_concurrently
from wagemill.sources.inputs import Source, declared_columns, read_input
from wagemill.storage.scratch import Workspace, stage
from wagemill.storage.warehouse import Warehouse

PROFILE_TITLES = {
    "wage_estimates": "Raw wage estimates",
    "skill_ratings": "Raw skill ratings",
}

ALL_COLUMNS = (*WAGE_COLUMNS, *SKILL_COLUMNS)
TEXT_COLUMNS = tuple(name for name in ALL_COLUMNS if name not in MEASURES)

_FREE_TEXT_COLUMNS = ("area_title", "occ_title", "footnote", "title", "element_name")
_SAMPLE_ORDER = {
    "wage_estimates": ("occ_code", "prim_state"),
    "skill_ratings": ("onet_soc_code", "element_id"),
}
_SAMPLE_ROWS = 10


def read_raw_tables(
    spark: SparkSession, source: Source, columns: Collection[str] = ALL_COLUMNS
) -> Tables:
    """Read the given columns of each raw table, keyed by table name. Tables with none of the columns are omitted."""
    columns_by_table = {
        name: [column for column in declared_columns(name) if column in columns]
        for name in PROFILE_TITLES
    }
    return {
        name: read_input(spark, source, name, selected)
        for name, selected in columns_by_table.items()
        if selected
    }


def count_measure_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each numeric value in each measure."""
    return numeric_value_counts(cell_counts(read_raw_tables(spark, source, MEASURES)))


def read_measure_tables(spark: SparkSession, source: Source) -> Tables:
    """Read the measure columns of each raw table, coerced to numeric."""
    return {
        name: coerce_numeric(df, df.columns)
        for name, df in read_raw_tables(spark, source, MEASURES).items()
    }


def _union_with_table_name(tables: Tables) -> DataFrame:
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in tables.items()
    )


def apply_per_table(
    operator: Callable[[DataFrame], DataFrame], tables: Tables
) -> DataFrame:
    """Apply `operator` to each table and union the results, adding a `table_name` column."""
    return _union_with_table_name({name: operator(df) for name, df in tables.items()})


def _filter_counts_by_column(counts: DataFrame, columns: Collection[str]) -> DataFrame:
    return counts.filter(f"column_name IN ({literals(columns)})")


def profile_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows, columns, missing cells and duplicate rows of each raw table."""
    return row_profiles.compute_overview(read_raw_tables(spark, source))


def profile_sample(
    spark: SparkSession,
    source: Source,
    table: str = "wage_estimates",
    count: int = _SAMPLE_ROWS,
    known_keys: DataFrame | None = None,
) -> DataFrame:
    """Return the first and last rows of a raw table, in a deterministic order independent of storage layout."""
    return row_profiles.first_and_last_rows(
        read_input(spark, source, table), _SAMPLE_ORDER[table], count, known_keys
    )


def profile_top_values(spark: SparkSession, source: Source) -> DataFrame:
    """List the ten most frequent values of every raw column."""
    return column_profiles.top_values(cell_counts(read_raw_tables(spark, source)))


def profile_text(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the lengths, character classes and word counts of the raw columns that are not measures."""
    return column_profiles.text_summary(
        cell_counts(read_raw_tables(spark, source, TEXT_COLUMNS))
    )


def profile_words(spark: SparkSession, source: Source) -> DataFrame:
    """List the twenty most frequent words in titles, skill names and footnotes."""
    return column_profiles.top_words(
        cell_counts(read_raw_tables(spark, source, _FREE_TEXT_COLUMNS))
    )


def profile_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag raw columns that are constant, unique or mostly missing, and measures with many zeros or any text."""
    return column_profiles.column_alerts(
        cell_counts(read_raw_tables(spark, source)), MEASURES
    )


def profile_missing_patterns(spark: SparkSession, source: Source) -> DataFrame:
    """Count the missing-value patterns across the wage measures, treating non-numeric values as missing."""
    measures = read_input(spark, source, "wage_estimates", WAGE_MEASURES)
    return row_profiles.missing_patterns(coerce_numeric(measures, WAGE_MEASURES))


def profile_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise the range, mean, dispersion and distribution shape of every measure."""
    return column_profiles.numeric_summary(count_measure_values(spark, source))


def profile_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact quantiles and two outlier-robust dispersion statistics for every measure."""
    columns = column_profiles.column_list(read_raw_tables(spark, source, MEASURES))
    return column_profiles.quantile_summary(
        rank_numeric_values(count_measure_values(spark, source)), columns
    )


def profile_histogram(spark: SparkSession, source: Source, bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram of every measure."""
    return column_profiles.histogram(count_measure_values(spark, source), bins)


def profile_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation of every pair of measures within a raw table."""
    return apply_per_table(pearson, read_measure_tables(spark, source))


def _compute_rank_correlations(
    tables: Tables, ranked_values: DataFrame, workspace: Workspace
) -> DataFrame:
    ranks = mean_ranks(ranked_values, COLUMN_KEYS)
    correlations = {
        name: rank_correlation(
            df, ranks.filter(ranks.table_name == name), workspace.stage
        )
        for name, df in tables.items()
    }
    return _union_with_table_name(correlations).withColumnRenamed(
        "correlation", "rank_correlation"
    )


def profile_rank_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute rank correlations, which are less sensitive to outliers. Each measure is ranked once over its table."""
    ranked_values = rank_numeric_values(count_measure_values(spark, source))
    with Workspace() as workspace:
        return stage(
            _compute_rank_correlations(
                read_measure_tables(spark, source), ranked_values, workspace
            )
        )


def _union_as_json(tables: Tables, *kept: str) -> DataFrame:
    """Union tables with different schemas, serialising all columns except `kept` as JSON in `cells`."""
    json_expr = f"to_json(struct(* EXCEPT ({', '.join(kept)}))) AS cells"
    return _union_with_table_name(
        {name: df.selectExpr(*kept, json_expr) for name, df in tables.items()}
    )


def with_profile_title(profile: DataFrame) -> DataFrame:
    """Prepend a `profile_title` column, looked up by each row's `table_name`."""
    titles = literals(text for pair in PROFILE_TITLES.items() for text in pair)
    return profile.selectExpr(f"map({titles})[table_name] AS profile_title", "*")


def _combine_sections(**sections: DataFrame) -> DataFrame:
    """Union the sections, nesting all columns except `table_name` in a struct column named after each section."""
    return union_all(
        df.selectExpr("table_name", f"struct(* EXCEPT (table_name)) AS {name}")
        for name, df in sections.items()
    )


def _extract_section(profile: DataFrame, name: str) -> DataFrame:
    return profile.filter(profile[name].isNotNull()).select("table_name", f"{name}.*")


def profile_raw_layer(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store a titled profile of each raw table as a health check, and return the per-column summary.

    A single write overwrites `profile.sections` with one struct column per section, which `read_profile` unpacks.
    Most sections reuse the same value counts, and the correlation and missing-pattern sections reuse the same
    parsed measures. The sample and duplicate sections need full rows, so they scan the raw tables directly;
    the sample filters on boundary keys derived from the counts.
    """
    tables = read_raw_tables(spark, source)
    workspace = Workspace()

    def build_row_sections(counts: DataFrame) -> DataFrame:
        boundary_keys = row_profiles.find_boundary_keys(
            tables, counts, _SAMPLE_ORDER, _SAMPLE_ROWS
        )
        samples = {
            name: profile_sample(
                spark, source, name, known_keys=boundary_keys.get(name)
            )
            for name in tables
        }
        duplicates = {
            name: row_profiles.duplicate_rows(df) for name, df in tables.items()
        }
        sections = _combine_sections(
            sample=_union_as_json(samples, "section", "row_no"),
            duplicate_rows=_union_as_json(duplicates, "copies"),
        )
        return workspace.stage(sections)

    def build_measure_sections(measures: Tables) -> DataFrame:
        sections = _combine_sections(
            correlations=apply_per_table(pearson, measures),
            missing_patterns=apply_per_table(row_profiles.missing_patterns, measures),
        )
        return workspace.stage(sections)

    def build_count_sections(counts: DataFrame, numeric_counts: DataFrame) -> DataFrame:
        sections = _combine_sections(
            columns=column_profiles.column_summary(counts),
            alerts=column_profiles.column_alerts(counts, MEASURES),
            top_values=column_profiles.top_values(counts),
            text=column_profiles.text_summary(
                _filter_counts_by_column(counts, TEXT_COLUMNS)
            ),
            words=column_profiles.top_words(
                _filter_counts_by_column(counts, _FREE_TEXT_COLUMNS)
            ),
            numeric=column_profiles.numeric_summary(numeric_counts),
            histogram=column_profiles.histogram(numeric_counts),
        )
        return workspace.stage(sections)

    def build_column_sections(counts: DataFrame, measures: Tables) -> DataFrame:
        ranked_values = rank_numeric_values(
            numeric_value_counts(_filter_counts_by_column(counts, MEASURES))
        )
        columns = column_profiles.column_list(measures)
        # The ranked values are already parsed. Rows with `n` = 0 keep measures with no numeric values in the summary.
        numeric_counts = union_all(
            [
                ranked_values.select(*COLUMN_KEYS, "value", "n"),
                columns.selectExpr("*", "0L AS n").coalesce(1),
            ]
        )
        sections = run_concurrently(
            spark,
            lambda: build_count_sections(counts, numeric_counts),
            lambda: workspace.stage(
                _combine_sections(
                    rank_correlations=_compute_rank_correlations(
                        measures, ranked_values, workspace
                    )
                )
            ),
            lambda: workspace.stage(
                _combine_sections(
                    quantiles=column_profiles.quantile_summary(ranked_values, columns)
                )
            ),
        )
        return union_all(sections)

    with workspace:
        counts, measures = run_concurrently(
            spark,
            lambda: workspace.stage(cell_counts(tables)),
            lambda: {
                name: workspace.stage(df)
                for name, df in read_measure_tables(spark, source).items()
            },
        )
        staged = run_concurrently(
            spark,
            lambda: build_column_sections(counts, measures),
            lambda: build_row_sections(counts),
            lambda: build_measure_sections(measures),
        )
        combined = union_all(staged)
        overview = row_profiles.overview_from_summaries(
            _extract_section(combined, "columns"),
            _extract_section(combined, "duplicate_rows"),
        )
        profile = with_profile_title(
            union_all([combined, _combine_sections(overview=overview)])
        )
        stored = (
            (warehouse or Warehouse.scratch(spark))
            .table("profile", "sections")
            .replace(profile)
        )
    return _extract_section(stored, "columns")


def read_profile(
    warehouse: Warehouse, table: str | None = None
) -> dict[str, DataFrame]:
    """Read the stored, titled profile of one raw table (both by default), keyed by section name."""
    stored = (
        warehouse.table("profile", "sections")
        .read()
        .filter(equals_if_given("table_name", table))
    )
    return {
        name: with_profile_title(_extract_section(stored, name))
        for name in stored.drop("profile_title", "table_name").columns
    }

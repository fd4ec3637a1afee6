"""Data quality checks that report issues in the raw tables and how curation and the views would handle them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.cells import cleaned, number, present, stripped
from wagemill.functions.codes import is_code, parent_code
from wagemill.operators.cleaning import lowercase_values
from wagemill.operators.column_profiles import (
    cell_counts,
    count_cells_where,
    with_cell_expressions,
)
from wagemill.operators.joins import lookup_join, union_all
from wagemill.operators.ordering import exact_quantiles
from wagemill.operators.row_profiles import find_duplicate_keys, duplicate_rows
from wagemill.plans.conditions import all_not_null, equals_if_given
from wagemill.plans.profiling.profiles import read_raw_tables
from wagemill.schemas import (
    CURATED_WAGE_COLUMNS,
    DEFAULT_STATE,
    ESTIMATE_KEY,
    RATING_KEY,
    WAGE_MEASURES,
)
from wagemill.sources.inputs import Source, read_cleaned, read_input
from wagemill.storage.scratch import stage

_CODE_COLUMNS = {"wage_estimates": "occ_code", "skill_ratings": "onet_soc_code"}


def check_duplicate_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate raw wage rows. The comparison is case-insensitive but does not trim whitespace."""
    return duplicate_rows(read_input(spark, source, "wage_estimates"))


def check_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate estimate and rating keys. More than one distinct value for a key indicates a conflict."""

    def find_table_duplicates(
        table: str, key_columns: tuple[str, ...], value_column: str
    ) -> DataFrame:
        duplicates = find_duplicate_keys(
            read_cleaned(spark, source, table, [*key_columns, value_column]),
            key_columns,
            value_column,
        )
        return duplicates.withColumnRenamed(_CODE_COLUMNS[table], "code").withColumn(
            "table_name", F.lit(table)
        )

    duplicate_dfs = [
        find_table_duplicates("wage_estimates", ESTIMATE_KEY, "a_mean"),
        find_table_duplicates("skill_ratings", RATING_KEY, "data_value"),
    ]
    return union_all(duplicate_dfs).select(
        "table_name",
        "code",
        "area",
        "naics",
        "element_id",
        "scale_id",
        "row_count",
        "distinct_values",
    )


def check_code_format(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occupation codes that are valid, valid but padded, malformed or missing, with an example of each."""
    counts = cell_counts(
        {
            table: read_input(spark, source, table, [column])
            for table, column in _CODE_COLUMNS.items()
        }
    )
    status_expr = f"""
        CASE WHEN code IS NULL THEN 'missing'
             WHEN {is_code('code')} THEN 'valid'
             WHEN {is_code(stripped('code'))} THEN 'padded'
             ELSE 'malformed' END AS status
    """
    codes = with_cell_expressions(
        counts.filter("n > 0"), code=present("cell")
    ).selectExpr("*", status_expr)
    return codes.groupBy("table_name", "status").agg(
        F.expr("sum(n) AS row_count"),
        F.expr("count(code) AS distinct_codes"),
        F.expr("min(code) AS example"),
    )


def check_non_numeric(spark: SparkSession, source: Source) -> DataFrame:
    """List the non-numeric values in the wage measures, which curation would silently coerce to null."""
    counts = cell_counts(read_raw_tables(spark, source, WAGE_MEASURES))
    tokens = with_cell_expressions(
        counts, token=f"if({number('cell')} IS NULL, {cleaned('cell')}, NULL)"
    )
    return (
        tokens.filter("token IS NOT NULL")
        .groupBy("column_name", "token")
        .agg(F.expr("sum(n) AS row_count"))
    )


def cleaning_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile raw and curated wages by counting, per column, the values nulled (by reason), trimmed or kept."""
    outcomes = {
        "was_null": "cell IS NULL",
        "blank": f"{stripped('cell')} = ''",
        "marker": f"{present('cell')} IS NULL",
        "not_number": f"is_measure AND {number('cell')} IS NULL",
        "stripped": f"{stripped('cell')} <> cell",
        "kept": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN {i}" for i, condition in enumerate(outcomes.values())
    )
    return (
        cell_counts(read_raw_tables(spark, source, CURATED_WAGE_COLUMNS))
        .withColumn("is_measure", F.col("column_name").isin(*WAGE_MEASURES))
        .selectExpr("column_name", "n", f"CASE {when_clauses} END AS outcome")
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"{count_cells_where(f'outcome = {i}')} AS {name}")
                for i, name in enumerate(outcomes)
            )
        )
    )


def check_join_coverage(
    spark: SparkSession, source: Source, state: str = DEFAULT_STATE
) -> DataFrame:
    """Report each parent code's join status. The views drop codes with no wages, no children or no rows in `state`."""
    wages = read_cleaned(
        spark, source, "wage_estimates", ["occ_code", "prim_state"]
    ).selectExpr(
        "occ_code",
        "true AS is_wage",
        f"{equals_if_given('prim_state', state)} AS in_state",
    )
    skills = lowercase_values(
        read_input(spark, source, "skill_ratings", ["onet_soc_code"])
    )
    children = (
        skills.groupBy("onet_soc_code")
        .count()
        .withColumn("occ_code", F.expr(parent_code("onet_soc_code")))
    )
    parents = (
        union_all([wages, children])
        .filter("occ_code IS NOT NULL")
        .groupBy("occ_code")
        .agg(
            F.expr("count(is_wage) AS wage_rows"),
            F.expr("count_if(in_state) AS state_rows"),
            F.expr("coalesce(sum(count), 0) AS skill_rows"),
            F.expr("count(count) AS child_codes"),
        )
    )
    return parents.selectExpr(
        "*",
        """CASE WHEN wage_rows = 0 THEN 'no_wages'
                WHEN skill_rows = 0 THEN 'no_children'
                WHEN state_rows = 0 THEN 'not_in_state'
                ELSE 'matched' END AS status""",
    )


def check_title_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find codes with multiple titles, reporting the minimum title (used by the views) and the most frequent one."""
    wages = read_cleaned(spark, source, "wage_estimates", ["occ_code", "occ_title"])
    title_counts = (
        wages.groupBy("occ_code", "occ_title").agg(F.expr("count(*) AS n")).dropna()
    )
    codes = title_counts.groupBy("occ_code").agg(
        F.expr("count(*) AS title_count"),
        F.expr("sum(n) AS row_count"),
        F.expr("min(occ_title) AS smallest_title"),
        F.expr("min_by(occ_title, struct(-n, occ_title)) AS usual_title"),
        F.expr("max(n) AS usual_rows"),
    )
    return codes.filter("title_count > 1")


def check_wage_outliers(
    spark: SparkSession, source: Source, reach: float = 3.0
) -> DataFrame:
    """Flag annual mean wages more than `reach` interquartile ranges outside their occupation's exact quartiles."""
    wages = read_cleaned(
        spark,
        source,
        "wage_estimates",
        ["occ_code", "area", "naics", "prim_state", "a_mean"],
    )
    wages = wages.filter(all_not_null("occ_code", "a_mean"))
    counts = wages.groupBy("occ_code", F.col("a_mean").alias("value")).agg(
        F.expr("count(*) AS n")
    )
    quartiles = stage(
        exact_quantiles(counts, ["occ_code"], {"q1": 0.25, "q3": 0.75}).drop(
            "value_count"
        )
    )
    margin = f"{float(reach)}D * (q3 - q1)"
    side_expr = f"CASE WHEN a_mean < q1 - {margin} THEN 'low' WHEN a_mean > q3 + {margin} THEN 'high' END AS side"
    return (
        lookup_join(wages, quartiles, ["occ_code"])
        .selectExpr("*", side_expr)
        .filter("side IS NOT NULL")
    )

"""Validation that splits the raw wage rows into accepted and quarantined tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.cells import FOOTNOTE_MARKERS, cleaned, number
from wagemill.functions.quoting import literals
from wagemill.operators.joins import lookup_join
from wagemill.plans.conditions import HAS_INVALID_CODE, all_not_null
from wagemill.schemas import ESTIMATE_KEY, WAGE_MEASURES
from wagemill.session import run_concurrently
from wagemill.sources.inputs import Source, clean_sheet, read_input
from wagemill.storage.scratch import stage
from wagemill.storage.warehouse import Warehouse

_IDENTITY_COLUMNS = (*ESTIMATE_KEY, "prim_state")
_VALIDATION_CHECKS = ("bad_code", "missing_key", "non_numeric", "duplicate_key")


def _flag_failed_checks(raw_df: DataFrame) -> DataFrame:
    """Return each row as the struct `original`, with its cleaned identifier columns and a failure flag per check."""
    is_invalid_number = f"{number('cell')} IS NULL AND {cleaned('cell')} NOT IN ({literals(FOOTNOTE_MARKERS)})"
    non_numeric_expr = f"exists(array({', '.join(WAGE_MEASURES)}), cell -> {is_invalid_number}) IS TRUE AS non_numeric"
    cleaned_df = clean_sheet(
        raw_df.selectExpr("struct(*) AS original", *_IDENTITY_COLUMNS, non_numeric_expr)
    )
    key_counts = (
        clean_sheet(raw_df.select(*ESTIMATE_KEY))
        .groupBy(*ESTIMATE_KEY)
        .agg(F.expr("count(*) AS copies"))
    )
    duplicate_keys = stage(key_counts.filter("copies > 1")).filter(
        all_not_null(*ESTIMATE_KEY)
    )
    return lookup_join(cleaned_df, duplicate_keys, ESTIMATE_KEY, "left").selectExpr(
        "original",
        *_IDENTITY_COLUMNS,
        f"{HAS_INVALID_CODE} AS bad_code",
        f"NOT {all_not_null('area', 'naics', 'prim_state')} AS missing_key",
        "non_numeric",
        "copies IS NOT NULL AS duplicate_key",
    )


def quarantine_wage_rows(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the raw wage rows, and return the identifier columns and check results of those that fail.

    A row fails if it has a malformed code, an incomplete key, a measure that is neither numeric nor a
    footnote marker, or a duplicate key. A single write routes each row, unchanged and with its failure
    `reasons`, to `quality.quarantined_wages`, or to `quality.accepted_wages` if it passes every check.
    Raises `RuntimeError` if the two row counts do not sum to the input row count.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_df = read_input(spark, source, "wage_estimates")
    reasons_expr = (
        "array_compact(array("
        + ", ".join(f"if({check}, '{check}', NULL)" for check in _VALIDATION_CHECKS)
        + ")) AS reasons"
    )
    table_name_expr = f"if({' OR '.join(_VALIDATION_CHECKS)}, 'quarantined_wages', 'accepted_wages') AS table_name"
    validated_df = _flag_failed_checks(raw_df).selectExpr(
        "original.*", reasons_expr, table_name_expr
    )
    table_names = ["accepted_wages", "quarantined_wages"]
    accepted_df, quarantined_df = warehouse.replace_split(
        "quality", validated_df, "table_name", table_names
    )

    input_count, *output_counts = run_concurrently(
        spark, raw_df.count, accepted_df.count, quarantined_df.count
    )
    if sum(output_counts) != input_count:
        raise RuntimeError(
            f"{input_count} wage rows were split into {output_counts[0]} accepted and {output_counts[1]} quarantined."
        )
    failure_flags = (
        f"array_contains(reasons, '{check}') AS {check}" for check in _VALIDATION_CHECKS
    )
    return clean_sheet(quarantined_df.selectExpr(*_IDENTITY_COLUMNS, *failure_flags))

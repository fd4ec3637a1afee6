"""Load and audit landed wage archives and skills workbooks."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.quoting import literals
from wagemill.operators.joins import lookup_join, union_all
from wagemill.operators.partitioning import repartition_small_input
from wagemill.session import run_concurrently
from wagemill.sources.inputs import Source, declared_columns, read_input
from wagemill.sources.workbooks import (
    read_archive_members,
    read_sheets,
    rejected_files,
    extract_sheet_rows,
)
from wagemill.storage.scratch import Workspace, stage
from wagemill.storage.warehouse import Warehouse

# The target raw table for each workbook input, and whether the input arrives as ZIP archives.
RAW_TABLES = {"wage_archives": "wage_estimates", "skill_workbooks": "skill_ratings"}
_IS_ZIPPED = {"wage_archives": True, "skill_workbooks": False}


def read_landed_sheets(spark: SparkSession, source: Source, landed: str) -> DataFrame:
    """Read `wage_archives` or `skill_workbooks` and parse the sheets with `read_sheets`."""
    return read_sheets(
        repartition_small_input(read_input(spark, source, landed)), _IS_ZIPPED[landed]
    )


class RawLoad(NamedTuple):
    """Result of a raw load: the stored rows, including `extra_cells`, and optionally each distinct `column_name`."""

    rows: DataFrame
    headers: DataFrame | None


def load_raw(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None,
    landed: str,
    with_headers: bool = False,
) -> RawLoad:
    """Parse `wage_archives` or `skill_workbooks` once and overwrite the corresponding raw and rejected tables."""
    warehouse, table = warehouse or Warehouse.scratch(spark), RAW_TABLES[landed]
    with Workspace() as workspace:
        sheets = workspace.stage(read_landed_sheets(spark, source, landed))
        rows = extract_sheet_rows(
            sheets.drop("file_name", "landed_at"), declared_columns(table)
        )
        stored_rows, _ = run_concurrently(
            spark,
            lambda: warehouse.publish("raw", table, rows),
            lambda: warehouse.table("rejected", landed).replace(rejected_files(sheets)),
        )
        headers = (
            sheets.filter("status = 'ok'")
            .selectExpr("explode(array_compact(names)) AS column_name")
            .distinct()
        )
        return RawLoad(stored_rows, stage(headers) if with_headers else None)


def load_raw_wages(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the workbook in each landed wage archive into `raw.wage_estimates`.

    Headers are converted to snake case and values are lowercased; the data is otherwise unchanged. Each row
    records its source file and row number. The table and its CSV copy are overwritten. Files that yield no rows
    are quarantined in `rejected.wage_archives` with a reason, and an entirely empty load fails.
    """
    return load_raw(spark, source, warehouse, "wage_archives").rows.drop("extra_cells")


def load_raw_skills(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load each landed skills workbook into `raw.skill_ratings`, in the same way as `load_raw_wages`."""
    return load_raw(spark, source, warehouse, "skill_workbooks").rows.drop(
        "extra_cells"
    )


def archive_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """List the members of each wage archive and flag the one selected for loading."""
    return read_archive_members(
        read_input(spark, source, "wage_archives", ["file_id", "content"])
    )


def _inspect_files(spark: SparkSession, source: Source, *extra_exprs: str) -> DataFrame:
    """Return one row per landed archive or workbook with its header and status, omitting the sheet data."""

    def inspect_input(landed: str, is_zipped: bool) -> DataFrame:
        files = repartition_small_input(
            read_input(spark, source, landed, ["file_id", "content"])
        ).selectExpr("*", *extra_exprs)
        return read_sheets(files, is_zipped, with_rows=False).withColumn(
            "table_name", F.lit(landed)
        )

    return union_all(
        inspect_input(landed, is_zipped) for landed, is_zipped in _IS_ZIPPED.items()
    )


def workbook_header_map(spark: SparkSession, source: Source) -> DataFrame:
    """Map each workbook header to its normalized column name and flag empty or duplicate names."""
    headers = _inspect_files(spark, source).selectExpr(
        "table_name", "file_id", "names", "posexplode(header) AS (position, header)"
    )
    return headers.filter("header IS NOT NULL").selectExpr(
        "table_name",
        "file_id",
        "position + 1 AS column_no",
        "header",
        "names[position] AS column_name",
        "names[position] <> '' AND size(array_remove(names, names[position])) = size(names) - 1 AS is_usable",
    )


def landed_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the status and row count of each landed archive and workbook, identifying duplicates by content hash."""
    inspected = _inspect_files(
        spark,
        source,
        "bigint(length(content)) AS size_bytes",
        "sha2(content, 256) AS digest",
    )
    files = stage(
        inspected.selectExpr(
            "table_name",
            "file_id",
            "status",
            "if(status = 'ok', data_rows, 0) AS data_rows",
            "size_bytes",
            "digest",
        )
    )
    originals = files.groupBy("table_name", "digest").agg(
        F.expr("min(file_id) AS original")
    )
    return lookup_join(files, originals, ["table_name", "digest"]).selectExpr(
        "* EXCEPT (digest, original)", "nullif(original, file_id) AS copy_of"
    )


def workbook_column_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report schema drift in loadable workbooks: missing and extra columns, with affected file and row counts."""
    when_clauses = " ".join(
        f"WHEN '{landed}' THEN array({literals(declared_columns(table))})"
        for landed, table in RAW_TABLES.items()
    )
    files = _inspect_files(spark, source).selectExpr(
        "*", f"CASE table_name {when_clauses} END AS expected"
    )
    missing_cols = "array_except(expected, names)"
    extra_cols = "array_except(array_compact(names), expected)"
    return (
        files.filter("status = 'ok'")
        .selectExpr(
            "table_name",
            "data_rows",
            f"stack(2, 'absent', {missing_cols}, 'extra', {extra_cols}) AS (drift, names)",
        )
        .selectExpr("*", "explode(names) AS column_name")
        .groupBy("table_name", "column_name", "drift")
        .agg(F.expr("count(*) AS file_count"), F.expr("sum(data_rows) AS row_count"))
    )

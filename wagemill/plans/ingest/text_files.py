"""Load landed CSV and tab-separated files."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.schemas import CURATED_WAGE_COLUMNS, SKILL_COLUMNS
from wagemill.sources import delimited
from wagemill.sources.inputs import Source, find_landing_folder, read_input
from wagemill.sources.landing import LANDED_FORMATS, read_landed_text
from wagemill.storage.scratch import stage
from wagemill.storage.warehouse import Warehouse


def read_text_input(spark: SparkSession, source: Source, input_name: str) -> DataFrame:
    """Read `file_id` and `content` from `wage_csv_files` or `skill_text_files`. Folder inputs are read in blocks."""
    if folder := find_landing_folder(spark, source, input_name):
        return read_landed_text(spark, folder, LANDED_FORMATS[input_name])
    return read_input(spark, source, input_name, ["file_id", "content"])


def _quarantine_rejected_records(
    records: DataFrame, warehouse: Warehouse | None, input_name: str
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(records.sparkSession)
    records = stage(records)
    warehouse.table("rejected", input_name).replace(delimited.rejected_records(records))
    return delimited.accepted_records(records)


def scan_csv_selected(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read CSV exports of the wage sheet, selecting the columns required for curation as strings.

    Files with missing or duplicate required columns, and records that are too long or have an unclosed quote,
    are quarantined in `rejected.wage_csv_files` with a reason.
    """
    records = delimited.read_csv_files(
        read_text_input(spark, source, "wage_csv_files"), CURATED_WAGE_COLUMNS
    )
    return _quarantine_rejected_records(records, warehouse, "wage_csv_files")


def scan_delimited_skills(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    separator: str = "\t",
) -> DataFrame:
    """Parse unquoted, delimited skills extracts into the raw-layer format.

    Files with invalid headers and lines that are too long are quarantined in `rejected.skill_text_files` with a reason.
    """
    records = delimited.read_delimited_files(
        read_text_input(spark, source, "skill_text_files"), SKILL_COLUMNS, separator
    )
    return _quarantine_rejected_records(records, warehouse, "skill_text_files")


def infer_csv_types(spark: SparkSession, source: Source) -> DataFrame:
    """Infer column types for each CSV file to show where schema inference would cause drift."""
    return delimited.infer_column_types(
        read_text_input(spark, source, "wage_csv_files")
    )

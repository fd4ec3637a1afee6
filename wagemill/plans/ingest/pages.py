"""Load wage tables from HTML pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.operators.partitioning import repartition_small_input
from wagemill.sources.inputs import Source, clean_sheet, read_input
from wagemill.sources.pages import extract_table_cells, extract_table_rows

_LABEL_COLUMNS = ("area", "prim_state", "occ_code", "occ_title")
_MEASURE_COLUMNS = ("tot_emp", "h_mean", "a_mean")


def _read_pages(spark: SparkSession, source: Source) -> DataFrame:
    return repartition_small_input(
        read_input(spark, source, "wage_pages", ["page_id", "html"])
    )


def scan_html_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the text of every table cell on the fetched pages."""
    return extract_table_cells(_read_pages(spark, source))


def load_html_wages(spark: SparkSession, source: Source) -> DataFrame:
    """Parse HTML tables that have an occupation code into typed wage rows, converting values like $52,000 to 52000."""
    raw_wages = extract_table_rows(
        _read_pages(spark, source),
        (*_LABEL_COLUMNS, *_MEASURE_COLUMNS),
        required="occ_code",
    )
    return clean_sheet(
        raw_wages.withColumns(
            {name: F.translate(name, "$,", "") for name in _MEASURE_COLUMNS}
        )
    )

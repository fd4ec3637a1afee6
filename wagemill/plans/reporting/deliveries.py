"""Compare the report before and after incremental deliveries are appended."""

from pyspark.sql import DataFrame, SparkSession

from wagemill.plans.curation.layers import curated_wage_rows
from wagemill.plans.ingest.text_files import read_text_input
from wagemill.plans.maintenance.deliveries import append_deliveries
from wagemill.plans.reporting.reports import report_bundle
from wagemill.plans.reporting.views import parent_wages_query, skill_relation
from wagemill.schemas import DEFAULT_STATE, IMPORTANCE_SCALE
from wagemill.sources.inputs import Source
from wagemill.storage.warehouse import Warehouse


def report_after_deliveries(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    state: str | None = DEFAULT_STATE,
    scale: str | None = IMPORTANCE_SCALE,
    view_name: str | None = None,
) -> DataFrame:
    """Reload `curated.wages`, and report on one view of it before and after the CSV deliveries are appended.

    `view_name` is the catalog name of an existing view. If omitted, `curated.skills_with_parent_wage` is defined
    once, for `state` and `scale`. It references the table rather than its files, so it picks up appended rows
    automatically. The report's final CSV exports reflect the "after" stage.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    wages_table = warehouse.table("curated", "wages")
    wages_table.write(curated_wage_rows(spark, source), "replace")
    if view_name is None:
        query = parent_wages_query(
            wages_table.catalog_name,
            skill_relation(spark, source, warehouse),
            state,
            scale,
        )
        view_name = warehouse.define_view("curated", "skills_with_parent_wage", query)

    def run_report(stage: str) -> DataFrame:
        return report_bundle(spark, source, warehouse, view_name=view_name).selectExpr(
            f"'{stage}' AS stage", "*"
        )

    before_df = run_report("before")
    append_deliveries(warehouse, read_text_input(spark, source, "wage_csv_files"))
    return before_df.unionByName(run_report("after"))

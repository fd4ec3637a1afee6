"""End-to-end pipeline, from landed files to the exported report.

Every stage overwrites its output and publishes each table only once it is complete. The pipeline is idempotent:
after a failure it can be rerun from the start, or from the failed stage, with the same result.
"""

from pyspark.sql import DataFrame, SparkSession

from wagemill.plans.curation.exports import copy_to_database, publish_views_to_database
from wagemill.plans.curation.layers import curated_skills, curated_wages
from wagemill.plans.ingest.workbooks import load_raw_skills, load_raw_wages
from wagemill.plans.profiling.profiles import profile_raw_layer
from wagemill.plans.reporting.reports import analyse_view, export_report
from wagemill.plans.reporting.views import define_views
from wagemill.schemas import DEFAULT_STATE, IMPORTANCE_SCALE
from wagemill.session import run_concurrently
from wagemill.sources.inputs import Source
from wagemill.storage.database import URL_CONFIG_KEY, Database
from wagemill.storage.warehouse import Warehouse

STAGES = ("load", "profile", "curate", "report")


def full_refresh(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    state: str | None = DEFAULT_STATE,
    scale: str | None = IMPORTANCE_SCALE,
    by_state: bool = False,
    start_at: str = "load",
) -> DataFrame:
    """Load, profile, curate, define the views and export the report; return the wages by major group.

    `source` provides the landed `wage_archives` and `skill_workbooks`, and all output is written to
    `warehouse`. Profiling has no downstream dependents, so it runs concurrently with the later stages. If
    `spark.wagemill.jdbc.url` is set, both layers and the four views are copied to that database at the end.
    """
    if start_at not in STAGES:
        raise ValueError(f"Unknown stage {start_at!r}; choose one of {STAGES}.")
    stages_to_run = STAGES[STAGES.index(start_at) :]
    warehouse = warehouse or Warehouse.scratch(spark)

    if "load" in stages_to_run:
        run_concurrently(
            spark,
            lambda: load_raw_wages(spark, source, warehouse),
            lambda: load_raw_skills(spark, source, warehouse),
        )
    raw_dfs = {
        name: warehouse.table("raw", name).read()
        for name in ("wage_estimates", "skill_ratings")
    }

    def run_profiling() -> None:
        if "profile" in stages_to_run:
            profile_raw_layer(spark, raw_dfs, warehouse)

    def curate_and_report() -> DataFrame:
        if "curate" in stages_to_run:
            run_concurrently(
                spark,
                lambda: curated_wages(spark, raw_dfs, warehouse, by_state=by_state),
                lambda: curated_skills(spark, raw_dfs, warehouse),
            )
        report = analyse_view(
            spark, define_views(warehouse, state, scale)["skills_with_parent_wage"]
        )
        export_report(report, warehouse)
        return report.major_groups

    _, major_groups_df = run_concurrently(spark, run_profiling, curate_and_report)
    if spark.conf.get(URL_CONFIG_KEY, None):
        copy_to_database(warehouse, Database.configured(spark))
        publish_views_to_database(spark, warehouse, state=state, scale=scale)
    return major_groups_df

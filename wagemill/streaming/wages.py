"""Streaming jobs for wage archives, wage estimates and skill ratings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.measures import weighted_mean
from wagemill.operators.joins import lookup_join
from wagemill.plans.analysis.occupations import (
    read_parent_wages,
    join_skills_to_parents,
)
from wagemill.schemas import (
    CURATED_WAGE_COLUMNS,
    DEFAULT_STATE,
    IMPORTANCE_SCALE,
    TOTAL_CODE,
    WAGE_COLUMNS,
)
from wagemill.sources.inputs import Source, clean_sheet, stream_input
from wagemill.sources.workbooks import read_sheets, rejected_files, extract_sheet_rows
from wagemill.storage.scratch import Workspace, stage
from wagemill.storage.warehouse import Warehouse
from wagemill.streaming.runner import write_available_batches


def _ingest_archives(warehouse: Warehouse, archives: DataFrame, label: str) -> None:
    """Ingest archives whose content hash has not been seen before.

    The audit table is written last, so a replayed batch selects the same archives.
    """
    audit_table = warehouse.table("audit", "streamed_archives")
    digests_df = archives.groupBy(F.expr("sha2(content, 256) AS digest")).agg(
        F.expr("min(file_id) AS file_id")
    )
    with Workspace() as workspace:
        digests_df = workspace.stage(
            digests_df.join(audit_table.read(), "digest", "left_anti")
            if audit_table.exists()
            else digests_df
        )
        new_archives_df = lookup_join(
            archives, digests_df.select("file_id"), ["file_id"], "left_semi"
        )
        # Decoding costs far more than the shuffle, so repartition the deduplicated archives to balance the load.
        num_partitions = warehouse.spark.sparkContext.defaultParallelism
        sheets_df = workspace.stage(
            read_sheets(
                new_archives_df.repartition(num_partitions, "file_id"), zipped=True
            )
        )
        warehouse.table("rejected", "wage_archives").append(
            rejected_files(sheets_df), label
        )
        raw_df = extract_sheet_rows(
            sheets_df.drop("file_name", "landed_at"), WAGE_COLUMNS
        )
        warehouse.table("raw", "wage_estimates").append(raw_df, label)
        warehouse.table("curated", "wages").append(
            clean_sheet(raw_df.select(*CURATED_WAGE_COLUMNS)), label
        )
        audit_table.append(digests_df, label)


def stream_wage_archives(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append incoming wage archives to `raw.wage_estimates` and `curated.wages`.

    Populate a warehouse either with this job or with `load_raw_wages` and `curated_wages`. Byte-identical
    downloads are loaded only once, however far apart they arrive: `audit.streamed_archives` stores the
    digest of every archive seen. Deduplication uses only the digests, before any content is shuffled
    or decoded. Empty and hidden files are loaded or rejected like any other file.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    archives = stream_input(
        spark,
        source,
        "wage_archives",
        inbox=f"{warehouse.root}/checkpoints/inbox/wage_archives",
    )
    return write_available_batches(
        archives,
        warehouse.table("curated", "wages"),
        partial(_ingest_archives, warehouse),
    )


def stream_weighted_wages(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain total employment and weighted mean wages per occupation in `curated.running_weighted_wages`.

    The streaming state holds a few sums per occupation, and each batch upserts only the occupations it changed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("curated", "running_weighted_wages")
    wages_df = clean_sheet(
        stream_input(spark, source, "wage_estimates").select(
            "occ_code", "tot_emp", "a_mean", "h_mean"
        )
    )
    totals_df = (
        wages_df.filter(F.col("occ_code") != TOTAL_CODE)
        .groupBy("occ_code")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("sum(tot_emp) AS total_emp"),
            F.expr(f"{weighted_mean('a_mean', 'tot_emp')} AS weighted_a_mean"),
            F.expr(f"{weighted_mean('h_mean', 'tot_emp')} AS weighted_h_mean"),
        )
    )
    return write_available_batches(totals_df, table)


def stream_skills_with_wage(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    state: str = DEFAULT_STATE,
    scale: str | None = IMPORTANCE_SCALE,
) -> DataFrame:
    """Join incoming skill ratings to parent occupation wages and append them to `curated.streamed_skill_wages`.

    The wages are aggregated once per run, not once per batch.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("curated", "streamed_skill_wages")
    parent_wages_df = stage(
        read_parent_wages(spark, source, state).drop("oews_occ_title")
    )
    return write_available_batches(
        join_skills_to_parents(
            stream_input(spark, source, "skill_ratings"),
            parent_wages_df,
            scale,
            "inner",
        ),
        table,
    )

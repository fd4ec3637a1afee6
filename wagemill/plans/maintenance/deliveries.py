"""Incrementally load wage and rating deliveries into warehouse tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.cells import month
from wagemill.operators.joins import lookup_join, union_all
from wagemill.operators.ordering import latest_per_key, filter_newer_changes
from wagemill.plans.conditions import all_not_null
from wagemill.plans.curation.layers import curated_wage_rows
from wagemill.plans.ingest.text_files import read_text_input
from wagemill.plans.ingest.workbooks import read_landed_sheets
from wagemill.plans.maintenance.upserts import upsert_latest
from wagemill.schemas import (
    CURATED_WAGE_COLUMNS,
    ESTIMATE_KEY,
    ESTIMATE_VALUES,
    RATING_KEY,
)
from wagemill.session import run_concurrently
from wagemill.sources import delimited
from wagemill.sources.inputs import Source, clean_sheet, read_input
from wagemill.sources.workbooks import rejected_files, extract_sheet_rows
from wagemill.storage.scratch import Workspace
from wagemill.storage.warehouse import Warehouse

_DELIVERY_ORDER = ("landed_at", "file_id")

# Nulls sort lowest, so undated ratings are oldest and, within a month, workbooks take precedence over the initial load.
_RATING_ORDER = ("rating_month", "file_id", "data_value")
_RATING_COLUMNS = (*RATING_KEY, "data_value", "rating_date")


def append_deliveries(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append CSV files not yet loaded into `curated.wages` and return the appended rows.

    Files are first recorded in a ledger under a new batch label, then their rows are appended under the
    same label. A ledger entry is considered committed only if the table has its label, so each file is
    appended exactly once even when an interrupted run is retried.
    """
    wages = warehouse.table("curated", "wages")
    ledger = warehouse.table("audit", "appended_files")
    rejected = warehouse.table("rejected", "appended_files")
    if ledger.exists():
        committed_files = ledger.read().filter(F.col("label").isin(*wages.labels()))
        files = files.join(committed_files, "file_id", "left_anti")
    batch_label = uuid.uuid4().hex
    with Workspace() as workspace:
        records = workspace.stage(delimited.read_csv_files(files, CURATED_WAGE_COLUMNS))
        run_concurrently(
            warehouse.spark,
            lambda: ledger.append(
                records.select("file_id", F.lit(batch_label).alias("label")).distinct()
            ),
            lambda: rejected.upsert(delimited.rejected_records(records)),
        )
        return wages.append(
            clean_sheet(delimited.accepted_records(records).drop("file_id")),
            batch_label,
        )


def append_wage_deliveries(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite `curated.wages`, append the CSV deliveries, and reconcile row counts by state.

    Rows are not deduplicated, so a file delivered twice is counted twice. Use `append_deliveries` to append
    without overwriting the table first.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    wages = warehouse.table("curated", "wages")
    initial_rows = wages.write(curated_wage_rows(spark, source), "replace")
    appended_rows = append_deliveries(
        warehouse, read_text_input(spark, source, "wage_csv_files")
    )
    stages = {"before": initial_rows, "appended": appended_rows, "after": wages.read()}
    tagged_rows = union_all(
        df.selectExpr("prim_state", "tot_emp", f"'{name}' AS stage")
        for name, df in stages.items()
    )
    return tagged_rows.groupBy("prim_state").agg(
        *(F.expr(f"count_if(stage = '{name}') AS rows_{name}") for name in stages),
        F.expr("sum(if(stage = 'after', tot_emp, NULL)) AS tot_emp_after"),
    )


def replace_redelivered_areas(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace each area's rows in `curated.area_wages` with those from the latest archive containing that area.

    Only areas with a newer archive are written. An older archive never overwrites newer data, regardless of
    processing order.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("curated", "area_wages")

    def get_latest_file_per_area(df: DataFrame) -> DataFrame:
        return latest_per_key(
            df.select("area", *_DELIVERY_ORDER).distinct(), ["area"], _DELIVERY_ORDER
        )

    with Workspace() as workspace:
        sheets = workspace.stage(read_landed_sheets(spark, source, "wage_archives"))
        warehouse.table("rejected", "area_archives").upsert(rejected_files(sheets))
        incoming_wages = extract_sheet_rows(
            sheets.drop("file_name"), [*ESTIMATE_KEY, *ESTIMATE_VALUES]
        ).drop("extra_cells")
        incoming_wages = clean_sheet(incoming_wages).filter("area IS NOT NULL")
        latest_files = workspace.stage(get_latest_file_per_area(incoming_wages))
        if table.exists():
            latest_files = filter_newer_changes(
                latest_files,
                get_latest_file_per_area(table.read()),
                ["area"],
                _DELIVERY_ORDER,
            )
        table.upsert(
            lookup_join(
                incoming_wages,
                latest_files.drop("landed_at"),
                ["area", "file_id"],
                "left_semi",
            )
        )
    return table.read().drop("landed_at")


def _validate_ratings(ratings: DataFrame) -> DataFrame:
    """Clean ratings and add `rating_month` and a rejection `reason`, which is null for valid rows."""
    return clean_sheet(
        ratings.selectExpr("*", f"struct({', '.join(_RATING_COLUMNS)}) AS original")
    ).selectExpr(
        "*",
        f"{month('rating_date')} AS rating_month",
        f"""CASE WHEN NOT {all_not_null(*RATING_KEY)} THEN 'incomplete_key'
                 WHEN data_value IS NULL THEN 'no_number' END AS reason""",
    )


def _select_valid_ratings(validated_ratings: DataFrame) -> DataFrame:
    return validated_ratings.filter("reason IS NULL").select(
        *RATING_KEY, "data_value", "rating_month", "file_id"
    )


def _select_rejected_ratings(validated_ratings: DataFrame) -> DataFrame:
    return validated_ratings.filter("reason IS NOT NULL").select(
        "file_id", "row_no", "original.*", "reason"
    )


def upsert_skill_ratings(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert ratings from landed workbooks into `curated.current_ratings`, keeping the latest rating per key.

    The first run initializes the table from the raw ratings. Within a month, workbooks take precedence over
    raw ratings, and remaining ties resolve to the highest file ID, then the highest rating. Unreadable files
    and rows with an incomplete key or no numeric value are quarantined in the `rejected` layer.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("curated", "current_ratings")
    rejected_rows = warehouse.table("rejected", "rating_rows")
    rejected_workbooks = warehouse.table("rejected", "rating_workbooks")
    if not table.exists():
        raw_ratings = read_input(spark, source, "skill_ratings", _RATING_COLUMNS)
        initial_ratings = _validate_ratings(
            raw_ratings.selectExpr(
                "bigint(NULL) AS file_id", "int(NULL) AS row_no", "*"
            )
        )
        rejected_rows.replace(_select_rejected_ratings(initial_ratings))
        table.replace(
            latest_per_key(
                _select_valid_ratings(initial_ratings), RATING_KEY, _RATING_ORDER
            )
        )

    with Workspace() as workspace:
        sheets = workspace.stage(read_landed_sheets(spark, source, "skill_workbooks"))
        rejected_workbooks.upsert(rejected_files(sheets))
        incoming_ratings = _validate_ratings(
            extract_sheet_rows(sheets.drop("file_name"), _RATING_COLUMNS).drop(
                "extra_cells"
            )
        )
        run_concurrently(
            spark,
            lambda: rejected_rows.upsert(_select_rejected_ratings(incoming_ratings)),
            lambda: upsert_latest(
                table, _select_valid_ratings(incoming_ratings), _RATING_ORDER
            ),
        )
    return table.read()

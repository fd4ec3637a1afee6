"""Profile and curate landed sheets, discovering their columns at runtime."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.operators.cleaning import clean
from wagemill.operators.column_profiles import (
    COLUMN_KEYS,
    Tables,
    cell_counts,
    count_cells_where,
    column_summary,
    top_values,
)
from wagemill.operators.joins import union_all
from wagemill.plans.curation.layers import curated_wages
from wagemill.plans.ingest.workbooks import RAW_TABLES, load_raw
from wagemill.plans.profiling.profiles import with_profile_title
from wagemill.session import run_concurrently
from wagemill.sources.inputs import Source, declared_columns
from wagemill.storage.scratch import Workspace
from wagemill.storage.warehouse import Warehouse


def expand_extra_cells(df: DataFrame, table: str) -> DataFrame:
    """Flatten a raw table's `extra_cells` into one column per header and drop the metadata columns."""
    extra_cells = F.from_json("extra_cells", "map<string, string>")
    extra_columns = sorted(
        name
        for (name,) in df.select(F.explode(F.map_keys(extra_cells)))
        .distinct()
        .collect()
    )
    return df.select(
        *declared_columns(table),
        *(extra_cells[name].alias(name) for name in extra_columns),
    )


def _count_curated_cells(tables: Tables) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so equal numbers have the same string representation.
    normalized = {
        name: df.withColumns(
            {
                column: df[column] + 0.0
                for column, dtype in df.dtypes
                if dtype == "double"
            }
        )
        for name, df in tables.items()
    }
    agg_exprs = (
        f"{count_cells_where('cell IS NOT NULL')} AS curated_count",
        "count(cell) AS curated_distinct",
    )
    return cell_counts(normalized).groupBy(*COLUMN_KEYS).agg(*map(F.expr, agg_exprs))


def profile_and_curate_sheets(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the landed sheets, profile every column, and build the curated tables, retaining all skills columns.

    Overwrites `profile.sheet_columns` and returns the profile with each column's non-null and distinct counts
    in the curated layer. These counts are null for wage columns dropped during curation.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    load = partial(load_raw, spark, source, warehouse, with_headers=True)
    raw_loads = dict(
        zip(
            RAW_TABLES.items(),
            run_concurrently(spark, *(partial(load, landed) for landed in RAW_TABLES)),
        )
    )
    sheets = {
        table: expand_extra_cells(raw_load.rows, table)
        for (_, table), raw_load in raw_loads.items()
    }
    headers = union_all(
        raw_load.headers.withColumns(
            {"table_name": F.lit(table), "landed": F.lit(landed)}
        )
        for (landed, table), raw_load in raw_loads.items()
    )

    with Workspace() as workspace:
        value_counts, *curated_tables = run_concurrently(
            spark,
            lambda: workspace.stage(cell_counts(sheets)),
            lambda: curated_wages(spark, sheets, warehouse),
            lambda: warehouse.publish(
                "curated", "skills", clean(sheets["skill_ratings"])
            ),
        )
        profile = (
            column_summary(value_counts)
            .drop("missing_share")
            .join(
                top_values(value_counts, 1).selectExpr(
                    *COLUMN_KEYS, "cell_value AS top_value"
                ),
                COLUMN_KEYS,
                "left",
            )
            .join(headers, COLUMN_KEYS)
        )
        stored_profile = warehouse.table("profile", "sheet_columns").replace(
            with_profile_title(profile)
        )
    comparison = stored_profile.join(
        _count_curated_cells(dict(zip(sheets, curated_tables))), COLUMN_KEYS, "left"
    )
    return comparison.withColumn("table_name", F.col("landed")).drop(
        "profile_title", "landed"
    )

"""Streaming jobs for wage revisions, which can be late, out of order or duplicated.

Neither job uses a watermark, because late revisions must not be dropped. The latest-revisions job needs no state
beyond its table. The daily counts keep one small entry per revision on disk in Spark's RocksDB state store.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.plans.conditions import HAS_INVALID_CODE
from wagemill.plans.maintenance.revisions import (
    HAS_FULL_KEY,
    REVISION_COLUMNS,
    REVISION_ORDER,
    reject_incomplete_keys,
)
from wagemill.plans.maintenance.upserts import upsert_latest
from wagemill.sources.inputs import Source, clean_sheet, stream_input
from wagemill.storage.scratch import Workspace
from wagemill.storage.warehouse import Warehouse
from wagemill.streaming.runner import write_available_batches

_MICROS_PER_DAY = 24 * 3600 * 10**6


def stream_latest_revisions(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest revision of each estimate into `curated.latest_revisions`.

    A withdrawal acts as a tombstone: it hides the estimate, and a late-arriving older revision does not
    restore it. Revisions with an incomplete key are appended to `rejected.streamed_revisions`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("curated", "latest_revisions")
    rejected_table = warehouse.table("rejected", "streamed_revisions")

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        with Workspace() as workspace:
            revisions_df = workspace.stage(batch_df)
            rejected_table.append(reject_incomplete_keys(revisions_df), label)
            upsert_latest(
                table,
                revisions_df.filter(HAS_FULL_KEY).select(*REVISION_COLUMNS),
                REVISION_ORDER,
                label,
            )

    return write_available_batches(
        clean_sheet(stream_input(spark, source, "wage_revisions")), table, upsert_batch
    ).drop("withdrawn")


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew.

    Streaming deduplication alone would send all duplicates of a row to one task.
    """
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def stream_daily_feed_health(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain feed volume and data quality counts per UTC day and state in `audit.feed_health`.

    Each revision is counted once, on its `revised_at` date. It is late if it took over 24 hours to arrive.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse.table("audit", "feed_health")
    metric_conditions = {
        "withdrawals": "withdrawn",
        "late": f"unix_micros(received_at) - unix_micros(revised_at) > {_MICROS_PER_DAY}",
        "bad_codes": HAS_INVALID_CODE,
        "no_wage": "NOT withdrawn AND a_mean IS NULL",
    }
    revisions_df = clean_sheet(
        stream_input(spark, source, "wage_revisions")
    ).selectExpr(
        "revision_id",
        f"date_from_unix_date(int(floor(unix_micros(revised_at) / {_MICROS_PER_DAY}))) AS revised_day",
        "prim_state",
        *(f"{condition} AS {name}" for name, condition in metric_conditions.items()),
    )
    deduplicated_df = revisions_df.mapInArrow(
        _deduplicate_within_batches, revisions_df.schema
    ).dropDuplicates(["revision_id"])
    counts_df = deduplicated_df.groupBy(*table.key).agg(
        F.expr("count(*) AS revisions"),
        *(F.expr(f"count_if({name}) AS {name}") for name in metric_conditions),
    )
    return write_available_batches(counts_df, table)

"""Write streams to warehouse tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from wagemill.session import default_setting
from wagemill.storage.warehouse import Table

# Keep state on disk in RocksDB rather than on the heap, unless the session configures another provider.
_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def write_available_batches(
    stream_df: DataFrame,
    table: Table,
    write_fn: Callable[[DataFrame, str], object] | None = None,
) -> DataFrame:
    """Write all available micro-batches to the table, then return its contents.

    Batches are upserted into keyed tables and appended to unkeyed ones, unless a custom `write_fn`
    is given. After an interruption, Spark replays the uncommitted batch with the same rows and
    label. Table writes are idempotent per label, so the replay completes any missing writes
    without creating duplicates.
    """
    write_fn = write_fn or (table.upsert if table.key else table.append)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"{table.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
        if table.key and label in table.labels():
            # The batch is already written, but it must still be evaluated to update the streaming state.
            batch_df.write.format("noop").mode("append").save()
        write_fn(batch_df, label)

    with default_setting(
        stream_df.sparkSession, _STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER
    ):
        query = (
            stream_df.writeStream.outputMode("update" if table.key else "append")
            .option(
                "checkpointLocation",
                f"{table.warehouse.root}/checkpoints/{table.layer}/{table.name}",
            )
            .trigger(availableNow=True)
            .foreachBatch(write_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        write_fn(table.spark.createDataFrame([], stream_df.schema), "nothing-yet")
    return table.read()

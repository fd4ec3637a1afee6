"""Upserts that keep the latest version of each key, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wagemill.operators.ordering import latest_per_key, filter_newer_changes
from wagemill.storage.scratch import Workspace
from wagemill.storage.warehouse import Table


def upsert_latest(
    table: Table, changes: DataFrame, order_by: Sequence[str], label: str | None = None
) -> None:
    """Idempotently upsert the latest change per key, ranked by `order_by`, if it is newer than the stored row."""
    with Workspace() as workspace:
        latest = latest_per_key(changes, table.key, order_by)
        if table.exists():
            latest = filter_newer_changes(
                workspace.stage(latest),
                table.read(with_removed=True),
                table.key,
                order_by,
            )
        table.upsert(latest, label)

"""Helpers for building input tables from lists of dictionaries. Omitted columns default to null."""

import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wagemill.schemas import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at_hour(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def _table(name: str, rows: list[dict]) -> pa.Table:
    fields = (
        field.replace("`", "").split() for field in INPUT_SCHEMAS[name].split(",")
    )
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def write_tables(directory: Path, **tables: list[dict]) -> Path:
    """Write each table as a single Parquet file and return the directory."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(_table(name, rows), directory / f"{name}.parquet")
    return directory


def append_to_table(directory: Path, name: str, rows: list[dict]) -> Path:
    """Append rows to a multi-file table as a new Parquet file and return the base directory."""
    (directory / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _table(name, rows),
        directory / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet",
    )
    return directory


def read_table(directory: Path, name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(directory / f"{name}.parquet").to_pylist()


def build_landed_file_rows(*contents: bytes | str, first_id: int = 1) -> list[dict]:
    """Build one row per file, with landing timestamps one hour apart."""
    return [
        {
            "file_id": file_id,
            "file_name": f"file_{file_id}",
            "landed_at": timestamp_at_hour(file_id),
            "content": content,
        }
        for file_id, content in enumerate(contents, first_id)
    ]

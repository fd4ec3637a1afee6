"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from functools import cache
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wagemill.session import default_setting, is_local
from wagemill.storage import files

# Shuffle files are no longer needed once a table is written, but Spark would keep them until garbage collection.
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _process_temporary_folder() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary folder, which Python deletes on exit."""
    return tempfile.TemporaryDirectory(prefix="wagemill-", ignore_cleanup_errors=True)


def local_folder() -> Path:
    """Return this process's local temporary folder. Executors on other machines cannot access it."""
    return Path(_process_temporary_folder().name)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"file:{local_folder()}"


def _make_folder(spark: SparkSession, prefix: str) -> files.TemporaryFolder:
    return files.TemporaryFolder(spark, f"{scratch_root(spark)}/wagemill", prefix)


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Its contents are retained until the application exits."""
    return f"{_make_folder(spark, prefix).path}/{prefix}"


def _materialise(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    with default_setting(spark, _SHUFFLE_CLEANUP_CONFIG_KEY, "true"):
        rows.write.parquet(folder, mode="append")
    return spark.read.schema(rows.schema).parquet(folder)


def stage(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as a Parquet table in scratch storage and read it back.

    This truncates the lineage and keeps non-deterministic values stable across retries. Unlike a
    checkpoint, it also gives the optimiser accurate size statistics, so a join can broadcast this table
    before shuffling the other side. The table is retained until the application exits.
    """
    return _materialise(rows, _make_folder(rows.sparkSession, "stage").path)


class Workspace:
    """A context manager for temporary staged tables. Any remaining tables are deleted on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, files.TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialise a DataFrame like the module-level `stage`, and track it for cleanup."""
        folder = _make_folder(rows.sparkSession, "stage")
        staged_df = _materialise(rows, folder.path)
        self._folders[staged_df] = folder
        return staged_df

    def release(self, *staged_dfs: DataFrame) -> None:
        """Delete the given staged tables. They must not be read afterwards."""
        for staged_df in staged_dfs:
            self._folders.pop(staged_df).remove()

    def keep(self, staged_df: DataFrame) -> DataFrame:
        """Exclude a staged table from workspace cleanup, retaining it until the application exits."""
        del self._folders[staged_df]
        return staged_df

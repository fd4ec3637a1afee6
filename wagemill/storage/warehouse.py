"""Parquet tables organized in layers such as `raw` and `curated`, and registered in the Spark catalog.

Each table is registered as a view over its published folders, redefined after each write. Readers see only
complete folders, so writes are atomic: an interruption leaves either the old table or the new one.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from wagemill.functions.quoting import literal, quoted
from wagemill.schemas import TOMBSTONE_CONDITIONS, TABLE_KEYS
from wagemill.storage import files
from wagemill.storage.csv import write_export
from wagemill.storage.scratch import new_scratch_folder
from wagemill.storage.versions import (
    COMPACTION,
    INCREMENT,
    REPLACE,
    Version,
    VersionedFolder,
)

WRITE_MODES = ("replace", "append", "fail")

# A keyed table is compacted once it spans more than this many folders.
MAX_UPSERT_FOLDERS = 32

# Number of appends between size checks. A table is compacted if the appends have doubled its size.
APPENDS_PER_SIZE_CHECK = 32


class EmptyTableError(ValueError):
    """Raised when a load or report has no rows, which indicates an upstream failure."""


class TableExistsError(ValueError):
    """Raised when a write in `fail` mode targets an existing table."""


class Warehouse:
    """A root folder with one subfolder and one catalog schema per layer.

    `suffix` is appended to the schema names, so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self.suffix = suffix

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an isolated warehouse in scratch space, for a run that should not touch shared tables."""
        return cls(
            spark,
            new_scratch_folder(spark, "warehouse"),
            suffix=f"_{uuid.uuid4().hex[:12]}",
        )

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the quoted, schema-qualified name of a table or view."""
        return f"{quoted(layer + self.suffix)}.{quoted(name)}"

    def define_view(self, layer: str, name: str, query: str) -> str:
        """Create or replace a view, creating the layer's schema if needed, and return its catalog name."""
        schema = quoted(layer + self.suffix)
        location = literal(f"{self.root}/{layer}")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(layer, name)} AS {query}"
        )
        return self.catalog_name(layer, name)

    def table(self, layer: str, name: str, **table_options) -> "Table":
        """Return a handle to a table, which may not exist yet.

        Built-in tables have predefined keys. For other tables, pass `Table` fields in `table_options`.
        """
        defaults = {
            "key": TABLE_KEYS.get((layer, name), ()),
            "removed": TOMBSTONE_CONDITIONS.get((layer, name)),
        }
        return Table(self, layer, name, **(defaults | table_options))

    def export_folder(self, layer: str, name: str) -> str:
        """Return the CSV export path for a table or report."""
        return f"{self.root}/exports/{layer}/{name}"

    def publish(
        self, layer: str, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and its CSV export, and return the written rows. Empty input raises `EmptyTableError`."""
        written_df = self.table(layer, name, partition_by=partition_by).write(
            df, "replace"
        )
        write_export(written_df, self.export_folder(layer, name))
        return written_df

    def replace_split(
        self, layer: str, df: DataFrame, split_column: str, names: Sequence[str]
    ) -> list[DataFrame]:
        """Overwrite several tables in one partitioned write, routing each row to the table named in `split_column`."""
        staging_folder = files.TemporaryFolder(
            self.spark, f"{self.root}/{layer}", "splitting"
        )
        try:
            df.write.parquet(
                staging_folder.path, mode="append", partitionBy=split_column
            )
            for table in (self.table(layer, name) for name in names):
                with table.folder.publishing(REPLACE) as path:
                    if not staging_folder.hand_over(
                        f"{split_column}={table.name}", path
                    ):
                        df.drop(split_column).limit(0).write.parquet(path)
                table.register()
        finally:
            staging_folder.remove()
        return [self.table(layer, name).read() for name in names]


@dataclass
class Table:
    """A versioned Parquet table in the warehouse.

    A table with a `key` supports merge-on-read upserts: only changed rows are written, and they supersede
    earlier rows with the same key at read time. Rows matching the `removed` condition are tombstones.
    They are hidden from readers but retained, so that older changes cannot restore deleted keys.

    Full-table writes are partitioned by the `partition_by` columns, which then come last in the
    schema. Appends are not partitioned, to avoid creating many small files.
    """

    warehouse: Warehouse
    layer: str
    name: str
    key: Sequence[str] = ()
    removed: str | None = None
    partition_by: Sequence[str] = ()

    def __post_init__(self):
        self.spark = self.warehouse.spark
        self.catalog_name = self.warehouse.catalog_name(self.layer, self.name)
        self.folder = VersionedFolder(
            self.spark, f"{self.warehouse.root}/{self.layer}/{self.name}"
        )

    def exists(self) -> bool:
        """Return whether the table has a published version."""
        return bool(self.folder.published())

    def labels(self) -> set[str]:
        """Return the labels of the appends and upserts since the table was last overwritten."""
        return {
            version.label
            for version in self.folder.since_last(REPLACE)
            if version.kind == INCREMENT
        }

    def version(self) -> int:
        """Return the latest published version number."""
        return int(self.folder.published()[-1].number)

    def written_since(self, version: int) -> DataFrame:
        """Return the rows written after `version`, including tombstones.

        If the table has since been overwritten or compacted, all rows are returned.
        """
        base, *increments = self.folder.current()
        if int(base.number) > version:
            return self.read(with_removed=True)
        new_increments = [
            increment for increment in increments if int(increment.number) > version
        ]
        return (
            self.spark.sql(f"SELECT * FROM {self._scan(new_increments)}")
            if new_increments
            else self.read().limit(0)
        )

    def read(self, with_removed: bool = False) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self.spark.sql(self.query(with_removed))

    def write(self, df: DataFrame, mode: str = "replace") -> DataFrame:
        """Write in `replace`, `append` or `fail` mode. Empty input raises an error and leaves the table unchanged."""
        if mode not in WRITE_MODES:
            raise ValueError(f"Unknown mode {mode!r}; choose one of {WRITE_MODES}.")
        if mode == "fail" and self.exists():
            raise TableExistsError(f"Table {self.catalog_name} already exists.")
        return self._store(
            df, INCREMENT if mode == "append" else REPLACE, refuse_empty=True
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`, which may be empty, and return the written rows."""
        return self._store(df, REPLACE)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append `df` and return the written rows. `label` is an idempotency key: a repeated label writes no rows.

        An unkeyed table is compacted when its size doubles, so the total data rewritten is about twice its size.
        """
        if label is not None and label in self.labels():
            self.register()
            return df.limit(0)
        written_df = self._store(df, INCREMENT, label or "run")
        if not self.key and self._has_doubled():
            self.compact()
        return written_df

    def upsert(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert `df`, replacing all existing rows with matching keys and leaving other keys unchanged."""
        if not self.key:
            raise ValueError(f"Table {self.catalog_name} has no key to upsert by.")
        written_df = self.append(df, label)
        if len(self.folder.current()) > MAX_UPSERT_FOLDERS:
            self.compact()
        return written_df

    def compact(self) -> None:
        """Compact the table into one folder, preserving its rows, labels and partition columns."""
        target_table = replace(
            self, partition_by=self.partition_by or self._stored_partitioning()
        )
        target_table._store(self.read(with_removed=True), COMPACTION)

    def register(self) -> None:
        """Create or replace the catalog view over the published folders."""
        self.warehouse.define_view(self.layer, self.name, self.query())

    def query(self, with_removed: bool = False) -> str:
        """Build the SQL query that reads the published folders."""
        versions = self.folder.current()
        if not versions:
            raise FileNotFoundError(
                f"Table {self.catalog_name} has not been written to {self.folder.path}."
            )
        base, *increments = versions
        if self.key and increments:
            query = self._newest_per_key(base, increments)
        else:
            query = " UNION ALL ".join(
                f"SELECT * FROM {self._scan(group)}"
                for group in ([base], increments)
                if group
            )
        return (
            query
            if with_removed or not self.removed
            else f"SELECT * FROM ({query}) WHERE NOT ({self.removed})"
        )

    def _store(
        self, df: DataFrame, kind: str, label: str = "run", refuse_empty: bool = False
    ) -> DataFrame:
        if kind == INCREMENT and self.exists():
            df = self._in_stored_layout(df)
        with self.folder.publishing(kind, label) as path:
            df.write.parquet(
                path,
                partitionBy=None if kind == INCREMENT else self.partition_by or None,
            )
            written_df = (
                self.spark.read.schema(df.schema)
                .parquet(path)
                .selectExpr(*map(quoted, df.columns))
            )
            if refuse_empty and written_df.isEmpty():
                raise EmptyTableError(
                    f"Refusing to load no rows into {self.catalog_name}."
                )
        self.register()
        return written_df

    def _has_doubled(self) -> bool:
        base_path, *append_paths = (
            f"{self.folder.path}/{version.name}" for version in self.folder.current()
        )
        if not append_paths or len(append_paths) % APPENDS_PER_SIZE_CHECK:
            return False
        return sum(
            files.total_size(self.spark, path) for path in append_paths
        ) >= files.total_size(self.spark, base_path)

    def _stored_partitioning(self) -> list[str]:
        path, partition_columns = (
            f"{self.folder.path}/{self.folder.current()[0].name}",
            [],
        )
        while subfolder := next(
            (name for name in files.names(self.spark, path) if "=" in name), None
        ):
            path = f"{path}/{subfolder}"
            partition_columns.append(unquote(subfolder.partition("=")[0]))
        return partition_columns

    def _in_stored_layout(self, df: DataFrame) -> DataFrame:
        existing_df = self.spark.read.parquet(
            f"{self.folder.path}/{self.folder.current()[-1].name}"
        )
        if dict(df.dtypes) != dict(existing_df.dtypes):
            raise ValueError(
                f"Table {self.catalog_name} has columns {existing_df.dtypes}, not {df.dtypes}."
            )
        return df.selectExpr(*map(quoted, existing_df.columns))

    def _scan(self, versions: Sequence[Version]) -> str:
        names = ",".join(version.name for version in versions)
        return "parquet." + quoted(
            f"{self.folder.path}/{names if len(versions) == 1 else '{' + names + '}'}"
        )

    def _newest_per_key(self, base: Version, upserts: Sequence[Version]) -> str:
        key_columns = ", ".join(map(quoted, self.key))
        join_condition = " AND ".join(
            f"kept.{name} <=> newest.{name}" for name in map(quoted, self.key)
        )
        return f"""
            WITH changes AS (
                SELECT *, bigint(substring_index(substring_index(_metadata.file_path, '/', -2), '.', 1)) AS _version
                FROM {self._scan(upserts)}
            ),
            newest AS (SELECT {key_columns}, max(_version) AS _version FROM changes GROUP BY {key_columns})
            SELECT * FROM {self._scan([base])} kept LEFT ANTI JOIN newest ON {join_condition}
            UNION ALL
            SELECT * EXCEPT (_version)
            FROM changes kept LEFT SEMI JOIN newest ON {join_condition} AND kept._version = newest._version
        """

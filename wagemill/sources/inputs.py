"""Resolve and read a job's input tables.

Every job takes a `source`: a mapping from input names to DataFrames, a `Warehouse`, or a folder in
which the input NAME resolves to one of

* `NAME.parquet`, a Parquet file or a folder of them,
* `NAME/`, a folder of landed files, for the inputs that are archives, workbooks, text files or pages,
* `raw/NAME/`, a raw-layer table, when the folder is a warehouse.

A job that needs cleaned wages reads a warehouse's `curated.wages` if it has the required columns. This includes
appended deliveries and allows predicate pushdown of state filters.
"""

from collections.abc import Mapping, Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from wagemill.functions.quoting import quoted
from wagemill.operators.cleaning import clean, select_columns
from wagemill.operators.partitioning import ROW_GROUP_BYTES
from wagemill.schemas import INPUT_SCHEMAS, MEASURES
from wagemill.sources.landing import (
    LANDED_FORMATS,
    copy_skipped_files,
    read_landed,
    scan_landed,
)
from wagemill.storage import files
from wagemill.storage.scratch import new_scratch_folder
from wagemill.storage.warehouse import Table, Warehouse

Source = str | PathLike | Warehouse | Mapping[str, DataFrame]

# Approximate number of row groups per core in a micro-batch. This bounds the work lost on a restart.
BATCH_ROW_GROUPS_PER_CORE = 4

# By default, Spark ignores files over a week older than the newest it has read, but downloads often keep their mtime.
_MAX_FILE_AGE = "36500d"


def declared_columns(input_name: str) -> list[str]:
    """Return the column names in an input's declared schema."""
    return [
        field.split()[0].strip("`") for field in INPUT_SCHEMAS[input_name].split(",")
    ]


def _find_parquet_path(
    spark: SparkSession, source: Source, input_name: str
) -> str | None:
    path_exists = isinstance(source, str | PathLike) and files.exists(
        spark, f"{source}/{input_name}.parquet"
    )
    return f"{source}/{input_name}.parquet" if path_exists else None


def find_landing_folder(
    spark: SparkSession, source: Source, input_name: str
) -> str | None:
    """Return an input's landing folder, or None if it is not provided as landed files."""
    may_be_landed = (
        isinstance(source, str | PathLike)
        and input_name in LANDED_FORMATS
        and not _find_parquet_path(spark, source, input_name)
    )
    return (
        f"{source}/{input_name}"
        if may_be_landed and files.exists(spark, f"{source}/{input_name}")
        else None
    )


def _resolve_warehouse(
    spark: SparkSession, source: Source, input_name: str
) -> Warehouse | None:
    """Return the source as a warehouse, or None if it provides the input as a DataFrame or Parquet path."""
    if isinstance(source, Mapping) or _find_parquet_path(spark, source, input_name):
        return None
    return source if isinstance(source, Warehouse) else Warehouse(spark, source)


def _get_raw_table(warehouse: Warehouse, input_name: str) -> Table:
    raw_table = warehouse.table("raw", input_name)
    if not raw_table.exists():
        raise FileNotFoundError(f"There is no input {input_name} in {warehouse.root}.")
    return raw_table


def _resolve_input(
    spark: SparkSession, source: Source, input_name: str, declared: bool
) -> DataFrame:
    if isinstance(source, Mapping):
        return source[input_name]
    if path := _find_parquet_path(spark, source, input_name):
        return (
            spark.read.schema(INPUT_SCHEMAS[input_name]) if declared else spark.read
        ).parquet(path)
    if folder := find_landing_folder(spark, source, input_name):
        return read_landed(spark, folder, LANDED_FORMATS[input_name]).toDF(
            *declared_columns(input_name)
        )
    return _get_raw_table(
        _resolve_warehouse(spark, source, input_name), input_name
    ).read()


def find_curated_wage_table(
    spark: SparkSession, source: Source, columns: Sequence[str]
) -> Table | None:
    """Return the source's `curated.wages` if it exists and has `columns` (measures as doubles, the rest as strings)."""
    warehouse = _resolve_warehouse(spark, source, "wage_estimates")
    if not warehouse or not (table := warehouse.table("curated", "wages")).exists():
        return None
    required_dtypes = {
        (column, "double" if column in MEASURES else "string") for column in columns
    }
    return table if required_dtypes <= set(table.read().dtypes) else None


def read_input(
    spark: SparkSession,
    source: Source,
    input_name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read an input with its declared schema, optionally selecting only `columns`."""
    return select_columns(
        _resolve_input(spark, source, input_name, declared=True),
        columns or declared_columns(input_name),
    )


def read_cleaned(
    spark: SparkSession, source: Source, input_name: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns of an input in curated form."""
    if input_name == "wage_estimates" and (
        table := find_curated_wage_table(spark, source, columns)
    ):
        return select_columns(table.read(), columns)
    return clean_sheet(read_input(spark, source, input_name, columns))


def clean_sheet(df: DataFrame) -> DataFrame:
    """Clean wage or skill rows into curated form, casting any measure columns to numeric."""
    return clean(df, [column for column in df.columns if column in MEASURES])


def stored_columns(spark: SparkSession, source: Source, input_name: str) -> list[str]:
    """Return the columns physically present in an input. Reading with the declared schema null-fills missing ones."""
    return _resolve_input(spark, source, input_name, declared=False).columns


def table_relation(table: Table, view_warehouse: Warehouse | None) -> str:
    """Return a table's SQL relation for a view in `view_warehouse`: its catalog name, so later writes are visible.

    Without a warehouse the view is transient, so it reads the table's current folders and the catalog is not modified.
    """
    if view_warehouse is None:
        return f"({table.query()})"
    if view_warehouse.root == table.warehouse.root:
        table = view_warehouse.table(table.layer, table.name)
    table.register()
    return table.catalog_name


def input_relation(
    spark: SparkSession,
    source: Source,
    input_name: str,
    view_warehouse: Warehouse | None = None,
) -> str:
    """Return an input's SQL relation for a view in `view_warehouse`. DataFrame inputs are written to scratch space."""
    if source_warehouse := _resolve_warehouse(spark, source, input_name):
        return table_relation(
            _get_raw_table(source_warehouse, input_name), view_warehouse
        )
    if not (path := _find_parquet_path(spark, source, input_name)):
        path = new_scratch_folder(spark, input_name)
        source[input_name].write.parquet(path)
    return f"parquet.{quoted(files.qualify_path(spark, path))}"


def _stream_reader(spark: SparkSession) -> DataStreamReader:
    batch_bytes = (
        spark.sparkContext.defaultParallelism
        * BATCH_ROW_GROUPS_PER_CORE
        * ROW_GROUP_BYTES
    )
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def stream_input(
    spark: SparkSession, source: Source, input_name: str, inbox: str | None = None
) -> DataFrame:
    """Stream an input's files, regardless of age, with its declared schema and in size-bounded micro-batches.

    A landing folder requires an `inbox`: a staging path through which its empty and hidden files are ingested. It must
    be retained for as long as the stream's checkpoint.
    """
    if isinstance(source, Mapping):
        return source[input_name]
    if _find_parquet_path(spark, source, input_name):
        # Use a glob pattern so that the path can be either a single file or a folder.
        return (
            _stream_reader(spark)
            .schema(INPUT_SCHEMAS[input_name])
            .parquet(f"{source}/{{{input_name}.parquet}}")
        )
    if folder := find_landing_folder(spark, source, input_name):
        if inbox is None:
            raise ValueError(f"Streaming the landing folder {folder} needs an inbox.")
        copy_skipped_files(spark, folder, LANDED_FORMATS[input_name], inbox)
        landed_df = scan_landed(
            _stream_reader(spark), folder, LANDED_FORMATS[input_name]
        )
        inbox_df = _stream_reader(spark).schema(landed_df.schema).parquet(inbox)
        return landed_df.union(inbox_df).toDF(*declared_columns(input_name))
    raise FileNotFoundError(f"There is no input {input_name} in {source}.")

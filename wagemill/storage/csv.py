"""Read and write CSV exports that are compatible with other tools and round-trip safely."""

import warnings

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wagemill.functions.cells import CSV_NULLS
from wagemill.functions.quoting import literals
from wagemill.operators.cleaning import map_text_columns
from wagemill.storage.versions import REPLACE, VersionedFolder

# Escape quotes by doubling them and preserve whitespace. Spark's defaults escape with backslashes and trim values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class EmptyExportError(ValueError):
    """Raised when an export is not published because it has no rows."""


def write_export(rows: DataFrame, folder: str, refuse_empty: bool = False) -> str:
    """Write a CSV export with a header, superseding the folder's previous export, and return its path.

    With `refuse_empty`, an empty export raises `EmptyExportError` and is not published. Rows are counted
    during the write, because checking beforehand would evaluate the DataFrame twice.
    """
    observation = Observation()
    if refuse_empty:
        rows = rows.observe(observation, F.expr("count(*) AS row_count"))
    with VersionedFolder(rows.sparkSession, folder).publishing(REPLACE) as path:
        rows.write.csv(path, lineSep="\n", emptyValue="", **_CSV_OPTIONS)
        if refuse_empty and not observation.get["row_count"]:
            raise EmptyExportError(f"Refusing to publish no rows in {folder}.")
    return path


def export_csv(rows: DataFrame, folder: str) -> str | None:
    """Like `write_export`, but skip an empty DataFrame with a warning, leaving the previous export in place."""
    try:
        return write_export(rows, folder, refuse_empty=True)
    except EmptyExportError:
        warnings.warn(
            f"There are no rows to export to {folder}; skipped.", stacklevel=2
        )
        return None


def latest_export_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published export in a folder."""
    versions = VersionedFolder(spark, folder).current()
    if not versions:
        raise FileNotFoundError(f"Nothing has been exported to {folder}.")
    return f"{folder}/{versions[-1].name}"


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, **options
) -> DataFrame:
    """Read CSV files of any size that share a header, converting common null markers to null.

    An explicit schema is validated against each file's header. Without one, all columns are strings unless
    `inferSchema=True` is set. `options` are passed to Spark's reader. If no field contains a line
    break, `multiLine=False` lets Spark split large files.
    """
    df = spark.read.csv(
        path,
        schema,
        **{**_CSV_OPTIONS, "multiLine": True, "enforceSchema": False, **options},
    )
    return map_text_columns(
        df, lambda column: f"if({column} IN ({literals(CSV_NULLS)}), NULL, {column})"
    )


def read_export(
    spark: SparkSession, folder: str, schema: str | None = None
) -> DataFrame:
    """Read a folder's current export. Setting `lineSep` explicitly preserves carriage returns inside values."""
    return read_csv(spark, latest_export_path(spark, folder), schema, lineSep="\n")

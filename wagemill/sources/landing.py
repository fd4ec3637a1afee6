"""Read landing-zone files into a DataFrame with one row per file, and decode their content on executors."""

import io
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wagemill.storage.files import qualify_path, exists, find_files


class LandedFormat(NamedTuple):
    """The file extensions to match (case-insensitive) and whether the files contain text."""

    extensions: tuple[str, ...]
    is_text: bool


LANDED_FORMATS = {
    "wage_archives": LandedFormat(("zip",), is_text=False),
    "skill_workbooks": LandedFormat(("xlsx",), is_text=False),
    "wage_csv_files": LandedFormat(("csv",), is_text=True),
    "skill_text_files": LandedFormat(("txt", "tsv"), is_text=True),
    "wage_pages": LandedFormat(("html", "htm"), is_text=True),
}

# Emit decoded records in small batches to avoid holding a large file in memory twice.
_RECORDS_PER_BATCH = 128

# Approximate block size for text files. Blocks always end on a line boundary.
TEXT_BLOCK_BYTES = 1 << 20

# Spark's maximum value size, minus headroom for the rest of the row.
_MAX_CONTENT_BYTES = 2**31 - 2**20

_BYTE_ORDER_MARK_BYTES = 3

_FILE_ID_EXPR = "xxhash64(path, modificationTime) AS file_id"

# Spark's readers skip these paths, treating them as metadata or in-progress uploads.
_HIDDEN_PATH_PATTERN = re.compile(r"/\.|/_(?!(?:common_)?metadata)[^/=]*(?:/|$)")


def _file_lookup_options(file_format: LandedFormat) -> dict:
    extension_globs = (
        "".join(f"[{letter}{letter.upper()}]" for letter in extension)
        for extension in file_format.extensions
    )
    return {
        "pathGlobFilter": "*.{" + ",".join(extension_globs) + "}",
        "recursiveFileLookup": True,
    }


def _to_landed_schema(files_df: DataFrame, file_format: LandedFormat) -> DataFrame:
    return files_df.selectExpr(
        _FILE_ID_EXPR,
        "path AS file_name",
        "modificationTime AS landed_at",
        (
            "make_valid_utf8(string(content)) AS content"
            if file_format.is_text
            else "content"
        ),
    )


def scan_landed(
    reader: DataFrameReader | DataStreamReader, folder: str, file_format: LandedFormat
) -> DataFrame:
    """Return the subset of `read_landed` that Spark's built-in reader can load, in batch or streaming mode."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = reader.load(
        folder, format="binaryFile", schema=schema, **_file_lookup_options(file_format)
    )
    return _to_landed_schema(
        files_df.where(f"length BETWEEN 1 AND {_MAX_CONTENT_BYTES}"), file_format
    )


def _list_skipped_files(
    spark: SparkSession, folder: str, file_format: LandedFormat, size_range: range
) -> DataFrame:
    """List the files that Spark's readers skip: hidden paths and sizes outside `size_range`.

    The `source` column is the path to open, or null if the size is out of range.
    """
    root_length = len(qualify_path(spark, folder))
    suffixes = tuple(f".{extension}" for extension in file_format.extensions)

    def is_skipped(path: str, length: int) -> bool:
        return path.lower().endswith(suffixes) and (
            length not in size_range
            or bool(_HIDDEN_PATH_PATTERN.search(path, root_length))
        )

    skipped_files = find_files(spark, folder, is_skipped)
    records = [
        (path, mtime, path if length in size_range else None)
        for path, length, mtime in skipped_files
    ]
    struct_array = pa.array(
        records, pa.struct({"path": "string", "time": "int64", "source": "string"})
    )
    skipped_df = spark.createDataFrame(pa.Table.from_struct_array(struct_array))
    return skipped_df.selectExpr(
        "path", "timestamp_millis(time) AS modificationTime", "source"
    )


def _open_in_task(source: str | None) -> io.BufferedIOBase:
    """Open a file as a binary stream. Return an empty stream if the path is None or the task cannot access it."""
    try:
        fs, path = FileSystem.from_uri(
            re.sub("^s3[an]:", "s3:", quote(source or "", safe="/:@"))
        )
        return io.BufferedReader(fs.open_input_file(path))
    except (OSError, pa.ArrowException):
        return io.BytesIO()


def _read_whole_file(source: str | None) -> Iterator[tuple]:
    with _open_in_task(source) as stream:
        yield (stream.read(),)


def _read_skipped_files(
    spark: SparkSession,
    folder: str,
    file_format: LandedFormat,
    ingested_df: DataFrame | None,
) -> DataFrame:
    """Read the files that Spark's built-in reader skips, excluding any `file_id` already in `ingested_df`."""
    skipped_df = _list_skipped_files(
        spark, folder, file_format, range(1, _MAX_CONTENT_BYTES + 1)
    )
    if ingested_df is not None:
        skipped_df = skipped_df.selectExpr("*", _FILE_ID_EXPR).join(
            ingested_df, "file_id", "left_anti"
        )
    return _to_landed_schema(
        decode_files(
            skipped_df,
            "source",
            _read_whole_file,
            "content binary",
            records_per_batch=1,
        ),
        file_format,
    )


def read_landed(
    spark: SparkSession, folder: str, file_format: LandedFormat
) -> DataFrame:
    """Recursively read a folder's matching files as `file_id`, `file_name`, `landed_at` and `content`.

    The ID is a hash of the path and modification time, so it is stable across runs. The folder is also listed
    to find files that Spark's reader skips. Tasks open hidden files (names starting with a dot or an underscore)
    directly. Files that are empty, over 2 GB or inaccessible to tasks get empty content, so the jobs reject them.
    """
    return scan_landed(spark.read, folder, file_format).unionByName(
        _read_skipped_files(spark, folder, file_format, None)
    )


def copy_skipped_files(
    spark: SparkSession, folder: str, file_format: LandedFormat, inbox_path: str
) -> None:
    """Append the files that `scan_landed` skips to the Parquet table at `inbox_path`, so a stream can read them.

    Each file is added once. The table stores its content, so replaying a batch gives the same result even if
    the file has since been renamed.
    """
    schema = scan_landed(spark.readStream, folder, file_format).schema
    ingested_df = (
        spark.read.schema(schema).parquet(inbox_path)
        if exists(spark, inbox_path)
        else None
    )
    new_files_df = _read_skipped_files(spark, folder, file_format, ingested_df)
    if ingested_df is None or not new_files_df.isEmpty():
        new_files_df.write.parquet(inbox_path, mode="append")


def _group_lines_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's lines into numbered blocks that never span file splits."""
    block_no = 0
    for batch in filter(len, batches):
        size_buckets = (
            np.cumsum(pc.binary_length(batch["line"]).to_numpy()) // TEXT_BLOCK_BYTES
        )
        block_keys = np.column_stack(
            [batch["file_id"].to_numpy(), batch["split"].to_numpy(), size_buckets]
        )
        starts = [
            0,
            *np.flatnonzero((block_keys[1:] != block_keys[:-1]).any(axis=1)) + 1,
        ]
        lines = batch["line"].to_numpy(zero_copy_only=False)
        texts = [
            "\n".join(lines[start:end]) + "\n"
            for start, end in pairwise([*starts, len(batch)])
        ]
        blocks = (
            batch.drop_columns("line")
            .take(starts)
            .append_column("block_no", block_no + np.arange(len(starts)))
        )
        yield blocks.append_column("content", pa.array(texts))
        block_no += len(starts)


def _read_file_blocks(source: str | None) -> Iterator[tuple]:
    yield -1, -1, ""
    with _open_in_task(source) as stream:
        for block_no, lines in enumerate(
            iter(lambda: stream.readlines(TEXT_BLOCK_BYTES), [])
        ):
            yield 0, block_no, b"".join(lines).decode(errors="replace")


def read_landed_text(
    spark: SparkSession, folder: str, file_format: LandedFormat
) -> DataFrame:
    """Recursively read a folder's text files, of any size, as blocks of complete lines.

    Concatenating a file's `content`, ordered by `split` and `block_no`, reconstructs its text. This covers the
    same files as `read_landed`, with the same `file_id`, and every file produces at least one row.
    """
    position_schema = "split bigint, block_no bigint"
    path_expr = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
    lines_df = spark.read.text(
        folder, lineSep="\n", **_file_lookup_options(file_format)
    ).selectExpr(
        f"xxhash64({path_expr}, _metadata.file_modification_time) AS file_id",
        "_metadata.file_block_start AS split",
        "make_valid_utf8(value) AS line",
    )
    skipped_df = _list_skipped_files(
        spark, folder, file_format, range(_BYTE_ORDER_MARK_BYTES + 1, 2**63)
    )
    skipped_df = skipped_df.selectExpr(_FILE_ID_EXPR, "source")
    skipped_blocks_df = decode_files(
        skipped_df,
        "source",
        _read_file_blocks,
        f"{position_schema}, content string",
        records_per_batch=1,
    )
    return lines_df.mapInArrow(
        _group_lines_into_blocks, f"file_id bigint, {position_schema}, content string"
    ).unionByName(skipped_blocks_df)


def decode_files(
    files_df: DataFrame,
    content_column: str,
    decode: Callable[..., Iterable[tuple]],
    schema: str,
    records_per_batch: int = _RECORDS_PER_BATCH,
) -> DataFrame:
    """Replace `content_column` with one row per record that `decode` yields, preserving the other columns."""
    decoded_schema = StructType.fromDDL(schema)
    record_type = to_arrow_type(decoded_schema)
    output_schema = StructType(
        [field for field in files_df.schema if field.name != content_column]
        + decoded_schema.fields
    )
    output_columns = output_schema.names

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_records = (
                (i, record)
                for i, file in enumerate(batch[content_column])
                for record in decode(file.as_py())
            )
            while chunk := list(islice(indexed_records, records_per_batch)):
                row_indices, records = zip(*chunk)
                passthrough = batch.drop_columns([content_column]).take(
                    list(row_indices)
                )
                yield pa.RecordBatch.from_arrays(
                    passthrough.columns + pa.array(records, record_type).flatten(),
                    output_columns,
                )

    return files_df.mapInArrow(decode_partition, output_schema)

"""Parse CSV and tab-separated files into records.

Spark's CSV source assumes one header for all files, but deliveries reorder, drop and add columns. To handle this
schema drift, each record is matched to its own file's header using Spark expressions. The input is a DataFrame with
either one file's `content` per row, or blocks from `read_landed_text`. A file read in blocks is never fully loaded into
memory, but is processed by a single task, because only a sequential read can tell whether a line break is quoted.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wagemill.functions.cells import CSV_NULLS, WHITESPACE_CLASS, matches, number
from wagemill.functions.quoting import literal, literals
from wagemill.operators.cleaning import map_text_columns
from wagemill.operators.partitioning import repartition_small_input
from wagemill.sources import layouts
from wagemill.sources.landing import TEXT_BLOCK_BYTES

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_CONTENT_WITHOUT_BOM = (
    f"if(startswith(content, {literal(_BYTE_ORDER_MARK)}), substr(content, 2), content)"
)

# All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_END_PATTERN = r"(?:\r?\n|(?![\s\S]))"
_RECORD_PATTERN = (
    rf'([^"\r\n]*+|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+){_RECORD_END_PATTERN}'
)
_LINE_PATTERN = rf"((?:[^\r\n]++|\r(?!\n))*+){_RECORD_END_PATTERN}"
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'
_CLOSED_RECORD_PATTERN = rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'
_INTEGER_PATTERN = rf"\A{WHITESPACE_CLASS}*+[+-]?[0-9]{{1,18}}{WHITESPACE_CLASS}*+\z"


class Dialect(NamedTuple):
    """A regex capturing one record, and a builder for SQL that splits it into fields (null on an unclosed quote)."""

    record: str
    fields: Callable[[str], str]


def _split_csv_fields(record: str) -> str:
    quoted_expr, suffix_expr = (
        f"regexp_extract(field, {literal(_QUOTED_FIELD_PATTERN)}, {group})"
        for group in (1, 2)
    )
    return f"""
        CASE WHEN NOT contains({record}, '"') THEN split({record}, ',')
             WHEN {matches(record, _CLOSED_RECORD_PATTERN)} THEN transform(
                 regexp_extract_all({record} || ',', {literal(f'({_CLOSED_FIELD_PATTERN}),')}),
                 field -> if(startswith(field, '"'), replace({quoted_expr}, '""', '"') || {suffix_expr}, field))
        END
    """


CSV_DIALECT = Dialect(_RECORD_PATTERN, _split_csv_fields)


def unquoted_dialect(separator: str) -> Dialect:
    """Build a dialect with one record per line that treats quotes as literal characters."""
    if not separator:
        raise ValueError("The separator must not be empty.")
    pattern = literal("".join(rf"\x{{{ord(character):x}}}" for character in separator))
    return Dialect(_LINE_PATTERN, lambda record: f"split({record}, {pattern})")


def _iter_complete_records(
    blocks: Iterable[str], record: re.Pattern
) -> Iterator[list[str]]:
    """Yield lists of records from a file's blocks.

    A record with an unclosed quote at a block boundary is buffered and reparsed once the buffer has doubled in size.
    """
    buffer, carryover_length = "", 0
    for block_index, block in enumerate(filter(None, blocks)):
        buffer += block if block_index else block.removeprefix(_BYTE_ORDER_MARK)
        if len(buffer) >= 2 * carryover_length:
            records = list(filter(None, record.findall(buffer)))
            buffer = records.pop() if records and records[-1].endswith("\n") else ""
            carryover_length = len(buffer)
            yield records
    yield list(filter(None, record.findall(buffer)))


def _iter_record_chunks(
    batches: Iterator[pa.RecordBatch], record: re.Pattern
) -> Iterator[tuple]:
    blocks = (
        (file_id.as_py(), text.as_py())
        for batch in batches
        for file_id, text in zip(*batch.columns)
    )
    for file_id, file_blocks in groupby(blocks, key=lambda block: block[0]):
        header, record_offset = None, 0
        for records in filter(
            None, _iter_complete_records((text for _, text in file_blocks), record)
        ):
            header = header or records.pop(0)
            if records:
                yield file_id, header, record_offset, records
                record_offset += len(records)
        if not record_offset:
            yield file_id, header, 0, []


def _split_blocks_into_records(blocks_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Split file blocks into records, emitted in Arrow batches of roughly one block each."""
    schema = StructType.fromDDL(
        "file_id bigint, first string, records_before bigint, records array<string>"
    )
    arrow_type = to_arrow_type(schema)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_rows, buffered_size = [], 0
        for row in _iter_record_chunks(batches, re.compile(dialect.record)):
            buffered_rows.append(row)
            if (
                buffered_size := buffered_size + sum(map(len, row[-1])) + 1
            ) >= TEXT_BLOCK_BYTES:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(buffered_rows, arrow_type)
                )
                buffered_rows, buffered_size = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffered_rows, arrow_type))

    sorted_df = blocks_df.repartition("file_id").sortWithinPartitions(
        "file_id", "split", "block_no"
    )
    return sorted_df.select("file_id", "content").mapInArrow(split_partition, schema)


def _with_header(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one or more rows per file with its `header` fields, a chunk of `records` and the `records_before` offset.

    Empty lines are ignored.
    """
    if "block_no" in files.columns:
        chunks_df = _split_blocks_into_records(files, dialect)
    else:
        lines_expr = f"array_remove(regexp_extract_all({_CONTENT_WITHOUT_BOM}, {literal(dialect.record)}), '') AS lines"
        chunks_df = files.selectExpr("file_id", lines_expr).selectExpr(
            "file_id",
            "get(lines, 0) AS first",
            "0L AS records_before",
            "slice(lines, 2, size(lines)) AS records",
        )
    return chunks_df.selectExpr(
        "* EXCEPT (first)", f"{dialect.fields('first')} AS header"
    )


def _match_records_to_header(
    files: DataFrame, dialect: Dialect, columns: Sequence[str], header_error_expr: str
) -> DataFrame:
    """Return one row per record for files with a valid header (`names`), and one error row per invalid file."""
    validated_df = files.selectExpr(
        "file_id",
        "records",
        "records_before",
        "size(names) AS width",
        f"{layouts.column_positions('names', columns)} AS positions",
        f"if(names IS NULL, 'no_header', {header_error_expr}) AS fault",
    )
    records_expr = "CASE WHEN fault IS NULL THEN records WHEN records_before = 0 THEN array(NULL) END"
    records_df = validated_df.selectExpr(
        "* EXCEPT (records)", f"posexplode({records_expr}) AS (position, record)"
    )
    return (
        repartition_small_input(records_df)
        .selectExpr("*", f"{dialect.fields('record')} AS cells")
        .selectExpr(
            "file_id",
            "if(fault IS NULL, records_before + position + 1, NULL) AS record_no",
            """CASE WHEN fault IS NOT NULL THEN fault
                WHEN cells IS NULL THEN 'unclosed_quote'
                WHEN size(cells) > width THEN 'too_many_fields' END AS reason""",
            "if(cells IS NULL, btrim(record, '\\n'), record) AS record",
            *layouts.project_cells(columns),
        )
    )


_METADATA_COLUMNS = ("file_id", "record_no", "reason", "record")


def _normalise_csv_null(field: str) -> str:
    return f"if({field} IN ({literals(CSV_NULLS)}), NULL, {field})"


def read_csv_files(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read `columns` from each CSV record as unmodified strings, converting common null markers to null.

    Each requested column must appear exactly once in a file's header. Short records are padded. Malformed files and
    records stay in the result with a `reason`; see `accepted_records` and `rejected_records`.
    """
    required_expr = f"array({literals(columns)})"
    header_error_expr = f"""
        CASE WHEN size(array_except({required_expr}, names)) > 0 THEN 'missing_column'
             WHEN size(filter(names, name -> array_contains({required_expr}, name))) > {len(columns)} THEN 'repeated_column'
        END
    """
    chunks_df = _with_header(files, CSV_DIALECT).withColumnRenamed("header", "names")
    return map_text_columns(
        _match_records_to_header(chunks_df, CSV_DIALECT, columns, header_error_expr),
        _normalise_csv_null,
        skip=_METADATA_COLUMNS,
    )


def read_delimited_files(
    files: DataFrame, columns: Sequence[str], separator: str = "\t"
) -> DataFrame:
    """Read `columns` from each line in raw-layer format, matched by snake-cased header; missing columns are null.

    Malformed files and lines stay in the result with a `reason`, as in `read_csv_files`.
    """
    dialect = unquoted_dialect(separator)
    chunks_df = _with_header(files, dialect).selectExpr(
        "*", f"{layouts.column_names('header')} AS names"
    )
    records_df = _match_records_to_header(
        chunks_df,
        dialect,
        columns,
        f"if({layouts.has_empty_or_duplicate_name('names')}, 'bad_header', NULL)",
    )
    return map_text_columns(
        records_df, "lower(nullif({}, ''))".format, skip=_METADATA_COLUMNS
    )


def accepted_records(records_df: DataFrame) -> DataFrame:
    """Return the valid records with their `file_id`."""
    return records_df.where("reason IS NULL").drop("record_no", "reason", "record")


def rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the malformed records with their text and `reason`. `record_no` is null when a whole file is rejected."""
    return records_df.where("reason IS NOT NULL").select(*_METADATA_COLUMNS)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each CSV file.

    As in pandas, an integer column containing nulls is inferred as float.
    """
    records_df = _with_header(files, CSV_DIALECT).selectExpr(
        "file_id", "header", "explode_outer(records) AS record"
    )
    fields_df = (
        repartition_small_input(records_df)
        .selectExpr("file_id", "header", f"{CSV_DIALECT.fields('record')} AS cells")
        .selectExpr(
            "file_id",
            "cells IS NOT NULL AND size(cells) <= size(header) AS sound",
            "cells",
            "posexplode(header) AS (position, column_name)",
        )
        .selectExpr(
            "file_id",
            "position + 1 AS column_no",
            "column_name",
            "sound",
            "get(cells, position) AS field",
        )
        .withColumn("field", F.expr(f"if(sound, {_normalise_csv_null('field')}, NULL)"))
    )
    counts_df = fields_df.groupBy("file_id", "column_no", "column_name").agg(
        F.expr("count(field) AS value_count"),
        F.expr("count_if(sound AND field IS NULL) AS null_count"),
        F.expr(f"count_if({matches('field', _INTEGER_PATTERN)}) AS integers"),
        F.expr(f"count({number('field')}) AS numbers"),
        F.expr("count_if(lower(field) IN ('true', 'false')) AS booleans"),
    )
    return counts_df.selectExpr(
        "* EXCEPT (integers, numbers, booleans)",
        """CASE WHEN value_count = 0 THEN 'empty'
                WHEN integers = value_count AND null_count = 0 THEN 'integer'
                WHEN numbers = value_count THEN 'float'
                WHEN booleans = value_count THEN 'boolean'
                ELSE 'text' END AS inferred_type""",
    )

"""Extract sheet rows from a DataFrame of XLSX workbooks or of ZIP archives containing one.

Workbooks are not splittable, so parallelism is across files. Python code only decodes bytes into cells;
header validation, column mapping by name and lower-casing are Spark expressions.
"""

import io
import lzma
import pickle
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from xml.etree.ElementTree import ParseError

from pyspark.sql import DataFrame

from wagemill.functions.quoting import literals
from wagemill.sources import layouts
from wagemill.sources.landing import decode_files
from wagemill.sources.xlsx import first_tab

ROWS_PER_CHUNK = 500

# Exceptions the standard library raises for truncated, encrypted or corrupt archives and XML.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_SHEET_COLUMNS = ("fault", "header", "data_rows", "chunk_no", "rows", "names", "status")


def _find_first_workbook(archive: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    return next(
        (
            member
            for member in archive.infolist()
            if member.filename.lower().endswith(".xlsx")
        ),
        None,
    )


def _list_zip_members(content: bytes) -> list[tuple]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members, first_workbook = archive.infolist(), _find_first_workbook(archive)
    except _CORRUPT_FILE_ERRORS:
        members, first_workbook = [], None
    records = [
        (member_no, member.filename, member.file_size, member is first_workbook)
        for member_no, member in enumerate(members, 1)
    ]
    return records or [(0, None, None, False)]


def read_archive_members(archives_df: DataFrame) -> DataFrame:
    """Return one row per member of each ZIP in `content`, flagging the first workbook with `is_chosen`.

    An invalid or empty ZIP produces a single row with `member_no` 0.
    """
    schema = "member_no int, member_name string, size_bytes bigint, is_chosen boolean"
    return decode_files(archives_df, "content", _list_zip_members, schema)


class _BufferedSheet:
    """A fully read sheet, deduplicated by row number, keeping the last occurrence.

    A corrupt file must produce no rows, so none are emitted until the whole sheet is read. Rows are buffered
    in compressed chunks, because as Python objects they would take many times the size of the workbook.
    """

    def __init__(self, rows: Iterable[tuple[int, list]] = (), with_rows: bool = True):
        self.header = []
        self._packed = []
        self._chunk_of = {}
        for chunk_no, chunk in enumerate(map(dict, batched(rows, ROWS_PER_CHUNK))):
            self.header = chunk.pop(1, self.header)
            self._chunk_of |= dict.fromkeys(chunk, chunk_no)
            if with_rows:
                self._packed.append(
                    zlib.compress(pickle.dumps(chunk), zlib.Z_BEST_SPEED)
                )
        self.data_rows = len(self._chunk_of)

    def chunks(self) -> Iterator[list[tuple[int, list]]]:
        """Yield the data rows in chunks. There is always at least one chunk, which may be empty."""
        if not self._packed:
            yield []
        for chunk_no, compressed in enumerate(self._packed):
            rows = pickle.loads(zlib.decompress(compressed))
            yield [
                (row_no, cells)
                for row_no, cells in rows.items()
                if self._chunk_of[row_no] == chunk_no
            ]


def _iter_sheet_chunks(
    content: bytes, zipped: bool, with_rows: bool
) -> Iterator[tuple]:
    try:
        if zipped:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                member = _find_first_workbook(archive)
                content = archive.read(member) if member else None
        error_code, rows = (
            ("no_workbook", ()) if content is None else (None, first_tab(content))
        )
        sheet = _BufferedSheet(rows, with_rows)
    except _CORRUPT_FILE_ERRORS:
        error_code, sheet = "unreadable", _BufferedSheet()
    for chunk_no, chunk in enumerate(sheet.chunks()):
        yield error_code, sheet.header, sheet.data_rows, chunk_no, chunk


def read_sheets(files_df: DataFrame, zipped: bool, with_rows: bool = True) -> DataFrame:
    """Read the first sheet of each workbook in `content`, or of each archive's first workbook if `zipped`.

    Every file produces at least one row, with `chunk_no` 0, and keeps its other columns. `header` is sheet
    row 1, `names` is its snake-case form, and `rows` is a chunk of data rows. `status` is `ok` or the
    rejection reason: `no_workbook`, `unreadable`, `bad_header` or `no_rows`.
    """
    schema = (
        "fault string, header array<string>, data_rows bigint, chunk_no int, "
        "rows array<struct<row_no: int, cells: array<string>>>"
    )
    chunks_df = decode_files(
        files_df,
        "content",
        partial(_iter_sheet_chunks, zipped=zipped, with_rows=with_rows),
        schema,
    )
    status_expr = f"""
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN {layouts.has_empty_or_duplicate_name('names')} THEN 'bad_header'
             WHEN data_rows = 0 THEN 'no_rows'
             ELSE 'ok' END AS status
    """
    return chunks_df.selectExpr(
        "*", f"{layouts.column_names('header')} AS names"
    ).selectExpr("*", status_expr)


def _file_columns(sheets_df: DataFrame) -> list[str]:
    return [name for name in sheets_df.columns if name not in _SHEET_COLUMNS]


def rejected_files(sheets_df: DataFrame) -> DataFrame:
    """Return one row per rejected file, with the rejection `reason`."""
    return sheets_df.filter("status <> 'ok' AND chunk_no = 0").selectExpr(
        *_file_columns(sheets_df), "status AS reason"
    )


def extract_sheet_rows(sheets_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows of valid sheets in raw-layer format, with the requested columns as lower-case strings.

    Unexpected columns are stored in `extra_cells` as a JSON object, so a new source column is
    preserved without changing the table's schema.
    """
    passthrough_columns = _file_columns(sheets_df)
    extra_names_expr = f"array_except(array_compact(names), array({literals(columns)}))"
    mapped_df = sheets_df.selectExpr(
        *passthrough_columns,
        "if(status = 'ok', rows, NULL) AS rows",
        f"{layouts.column_positions('names', columns)} AS positions",
        f"map_from_entries(transform({extra_names_expr}, name -> (name, int(array_position(names, name)) - 1))) AS extras",
    )
    extra_cells_expr = "to_json(transform_values(extras, (name, position) -> lower(get(cells, position))))"
    return mapped_df.selectExpr(
        *passthrough_columns, "positions", "extras", "inline(rows)"
    ).selectExpr(
        *passthrough_columns,
        "row_no",
        *layouts.project_cells(columns, "lower({})".format),
        f"if(size(extras) > 0, {extra_cells_expr}, NULL) AS extra_cells",
    )

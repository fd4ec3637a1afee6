"""Extract HTML tables from a DataFrame of web pages. Cells are parsed in Python; the rest uses Spark expressions."""

from collections.abc import Sequence
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from wagemill.functions.cells import squeezed
from wagemill.functions.quoting import literal
from wagemill.sources import layouts
from wagemill.sources.landing import decode_files

_ROW_ENDING_TAGS = ("tr", "thead", "tbody", "tfoot", "caption")
_IGNORED_TAGS = ("script", "style")


class _TableBuilder:
    """Accumulates a table's rows and tracks the currently open row and cell."""

    def __init__(self):
        self.rows, self.row, self.cell = [], None, None

    def open_row(self):
        self.row, self.cell = [], None
        self.rows.append(self.row)

    def open_cell(self, is_header: bool):
        if self.row is None:
            self.open_row()
        self.cell = []
        self.row.append((is_header, self.cell))


class _TableParser(HTMLParser):
    """Collects tables in start-tag order. End tags are optional for cells and rows."""

    def __init__(self):
        super().__init__()
        self.tables = []
        self.open_tables = []
        self.hidden = False

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in _IGNORED_TAGS
        if tag == "table":
            self.tables.append(_TableBuilder())
            self.open_tables.append(self.tables[-1])
        elif not self.open_tables:
            return
        elif tag in ("td", "th"):
            self.open_tables[-1].open_cell(tag == "th")
        elif tag == "tr":
            self.open_tables[-1].open_row()
        elif tag in _ROW_ENDING_TAGS:
            self.handle_endtag(tag)
        elif tag == "br":
            self.handle_data(" ")

    def handle_endtag(self, tag):
        self.hidden = False
        if not self.open_tables:
            return
        if tag in ("td", "th"):
            self.open_tables[-1].cell = None
        elif tag in _ROW_ENDING_TAGS:
            self.open_tables[-1].row = self.open_tables[-1].cell = None
        elif tag == "table":
            self.open_tables.pop()

    def handle_data(self, data):
        if (
            self.open_tables
            and self.open_tables[-1].cell is not None
            and not self.hidden
        ):
            self.open_tables[-1].cell.append(data)

    def parse_marked_section(self, i, report=1):
        """Skip `<![...]>` as browsers do. The standard parser raises on unrecognised sections."""
        return self.parse_bogus_comment(i)


def _parse_tables(html: str | None) -> list[tuple]:
    parser = _TableParser()
    parser.feed(html or "")
    parser.close()
    return [
        (
            table_no,
            [
                [(is_header, "".join(fragments)) for is_header, fragments in row]
                for row in table.rows
            ],
        )
        for table_no, table in enumerate(parser.tables, 1)
    ]


def _read_tables(pages_df: DataFrame, html: str) -> DataFrame:
    schema = "table_no int, rows array<array<struct<is_header: boolean, text: string>>>"
    return decode_files(pages_df, html, _parse_tables, schema)


def extract_table_cells(pages_df: DataFrame, html: str = "html") -> DataFrame:
    """Return one row per table cell, with one-based table, row and cell numbers and the page's other columns.

    Row and column spans are not expanded, and a nested table's content is excluded from its parent cell.
    """
    passthrough_columns = [name for name in pages_df.columns if name != html] + [
        "table_no"
    ]
    rows_df = _read_tables(pages_df, html).selectExpr(
        *passthrough_columns, "posexplode(rows) AS (row_index, cells)"
    )
    cells_df = rows_df.selectExpr(
        *passthrough_columns,
        "row_index + 1 AS row_no",
        "posexplode(cells) AS (cell_index, cell)",
    )
    return cells_df.selectExpr(
        *passthrough_columns,
        "row_no",
        "cell_index + 1 AS cell_no",
        "cell.is_header",
        f"{squeezed('cell.text')} AS cell_text",
    )


def extract_table_rows(
    pages_df: DataFrame, columns: Sequence[str], required: str, html: str = "html"
) -> DataFrame:
    """Extract `columns` as strings from tables whose first row is a valid header containing `required`.

    Rows whose cell count differs from the header's, such as footnotes, are not data and are dropped.
    """
    passthrough_columns = [name for name in pages_df.columns if name != html] + [
        "table_no"
    ]
    tables_df = _read_tables(pages_df, html).selectExpr(
        "*", f"{layouts.column_names('get(rows, 0).text')} AS names"
    )
    has_valid_header = f"array_contains(names, {literal(required)}) AND NOT {layouts.has_empty_or_duplicate_name('names')}"
    mapped_df = tables_df.selectExpr(
        *passthrough_columns,
        f"if({has_valid_header}, rows, NULL) AS rows",
        "size(names) AS width",
        f"{layouts.column_positions('names', columns)} AS positions",
    )
    rows_df = mapped_df.selectExpr(
        *passthrough_columns,
        "width",
        "positions",
        "posexplode(rows) AS (row_index, entries)",
    )
    data_rows_df = rows_df.filter("row_index > 0 AND size(entries) = width").selectExpr(
        "*", "entries.text AS cells"
    )
    return data_rows_df.selectExpr(
        *passthrough_columns,
        "row_index + 1 AS row_no",
        *layouts.project_cells(columns, squeezed),
    )

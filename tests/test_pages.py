"""Tests for HTML table parsing, using synthetic pages."""

from tests.support import plain
from tests.support.compare import assert_same_rows, as_sorted_tuples
from tests.support.tables import read_table
from wagemill.plans.ingest.pages import load_html_wages, scan_html_tables

MEASURE_COLUMNS = ("tot_emp", "h_mean", "a_mean")
COLUMNS = ("area", "prim_state", "occ_code", "occ_title", *MEASURE_COLUMNS)


def iter_html_tables(source):
    for page in read_table(source, "wage_pages"):
        for table_no, rows in enumerate(plain.parse_html_tables(page["html"]), 1):
            yield page["page_id"], table_no, rows


def test_cells_match_reference_parser(spark, source):
    expected = [
        (page_id, table_no, row_no, cell_no, *cell)
        for page_id, table_no, rows in iter_html_tables(source)
        for row_no, row in enumerate(rows, 1)
        for cell_no, cell in enumerate(row, 1)
    ]
    assert as_sorted_tuples(scan_html_tables(spark, source)) == sorted(expected)


def test_wage_rows_match_reference_parser(spark, source):
    expected = []
    for page_id, table_no, (header, *rows) in iter_html_tables(source):
        column_names = [plain.snake(text or "") for _, text in header]
        for row_no, row in enumerate(rows, 2):
            if (
                "occ_code" in column_names
                and plain.is_valid_header(column_names)
                and len(row) == len(column_names)
            ):
                cells = dict.fromkeys(COLUMNS) | {
                    name: text for name, (_, text) in zip(column_names, row)
                }
                cells |= {
                    name: (cells[name] or "").replace("$", "").replace(",", "")
                    for name in MEASURE_COLUMNS
                }
                expected.append(
                    dict(page_id=page_id, table_no=table_no, row_no=row_no)
                    | plain.clean_row(cells, COLUMNS)
                )
    assert_same_rows(load_html_wages(spark, source), expected)


def test_parses_nested_tables_and_unclosed_tags(spark, tmp_path):
    (tmp_path / "wage_pages").mkdir()
    (tmp_path / "wage_pages" / "page.html").write_text(
        "<td>outside<![unknown]><table><caption>Pay</caption><th>A &amp; B<br/>C<style>td { }</style><tr></tr>"
        "<tr><td>before <table><caption>inner</caption><tr><td>deep</table>after</td>stray"
        '<td><a title="a > b">&nbsp;</a><tbody><td colspan="2">last &lt;5'
    )
    assert as_sorted_tuples(scan_html_tables(spark, tmp_path).drop("page_id")) == [
        (1, 1, 1, True, "A & B C"),
        (1, 3, 1, False, "before after"),
        (1, 3, 2, False, None),
        (1, 4, 1, False, "last <5"),
        (2, 1, 1, False, "deep"),
    ]

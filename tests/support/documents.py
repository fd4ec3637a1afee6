"""Builders for small in-memory ZIP archives and XLSX workbooks."""

import io
import zipfile
from xml.sax.saxutils import escape

_SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_zip(members: dict[str, bytes | str]) -> bytes:
    """Build a ZIP archive with the given members in order. The output bytes are deterministic."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def _relationships_xml(*relationships: tuple[str, str]) -> str:
    entries = (
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"


def workbook_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build a workbook whose first tab contains the given row XML.

    A dummy sheet is stored before it in the archive, so storage order differs from tab order.
    """
    sheet_template = (
        f'<worksheet xmlns="{_SHEET_NAMESPACE}"><sheetData>%s</sheetData></worksheet>'
    )
    sheets_xml = '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Legend" sheetId="1" r:id="r0"/>'
    workbook_xml = f'<workbook xmlns="{_SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    return build_zip(
        {
            "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": workbook_xml,
            "xl/_rels/workbook.xml.rels": _relationships_xml(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("sharedStrings", "strings.xml"),
            ),
            "xl/strings.xml": f'<sst xmlns="{_SHEET_NAMESPACE}">{shared_strings_xml}</sst>',
            "xl/worksheets/sheet1.xml": sheet_template
            % "<row><c><v>1</v></c></row><row><c><v>2</v></c></row>",
            "xl/worksheets/sheet2.xml": sheet_template % rows_xml,
        }
    )


def workbook(*rows: list[str | None]) -> bytes:
    """Build a workbook from rows of strings, writing None as an empty cell."""

    def render_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return workbook_from_xml(
        "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)
    )


def build_wage_archive(*rows: list[str | None]) -> bytes:
    """Build a ZIP archive containing one workbook with the given rows."""
    return build_zip({"wages.xlsx": workbook(*rows)})

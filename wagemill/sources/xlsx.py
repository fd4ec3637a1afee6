"""Parse the cells of a workbook's first sheet. This is the only step of a workbook load that Spark cannot express."""

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree.ElementTree import Element, fromstring, iterparse

MAX_COLUMNS = 16_384


def first_tab(workbook: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and stored cell values, as strings, for each non-empty row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(workbook)) as package:
        workbook_part = {
            rel_type: part for _, rel_type, part in _iter_relationships(package, "")
        }["officeDocument"]
        sheet = fromstring(package.read(workbook_part)).findall("{*}sheets/{*}sheet")[0]
        sheet_rel_id = {
            name.rpartition("}")[2]: value for name, value in sheet.items()
        }["id"]
        relationships = list(_iter_relationships(package, workbook_part))
        shared_strings = [
            _parse_rich_text(item)
            for _, rel_type, part in relationships
            if rel_type == "sharedStrings"
            for item in _iter_elements(package, part, "si")
        ]
        row_no = 0
        for row in _iter_elements(
            package,
            {rel_id: part for rel_id, _, part in relationships}[sheet_rel_id],
            "row",
        ):
            row_no = int(row.get("r", row_no + 1))
            if not 0 < row_no < 2**31:
                raise ValueError(f"Row {row_no} is outside the sheet.")
            if values := _parse_row_values(row, shared_strings):
                yield row_no, values


def _iter_relationships(
    package: zipfile.ZipFile, part: str
) -> Iterator[tuple[str, str, str]]:
    """Yield the ID, type and target of each relationship of a package part."""
    folder, name = posixpath.split(part)
    for relationship in fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        yield relationship.attrib["Id"], posixpath.basename(
            relationship.attrib["Type"]
        ), target


def _iter_elements(package: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Yield the XML elements with the given tag, clearing each after use to free memory."""
    suffix = "}" + tag
    with package.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith(suffix):
                yield element
                element.clear()


def _parse_rich_text(item: Element) -> str:
    """Concatenate a string item's plain text and formatted runs, ignoring phonetic hints."""
    namespace = item.tag[:-2]
    text_tag = namespace + "t"
    run_tag = namespace + "r"
    return "".join(
        (child.text or "") if child.tag == text_tag else child.findtext(text_tag, "")
        for child in item
        if child.tag in (text_tag, run_tag)
    )


def _parse_row_values(row: Element, shared_strings: list[str]) -> list[str | None]:
    namespace = row.tag.removesuffix("row")
    value_tag = namespace + "v"
    inline_tag = namespace + "is"
    values, column = {}, -1
    for cell in row.findall(namespace + "c"):
        address, cell_type = cell.get("r"), cell.get("t")
        column = _column_index(address.rstrip("0123456789")) if address else column + 1
        text = (
            "".join(map(_parse_rich_text, cell.findall(inline_tag)))
            if cell_type == "inlineStr"
            else cell.findtext(value_tag)
        )
        if text and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type == "b":
            text = "true" if text in ("1", "true") else "false"
        if text:
            values[column] = text
    return list(map(values.get, range(max(values, default=-1) + 1)))


def _column_index(letters: str) -> int:
    """Convert column letters to a zero-based index: 0 for A, 26 for AA."""
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) % 32
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"Column {letters} is outside the sheet.")
    return number - 1

"""Independent Python reference implementations of the library's cell cleaning rules and file parsers."""

import csv
import io
import math
import re
import zipfile
from html import unescape
from pathlib import Path
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pandas as pd

from tests.support.tables import read_table
from wagemill.functions.cells import CSV_NULLS
from wagemill.schemas import CURATED_WAGE_COLUMNS, MEASURES, SKILL_COLUMNS, WAGE_COLUMNS

CHILD_CODE_PATTERN = r"[0-9]{2}-[0-9]{4}\.[0-9]{2}"
PARENT_CODE_PATTERN = r"[0-9]{2}-[0-9]{4}"


def mask_missing_cell(cell: str | None) -> str | None:
    return (
        None
        if cell is None or cell.lower() in ("", "n/a", "nan", "-nan", "null")
        else cell.lower()
    )


def text(cell: str | None) -> str | None:
    return (mask_missing_cell(cell) or "").strip() or None


def number(cell: str | None) -> float | None:
    cleaned = text(cell) or ""
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", cleaned, re.ASCII
    ) and math.isfinite(float(cleaned)):
        return float(cleaned)
    return None


def clean_row(row: dict, columns) -> dict:
    return {name: (number if name in MEASURES else text)(row[name]) for name in columns}


def read_cleaned_frame(input_dir: Path, table: str, columns) -> pd.DataFrame:
    return pd.DataFrame(
        [clean_row(row, columns) for row in read_table(input_dir, table)]
    )


def snake(header: str) -> str:
    words = (
        re.sub("[^a-z0-9]", "", word) for word in re.split(r"[\s/_-]", header.lower())
    )
    return "_".join(filter(None, words))


def is_valid_header(names: list[str]) -> bool:
    return all(names) and len(set(names)) == len(names)


class Sheet(NamedTuple):
    status: str
    header: dict[int, str]
    rows: dict[int, dict[int, str]]


def _parse_cell_grid(content: bytes) -> dict[int, dict[int, str]]:
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(
            package.read("xl/" + part.removeprefix("/xl/"))
        ).getElementsByTagName(tag)

    def extract_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = [
        dict(rel.attributes.items())
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    ]
    shared_string_parts = [
        rel["Target"] for rel in relationships if rel["Type"].endswith("sharedStrings")
    ]
    shared_strings = [
        extract_text(item, "t")
        for part in shared_string_parts
        for item in find_elements(part, "si")
    ]
    first_sheet_id = find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    column_letters = [a + b for a in ("", "A") for b in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"]
    grid = {}
    for row_no, row in enumerate(
        find_elements(
            next(rel["Target"] for rel in relationships if rel["Id"] == first_sheet_id),
            "row",
        ),
        1,
    ):
        for column_no, cell in enumerate(row.childNodes, 1):
            value = extract_text(cell, "v") + extract_text(cell, "t")
            cell_type = cell.getAttribute("t")
            value = (
                shared_strings[int(value)]
                if cell_type == "s"
                else str(value == "1").lower() if cell_type == "b" else value
            )
            if address := re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")):
                column_no = column_letters.index(address[1]) + 1
                row_no = int(address[2])
            if value:
                grid.setdefault(row_no, {})[column_no] = value
    return grid


def parse_sheet(content: bytes, zipped: bool) -> Sheet:
    try:
        if zipped:
            archive = zipfile.ZipFile(io.BytesIO(content))
            workbook_names = [
                name for name in archive.namelist() if name.lower().endswith(".xlsx")
            ]
            if not workbook_names:
                return Sheet("no_workbook", {}, {})
            content = archive.read(workbook_names[0])
        rows = _parse_cell_grid(content)
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return Sheet("unreadable", {}, {})
    header = rows.pop(1, {})
    if not is_valid_header([snake(name) for name in header.values()]):
        return Sheet("bad_header", header, {})
    return Sheet("ok" if rows else "no_rows", header, rows)


def parse_workbook_rows(files: list[dict], zipped: bool) -> list[dict]:
    result = []
    for file in files:
        sheet = parse_sheet(file["content"], zipped)
        for row_no, cells in sheet.rows.items():
            cells_by_name = {
                snake(sheet.header[column_no]): value.lower()
                for column_no, value in cells.items()
                if column_no in sheet.header
            }
            values = {
                name: cells_by_name.get(name)
                for name in (WAGE_COLUMNS if zipped else SKILL_COLUMNS)
            }
            result.append({"file_id": file["file_id"], "row_no": row_no, **values})
    return result


def parse_csv_table(content: str) -> tuple[list[str], list[list[str | None]]]:
    """Return the CSV header and valid records.

    A sentinel line is appended and the last record dropped, which also discards any record with an unclosed quote.
    """
    records = list(
        filter(
            None,
            csv.reader(
                io.StringIO(content.removeprefix("\ufeff") + "\nend", newline="")
            ),
        )
    )[:-1]
    header = records[0] if records else []
    padded = (
        record + [""] * (len(header) - len(record))
        for record in records[1:]
        if len(record) <= len(header)
    )
    return header, [
        [None if field in CSV_NULLS else field for field in record] for record in padded
    ]


def parse_csv_rows(files: list[dict]) -> list[dict]:
    result = []
    for file in files:
        header, records = parse_csv_table(file["content"])
        if all(header.count(name) == 1 for name in CURATED_WAGE_COLUMNS):
            rows = (
                {name: record[header.index(name)] for name in CURATED_WAGE_COLUMNS}
                for record in records
            )
            result += [{"file_id": file["file_id"], **row} for row in rows]
    return result


def parse_html_tables(html: str | None) -> list[list[list[tuple[bool, str | None]]]]:
    """Parse each HTML table into rows of (is_header, text) cells. Nested tables are not supported."""

    def extract_cell_text(markup: str) -> str | None:
        stripped = re.sub(
            r'<(?:"[^"]*"|[^>"])*>', "", re.sub(r"(?i)<br\s*/?>", " ", markup)
        )
        return " ".join(unescape(stripped).split()) or None

    def parse_cells(row: str) -> list[tuple[bool, str | None]]:
        matches = re.findall(r"(?is)<t([dh])\b[^>]*>(.*?)(?=</?t[dhr]\b|\Z)", row)
        return [
            (cell_type in "hH", extract_cell_text(markup))
            for cell_type, markup in matches
        ]

    visible_html = re.sub(r"(?is)<!--.*?-->|<(script|style).*?</\1>", "", html or "")
    tables = re.findall(r"(?is)<table.*?</table>", visible_html)
    return [
        [parse_cells(row) for row in re.split(r"(?i)<tr\b", table)[1:]]
        for table in tables
    ]


def mean_wage_by_occupation(input_dir: Path) -> pd.Series:
    wages = read_cleaned_frame(
        input_dir, "wage_estimates", ["occ_code", "tot_emp", "a_mean"]
    )
    wages = wages.query("tot_emp > 0 and a_mean > 0")
    return (wages.a_mean * wages.tot_emp).groupby(wages.occ_code).sum() / wages.groupby(
        "occ_code"
    ).tot_emp.sum()


def build_skill_profiles(input_dir: Path) -> pd.DataFrame:
    skills = read_cleaned_frame(
        input_dir,
        "skill_ratings",
        ["onet_soc_code", "element_id", "scale_id", "data_value"],
    ).dropna()
    skills = skills[
        skills.onet_soc_code.str.fullmatch(CHILD_CODE_PATTERN)
        & (skills.scale_id == "im")
    ]
    profiles = skills.pivot_table(
        index="onet_soc_code", columns="element_id", values="data_value"
    )
    return profiles.fillna(profiles.mean())

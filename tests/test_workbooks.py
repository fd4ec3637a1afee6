"""Tests for archive and workbook ingestion. The corrupt files are synthetic."""

import io
import json
import tracemalloc
import zipfile
from collections import defaultdict

import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, as_sorted_tuples
from tests.support.documents import (
    build_zip,
    build_wage_archive,
    workbook,
    workbook_from_xml,
)
from tests.support.tables import build_landed_file_rows, read_table, write_tables
from wagemill.plans.ingest import workbooks
from wagemill.schemas import SKILL_COLUMNS, WAGE_COLUMNS
from wagemill.sources.workbooks import ROWS_PER_CHUNK, _iter_sheet_chunks
from wagemill.sources.xlsx import first_tab
from wagemill.storage.csv import read_export
from wagemill.storage.warehouse import EmptyTableError

ZIPPED = {"wage_archives": True, "skill_workbooks": False}


def iter_sheets(source):
    for table, zipped in ZIPPED.items():
        files = read_table(source, table)
        for file in files:
            yield {
                "table_name": table,
                "file_id": file["file_id"],
            }, file, files, plain.parse_sheet(file["content"], zipped)


def test_raw_wages_match_reference(spark, source):
    assert_same_rows(
        workbooks.load_raw_wages(spark, source),
        plain.parse_workbook_rows(read_table(source, "wage_archives"), True),
    )


def test_raw_skills_match_reference(spark, source):
    expected = plain.parse_workbook_rows(read_table(source, "skill_workbooks"), False)
    assert_same_rows(workbooks.load_raw_skills(spark, source), expected)


def test_header_map_matches_reference(spark, source):
    expected = []
    for file_key, _, _, sheet in iter_sheets(source):
        names = list(map(plain.snake, sheet.header.values()))
        for (column_no, header), name in zip(sheet.header.items(), names):
            is_usable = name != "" and names.count(name) == 1
            expected.append(
                file_key
                | dict(
                    column_no=column_no,
                    header=header,
                    column_name=name,
                    is_usable=is_usable,
                )
            )
    assert_same_rows(workbooks.workbook_header_map(spark, source), expected)


def test_audit_reports_every_file(spark, source):
    expected = []
    for file_key, file, files, sheet in iter_sheets(source):
        original_id = min(
            other["file_id"] for other in files if other["content"] == file["content"]
        )
        audit_fields = {
            "status": sheet.status,
            "data_rows": len(sheet.rows),
            "size_bytes": len(file["content"]),
        }
        expected.append(
            file_key
            | audit_fields
            | {"copy_of": None if original_id == file["file_id"] else original_id}
        )
    assert_same_rows(workbooks.landed_file_audit(spark, source), expected)


def test_schema_drift_counts_missing_and_extra_columns(spark, source):
    row_counts = defaultdict(list)
    for file_key, _, _, sheet in iter_sheets(source):
        table = file_key["table_name"]
        names = set(map(plain.snake, sheet.header.values()))
        expected = WAGE_COLUMNS if ZIPPED[table] else SKILL_COLUMNS
        for name in (
            names.symmetric_difference(expected) if sheet.status == "ok" else ()
        ):
            row_counts[table, name, "extra" if name in names else "absent"].append(
                len(sheet.rows)
            )
    expected = sorted(
        (*key, len(counts), sum(counts)) for key, counts in row_counts.items()
    )
    assert (
        as_sorted_tuples(workbooks.workbook_column_drift(spark, source))
        == expected
        != []
    )


def test_manifest_lists_every_member(spark, source):
    expected = []
    for file in read_table(source, "wage_archives"):
        stream = io.BytesIO(file["content"])
        members = (
            zipfile.ZipFile(stream).infolist() if zipfile.is_zipfile(stream) else []
        )
        xlsx_members = [
            member for member in members if member.filename.lower().endswith(".xlsx")
        ]
        entries = [
            (index, member.filename, member.file_size, member in xlsx_members[:1])
            for index, member in enumerate(members, 1)
        ]
        expected += [
            (file["file_id"], *member) for member in entries or [(0, None, None, False)]
        ]
    assert as_sorted_tuples(workbooks.archive_manifest(spark, source)) == sorted(
        expected
    )


def test_reads_stored_values_for_all_cell_types(spark, tmp_path, warehouse):
    shared_strings_xml = (
        "<si><r><t>O*NET</t></r><r><t>-SOC Code</t></r></si><si><t>Data Value</t></si>"
        "<si><t> Kanji </t><rPh><t>hint</t></rPh></si><si><t/></si>"
    )
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c>
                   <c r="AB1" t="inlineStr"><is><t>New Column</t></is></c></row>
        <row r="2"><c r="A2" t="s"><v>2</v></c><c r="C2"><v>3.10E0</v></c><c r="AB2" t="b"><v>1</v></c></row>
        <row r="3"><c r="A3" t="s"><v>3</v></c><c r="C3"/></row>
        <row r="7"><c t="e"><v>#N/A</v></c><c/><c t="str"><f>1+1</f><v>Two</v></c></row>
        <row><c r="B8" t="b"><v>0</v></c></row>
    """
    source = write_tables(
        tmp_path,
        skill_workbooks=build_landed_file_rows(
            workbook_from_xml(rows_xml, shared_strings_xml)
        ),
    )
    loaded_df = workbooks.load_raw_skills(spark, source, warehouse)
    assert as_sorted_tuples(loaded_df, "row_no", "onet_soc_code", "data_value") == [
        (2, " kanji ", "3.10e0"),
        (7, "#n/a", "two"),
        (8, None, None),
    ]
    stored_row = (
        spark.table(warehouse.catalog_name("raw", "skill_ratings"))
        .filter("row_no = 2")
        .first()
    )
    assert json.loads(stored_row.extra_cells) == {"new_column": "true"}


def test_loads_archive_directory_and_quarantines_rejects(spark, tmp_path, warehouse):
    sheet_rows = [[str(number)] for number in range(2 * ROWS_PER_CHUNK + 1)]
    files = {
        "deep/good.ZIP": build_wage_archive(["AREA"], *sheet_rows),
        "notes.zip": build_zip({"notes.txt": "moved"}),
        "cut.zip": build_wage_archive(["AREA"], ["1"])[:90],
        "half.zip": build_zip(
            {"a.xlsx": workbook_from_xml("<row><c><v>1</v></c></row>" * 2 + "<row>")}
        ),
        "wide.zip": build_zip(
            {"a.xlsx": workbook_from_xml('<row><c r="ZZZZZZZ1"><v>1</v></c></row>')}
        ),
        "twice.zip": build_wage_archive(["Occ Code", "OCC_CODE"], ["1", "2"]),
        "bare.zip": build_wage_archive(["AREA"]),
        "ignored.txt": b"not an archive",
    }
    (tmp_path / "wage_archives" / "deep").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "wage_archives" / name).write_bytes(content)

    first_load_rows = as_sorted_tuples(
        workbooks.load_raw_wages(spark, tmp_path, warehouse)
    )
    reloaded_df = workbooks.load_raw_wages(spark, tmp_path, warehouse)
    assert as_sorted_tuples(reloaded_df) == first_load_rows
    assert as_sorted_tuples(reloaded_df, "row_no", "area") == [
        (index + 2, area) for index, (area,) in enumerate(sheet_rows)
    ]
    assert read_export(
        spark, warehouse.export_folder("raw", "wage_estimates")
    ).count() == len(sheet_rows)
    rejected_rows = as_sorted_tuples(
        warehouse.table("rejected", "wage_archives").read(), "file_name", "reason"
    )
    assert {name.rsplit("/", 1)[1]: reason for name, reason in rejected_rows} == {
        "notes.zip": "no_workbook",
        "cut.zip": "unreadable",
        "half.zip": "unreadable",
        "wide.zip": "unreadable",
        "twice.zip": "bad_header",
        "bare.zip": "no_rows",
    }
    assert workbooks.archive_manifest(spark, tmp_path).filter("is_chosen").count() == 5


def test_empty_load_raises_and_preserves_existing_table(spark, tmp_path, warehouse):
    valid_source = write_tables(
        tmp_path / "good",
        skill_workbooks=build_landed_file_rows(workbook(["Title"], ["Nurses"])),
    )
    corrupt_source = write_tables(
        tmp_path / "bad", skill_workbooks=build_landed_file_rows(b"error page")
    )
    workbooks.load_raw_skills(spark, valid_source, warehouse)
    with pytest.raises(EmptyTableError):
        workbooks.load_raw_skills(spark, corrupt_source, warehouse)
    assert as_sorted_tuples(
        warehouse.table("raw", "skill_ratings").read(), "title"
    ) == [("nurses",)]
    assert as_sorted_tuples(
        warehouse.table("rejected", "skill_workbooks").read(), "reason"
    ) == [("unreadable",)]


def test_chunked_read_reduces_peak_memory_for_large_sheet():
    content = workbook(
        *(
            [f"{row}.{column}" for column in range(12)]
            for row in range(20 * ROWS_PER_CHUNK)
        )
    )
    tracemalloc.start()
    try:
        n_rows = sum(
            len(rows)
            for *_, rows in _iter_sheet_chunks(content, zipped=False, with_rows=True)
        )
        chunked_peak_bytes = tracemalloc.get_traced_memory()[1]
        assert n_rows == len(list(first_tab(content))) - 1
        assert 2 * chunked_peak_bytes < tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_last_row_of_large_sheet_can_overwrite_earlier_row_or_invalidate_file():
    leading_rows_xml = "".join(
        f"<row><c><v>{number}</v></c></row>"
        for number in range(1, 2 * ROWS_PER_CHUNK + 1)
    )

    def read_chunks(last_row_xml: str) -> list[tuple]:
        return list(
            _iter_sheet_chunks(
                workbook_from_xml(leading_rows_xml + last_row_xml),
                zipped=False,
                with_rows=True,
            )
        )

    updated_rows = sorted(
        row
        for *_, rows in read_chunks('<row r="2"><c><v>0</v></c></row>')
        for row in rows
    )
    assert updated_rows == [
        (2, ["0"]),
        *((number, [str(number)]) for number in range(3, 2 * ROWS_PER_CHUNK + 1)),
    ]
    assert read_chunks("<row><c>") == [("unreadable", [], 0, 0, [])]

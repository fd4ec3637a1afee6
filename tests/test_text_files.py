"""Tests for CSV and delimited file ingestion. The malformed inputs are synthetic."""

import re

from tests.support import plain
from tests.support.compare import assert_same_rows, as_sorted_tuples
from tests.support.tables import read_table
from wagemill.plans.ingest import text_files
from wagemill.schemas import CURATED_WAGE_COLUMNS, SKILL_COLUMNS
from wagemill.sources import delimited


def test_csv_rows_match_the_standard_parser(spark, source):
    assert_same_rows(
        text_files.scan_csv_selected(spark, source),
        plain.parse_csv_rows(read_table(source, "wage_csv_files")),
    )


def inferred_type(values, null_count):
    type_checks = {
        "empty": lambda value: False,
        "integer": lambda value: not null_count
        and re.fullmatch("[+-]?[0-9]{1,18}", value.strip()),
        "float": lambda value: plain.number(value) is not None,
        "boolean": lambda value: value.lower() in ("true", "false"),
    }
    return next(
        (
            type_name
            for type_name, check in type_checks.items()
            if all(map(check, values))
        ),
        "text",
    )


def test_inferred_types_match_reference(spark, source):
    expected = []
    for file in read_table(source, "wage_csv_files"):
        header, records = plain.parse_csv_table(file["content"])
        for position, name in enumerate(header):
            values = [
                record[position] for record in records if record[position] is not None
            ]
            null_count = len(records) - len(values)
            expected.append(
                (
                    file["file_id"],
                    position + 1,
                    name,
                    len(values),
                    null_count,
                    inferred_type(values, null_count),
                )
            )
    assert as_sorted_tuples(text_files.infer_csv_types(spark, source)) == sorted(
        expected
    )


def test_delimited_rows_match_reference(spark, source):
    expected = []
    for file in read_table(source, "skill_text_files"):
        lines = file["content"].removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
        header, *records = [line.split("\t") for line in lines if line] or [[]]
        names = list(map(plain.snake, header))
        for record in records:
            if plain.is_valid_header(names) and len(record) <= len(names):
                cells = dict(zip(names, record))
                values = {
                    name: cells.get(name, "").lower() or None for name in SKILL_COLUMNS
                }
                expected.append({"file_id": file["file_id"], **values})
    assert_same_rows(text_files.scan_delimited_skills(spark, source), expected)


def test_csv_parser_handles_quoting_and_rejects_malformed_input(spark):
    long_field = 'x""\n,' * 50_000
    contents = [
        f'"b",a\r\n"1,\r\n""2""",\\\r\n\r\nin"side,"NA"\n""\n"{long_field}", z\n1,2,3\n"late"r,4\n5,"open\n6,7\n',
        "a,c\n1,2\n",
        "a,b,a\n1,2,3\n",
        "",
        "a,b,c,c\n8,9",
    ]
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id bigint, content string"
    )
    records_df = delimited.read_csv_files(files_df, ["a", "b"])
    assert as_sorted_tuples(delimited.accepted_records(records_df)) == [
        (0, None, None),
        (0, None, 'in"side'),
        (0, " z", long_field.replace('""', '"')),
        (0, "4", "later"),
        (0, "\\", '1,\r\n"2"'),
        (4, "8", "9"),
    ]
    assert as_sorted_tuples(delimited.rejected_records(records_df)) == [
        (0, 5, "too_many_fields", "1,2,3"),
        (0, 7, "unclosed_quote", '5,"open\n6,7'),
        (1, None, "missing_column", None),
        (2, None, "repeated_column", None),
        (3, None, "no_header", None),
    ]


def test_loads_text_file_directories_and_quarantines_rejects(
    spark, tmp_path, warehouse
):
    (tmp_path / "skill_text_files").mkdir()
    (tmp_path / "skill_text_files" / "a.txt").write_bytes(
        b'Title|Scale ID\n"Caf\xe9|N/A\n1|2|3\n'
    )
    (tmp_path / "skill_text_files" / "b.TSV").write_text("Title|title\n1|2\n")
    (tmp_path / "wage_csv_files").mkdir()
    (tmp_path / "wage_csv_files" / "a.csv").write_text(
        ",".join(CURATED_WAGE_COLUMNS) + "\n29-1141\n"
    )

    skills_df = text_files.scan_delimited_skills(
        spark, tmp_path, warehouse, separator="|"
    )
    assert as_sorted_tuples(skills_df, "title", "scale_id") == [('"caf\ufffd', "n/a")]
    rejected_df = warehouse.table("rejected", "skill_text_files").read()
    assert as_sorted_tuples(rejected_df, "reason", "record") == [
        ("bad_header", None),
        ("too_many_fields", "1|2|3"),
    ]
    assert as_sorted_tuples(
        text_files.scan_csv_selected(spark, tmp_path), "occ_code"
    ) == [("29-1141",)]

"""Tests that every file in a landing directory is loaded or rejected. The corrupt files are synthetic."""

from collections import Counter

from tests.support import plain
from tests.support.compare import assert_same_rows, as_sorted_tuples
from tests.support.documents import build_wage_archive
from tests.support.tables import read_table
from wagemill.plans.curation.sheets import profile_and_curate_sheets
from wagemill.plans.ingest import text_files, workbooks
from wagemill.schemas import CURATED_WAGE_COLUMNS, SKILL_COLUMNS
from wagemill.sources import delimited


def test_empty_and_hidden_archives_are_loaded_or_rejected(spark, tmp_path, warehouse):
    for name in ("a.zip", "_b c.zip", ".hidden/d%20.zip", "empty.zip"):
        path = tmp_path / "wage_archives" / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(
            b"" if name == "empty.zip" else build_wage_archive(["AREA"], [name])
        )
    loaded_df = workbooks.load_raw_wages(spark, tmp_path, warehouse)
    assert as_sorted_tuples(loaded_df, "area") == [
        (".hidden/d%20.zip",),
        ("_b c.zip",),
        ("a.zip",),
    ]
    ((name, reason),) = as_sorted_tuples(
        warehouse.table("rejected", "wage_archives").read(), "file_name", "reason"
    )
    assert name.endswith("/empty.zip") and reason == "unreadable"
    assert (
        Counter(
            as_sorted_tuples(workbooks.archive_manifest(spark, tmp_path), "member_no")
        )[
            0,
        ]
        == 1
    )


def test_directory_input_with_small_partitions_matches_table_input(
    spark, odd, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2500,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        }
    )
    readers = [
        (
            "wage_csv_files",
            "csv",
            lambda files_df: delimited.read_csv_files(files_df, CURATED_WAGE_COLUMNS),
        ),
        ("wage_csv_files", "csv", delimited.infer_column_types),
        (
            "skill_text_files",
            "txt",
            lambda files_df: delimited.read_delimited_files(files_df, SKILL_COLUMNS),
        ),
    ]
    for input_name, extension, read in readers:
        (tmp_path / input_name).mkdir(exist_ok=True)
        for index, file in enumerate(read_table(odd, input_name)):
            (
                tmp_path / input_name / f"{'_fff'[index % 4]} {index}.{extension}"
            ).write_bytes(file["content"].encode())
        directory_df, table_df = (
            read(text_files.read_text_input(spark, source, input_name))
            for source in (tmp_path, odd)
        )
        assert_same_rows(directory_df.drop("file_id"), table_df.drop("file_id"))


def test_large_text_file_is_read_in_bounded_blocks(spark, tmp_path):
    (tmp_path / "wage_csv_files").mkdir()
    (tmp_path / "wage_csv_files" / "large.csv").write_text(
        "a,b\n" + f'1,"{"x" * 300}\n"\n' * 20_000
    )
    blocks_df = text_files.read_text_input(spark, tmp_path, "wage_csv_files")
    assert blocks_df.selectExpr("max(length(content))").first()[0] < 1_100_000
    assert (
        delimited.read_csv_files(blocks_df, ["a"])
        .filter("a = '1' AND reason IS NULL")
        .count()
        == 20_000
    )


def test_every_sheet_column_is_profiled_and_curated(spark, source, warehouse):
    expected, columns_by_input = [], {}
    for input_name, zipped in (("wage_archives", True), ("skill_workbooks", False)):
        sheets = [
            plain.parse_sheet(file["content"], zipped)
            for file in read_table(source, input_name)
        ]
        rows = [
            {
                plain.snake(header): cells.get(column_no)
                for column_no, header in sheet.header.items()
            }
            for sheet in sheets
            for cells in sheet.rows.values()
        ]
        columns_by_input[input_name] = {name for row in rows for name in row}
        for name in columns_by_input[input_name]:
            cells = [
                cell
                for row in rows
                if (cell := plain.mask_missing_cell(row.get(name))) is not None
            ]
            numeric_count, value_counts = sum(
                plain.number(cell) is not None for cell in cells
            ), Counter(cells)
            inferred_type = (
                "empty"
                if not cells
                else (
                    "numeric"
                    if numeric_count == len(cells)
                    else "mixed" if numeric_count else "text"
                )
            )
            cleaned = (
                (
                    plain.clean_row({name: cell}, [name])[name]
                    if zipped
                    else plain.text(cell)
                )
                for cell in cells
            )
            non_null_values = [value for value in cleaned if value is not None]
            curated_counts = (
                (None, None)
                if zipped and name not in CURATED_WAGE_COLUMNS
                else (len(non_null_values), len(set(non_null_values)))
            )
            top_value = min(
                value_counts, key=lambda cell: (-value_counts[cell], cell), default=None
            )
            expected.append(
                (
                    input_name,
                    name,
                    len(rows),
                    len(rows) - len(cells),
                    len(value_counts),
                    numeric_count,
                    inferred_type,
                    top_value,
                    *curated_counts,
                )
            )
    assert as_sorted_tuples(
        profile_and_curate_sheets(spark, source, warehouse)
    ) == sorted(expected)
    assert set(warehouse.table("curated", "skills").read().columns) == columns_by_input[
        "skill_workbooks"
    ] | set(SKILL_COLUMNS)

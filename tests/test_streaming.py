"""Tests that streaming results match batch results across multiple runs, late data, duplicates and restarts."""

import os
from random import Random

import pytest

from tests.support import plain
from tests.support.compare import assert_same_rows, as_sorted_tuples, query_duckdb
from tests.support.documents import build_wage_archive
from tests.support.stops import stopped_before_writing
from tests.support.tables import append_to_table, read_table, write_tables
from wagemill.crosscheck import load_crosscheck_queries
from wagemill.jobs import JOBS
from wagemill.schemas import CURATED_WAGE_COLUMNS, ESTIMATE_KEY
from wagemill.storage.warehouse import Table
from wagemill.streaming.revisions import stream_latest_revisions
from wagemill.streaming.wages import stream_wage_archives


@pytest.mark.parametrize(
    ("name", "feed", "table"),
    [
        ("stream_weighted_wages", "wage_estimates", "running_weighted_wages"),
        ("stream_skills_with_wage", "skill_ratings", "streamed_skill_wages"),
        ("stream_latest_revisions", "wage_revisions", "latest_revisions"),
        ("stream_daily_feed_health", "wage_revisions", "feed_health"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd, tmp_path, warehouse, monkeypatch, configure, name, feed, table
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    job, rows = JOBS[name], read_table(odd, feed)
    Random(8).shuffle(rows)
    if feed == "skill_ratings":
        write_tables(tmp_path, wage_estimates=read_table(odd, "wage_estimates"))

    def fail_after_write(self):
        raise InterruptedError("stopped after the write")

    job(spark, append_to_table(tmp_path, feed, rows[0::3]), warehouse)
    with stopped_before_writing(table):
        job(spark, append_to_table(tmp_path, feed, rows[1::3]), warehouse)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped after the write"
    ):
        patch.setattr(Table, "register", fail_after_write)
        job(spark, tmp_path, warehouse)
    result_df = job(spark, append_to_table(tmp_path, feed, rows[2::3]), warehouse)
    assert_same_rows(result_df, query_duckdb(odd, load_crosscheck_queries()[name]))
    # Spark's default on-heap state store writes .delta files; the RocksDB state store does not.
    assert not list(tmp_path.rglob("*.delta"))


def test_revision_stream_is_stateless_and_rejects_null_keys(
    spark, odd, tmp_path, warehouse
):
    stream_latest_revisions(spark, odd, warehouse)
    assert len(list(tmp_path.rglob("offsets"))) == 1 and not list(
        tmp_path.rglob("state")
    )
    null_key_rows = [
        row
        for row in read_table(odd, "wage_revisions")
        if None in plain.clean_row(row, ESTIMATE_KEY).values()
    ]
    rejected_df = warehouse.table("rejected", "streamed_revisions").read()
    assert as_sorted_tuples(rejected_df, "revision_id") == sorted(
        (row["revision_id"],) for row in null_key_rows
    )


def test_archives_are_deduplicated_by_content(spark, source, tmp_path, warehouse):
    files = read_table(source, "wage_archives")
    unique_files = list({file["content"]: file for file in files}.values())
    duplicate_files = [{**file, "file_id": -file["file_id"]} for file in files[:6]]

    stream_wage_archives(
        spark, append_to_table(tmp_path, "wage_archives", files[::2]), warehouse
    )
    with stopped_before_writing("curated/wages"):
        stream_wage_archives(
            spark, append_to_table(tmp_path, "wage_archives", files[1::2]), warehouse
        )
    result_df = stream_wage_archives(
        spark, append_to_table(tmp_path, "wage_archives", duplicate_files), warehouse
    )

    raw_rows = plain.parse_workbook_rows(unique_files, True)
    assert_same_rows(
        result_df, [plain.clean_row(row, CURATED_WAGE_COLUMNS) for row in raw_rows]
    )
    assert warehouse.table("raw", "wage_estimates").read().count() == len(raw_rows)
    statuses = sorted(
        plain.parse_sheet(file["content"], True).status for file in unique_files
    )
    rejected_df = warehouse.table("rejected", "wage_archives").read()
    assert as_sorted_tuples(rejected_df, "reason") == [
        (status,) for status in statuses if status != "ok"
    ]


def test_archives_stream_from_landing_directory(spark, tmp_path, warehouse):
    (tmp_path / "wage_archives").mkdir()
    assert stream_wage_archives(spark, tmp_path, warehouse).count() == 0
    for name in ("first.zip", "copy.zip"):
        (tmp_path / "wage_archives" / name).write_bytes(
            build_wage_archive(["OCC_CODE", "A_MEAN"], ["29-1141", " 5e4"])
        )
    assert as_sorted_tuples(
        stream_wage_archives(spark, tmp_path, warehouse), "occ_code", "a_mean"
    ) == [("29-1141", 50_000)]


def test_archive_with_old_modification_time_is_not_skipped(spark, tmp_path, warehouse):
    (tmp_path / "wage_archives").mkdir()
    recent_path, old_path = (
        tmp_path / "wage_archives" / name for name in ("recent.zip", "old.zip")
    )
    recent_path.write_bytes(build_wage_archive(["OCC_CODE"], ["29-1141"]))
    stream_wage_archives(spark, tmp_path, warehouse)
    old_path.write_bytes(build_wage_archive(["OCC_CODE"], ["11-1011"]))
    os.utime(old_path, (1e9, 1e9))
    assert as_sorted_tuples(
        stream_wage_archives(spark, tmp_path, warehouse), "occ_code"
    ) == [("11-1011",), ("29-1141",)]


def test_empty_and_hidden_archives_are_streamed_once(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "wage_archives"
    landing_dir.mkdir()
    (landing_dir / "empty.zip").touch()
    (landing_dir / "_hidden.zip").write_bytes(
        build_wage_archive(["OCC_CODE"], ["29-1141"])
    )
    with stopped_before_writing("curated/wages"):
        stream_wage_archives(spark, tmp_path, warehouse)
    (landing_dir / "_hidden.zip").rename(landing_dir / "shown.zip")
    (landing_dir / ".later.zip").write_bytes(
        build_wage_archive(["OCC_CODE"], ["11-1011"])
    )

    expected = [("11-1011",), ("29-1141",)]
    assert (
        as_sorted_tuples(stream_wage_archives(spark, tmp_path, warehouse), "occ_code")
        == expected
    )
    assert (
        as_sorted_tuples(warehouse.table("raw", "wage_estimates").read(), "occ_code")
        == expected
    )
    ((name, reason),) = as_sorted_tuples(
        warehouse.table("rejected", "wage_archives").read(), "file_name", "reason"
    )
    assert name.endswith("/empty.zip") and reason == "unreadable"

"""Tests that table updates are order-independent, idempotent and safe to restart."""

import re
from collections import Counter
from datetime import date

from tests.support import plain
from tests.support.compare import (
    as_dicts,
    assert_same_rows,
    as_sorted_tuples,
    query_duckdb,
)
from tests.support.stops import stopped_before_writing
from tests.support.tables import timestamp_at_hour, read_table, write_tables
from wagemill.crosscheck import load_crosscheck_queries
from wagemill.plans.ingest.text_files import read_text_input
from wagemill.plans.maintenance import deliveries, revisions
from wagemill.schemas import ESTIMATE_KEY, ESTIMATE_VALUES, RATING_KEY

MERGE_REVISIONS_SQL = load_crosscheck_queries()["merge_wage_revisions"]


def split_source(source, tmp_path, table, *shared_names):
    """Split `table` by time into two sources, later half first, and copy the shared tables into both."""
    rows = read_table(source, table)
    rows.sort(key=lambda row: row.get("revised_at") or row["landed_at"])
    shared_tables = {name: read_table(source, name) for name in shared_names}
    halves = rows[len(rows) // 2 :], rows[: len(rows) // 2]
    return [
        write_tables(tmp_path / str(i), **shared_tables, **{table: half})
        for i, half in enumerate(halves)
    ]


def test_revision_merge_is_order_independent_and_idempotent(
    spark, odd, tmp_path, warehouse
):
    with stopped_before_writing("estimates", after=1):
        revisions.merge_wage_revisions(spark, odd, warehouse)
    assert set(
        as_sorted_tuples(
            spark.table(warehouse.catalog_name("curated", "estimates")), "revision_id"
        )
    ) == {(None,)}

    for batch in split_source(odd, tmp_path, "wage_revisions"):
        merged_df = revisions.merge_wage_revisions(spark, batch, warehouse)
    assert_same_rows(merged_df, query_duckdb(odd, MERGE_REVISIONS_SQL))
    assert_same_rows(revisions.merge_wage_revisions(spark, odd, warehouse), merged_df)
    null_key_rows = [
        row
        for row in read_table(odd, "wage_revisions")
        if None in plain.clean_row(row, ESTIMATE_KEY).values()
    ]
    assert (
        warehouse.table("rejected", "wage_revisions").read().count()
        == len(null_key_rows)
        > 0
    )


def test_incremental_refresh_matches_full_recomputation(
    spark, odd, tmp_path, warehouse
):
    base_row = {"area": "1", "naics": "2", "tot_emp": "5", "a_mean": "9"}
    withdrawal = {
        **base_row,
        "occ_code": "77-0001",
        "revision_id": -1,
        "revised_at": timestamp_at_hour(0),
        "withdrawn": True,
    }
    source = write_tables(
        tmp_path,
        wage_estimates=[
            *read_table(odd, "wage_estimates"),
            withdrawal,
            {**base_row, "occ_code": "77-0002"},
        ],
        wage_revisions=[*read_table(odd, "wage_revisions"), withdrawal],
    )
    later_batch, earlier_batch = split_source(
        source, tmp_path, "wage_revisions", "wage_estimates"
    )
    first_result = as_dicts(
        revisions.refresh_weighted_wages(spark, later_batch, warehouse)
    )
    assert_same_rows(
        revisions.refresh_weighted_wages(spark, later_batch, warehouse), first_result
    )
    revisions.merge_wage_revisions(spark, earlier_batch, warehouse)
    revisions.refresh_weighted_wages(
        spark, write_tables(tmp_path / "quiet", wage_revisions=[]), warehouse
    )
    recompute_sql = f"""
        SELECT occ_code, count(*) AS estimates, sum(tot_emp) AS total_emp,
               sum(a_mean * tot_emp) / nullif(total_emp, 0) AS weighted_a_mean
        FROM ({MERGE_REVISIONS_SQL}) GROUP BY occ_code
    """
    assert_same_rows(
        spark.table(warehouse.catalog_name("curated", "weighted_wages")),
        query_duckdb(source, recompute_sql),
    )


def test_refresh_reports_changes_after_merge_and_compaction(spark, odd, warehouse):
    revisions.merge_wage_revisions(spark, odd, warehouse)
    warehouse.table("curated", "estimates").compact()
    expected = query_duckdb(odd, load_crosscheck_queries()["refresh_weighted_wages"])
    assert_same_rows(revisions.refresh_weighted_wages(spark, odd, warehouse), expected)


def test_appended_rows_are_reconciled_by_state(spark, source):
    existing = read_table(source, "wage_estimates")
    appended = plain.parse_csv_rows(read_table(source, "wage_csv_files"))
    rows_before, rows_appended = (
        Counter(plain.text(row["prim_state"]) for row in rows)
        for rows in (existing, appended)
    )
    employment = Counter()
    for row in existing + appended:
        if plain.number(row["tot_emp"]) is not None:
            employment[plain.text(row["prim_state"])] += plain.number(row["tot_emp"])
    totals = {
        "rows_before": rows_before,
        "rows_appended": rows_appended,
        "rows_after": rows_before + rows_appended,
    }
    expected = [
        {
            "prim_state": state,
            "tot_emp_after": employment.get(state),
            **{name: counts[state] for name, counts in totals.items()},
        }
        for state in totals["rows_after"]
    ]
    assert_same_rows(deliveries.append_wage_deliveries(spark, source), expected)


def test_restart_appends_each_file_exactly_once(spark, odd, warehouse):
    files_df = read_text_input(spark, odd, "wage_csv_files")
    wages_table = warehouse.table("curated", "wages")
    total_rows = len(plain.parse_csv_rows(read_table(odd, "wage_csv_files")))
    deliveries.append_deliveries(warehouse, files_df.filter("file_id < 8"))
    with stopped_before_writing("wages"):
        deliveries.append_deliveries(warehouse, files_df)
    assert 0 < wages_table.read().count() < total_rows

    deliveries.append_deliveries(warehouse, files_df)
    wages_table.compact()
    assert deliveries.append_deliveries(warehouse, files_df).count() == 0
    assert wages_table.read().count() == total_rows

    wages_table.replace(wages_table.read().limit(0))
    assert deliveries.append_deliveries(warehouse, files_df).count() == total_rows


def test_keeps_latest_archive_per_area_when_processed_out_of_order(
    spark, source, tmp_path, warehouse
):
    files = read_table(source, "wage_archives")
    sort_keys = {
        file["file_id"]: (file["landed_at"], file["file_id"]) for file in files
    }
    rows = [
        {
            "file_id": row["file_id"],
            "row_no": row["row_no"],
            **plain.clean_row(row, [*ESTIMATE_KEY, *ESTIMATE_VALUES]),
        }
        for row in plain.parse_workbook_rows(files, True)
    ]
    latest_file_by_area = {
        row["area"]: row["file_id"]
        for row in sorted(rows, key=lambda row: sort_keys[row["file_id"]])
    }
    expected = [
        row
        for row in rows
        if row["area"] and latest_file_by_area[row["area"]] == row["file_id"]
    ]

    assert_same_rows(deliveries.replace_redelivered_areas(spark, source), expected)
    for batch in split_source(source, tmp_path, "wage_archives"):
        stored_df = deliveries.replace_redelivered_areas(spark, batch, warehouse)
    assert_same_rows(stored_df, expected)


def test_upsert_keeps_latest_rating_per_key(spark, source, tmp_path, warehouse):
    ratings, rejected_count = [], 0
    for row in read_table(source, "skill_ratings") + plain.parse_workbook_rows(
        read_table(source, "skill_workbooks"), False
    ):
        rating = plain.clean_row(row, [*RATING_KEY, "data_value"])
        date_match = re.fullmatch(
            "(0[1-9]|1[0-2])/([0-9]{4})", plain.text(row["rating_date"]) or ""
        )
        if None in rating.values():
            rejected_count += 1
        else:
            month = date_match and date(int(date_match[2]), int(date_match[1]), 1)
            ratings.append(
                {**rating, "rating_month": month, "file_id": row.get("file_id")}
            )
    ratings.sort(
        key=lambda row: (
            row["rating_month"] or date.min,
            row["file_id"] or -1,
            row["data_value"],
        )
    )
    expected = list(
        {tuple(row[name] for name in RATING_KEY): row for row in ratings}.values()
    )

    for batch in split_source(source, tmp_path, "skill_workbooks", "skill_ratings"):
        stored_df = deliveries.upsert_skill_ratings(spark, batch, warehouse)
    assert_same_rows(stored_df, expected)
    assert_same_rows(
        deliveries.upsert_skill_ratings(spark, source, warehouse), expected
    )
    assert (
        spark.table(warehouse.catalog_name("rejected", "rating_rows")).count()
        == rejected_count
    )

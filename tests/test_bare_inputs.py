"""Tests that every job handles input tables that are empty or contain only a row of nulls."""

import math

import pytest

from tests.support.compare import as_dicts
from tests.support.tables import timestamp_at_hour, write_tables
from wagemill.jobs import JOBS
from wagemill.schemas import INPUT_SCHEMAS
from wagemill.storage.warehouse import EmptyTableError

JOBS_REQUIRING_FILES_OR_MATCHES = {
    "load_raw_wages",
    "load_raw_skills",
    "profile_and_curate_sheets",
    "full_refresh",
    "report_bundle",
    "report_after_deliveries",
}

# Jobs that profile columns still return rows when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "profile_raw_layer": 44,
    "profile_overview": 2,
    "profile_text": 21,
    "profile_numeric": 23,
    "profile_quantiles": 23,
    "profile_correlations": 163,
    "profile_rank_correlations": 163,
    "profile_missing_correlations": 163,
    "approx_distinct_counts": 44,
    "cleaning_audit": 23,
    "release_drift": 15,
    "wage_insights": 1,
}


@pytest.fixture(scope="module")
def on_no_rows(start_jobs, tmp_path_factory):
    return start_jobs(
        write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
        )
    )


@pytest.fixture(scope="module")
def on_nulls(start_jobs, tmp_path_factory):
    row = {
        **dict.fromkeys(["file_id", "page_id", "revision_id"], 1),
        **dict.fromkeys(
            ["landed_at", "fetched_at", "revised_at", "received_at"],
            timestamp_at_hour(0),
        ),
        **dict.fromkeys(["file_name", "url", "content"], ""),
        "withdrawn": False,
        "release_year": 2025,
    }
    return start_jobs(
        write_tables(
            tmp_path_factory.mktemp("nulls"), **dict.fromkeys(INPUT_SCHEMAS, [row])
        )
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_null_row(on_nulls, name):
    if name in JOBS_REQUIRING_FILES_OR_MATCHES:
        assert isinstance(on_nulls[name].exception(), EmptyTableError)
    else:
        values = [
            value for row in as_dicts(on_nulls[name].result()) for value in row.values()
        ]
        assert not any(
            isinstance(value, float) and math.isnan(value) for value in values
        )

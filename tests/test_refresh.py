"""End-to-end tests for the pipeline and the CLI."""

import json

import pytest
from tests.support.compare import assert_same_rows
from tests.support.tables import read_table
from wagemill import cli
from wagemill.crosscheck import load_crosscheck_queries
from wagemill.jobs import JOBS
from wagemill.plans import refresh
from wagemill.plans.ingest.workbooks import load_raw_skills, load_raw_wages
from wagemill.plans.profiling.profiles import read_profile
from wagemill.plans.reporting.reports import top_codes_by_wage
from wagemill.storage.database import URL_CONFIG_KEY, Database

QUERIES = load_crosscheck_queries()
LAYERS = {
    "wage_estimates": "raw",
    "skill_ratings": "raw",
    "wages": "curated",
    "skills": "curated",
}


def test_full_refresh_copies_raw_and_curated_layers_to_configured_database(
    spark, small, warehouse, configure
):
    load_raw_wages(spark, small, warehouse)
    load_raw_skills(spark, small, warehouse)
    database = Database.embedded(spark)
    configure({URL_CONFIG_KEY: database.url})
    refresh.full_refresh(spark, small, warehouse, by_state=True, start_at="curate")
    for name, layer in LAYERS.items():
        assert_same_rows(
            database.read(layer, name), warehouse.table(layer, name).read()
        )


def test_cli_passes_options_and_writes_result(spark, small, tmp_path):
    cli.main(
        [
            "top_codes_by_wage",
            str(small),
            "--count",
            "3",
            "--scale",
            "any",
            "--parquet",
            f"{tmp_path}/top",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/top"),
        top_codes_by_wage(spark, small, scale=None, count=3),
    )


def test_cli_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)

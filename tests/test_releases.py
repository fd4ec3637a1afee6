"""Tests of release comparisons against hand-computed results, and of pooled percentiles against their definition."""

import numpy as np
import pytest

from tests.support import plain
from tests.support.compare import as_sorted_tuples
from tests.support.tables import write_tables
from wagemill.plans.analysis.percentiles import pooled_wage_percentiles
from wagemill.plans.analysis.releases import (
    wage_change_between_releases,
    wage_growth_by_state,
)
from wagemill.plans.quality.drift import release_drift

PERCENTILES = ["a_pct10", "a_pct25", "a_median", "a_pct75", "a_pct90"]


@pytest.fixture(scope="module")
def releases(tmp_path_factory):
    """Write two releases: codes 1 and 2 merge into 3, 1 is reused, and 4 carries over with no crosswalk entry."""

    def make_estimate(code_suffix, employment, wage, year=2025):
        row = {
            "occ_code": f"11-000{code_suffix}",
            "tot_emp": str(employment),
            "a_mean": str(wage),
            "release_year": year,
        }
        return {**row, "o_group": "detailed", "prim_state": "MD"}

    return write_tables(
        tmp_path_factory.mktemp("releases"),
        wage_estimates=[
            make_estimate(1, 10, 100),
            make_estimate(2, 30, 200),
            make_estimate(4, 10, 50),
        ],
        next_wage_estimates=[
            make_estimate(3, 10, 350),
            make_estimate(1, 5, "*"),
            make_estimate(4, 40, 50),
            make_estimate(4, 9, 9, 2024),
        ],
        code_crosswalk=[
            {"old_code": old_code, "new_code": "11-0003"}
            for old_code in ("11-0001", " 11-0002", "11-0002", None)
        ],
    )


def test_wage_change_handles_merged_reused_and_unmapped_codes(spark, releases):
    changes_df = wage_change_between_releases(spark, releases)
    assert as_sorted_tuples(
        changes_df, "old_codes", "new_codes", "emp_ratio", "a_wage_ratio"
    ) == [
        ("", "11-0001", None, None),
        ("11-0001,11-0002", "11-0003", 0.25, 2),
        ("11-0004", "11-0004", 4, 1),
    ]


def test_employment_mix_can_lower_mean_despite_wage_growth(spark, releases):
    assert as_sorted_tuples(wage_growth_by_state(spark, releases)) == [
        pytest.approx(("md", 2, 150, 110, 290 / 150, 110 / 290))
    ]


def test_drift_for_numeric_text_and_all_null_columns(spark, releases):
    drift = {
        name: tuple(metrics)
        for name, *metrics in as_sorted_tuples(release_drift(spark, releases))
    }
    assert drift["a_mean"] == pytest.approx((0, 1 / 3, 0.5, None, None))
    assert drift["occ_code"] == pytest.approx((0, 0, 1 / 3, 1, 1))
    assert drift["naics"] == (1, 1, None, 0, 0)


def test_pooled_percentiles_match_employment_weighted_cdf(spark, medium):
    wages = plain.read_cleaned_frame(
        medium, "wage_estimates", ["occ_code", "tot_emp", *PERCENTILES]
    ).query("tot_emp > 0")
    wages = wages[wages.occ_code.fillna("").str.fullmatch(plain.PARENT_CODE_PATTERN)]
    valid_by_code = wages.query(" < ".join(["0", *PERCENTILES])).groupby("occ_code")

    def compute_percentile_rank(rows, wage):
        percents = [
            np.interp(wage, row, [10, 25, 50, 75, 90], 0, 100)
            for row in rows[PERCENTILES].to_numpy()
        ]
        return np.average(percents, weights=rows.tot_emp)

    actual = as_sorted_tuples(pooled_wage_percentiles(spark, medium))
    assert actual and [row[:2] for row in actual] == [
        (code, percent) for code in valid_by_code.groups for percent in (25, 50, 75)
    ]
    for code, percent, employment, coverage, wage in actual:
        rows = valid_by_code.get_group(code)
        assert employment == pytest.approx(rows.tot_emp.sum())
        assert coverage == pytest.approx(
            employment / wages.tot_emp[wages.occ_code == code].sum()
        )
        assert (
            compute_percentile_rank(rows, wage / 1.001)
            <= percent
            <= compute_percentile_rank(rows, wage * 1.001)
        )

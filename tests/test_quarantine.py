"""Tests for splitting wage rows into accepted and quarantined tables."""

from collections import Counter

from tests.support.compare import as_dicts, assert_same_rows
from tests.support.tables import read_table
from wagemill.plans.quality.quarantine import quarantine_wage_rows


def test_each_row_is_accepted_or_quarantined_unchanged(spark, odd, warehouse):
    failed_rows = as_dicts(quarantine_wage_rows(spark, odd, warehouse))
    accepted_df, quarantined_df = (
        warehouse.table("quality", f"{name}_wages").read()
        for name in ("accepted", "quarantined")
    )

    assert_same_rows(
        accepted_df.unionByName(quarantined_df).drop("reasons"),
        read_table(odd, "wage_estimates"),
    )
    stored_reasons = Counter(tuple(row["reasons"]) for row in as_dicts(quarantined_df))
    assert stored_reasons == Counter(
        tuple(check for check, result in row.items() if result is True)
        for row in failed_rows
    )
    assert quarantine_wage_rows(spark, {"wage_estimates": accepted_df}).isEmpty()

"""Tests that sketches and samples match exact results within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest

from tests.support import plain
from tests.support.compare import as_sorted_tuples
from tests.support.tables import read_table, write_tables
from wagemill.operators.sampling import build_holdout_condition, stratified_sample
from wagemill.plans.profiling import estimates

SAMPLED_COLUMNS = ("prim_state", "area", "naics", "occ_code", "tot_emp", "a_mean")


def exact_counts(source):
    tables = {
        name: read_table(source, name) for name in ("wage_estimates", "skill_ratings")
    }
    return {
        (name, column): Counter(plain.mask_missing_cell(row[column]) for row in rows)
        for name, rows in tables.items()
        for column in rows[0]
    }


def test_approx_distinct_counts(spark, source):
    exact = exact_counts(source)
    actual = as_sorted_tuples(estimates.approx_distinct_counts(spark, source))
    assert [row[:2] for row in actual] == sorted(exact)
    for table, column, value_count, estimate in actual:
        counts = exact[table, column]
        del counts[None]
        assert value_count == counts.total()
        assert abs(estimate - len(counts)) <= 0.03 * len(counts)


def test_approx_frequent_values(spark, source):
    exact = exact_counts(source)
    actual = {
        row[:3]: row[3:]
        for row in as_sorted_tuples(estimates.approx_frequent_values(spark, source))
    }
    for column, counts in exact.items():
        assert all(
            (*column, value) in actual
            for value, n in counts.items()
            if value and n >= 0.02 * counts.total()
        )
    for (table, column, value), (estimate, row_count) in actual.items():
        counts = exact[table, column]
        assert value is not None and row_count == counts.total()
        assert counts[value] >= 0.01 * row_count >= abs(estimate - counts[value])


def test_approx_wage_quantiles(spark, source):
    wages = plain.read_cleaned_frame(
        source, "wage_estimates", ["prim_state", "a_mean"]
    ).dropna()
    actual = as_sorted_tuples(estimates.approx_wage_quantiles(spark, source))
    assert len(actual) == 5 * wages.prim_state.nunique()
    for state, percentile, count, estimate in actual:
        values = np.sort(wages.a_mean[wages.prim_state == state])
        assert count == len(values)
        assert (
            np.abs(
                np.flatnonzero(values == estimate) + 1 - count * percentile / 100
            ).min()
            <= 0.005 * count + 1
        )


def test_stratified_sample_covers_all_states_and_preserves_occupation_distribution(
    spark, source
):
    row_counts = Counter(
        tuple(plain.clean_row(row, SAMPLED_COLUMNS).values())
        for row in read_table(source, "wage_estimates")
    )
    state_counts, code_counts = (
        Counter(row[i] for row in row_counts.elements()) for i in (0, 3)
    )
    sample = estimates.stratified_wage_sample(spark, source).collect()

    assert (
        Counter(tuple(row[name] for name in SAMPLED_COLUMNS) for row in sample)
        <= row_counts
    )
    assert Counter(row[:4] for row in sample) == Counter(
        (state, index + 1, size, size / min(size, 100))
        for state, size in state_counts.items()
        for index in range(min(size, 100))
    )
    for code, size in code_counts.items():
        assert (
            abs(sum(row.sample_weight for row in sample if row.occ_code == code) - size)
            <= 0.01 * row_counts.total()
        )


def test_stratified_sample_depends_on_seed_but_not_row_order(spark, odd, tmp_path):
    reversed_source = write_tables(
        tmp_path, wage_estimates=read_table(odd, "wage_estimates")[::-1]
    )
    sample = as_sorted_tuples(estimates.stratified_wage_sample(spark, odd))
    assert (
        as_sorted_tuples(estimates.stratified_wage_sample(spark, reversed_source))
        == sample
    )
    assert (
        as_sorted_tuples(estimates.stratified_wage_sample(spark, odd, seed=1)) != sample
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_duplicate_rows_have_equal_sampling_probability(spark):
    value_counts = {1: 1, 2: 2, 3: 10, 4: 1, 5: 6}
    values_sql = ", ".join(str(value) for value in Counter(value_counts).elements())
    df = spark.range(3000).selectExpr("id", f"explode(array({values_sql})) AS value")
    strata_df = df.selectExpr("*", "value > 3 AS kind")
    sampled_counts = dict(
        stratified_sample(strata_df, "id", "kind", size=4, seed=0)
        .groupBy("value")
        .count()
        .collect()
    )
    assert sampled_counts == {
        value: pytest.approx(3000 * n * 4 / 20, abs=120)
        for value, n in value_counts.items()
    }


@pytest.mark.parametrize("size", [10, 50_000])
def test_holdout_selects_requested_fraction_of_small_and_large_tables(spark, size):
    df = spark.range(size)
    assert df.filter(
        build_holdout_condition(df, ["id"], 0.2, seed=0)
    ).count() == pytest.approx(size / 5, rel=0.01)

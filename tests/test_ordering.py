"""Tests for running totals, quantiles and ranks when groups span many partitions."""

from itertools import groupby
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import assert_same_rows, as_sorted_tuples, query_duckdb
from wagemill.crosscheck import load_crosscheck_queries
from wagemill.jobs import JOBS
from wagemill.operators import ordering
from wagemill.operators.correlation import (
    _block_sums,
    _pair_sums,
    pearson,
    rank_correlation,
)
from wagemill.operators.joins import lookup_join

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = Random(1)
    keys = ["hot"] * 200 + [None] * 60 + [f"key {rng.randrange(15)}" for _ in range(40)]
    rows = [
        (key, step, rng.randrange(5), rng.choice([None, step]))
        for step, key in enumerate(keys)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        weights, lead_values = [row[2] for row in group], [
            row[3] for row in group[1:]
        ] + [None]
        expected += [
            (*row, sum(weights[:i]), sum(weights), lead_values[i])
            for i, row in enumerate(group)
        ]
    df = spark.createDataFrame(rows, "key string, step int, n int, note int")
    assert set(
        as_sorted_tuples(
            ordering.with_running_totals(df, ["key"], ["step"], "n", peek="note")
        )
    ) == set(expected)


def test_quantiles_from_value_counts_match_numpy(spark):
    rng = Random(2)
    rows = [
        (key, float(rng.randrange(90)), rng.randint(1, 9))
        for key in ["hot"] * 150 + ["few"] * 3
    ]
    rows += [("one", 5.0, 1), ("hot", 20.0, 400)]
    probabilities = {
        "lowest": 0.0,
        "p05": 0.05,
        "median": 0.5,
        "p95": 0.95,
        "highest": 1.0,
    }
    expected = []
    for key in ("hot", "few", "one"):
        values = [value for group, value, n in rows if group == key for _ in range(n)]
        quantiles = {
            name: np.quantile(values, probability)
            for name, probability in probabilities.items()
        }
        expected.append({"key": key, "value_count": len(values), **quantiles})
    counts_df = spark.createDataFrame(rows, "key string, value double, n bigint")
    assert_same_rows(
        ordering.exact_quantiles(counts_df, ["key"], probabilities), expected
    )


@pytest.fixture
def measures():
    rng = np.random.default_rng(3)
    base = rng.normal(size=900)
    columns = {
        "a": base.round(1),
        "far": 1e9 + base + rng.normal(size=900),
        "flat": 0.1,
        "mirror": -base.round(1),
    }
    pdf = pd.DataFrame(columns).mask(rng.random((900, 4)) < 0.2)
    pdf.loc[pdf.a.isna(), "flat"] = 7.0
    return pdf.assign(nothing=np.nan)


def assert_correlations(result_df, pdf):
    pairs = result_df.collect()
    assert len(pairs) == 10
    for a, b, count, correlation in pairs:
        non_null = pdf[[a, b]].dropna()
        assert count == len(non_null)
        assert correlation == (
            pytest.approx(non_null[a].corr(non_null[b]), abs=1e-7)
            if non_null.nunique().min() > 1
            else None
        )


def test_correlation_merges_blocks_without_losing_precision(spark, measures):
    assert_correlations(
        pearson(spark.createDataFrame(measures).replace(np.nan, None).repartition(3)),
        measures,
    )


def test_correlation_handles_values_that_overflow_when_squared(spark):
    rows = [(1e200, 3.0), (1.0, 1.0), (2.0, 1.0), (3.0, 0.0)]
    actual = (
        pearson(spark.createDataFrame(rows, "a double, b double").repartition(3))
        .first()
        .correlation
    )
    assert actual == pytest.approx(np.corrcoef([1, 0, 0, 0], [3, 1, 1, 0])[0, 1])


def test_only_numerically_unstable_pairs_fall_back_to_pair_sums(monkeypatch):
    fallback_inputs = []

    def spy_pair_sums(a, b):
        fallback_inputs.append(set(a))
        return _pair_sums(a, b)

    monkeypatch.setattr("wagemill.operators.correlation._pair_sums", spy_pair_sums)
    rng = np.random.default_rng(0)
    values = {
        name: np.where(rng.random(500) < 0.2, np.nan, rng.normal(1e6, 1, 500))
        for name in "bcde"
    }
    assert _block_sums({"a": np.full(500, 0.1), **values}).num_rows == 10
    assert fallback_inputs == [{0.1}] * 4


@pytest.mark.parametrize("outliers", [[9.0], [1e9], [1e200], [1e200, -1e200]])
def test_correlation_uses_only_pairwise_complete_rows(spark, outliers):
    complete_rows = [(1.0, 0.1, 3.0), (2.0, 0.1, 1.0), (4.0, 0.1, 0.0), (7.0, 0.1, 2.0)]
    rows = [*((value, value, None) for value in outliers), *complete_rows]
    result_df = pearson(
        spark.createDataFrame(rows, "a double, b double, c double").coalesce(1)
    ).where("column_b = 'c'")
    expected = np.corrcoef([1, 2, 4, 7], [3, 1, 0, 2])[0, 1]
    assert as_sorted_tuples(result_df) == [
        ("a", "c", 4, pytest.approx(expected, abs=1e-12)),
        ("b", "c", 4, None),
    ]


@pytest.mark.parametrize("max_broadcast", [-1, "10m"])
def test_rank_correlation_is_same_with_and_without_broadcast(
    spark, measures, configure, max_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": max_broadcast})
    df = spark.createDataFrame(measures).replace(np.nan, None).repartition(3)
    counts_df = (
        df.unpivot([], None, "column_name", "value").dropna().selectExpr("*", "1 AS n")
    )
    ranks_df = ordering.mean_ranks(
        ordering.cumulative_value_counts(counts_df, ["column_name"]), ["column_name"]
    )
    assert_correlations(rank_correlation(df, ranks_df), measures.rank())


def compute_mean_ranks(df):
    counts_df = (
        df.unpivot([], None, "column_name", "value").dropna().selectExpr("*", "1 AS n")
    )
    return ordering.mean_ranks(
        ordering.cumulative_value_counts(counts_df, ["column_name"]), ["column_name"]
    )


def test_rank_lookups_are_deduplicated_per_block(spark, configure, monkeypatch):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    lookup_row_counts = []

    def spy_lookup_join(df, *args):
        lookup_row_counts.append(df.count())
        return lookup_join(df, *args)

    monkeypatch.setattr("wagemill.operators.correlation.lookup_join", spy_lookup_join)
    df = spark.range(5000, numPartitions=1).selectExpr("id % 4 AS a", "id % 6 AS b")
    expected = df.toPandas().corr("spearman").a.b
    assert as_sorted_tuples(rank_correlation(df, compute_mean_ranks(df))) == [
        ("a", "b", 5000, pytest.approx(expected))
    ]
    assert lookup_row_counts == [2 * (4 + 6)]


def test_correlations_on_large_high_cardinality_blocks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2700})
    df = spark.range(70_000, numPartitions=1).selectExpr(
        "double(id) AS rising",
        "if(id % 7 = 0, NULL, id + hash(id) / 1e5) AS noisy",
        "array(-0.0D, 0.0D, double(id DIV 9000))[id % 3] AS tied",
        "if(id < 69000, NULL, double(-id)) AS late",
        "double(NULL) AS nothing",
    )
    pdf = df.toPandas().astype(float)
    assert_correlations(pearson(df), pdf)
    assert_correlations(rank_correlation(df, compute_mean_ranks(df)), pdf.rank())


@pytest.mark.parametrize("row_count", [0, 3])
def test_rank_correlation_is_null_for_empty_or_all_null_columns(spark, row_count):
    df = spark.range(row_count).selectExpr("double(NULL) AS a", "double(NULL) AS b")
    assert as_sorted_tuples(rank_correlation(df, compute_mean_ranks(df))) == [
        ("a", "b", 0, None)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "wage_revision_history",
        "check_wage_outliers",
        "profile_quantiles",
        "merge_wage_revisions",
        "top_codes_by_state",
    ],
)
def test_jobs_do_not_depend_on_partitioning(spark, odd, name):
    assert_same_rows(
        JOBS[name](spark, odd), query_duckdb(odd, load_crosscheck_queries()[name])
    )

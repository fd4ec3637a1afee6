"""Tests for edge cases in data profiling statistics."""

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows, as_sorted_tuples
from tests.support.tables import write_tables
from wagemill.operators import column_profiles, row_profiles
from wagemill.plans.profiling import profiles
from wagemill.storage import files
from wagemill.storage.scratch import scratch_root


def compute_cell_counts(spark, **columns):
    return column_profiles.cell_counts({"t": spark.createDataFrame(pa.table(columns))})


def test_moments_avoid_cancellation_and_overflow(spark):
    counts_df = compute_cell_counts(
        spark,
        constant=["0.1", ".1", "1e-1"],
        huge=["1e308", "1e308", "4e307"],
        offset=["1000000000006", "1000000000006", "1000000000000"],
        single=["7", "*", None],
    )
    summary_df = column_profiles.numeric_summary(
        column_profiles.numeric_value_counts(counts_df)
    )
    expected = [
        ("constant", 0.1, 0, None, None),
        ("huge", 8e307, 12**0.5 * 1e307, -(0.5**0.5), -1.5),
        ("offset", 1000000000004, 12**0.5, -(0.5**0.5), -1.5),
        ("single", 7, None, None, None),
    ]
    actual = as_sorted_tuples(
        summary_df, "column_name", "mean_value", "stddev", "skewness", "kurtosis"
    )
    assert actual == list(map(pytest.approx, expected))


def test_alerts_trigger_just_above_thresholds(spark):
    numbers = [str(number) for number in range(100)]
    counts_df = compute_cell_counts(
        spark,
        one_zero=numbers,
        two_zeros=[*numbers[:99], "0.0"],
        half_missing=numbers[:50] + ["N/A"] * 50,
        over_half=["x"] * 49 + [""] * 51,
        blank=[*numbers[1:98], " ", " ", "#"],
    )
    alerts_df = column_profiles.column_alerts(
        counts_df, measures=["one_zero", "two_zeros", "blank"]
    )
    assert as_sorted_tuples(alerts_df, "column_name", "alert", "cell_count") == [
        ("blank", "non_numeric", 1),
        ("one_zero", "unique", 100),
        ("over_half", "constant", 49),
        ("over_half", "mostly_missing", 51),
        ("two_zeros", "many_zeros", 2),
        ("two_zeros", "unique", 100),
    ]


def test_duplicate_detection_respects_column_boundaries(spark):
    df = spark.createDataFrame(
        [("aX", "b"), ("a", "Xb"), ("c", None), (None, "c"), ("AX", "B"), ("C", "NaN")]
    )
    assert as_sorted_tuples(row_profiles.duplicate_rows(df)) == [
        ("ax", "b", 2),
        ("c", None, 2),
    ]


def test_overview_counts_duplicates_regardless_of_case_or_null_marker(spark):
    long_text = "é" * 5000
    unique_rows = [
        ("a", "Xb"),
        (None, "c"),
        ("c ", None),
        (long_text, "1"),
        (long_text, "2"),
    ]
    duplicates = [
        ("aX", "b"),
        ("AX", "B"),
        ("c", None),
        ("C", "NaN"),
        (None, None),
        ("", "null"),
        (None, None),
    ]
    df = spark.createDataFrame(unique_rows + duplicates)
    assert as_sorted_tuples(
        row_profiles.compute_overview({"odd": df, "empty": df.limit(0)})
    ) == [
        ("empty", 0, 2, 0, None, 0, 0),
        ("odd", 12, 2, 10, 10 / 24, 8, 4),
    ]


def test_small_table_appears_in_both_first_and_last_samples(spark):
    df = spark.createDataFrame([("b", None), ("N/A", "1"), ("B", "2")], ["x", "y"])
    sorted_rows = [(1, "b", "2"), (2, "b", None), (3, None, "1")]
    sample_df = row_profiles.first_and_last_rows(df, ["x"])
    assert as_sorted_tuples(sample_df) == [
        (end, *row) for end in ("first", "last") for row in sorted_rows
    ]


def test_sample_writes_no_scratch_files_for_hot_key(spark):
    scratch_dir = f"{scratch_root(spark)}/wagemill"
    files_before = files.names(spark, scratch_dir)
    df = spark.range(1000, 4000).selectExpr(
        "if(id % 3 = 0, NULL, string(id)) AS x", "string(id) AS y"
    )
    assert as_sorted_tuples(row_profiles.first_and_last_rows(df, ["x"], 1)) == [
        ("first", 1, "1000", "1000"),
        ("last", 1, None, "3999"),
    ]
    assert files.names(spark, scratch_dir) == files_before


@pytest.mark.parametrize("leading", [[], ["x"], ["x", "y"]])
def test_sample_considers_all_case_and_null_variants_of_boundary_keys(spark, leading):
    rows = [
        ("a", 3),
        ("A", 2),
        ("A", 1),
        ("b", 0),
        (None, 4),
        ("N/A", None),
        ("", 6),
        ("NaN", 5),
    ]
    sample_df = row_profiles.first_and_last_rows(
        spark.createDataFrame(rows, "x string, y int"), leading, 2
    )
    assert as_sorted_tuples(sample_df) == [
        ("first", 1, "a", 1),
        ("first", 2, "a", 2),
        ("last", 1, None, 6),
        ("last", 2, None, None),
    ]


def compute_end_keys(df, sample_size):
    tables = {"t": df}
    return row_profiles.find_boundary_keys(
        tables, column_profiles.cell_counts(tables), {"t": ["x"]}, sample_size
    ).get("t")


@pytest.mark.parametrize(
    ("count", "expected"),
    [
        (1, {" \\'\n", None}),
        (4, {" \\'\n", "a", None}),
        (7, {" \\'\n", "a", "b", "é", None}),
    ],
)
def test_precomputed_boundary_keys_produce_same_sample(spark, count, expected):
    # Synthetic data with duplicates, special characters and every null marker at the ends of the sort order.
    boundary_values = [
        " \\'\n",
        "a",
        "A",
        "a",
        "b",
        "B",
        "b",
        "É",
        None,
        None,
        "",
        "N/A",
        "NaN",
        "null",
    ]
    middle_df = spark.range(1000).selectExpr("concat('m', id) AS x", "id AS y")
    df = middle_df.union(
        spark.createDataFrame(
            pa.table(
                {
                    "x": boundary_values,
                    "y": [i % 2 or None for i in range(len(boundary_values))],
                }
            )
        )
    )
    keys_df = compute_end_keys(df, count)
    assert {key for (key,) in as_sorted_tuples(keys_df)} == expected
    sample_df = row_profiles.first_and_last_rows(df, ["x", "y"], count, keys_df)
    assert as_sorted_tuples(sample_df) == as_sorted_tuples(
        row_profiles.first_and_last_rows(df, [], count)
    )


def test_empty_table_has_no_boundary_keys_or_sample(spark):
    df = spark.range(0).selectExpr("string(id) AS x")
    keys_df = compute_end_keys(df, 2)
    assert (
        as_sorted_tuples(keys_df)
        == as_sorted_tuples(row_profiles.first_and_last_rows(df, ["x"], 2, keys_df))
        == []
    )


@pytest.mark.parametrize(
    "key", ["if(id % 5 = 0, NULL, string(id))", "if(id % 5 = 0, '0', string(id))", "id"]
)
def test_hot_or_numeric_boundary_keys_are_not_precomputed(spark, key):
    assert compute_end_keys(spark.range(1000).selectExpr(f"{key} AS x"), 2) is None


def test_profile_parses_measures_once_and_deletes_temp_files(
    spark, small, warehouse, monkeypatch
):
    input_file_sets = []

    def spy_on(operator):
        def wrapper(df, *args):
            input_file_sets.append(frozenset(df.inputFiles()))
            return operator(df, *args)

        return wrapper

    for module, name in [
        (profiles, "pearson"),
        (profiles, "rank_correlation"),
        (row_profiles, "missing_patterns"),
    ]:
        monkeypatch.setattr(module, name, spy_on(getattr(module, name)))
    assert profiles.profile_raw_layer(spark, small, warehouse).count() == 44
    assert [input_file_sets.count(file_set) for file_set in set(input_file_sets)] == [
        3,
        3,
    ]
    assert not any(
        files.exists(spark, path) for file_set in input_file_sets for path in file_set
    )


def test_stored_numeric_sections_include_duplicates_and_non_numeric_measures(
    spark, tmp_path, warehouse
):
    wages = [
        {"a_mean": text, "h_mean": "*"}
        for text in ("1", "1", "1.0", " 1e0", "-3", "0", "-0", "#", "", None)
    ]
    source = write_tables(tmp_path / "in", wage_estimates=wages, skill_ratings=[])
    profiles.profile_raw_layer(spark, source, warehouse)
    stored_profile = profiles.read_profile(warehouse)
    assert_same_rows(
        stored_profile["numeric"].drop("profile_title"),
        profiles.profile_numeric(spark, source),
    )
    assert_same_rows(
        stored_profile["histogram"].drop("profile_title"),
        profiles.profile_histogram(spark, source),
    )

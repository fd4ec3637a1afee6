"""Tests for cell cleaning, occupation codes, headers and cleaning operators. The malformed strings are synthetic."""

from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import plain
from tests.support.compare import as_tuples
from tests.support.odd_tables import MISSING_VALUES, NUMERIC_EDGE_CASES, PADDING, TEXTS
from wagemill.functions import cells, codes, measures
from wagemill.functions.headers import snake_case, snake_case_name
from wagemill.functions.quoting import literal
from wagemill.operators import cleaning

fragment_strategy = st.sampled_from(
    [
        *PADDING,
        *NUMERIC_EDGE_CASES,
        *TEXTS,
        *filter(None, MISSING_VALUES),
        "İ",
        "ΟΔΟΣ",
        "\u212a",
        "_",
        "/",
        "!",
    ]
)
texts_strategy = st.lists(
    st.lists(fragment_strategy, max_size=3).map("".join), min_size=100, max_size=200
)
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def evaluate(spark, expression, values):
    df = spark.createDataFrame(pa.table({"x": list(values)})).selectExpr(
        f"{expression('x')} AS y"
    )
    return [value for (value,) in as_tuples(df)]


@pytest.mark.parametrize(
    ("expression", "cases"),
    [
        (cells.cleaned, {" A ": "a", "\ta\n": "a", "a  b": "a  b", "É": "é"}),
        (
            cells.cleaned,
            {"\xa0": None, "N/A": None, " n/a": "n/a", "": None, None: None},
        ),
        (
            cells.number,
            {" 12 ": 12, "1e3": 1000, "+5": 5, ".5": 0.5, "5.": 5, "\xa0-2\u2003": -2},
        ),
        (
            cells.number,
            dict.fromkeys(
                [
                    "*",
                    "#",
                    "1,200",
                    "1_000",
                    "1d",
                    "0x1p3",
                    "nan",
                    "inf",
                    "1e999",
                    "9" * 400,
                ]
            ),
        ),
        (
            cells.flag,
            {
                "TRUE": 1,
                "true": 1,
                "t": 1,
                "1": 1,
                "True": 0,
                "1.0": 0,
                "yes": 0,
                None: 0,
            },
        ),
        (
            cells.month,
            {
                "07/2021": date(2021, 7, 1),
                "13/2020": None,
                "7/2021": None,
                "07/2021\n": None,
            },
        ),
        (cells.squeezed, {" a\xa0\n b ": "a b", "\u2003": None}),
        (
            codes.parent_code,
            {"29-1141.01": "29-1141", "29-1141": "29-1141", ".01": "", None: None},
        ),
        (
            codes.major_group,
            {
                "29-1141.01": "29",
                "29-": "29",
                "291141": None,
                " 29-1141": None,
                "٢٩-1141": None,
            },
        ),
        (codes.is_code, {"29-1141": True, "29-1141.01": True}),
        (codes.is_code, {"29-1141\n": False, "29–1141": False, "29-1141.1": False}),
        (
            measures.rounded,
            {
                1.005: 1.01,
                2.675: 2.68,
                -0.125: -0.13,
                0.124999999: 0.13,
                0.1249999: 0.12,
                1e300: 1e300,
            },
        ),
        (
            measures.dollars,
            {120450.4: "$120,450", 1000.5: "$1,000", 1001.5: "$1,002", None: None},
        ),
        (
            snake_case,
            {
                "O*NET-SOC Code": "onet_soc_code",
                " Low / High ": "low_high",
                "__a--b__": "a_b",
                "%": "",
            },
        ),
    ],
)
def test_expression(spark, expression, cases):
    assert evaluate(spark, expression, cases) == list(cases.values())


@few_examples
@given(texts_strategy)
def test_cell_cleaning_matches_reference(spark, values):
    assert evaluate(spark, cells.cleaned, values) == list(map(plain.text, values))
    assert evaluate(spark, cells.number, values) == list(map(plain.number, values))


def test_simple_numbers_are_parsed_without_regex(spark, monkeypatch):
    monkeypatch.setattr(
        cells, "matches", lambda expr, _: f"boolean(raise_error({expr}))"
    )
    assert evaluate(spark, cells.number, ["0", "007", "0.82", "32.98", "68610"]) == [
        0,
        7,
        0.82,
        32.98,
        68610,
    ]


def test_number_parsing_validates_characters_between_digits(spark):
    inner_chars = ["", *"09.eE+-xXpdf ,_:/\x00\xa0٢"]
    values = list(
        map("".join, product("019", inner_chars, inner_chars, inner_chars, ["", "3"]))
    )
    assert evaluate(spark, cells.number, values) == list(map(plain.number, values))


@few_examples
@given(texts_strategy)
def test_snake_case_is_consistent_between_sql_and_python(spark, headers):
    expected = list(map(plain.snake, headers))
    assert evaluate(spark, snake_case, headers) == expected
    assert list(map(snake_case_name, headers)) == expected
    assert list(map(snake_case_name, expected)) == expected


def test_strings_round_trip_as_sql_literals(spark):
    values = [*TEXTS, *PADDING, "\\u0041", "' OR 1=1 --", "${spark.app.name}", "\x00"]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


def create_single_row_df(spark, **values):
    return spark.createDataFrame(
        pa.table({name: [value] for name, value in values.items()})
    )


def test_headers_are_normalized(spark):
    df = create_single_row_df(
        spark, **{"O*NET-SOC Code": "a", "camelCase": "b", "No. of Raters": "c"}
    )
    assert cleaning.normalize_headers(df).columns == [
        "onet_soc_code",
        "camelcase",
        "no_of_raters",
    ]


@pytest.mark.parametrize("headers", [["A B", "a-b"], ["%"]])
def test_normalize_headers_rejects_empty_or_duplicate_names(spark, headers):
    with pytest.raises(ValueError, match="empty or a shared name"):
        cleaning.normalize_headers(
            create_single_row_df(spark, **dict.fromkeys(headers, "x"))
        )


def test_renames_apply_simultaneously_and_ignore_missing_columns(spark):
    df = create_single_row_df(spark, a="1", b="2")
    assert cleaning.rename_columns(
        df, {"a": "b", "b": "c", "z": "y"}
    ).first().asDict() == {"b": "1", "c": "2"}
    with pytest.raises(ValueError, match="shared name"):
        cleaning.rename_columns(df, {"a": "b"})


def test_column_selection_uses_requested_order_and_reports_missing_columns(spark):
    df = create_single_row_df(spark, a="1", b="2")
    assert cleaning.select_columns(df, ["b", "a"]).columns == ["b", "a"]
    assert cleaning.resolve_column_name(df, ["z", "b", "a"]) == "b"
    with pytest.raises(ValueError, match="'z'"):
        cleaning.select_columns(df, ["a", "z"])
    with pytest.raises(ValueError, match="'z'"):
        cleaning.resolve_column_name(df, ["z"])


def test_only_string_columns_are_lowercased(spark):
    assert as_tuples(
        cleaning.lowercase_values(create_single_row_df(spark, **{"a.b": " É ", "n": 5}))
    ) == [(" é ", 5)]


def test_coerce_numeric_accepts_any_type_and_warns_on_missing_columns(spark):
    df = create_single_row_df(spark, a="1e3", b=float("nan"), c=7, d=1.5e-12, e=" X ")
    with pytest.warns(UserWarning, match="z is absent"):
        coerced_df = cleaning.coerce_numeric(df, ["a", "b", "c", "d", "z"])
    assert as_tuples(coerced_df) == [(1000.0, None, 7.0, 1.5e-12, " X ")]

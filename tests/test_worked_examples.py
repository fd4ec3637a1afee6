"""Tests for ties, nulls and boundaries in check, analysis and profiling jobs, using hand-computed synthetic cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from tests.support.compare import as_sorted_tuples
from tests.support.tables import write_tables
from wagemill.jobs import JOBS
from wagemill.schemas import WAGE_MEASURES


class Example(NamedTuple):
    """A job's input rows and its expected sorted output after filtering by `where` and selecting `shown`."""

    expected: list[tuple]
    shown: str = "*"
    where: str = "true"
    wages: list[dict] = []
    skills: list[dict] = []
    links: list[dict] = []


def rows(columns: str, *values, **defaults) -> list[dict]:
    """Build one row per value or tuple of values for the space-separated `columns`, merged over `defaults`."""
    records = (value if isinstance(value, tuple) else (value,) for value in values)
    cells = (zip(columns.split(), record) for record in records)
    return [
        defaults | {name: str(cell) for name, cell in pairs if cell is not None}
        for pairs in cells
    ]


def build_importance_rows(*values) -> list[dict]:
    return rows("onet_soc_code element_id data_value", *values, scale_id="IM")


A, B, C = "11-1011", "11-1012", "29-1141"
A0 = f"{A}.00"
A1 = f"{A}.01"
B0 = f"{B}.00"
C0 = f"{C}.00"
WAGE_ROWS = rows(
    "occ_code tot_emp a_mean",
    (A, 1, 50),
    (A, 3, 150),
    (A, 9, "*"),
    (B, 1, 137.5),
    (C, 1, 250),
)
RELATED_OCCUPATION_ROWS = rows(
    "onet_soc_code related_code",
    (A0, B0),
    (A0, C0),
    (A0, C0),
    (C0, A0),
    (A0, A1),
    (A, C0),
)
EMPLOYMENT_BY_STATE = rows(
    "prim_state occ_code tot_emp a_mean o_group",
    *[
        ("MD", A, 10, 200, "detailed"),
        ("VA", A, 30, 100, "detailed"),
        ("MD", C, 10, 75, "Detailed "),
    ],
    *[
        ("MD", C, 20, "*", "detailed"),
        (None, A, 5, 1, "detailed"),
        ("MD", "11-0000", 999, 1, "major"),
    ],
)

EXAMPLES = {
    "check_duplicate_keys": Example(
        [("wage_estimates", A, "1", "2", None, None, 3, 1)],
        wages=rows(
            "occ_code area a_mean",
            (A, 1, 5),
            (f" {A}", 1, "5.0"),
            (A, 1, "*"),
            (A, None, 5),
            (A, "", 6),
            naics="2",
        ),
    ),
    "check_code_format": Example(
        [
            ("malformed", 2, 2, " "),
            ("missing", 2, 0, None),
            ("padded", 1, 1, f"{A}\n"),
            ("valid", 3, 2, A),
        ],
        "* EXCEPT (table_name)",
        wages=rows("occ_code", A, A, A0, f"{A}\n", "11–1011", " ", "N/A", None),
    ),
    "check_non_numeric": Example(
        [
            ("a_mean", "*", 2),
            ("a_mean", "1e999", 1),
            ("a_mean", "9d", 1),
            ("a_mean", "nan", 1),
        ],
        wages=rows("a_mean", "*", " * ", "1E999", "9d", "+5", ".5", "NaN", " nan", " "),
    ),
    "check_join_coverage": Example(
        [
            (f" {A}", 0, 0, 1, 1, "no_wages"),
            (A, 2, 1, 3, 2, "matched"),
            (B, 1, 0, 1, 1, "not_in_state"),
            (C, 1, 0, 0, 0, "no_children"),
        ],
        wages=rows(
            "occ_code prim_state",
            (f" {A}", "MD"),
            (A, "VA"),
            (B, None),
            (C, "VA"),
            (None, "MD"),
        ),
        skills=rows("onet_soc_code", A0, A0, A1, B0, f" {A0}", None),
    ),
    "check_title_conflicts": Example(
        [(A, 3, 5, "a", "b  c", 2)],
        wages=rows("occ_title", "B c", "b c ", "b  c", "b  c", "a", None, occ_code=A)
        + rows("occ_title", "X", "x", occ_code=B),
    ),
    "cleaning_audit": Example(
        [("a_mean", 1, 2, 1, 2, 1, 1)],
        where="column_name = 'a_mean'",
        wages=rows("a_mean", None, "", "\xa0", "NULL", " null", "#", " 5", "5"),
    ),
    "code_hierarchy": Example(
        [
            (A0, A, "11", "a", "p", 2),
            (A1, A, "11", None, "p", 2),
            ("x.1", "x", None, "z", None, 1),
        ],
        skills=rows(
            "onet_soc_code title",
            (A0, "b"),
            (f"{A0} ", "A"),
            (A1, None),
            ("X.1", "z"),
            (None, "y"),
        ),
        wages=rows("occ_code occ_title", (A, "q"), (A, "P"), (A, None)),
    ),
    "collapse_to_grain": Example(
        [(None, None, None, 1, None), (A, "md", "a", 4, 20)],
        "occ_code, prim_state, occ_title, row_count, a_mean",
        wages=[
            *rows(
                "occ_title a_mean",
                ("b", 10),
                ("b", 10),
                ("a", 40),
                (None, "*"),
                occ_code=A,
                prim_state="MD",
            ),
            {},
        ],
    ),
    "skills_keep_unmatched": Example(
        [(None, None, None), (A0, A, 200), (A0, A, 200), (B0, None, None)],
        "onet_soc_code, oews_occ_code, a_mean",
        wages=EMPLOYMENT_BY_STATE
        + rows("occ_code prim_state a_mean", (B, "VA", 5), (None, "MD", 5)),
        skills=rows(
            "onet_soc_code scale_id",
            (A0, "IM"),
            (A0, "im"),
            (A0, "im "),
            (B0, "IM"),
            (None, "IM"),
        ),
    ),
    "closest_published_wage": Example(
        [
            (A0, "parent", A, 15),
            (B0, "broad", "11-1010", 7),
            ("11-9999.00", "major", "11-0000", 3),
            (C0, "none", None, None),
        ],
        wages=rows(
            "occ_code a_mean",
            (A, 10),
            (A, 20),
            (B, "*"),
            ("11-1010", 7),
            ("11-0000", 3),
            prim_state="MD",
        ),
        skills=rows("onet_soc_code", A0, A0, B0, C0, "11-9999.00", A),
    ),
    "weighted_wage_bias": Example(
        [
            (A, 40, 10, 25, 100, 0.25),
            (B, 0, 0, None, None, None),
            (C, 5, None, None, None, None),
        ],
        wages=rows(
            "occ_code tot_emp a_mean",
            (A, 10, 100),
            (A, 30, "*"),
            (A, "**", 900),
            (B, 0, 5),
            (C, 5, "#"),
        ),
    ),
    "employment_rollup": Example(
        [
            ("all", None, None, 4, 2, 70, 115),
            ("group", None, "11", 2, 1, 40, 125),
            ("group", None, "29", 2, 1, 30, 75),
            ("state", "md", None, 3, 2, 40, 137.5),
            ("state", "va", None, 1, 1, 30, 100),
        ],
        where="grain <> 'state_group'",
        wages=EMPLOYMENT_BY_STATE,
    ),
    "state_wage_index": Example(
        [("md", 2, 20, 137.5, 100, 1.375), ("va", 1, 30, 100, 125, 0.8)],
        wages=EMPLOYMENT_BY_STATE,
    ),
    "location_quotients": Example(
        [
            ("md", A, 10, 0.25, 0.4375),
            ("md", C, 30, 0.75, 1.75),
            ("va", A, 30, 1, 1.75),
        ],
        wages=EMPLOYMENT_BY_STATE,
    ),
    "current_skill_ratings": Example(
        [(A0, "s", 2, date(2021, 1, 1), 6, None)],
        skills=rows(
            "scale_id data_value rating_date",
            *[
                ("IM", 1, "01/2021"),
                ("IM", 2, "01/2021"),
                ("IM", 4, "12/2020"),
                ("IM", 5, "13/2021"),
            ],
            *[("IM", "*", "01/2024"), ("LV", 6, "2021")],
            onet_soc_code=A0,
            element_id="s",
        ),
    ),
    "top_skills_by_major_group": Example(
        [
            ("11", 1, "z", 2, 3.5),
            *(("11", rank, skill, 1, 1) for rank, skill in enumerate("abcd", 2)),
        ],
        skills=build_importance_rows(
            (A0, "z", 1),
            (A0, "z", 3),
            (B0, "z", 5),
            (A, "y", 5),
            *((A0, skill, 1) for skill in "edcba"),
        ),
    ),
    "skill_wage_premium": Example(
        [("flat", 2, None, None), ("rising", 2, 62.5, 1), ("sibling", 2, 0, None)],
        wages=WAGE_ROWS,
        skills=build_importance_rows(
            (A0, "rising", 1),
            (C0, "rising", 3),
            (A0, "flat", 2),
            (C0, "flat", 2),
            (A0, "sibling", 1),
            (A1, "sibling", 2),
        ),
    ),
    "state_skill_demand": Example(
        [("md", "s", 2, 40, 3.5), ("va", "s", 1, 30, 2)],
        wages=EMPLOYMENT_BY_STATE,
        skills=build_importance_rows(
            (A0, "s", 1), (A0, "s", 1), (A1, "s", 3), (C0, "s", 4)
        ),
    ),
    "better_paid_moves": Example(
        [(A0, C0, 125, 250, 2)], wages=WAGE_ROWS, links=RELATED_OCCUPATION_ROWS
    ),
    "skill_gaps_for_moves": Example(
        [(1, "d"), (2, "a"), (3, "b")],
        "gap_rank, element_id",
        wages=WAGE_ROWS,
        links=RELATED_OCCUPATION_ROWS,
        skills=build_importance_rows(
            *((A0, skill, 2) for skill in "abcde"),
            *zip([C0] * 6, "abcdef", (3, 3, 3, 5, 2, 5)),
        ),
    ),
    "check_wage_consistency": Example(
        [
            ("2", "means_disagree"),
            ("3", "annual_percentiles_fall"),
            ("4", "negative_figure"),
        ],
        "area, fault",
        wages=rows(
            "area a_mean h_mean a_pct10 a_median",
            (1, 21000, 10, 5, 5),
            (2, 21100, 10),
            (3, None, 0, 6, 5),
            (4, -1),
        ),
    ),
    "check_rating_consistency": Example(
        [(0, "off_scale"), (2, "outside_bounds"), (3, "bad_date")],
        "data_value, fault",
        skills=rows(
            "scale_id data_value upper_ci_bound rating_date",
            *[
                ("IM", 5, 5, "12/2020"),
                ("LV", 0),
                ("IM", 0),
                ("IM", 2, 1.9),
                ("IM", 3, None, "7/2021"),
            ],
        ),
    ),
    "profile_top_values": Example(
        [
            (1, "x", 2, 0.125),
            (2, "5", 1, 0.0625),
            (3, "5.0", 1, 0.0625),
            (10, "g", 1, 0.0625),
        ],
        "* EXCEPT (table_name, column_name)",
        "value_rank NOT BETWEEN 4 AND 9",
        wages=rows("a_mean", "X", "x", "5.0", "5", *"abcdefghi", "nan", "nan", None),
    ),
    "profile_text": Example(
        [
            ("area", 0, None, None, None, 0, 0, 0, 0, 0, 0),
            ("footnote", 2, 1, 7, 4, 3, 1, 2, 2, 3, 2),
        ],
        "* EXCEPT (table_name)",
        "column_name IN ('area', 'footnote')",
        wages=rows("footnote", "Äb1 -c😀", "\xa0", "N/A"),
    ),
    "profile_words": Example(
        [(1, "a", 3, 2), (2, "b2", 1, 1), (3, "é", 1, 1)],
        "* EXCEPT (table_name, column_name)",
        wages=rows("footnote", "A-a É", "b2, a", "n/a"),
    ),
    "profile_characters": Example(
        [("a", 97, "letters", 3), ("\xa0", 160, "spaces", 1), ("–", 8211, "others", 1)],
        "symbol, code_point, character_class, occurrences",
        wages=rows("footnote", "A–a", "a\xa0", "nan"),
    ),
    "profile_missing_patterns": Example(
        [("", 0, 1, 0.25), ("tot_emp,a_mean", 2, 3, 0.75)],
        wages=rows(
            "a_mean tot_emp",
            (1, 1),
            ("*", ""),
            ("#", "**"),
            ("$9", "nan"),
            **dict.fromkeys(WAGE_MEASURES, "1"),
        ),
    ),
    "profile_missing_correlations": Example(
        [("h_mean", 1), ("pct_rpt", None), ("tot_emp", -1)],
        "column_b, correlation",
        "column_a = 'a_mean' AND column_b IN ('h_mean', 'tot_emp', 'pct_rpt')",
        wages=rows("a_mean h_mean tot_emp", (1, 1, "*"), ("*", None, 1), (2, 2, None)),
    ),
    "profile_histogram": Example(
        [
            ("a_mean", 1, 0, 2, 2),
            ("a_mean", 2, 2, 4, 1),
            ("a_mean", 3, 4, 6, 0),
            ("a_mean", 50, 98, 100, 1),
            ("h_mean", 1, 7, 7, 5),
        ],
        "* EXCEPT (table_name)",
        "value_count > 0 OR bin_no = 3",
        wages=rows("a_mean", 0, 1.99, 2, 100, "*", h_mean="7"),
    ),
    "profile_extreme_values": Example(
        [
            ("highest", 1, 10, 2),
            ("highest", 5, 2, 1),
            ("lowest", 1, -1, 1),
            ("lowest", 5, 9, 1),
        ],
        "side, value_rank, value, value_count",
        "value_rank NOT BETWEEN 2 AND 4",
        wages=rows("a_mean", -1, 2, 3, 4, 9, 10, "1e1", "#"),
    ),
    "profile_associations": Example(
        [
            ("naics", "o_group", 4, 0),
            ("naics", "prim_state", 4, 1),
            ("o_group", "prim_state", 4, 0),
        ],
        "column_a, column_b, pair_count, cramers_v",
        wages=rows(
            "prim_state naics o_group",
            ("MD", 1, "x"),
            ("md ", 1, "y"),
            ("VA", 2, "x"),
            ("VA", 2, "y"),
            ("PA",),
        ),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all examples in a thread pool and yield their futures, keyed by job name."""
    root = tmp_path_factory.mktemp("examples")

    def run_example(name: str, example: Example) -> list[tuple]:
        source = write_tables(
            root / name,
            wage_estimates=example.wages,
            skill_ratings=example.skills,
            related_occupations=example.links,
        )
        return as_sorted_tuples(
            JOBS[name](spark, source)
            .filter(example.where)
            .selectExpr(f"inline(array(struct({example.shown})))")
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, example)
            for name, example in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    assert results[name].result() == list(map(pytest.approx, EXAMPLES[name].expected))

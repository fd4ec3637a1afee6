"""Test patience alignment and license scanning. The text surrounding the notices is synthetic."""

from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import create_documents_df, edge_case_rows, random_text
from tests.support.compare import as_dicts
from wagemill.llm.license_templates import TEMPLATES, Template
from wagemill.llm.licenses import align, longest_increasing_subsequence, scan_licenses

MIT = next(template.text for template in TEMPLATES if template.license == "MIT")


def notices(spark, texts, **options):
    scanned_df = scan_licenses(
        create_documents_df(spark, list(enumerate(texts))), **options
    ).orderBy("doc_id")
    return [
        [tuple(notice.values()) for notice in row["notices"]]
        for row in as_dicts(scanned_df)
    ]


@given(st.permutations(range(8)))
def test_increasing_subsequence_has_maximum_length(values):
    subsequence = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert subsequence == sorted(subsequence) and tuple(subsequence) in combinations(
        values, len(subsequence)
    )
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcdefg"), st.text("abcdefg"))
def test_alignment_is_a_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_gaps_are_aligned_on_locally_unique_words():
    assert align("1a2X3a4", "5a6X7a8") == [(1, 1), (3, 3), (5, 5)]


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{random_text(i, 30)}\n# {template.text.upper()}\n{random_text(i, 30)}"
        for i, template in enumerate(TEMPLATES)
    ]
    actual = [
        [(start, name, coverage) for start, _, name, coverage in row]
        for row in notices(spark, texts)
    ]
    assert actual == [[(30, template.license, 1.0)] for template in TEMPLATES]


def test_detects_edited_and_repeated_notices_but_ignores_scattered_words(spark):
    texts = [
        MIT.replace("free of charge,", "by Example Works Ltd"),
        f"All rights reserved. {random_text(1, 30_000)} All rights reserved. Released under the MIT License.",
        "Released under the Example License. All of these hard won rights are reserved.",
        " ".join(reversed(MIT.split())),
    ]
    edited, repeated, *unmatched = notices(spark, texts)
    assert [notice[2:] for notice in edited] == [
        ("MIT", pytest.approx(0.966, abs=0.001))
    ]
    assert [notice[:3] for notice in repeated] == [
        (0, 3, "All-Rights-Reserved"),
        (30_003, 30_006, "All-Rights-Reserved"),
        (30_006, 30_011, "MIT"),
    ]
    assert unmatched == [[], []]


def test_custom_templates_respect_coverage_threshold(spark):
    custom_templates = [Template("House", "a b c d e", "e")]
    assert notices(
        spark, ["x a b d e", "a d e", "a b c d"], templates=custom_templates
    ) == [[(1, 5, "House", 0.8)], [], []]


def test_edge_case_rows_have_no_notices(spark):
    assert [
        row["notices"]
        for row in as_dicts(scan_licenses(create_documents_df(spark, edge_case_rows())))
    ] == [[]] * len(edge_case_rows())

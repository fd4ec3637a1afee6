"""Test block-max WAND against brute-force scoring, and detection of injected leaks. Benchmark items are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tests.support.compare import as_sorted_tuples
from wagemill.llm.decontamination import (
    Thresholds,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from wagemill.llm.wand import InvertedIndex

BENCHMARK_ITEMS = [
    (1, random_text(701, 40)),
    (2, random_text(702, 14)),
    (3, random_text(703, 300)),
    (3, random_text(703, 300)),
    (4, None),
    (5, "?!"),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("threshold", [0.1, 2.0, 5.0])
def test_search_returns_every_pair_above_the_threshold(threshold):
    rng = np.random.default_rng(1)
    weights = rng.random((50, 60)) * (rng.random((50, 60)) < np.linspace(0.9, 0.02, 60))
    terms = pa.array([list(map(str, np.flatnonzero(row))) for row in weights])
    index = InvertedIndex(terms, pa.array([row[row > 0] for row in weights]), threshold)
    has_term = rng.random((80, len(index.vocabulary))) < 0.3
    scores = has_term @ weights[:, list(map(int, index.vocabulary.to_pylist()))].T
    actual = {
        (passage, item): score
        for passage, item, score in index.search(*np.nonzero(has_term))
    }
    assert actual and actual == pytest.approx(
        {pair: scores[pair] for pair in zip(*np.nonzero(scores >= threshold))}
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_flags_leaks_at_any_offset_without_false_positives(spark, benchmark):
    item_text = BENCHMARK_ITEMS[0][1]
    leaked_rows = [
        (
            i,
            f"{random_text(i, i)} {BENCHMARK_ITEMS[i % 3][1]} {random_text(i + 1, i % 7 * 20)}",
            BENCHMARK_ITEMS[i % 3][0],
        )
        for i in range(200)
    ]
    leaked_rows += [
        (300, item_text.upper().replace(" ", ",\n"), 1),
        (301, replace_random_words(item_text, 1, 2), 1),
        (302, item_text[: len(item_text) * 2 // 3], 1),
    ]
    clean_rows = [
        (400, " ".join(reversed(item_text.split()))),
        (401, " ".join(item_text.split()[:10])),
        *edge_case_rows(),
    ]
    flagged_df = flag_contaminated(
        create_documents_df(spark, [*(row[:2] for row in leaked_rows), *clean_rows]),
        benchmark,
    )
    assert flagged_df.count() == len(leaked_rows) + len(clean_rows)
    assert as_sorted_tuples(
        flagged_df.filter("contaminated"), "doc_id", "item_id", "n_items"
    ) == [(doc_id, item_id, 1) for doc_id, _, item_id in leaked_rows]


def test_partitioned_index_finds_all_leaks(spark, benchmark):
    docs = create_documents_df(
        spark,
        [
            (item_id, f"{random_text(1, 90)} {text}")
            for item_id, text in BENCHMARK_ITEMS[:3]
        ],
    )
    leaks_df = find_leaks(docs, benchmark, part_bytes=900).filter("overlap = 1")
    assert set(as_sorted_tuples(leaks_df, "doc_id", "item_id")) == {
        (1, 1),
        (2, 2),
        (3, 3),
    }


def test_question_and_answer_are_verified_separately(spark):
    items_df = spark.createDataFrame(
        [(1, "a b c d e", "f f g"), (2, "a h", None)],
        "item_id int, question string, answer string",
    )
    leaks_df = find_leaks(
        create_documents_df(spark, [(1, "A b c d e?")]),
        items_df,
        Thresholds(fewest_words=5),
    )
    common_idf = math.log(1.2)
    rare_idf = math.log(2)
    length_norm = 1.2 * (0.25 + 0.75 * 8 / 5)
    expected_share = (common_idf + 4 * rare_idf) / (
        common_idf + 5 * rare_idf + rare_idf * 2 * (1 + length_norm) / (2 + length_norm)
    )
    metrics = as_sorted_tuples(
        leaks_df, "item_id", "bm25_share", "question_overlap", "answer_overlap"
    )
    assert metrics == [(1, pytest.approx(expected_share), 1, 0)]


def test_reports_leaked_fields_and_can_require_both(spark):
    question = random_text(801, 30)
    answer = random_text(802, 30)
    unanswered = random_text(803, 30)
    items_df = spark.createDataFrame(
        [(1, question, answer), (2, unanswered, None)],
        "item_id int, question string, answer string",
    )
    docs = create_documents_df(
        spark,
        list(enumerate([f"{question} {answer}", question, answer, unanswered, None])),
    )
    expected = [
        (0, "question,answer"),
        (1, "question"),
        (2, "answer"),
        (3, "question"),
        (4, None),
    ]
    assert (
        as_sorted_tuples(flag_contaminated(docs, items_df), "doc_id", "leaked")
        == expected
    )
    assert as_sorted_tuples(
        drop_contaminated(docs, items_df, Thresholds(needs_both=True)), "doc_id"
    ) == [(1,), (2,), (4,)]


def test_rows_with_duplicate_ids_are_filtered_independently(spark, benchmark):
    docs = create_documents_df(
        spark,
        [
            (doc_id, text)
            for doc_id in (None, 1)
            for text in (BENCHMARK_ITEMS[1][1], "clean", None)
        ],
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.dtypes == docs.dtypes
    assert as_sorted_tuples(clean_df, "doc_id", "text") == [
        (None, None),
        (None, "clean"),
        (1, None),
        (1, "clean"),
    ]

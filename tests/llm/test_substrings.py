"""Test substring deduplication against a brute-force window comparison in pure Python."""

import pytest

from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    edge_case_rows,
    sort_rows,
    random_text,
    words_of,
)
from tests.support.compare import as_sorted_tuples
from wagemill.llm.substrings import remove_repeats, find_repeated_spans


def expected_deduplicated_rows(rows, width):
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        words = words_of(text)
        for start in range(len(words) - width + 1):
            first_doc_by_window.setdefault(tuple(words[start : start + width]), doc_id)
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for start in range(len(words) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[tuple(words[start : start + width])] < doc_id
            ):
                removed.update(range(start, start + width))
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("width", [4, 13])
def test_duplicate_branching_and_cyclic_text_matches_reference(spark, width):
    passage = random_text(1, 80)
    rows = [
        (i, random_text(i, 90, vocabulary=2 if width == 13 else 7)) for i in range(30)
    ]
    rows += [
        (
            100 + i,
            f"{random_text(i, i)}\n{replace_random_words(passage, i, i % 4)} {random_text(50 + i, 20)}",
        )
        for i in range(30)
    ]
    rows += [
        *((200 + i, passage) for i in range(30)),
        (300, "la " * 20),
        (301, passage.upper()),
        *edge_case_rows(),
    ]
    assert as_sorted_tuples(
        remove_repeats(create_documents_df(spark, rows), width, block_bytes=3000)
    ) == sort_rows(expected_deduplicated_rows(rows, width))


def test_spans_merge_along_nonbranching_paths_and_split_at_branches(spark):
    rows = [
        (1, "p a b c d e f"),
        (2, "q r a b c d e f s"),
        (3, "h x y i"),
        (4, "j x y k"),
        (5, "h x y k"),
        (6, "j x y i"),
    ]
    assert as_sorted_tuples(
        find_repeated_spans(create_documents_df(spark, rows), width=3)
    ) == [
        (2, 2, 6, 1, 1),
        (5, 0, 3, 3, 0),
        (5, 1, 3, 4, 1),
        (6, 0, 3, 4, 0),
        (6, 1, 3, 3, 1),
    ]

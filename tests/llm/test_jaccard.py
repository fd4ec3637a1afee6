"""Test the Jaccard similarity join against an all-pairs comparison in pure Python."""

from itertools import combinations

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
from wagemill.llm.jaccard import drop_near_duplicates, similarity_classes


def expected_similarity_classes(rows, width, threshold_pct):
    word_lists = [words_of((text or "").encode().lower().decode()) for _, text in rows]
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in word_lists
    ]
    doc_ids = [doc_id for doc_id, _ in rows]
    component, n_links = dict(zip(doc_ids, doc_ids)), [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        is_similar = 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        )
        if is_similar and shingles[a] and None not in (doc_ids[a], doc_ids[b]):
            n_links[a] += 1
            n_links[b] += 1
            min_root, max_root = sorted((component[doc_ids[a]], component[doc_ids[b]]))
            component = {
                node: min_root if root == max_root else root
                for node, root in component.items()
            }
    return sort_rows(
        zip(doc_ids, map(len, shingles), map(component.get, doc_ids), n_links)
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_clusters_chains_and_borderline_pairs_match_reference(spark):
    base_text = random_text(1, 120)
    chain_words = random_text(2, 400).split()
    rows = [
        (i * 37 % 101, replace_random_words(base_text, i, i % 6)) for i in range(101)
    ]
    rows += [
        (200 + i * 7 % 31, " ".join(chain_words[8 * i : 8 * i + 70])) for i in range(31)
    ]
    rows += [
        (300 + size, random_text(3, size))
        for size in (1, 2, 3, 4, 5, 6, 7, 8, 34, 44, 58, 79, 104, 138)
    ]
    rows += [
        (600 + i, f"{random_text(4, 34)} {random_text(600 + i, 4 + i % 3)}")
        for i in range(12)
    ]
    rows += [
        (700 + i, f"{random_text(5, 34)} {random_text(700 + i, 6)}") for i in range(3)
    ]
    rows += [
        (800 + i, f"{random_text(6, 34)} {random_text(800 + i, 6 if i else 0)}")
        for i in range(3)
    ]
    rows += [(500, "É a"), (501, "é A"), (502, "é  a"), *edge_case_rows()]
    classes_df = similarity_classes(
        create_documents_df(spark, rows), block_bytes=5000, slice_shingles=15_000
    )
    assert as_sorted_tuples(classes_df) == expected_similarity_classes(rows, 5, 75)


def test_dense_random_sets_match_reference_at_low_threshold(spark):
    rows = [(i, random_text(i, 1 + i % 25, vocabulary=40)) for i in range(300)]
    assert as_sorted_tuples(
        similarity_classes(
            create_documents_df(spark, rows), 1, 50, slice_shingles=40_000
        )
    ) == expected_similarity_classes(rows, 1, 50)


def test_keeps_one_document_per_duplicate_group(spark):
    text = random_text(1, 200)
    rows = [
        (3, text),
        (2, replace_random_words(text, 1, 1)),
        (2, replace_random_words(text, 1, 1)),
        (4, random_text(2, 200)),
        (5, None),
        (6, ""),
        (None, text),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert as_sorted_tuples(deduplicated_df, "doc_id") == [
        (None,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]

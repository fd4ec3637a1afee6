"""Test Stupid Backoff scoring against n-gram counts computed in pure Python."""

import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark import SparkContext

from tests.llm.support import create_documents_df, edge_case_rows, random_text, words_of
from tests.support.compare import as_dicts, assert_same_rows
from wagemill.llm.language_model import read_model, score, score_held_out, train


def count(texts, order):
    counts = Counter()
    for words in (words_of((text or "").lower()) for text in texts):
        counts[()] += len(words)
        counts.update(
            tuple(words[i : i + n])
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
    return counts


def expected_scores(doc_id, text, get_count, order):
    words = words_of((text or "").lower())
    log_score = 0.0
    n_backoffs = 0
    for end in range(1, len(words) + 1):
        ngram = tuple(words[max(0, end - order) : end])
        while len(ngram) > 1 and not get_count(ngram):
            ngram, n_backoffs = ngram[1:], n_backoffs + 1
        log_score += math.log10(
            (get_count(ngram) + (len(ngram) == 1))
            / (get_count(ngram[:-1]) + (len(ngram) == 1))
        )
    log_score += n_backoffs * math.log10(0.4)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_unseen": sum(not get_count((word,)) for word in words),
        "n_backoffs": n_backoffs,
        "log10_score": log_score,
        "perplexity": 10 ** (-log_score / len(words)) if words else None,
    }


@pytest.mark.usefixtures("like_a_cluster")
def test_leave_one_out_scores_match_reference(spark):
    rows = [
        *((i, random_text(i, 5 * i, vocabulary=12)) for i in range(40)),
        (77, "la " * 70_000),
        *edge_case_rows(),
    ]
    corpus_counts = count((text for _, text in rows), 3)
    expected = []
    for doc_id, text in rows:
        doc_counts = count([text], 3)
        expected.append(
            expected_scores(
                doc_id, text, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], 3
            )
        )
    assert_same_rows(
        score_held_out(create_documents_df(spark, rows), block_bytes=2000), expected
    )


def test_trained_model_scores_unseen_documents(spark):
    model = train(create_documents_df(spark, [(1, "a b c"), (2, "A b d b")]), order=2)
    actual = as_dicts(score(create_documents_df(spark, [(5, "a b z c")]), model))[0]
    assert (actual["n_words"], actual["n_unseen"], actual["n_backoffs"]) == (4, 1, 2)
    assert 10 ** actual["log10_score"] == pytest.approx(
        3 / 8 * 2 / 2 * (0.4 * 1 / 8) * (0.4 * 2 / 8)
    )


def test_saved_model_scores_correctly_when_parallelism_changes(
    spark, tmp_path, monkeypatch
):
    train_rows, test_rows = (
        [(i, random_text(base_seed + i, 60, vocabulary=12)) for i in range(10)]
        for base_seed in (0, 100)
    )
    core_counts = cycle((7, 2, 5))
    monkeypatch.setattr(
        SparkContext, "defaultParallelism", property(lambda _: next(core_counts))
    )
    train(create_documents_df(spark, train_rows), path=str(tmp_path / "model"))
    train_counts = count((text for _, text in train_rows), 3)
    expected = [
        expected_scores(doc_id, text, train_counts.__getitem__, 3)
        for doc_id, text in test_rows
    ]
    assert_same_rows(
        score(
            create_documents_df(spark, test_rows),
            read_model(spark, str(tmp_path / "model")),
        ),
        expected,
    )


def test_model_trained_on_empty_corpus_treats_all_words_as_unseen(spark):
    (actual,) = as_dicts(
        score(
            create_documents_df(spark, [(1, "a b")]),
            train(create_documents_df(spark, []), order=1),
        )
    )
    assert (actual["n_unseen"], actual["log10_score"]) == (2, 0)

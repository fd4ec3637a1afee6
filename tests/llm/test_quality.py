"""Test quality signals against a pure Python reference, and host-level filtering."""

from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    sort_rows,
    random_text,
    words_of,
)
from tests.support.compare import as_sorted_tuples
from wagemill.llm.quality import SIGNALS, assess, drop_low_quality, fit_prior


def expected_signals(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        len("".join(words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_signals_match_reference(spark):
    rows = [(i, random_text(i, 3 * i, vocabulary=3 + i % 5)) for i in range(40)]
    rows += enumerate(
        [
            "a a a",
            "a a a a",
            "x\nx\r\nx\n \n \n\nx",
            "<#*$%&|> @",
            random_text(1, 49),
            random_text(1, 50),
        ],
        100,
    )
    rows += [
        (200 + n, f"{random_text(2, 15)} {random_text(3, n)} {random_text(2, 15)}")
        for n in (29, 30)
    ]
    rows += edge_case_rows()
    assessed_df = assess(create_documents_df(spark, rows))
    assert as_sorted_tuples(
        assessed_df, "doc_id", *SIGNALS, "base_failed"
    ) == sort_rows(expected_signals(*row) for row in rows)
    assert assessed_df.filter("kept AND base_failed").isEmpty()


def test_drops_clean_documents_from_low_quality_hosts_unless_sample_is_small(spark):
    def make_host_rows(source, n_good, n_bad):
        return [
            (random_text(i, 60) if i < n_good else "too short", source)
            for i in range(n_good + n_bad)
        ]

    rows = [row for index in range(12) for row in make_host_rows(f"good{index}", 18, 2)]
    rows += [
        *make_host_rows("https://www.Junk.example/a", 1, 30),
        *make_host_rows("junk.example", 1, 30),
        *make_host_rows("tiny", 1, 2),
    ]
    rows += [
        *make_host_rows(None, 1, 40),
        (random_text(1, 60).replace(" ", " | "), "good0"),
    ]
    docs = create_documents_df(
        spark, [(index // 2, *row) for index, row in enumerate(rows)]
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(as_sorted_tuples(filtered_df, "source")) == {
        **{(f"good{n}",): 18 for n in range(12)},
        ("tiny",): 1,
        (None,): 1,
    }


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = Random(5)
    sizes = [rng.choice([3, 20, 200]) for _ in range(3000)]
    host_counts = [
        (size, rng.binomialvariate(size, rng.betavariate(2, 8))) for size in sizes
    ]
    prior = fit_prior(
        spark.createDataFrame(
            [*host_counts, (10**9, 10**9)], "n_docs bigint, n_failed bigint"
        )
    )
    assert prior == pytest.approx((2, 8), rel=0.2)

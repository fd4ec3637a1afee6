"""Test word splitting and hashing."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import words_of
from wagemill.llm.arrays import slice_batches
from wagemill.llm.words import split_terms, split_words, hash_word_windows

TEXTS = st.lists(st.text("abAé\0, \n\x0b\x1c ", max_size=60), max_size=6)


def group_words_by_text(words) -> list[list[str]]:
    return [
        words.values.to_pylist()[start:end]
        for start, end in zip(words.offsets, words.offsets[1:])
    ]


@given(TEXTS)
@settings(deadline=None)
def test_word_and_term_splitting_matches_reference_regexes(texts):
    column = pa.array(["ahead", *texts], pa.string())[1:]
    assert group_words_by_text(split_words(column)) == list(map(words_of, texts))
    assert group_words_by_text(split_terms(column)) == [
        re.findall("[abé]+", text.lower()) for text in texts
    ]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_hashes_match_iff_windows_are_equal(texts, width):
    texts += [
        " ".join(
            "a" * length + suffix
            for length in range(5, 20)
            for suffix in ("", "\0", "b")
        )
    ]
    windows = [
        tuple(words[i : i + width])
        for words in map(words_of, texts)
        for i in range(len(words) - width + 1)
    ]
    hashes = hash_word_windows(pa.array(texts), width).keys.tolist()
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


def test_batch_slicing_preserves_rows_and_limits_byte_size():
    texts = ["", "aaa", "b" * 40, "", "cc", "dddd", "eeeee", ""]
    batches = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], size=6)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[1:])) < 6 for batch in batches)

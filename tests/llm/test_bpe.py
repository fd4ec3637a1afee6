"""Test the backtracking encoder and offset decoder against the tokenizers library."""

import json
import struct
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from tests.llm.support import create_documents_df, edge_case_rows, sort_rows
from tests.support.compare import as_sorted_tuples
from wagemill.llm.bpe import BacktrackingEncoder, OffsetDecoder, decode, encode
from wagemill.llm.tokenizing import WordCache, build_library_encoder, read_tokenizer

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r,.'aeé×=-0\x85\xa0 　\x1c😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
    "<|endof",
]
TEXTS = st.lists(
    st.one_of(
        st.text(),
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join),
    ),
    max_size=5,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def backtracking():
    return BacktrackingEncoder(read_tokenizer())


@pytest.fixture(scope="module")
def caches(backtracking):
    return WordCache(backtracking.encode_packed), build_library_encoder(
        read_tokenizer()
    )


@pytest.fixture(scope="module")
def decoder():
    return OffsetDecoder(read_tokenizer())


@given(TEXTS)
@settings(deadline=None, max_examples=400)
def test_per_word_encoding_matches_full_text_encoding(library, caches, texts):
    for cache in caches:
        ids, offsets = cache.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_encodes_concatenated_tokens_and_repeated_characters(library, backtracking):
    ids = np.random.default_rng(1).permutation(library.get_vocab_size()).tolist()
    texts = [
        library.decode(ids[start : start + 4]).replace(" ", "")
        for start in range(0, len(ids), 4)
    ]
    texts += [char * length for char in "a=-.0é" for length in range(1, 140)]
    assert list(map(backtracking.encode, texts)) == [
        library.encode(text).ids for text in texts
    ]


@given(st.lists(st.one_of(st.integers(0, 260), st.integers(50_250, 50_260))))
@settings(deadline=None)
def test_decoding_arbitrary_ids_matches_library(library, decoder, ids):
    decoded = decoder.decode(np.array(ids, np.uint32), np.array([0, len(ids)]))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_case_rows_round_trip(spark, library):
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    expected = [(doc_id, library.encode(text).ids, text) for doc_id, text in rows]
    tokens_df = encode(create_documents_df(spark, edge_case_rows()), round_trip=True)
    assert as_sorted_tuples(tokens_df) == sort_rows(
        (doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), text)
        for doc_id, ids, text in expected
    )
    assert as_sorted_tuples(decode(tokens_df)) == sort_rows(rows)


def test_pickled_encoder_works_without_package_on_path(library, backtracking, tmp_path):
    text = "Wages rose 3.5% in Zürich.<|endoftext|>"
    payload = cloudpickle.dumps((backtracking, text))
    script = "import pickle, sys; encoder, text = pickle.load(sys.stdin.buffer); print(encoder.encode(text))"
    worker = subprocess.run(
        [sys.executable, "-IB", "-c", script],
        input=payload,
        cwd=tmp_path,
        capture_output=True,
    )
    assert worker.stdout.decode().strip() == str(
        library.encode(text).ids
    ), worker.stderr


def test_rejects_unsupported_tokenizer(tmp_path):
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(json.loads(read_tokenizer()) | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(path)

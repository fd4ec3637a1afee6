"""Test token store compression and read/write round trips."""

import struct

import numpy as np
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    sort_rows,
    random_text,
)
from tests.support.compare import as_tuples
from wagemill.llm.token_store import (
    compress_ids,
    decompress_ids,
    read_index,
    read_store,
    write_store,
)
from wagemill.llm.tokenizing import read_tokenizer


@given(st.lists(st.integers(0, 2**32 - 1)), st.integers(1, 9))
def test_byte_plane_compression_round_trip(ids, ids_per_block):
    frames = compress_ids(np.array(ids, np.uint32), ids_per_block)
    assert len(frames) == 4 * -(-len(ids) // ids_per_block)
    assert decompress_ids(frames).tolist() == ids


def test_byte_planes_are_standard_zstd_frames_and_compress_better_than_interleaved_ids():
    frames = compress_ids(np.array([0x0102, 0x0304]))
    assert list(map(zstandard.decompress, frames)) == [
        b"\2\4",
        b"\1\3",
        b"\0\0",
        b"\0\0",
    ]
    ids = np.random.default_rng(1).integers(50_000, size=100_000).astype(np.uint32)
    assert sum(map(len, compress_ids(ids))) < len(zstandard.compress(ids.tobytes()))


@pytest.mark.usefixtures("like_a_cluster")
def test_store_contains_all_documents_in_id_order(spark, tmp_path):
    rows = [*((i * 17 % 60, random_text(i, i)) for i in range(60)), *edge_case_rows()]
    path = str(tmp_path / "store")
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = []
    offset = 0
    for doc_id, text in sort_rows(rows):
        ids = [*tokenizer.encode(text or "").ids, 7]
        expected.append((doc_id, offset, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        offset += len(ids)

    write_store(
        create_documents_df(spark, rows),
        path,
        end_id=7,
        block_ids=256,
        chunk_text_bytes=700,
    )
    assert as_tuples(read_store(spark, path).orderBy("start")) == expected
    assert (
        as_tuples(
            read_store(spark, path, expected[20][1] + 1, expected[41][1]).orderBy(
                "start"
            )
        )
        == expected[20:41]
    )

    chunk_offsets, chunk_sizes = zip(
        *as_tuples(read_index(spark, path).orderBy("shard", "chunk"), "start", "n_ids")
    )
    assert [*chunk_offsets, offset] == np.cumsum([0, *chunk_sizes]).tolist()
    with pytest.raises(AnalysisException, match="already exists"):
        write_store(create_documents_df(spark, rows), path)

"""Compute corpus-wide n-gram counts and join them back to each occurrence.

The plan is relational: explode the n-grams, aggregate them into a hash-partitioned count table, and
join that table to the exploded n-grams. One Spark row per n-gram would shuffle many times the size of
the corpus, so n-grams are packed into binary columns instead:

* A *block* is a few megabytes of whole documents.
* A *shard* is a range of 64-bit n-gram hashes, sized to hold about a million keys.
* A row of *partial counts* holds the distinct n-grams for one block and shard, with their frequencies.

This limits skew: even a hot key takes only one entry per block, about a millionth of the corpus size.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.llm.arrays import pack_binary, run_offsets, slice_batches, unpack_binary
from wagemill.llm.documents import select_id_and_text
from wagemill.llm.words import split_words

BLOCK_BYTES = 3 << 20
KEYS_PER_SHARD = 1_000_000


class Blocks(NamedTuple):
    """A materialized table of `block` IDs and compressed `documents`, with its total word count.

    The number of count table `shards` is computed once, because the core count changes as executors are added or removed.
    """

    table: DataFrame
    n_words: int
    shards: int


def store_blocks(
    docs: DataFrame,
    stage: Callable[[DataFrame], DataFrame],
    block_bytes: int = BLOCK_BYTES,
) -> Blocks:
    """Group documents into blocks and materialize them with `stage`, so every pass and retry sees the same blocks."""

    def compress_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in slice_batches(batches, size=block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            n_words = len(split_words(batch["text"]).values)
            yield pa.record_batch(
                {"documents": [sink.getvalue().to_pybytes()], "n_words": [n_words]}
            )

    blocks = select_id_and_text(docs).mapInArrow(
        compress_blocks, "documents binary, n_words bigint"
    )
    table = stage(blocks.withColumn("block", F.monotonically_increasing_id()))
    n_words = table.agg(F.sum("n_words")).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return Blocks(table, n_words, max(math.ceil(n_words / KEYS_PER_SHARD), parallelism))


def decompress_block(
    block_rows: pa.Table | pa.RecordBatch, row_index: int = 0
) -> pa.RecordBatch:
    """Decompress one row of a block table into a batch of `doc_id` and `text`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(
        block_rows["documents"][row_index].as_buffer(), options=options
    ).read_next_batch()


def count_keys_per_block(
    blocks: Blocks, extract_keys: Callable[[pa.Array], np.ndarray], n_shards: int
) -> DataFrame:
    """Compute partial counts per block and shard for the keys that `extract_keys` finds in the texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, block_id in enumerate(batch["block"].to_pylist()):
                keys, counts = np.unique(
                    extract_keys(decompress_block(batch, row_index)["text"]),
                    return_counts=True,
                )
                shard_ids = ((keys >> 32) + 2**31) * n_shards >> 32
                offsets = run_offsets(shard_ids)
                yield pa.record_batch(
                    {
                        "shard": shard_ids[offsets[:-1]],
                        "block": np.full(len(offsets) - 1, block_id),
                        "keys": pack_binary(keys, offsets),
                        "counts": pack_binary(counts.astype("<u4"), offsets),
                    }
                )

    return blocks.table.mapInArrow(
        count_batches, "shard bigint, block bigint, keys binary, counts binary"
    )


def build_count_table(partial_counts: DataFrame, at_least: int = 1) -> DataFrame:
    """Sum partial counts into sorted `keys` and `counts` per `shard`, dropping keys with a total below `at_least`."""

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        keys = unpack_binary(rows["keys"], "<i8")[0]
        counts = unpack_binary(rows["counts"], "<u4")[0]
        unique_keys, totals = np.unique(keys, return_counts=True)
        is_repeated = counts > 1
        np.add.at(
            totals,
            np.searchsorted(unique_keys, keys[is_repeated]),
            counts[is_repeated].astype(np.int64) - 1,
        )
        is_frequent = totals >= at_least
        columns = {
            "keys": [unique_keys[is_frequent].tobytes()],
            "counts": [totals[is_frequent].tobytes()],
        }
        return pa.table({"shard": rows["shard"][:1], **columns})

    return partial_counts.groupBy("shard").applyInArrow(
        aggregate_shard, "shard bigint, keys binary, counts binary"
    )


def join_counts(partial_counts: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left-join partial counts to a count table by shard. Counts are returned in key order, without the keys."""

    def join_shard(left: pa.Table, right: pa.Table) -> pa.Table:
        left_keys, offsets = unpack_binary(left["keys"], "<i8")
        right_keys = unpack_binary(right["keys"], "<i8")[0]
        totals = unpack_binary(right["counts"], "<i8")[0]
        indices = np.searchsorted(right_keys, left_keys)
        counts = np.where(
            np.append(right_keys, 0)[indices] == left_keys,
            np.append(totals, 0)[indices],
            0,
        )
        counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
        columns = {
            "width": np.full(len(left), counts.itemsize),
            "counts": pack_binary(counts, offsets),
        }
        return pa.table({"block": left["block"], "shard": left["shard"], **columns})

    cogrouped = partial_counts.groupBy("shard").cogroup(count_table.groupBy("shard"))
    return cogrouped.applyInArrow(
        join_shard, "block bigint, shard bigint, width bigint, counts binary"
    )


def count_repeated_keys(
    blocks: Blocks, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Join each block's keys to their corpus-wide counts with `join_counts`. Keys that occur once get a count of 0."""
    partial_counts = count_keys_per_block(blocks, extract_keys, blocks.shards)
    return join_counts(partial_counts, build_count_table(partial_counts, at_least=2))


def counts_in_key_order(joined_counts: pa.Table) -> np.ndarray:
    """Unpack a block's `join_counts` rows into one count per distinct key, in ascending key order."""
    rows = joined_counts.sort_by("shard")
    packed_counts = zip(rows["counts"].to_pylist(), rows["width"].to_pylist())
    arrays = [np.frombuffer(counts, f"<u{width}") for counts, width in packed_counts]
    return np.concatenate(arrays or [[]]).astype(np.int64)


def lookup_counts(keys: np.ndarray, joined_counts: pa.Table) -> np.ndarray:
    """Look up each key's count in a block's `join_counts` rows. `keys` must be the keys counted for that block."""
    return counts_in_key_order(joined_counts)[np.unique(keys, return_inverse=True)[1]]


def apply_per_block(
    blocks: Blocks,
    df: DataFrame,
    func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup the blocks with `df` on `block`, and call `func` with each block's ID, documents and matching rows."""

    def process_block(block: pa.Table, matching_rows: pa.Table) -> pa.Table:
        return func(block["block"][0].as_py(), decompress_block(block), matching_rows)

    return (
        blocks.table.groupBy("block")
        .cogroup(df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )

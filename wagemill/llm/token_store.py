"""A compact file format that stores the token ids of a corpus as one stream ordered by document id.

The high bytes of token ids are nearly constant and the low bytes are not, so they compress far better separately.
The stream is split into chunks of whole documents, and each chunk into blocks of a fixed number of ids. Each
block is transposed into four byte planes, and each plane is compressed with Zstandard.

A store is a folder with two Parquet tables, so Spark commits it safely on any file system:

* `chunks`: `shard` and `chunk` number, `shard_offset`, the `doc_ids` and `lengths` of the chunk's documents,
  and `planes`: the Zstandard frames of each block's byte planes, least significant byte first.
* `index`: per chunk, its `start` in the stream, `n_ids`, `first_doc_id` and `last_doc_id`. It is written
  last, so a store without an index is incomplete.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from os import PathLike

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagemill.llm.arrays import lengths_to_offsets, pack_binary, slice_batches
from wagemill.llm.documents import select_id_and_text
from wagemill.llm.tokenizing import ID_TYPE, build_library_encoder, read_tokenizer

IDS_PER_BLOCK = 1 << 17
CHUNK_TEXT_BYTES = 2 << 20

_NUM_BYTE_PLANES = np.dtype(ID_TYPE).itemsize
_CHUNKS_SCHEMA = """shard int, chunk int, shard_offset bigint, n_ids bigint, first_doc_id bigint, last_doc_id bigint,
    doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"""


def compress_ids(
    ids: np.ndarray, block_ids: int = IDS_PER_BLOCK, level: int = 3
) -> list[bytes]:
    """Split token ids into blocks and compress each block's byte planes. Only the last block may be partial."""
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    id_bytes = ids.astype(ID_TYPE).view(np.uint8).reshape(-1, _NUM_BYTE_PLANES)
    blocks = (
        id_bytes[start : start + block_ids]
        for start in range(0, len(id_bytes), block_ids)
    )
    return [
        compressor.compress(plane.tobytes()) for block in blocks for plane in block.T
    ]


def decompress_ids(frames: Sequence[bytes]) -> np.ndarray:
    """Restore token ids from the output of `compress_ids`. A corrupt plane fails checksum validation."""
    planes = (np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames)
    blocks = [
        np.stack(block, axis=1).ravel().view(ID_TYPE)
        for block in batched(planes, _NUM_BYTE_PLANES)
    ]
    return np.concatenate(blocks) if blocks else np.empty(0, ID_TYPE)


def _index(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's stream offset. The window and the broadcast hold only one row per shard (write task)."""
    prefix_sum = "sum(n_ids) OVER (ORDER BY shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    shard_sizes = chunks.groupBy("shard").agg(F.expr("sum(n_ids) AS n_ids"))
    shard_starts = shard_sizes.selectExpr(
        "shard", f"coalesce({prefix_sum}, 0) AS shard_start"
    )
    return chunks.join(F.broadcast(shard_starts), "shard").selectExpr(
        "shard",
        "chunk",
        "shard_start + shard_offset AS start",
        "shard_offset",
        "n_ids",
        "first_doc_id",
        "last_doc_id",
    )


def write_store(
    docs: DataFrame,
    path: str,
    tokenizer: str | PathLike | None = None,
    end_id: int = 0,
    block_ids: int = IDS_PER_BLOCK,
    chunk_text_bytes: int = CHUNK_TEXT_BYTES,
) -> None:
    """Encode every text with the tokenizers library, append `end_id`, and write a new store at `path`.

    Every input row is stored, sorted by ascending id (nulls first) and then by text. Null text is treated as
    empty, so it encodes to just `end_id`. Long texts are not truncated, other columns are ignored, and empty
    input produces an empty store.
    """
    tokenizer_json = read_tokenizer(tokenizer)
    schema = to_arrow_schema(StructType.fromDDL(_CHUNKS_SCHEMA))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build_library_encoder(tokenizer_json)
        shard = TaskContext.get().partitionId()
        offset = 0
        for chunk, batch in enumerate(slice_batches(batches, size=chunk_text_bytes)):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_ids = batch["doc_id"].to_pylist()
            metadata = (shard, chunk, offset, len(ids), doc_ids[0], doc_ids[-1])
            payload = (doc_ids, np.diff(offsets) + 1, compress_ids(ids, block_ids))
            yield pa.record_batch([[value] for value in (*metadata, *payload)], schema)
            offset += len(ids)

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_docs.mapInArrow(encode_shard, _CHUNKS_SCHEMA).write.parquet(
        f"{path}/chunks", compression="none"
    )
    _index(_read_chunk_table(docs.sparkSession, path)).write.parquet(f"{path}/index")


def _read_chunk_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CHUNKS_SCHEMA).parquet(f"{path}/chunks")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the chunk index of a store."""
    return spark.read.parquet(f"{path}/index")


def _decode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, planes in zip(*batch.columns):
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            ids = pack_binary(decompress_ids(planes.as_py()), offsets)
            starts = start.as_py() + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": starts,
                    "n_tokens": lengths.values,
                    "ids": ids,
                }
            )


def read_store(
    spark: SparkSession, path: str, start: int = 0, end: int | None = None
) -> DataFrame:
    """Read the documents that overlap the token range [`start`, `end`), or all documents by default.

    Returns `doc_id`, its `start` offset in the stream, and `n_tokens` and `ids`, both including the end token.
    Ids are packed as little-endian uint32. The index is used to prune files and skip chunks outside the range.
    """

    def overlaps_range(length_col: str) -> str:
        return f"start + {length_col} > {start}" + (
            "" if end is None else f" AND start < {end}"
        )

    index = read_index(spark, path).where(overlaps_range("n_ids"))
    min_shard, max_shard = index.selectExpr("min(shard)", "max(shard)").first()
    shards = index.selectExpr("shard", "start - shard_offset AS shard_start").distinct()
    chunks = (
        _read_chunk_table(spark, path)
        .where(F.col("shard").between(min_shard, max_shard))
        .join(F.broadcast(shards), "shard")
    )
    matching_chunks = chunks.selectExpr(
        "*", "shard_start + shard_offset AS start"
    ).where(overlaps_range("n_ids"))
    documents = matching_chunks.select(
        "start", "doc_ids", "lengths", "planes"
    ).mapInArrow(
        _decode_chunks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
    return documents.where(overlaps_range("n_tokens"))

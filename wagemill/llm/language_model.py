"""Score documents with an n-gram language model using stupid backoff (Brants et al., 2007).

A word's score is count(context, word) / count(context) for the longest context in which the word
was seen, multiplied by `backoff` for each context word dropped. The unigram fallback is
(count(word) + 1) / (words + 1). Text is lowercased and split on ASCII whitespace, and contexts
never cross document boundaries. N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagemill.llm import counting
from wagemill.llm.arrays import offsets_to_parent_indices
from wagemill.llm.words import (
    Windows,
    split_words,
    hash_windows,
    hash_words,
    hash_word_windows,
)
from wagemill.operators.joins import union_all
from wagemill.storage.scratch import Workspace, new_scratch_folder, stage

_SCORES_SCHEMA = "doc_id bigint, n_words bigint, n_unseen bigint, n_backoffs bigint, log10_score double"

# Each shard is a single multi-megabyte row, and by default Parquet buffers 100 rows before its first size check.
_WIDE_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class NgramModel(NamedTuple):
    """A trained model: one count table per n-gram length starting at 1, the shard count and the total word count."""

    tables: Sequence[DataFrame]
    shards: int
    n_words: int


def _make_ngram_hasher(length: int) -> Callable[[pa.Array], np.ndarray]:
    return lambda texts: hash_word_windows(pc.utf8_lower(texts), length).keys


def train(
    corpus: DataFrame,
    order: int = 3,
    block_bytes: int = counting.BLOCK_BYTES,
    path: str | None = None,
) -> NgramModel:
    """Train a model for scoring other documents by counting all n-grams of up to `order` words in a corpus.

    The model is written to the new directory `path`, where later applications can load it with `read_model`, or to
    scratch space by default. The summary is written last, so a model without one is incomplete. Duplicate rows are
    all counted, null text is treated as empty, and an empty corpus produces a model with an empty vocabulary.
    """
    spark = corpus.sparkSession
    path = path or new_scratch_folder(spark, "model")
    with Workspace() as workspace:
        blocks = counting.store_blocks(corpus, workspace.stage, block_bytes)
        for length in range(1, order + 1):
            counts = counting.build_count_table(
                counting.count_keys_per_block(
                    blocks, _make_ngram_hasher(length), blocks.shards
                )
            )
            counts.write.options(**_WIDE_ROW_WRITE_OPTIONS).parquet(
                f"{path}/counts_{length}"
            )
    summary = spark.sql(
        f"SELECT {order} AS max_length, {blocks.shards} AS shards, {blocks.n_words}L AS n_words"
    )
    summary.write.parquet(f"{path}/summary")
    return read_model(spark, path)


def read_model(spark: SparkSession, path: str) -> NgramModel:
    """Load the model that `train` wrote to `path`."""
    order, shards, n_words = spark.read.parquet(f"{path}/summary").first()
    tables = [
        spark.read.parquet(f"{path}/counts_{length}") for length in range(1, order + 1)
    ]
    return NgramModel(tables, shards, n_words)


def _adjust_ngram_counts(
    ngrams: Windows, joined_counts: pa.Table, held_out: bool
) -> np.ndarray:
    """Return the count of each n-gram in a block, excluding occurrences in its own document if `held_out`."""
    counts = counting.counts_in_key_order(joined_counts)
    inverse = np.unique(ngrams.keys, return_inverse=True)[1]
    adjusted_counts = counts[inverse]
    if held_out:
        seen = np.flatnonzero(adjusted_counts)
        doc_ngram_keys = (
            offsets_to_parent_indices(ngrams.offsets)[seen] * len(counts)
            + inverse[seen]
        )
        _, doc_inverse, in_doc_counts = np.unique(
            doc_ngram_keys, return_inverse=True, return_counts=True
        )
        adjusted_counts[seen] -= in_doc_counts[doc_inverse]
    return adjusted_counts


def _sum_scores(
    blocks: counting.Blocks,
    counts_by_length: dict[int, DataFrame],
    n_words: int,
    backoff: float,
    held_out: bool,
) -> DataFrame:
    """Compute word scores from the joined counts for each n-gram length and sum them per document."""
    order = len(counts_by_length)

    def score_block(_: int, documents: pa.RecordBatch, counts: pa.Table) -> pa.Table:
        words = split_words(pc.utf8_lower(documents["text"]))
        hashes = hash_words(words)
        doc_indices = offsets_to_parent_indices(words.offsets)
        lengths = np.diff(words.offsets)
        backoffs = np.zeros(len(hashes))
        for length in range(1, order + 1):
            ngrams = hash_windows(hashes, words.offsets, length)
            ngram_counts = _adjust_ngram_counts(
                ngrams, counts.filter(pc.equal(counts["length"], length)), held_out
            )
            last_pos = ngrams.starts + length - 1
            seen = ngram_counts > 0
            if length == 1:
                context_counts, unseen = ngram_counts, ~seen
                ratio = (ngram_counts + 1) / (
                    n_words - held_out * lengths[doc_indices] + 1
                )
                continue
            ratio[last_pos[seen]] = ngram_counts[seen] / context_counts[
                last_pos[seen] - 1
            ].clip(ngram_counts[seen])
            backoffs[last_pos[~seen]] += 1
            context_counts[last_pos] = ngram_counts

        def sum_per_doc(values: np.ndarray, dtype: type) -> np.ndarray:
            return np.bincount(doc_indices, values, len(lengths)).astype(dtype)

        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "n_words": lengths,
                "n_unseen": sum_per_doc(unseen, np.int64),
                "n_backoffs": sum_per_doc(backoffs, np.int64),
                "log10_score": sum_per_doc(
                    np.log10(ratio) + backoffs * math.log10(backoff), np.float64
                ),
            }
        )

    all_counts = union_all(
        df.withColumn("length", F.lit(length))
        for length, df in counts_by_length.items()
    )
    scores = stage(
        counting.apply_per_block(blocks, all_counts, score_block, _SCORES_SCHEMA)
    )
    return scores.selectExpr(
        "*", "pow(10, -try_divide(log10_score, n_words)) AS perplexity"
    )


def score(
    docs: DataFrame,
    model: NgramModel,
    backoff: float = 0.4,
    block_bytes: int = counting.BLOCK_BYTES,
) -> DataFrame:
    """Score each document with a trained model.

    Returns one row per input row, regardless of id: `doc_id`, `n_words`, `n_unseen` (out-of-vocabulary words),
    `n_backoffs`, the summed `log10_score` and `perplexity`. Null or blank texts score 0 and have null perplexity.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    with Workspace() as workspace:
        blocks = counting.store_blocks(docs, workspace.stage, block_bytes)
        counts_by_length = {
            length: workspace.stage(
                counting.join_counts(
                    counting.count_keys_per_block(
                        blocks, _make_ngram_hasher(length), model.shards
                    ),
                    table,
                )
            )
            for length, table in enumerate(model.tables, 1)
        }
        return _sum_scores(
            blocks, counts_by_length, model.n_words, backoff, held_out=False
        )


def score_held_out(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = counting.BLOCK_BYTES,
) -> DataFrame:
    """Score each document with a leave-one-out model of all other rows. Output and edge cases match `score`.

    Each document's own counts are subtracted; otherwise the model would have seen all its n-grams and would score
    junk as highly as prose. Duplicate rows count as separate documents, so they raise each other's scores.
    """
    with Workspace() as workspace:
        blocks = counting.store_blocks(docs, workspace.stage, block_bytes)
        counts_by_length = {
            length: workspace.stage(
                counting.count_repeated_keys(blocks, _make_ngram_hasher(length))
            )
            for length in range(order, 0, -1)
        }
        return _sum_scores(
            blocks, counts_by_length, blocks.n_words, backoff, held_out=True
        )

"""Detect benchmark contamination in training documents using BM25 retrieval and n-gram overlap.

Benchmark items are indexed, and each document passage is a query. Each item's BM25 weights are normalized to
sum to 1, so a score is a fraction of the item's self-score and one threshold works for any item length.
Candidates are then verified: enough of the question and answer must appear verbatim in the passage.
Case and punctuation are ignored throughout.

Spark computes the weights over all items. The corpus is never shuffled; the index is sent to the executors in
parts of bounded size, with one corpus scan per part.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wagemill.functions.quoting import literal
from wagemill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_batches,
)
from wagemill.llm.documents import TEXT, TEXT_HASH, select_id_and_text, drop_rejected
from wagemill.llm.wand import InvertedIndex, overlapping_passages
from wagemill.llm.words import Words, split_terms, lookup_term_ids
from wagemill.operators.joins import lookup_join, union_all
from wagemill.storage.scratch import Workspace, stage

# Standard BM25 parameters.
_K1, _B = 1.2, 0.75

# Maximum bytes of item text per index part. A part may exceed this by one item.
PART_BYTES = 8 << 20

_MIN_STRIDE = 64
_QUESTION_PATTERN = literal(r"(?is)^(.*(?:\?|\banswer:))")
_LEAKS_SCHEMA = pa.schema(
    dict.fromkeys(("doc_id", "text_hash", "item_id", "start"), pa.int64())
    | dict.fromkeys(
        ("bm25_share", "overlap", "question_overlap", "answer_overlap"), pa.float64()
    )
    | {"leaked": pa.string()}
)


class Thresholds(NamedTuple):
    """Thresholds for deciding whether a benchmark item has leaked into a passage.

    Retrieval requires a normalized score of `bm25_share`. Verification requires shared n-grams of length `run_words`
    to cover an `overlap` fraction of the item, and at least `fewest_words` words (all of them for shorter items).
    The question and answer are also checked separately against `overlap`. Either suffices unless `needs_both` is set.
    """

    bm25_share: float = 0.4
    overlap: float = 0.5
    run_words: int = 4
    fewest_words: int = 8
    needs_both: bool = False


def _tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms = split_terms(batch["text"])
        words = pa.ListArray.from_arrays(
            terms.offsets, terms.values.dictionary_decode()
        )
        question_lengths = np.diff(split_terms(batch["question"]).offsets)
        yield pa.record_batch(
            {"item_id": batch["item_id"], "words": words, "asked": question_lengths}
        )


def _items(benchmark: DataFrame) -> DataFrame:
    """Tokenize and deduplicate benchmark items, dropping those with no `words`. `asked` is the question's word count."""
    if {"question", "answer"} <= set(benchmark.columns):
        text_exprs = (
            "concat_ws(' ', question, answer) AS text",
            "coalesce(question, '') AS question",
        )
        question_length_expr = "asked"
    else:
        text_exprs = (
            f"{TEXT} AS text",
            f"regexp_extract({TEXT}, {_QUESTION_PATTERN}, 1) AS question",
        )
        question_length_expr = "if(asked > 0, asked, size(words) - size(words) DIV 4)"
    items = benchmark.selectExpr("bigint(item_id) AS item_id", *text_exprs).mapInArrow(
        _tokenize_items, "item_id bigint, words array<string>, asked bigint"
    )
    items = (
        items.where("size(words) > 0")
        .withColumn("asked", F.expr(question_length_expr))
        .distinct()
    )
    size_expr = "octet_length(concat_ws(' ', words)) AS bytes"
    return items.selectExpr("*", "monotonically_increasing_id() AS item", size_expr)


def _build_index_parts(
    items: DataFrame, part_bytes: int, workspace: Workspace
) -> Iterator[pa.Table]:
    """Yield items with their `terms` and normalized BM25 `weights`, hash-partitioned into one or more bounded parts."""
    n_items, mean_words, total_bytes = items.selectExpr(
        "count(*)", "avg(size(words))", "sum(bytes)"
    ).first()
    occurrences = items.selectExpr(
        "item", "size(words) AS n_words", "explode(words) AS term"
    )
    postings = occurrences.groupBy("item", "n_words", "term").agg(
        F.expr("count(*) AS tf")
    )
    doc_freqs = postings.groupBy("term").agg(F.expr("count(tf) AS df"))
    idf = f"ln(1 + ({n_items} - df + 0.5D) / (df + 0.5D))"
    saturation = (
        f"tf / (tf + {_K1}D * ({1 - _B}D + {_B}D * n_words / {mean_words or 1.0!r}D))"
    )
    weighted = lookup_join(postings, doc_freqs, ["term"], "left").selectExpr(
        "*", f"{idf} * {saturation} AS weight"
    )
    term_vectors = weighted.groupBy("item").agg(
        F.expr("collect_list((term, weight)) AS p"), F.expr("sum(weight) AS own")
    )
    term_vectors = term_vectors.selectExpr(
        "item",
        "p.term AS terms",
        "transform(p.weight, weight -> weight / own) AS weights",
    )
    indexed = workspace.stage(items.join(term_vectors, "item"))

    def hash_partition(part_count: int):
        return F.expr(f"pmod(xxhash64(item), {part_count})")

    def has_oversized_part(part_count: int) -> bool:
        sizes = items.groupBy(hash_partition(part_count)).agg(
            F.expr("sum(bytes) - max(bytes) AS bytes")
        )
        return not sizes.where(F.col("bytes") > part_bytes).isEmpty()

    n_parts = max(1, math.ceil((total_bytes or 0) / part_bytes))
    while n_parts > 1 and has_oversized_part(n_parts):
        n_parts = math.ceil(1.25 * n_parts)
    for part_id in range(n_parts):
        yield indexed.where(hash_partition(n_parts) == part_id).toArrow()


def _verify_overlap(
    covered: np.ndarray, question_length: int, thresholds: Thresholds
) -> tuple | None:
    """Return (`overlap`, `question_overlap`, `answer_overlap`, `leaked`), or None if the thresholds are not met."""
    if covered.sum() < max(
        thresholds.overlap * len(covered), min(thresholds.fewest_words, len(covered))
    ):
        return None
    parts = zip(("question", "answer"), np.split(covered, [question_length]))
    overlaps = {name: part.mean() for name, part in parts if len(part)}
    leaked = [
        name for name, overlap in overlaps.items() if overlap >= thresholds.overlap
    ]
    if thresholds.needs_both and len(leaked) < len(overlaps):
        return None
    return (
        covered.mean(),
        overlaps.get("question"),
        overlaps.get("answer"),
        ",".join(leaked),
    )


class _IndexSegment:
    """An inverted index over items of similar length, with a stride large enough for any item to fit in one passage."""

    def __init__(self, items: pa.Table, stride: int, thresholds: Thresholds):
        terms, weights, words = (
            items[name].combine_chunks() for name in ("terms", "weights", "words")
        )
        self._index = InvertedIndex(terms, weights, thresholds.bm25_share - 1e-9)
        self._stride, self._limits = stride, thresholds
        self._item_ids = items["item_id"].to_pylist()
        self._asked = items["asked"].to_numpy()
        self._words = pc.index_in(words.flatten(), self._index.vocabulary).to_numpy()
        self._offsets = lengths_to_offsets(words.value_lengths().to_numpy())

    def _covered(self, item_index: int, passage: list[int]) -> np.ndarray:
        """Return a boolean mask of the item's words that are covered by an n-gram shared with the passage."""
        words = self._words[
            self._offsets[item_index] : self._offsets[item_index + 1]
        ].tolist()
        ngram_size = min(self._limits.run_words, len(words))
        passage_ngrams = set(zip(*(passage[i:] for i in range(ngram_size))))
        covered = np.zeros(len(words), bool)
        for start, ngram in enumerate(zip(*(words[i:] for i in range(ngram_size)))):
            if ngram in passage_ngrams:
                covered[start : start + ngram_size] = True
        return covered

    def leaks(self, terms: Words) -> Iterator[tuple]:
        """Yield the document index and the leak columns from `item_id` onward for each verified passage-item pair."""
        term_ids = lookup_term_ids(terms, self._index.vocabulary)
        doc_indices, starts, lengths = overlapping_passages(terms.offsets, self._stride)
        passage_ids = np.repeat(np.arange(len(doc_indices)), lengths)
        query_terms = term_ids[concat_ranges(starts, lengths)]
        for passage_id, item_index, score in self._index.search(
            passage_ids[query_terms >= 0], query_terms[query_terms >= 0]
        ):
            doc_index = doc_indices[passage_id]
            start = starts[passage_id]
            covered = self._covered(
                item_index, term_ids[start : start + lengths[passage_id]].tolist()
            )
            if metrics := _verify_overlap(
                covered, self._asked[item_index], self._limits
            ):
                yield doc_index, self._item_ids[item_index], start - terms.offsets[
                    doc_index
                ], score, *metrics


def _build_segments(items: pa.Table, thresholds: Thresholds) -> list[_IndexSegment]:
    """Segment items by length. Sorting gives each index block similar weights, which keeps its score bounds tight."""
    lengths = pc.list_value_length(items["words"]).to_numpy()
    order = np.argsort(lengths, kind="stable")
    strides = 2 ** np.ceil(np.log2(np.maximum(lengths[order], _MIN_STRIDE))).astype(
        np.int64
    )
    return [
        _IndexSegment(items.take(order[start:end]), int(strides[start]), thresholds)
        for start, end in pairwise(run_offsets(strides))
    ]


def _search_segments(
    segments: list[_IndexSegment], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms, doc_keys = split_terms(batch["text"]), list(
            zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
        )
        if leaks := [
            (*doc_keys[doc_index], *leak)
            for segment in segments
            for doc_index, *leak in segment.leaks(terms)
        ]:
            yield pa.record_batch(list(map(list, zip(*leaks))), _LEAKS_SCHEMA)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return one row per retrieved and verified match between a passage and a benchmark item.

    The benchmark needs `item_id` and either `question` and `answer`, or a single `text` column. For `text`, the
    answer is whatever follows the last question mark or "Answer:", falling back to the last quarter of the words.
    Items without words are ignored, and duplicate items count once.

    The output has the document's `doc_id` and `text_hash`, the `item_id`, the passage's `start` word offset,
    `bm25_share`, and the matched fractions of the item, question and answer: `overlap`, `question_overlap`
    and `answer_overlap`. An empty question or answer has a null overlap and is never required to match.
    `leaked` lists the verified parts: "question", "answer" or "question,answer".
    """
    texts = select_id_and_text(docs, f"{TEXT_HASH} AS text_hash")
    schema = from_arrow_schema(_LEAKS_SCHEMA)
    with Workspace() as workspace:
        parts = _build_index_parts(
            workspace.stage(_items(benchmark)), part_bytes, workspace
        )
        return union_all(
            stage(
                texts.mapInArrow(
                    partial(_search_segments, _build_segments(part, thresholds)), schema
                )
            )
            for part in parts
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each input row's `doc_id`, `contaminated` flag, leaked item count (`n_items`) and worst leak's metrics.

    The worst leak has the highest overlap, with ties broken by lowest `item_id`, then earliest passage. Each row
    is evaluated on its own text, regardless of `doc_id`. Null text is never flagged, and an empty benchmark flags
    nothing. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    metric_cols = ("bm25_share", "question_overlap", "answer_overlap")
    leaks_by_doc = find_leaks(docs, benchmark, thresholds).groupBy(
        "doc_id", "text_hash"
    )
    worst_leaks = leaks_by_doc.agg(
        F.expr("size(collect_set(struct(item_id))) AS n_items"),
        F.expr(
            f"min(struct(-overlap, item_id, start, {', '.join(metric_cols)}, leaked)) AS worst"
        ),
    )
    doc_keys = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_HASH} AS text_hash")
    return lookup_join(
        doc_keys, worst_leaks, ["doc_id", "text_hash"], "left"
    ).selectExpr(
        "doc_id",
        "worst IS NOT NULL AS contaminated",
        "bigint(coalesce(n_items, 0)) AS n_items",
        "worst.item_id",
        *(f"round(coalesce(worst.{name}, 0), 6) AS {name}" for name in metric_cols),
        "worst.leaked",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    return drop_rejected(docs, find_leaks(docs, benchmark, thresholds))

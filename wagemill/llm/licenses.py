"""Detect license notices in documents by aligning them to templates with patience diff.

Case, punctuation and line breaks are ignored. A word-count prefilter gives an upper bound on the template
coverage of a document or window, so only windows that could match are aligned.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wagemill.llm.arrays import offsets_to_parent_indices, concat_ranges, slice_batches
from wagemill.llm.documents import select_id_and_text
from wagemill.llm.license_templates import TEMPLATES, Template
from wagemill.llm.words import split_terms, lookup_term_ids

MIN_COVERAGE = 0.8

# Maximum length of a notice relative to its template, to allow for names, dates and small additions.
_MAX_LENGTH_RATIO = 1.3

_RESULT_SCHEMA = "doc_id bigint, notices array<struct<start: bigint, end: bigint, license: string, coverage: double>>"

Pair = tuple[int, int]


def _unique_word_positions(words: Sequence, start: int, end: int) -> dict:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(tops, pair[1])
        tops[pile : pile + 1] = [pair[1]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def align(text: Sequence, template: Sequence) -> list[Pair]:
    """Return the (text, template) positions of matched words, ascending in both.

    Match the common prefix and suffix first. In the remainder, use words that are unique on both sides as anchors,
    match their longest increasing subsequence, then align the gaps between those anchors in the same way.
    """
    matched = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        i, i_end, j, j_end = gaps.pop()
        while i < i_end and j < j_end and text[i] == template[j]:
            matched.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and text[i_end - 1] == template[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            matched.append((i_end, j_end))
        text_positions, template_positions = _unique_word_positions(
            text, i, i_end
        ), _unique_word_positions(template, j, j_end)
        if anchors := longest_increasing_subsequence(
            [
                (pos, template_positions[word])
                for word, pos in text_positions.items()
                if word in template_positions
            ]
        ):
            matched += anchors
            gap_bounds = pairwise([(i - 1, j - 1), *anchors, (i_end, j_end)])
            gaps += [
                (a + 1, b, c + 1, d)
                for (a, c), (b, d) in gap_bounds
                if b > a + 1 and d > c + 1
            ]
    return sorted(matched)


class _Notice(NamedTuple):
    start: int
    end: int
    license: str
    coverage: float


class _EncodedTemplate:
    """A template encoded as term ids from the scanner's vocabulary."""

    def __init__(self, template: Template, vocabulary: pa.Array, min_coverage: float):
        terms = split_terms(pa.array([template.text, template.key_words]))
        words, key_words = np.split(
            lookup_term_ids(terms, vocabulary), terms.offsets[1:2]
        )
        self.license = template.license
        self.words = words.tolist()
        self.key_words = set(key_words.tolist())
        if not self.words or not self.key_words <= set(self.words):
            raise ValueError(
                f"A template of {template.license} has no words, or key words that are not in its text."
            )
        self.distinct, self.counts = np.unique(words, return_counts=True)
        self.needed = max(1, math.ceil(min_coverage * len(words) - 1e-9))
        self.reach = math.ceil(_MAX_LENGTH_RATIO * len(words))

    def notices(self, text: np.ndarray) -> Iterator[tuple[float, _Notice]]:
        """Yield (score, notice) for each match, where score = matched words - missing words - extra words / 2."""
        hits = np.flatnonzero(np.isin(text, self.distinct))
        has_enough_hits = (
            np.searchsorted(hits, hits + self.reach) - np.arange(len(hits))
            >= self.needed
        )
        is_valid_start = np.isin(
            text[hits], self.words[: len(self.words) - self.needed + 1]
        )
        skip_until = 0
        for start in hits[has_enough_hits & is_valid_start].tolist():
            window = text[start : start + self.reach].tolist()
            if start < skip_until or not self.key_words.issubset(window):
                continue
            pairs = align(window, self.words)
            if len(pairs) >= self.needed and self.key_words <= {
                window[pos] for pos, _ in pairs
            }:
                match_start = start + pairs[0][0]
                match_end = start + pairs[-1][0] + 1
                score = (
                    2 * len(pairs)
                    - len(self.words)
                    - (match_end - match_start - len(pairs)) / 2
                )
                yield score, _Notice(
                    match_start, match_end, self.license, len(pairs) / len(self.words)
                )
                if score == len(self.words):
                    skip_until = match_end


def _select_non_overlapping(
    candidates: list[tuple[float, _Notice]], n_words: int
) -> list[_Notice]:
    """Greedily select non-overlapping notices by score and return them in text order. Break ties by position, then name."""
    covered, selected = bytearray(n_words), []
    for _, notice in sorted(
        candidates, key=lambda candidate: (-candidate[0], candidate[1])
    ):
        if not any(covered[notice.start : notice.end]):
            covered[notice.start : notice.end] = b"\1" * (notice.end - notice.start)
            selected.append(notice)
    return sorted(selected)


def _scan(
    texts: pa.Array, vocabulary: pa.Array, templates: Sequence[_EncodedTemplate]
) -> list[list[_Notice]]:
    terms = split_terms(texts)
    term_ids = lookup_term_ids(terms, vocabulary).astype(np.int64)
    offsets = terms.offsets
    postings, counts = np.unique(
        (term_ids * len(texts) + offsets_to_parent_indices(offsets))[term_ids >= 0],
        return_counts=True,
    )
    posting_offsets = np.searchsorted(
        postings, np.arange(len(vocabulary) + 1) * len(texts)
    )
    doc_indices = postings % len(texts)
    candidates = [[] for _ in range(len(texts))]
    for template in templates:
        lengths = np.diff(posting_offsets)[template.distinct]
        posting_indices = concat_ranges(posting_offsets[template.distinct], lengths)
        max_overlap = np.bincount(
            doc_indices[posting_indices],
            np.minimum(counts[posting_indices], np.repeat(template.counts, lengths)),
        )
        for row in np.flatnonzero(max_overlap >= template.needed):
            candidates[row] += template.notices(
                term_ids[offsets[row] : offsets[row + 1]]
            )
    return list(map(_select_non_overlapping, candidates, np.diff(offsets).tolist()))


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's `doc_id` and license `notices`, each with `start`, `end`, `license` and `coverage`.

    Coverage is the fraction of template words matched, and is at least `min_coverage`. Positions are zero-based
    indices of alphanumeric tokens, and `end` is exclusive. Where matches overlap, the highest-scoring one is kept.
    Rows are processed independently, regardless of id, with no shuffle. Null texts have no notices.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    vocabulary = split_terms(
        pa.array([template.text for template in templates], pa.string())
    ).values.dictionary
    encoded_templates = [
        _EncodedTemplate(template, vocabulary, min_coverage) for template in templates
    ]
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], _scan(batch["text"], vocabulary, encoded_templates)],
                schema,
            )

    return select_id_and_text(docs).mapInArrow(scan_batches, _RESULT_SCHEMA)

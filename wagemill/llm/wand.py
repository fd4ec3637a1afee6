"""An inverted index of benchmark items with batched passage search using block-max WAND (Ding and Suel, 2011).

All posting lists are split at the same item ids, so each block covers a few items (Dimopoulos et al., 2013). The sum
of the block maxima of a passage's terms is an upper bound on the score of every item in a block. An item's most
frequent (minor) terms cannot reach the threshold alone, so their long posting lists are never fully scanned: the
other (major) terms select candidate blocks, and all lists are probed only there. Both steps are vectorized across
passages and prune nearly all blocks. WAND cursors then traverse the remaining blocks.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wagemill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)

ITEMS_PER_BLOCK = 4

# Candidate generation skips an item's most frequent terms, up to a total weight of this fraction of the threshold.
_MINOR_SHARE = 0.6

# Approximate limit on (passage, block) pairs plus major-term entries in each batch of passages.
_BOUNDS_PER_BATCH = 1 << 18


def _is_minor(
    items: np.ndarray, frequencies: np.ndarray, weights: np.ndarray, budget: float
) -> np.ndarray:
    """Flag each item's most frequent terms while their total weight is under `budget`. Input must be in item order."""
    order = np.lexsort((-frequencies, items))
    prefix_sums = np.append(0, np.cumsum(weights[order]))
    offsets = run_offsets(items)
    is_minor = np.empty(len(items), bool)
    is_minor[order] = (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
        < budget - 1e-9
    )
    return is_minor


class InvertedIndex:
    """Inverted index built from per-item lists of `terms` and their `weights`. Item ids are zero-based."""

    def __init__(self, terms: pa.ListArray, weights: pa.ListArray, threshold: float):
        encoded = terms.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self._threshold = threshold
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        items = pc.list_parent_indices(terms).to_numpy()
        flat_weights = weights.flatten().to_numpy()
        order = np.argsort(term_ids, kind="stable")
        self._items = items[order]
        self._weights = flat_weights[order]

        # An entry is the slice of one term's posting list that falls in one block.
        self._n_blocks = math.ceil(len(terms) / ITEMS_PER_BLOCK)
        keys = term_ids[order] * self._n_blocks + self._items // ITEMS_PER_BLOCK
        self._entry_postings = run_offsets(keys)
        entry_starts = self._entry_postings[:-1]
        self._entry_keys, self._entry_max = keys[entry_starts], np.maximum.reduceat(
            self._weights, entry_starts
        )

        is_minor = _is_minor(
            items,
            np.bincount(term_ids)[term_ids],
            flat_weights,
            _MINOR_SHARE * threshold,
        )
        major_max = np.maximum.reduceat(
            np.where(is_minor[order], 0, self._weights), entry_starts
        )
        major_terms, self._major_block = np.divmod(
            self._entry_keys[major_max > 0], self._n_blocks
        )
        self._major_max = major_max[major_max > 0]
        self._major_offsets = np.searchsorted(
            major_terms, np.arange(len(self.vocabulary) + 1)
        )

    def _walk(self, entries: np.ndarray) -> Iterator[tuple[int, float]]:
        """Run WAND within one block, yielding (item, score) for each item that reaches the threshold."""
        positions = self._entry_postings[entries]
        ends = self._entry_postings[entries + 1]
        columns = (self._items[positions], positions, ends, self._entry_max[entries])
        cursors = sorted(zip(*(column.tolist() for column in columns)))
        while True:
            bounds = accumulate(cursor[3] for cursor in cursors)
            pivot = next(
                (
                    cursor[0]
                    for cursor, bound in zip(cursors, bounds)
                    if bound >= self._threshold
                ),
                None,
            )
            if pivot is None:
                return
            if cursors[0][0] == pivot:
                score = self._weights[
                    [position for item, position, _, _ in cursors if item == pivot]
                ].sum()
                if score >= self._threshold:
                    yield pivot, float(score)
                pivot += 1
            next_cursors = []
            for item, position, end, bound in cursors:
                while item < pivot and (position := position + 1) < end:
                    item = self._items.item(position)
                if position < end:
                    next_cursors.append((item, position, end, bound))
            cursors = sorted(next_cursors)

    def _proposed(
        self, passages: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate passages and blocks whose major-term bound plus the minor budget reaches the threshold."""
        entries = concat_ranges(self._major_offsets[terms], counts)
        pair_keys = (
            np.repeat((passages - passages[0]) * self._n_blocks, counts)
            + self._major_block[entries]
        )
        is_candidate = (
            np.bincount(pair_keys, self._major_max[entries])
            >= (1 - _MINOR_SHARE) * self._threshold
        )
        return np.divmod(
            np.flatnonzero(is_candidate) + passages[0] * self._n_blocks, self._n_blocks
        )

    def search(
        self, passages: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (passage, item, score) that reaches the threshold, given parallel arrays of passage and term ids.

        Terms are deduplicated per passage. Results are exact: only items that cannot reach the threshold are pruned.
        """
        pairs = np.sort(passages * len(self.vocabulary) + terms)
        passages, terms = np.divmod(
            pairs[run_offsets(pairs)[:-1]], len(self.vocabulary)
        )
        n_terms = np.bincount(passages)
        counts = np.diff(self._major_offsets)[terms]
        offsets = lengths_to_offsets(n_terms)
        costs = np.bincount(passages, counts).astype(np.int64) + self._n_blocks
        for start, end in pairwise(
            run_offsets((np.cumsum(costs) // _BOUNDS_PER_BATCH)[passages])
        ):
            queries, blocks = self._proposed(
                passages[start:end], terms[start:end], counts[start:end]
            )
            candidates = offsets_to_parent_indices(lengths_to_offsets(n_terms[queries]))
            keys = (
                terms[concat_ranges(offsets[queries], n_terms[queries])]
                * self._n_blocks
                + blocks[candidates]
            )
            entries = np.searchsorted(self._entry_keys, keys).clip(
                max=len(self._entry_keys) - 1
            )
            found = self._entry_keys[entries] == keys
            keep = (
                found
                & (
                    np.bincount(candidates, self._entry_max[entries] * found)
                    >= self._threshold
                )[candidates]
            )
            entries = entries[keep]
            candidates = candidates[keep]
            for run_start, run_end in pairwise(run_offsets(candidates)):
                for item, score in self._walk(entries[run_start:run_end]):
                    yield int(queries[candidates[run_start]]), item, score


def overlapping_passages(
    offsets: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, starts and lengths of two-stride sliding windows. Any `stride`-word span fits in one."""
    lengths = np.diff(offsets)
    counts = np.maximum(-(-lengths // stride) - 1, lengths > 0)
    text_indices = offsets_to_parent_indices(lengths_to_offsets(counts))
    starts = offsets[text_indices] + stride * concat_ranges(
        np.zeros_like(counts), counts
    )
    return (
        text_indices,
        starts,
        np.minimum(2 * stride, offsets[text_indices + 1] - starts),
    )

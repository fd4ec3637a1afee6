"""An exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Count shingle frequencies across the corpus. Two similar sets must share one of their rarest shingles, their
   *prefix* (Chaudhuri et al., 2006). Documents whose prefix shingles occur nowhere else are pruned here.
2. Deduplicate sets. Equal-sized sets that differ only in shingles unique to them have the same similarity to every
   other set. They collapse into one *variant*, so duplicates and templated pages cost as much as one document.
3. Group candidates. A shingle's *leader* is the first variant with that shingle in its prefix. Each variant joins
   the group of each of its few leaders, and a pair is compared only in the first group they share.
4. Partition each group into bands by set size, since only sets in the same or adjacent bands can be similar.
   Large bands are split into slices of bounded size. A *tile* is a pair of slices, and is the unit of work.
5. Verify pairs in each tile. The XOR of two hashed bitmaps gives an upper bound on the overlap (Sandes et al.,
   2020), and only pairs that pass this filter have their sorted arrays intersected. Both steps use each set's
   symmetric difference from the tile's majority set, which is small for a group of near-duplicates.

Pairs are never emitted. A tile returns one row per member, with its link count and the smallest reachable id.
"""

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.llm import counting
from wagemill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    unpack_binary,
)
from wagemill.llm.words import split_words, hash_windows, hash_words, hash_word_windows
from wagemill.operators.components import connected_components
from wagemill.operators.joins import lookup_join
from wagemill.operators.ordering import top_n_per_group
from wagemill.storage.scratch import Workspace, stage

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# Approximate maximum shingles per slice. Each set counts as at least `_MIN_SET_SIZE` to bound the pairs per tile.
SLICE_SHINGLES = 800_000
_MIN_SET_SIZE = 400

# For load balancing, split a band into up to this many slices even if it would fit into fewer.
_BALANCING_SLICES, _SMALLEST_SLICE = 24, 100

_BITS_PER_SHINGLE = 8

_SHINGLE_SETS_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, prefix array<bigint>, shared binary"
_TILE_KEYS = ["leader", "band", "low", "high"]


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes, including duplicates, and per-text offsets. A text under `width` words is one shingle."""
    texts = pc.ascii_lower(texts)
    words = split_words(texts)
    windows = hash_windows(hash_words(words), words.offsets, width)
    lengths = np.diff(words.offsets)
    offsets = lengths_to_offsets(np.maximum(np.diff(windows.offsets), lengths > 0))
    keys = np.empty(offsets[-1], np.int64)
    keys[concat_ranges(offsets[:-1], np.diff(windows.offsets))] = windows.keys
    for length in range(1, width):
        short_rows = np.flatnonzero(lengths == length)
        keys[offsets[short_rows]] = hash_word_windows(
            texts.take(short_rows), length
        ).keys
    return keys, offsets


def _build_shingle_sets(
    width: int, percent: int, _: int, documents: pa.RecordBatch, joined: pa.Table
) -> pa.Table:
    """Return each document's set size and, if it can match another, its digest, prefix and sorted shared shingles."""
    keys, offsets = _hash_shingles(documents["text"], width)
    counts = counting.lookup_counts(keys, joined)
    rows = []
    for doc_id, (start, end) in zip(
        documents["doc_id"].to_pylist(), pairwise(offsets.tolist())
    ):
        frequencies = counts[start:end]
        is_repeated = frequencies > 0
        shared, first_indices = np.unique(
            keys[start:end][is_repeated], return_index=True
        )
        size = len(shared) + end - start - np.count_nonzero(is_repeated)
        slack = len(shared) - (size * percent + 99) // 100
        if doc_id is None or slack < 0 or size == 0:
            rows.append((doc_id, size, None, None, None))
        else:
            prefix = shared[
                np.argsort(frequencies[is_repeated][first_indices], kind="stable")[
                    : slack + 1
                ]
            ]
            rows.append(
                (
                    doc_id,
                    size,
                    xxhash.xxh3_128_digest(shared, seed=int(size)),
                    prefix,
                    shared.tobytes(),
                )
            )
    types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
    return pa.table(
        list(map(pa.array, zip(*rows), types)),
        [field.split()[0] for field in _SHINGLE_SETS_SCHEMA.split(", ")],
    )


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate matchable sets by digest, giving each variant an id, its smallest `doc_id` and a `copies` count."""
    first_values = (
        F.first(name).alias(name) for name in ("n_shingles", "prefix", "shared")
    )
    grouped = sets.filter("digest IS NOT NULL").groupBy("digest")
    variants = grouped.agg(
        F.expr("min(doc_id) AS first_id"), F.expr("count(*) AS copies"), *first_values
    )
    return variants.withColumn("variant", F.monotonically_increasing_id())


def _find_candidates(variants: DataFrame) -> DataFrame:
    """Return the variants that share a prefix shingle with another variant, along with their `leaders`."""
    postings = variants.selectExpr(
        "variant", "n_shingles", "explode(prefix) AS shingle"
    )
    leaders = postings.groupBy("shingle").agg(
        F.expr("min(variant) AS leader"), F.expr("count(*) AS holders")
    )
    shared_postings = lookup_join(
        postings, leaders.filter("holders > 1").drop("holders"), ["shingle"]
    )
    return shared_postings.groupBy("variant", "n_shingles").agg(
        F.expr("collect_set(leader) AS leaders")
    )


def _assign_tiles(
    candidates: DataFrame, percent: int, slice_shingles: int
) -> DataFrame:
    """Return one row per variant and tile. Each variant goes to its own band (`at_home`) and to the band below."""
    band_width = math.log(100 / percent) + 1e-3
    band_assignments = (
        candidates.selectExpr(
            "variant",
            f"greatest(n_shingles, {_MIN_SET_SIZE}) AS weight",
            f"floor(ln(n_shingles) / {band_width!r}D) AS home",
            "explode(leaders) AS leader",
        )
        .selectExpr("*", "explode(array(home, home - 1)) AS band")
        .selectExpr("variant", "weight", "leader", "band", "band = home AS at_home")
    )
    min_slices_expr = f"least(ceil(count(*) / {_SMALLEST_SLICE}), {_BALANCING_SLICES})"
    bands = band_assignments.groupBy("leader", "band").agg(
        F.expr(
            f"least(count(*), greatest(ceil(sum(weight) / {slice_shingles}), {min_slices_expr})) AS slices"
        ),
        F.expr("count(*) > 1 AND bool_or(at_home) AS has_pairs"),
    )
    sliced = lookup_join(
        band_assignments, bands.filter("has_pairs"), ["leader", "band"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(variant), slices) AS slice",
        "explode(sequence(0L, slices - 1)) AS other",
    )
    return sliced.selectExpr(
        "variant",
        "at_home",
        "slice",
        "leader",
        "band",
        "least(slice, other) AS low",
        "greatest(slice, other) AS high",
    )


def _build_bitsets(
    offsets: np.ndarray, bit_indices: np.ndarray, width: int
) -> np.ndarray:
    """Pack each segment of `bit_indices` into a bitset of 64-bit words. Indices must be less than `width`."""
    mask = np.zeros((len(offsets) - 1, 64 * math.ceil(width / 64)), bool)
    mask[offsets_to_parent_indices(offsets), bit_indices] = True
    return np.packbits(mask, axis=1).view(np.uint64)


def _earlier_group_bitsets(tile: pa.Table) -> np.ndarray:
    """Return a bitset per tile member, marking the earlier groups it shares with another member."""
    leader_lists = tile["leaders"].combine_chunks()
    leaders, inverse, counts = np.unique(
        leader_lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_relevant = (leaders < tile["leader"][0].as_py()) & (counts > 1)
    offsets = lengths_to_offsets(is_relevant[inverse])[
        lengths_to_offsets(leader_lists.value_lengths().to_numpy())
    ]
    return _build_bitsets(
        offsets,
        np.cumsum(is_relevant)[inverse[is_relevant[inverse]]],
        is_relevant.sum() + 1,
    )


def _diff_from_majority(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each set as its sorted symmetric difference from the majority set, preserving pairwise differences."""
    n_sets = len(offsets) - 1
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_majority = 2 * counts > n_sets
    set_ids = offsets_to_parent_indices(offsets)
    majority = np.flatnonzero(is_majority)
    in_majority = is_majority[inverse]
    is_missing = np.ones((n_sets, len(majority)), bool)
    is_missing[
        set_ids[in_majority], (np.cumsum(is_majority) - 1)[inverse[in_majority]]
    ] = False
    rows, cols = np.nonzero(is_missing)
    keys = np.concatenate(
        [
            rows * len(distinct) + majority[cols],
            set_ids[~in_majority] * len(distinct) + inverse[~in_majority],
        ]
    )
    keys.sort()
    return distinct[keys % len(distinct)], np.searchsorted(
        keys, np.arange(n_sets + 1) * len(distinct)
    )


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, probe: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the intersection size of the sorted set at index `probe` with each set in `candidates`."""
    probe_values = values[offsets[probe] : offsets[probe + 1]]
    lengths = offsets[candidates + 1] - offsets[candidates]
    if not len(probe_values):
        return np.zeros(len(candidates), np.int64)
    candidate_values = values[concat_ranges(offsets[candidates], lengths)]
    is_common = (
        probe_values.take(np.searchsorted(probe_values, candidate_values), mode="clip")
        == candidate_values
    )
    return np.diff(lengths_to_offsets(is_common)[lengths_to_offsets(lengths)])


def _link_tile(tile: pa.Table, percent: int) -> pa.Table:
    """Return the linked document count and smallest reachable id for each member with links in this tile."""
    sizes, copies, in_own_band, slices = (
        tile[name].to_numpy() for name in ("n_shingles", "copies", "at_home", "slice")
    )
    shared, shared_offsets = unpack_binary(tile["shared"], "<i8")
    diffs, offsets = _diff_from_majority(shared, shared_offsets)
    n_unshared = sizes - np.diff(shared_offsets)
    n_diffs = np.diff(offsets)
    width = _BITS_PER_SHINGLE * int(n_diffs.max()) + 1
    bitmaps = _build_bitsets(offsets, diffs % width, width)
    earlier_groups = _earlier_group_bitsets(tile)

    def is_similar(
        probe: int, candidates: np.ndarray, shared_distance: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold for sets differing in all unshared shingles and `shared_distance` shared ones."""
        total_size = sizes[probe] + sizes[candidates]
        distance = n_unshared[probe] + n_unshared[candidates] + shared_distance
        return 100 * (total_size - distance) >= percent * (total_size + distance)

    def find_matches(probe: int, candidates: np.ndarray) -> np.ndarray:
        min_distance = np.bitwise_count(bitmaps[probe] ^ bitmaps[candidates]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[is_similar(probe, candidates, min_distance)]
        shared_distance = n_diffs[probe] + n_diffs[candidates]
        if (needs_exact_check := ~is_similar(probe, candidates, shared_distance)).any():
            shared_distance[needs_exact_check] -= 2 * _intersection_sizes(
                diffs, offsets, probe, candidates[needs_exact_check]
            )
        return candidates[is_similar(probe, candidates, shared_distance)]

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    high_rows = np.flatnonzero(slices == high)
    links = np.zeros(len(tile), np.int64)
    roots = tile["first_id"].to_numpy().copy()
    for probe in np.flatnonzero(slices == low):
        candidates = high_rows[high_rows > probe] if low == high else high_rows
        candidates = candidates[
            (in_own_band[probe] | in_own_band[candidates])
            & ~(earlier_groups[probe] & earlier_groups[candidates]).any(axis=1)
        ]
        if len(candidates) and len(candidates := find_matches(probe, candidates)):
            links[probe] += copies[candidates].sum()
            links[candidates] += copies[probe]
            roots_to_merge = np.append(roots[candidates], roots[probe])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    result = pa.table(
        {
            "variant": tile["variant"],
            "first_id": tile["first_id"],
            "root": roots,
            "links": links,
        }
    )
    return result.filter(links > 0)


def similarity_classes(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    block_bytes: int = counting.BLOCK_BYTES,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least `min_percent`.

    A shingle is `width` consecutive words, split on ASCII whitespace with A-Z lowercased; a shorter text is a
    single shingle. Shingles are identified by 64-bit hashes. Returns one row per input row: `doc_id`, `n_shingles`,
    `component_id` (the smallest id in the connected component) and `n_links` (the number of other rows it links to).

    Null or blank texts have no links. Rows with a null id have no links and a null component. Rows with the same
    id are compared individually and belong to one component. Long texts are not truncated, other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100.")
    with Workspace() as workspace:
        blocks = counting.store_blocks(docs, workspace.stage, block_bytes)
        counts = workspace.stage(
            counting.count_repeated_keys(
                blocks, lambda texts: _hash_shingles(texts, width)[0]
            )
        )
        sets = workspace.stage(
            counting.apply_per_block(
                blocks,
                counts,
                partial(_build_shingle_sets, width, min_percent),
                _SHINGLE_SETS_SCHEMA,
            )
        )
        workspace.release(blocks.table, counts)
        variants = workspace.stage(_deduplicate_sets(sets))
        candidates = workspace.stage(_find_candidates(variants))

        candidate_sets = candidates.join(
            variants.select("variant", "first_id", "copies", "shared"), "variant"
        )
        tiles = (
            _assign_tiles(candidates, min_percent, slice_shingles)
            .join(candidate_sets, "variant")
            .groupBy(*_TILE_KEYS)
        )
        schema = "variant bigint, first_id bigint, root bigint, links bigint"
        tile_links = workspace.stage(
            tiles.applyInArrow(lambda tile: _link_tile(tile, min_percent), schema)
        )

        overlap = F.octet_length("shared").cast("bigint") / 8
        n_copy_links = F.when(
            100 * overlap >= min_percent * (2 * F.col("n_shingles") - overlap),
            F.col("copies") - 1,
        )
        copy_links = variants.select(
            "variant",
            "digest",
            F.col("first_id").alias("root"),
            n_copy_links.alias("links"),
        )
        totals = copy_links.unionByName(tile_links, allowMissingColumns=True).groupBy(
            "variant"
        )
        totals = totals.agg(
            *map(
                F.expr,
                ("max(digest) AS digest", "min(root) AS root", "sum(links) AS n_links"),
            )
        )
        set_sizes = sets.select("doc_id", "n_shingles", "digest")
        doc_links = workspace.stage(
            lookup_join(
                set_sizes.filter("digest IS NOT NULL"), totals, ["digest"], "left"
            )
        )

        root_edges = doc_links.filter("n_links > 0").select("doc_id", "root")
        edges = root_edges.union(tile_links.select("first_id", "root")).toDF(
            "src", "dst"
        )
        all_docs = doc_links.unionByName(
            set_sizes.filter("digest IS NULL"), allowMissingColumns=True
        )
        classes = lookup_join(
            all_docs,
            connected_components(edges).toDF("doc_id", "component"),
            ["doc_id"],
            "left",
        )
        return stage(
            classes.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(component, doc_id) AS component_id",
                "coalesce(n_links, 0) AS n_links",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, with all its columns.

    If several rows share that id, keep the one whose text sorts first. All rows with a null id are kept.
    """
    representatives = similarity_classes(docs, width, min_percent).filter(
        "doc_id = component_id"
    )
    keyed = docs.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row")
    deduplicated = top_n_per_group(
        keyed.join(representatives, "doc_id", "left_semi"),
        ["doc_id"],
        ["row.text"],
        1,
        "rank",
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))

"""Cross-document substring deduplication using a compacted de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a
walk through the graph.

1. Count edges across the corpus and keep the repeated ones. Consecutive repeated edges in a document form a *run*.
2. Deduplicate identical runs into one *walk*, so any number of copies is added to the graph only once.
3. Mark a node as a *junction* unless all walks pass through it in the same way. Joining the junctions to the
   walks splits them into maximal nonbranching paths, or *unitigs*, in one step (Minkin et al., 2017).
4. All edges of a unitig occur together, so it has one *source*: its first occurrence in the corpus.
   Join every other occurrence to the source, and mark it as a duplicate if the words match.

Hashes only generate candidates. A word is removed only after its passage is verified against the source text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagemill.llm import counting
from wagemill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from wagemill.llm.words import split_words, hash_windows, hash_words, hash_word_windows
from wagemill.operators.joins import lookup_join
from wagemill.storage.scratch import Workspace, stage

WINDOW_WORDS = 13


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join the words in each offset range into a space-separated string."""
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, words), pa.scalar(" ", words.type)
    )


def _find_repeated_runs(
    blocks: counting.Blocks, width: int, workspace: Workspace
) -> DataFrame:
    """Find maximal runs of repeated edges, with their `words` and positions."""

    def find_runs(block: int, documents: pa.RecordBatch, counts: pa.Table) -> pa.Table:
        words = split_words(documents["text"])
        edges = hash_windows(hash_words(words), words.offsets, width)
        is_repeated = counting.lookup_counts(edges.keys, counts) > 0
        starts = edges.starts[is_repeated]
        rows = offsets_to_parent_indices(edges.offsets)[is_repeated]
        runs = run_offsets(starts + rows - np.arange(len(starts)))
        starts = starts[runs[:-1]]
        rows = rows[runs[:-1]]
        lengths = np.diff(runs) + width - 1
        return pa.table(
            {
                "block": np.full(len(rows), block),
                "row": rows,
                "doc_id": documents["doc_id"].take(rows),
                "start": starts - words.offsets[rows],
                "words": _join_words(
                    words.values.take(concat_ranges(starts, lengths)),
                    lengths_to_offsets(lengths),
                ),
            }
        )

    edge_counts = workspace.stage(
        counting.count_repeated_keys(
            blocks, lambda texts: hash_word_windows(texts, width).keys
        )
    )
    schema = "block bigint, row bigint, doc_id bigint, start bigint, words string"
    repeated_runs = counting.apply_per_block(
        blocks, edge_counts, find_runs, schema
    ).filter("doc_id IS NOT NULL")
    return workspace.stage(
        repeated_runs.selectExpr("*", "unhex(sha2(words, 256)) AS digest")
    )


def _build_walks(runs: DataFrame) -> DataFrame:
    """Deduplicate runs by digest, keeping the first occurrence and assigning it a walk id."""
    first_occurrences = runs.groupBy("digest").agg(
        F.expr("min(struct(doc_id, start, words)) AS first")
    )
    return first_occurrences.select(
        "digest", "first.*", F.monotonically_increasing_id().alias("walk")
    )


def _find_cut_points(walks: DataFrame, width: int) -> DataFrame:
    """Find the steps at which each walk crosses a junction. Walks that cross none are omitted."""
    visits = walks.selectExpr("walk", "split(words, ' ') AS words").selectExpr(
        "walk",
        f"""inline(transform(sequence(0, size(words) - {width - 1}), step -> named_struct(
            'step', step,
            'node', xxhash64(concat_ws(' ', slice(words, step + 1, {width - 1}))),
            'turn', if(step BETWEEN 1 AND size(words) - {width},
                       xxhash64(words[step - 1], words[step + {width - 1}]) | 1, 0))))""",
    )
    junctions = (
        visits.groupBy("node")
        .agg(F.expr("min(turn) < max(turn) AS branches"))
        .filter("branches")
    )
    crossings = lookup_join(
        visits.filter("turn <> 0").drop("turn"),
        junctions.select("node"),
        ["node"],
        "left_semi",
    )
    return crossings.groupBy("walk").agg(
        F.expr("sort_array(collect_list(step)) AS cuts")
    )


def _split_into_unitigs(
    walks: DataFrame, cut_points: DataFrame, width: int
) -> DataFrame:
    """Split each walk at its cut points. Each `unitig` is keyed by its first edge."""
    with_cuts = walks.join(cut_points, "walk", "left").withColumn(
        "words", F.split("words", " ")
    )
    bounds = (
        f"concat(array(0), coalesce(cuts, array()), array(size(words) - {width - 1}))"
    )
    unitigs = f"""transform(slice(bounds, 1, size(bounds) - 1), (step, i) -> named_struct(
        'step', step,
        'n_words', bounds[i + 1] - step + {width - 1},
        'unitig', concat_ws(' ', slice(words, step + 1, {width})),
        'rest', concat_ws(' ', slice(words, step + 1 + {width}, bounds[i + 1] - step - 1))))"""
    return with_cuts.withColumn("bounds", F.expr(bounds)).selectExpr(
        "digest", "doc_id", "start", f"inline({unitigs})"
    )


def _verify_unitig_sources(unitigs: DataFrame) -> DataFrame:
    """Collect, per walk, the `pieces` whose text matches their source, along with the source position."""
    source_expr = "min(struct(doc_id, start + step AS start, rest)) AS source"
    with_source = lookup_join(
        unitigs, unitigs.groupBy("unitig").agg(F.expr(source_expr)), ["unitig"], "left"
    )
    span = "struct(step, n_words, source.doc_id AS source_doc_id, source.start AS source_start)"
    return (
        with_source.filter("rest <=> source.rest")
        .groupBy("digest")
        .agg(F.expr(f"collect_list({span}) AS pieces"))
    )


def _find_repeats(blocks: counting.Blocks, width: int) -> DataFrame:
    """Find runs that duplicate text from an earlier document, with the duplicate spans in `pieces`."""
    with Workspace() as workspace:
        runs = _find_repeated_runs(blocks, width, workspace)
        walks = workspace.stage(_build_walks(runs))
        unitigs = workspace.stage(
            _split_into_unitigs(walks, _find_cut_points(walks, width), width)
        )
        with_sources = lookup_join(
            runs.drop("words"), _verify_unitig_sources(unitigs), ["digest"], "left"
        )
        repeats_expr = "filter(pieces, piece -> piece.source_doc_id < doc_id) AS pieces"
        return stage(
            with_sources.selectExpr(
                "block", "row", "doc_id", "start", repeats_expr
            ).filter("size(pieces) > 0")
        )


def find_repeated_spans(
    docs: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = counting.BLOCK_BYTES
) -> DataFrame:
    """Find the spans that `remove_repeats` removes, and the first occurrence of each.

    Returns each span's `doc_id`, `start`, `n_words`, `source_doc_id` and `source_start`.
    Positions are zero-based word offsets. Adjacent spans overlap by up to `width` - 1 words.
    """
    with Workspace() as workspace:
        repeats = _find_repeats(
            counting.store_blocks(docs, workspace.stage, block_bytes), width
        )
    return repeats.selectExpr("doc_id", "start", "inline(pieces)").selectExpr(
        "doc_id", "start + step AS start", "n_words", "source_doc_id", "source_start"
    )


def _remove_repeats_in_block(
    _: int, documents: pa.RecordBatch, repeats: pa.Table
) -> pa.Table:
    words = split_words(documents["text"])
    span_lists = repeats["pieces"].combine_chunks()
    spans = span_lists.flatten()
    run_starts = words.offsets[repeats["row"].to_numpy()] + repeats["start"].to_numpy()
    starts = (
        np.repeat(run_starts, span_lists.value_lengths().to_numpy())
        + spans.field("step").to_numpy()
    )
    ends = starts + spans.field("n_words").to_numpy()
    size = len(words.values) + 1
    keep_mask = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )[:-1]
        == 0
    )
    offsets = lengths_to_offsets(keep_mask)[words.offsets]
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(words.offsets - offsets),
            "text": _join_words(words.values.filter(keep_mask), offsets),
        }
    )


def remove_repeats(
    docs: DataFrame, width: int = WINDOW_WORDS, block_bytes: int = counting.BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a window of `width` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace without normalization, and windows are matched on the original input. Returns
    one row per input row: `doc_id`, `n_words`, `n_removed`, and the remaining words as space-separated `text`.

    Null text is treated as empty. Repeats within a document are preserved. Rows with the same id are not
    deduplicated against each other, and rows with a null id are excluded from matching. Long texts are not
    truncated, other columns are ignored, and empty input returns no rows.
    """
    blocks = counting.store_blocks(docs, stage, block_bytes)
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return counting.apply_per_block(
        blocks, _find_repeats(blocks, width), _remove_repeats_in_block, schema
    )

"""Vectorized word splitting and n-gram hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wagemill.llm.arrays import lengths_to_offsets, concat_ranges, raw_bytes

# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Flattened words of a batch of texts. The words of text i are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray


class Windows(NamedTuple):
    """Word n-grams that do not cross text boundaries: their hashes, start positions and per-text offsets."""

    keys: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def _drop_empty_words(word_lists: pa.ListArray) -> Words:
    values = word_lists.flatten()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    is_empty = pc.binary_length(values).to_numpy() == 0
    if not is_empty.any():
        return Words(values, offsets)
    return Words(
        values.filter(~is_empty),
        offsets - np.searchsorted(np.flatnonzero(is_empty), offsets),
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    return _drop_empty_words(pc.ascii_split_whitespace(texts))


def split_terms(texts: pa.Array) -> Words:
    """Split texts into dictionary-encoded lowercase alphanumeric terms. Each distinct word is split only once."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    parts = _drop_empty_words(
        pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+")
    )
    terms = parts.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    counts = np.diff(parts.offsets)[word_ids]
    ids = terms.indices.to_numpy()[concat_ranges(parts.offsets[word_ids], counts)]
    return Words(
        pa.DictionaryArray.from_arrays(ids, terms.dictionary),
        lengths_to_offsets(counts)[words.offsets],
    )


def lookup_term_ids(terms: Words, vocabulary: pa.Array) -> np.ndarray:
    """Return each term's index in `vocabulary`, or -1 for out-of-vocabulary terms."""
    term_ids = pc.index_in(terms.values.dictionary, vocabulary).fill_null(-1).to_numpy()
    return term_ids[terms.values.indices.to_numpy()]


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit hash of each word. A vectorized fast path reads words of up to 16 bytes as two integers."""
    data, offsets = raw_bytes(words.values)
    starts, lengths = offsets[:-1], np.diff(offsets)
    padded = data.tobytes() + bytes(16)
    uint64_view = np.ndarray(len(data) + 9, "<u8", padded, strides=1)
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = _mix_bits(hashes + lengths.view(np.uint64) * _GOLDEN)
    over_8_bytes = np.flatnonzero(lengths > 8)
    tails = (
        uint64_view[starts[over_8_bytes] + 8]
        & _LOW_BYTE_MASKS[np.minimum(lengths[over_8_bytes] - 8, 8)]
    )
    hashes[over_8_bytes] = _mix_bits(hashes[over_8_bytes] ^ tails)
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    spans = zip(offsets[over_16_bytes].tolist(), offsets[over_16_bytes + 1].tolist())
    hashes[over_16_bytes] = np.fromiter(
        (xxhash.xxh3_64_intdigest(padded[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def hash_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> Windows:
    """Hash every window of `width` consecutive words within each text, given word hashes and per-text offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    keys = np.full(max(len(hashes) - width + 1, 0), width, np.uint64)
    for step in range(width):
        keys *= _GOLDEN
        keys += hashes[step : step + len(keys)]
    return Windows(
        _mix_bits(keys[starts]).view(np.int64), starts, lengths_to_offsets(counts)
    )


def hash_word_windows(texts: pa.Array, width: int) -> Windows:
    """Split texts into words and hash every window of `width` consecutive words."""
    words = split_words(texts)
    return hash_windows(hash_words(words), words.offsets, width)

"""Utilities shared by both encoders: byte-level BPE tokenizer loading and a per-word encoding cache."""

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wagemill.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    raw_bytes,
    unpack_binary,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are packed into binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = "<u4"

_MAX_CACHED_WORDS = 500_000
_WORDS_PER_TEXT = _TEXTS_PER_CALL = 64


def read_tokenizer(path: str | os.PathLike | None = None) -> str:
    """Read and validate a byte-level BPE tokenizer's JSON, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    The file is read once on the driver and serialized with the tasks. Settings that would make a
    word's token ids depend on anything but the word itself raise a ValueError.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in config["added_tokens"]:
        unsupported += [
            token["single_word"],
            token["lstrip"],
            token["rstrip"],
            re.search(r"[ \n,.]", token["content"]),
        ]
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or any(unsupported)
        or set(ByteLevel.alphabet()) - set(model["vocab"])
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return tokenizer_json


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where splitting UTF-8 text is guaranteed not to change its token ids.

    A split is safe before a space or newline that follows a visible ASCII character or a two-byte
    character from U+00C0 up, and before a comma or period that follows an ASCII letter.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((after == ord(",")) | (after == ord(".")))
    return is_boundary


class WordCache:
    """Batch text encoder that caches packed token ids per word and passes only cache misses to `encode_words`."""

    def __init__(self, encode_words: Callable[[pa.Array], Iterable[bytes]]):
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        data, offsets = raw_bytes(texts)
        is_boundary = _is_word_boundary(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary(data, boundaries).view(pa.string()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > _MAX_CACHED_WORDS:
            self._known.clear()
        encoded = list(map(self._known.get, distinct_words))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            misses,
            self._encode_words(words.dictionary.take(np.array(misses, int))),
            strict=True,
        ):
            encoded[i] = self._known[distinct_words[i]] = ids
        ids, word_offsets = unpack_binary(
            pa.array(encoded, pa.large_binary()).take(words.indices), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]


def build_library_encoder(tokenizer_json: str) -> WordCache:
    """Build an encoder backed by the tokenizers library, without added special tokens, truncation or padding."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    added_lengths = {
        id_: len(token.content.encode())
        for id_, token in tokenizer.get_added_tokens_decoder().items()
    }
    byte_lengths = np.zeros(max([*vocab.values(), *added_lengths]) + 1, int)
    byte_lengths[[*vocab.values(), *added_lengths]] = [
        *map(len, vocab),
        *added_lengths.values(),
    ]

    def encode_words(words: pa.Array) -> Iterable[bytes]:
        """Encode concatenated words to amortize per-text overhead, then split the ids by each word's byte length."""
        data, offsets = raw_bytes(words)
        split_mask = ~_is_word_boundary(data)[offsets]
        split_mask[::_WORDS_PER_TEXT] = True
        texts = pack_binary(data, offsets[split_mask]).view(pa.string()).to_pylist()
        batches = map(
            partial(tokenizer.encode_batch_fast, add_special_tokens=False),
            batched(texts, _TEXTS_PER_CALL),
        )
        ids = np.array(
            [
                id_
                for encodings in batches
                for encoding in encodings
                for id_ in encoding.ids
            ],
            ID_TYPE,
        )
        return pack_binary(
            ids, np.searchsorted(lengths_to_offsets(byte_lengths[ids]), offsets)
        ).to_numpy(zero_copy_only=False)

    return WordCache(encode_words)

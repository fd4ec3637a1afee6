"""Backtracking byte-pair encoding (van Antwerpen and Neubeck, 2024) and offset-table decoding.

A token sequence matches standard BPE output if and only if every adjacent pair is compatible, meaning that
encoding their concatenation yields the same two tokens. The encoder therefore never applies merges. It takes the
longest Aho-Corasick match at the current position, tries shorter tokens until one is compatible with the
previous token, and backtracks if none is. Each position is abandoned at most once, so it runs in linear time.

The automaton and lookup tables depend only on the vocabulary. They are built once per job and serialized with the tasks.
"""

import json
import math
import re
from array import array
from collections.abc import Iterator
from os import PathLike

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from wagemill.llm.arrays import pack_binary, raw_bytes, slice_batches, unpack_binary
from wagemill.llm.documents import select_id_and_text
from wagemill.llm.tokenizing import ID_TYPE, WordCache, read_tokenizer

# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
)

# Fast path: most words match this pattern, and the pre-tokenizer never splits them.
_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

_MAX_CACHED_PAIRS = 500_000


class BacktrackingEncoder:
    """BPE encoder that produces the same token IDs as the `tokenizers` library for a given tokenizer definition."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        vocab = config["model"]["vocab"]
        self._size = max(vocab.values()) + 1
        self._length, self._rank, self._halves = (
            [0] * self._size,
            [-1] * self._size,
            [None] * self._size,
        )
        self._merge_ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        reachable = {symbol: vocab[symbol] for symbol in _ALPHABET}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            # A merge is unreachable if earlier merges prevent its two input tokens from forming.
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(vocab[left], vocab[right])
            ):
                token = reachable[left + right] = vocab[left + right]
                self._rank[token], self._halves[token] = rank, (
                    vocab[left],
                    vocab[right],
                )
                self._merge_ranks[vocab[left] * self._size + vocab[right]] = rank

        self._automaton, self._shorter = (
            ahocorasick.Automaton(ahocorasick.STORE_INTS),
            [None] * self._size,
        )
        for token_text, token in reachable.items():
            self._automaton.add_word(token_text, token)
            prefixes = (token_text[:end] for end in range(len(token_text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), None
            )
            self._length[token] = len(token_text)
        self._automaton.make_automaton()

        self._splitter = ByteLevel(add_prefix_space=False)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the two tokens' boundary takes priority, by undoing their merges in reverse."""
        rank_limit = math.inf
        while (
            self._merge_ranks.get(left * self._size + right, rank_limit) >= rank_limit
        ):
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._halves[left][1]
            elif self._rank[right] >= 0:
                # Equal-rank merges apply left to right, so a merge across the boundary wins a tie with this one.
                rank_limit = self._rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def _encode_piece(self, piece: str) -> list[int]:
        lengths = self._length
        pair_cache = self._compatible
        longest_match = {
            last + 1 - lengths[token]: token
            for last, token in self._automaton.iter(piece)
        }
        tokens, dead_ends, pos, token = [], set(), 0, longest_match[0]
        while True:
            if token is None:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= lengths[token]
            end = pos + lengths[token]
            is_valid = end not in dead_ends
            if is_valid and tokens:
                pair_key = tokens[-1] * self._size + token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if not is_valid:
                token = self._shorter[token]
                continue
            tokens.append(token)
            if end == len(piece):
                return tokens
            pos, token = end, longest_match[end]

    def encode(self, text: str) -> list[int]:
        """Encode text as token IDs. Added tokens found in the text map directly to their IDs."""
        if len(self._compatible) > _MAX_CACHED_PAIRS:
            self._compatible.clear()
        if _LATIN_WORD.fullmatch(text) and not self._added_pattern.search(text):
            return self._encode_piece(
                text.encode().decode("latin-1").translate(_ALPHABET)
            )
        ids = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for piece, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._encode_piece(piece)
        return ids

    def encode_packed(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token IDs of each text as packed bytes."""
        return (
            array("I", self.encode(text)).tobytes()
            for text in texts.to_numpy(zero_copy_only=False)
        )


class OffsetDecoder:
    """Decoder that stores token bytes in a contiguous buffer with an offset table, so decoding is a single gather."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        byte_map = {ord(symbol): byte for byte, symbol in enumerate(_ALPHABET)}
        tokens = {
            id_: token.translate(byte_map).encode("latin-1")
            for token, id_ in config["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._table = pa.array(
            [tokens.get(id_, b"") for id_ in range(max(tokens) + 2)], pa.large_binary()
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token IDs. Unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        data, byte_offsets = raw_bytes(
            self._table.take(np.minimum(ids, len(self._table) - 1))
        )
        texts = pack_binary(data, byte_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def encode(
    docs: DataFrame, tokenizer: str | PathLike | None = None, round_trip: bool = False
) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens` and `ids` (packed little-endian uint32).

    `tokenizer` is a path passed to `read_tokenizer`. If `round_trip` is set, the same task also decodes the IDs into
    a `decoded` column. Rows are processed independently of their `doc_id`, with no shuffle. Null text is treated
    as empty. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    tokenizer_json = read_tokenizer(tokenizer)
    encoder = BacktrackingEncoder(tokenizer_json)
    decoder = OffsetDecoder(tokenizer_json) if round_trip else None

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(encoder.encode_packed)
        for batch in slice_batches(batches):
            ids, offsets = cache.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": pack_binary(ids, offsets),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": decoder.decode(ids, offsets)} if round_trip else {})
            )

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode(tokens: DataFrame, tokenizer: str | PathLike | None = None) -> DataFrame:
    """Decode the `ids` column produced by `encode`, returning `doc_id` and `text`. Null `ids` decode to empty text."""
    decoder = OffsetDecoder(read_tokenizer(tokenizer))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": decoder.decode(*unpack_binary(batch["ids"], ID_TYPE)),
                }
            )

    encoded_docs = tokens.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS ids"
    )
    return encoded_docs.mapInArrow(decode_batches, "doc_id bigint, text string")

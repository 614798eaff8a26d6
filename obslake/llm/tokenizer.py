"""Tokenize text inside Spark tasks, encoding each distinct pre-token once.

A byte-level BPE tokenizer first splits text into pre-tokens, roughly words with their leading space, and then
encodes each independently. Most pre-tokens repeat, so vectorized splitting and deduplication produce the same token
ids as the `tokenizers` library at a fraction of the cost.
"""

from __future__ import annotations

import json
import os
from array import array
from dataclasses import dataclass
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from obslake.llm.batches import flatten_binary_array, build_binary_array

DEFAULT_FILE = "byte_bpe_50k.json"
ID_BYTES = 4
MAX_FILE_BYTES = 128 * 2**20

# Per-worker cache limits in bytes: maximum pre-token length and total cache size.
_CACHE_KEY_BYTES, _CACHE_BYTES = 64, 20 * 2**20
_ENCODED_SCHEMA = pa.schema({"pre_token": pa.large_binary(), "ids": pa.large_binary()})

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Contraction suffixes that a byte-level tokenizer keeps attached to the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# A byte-level vocabulary maps non-printable bytes to consecutive code points starting at U+0100.
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + i for i, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Broadcast the contents of a `tokenizers` JSON file. Defaults to `DEFAULT_FILE` in `$TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    if file.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer that is broadcast.")
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, whose cache persists across tasks."""
    return Encoder(definition)


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens: text `i` consists of the `distinct` values at `indices[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray


class Encoder:
    """A caching encoder that matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    If a text contains a special token, or the tokenizer is not plain byte-level BPE, the whole text is treated as
    a single pre-token and encoding falls back to the library.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer_config = config["pre_tokenizer"] or {}
        self._is_byte_level = (
            config["normalizer"] is None
            and pre_tokenizer_config.get("type") == "ByteLevel"
            and pre_tokenizer_config.get("use_regex", True)
            and not pre_tokenizer_config["add_prefix_space"]
        )
        self._specials = [token["content"].encode() for token in config["added_tokens"]]
        self._class_of = cache(self._ask_class)
        self._remembered = pa.record_batch([[], []], schema=_ENCODED_SCHEMA)

    def split(self, texts: pa.Array) -> PreTokens:
        """Split UTF-8 `texts` into pre-tokens."""
        data, offsets = flatten_binary_array(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[offsets] = True
        if self._is_byte_level and len(data):
            is_start = self._pre_token_starts(data, is_start)
            for special_token in self._specials:
                for row in np.flatnonzero(
                    pc.match_substring_regex(texts, b"\\Q" + special_token + b"\\E")
                ):
                    is_start[offsets[row] + 1 : offsets[row + 1]] = False
        split_offsets = np.flatnonzero(is_start)
        dict_array = build_binary_array(data, split_offsets).dictionary_encode()
        return PreTokens(
            dict_array.dictionary,
            dict_array.indices.to_numpy(),
            np.searchsorted(split_offsets, offsets),
        )

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as little-endian uint32 token ids, using the worker's cache where possible.

        The LRU cache is a pair of Arrow columns, most recent first. Python objects would take several times the memory.
        """
        requested = pre_tokens.cast(pa.large_binary())
        is_requested = pc.is_in(self._remembered["pre_token"], requested)
        hits = self._remembered.filter(is_requested)
        misses = requested.filter(pc.invert(pc.is_in(requested, hits["pre_token"])))
        token_ids = [
            self._encode(pre_token)
            for pre_token in misses.to_numpy(zero_copy_only=False)
        ]
        encoded = pa.concat_batches(
            [hits, pa.record_batch([misses, token_ids], schema=_ENCODED_SCHEMA)]
        )
        self._remembered = self._remembered.filter(pc.invert(is_requested))
        self._remember(
            encoded.filter(
                pc.less_equal(pc.binary_length(encoded["pre_token"]), _CACHE_KEY_BYTES)
            )
        )
        return encoded["ids"].take(pc.index_in(requested, encoded["pre_token"]))

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text as little-endian uint32 token ids."""
        pre_tokens = self.split(texts)
        data, offsets = flatten_binary_array(
            self.encode_pre_tokens(pre_tokens.distinct).take(pre_tokens.indices)
        )
        return build_binary_array(data, offsets[pre_tokens.bounds])

    def _remember(self, recent_entries: pa.RecordBatch) -> None:
        cache_table = pa.Table.from_batches([recent_entries, self._remembered])
        while cache_table.nbytes > _CACHE_BYTES:
            cache_table = cache_table.slice(
                0, cache_table.num_rows * _CACHE_BYTES // cache_table.nbytes
            )
        self._remembered = pa.record_batch(
            [column.combine_chunks() for column in cache_table.columns],
            schema=_ENCODED_SCHEMA,
        )

    def _encode(self, pre_token: bytes) -> bytes:
        if self._is_byte_level and not any(
            special_token in pre_token for special_token in self._specials
        ):
            tokens = self._tokenizer.model.tokenize(
                pre_token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            return array("I", [token.id for token in tokens]).tobytes()
        return array(
            "I",
            self._tokenizer.encode(pre_token.decode(), add_special_tokens=False).ids,
        ).tobytes()

    def _pre_token_starts(
        self, data: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pre-token starts: the first byte of each character class run, including any leading space."""
        classes = self._classes(data)
        is_start = is_text_start.copy()
        is_start[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of each whitespace run, and attach it to the next pre-token if it is a plain space.
        is_space = classes == _SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1]
        )
        is_start[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
        while (is_continuation_byte := data[last_spaces] >> 6 == 0b10).any():
            last_spaces -= is_continuation_byte
        is_start[last_spaces] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        ascii_classes = bytes(map(self._class_of, range(128))).ljust(256)
        classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        distinct, inverse = np.unique(code_points, return_inverse=True)
        byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        classes[non_ascii_indices] = np.repeat(
            np.fromiter(map(self._class_of, distinct.tolist()), np.uint8)[inverse],
            byte_lengths,
        )
        return classes

    def _ask_class(self, code_point: int) -> int:
        """Classify a code point by probing the library's pre-tokenizer, whose Unicode tables may differ from Python's."""
        for char_class, probe_char in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if (
                len(
                    self._tokenizer.pre_tokenizer.pre_tokenize_str(
                        probe_char + chr(code_point)
                    )
                )
                == 1
            ):
                return char_class
        return _SPACE

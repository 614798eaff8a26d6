"""Compute exact token counts with a two-tier map-side lookup.

The first tier is a broadcast hash table of token counts for the corpus's most frequent pre-tokens. Misses fall back
to each worker's caching encoder. Neither building the table nor counting requires a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.batches import (
    Batches,
    flatten_binary_array,
    slice_batches,
    map_batches,
)
from obslake.llm.columns import to_valid_utf8
from obslake.llm.tokenizer import ID_BYTES, broadcast_tokenizer, worker_encoder
from obslake.session import materialize

# A key is a pre-token's zero-padded bytes followed by a length byte. Longer pre-tokens fall back to the second tier.
_KEY_BYTES = 24
# The first three primes of XXH64, one for each 64-bit word of a key.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_SUMMARY_SCHEMA = "pre_token binary, occurrences long"
_SUMMARIES_PER_MERGE = 64


class TokenCountTable:
    """An open-addressing hash table mapping short pre-tokens to token counts, using about 40 bytes per entry.

    Full keys are stored, so hash collisions never cause false hits.
    """

    def __init__(self, pre_tokens: pa.Array, token_counts: np.ndarray) -> None:
        # Entry 0 is the sentinel for an empty slot.
        self._keys = np.vstack(
            [np.zeros((1, len(_HASH_MULTIPLIERS)), np.uint64), _encode_keys(pre_tokens)]
        )
        self._lengths = np.append(0, token_counts).astype(np.uint8)
        self._bits = (2 * len(token_counts) + 1).bit_length()
        self._slots = np.zeros(2**self._bits, np.int32)
        entries = np.arange(1, len(self._keys))
        slots = self._home_slots(self._keys[1:])
        while len(entries):
            is_empty = self._slots[slots] == 0
            self._slots[slots[is_empty]] = entries[is_empty]
            has_collision = self._slots[slots] != entries
            entries = entries[has_collision]
            slots = (slots[has_collision] + 1) % len(self._slots)

    def __len__(self) -> int:
        return len(self._lengths) - 1

    def look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count for each pre-token, or 0 if it is not in the table."""
        keys = _encode_keys(pre_tokens)
        token_counts = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            entries = self._slots[slots]
            is_resolved = (entries == 0) | (self._keys[entries] == keys[pending]).all(
                axis=1
            )
            token_counts[pending[is_resolved]] = self._lengths[entries[is_resolved]]
            pending = pending[~is_resolved]
            slots = (slots[~is_resolved] + 1) % len(self._slots)
        return token_counts

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys @ _HASH_MULTIPLIERS >> np.uint64(64 - self._bits)).astype(np.int64)


def count_tokens(
    documents: DataFrame,
    tokenizer: str | None = None,
    table: TokenCountTable | None = None,
) -> DataFrame:
    """Return `doc_id` and the full text's `n_bytes` (UTF-8) and `n_tokens` for each row of `documents`.

    `tokenizer` is the path to a `tokenizers` JSON file. Counts match the library's with no special tokens added, and
    do not depend on `table`. To save a scan, pass a table built by `build_token_count_table` with the same tokenizer.

    Both counts are 0 for null or empty text. Rows are processed independently, so duplicate rows and null ids are
    preserved. Other columns are ignored.
    """
    if table is None:
        table = build_token_count_table(documents, tokenizer)
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)
    table_broadcast = documents.sparkSession.sparkContext.broadcast(table)

    def count_document_tokens(batches: Batches) -> Batches:
        encoder = worker_encoder(tokenizer_broadcast.value)
        for batch in slice_batches(batches):
            pre_tokens = encoder.split(batch["text"])
            token_counts = table_broadcast.value.look_up(pre_tokens.distinct)
            misses = np.flatnonzero(token_counts == 0)
            token_counts[misses] = _count_tokens(
                encoder.encode_pre_tokens(pre_tokens.distinct.take(misses))
            )
            prefix_sums = np.append(0, np.cumsum(token_counts[pre_tokens.indices]))
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = np.diff(prefix_sums[pre_tokens.bounds])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    return map_batches(
        texts, count_document_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def build_token_count_table(
    documents: DataFrame, tokenizer: str | None = None, entries: int = 100_000
) -> TokenCountTable:
    """Build a token count lookup table for at most `entries` pre-tokens that are frequent across `documents`.

    Each task keeps a frequency summary of that many pre-tokens. The summaries are tree-reduced through the shared
    directory, which bounds the number of summaries that any task reads.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def count_occurrences(batches: Batches) -> Batches:
        encoder = worker_encoder(tokenizer_broadcast.value)
        for batch in slice_batches(batches):
            pre_tokens = encoder.split(batch["text"])
            counts = {
                "pre_token": pre_tokens.distinct.cast(batch["text"].type),
                "occurrences": np.bincount(pre_tokens.indices),
            }
            yield pa.record_batch(counts).filter(
                pc.less(pc.binary_length(pre_tokens.distinct), _KEY_BYTES)
            )

    def compute_token_counts(batches: Batches) -> Batches:
        encoder = worker_encoder(tokenizer_broadcast.value)
        for batch in batches:
            token_counts = _count_tokens(encoder.encode_pre_tokens(batch["pre_token"]))
            yield pa.record_batch(
                {"pre_token": batch["pre_token"], "length": token_counts}
            )

    texts = documents.select(to_valid_utf8("text").alias("text"))
    summaries = map_batches(
        texts,
        lambda batches: _find_heavy_hitters(count_occurrences(batches), entries),
        _SUMMARY_SCHEMA,
    )
    while (n_rows := (summaries := materialize(summaries)).count()) > entries:
        coalesced = summaries.coalesce(
            math.ceil(n_rows / entries / _SUMMARIES_PER_MERGE)
        )
        summaries = map_batches(
            coalesced,
            lambda batches: _find_heavy_hitters(batches, entries),
            _SUMMARY_SCHEMA,
        )
    heavy_hitters = map_batches(
        summaries, compute_token_counts, "pre_token binary, length long"
    ).toArrow()
    return TokenCountTable(
        heavy_hitters["pre_token"].combine_chunks(), heavy_hitters["length"].to_numpy()
    )


def _find_heavy_hitters(
    count_batches: Iterable[pa.RecordBatch], entries: int
) -> Iterator[pa.RecordBatch]:
    """Sum counts by pre-token, pruning to the top `entries` whenever the buffer grows to several times that size."""

    def aggregate_top_k(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches).group_by(
            "pre_token", use_threads=False
        )
        totals = grouped.aggregate([("occurrences", "sum")]).rename_columns(
            {"occurrences_sum": "occurrences"}
        )
        return totals.take(
            np.argsort(-totals["occurrences"].to_numpy())[:entries]
        ).to_batches()

    buffer: list[pa.RecordBatch] = []
    for batch in count_batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > 8 * entries:
            buffer = aggregate_top_k(buffer)
    if buffer:
        yield from aggregate_top_k(buffer)


def _count_tokens(token_ids: pa.Array) -> np.ndarray:
    return pc.binary_length(token_ids).to_numpy() // ID_BYTES


def _encode_keys(pre_tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary_array(pre_tokens)
    byte_lengths = np.diff(offsets).clip(max=_KEY_BYTES).astype(np.uint8)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES
    )
    keys = windows[offsets[:-1]] * (
        np.arange(_KEY_BYTES, dtype=np.uint8) < byte_lengths[:, None]
    )
    keys[:, -1] = byte_lengths
    return keys.view(np.uint64)

"""Pack tokenised documents into fixed-length training sequences, splitting only documents that exceed that length.

`split_into_pieces` tokenises and splits documents, `pack_pieces` assigns each piece a sequence and offset, and
`assemble_sequences` concatenates the pieces. Token ids are stored as binary little-endian uint32 values, which can be
read with `numpy.frombuffer(ids, "<u4")`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.batches import (
    Batches,
    flatten_binary_array,
    build_binary_array,
    slice_batches,
    map_batches,
    positions_in_groups,
    sending_slices,
)
from obslake.llm.columns import to_valid_utf8
from obslake.llm.packing_plan import PlacementRun, plan_packing
from obslake.llm.prefix_sums import with_prefix_sum
from obslake.llm.tokenizer import ID_BYTES, broadcast_tokenizer, worker_encoder
from obslake.session import materialize

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2


def split_into_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenise documents, append EOS and split into pieces: `doc_id`, zero-based `piece`, `start`, `length`, `ids`.

    A document longer than `capacity` tokens is split so that every piece after the first is full. Null or empty
    text produces one piece containing only `eos_token_id`. Duplicate rows produce duplicate pieces, null document
    ids are preserved, and other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer)

    def tokenise_and_split(batches: Batches) -> Batches:
        encoder = worker_encoder(tokenizer_broadcast.value)
        eos_bytes, separator = pa.array(
            [eos_token_id.to_bytes(ID_BYTES, "little"), b""], pa.large_binary()
        )
        for batch in slice_batches(batches):
            ids_with_eos = pc.binary_join_element_wise(
                encoder.encode_texts(batch["text"]), eos_bytes, separator
            )
            data, byte_offsets = flatten_binary_array(ids_with_eos)
            token_counts = np.diff(byte_offsets) // ID_BYTES
            piece_counts = -(-token_counts // capacity)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_indices = positions_in_groups(piece_counts)
            end_offsets = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = end_offsets.clip(max=capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": end_offsets - lengths,
                    "length": lengths,
                    "ids": build_binary_array(
                        data, np.append(0, np.cumsum(lengths)) * ID_BYTES
                    ).cast(batch["text"].type),
                }
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8("text").alias("text")
    )
    return map_batches(
        texts_df,
        tokenise_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    n_groups: int = 512,
    small_share: float = 1 / 16,
    keys: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Bin-pack `pieces` into sequences, adding a `sequence_id` and an `offset` within that sequence to each row.

    Only the `length` histogram, at most `capacity` counts, is collected to the driver. `plan_packing` solves it by
    linear grouping with `n_groups` and `small_share`; rounding costs at most one sequence per `n_groups` large pieces.
    The plan, whose size is also bounded by the capacity, is broadcast, and each piece is assigned by its rank
    among pieces of the same length. Full pieces are never shuffled.

    Pieces of equal length are ranked by a hash of `keys`, and duplicate rows are placed separately. Sequence ids
    are not consecutive. Existing `sequence_id` and `offset` columns are replaced; other columns are preserved.
    Raises ValueError if a length is null or outside the range 1 to `capacity`.
    """
    # Materialize the row number so that it breaks ties between duplicate rows consistently across task retries.
    numbered_df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.col("length").cast("long"),
        F.xxhash64(*keys).alias("key"),
        F.monotonically_increasing_id().alias("number"),
    )
    with sending_slices(pieces.sparkSession):
        materialized_df = materialize(numbered_df)
    length = F.col("length")
    histogram = dict(
        materialized_df.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length that is not from 1 to {capacity}."
        )
    histogram.pop(capacity, None)
    plan = np.array(
        plan_packing(histogram, capacity, n_groups, small_share), np.int64
    ).reshape(-1, len(PlacementRun._fields))
    runs_df = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(PlacementRun._fields, plan.T, strict=True)))
    )

    rank_in_run = F.col("before") - F.col("first_rank")
    partial_pieces_df = (
        with_prefix_sum(
            materialized_df.filter(length < capacity),
            "length",
            "key",
            F.lit(1),
            ties=["number"],
        )
        .join(F.broadcast(runs_df), "length")
        .filter((rank_in_run >= 0) & (F.col("before") < F.col("end_rank")))
        .select(
            "row.*",
            (
                F.col("first_sequence")
                + F.call_function("div", rank_in_run, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset") + rank_in_run % F.col("per_sequence") * length
            ).alias("offset"),
        )
    )
    first_unused_id = sum(histogram.values())
    full_pieces_df = materialized_df.filter(length == capacity).select(
        "row.*", F.col("number") + first_unused_id, F.lit(0).cast("long")
    )
    return partial_pieces_df.union(full_pieces_df)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence: `sequence_id`, `length`, `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences_df = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )

"""Near-duplicate detection by SimHash (Charikar, 2002): documents whose fingerprints differ in few bits are linked.

Exact duplicates share a fingerprint and are searched for once. Only ids and fingerprints are shuffled to find groups.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from obslake.llm.batches import Batches, slice_batches, map_batches
from obslake.llm.columns import to_valid_utf8
from obslake.llm.hamming_links import link_fingerprints
from obslake.llm.tables import MAX_BROADCAST_BYTES
from obslake.operators.components import with_component
from obslake.operators.lookup import left_lookup, salted_lookup
from obslake.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_VOTE_BATCH_SIZE = 2**16 - 1


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's shingles.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle counts.
    Text shorter than a shingle is treated as one shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, hexadecimal `fingerprint` and group `component_id` for each row of `documents`.

    A group is a connected component of links within Hamming distance `max_distance`. Its id is its smallest `doc_id`.

    Null and blank texts have fingerprint zero, which is linked like any other. Duplicate rows are all returned.
    Sharing an id does not link rows. Null ids sort last, so `component_id` is null only if every id in the group
    is null. Other columns are ignored.
    """
    return _assign_duplicate_groups(documents, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each `find_near_duplicates` group, preserving all columns.

    Ties on id are broken by row contents, and exact duplicates are reduced to one row.
    """
    is_canonical = (F.col("identity") == F.col("first.identity")).alias("stays")
    key_counts_df = (
        _assign_duplicate_groups(documents, shingle_words, max_distance)
        .groupBy("identity", is_canonical)
        .count()
    )
    duplicates_df = materialize(
        key_counts_df.filter(~F.col("stays") | (F.col("count") > 1)).drop("count")
    )

    keyed_df = documents.select(F.struct("*").alias("row"), _build_row_key())
    flagged_df = left_lookup(
        keyed_df, duplicates_df, "identity", max_broadcast_bytes=MAX_BROADCAST_BYTES
    )
    result_df = flagged_df.filter(F.isnull("stays")).select("row")
    if not duplicates_df.filter("stays").isEmpty():
        deduplicated_df = (
            flagged_df.filter("stays")
            .groupBy("identity")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        result_df = result_df.union(deduplicated_df.select("row"))
    return result_df.select("row.*")


def _build_row_key() -> Column:
    """Build a key from `doc_id` and a hash of the text, to distinguish rows with null or duplicate ids."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text"))
    ).alias("identity")


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `identity` and `fingerprint`, and its group's canonical id and key as `first`."""

    def add_fingerprints(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            fingerprints = [
                compute_fingerprint(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        _build_row_key(),
        to_valid_utf8("text").alias("text"),
    )
    fingerprints_df = materialize(
        map_batches(
            texts_df, add_fingerprints, "doc_id long, identity string, fingerprint long"
        )
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnumbered"), "doc_id", "identity")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components_df = materialize(
        with_component(
            distinct_df, "fingerprint", link_fingerprints(distinct_df, max_distance)
        )
    )
    canonical_df = components_df.groupBy("component").agg(F.min("first").alias("first"))
    lookup_df = salted_lookup(
        components_df.drop("first"), canonical_df, ["component"], ["fingerprint"]
    ).drop("component")
    return salted_lookup(fingerprints_df, lookup_df, ["fingerprint"], ["identity"])

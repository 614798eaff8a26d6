"""Vector quantisation and bounded neighbour lists, shared by graph construction and graph search.

Each row has a `node`, its quantised vector `code`, and its neighbour list `near`, sorted nearest first. An entry is
`fresh` until its own neighbours have been explored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obslake.llm.batches import (
    Batches,
    flatten_binary_array,
    build_binary_array,
    slice_batches,
    map_batches,
    positions_in_groups,
)
from obslake.session import materialize

CANDIDATE_SCHEMA = (
    "node long, near array<struct<id: long, score: float, fresh: boolean>>"
)


class NeighbourEntries(NamedTuple):
    """Neighbour list entries as parallel arrays. `owners` holds the zero-based index of each entry's list."""

    owners: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    fresh: np.ndarray


def encode(vectors: np.ndarray) -> pa.Array:
    """Quantise each vector to int8, preserving its direction but not its magnitude."""
    codes = np.rint(vectors / np.abs(vectors).max(axis=1, keepdims=True) * 127).astype(
        np.int8
    )
    return build_binary_array(
        codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
    ).cast(pa.binary())


def decode(codes: pa.Array, dimensions: int) -> np.ndarray:
    """Decode a binary array into unit vectors. Each value may contain several concatenated codes."""
    vectors = (
        flatten_binary_array(codes)[0]
        .view(np.int8)
        .reshape(-1, dimensions)
        .astype(np.float32)
    )
    vectors /= np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors


def build_candidate_batch(
    nodes: np.ndarray, ids: np.ndarray, scores: np.ndarray, width: int
) -> pa.RecordBatch:
    """Build a batch of candidate neighbours, pruned to the top `width` per node before the shuffle."""
    unique_nodes, list_indices = np.unique(nodes, return_inverse=True)
    neighbours = _select_top_entries(
        unique_nodes,
        NeighbourEntries(list_indices, ids, scores, np.ones(len(ids), bool)),
        width,
    )
    return pa.record_batch({"node": unique_nodes, "near": neighbours})


def merge_candidates(
    lists_df: DataFrame, candidates_df: DataFrame, width: int
) -> tuple[DataFrame, int]:
    """Merge candidates into the lists, returning the top `width` entries per node and the number of new entries.

    Only new entries are marked fresh. The result is materialized, so it survives executor loss and has no lineage,
    and it replaces `lists_df` in the shared directory.
    """

    def merge(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            columns = (
                column.to_numpy(zero_copy_only=False)
                for column in pc.list_flatten(batch["near"]).flatten()
            )
            entries = NeighbourEntries(
                pc.list_parent_indices(batch["near"]).to_numpy(), *columns
            )
            yield batch.set_column(
                1, "near", _select_top_entries(batch["node"].to_numpy(), entries, width)
            )

    visited_df = lists_df.withColumn(
        "near",
        F.transform("near", lambda entry: entry.withField("fresh", F.lit(False))),
    )
    grouped_df = (
        visited_df.unionByName(candidates_df, allowMissingColumns=True)
        .repartition("node")
        .groupBy("node")
        .agg(
            F.flatten(F.collect_list("near")).alias("near"),
            F.first("code", ignorenulls=True).alias("code"),
        )
    )
    merged_df = materialize(
        map_batches(grouped_df, merge, f"{CANDIDATE_SCHEMA}, code binary"),
        replacing=lists_df,
    )
    return (
        merged_df,
        merged_df.select(F.explode("near.fresh").alias("fresh"))
        .filter("fresh")
        .count(),
    )


def init_neighbour_lists(nodes_df: DataFrame) -> DataFrame:
    """Create an empty neighbour list for each (`node`, `code`) row."""
    return nodes_df.select(
        "node",
        F.array().cast(CANDIDATE_SCHEMA.partition("near ")[2]).alias("near"),
        "code",
    )


def get_score_threshold(width: int) -> Column:
    """Return the score a candidate must exceed to enter the neighbour list."""
    return F.coalesce(F.get("near.score", width - 1), F.lit(-2.0).cast("float")).alias(
        "to_beat"
    )


def _select_top_entries(
    nodes: np.ndarray, entries: NeighbourEntries, width: int
) -> pa.Array:
    """Deduplicate entries and keep the top `width` per node. An entry stays fresh only if all its duplicates are."""
    list_indices, ids, scores, is_fresh = entries
    # Node ids are hashes, so this key distinguishes a node's entries and breaks ties differently for each node.
    _, unique_indices, inverse_indices = np.unique(
        ids * (2 * nodes[list_indices] + 1) + nodes[list_indices] // 2, True, True
    )
    all_fresh = np.bincount(inverse_indices, ~is_fresh, len(unique_indices)) == 0
    order = np.argsort(
        list_indices[unique_indices] * 4.0 - scores[unique_indices], kind="stable"
    )
    counts = np.bincount(list_indices[unique_indices], minlength=len(nodes))
    order = order[positions_in_groups(counts) < width]
    columns = [
        ids[unique_indices[order]],
        scores[unique_indices[order]],
        all_fresh[order],
    ]
    top_entries = pa.StructArray.from_arrays(columns, ["id", "score", "fresh"])
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts.clip(max=width))), top_entries
    )

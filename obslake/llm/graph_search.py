"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a beam of the nearest nodes found so far. Each hop joins the beams' unexplored nodes with the graph
and scores their neighbours, until the beams converge. Query vectors are carried in the request rows, so the
number of queries is not limited by any single machine.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obslake.llm.batches import Batches, slice_batches, map_batches
from obslake.llm.neighbour_lists import (
    CANDIDATE_SCHEMA,
    decode,
    init_neighbour_lists,
    merge_candidates,
    build_candidate_batch,
    get_score_threshold,
)
from obslake.llm.tables import MAX_BROADCAST_BYTES
from obslake.operators.lookup import left_lookup

# Entry points are the nearest few nodes in a fixed sample, plus the query's own node if there is one.
_ENTRY_SAMPLE, _ENTRIES = 1024, 8
_REQUEST_OVERHEAD_BYTES = 64
# The search has converged once a hop replaces at most this fraction of the beam entries.
_CONVERGENCE_THRESHOLD = 0.02


def init_beams(
    nodes_df: DataFrame, queries_df: DataFrame, dimensions: int
) -> DataFrame:
    """Initialise the `near` list of each query (`node`, `code`) with its entry points into the graph."""
    return merge_candidates(
        init_neighbour_lists(queries_df),
        _select_entry_points(nodes_df, queries_df, dimensions),
        _ENTRIES + 1,
    )[0]


def search_graph(
    graph_df: DataFrame, beams_df: DataFrame, dimensions: int, beam: int
) -> DataFrame:
    """Search from every entry in `beams_df` and return the `beam` nearest nodes found for each query.

    `beams_df` is the output of `init_beams`, or of a narrower search, whose traversal is then resumed, not repeated.
    """

    def score_neighbours(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            row_indices = pc.list_parent_indices(batch["neighbours"]).to_numpy()
            query_vectors = decode(batch["code"], dimensions)[row_indices]
            neighbour_vectors = decode(batch["codes"], dimensions)
            scores = np.einsum("ij,ij->i", query_vectors, neighbour_vectors)
            above_threshold = scores > batch["to_beat"].to_numpy()[row_indices]
            neighbours = pc.list_flatten(batch["neighbours"]).to_numpy()
            yield build_candidate_batch(
                batch["query"].to_numpy()[row_indices[above_threshold]],
                neighbours[above_threshold],
                scores[above_threshold],
                beam,
            )

    num_queries, num_unexplored = beams_df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("near")))
    ).first()
    beams_df = beams_df.withColumn(
        "near", F.transform("near", lambda entry: entry.withField("fresh", F.lit(True)))
    )
    convergence_limit = _CONVERGENCE_THRESHOLD * beam * num_queries
    while True:
        unexplored_node = F.explode(
            F.filter("near", lambda entry: entry["fresh"])["id"]
        )
        requests_df = beams_df.select(
            F.col("node").alias("query"),
            "code",
            get_score_threshold(beam),
            unexplored_node.alias("node"),
        )
        if (
            num_unexplored * (dimensions + _REQUEST_OVERHEAD_BYTES)
            <= MAX_BROADCAST_BYTES
        ):
            neighbours_df = graph_df.join(F.broadcast(requests_df), "node")
        else:
            neighbours_df = left_lookup(
                requests_df, graph_df, "node", max_broadcast_bytes=MAX_BROADCAST_BYTES
            ).dropna()
        beams_df, num_unexplored = merge_candidates(
            beams_df,
            map_batches(neighbours_df, score_neighbours, CANDIDATE_SCHEMA),
            beam,
        )
        if num_unexplored <= convergence_limit:
            return beams_df


def _select_entry_points(
    nodes_df: DataFrame, queries_df: DataFrame, dimensions: int
) -> DataFrame:
    sample = nodes_df.orderBy("node").limit(_ENTRY_SAMPLE).toArrow()
    broadcast_sample = nodes_df.sparkSession.sparkContext.broadcast(
        (sample["node"].to_numpy(), decode(sample["code"].combine_chunks(), dimensions))
    )

    def find_entry_points(batches: Batches) -> Batches:
        sample_ids, sample_vectors = broadcast_sample.value
        for batch in slice_batches(batches, 2**18):
            query_ids = batch["node"].to_numpy()[:, None]
            scores = decode(batch["code"], dimensions) @ sample_vectors.T
            top_indices = np.argsort(-scores)[:, :_ENTRIES]
            entry_ids = np.hstack([query_ids, sample_ids[top_indices]])
            entry_scores = np.hstack(
                [
                    np.ones_like(query_ids, np.float32),
                    np.take_along_axis(scores, top_indices, axis=1),
                ]
            )
            yield build_candidate_batch(
                query_ids.repeat(entry_ids.shape[1]),
                entry_ids.ravel(),
                entry_scores.ravel(),
                entry_ids.shape[1],
            )

    return map_batches(queries_df, find_entry_points, CANDIDATE_SCHEMA)

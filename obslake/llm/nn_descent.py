"""Build a nearest-neighbour graph with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each pass therefore joins every node to its neighbourhood
(its forward and reverse neighbours) and compares the members pairwise in a local join. A pass shuffles a fixed
number of quantised vectors per node, and edges pointing to a hub are spread across tasks to limit skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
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
from obslake.operators.lookup import skew_aware_lookup
from obslake.session import materialize

# Number of random groups each node is compared within during initialisation, and their approximate size.
_FIRST_GROUPS, _FIRST_GROUP_SIZE = 2, 256
# Number of initial random neighbours kept per node as bridge edges between distant clusters.
_BRIDGES = 2


def build_graph(
    nodes_df: DataFrame, dimensions: int, degree: int, min_gain: float, max_passes: int
) -> DataFrame:
    """Return the forward and reverse `neighbours` of each (`node`, `code`) row, with their concatenated `codes`.

    Each node keeps its `degree` nearest neighbours. Iteration stops when the fraction of entries replaced in a pass
    is at most `min_gain`, or after `max_passes`.
    """
    n_nodes = nodes_df.count()
    lists_df = init_neighbour_lists(nodes_df)
    n_groups = n_nodes // _FIRST_GROUP_SIZE + 1
    group_ids = F.array(
        *(
            F.pmod(F.xxhash64(F.lit(n), "node"), n_groups) + n * n_groups
            for n in range(_FIRST_GROUPS)
        )
    )
    members_df = lists_df.select(
        F.col("node").alias("id"),
        "code",
        get_score_threshold(degree),
        F.explode(group_ids).alias("pivot"),
    )
    random_groups_df = members_df.withColumn("fresh", F.lit(True)).repartition("pivot")
    lists_df, n_updates = merge_candidates(
        lists_df,
        _generate_local_join_candidates(random_groups_df, dimensions, degree),
        degree,
    )
    farthest_neighbours = F.slice("near", degree - _BRIDGES + 1, _BRIDGES)
    # Score bridge edges above any cosine similarity so they are not pruned from their neighbourhood.
    bridge_entries = F.transform(
        farthest_neighbours, lambda entry: entry.withField("score", F.lit(2.0))
    )
    bridges_df = materialize(lists_df.select("node", bridge_entries.alias("near")))
    for _ in range(max_passes):
        if n_updates <= min_gain * n_nodes * degree:
            break
        lists_df, n_updates = merge_candidates(
            lists_df,
            _generate_local_join_candidates(
                _build_neighbourhoods(lists_df, lists_df, degree), dimensions, degree
            ),
            degree,
        )

    edges_df = _build_neighbourhoods(
        lists_df, lists_df.select("node", "near").union(bridges_df), degree
    )
    adjacency_df = edges_df.groupBy(F.col("pivot").alias("node")).agg(
        F.collect_list(F.struct("id", "code")).alias("around")
    )
    codes = F.aggregate(
        "around.code", F.lit(b""), lambda acc, code: F.concat(acc, code)
    )
    graph_df = adjacency_df.select(
        "node", F.col("around.id").alias("neighbours"), codes.alias("codes")
    )
    return materialize(graph_df, replacing=lists_df)


def _build_neighbourhoods(
    lists_df: DataFrame, outgoing_df: DataFrame, degree: int
) -> DataFrame:
    """Return one row per `pivot` and neighbour: reverse neighbours from `lists_df`, forward ones from `outgoing_df`.

    Each neighbourhood is capped at the nearest `2 * degree` nodes, so its size is bounded even for hubs.
    """
    nodes_df = lists_df.select(
        F.col("node").alias("id"), "code", get_score_threshold(degree), "near"
    )
    reverse_df = nodes_df.select(
        "id", "code", "to_beat", F.inline("near").alias("pivot", "score", "fresh")
    )
    edges_df = outgoing_df.select(F.col("node").alias("pivot"), F.inline("near"))
    forward_df = skew_aware_lookup(
        edges_df,
        nodes_df.withColumn("near", F.col("near.id")),
        "id",
        spread_by=["pivot"],
    )
    members_df = reverse_df.unionByName(
        forward_df.filter(~F.array_contains("near", F.col("pivot"))).drop("near")
    )
    rank_window = Window.partitionBy("pivot").orderBy(F.desc("score"), "id")
    return members_df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= 2 * degree
    )


def _generate_local_join_candidates(
    members_df: DataFrame, dimensions: int, degree: int
) -> DataFrame:
    """Emit pairs within each neighbourhood that exceed the member's score threshold, unless neither node is fresh."""

    def run_local_join(batches: Batches) -> Batches:
        for batch in slice_batches(batches, 2**20):
            sizes = pc.list_value_length(batch["circle"]).to_numpy()
            ids, codes, member_thresholds, fresh_flags = pc.list_flatten(
                batch["circle"]
            ).flatten()
            # Pad neighbourhoods to the same width so that one batched matrix product scores them all.
            positions = np.arange(sizes.max())
            valid_mask = positions < sizes[:, None]
            padded_indices = np.where(
                valid_mask, (np.cumsum(sizes) - sizes)[:, None] + positions, 0
            )
            vectors = decode(codes, dimensions)[padded_indices]
            scores = vectors @ vectors.transpose(0, 2, 1)
            scores[:, positions, positions] = -np.inf
            np.copyto(scores, -np.inf, where=~valid_mask[:, None, :])

            thresholds = np.where(
                valid_mask, member_thresholds.to_numpy()[padded_indices], np.inf
            )
            # The initial groups are much larger than a neighbour list, so emit only each member's top candidates.
            if len(positions) > 2 * degree:
                thresholds = np.maximum(
                    thresholds,
                    np.nextafter(np.partition(scores, -degree)[:, :, -degree], -np.inf),
                )
            is_fresh = fresh_flags.to_numpy(zero_copy_only=False)[padded_indices]
            is_new_pair = is_fresh[:, :, None] | is_fresh[:, None, :]
            group_idx, member_idx, candidate_idx = np.nonzero(
                is_new_pair & (scores > thresholds[:, :, None])
            )
            ids = ids.to_numpy()[padded_indices]
            yield build_candidate_batch(
                ids[group_idx, member_idx],
                ids[group_idx, candidate_idx],
                scores[group_idx, member_idx, candidate_idx],
                degree,
            )

    neighbourhoods_df = members_df.groupBy("pivot").agg(
        F.collect_list(F.struct("id", "code", "to_beat", "fresh")).alias("circle")
    )
    return map_batches(
        neighbourhoods_df.select("circle"), run_local_join, CANDIDATE_SCHEMA
    )
